"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertally.session import work_dir

#: Bytes of rows that Python gets at once, unless the session has a bound of its own. Workers hold several times as much, and keep it.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One stored table of the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def bound_batches(spark: SparkSession) -> None:
    """Bound the bytes of a batch. Spark's own bounds, 10,000 rows or 64 MB, let workers grow with the length of the texts."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_rows(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | dict], schema: str) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``; a dict of columns becomes a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = function(batch)
                yield pa.RecordBatch.from_pydict(out) if isinstance(out, dict) else out

    bound_batches(df.sparkSession)
    return df.mapInArrow(run, schema)


def append_column(df: DataFrame, name: str, kind: str, make: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """``df`` with one more column, which ``make`` builds from each Arrow batch; an old column of that name is replaced."""
    rest = df.drop(name)
    schema = StructType([*rest.schema.fields, *StructType.fromDDL(f"{name} {kind}").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, make(batch)], [*batch.schema.names, name])

    bound_batches(df.sparkSession)
    return rest.mapInArrow(run, schema)


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold: crc32 of its id as text, modulo ``folds``. A null id is never held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_sample(df: DataFrame, at_most: int, seed: int = 7) -> DataFrame:
    """About ``at_most`` rows of ``df`` when it has more, chosen by a Bernoulli draw; else all rows."""
    rows = df.count()
    return df if rows <= at_most else df.sample(at_most / rows, seed=seed)


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that lost executors cost no recomputation."""
    work_dir(df.sparkSession)
    return df.checkpoint()
