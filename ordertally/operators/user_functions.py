"""Extension points: a caller's projection and predicate, and a caller's fold per batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Fold names that map to a built-in aggregate (kept in the JVM, two-phase).
BUILTIN_FOLDS = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count}


def map_records(df: DataFrame, columns: Sequence[Column | str] | None = None, where: Column | str | None = None) -> DataFrame:
    """Apply a caller's predicate and projection, both as Column expressions (or SQL text)."""
    out = df
    if where is not None:
        out = out.where(F.expr(where) if isinstance(where, str) else where)
    if columns is not None:
        out = out.select(*[F.expr(c) if isinstance(c, str) and not c.isidentifier() else c for c in columns])
    return out


def reduce_per_batch(
    df: DataFrame,
    column: str,
    fn: str | Callable,
    batch_col: str = "batch_id",
    result_type: T.DataType = T.LongType(),
) -> DataFrame:
    """Fold one column of each batch with an associative, commutative function.

    A name in :data:`BUILTIN_FOLDS` runs as a built-in aggregate. A Python
    function folds each task's rows of each batch first, so at most one partial
    value per batch and task crosses the shuffle; the partials are then folded
    per batch. Values are handed over as plain Python values, so integers of any
    size stay exact. NULL values are skipped; a batch without values gives NULL.
    """
    if isinstance(fn, str):
        return df.groupBy(batch_col).agg(BUILTIN_FOLDS[fn](column).alias("value"))
    ddl = T.StructType([T.StructField(batch_col, df.schema[batch_col].dataType), T.StructField("value", result_type)])
    columns = to_arrow_schema(ddl)

    def fold(batches: Iterable[pa.RecordBatch]) -> pa.Table:
        folded: dict = {}
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                before = folded.get(key)
                folded[key] = value if before is None else before if value is None else fn(before, value)
        return pa.table([pa.array(folded.keys(), columns.field(0).type), pa.array(folded.values(), columns.field(1).type)], schema=columns)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from fold(batches).to_batches()

    partials = df.select(batch_col, column).mapInArrow(partial, ddl)
    return partials.groupBy(batch_col).applyInArrow(lambda rows: fold(rows.to_batches()), ddl)
