"""Session helpers: the shared working folder that jobs use for checkpoints and sinks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by the deployment (a shared file
    system or object store). Only in local mode, when nothing is set, a
    private temporary folder is created and registered, which is what tests
    and single-machine runs need.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
                )
            base = tempfile.mkdtemp(prefix="ordertally-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the working folder for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def default_parallelism(spark: SparkSession) -> int:
    try:
        return max(1, int(spark.sparkContext.defaultParallelism))
    except Exception:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def materialize(df, name: str):
    """Write a DataFrame as Parquet under the working folder and read it back.

    Used where a plan reads the same intermediate result several times (a
    sample, a window and a carry table): the shuffle-heavy lineage runs once,
    the lineage is cut (so a lost executor re-reads files instead of
    recomputing), and later steps still get column pruning and filter
    pushdown from Parquet.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
