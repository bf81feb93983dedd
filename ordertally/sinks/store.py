"""A versioned table for upserts on plain Parquet.

Each version is written to its own folder; a small commit file, written
last, publishes it. Readers only see committed versions, so a job that dies
mid-write leaves the previous version in force. Each commit records the
micro-batch that produced it, so a replayed batch is recognised and skipped,
and carries a few figures (such as running totals) that must change together
with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordertally.sinks import files

COMMITS = "_commits"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/{COMMITS}/{version:012d}.json"

    def data_path(self, version: int) -> str:
        return f"{self.path}/v{version:012d}"

    def versions(self) -> list[int]:
        names = files.list_names(self.spark, f"{self.path}/{COMMITS}")
        return [int(n.split(".")[0]) for n in names if n.endswith(".json")]

    def latest(self) -> dict | None:
        versions = self.versions()
        if not versions:
            return None
        return files.read_json(self.spark, self._commit_path(max(versions)))

    def commit_for_batch(self, batch_id: int) -> dict | None:
        """The commit made by a micro-batch, if any.

        Batches commit in order, so the search ends at the first older one.
        """
        for v in sorted(self.versions(), reverse=True):
            c = files.read_json(self.spark, self._commit_path(v))
            if c["batch_id"] <= batch_id:
                return c if c["batch_id"] == batch_id else None
        return None

    def read(self, schema: StructType | str) -> DataFrame:
        latest = self.latest()
        if latest is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(latest["data"])

    def commit(self, df: DataFrame, batch_id: int, meta: dict | None = None) -> dict:
        """Write ``df`` as the next version and publish it; the commit file is written last."""
        latest = self.latest()
        version = 0 if latest is None else latest["version"] + 1
        data = self.data_path(version)
        df.write.mode("overwrite").parquet(data)
        commit = {"version": version, "batch_id": batch_id, "data": data, **(meta or {})}
        if not files.write_json(self.spark, self._commit_path(version), commit):
            raise RuntimeError(f"version {version} of {self.path} was committed concurrently")
        return commit
