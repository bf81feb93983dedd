"""Stored tables of the ledger and their de-duplicated views.

A folder of tables holds one Parquet dataset per table, named ``<table>.parquet``:

* ``order_messages`` / ``result_messages``: topic envelopes (key, value, topic,
  partition, offset, timestamp). Rows equal in (topic, partition, offset) are
  copies of one envelope.
* ``order_history``: orders landed by an earlier job, one row per accepted
  event; rows equal in ``seq`` are copies.
* ``store_snapshot``: a dump of the key-value store (key, value).
* ``offset_commits``: committed positions of consumer groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENVELOPE_KEY = ["topic", "partition", "offset"]

ORDER_COLUMNS = ["seq", "batch_id", "id", "revenue", "revenue_counted", "event_time"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def distinct_envelopes(envelopes: DataFrame) -> DataFrame:
    """One row per envelope: copies of one (topic, partition, offset) collapse to one.

    Copies of an envelope are exact copies of the row, so a plain
    ``distinct()`` (a two-phase hash aggregation on all columns) removes them;
    rows of different envelopes differ in their coordinates, so no key skew
    reaches the shuffle. ``dropDuplicates`` on the coordinates would plan a
    sort-based aggregation because the payload is binary.
    """
    return envelopes.distinct()


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per landed order event; rows equal in ``seq`` are exact copies."""
    return orders.distinct()


def order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_envelopes(read_table(spark, tables_dir, "order_messages"))


def result_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_envelopes(read_table(spark, tables_dir, "result_messages"))


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_orders(read_table(spark, tables_dir, "order_history"))


def store_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_snapshot")


def offset_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offset_commits")
