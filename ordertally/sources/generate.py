"""Synthetic order traffic for load tests: uniform ids and revenues, a fair flag, one event per second.

Every field comes from a seeded hash of the row's sequence number, so the
result does not depend on how Spark partitions the range, and a stream built
from the rate source yields the same orders as the table for the same
sequence numbers.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

START = _dt.datetime(2024, 1, 1, 0, 0, 0)


def _uniform(seq: Column, seed: int, salt: str, low: int, high: int) -> Column:
    """A value in [low, high] from a hash of (seed, salt, seq)."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), seq)
    return (F.pmod(h, F.lit(high - low + 1)) + F.lit(low)).cast("bigint")


def orders_from_sequence(seq: Column, ids: int = 10_000, max_revenue: int = 10_000, seed: int = 7) -> list[Column]:
    """Order columns for sequence numbers: seq, batch_id, id, revenue, revenue_counted, event_time."""
    return [
        seq.cast("bigint").alias("seq"),
        seq.cast("bigint").alias("batch_id"),
        _uniform(seq, seed, "id", 1, ids).cast("string").alias("id"),
        _uniform(seq, seed, "revenue", 1, max_revenue).alias("revenue"),
        (_uniform(seq, seed, "flag", 0, 1) == 1).alias("revenue_counted"),
        (F.lit(START).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seq)).alias("event_time"),
    ]


def generate_orders(spark: SparkSession, rows: int, ids: int = 10_000, seed: int = 7, max_revenue: int = 10_000) -> DataFrame:
    """A table of ``rows`` orders, one second apart, with ids revised at random."""
    return spark.range(rows).select(*orders_from_sequence(F.col("id"), ids, max_revenue, seed))


def generate_order_stream(
    spark: SparkSession, rows_per_second: int = 1, ids: int = 10_000, seed: int = 7, max_revenue: int = 10_000
) -> DataFrame:
    """A stream of generated orders from the rate source (one sequence number per event)."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select(*orders_from_sequence(F.col("value"), ids, max_revenue, seed))
