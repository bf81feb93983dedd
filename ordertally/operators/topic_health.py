"""Health of the order topic and of its consumer groups.

Commits say that every message of a partition below the committed offset was
processed. Retried commits repeat exactly; a rewound group commits a lower
offset later. Envelopes of one partition should have dense offsets and
non-decreasing timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from ordertally.operators.sequence import with_previous


def latest_commits(commits: DataFrame) -> DataFrame:
    """The latest commit of every (group_id, partition): greatest committed_at, ties the larger offset."""
    w = Window.partitionBy("group_id", "partition").orderBy(F.col("committed_at").desc(), F.col("committed_offset").desc())
    return (
        commits.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("group_id", "partition", "committed_offset", "committed_at")
    )


def end_offsets(envelopes: DataFrame) -> DataFrame:
    """One more than the greatest offset of every partition (the next offset to be written)."""
    return envelopes.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(envelopes: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each group is behind the end of each partition it committed on.

    Both sides hold one row per topic partition (or group and partition), a
    number fixed by the topic's configuration, so the join is small.
    """
    latest = latest_commits(commits.distinct())
    ends = end_offsets(envelopes)
    joined = latest.join(ends, "partition", "left")
    end = F.coalesce(F.col("end_offset"), F.lit(0)).cast("bigint")
    return joined.select(
        "group_id", "partition", "committed_offset", end.alias("end_offset"), (end - F.col("committed_offset")).alias("lag")
    )


def commit_rewinds(commits: DataFrame) -> DataFrame:
    """Commits that moved a group backwards, with the number of offsets that will be replayed."""
    distinct = commits.distinct().withColumn("_at_us", F.unix_micros(F.col("committed_at")))
    prev = with_previous(
        distinct, ["group_id", "partition"], ["_at_us", "committed_offset"], ["committed_offset"]
    )
    return prev.where(F.col("has_previous") & (F.col("committed_offset") < F.col("prev_committed_offset"))).select(
        "group_id",
        "partition",
        "committed_at",
        "committed_offset",
        F.col("prev_committed_offset").alias("previous_offset"),
        (F.col("prev_committed_offset") - F.col("committed_offset")).alias("replayed"),
    )


def envelope_integrity(envelopes_with_copies: DataFrame) -> DataFrame:
    """Per partition: rows, distinct envelopes, copies, offset range, missing offsets and time reversals."""
    counts = envelopes_with_copies.groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))
    # Copies are equal in all columns, so the few that are needed here tell envelopes apart.
    distinct = envelopes_with_copies.select(
        "topic", "partition", "offset", F.unix_micros(F.col("timestamp")).alias("_ts_us")
    ).distinct()
    prev = with_previous(distinct, ["partition"], ["offset"], ["_ts_us"])
    per_partition = prev.groupBy("partition").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if(F.col("has_previous") & (F.col("_ts_us") < F.col("prev__ts_us"))).alias("time_reversals"),
    )
    joined = counts.join(per_partition, "partition")
    return joined.select(
        "partition",
        F.col("rows").cast("bigint"),
        F.col("envelopes").cast("bigint"),
        (F.col("rows") - F.col("envelopes")).cast("bigint").alias("copies"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("envelopes")).cast("bigint").alias("missing"),
        F.col("time_reversals").cast("bigint"),
    )


def duplicate_deliveries(envelopes: DataFrame) -> DataFrame:
    """(key, value) pairs delivered by two or more envelopes; NULL keys compare equal."""
    return (
        envelopes.where(F.col("value").isNotNull())
        .groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("timestamp").alias("first_arrival"),
            F.max("timestamp").alias("last_arrival"),
        )
        .where(F.col("deliveries") >= 2)
        .select("key", "value", F.col("deliveries").cast("bigint"), "first_arrival", "last_arrival")
    )


def restart_points(commits: DataFrame, group_id: str) -> DataFrame:
    """Where a group restarts on each partition it committed on: its latest commit's offset."""
    return latest_commits(commits.where(F.col("group_id") == group_id).distinct()).select(
        "partition", F.col("committed_offset").alias("restart_offset")
    )


def resume_from_commits(envelopes: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Envelopes at or above their partition's restart point (0 where the group never committed).

    The restart table has one row per topic partition, so Spark joins it by broadcast.
    """
    points = restart_points(commits, group_id)
    joined = envelopes.join(points, "partition", "left")
    return joined.where(F.col("offset") >= F.coalesce(F.col("restart_offset"), F.lit(0))).drop("restart_offset")
