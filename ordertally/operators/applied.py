"""What a consumer group had applied at each of its commits, worked out from the committed positions.

A message counts as applied at the earliest commit of its topic partition
that lies beyond its offset. Rewinds and repeated commits don't undo this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertally.operators.ledger import change_deltas
from ordertally.operators.sequence import running_totals

# Commits and messages meet per block of this many offsets, so one long topic partition spreads over many tasks.
OFFSET_BLOCK = 1024
POSITION = ["_arrival_us", "partition", "offset"]


def commit_spans(commits: DataFrame, group_id: str) -> DataFrame:
    """The offsets that each commit was the first to cover: partition, first_offset, end_offset, committed_at."""
    highest = (
        commits.where(F.col("group_id") == group_id)
        .groupBy("partition", "committed_at")
        .agg(F.max("committed_offset").alias("end_offset"))
    )
    before = Window.partitionBy("partition").orderBy("committed_at").rowsBetween(Window.unboundedPreceding, -1)
    return highest.withColumn("first_offset", F.coalesce(F.max("end_offset").over(before), F.lit(0))).where(
        F.col("end_offset") > F.col("first_offset")
    )


def with_applied_at(messages: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """The messages that the group had processed by some commit, with the time of the first such commit."""
    block = F.floor(F.col("offset") / OFFSET_BLOCK)
    spans = commit_spans(commits, group_id).withColumn(
        "_block",
        F.explode(F.sequence(F.floor(F.col("first_offset") / OFFSET_BLOCK), F.floor((F.col("end_offset") - 1) / OFFSET_BLOCK))),
    )
    m, s = messages.withColumn("_block", block).alias("m"), spans.alias("s")
    covered = (
        (F.col("m.partition") == F.col("s.partition"))
        & (F.col("m._block") == F.col("s._block"))
        & (F.col("m.offset") >= F.col("s.first_offset"))
        & (F.col("m.offset") < F.col("s.end_offset"))
    )
    return m.join(s, covered).select(*[f"m.{c}" for c in messages.columns], F.col("s.committed_at").alias("applied_at"))


def held_versions(applied: DataFrame) -> DataFrame:
    """Per order and commit that brought it messages: the newest of them, and the newest applied before (or NULL).

    Messages are reduced per order and commit first, so an order revised very
    often brings at most one row per commit to the window.
    """
    newest = applied.groupBy("id", "applied_at").agg(
        F.max(F.struct(*POSITION, "revenue", "revenue_counted")).alias("newest")
    )
    before = Window.partitionBy("id").orderBy("applied_at").rowsBetween(Window.unboundedPreceding, -1)
    return newest.withColumn("held", F.max("newest").over(before))


def changes_applied_late(applied: DataFrame) -> DataFrame:
    """Messages applied after a newer version of their order, with the newest version held by then."""
    held = held_versions(applied).where(F.col("held").isNotNull()).select("id", "applied_at", "held")
    own = F.struct(*POSITION)
    kept = F.struct(*[F.col(f"held.{c}").alias(c) for c in POSITION])
    return applied.join(held, ["id", "applied_at"]).where(own < kept).select(
        "partition", "offset", "id", "arrival", "applied_at",
        F.col("held.partition").alias("newer_partition"), F.col("held.offset").alias("newer_offset"),
    )


def version_history(applied: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """The store's order count and totals after every commit of the group, unchanged ones included."""
    replaced = held_versions(applied).where(
        F.col("held").isNull()
        | (F.struct(*[F.col(f"newest.{c}") for c in POSITION]) > F.struct(*[F.col(f"held.{c}") for c in POSITION]))
    )
    changes = change_deltas(
        replaced.select(
            F.col("applied_at").alias("committed_at"),
            F.col("newest.revenue").alias("revenue"), F.col("newest.revenue_counted").alias("revenue_counted"),
            F.col("held.revenue").alias("prev_revenue"), F.col("held.revenue_counted").alias("prev_revenue_counted"),
            F.col("held").isNotNull().alias("has_previous"),
        )
    ).select(
        "committed_at", F.lit(1).alias("changed"), (~F.col("has_previous")).cast("int").alias("added"),
        "orders_delta", "revenue_delta",
    )
    versions = commits.where(F.col("group_id") == group_id).select(
        "committed_at", *[F.lit(0).alias(c) for c in ("changed", "added", "orders_delta", "revenue_delta")]
    )
    moved = ["changed", "added", "orders_delta", "revenue_delta"]
    per_version = changes.unionByName(versions).groupBy("committed_at").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in moved]
    )
    return running_totals(per_version, ["committed_at"], moved[1:]).select(
        "committed_at",
        F.col("changed").alias("changed_orders"),
        F.col("cum_added").cast("bigint").alias("stored_orders"),
        F.col("cum_orders_delta").cast("bigint").alias("total_orders"),
        F.col("cum_revenue_delta").cast("bigint").alias("total_revenue"),
    )
