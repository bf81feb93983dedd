"""The revision ledger: latest versions, signed deltas and exact all-time totals.

An order version contributes (1, revenue) to (total_orders, total_revenue)
when its flag is TRUE and (0, 0) otherwise, a NULL flag included. A later
version of the same id retracts the contribution of the one it replaces and
adds its own. Versions are ordered by arrival (``seq`` on landed orders),
never by event time; ids compare as exact text.

Summed over all rows, the deltas equal the totals of the latest versions,
wherever batch boundaries fall; that invariant is what lets streams keep
totals without rescanning history.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertally.operators.sequence import KeySplits, running_totals, with_previous

ORDER_COLUMNS = ["seq", "batch_id", "id", "revenue", "revenue_counted", "event_time"]
DELTA_COLUMNS = ["seq", "batch_id", "id", "change", "orders_delta", "revenue_delta"]
TOTALS_COLUMNS = ["total_orders", "total_revenue"]


def orders_contribution(counted: Column) -> Column:
    return F.when(counted, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def revenue_contribution(counted: Column, revenue: Column) -> Column:
    return F.when(counted, revenue).otherwise(F.lit(0)).cast("bigint")


def latest_orders(orders: DataFrame, key: str = "id", order: Sequence[str] = ("seq",)) -> DataFrame:
    """The last version of each key, all columns unchanged.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so a hot key sends at most one row per input task.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    return orders.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def absolute_totals(orders: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """One row: ids whose latest version counts, and the sum of their revenue; (0, 0) when none.

    The latest version is found with a two-phase ``max_by`` aggregation, so a
    hot id is reduced map-side before any shuffle.
    """
    latest = orders.groupBy(key).agg(
        F.max_by("revenue", order).alias("revenue"),
        F.max_by("revenue_counted", order).alias("revenue_counted"),
    )
    return totals_of(latest)


def totals_of(current: DataFrame) -> DataFrame:
    """Totals of a table of current versions (one row per id)."""
    counted = F.coalesce(F.col("revenue_counted"), F.lit(False))
    return current.agg(
        F.count_if(counted).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum(F.when(counted, F.col("revenue"))), F.lit(0)).cast("bigint").alias("total_revenue"),
    )


def previous_version(
    orders: DataFrame,
    key: str = "id",
    order: Sequence[str] = ("seq",),
    splits: KeySplits | None = None,
) -> DataFrame:
    """Each version with seq, revenue and flag of the same id's version just before it."""
    return with_previous(
        orders, [key], list(order), ["seq", "revenue", "revenue_counted"], splits=splits
    )


def change_deltas(with_prev: DataFrame) -> DataFrame:
    """Signed deltas of versions that carry their predecessor (``prev_revenue``, ``prev_revenue_counted``, ``has_previous``).

    A create adds the new contribution; an update subtracts the previous
    version's contribution and adds the new one.
    """
    new_o = orders_contribution(F.col("revenue_counted"))
    new_r = revenue_contribution(F.col("revenue_counted"), F.col("revenue"))
    old_o = F.when(F.col("has_previous"), orders_contribution(F.col("prev_revenue_counted"))).otherwise(F.lit(0))
    old_r = F.when(
        F.col("has_previous"), revenue_contribution(F.col("prev_revenue_counted"), F.col("prev_revenue"))
    ).otherwise(F.lit(0))
    return with_prev.withColumns(
        {
            "change": F.when(F.col("has_previous"), F.lit("update")).otherwise(F.lit("create")),
            "orders_delta": (new_o - old_o).cast("bigint"),
            "revenue_delta": (new_r - old_r).cast("bigint"),
        }
    )


def deltas(orders: DataFrame, splits: KeySplits | None = None) -> DataFrame:
    """Create and update deltas of landed orders, one row per version."""
    return change_deltas(previous_version(orders, splits=splits)).select(*DELTA_COLUMNS)


def create_deltas(changes: DataFrame) -> DataFrame:
    """Contributions of each id's first version."""
    return changes.where(F.col("change") == "create")


def update_deltas(changes: DataFrame) -> DataFrame:
    """Retractions and additions of every later version."""
    return changes.where(F.col("change") == "update")


def apply_deltas(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Saved totals raised and lowered by the deltas, without rescanning history."""
    base = totals.select(
        F.col("total_orders").cast("bigint").alias("o"), F.col("total_revenue").cast("bigint").alias("r")
    )
    moves = changes.select(F.col("orders_delta").alias("o"), F.col("revenue_delta").alias("r"))
    return base.unionByName(moves).agg(
        F.coalesce(F.sum("o"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("total_revenue"),
    )


def totals_history(
    changes: DataFrame,
    batch_col: str = "batch_id",
    start: DataFrame | tuple[int, int] | None = None,
    with_ordinal: bool = False,
) -> DataFrame:
    """Both totals as they stood after each batch: running sums of per-batch deltas.

    Deltas are first summed per batch (one row per batch), then accumulated in
    batch order by :func:`running_totals`, which splits the batch sequence into
    balanced ranges instead of one global window. ``start`` holds the totals
    before the first batch (a one-row DataFrame or a pair). ``with_ordinal``
    adds ``ordinal``, the 1-based position of each batch in batch order.
    """
    per_batch = changes.groupBy(batch_col).agg(
        F.sum("orders_delta").alias("o"), F.sum("revenue_delta").alias("r"), F.lit(1).cast("bigint").alias("n")
    )
    cum = running_totals(per_batch, [batch_col], ["o", "r", "n"])
    so, sr = 0, 0
    if isinstance(start, DataFrame):
        row = start.first()
        so, sr = (int(row["total_orders"]), int(row["total_revenue"])) if row is not None else (0, 0)
    elif start is not None:
        so, sr = int(start[0]), int(start[1])
    return cum.select(
        batch_col,
        (F.col("cum_o") + F.lit(so)).cast("bigint").alias("total_orders"),
        (F.col("cum_r") + F.lit(sr)).cast("bigint").alias("total_revenue"),
        *([F.col("cum_n").alias("ordinal")] if with_ordinal else []),
    )
