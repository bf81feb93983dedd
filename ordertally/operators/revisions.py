"""Reports on how orders are revised: restored old versions, revenue by first day, periods of validity, and races between partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertally.operators.ledger import change_deltas, orders_contribution, revenue_contribution
from ordertally.operators.messages import ARRIVAL_ORDER
from ordertally.operators.sequence import with_previous
from ordertally.session import materialize


def delivery_digest(key: Column, value: Column) -> Column:
    """SHA-256 over key and value; the key's length keeps apart where one ends, and a NULL key from an empty one."""
    prefix = F.coalesce(F.concat(F.length(key).cast("string"), F.lit(":")), F.lit("-")).cast("binary")
    return F.sha2(F.concat(prefix, F.coalesce(key, F.lit(b"")), value), 256)


def stale_redeliveries(messages: DataFrame) -> DataFrame:
    """Producer retries that put an order back to an older version, with what they did to the totals.

    ``messages`` is a stored table of accepted messages with their
    ``delivery`` digest. A retry right after its original restores nothing
    and is left out.

    Equal deliveries carry the same id, so only orders with a repeated
    delivery can have a stale one. They are picked first, and all other
    messages are left alone.
    """
    retried = messages.groupBy("delivery", "id").count().where("count > 1").select("id").distinct()
    messages = materialize(messages.join(materialize(retried, "retried-orders"), "id", "left_semi"), "retried-messages")
    position = F.struct(*ARRIVAL_ORDER)
    changes = change_deltas(
        with_previous(messages, ["id"], ARRIVAL_ORDER, ["revenue", "revenue_counted", "delivery"], landed=True)
    )
    repeated = (
        messages.groupBy("delivery")
        .agg(F.min(position).alias("_first"), F.count(F.lit(1)).alias("_times"))
        .where("_times > 1")
    )
    stale = changes.join(repeated, "delivery").where(
        (position > F.col("_first")) & (F.col("delivery") != F.col("prev_delivery"))
    )
    last = messages.groupBy("id").agg(F.max(position).alias("_last"))
    return stale.join(last, "id").select(
        "partition", "offset", "id", "orders_delta", "revenue_delta", (position == F.col("_last")).alias("still_current")
    )


def cohort_revenue_development(messages: DataFrame) -> DataFrame:
    """Orders and revenue of each day's new orders, as they stood at the end of every later day with messages.

    Each order is reduced to its last version per day before it is compared
    with the day before, so no task sees all messages of a busy order.
    """
    day = F.to_date(F.timestamp_micros(F.col("_arrival_us")))
    daily = messages.groupBy("id", day.alias("as_of_day")).agg(
        F.max(F.struct(*ARRIVAL_ORDER, "revenue", "revenue_counted")).alias("_last")
    )
    by_day = Window.partitionBy("id").orderBy("as_of_day")
    versions = daily.select(
        "id", "as_of_day",
        F.min("as_of_day").over(Window.partitionBy("id")).alias("cohort_day"),
        F.col("_last.revenue").alias("revenue"), F.col("_last.revenue_counted").alias("revenue_counted"),
        F.lag("_last.revenue").over(by_day).alias("prev_revenue"),
        F.lag("_last.revenue_counted").over(by_day).alias("prev_revenue_counted"),
        (F.row_number().over(by_day) > 1).alias("has_previous"),
    )
    moved = change_deltas(versions).groupBy("cohort_day", "as_of_day").agg(
        F.count_if(~F.col("has_previous")).alias("orders"),
        F.sum("orders_delta").alias("counted_orders"), F.sum("revenue_delta").alias("revenue"),
    )
    # Calendar days of the topic; their number doesn't depend on how many messages there are.
    days = moved.agg(F.collect_set("as_of_day").alias("days"))
    grid = (
        moved.select("cohort_day").distinct()
        .join(days, F.lit(True))
        .select("cohort_day", F.explode("days").alias("as_of_day"))
        .where("as_of_day >= cohort_day")
    )
    so_far = Window.partitionBy("cohort_day").orderBy("as_of_day")
    return grid.join(moved, ["cohort_day", "as_of_day"], "left").select(
        "cohort_day", "as_of_day",
        *[
            F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c)
            for c in ("orders", "counted_orders", "revenue")
        ],
    )


def order_state_periods(messages: DataFrame) -> DataFrame:
    """The longest periods in which each order's revenue and flag stayed the same; the last one has no end.

    Of an order's messages that arrive at one instant only the last counts,
    so no period is empty. Messages that repeat the current state begin none.
    """
    state = ["revenue", "revenue_counted"]
    instants = messages.groupBy("id", "_arrival_us").agg(F.max_by(F.struct(*state), F.struct("partition", "offset")).alias("_state"))
    versions = with_previous(instants.select("id", "_arrival_us", "_state.*"), ["id"], ["_arrival_us"], state)
    same = F.col("has_previous")
    for c in state:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    began = versions.where(~same).select("id", "_arrival_us", *state, (-F.col("_arrival_us")).alias("_from_last"))
    return with_previous(began, ["id"], ["_from_last"], ["_arrival_us"], prefix="next").select(
        "id", F.timestamp_micros("_arrival_us").alias("valid_from"), F.timestamp_micros("next_arrival_us").alias("valid_to"), *state
    )


def partition_race_orders(messages: DataFrame) -> DataFrame:
    """Orders whose share of the totals depends on which topic partition is read first, and the range of their revenue.

    Any partition may be read last, so an order can end as its last message in any of them.
    """
    counted = F.col("revenue_counted")
    value = F.struct(orders_contribution(counted).alias("orders"), revenue_contribution(counted, F.col("revenue")).alias("revenue"))
    finals = messages.groupBy("id", "partition").agg(
        F.max_by(value, "offset").alias("final"), F.max(F.struct(*ARRIVAL_ORDER, value.alias("value"))).alias("newest")
    )
    outcomes = finals.groupBy("id").agg(
        F.count("*").alias("partitions"), F.min("final").alias("lowest"), F.max("final").alias("highest"),
        F.min("final.revenue").alias("lowest_revenue"), F.max("final.revenue").alias("highest_revenue"), F.max("newest").alias("newest"),
    )
    return outcomes.where("lowest <> highest").select(
        "id", "partitions", "lowest_revenue", "highest_revenue", F.col("newest.value.revenue").alias("current_revenue")
    )
