"""Order feeds read from other tables: each row becomes an order version.

``events`` is a revisable feed (many versions per user id); ``orders`` is a
feed without revisions (one version per order key). Revenue is kept in whole
cents so that all sums are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Event types whose revenue counts in the events feed.
COUNTED_EVENT_TYPES = ("purchase", "signup")
# Order status whose revenue counts in the orders feed.
COUNTED_ORDER_STATUS = "F"


def cents(amount):
    """Amount times 100 (in floating point), rounded half away from zero, as BIGINT."""
    return F.round(amount * F.lit(100.0), 0).cast("bigint")


def events_as_orders(events: DataFrame) -> DataFrame:
    """Order versions from the events table.

    id is user_id as decimal text, revenue is value in cents, and a version
    counts when event_type is exactly 'purchase' or 'signup'. Rows with NULL
    user_id or NULL value are skipped. Exact repeats are left in: they are
    equal versions, so they never change which version of an id is last.
    """
    return (
        events.where(F.col("user_id").isNotNull() & F.col("value").isNotNull())
        .select(
            F.col("event_id").alias("seq"),
            F.floor(F.col("event_id") / 100).cast("bigint").alias("batch_id"),
            F.col("user_id").cast("string").alias("id"),
            cents(F.col("value")).alias("revenue"),
            F.coalesce(F.col("event_type").isin(*COUNTED_EVENT_TYPES), F.lit(False)).alias("revenue_counted"),
            F.col("ts").alias("event_time"),
        )
    )


def orders_as_orders(orders: DataFrame) -> DataFrame:
    """Order versions from the orders table: one per o_orderkey; NULL prices skipped."""
    return orders.where(F.col("o_totalprice").isNotNull()).select(
        F.col("o_orderkey").alias("seq"),
        F.floor(F.col("o_orderkey") / 100).cast("bigint").alias("batch_id"),
        F.col("o_orderkey").cast("string").alias("id"),
        cents(F.col("o_totalprice")).alias("revenue"),
        F.coalesce(F.col("o_orderstatus") == F.lit(COUNTED_ORDER_STATUS), F.lit(False)).alias("revenue_counted"),
        F.col("o_orderdate").cast("timestamp_ntz").alias("event_time"),
    )
