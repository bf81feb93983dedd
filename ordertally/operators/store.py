"""The key-value store of current orders, as a table of (key, value) rows.

Two writers share the store: the totals job keys an order by its bare id, the
relay job by ``'id:' + id``. Stored values are JSON objects or Python dict
literals (``{u'id': u'42', ...}``, ``{'id': 42, ...}``). The saved totals live
under ``abs_totals:orders`` and ``abs_totals:revenue`` as decimal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.functions import wire
from ordertally.functions.timecols import parse_wire_time
from ordertally.operators.ledger import latest_orders

# Store keys of the saved all-time totals.
TOTAL_ORDERS_KEY = "abs_totals:orders"
TOTAL_REVENUE_KEY = "abs_totals:revenue"
# Key prefix of the relay writer.
RELAY_PREFIX = "id:"

ENTRY_COLUMNS = ["key", "writer", "id", "revenue", "revenue_counted", "stored_time"]


# Python writes a dict almost as JSON does. These rewrites leave the rest to a JSON parser that accepts single quotes:
# the u before a string, constants, a last comma, and escapes that JSON lacks.
LITERAL_REWRITES = (
    (r"([{,:\[]\s*)u(?=['\"])", "$1"),
    (r"([:,\[]\s*)True(?=\s*[,}\]])", "$1true"),
    (r"([:,\[]\s*)False(?=\s*[,}\]])", "$1false"),
    (r"([:,\[]\s*)None(?=\s*[,}\]])", "$1null"),
    (r",\s*\}\s*\z", "}"),
    (r"\\x([0-9a-fA-F]{2})", r"\\u00$1"),
    (r"\\U[0-9a-fA-F]{8}", "?"),
)
RECORD_SCHEMA = "array<struct<revenue: string, revenue_counted: string, timestamp: string>>"
RECORD_OPTIONS = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true", "allowNonNumericNumbers": "false"}


def read_record(value: Column) -> Column:
    """The order fields of a stored value as text, whether it is a JSON object or a Python dict literal; else NULL."""
    text = value
    for pattern, replacement in LITERAL_REWRITES:
        text = F.regexp_replace(text, pattern, replacement)
    text = F.when(value.contains("'"), text).otherwise(value)
    # Within a list, whatever follows the object is seen too.
    records = F.from_json(F.concat(F.lit("["), text, F.lit("]")), RECORD_SCHEMA, RECORD_OPTIONS)
    return F.when(value.rlike(r"^\s*\{") & value.rlike(r"\}\s*\z") & (F.size(records) == 1), F.get(records, F.lit(0)))


def seed_totals(store: DataFrame) -> DataFrame:
    """Exactly one row of saved totals; a missing or non-whole value gives 0."""
    saved = store.where(F.col("key").isin(TOTAL_ORDERS_KEY, TOTAL_REVENUE_KEY)).select(
        "key", wire.whole_number_text(F.col("value")).alias("n")
    )
    return saved.agg(
        F.coalesce(F.max(F.when(F.col("key") == TOTAL_ORDERS_KEY, F.col("n"))), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.max(F.when(F.col("key") == TOTAL_REVENUE_KEY, F.col("n"))), F.lit(0)).cast("bigint").alias("total_revenue"),
    )


def _records(store: DataFrame) -> DataFrame:
    """Every entry besides the totals, with ``record``: its order fields, or NULL if the value is no record."""
    entries = store.where(~F.col("key").isin(TOTAL_ORDERS_KEY, TOTAL_REVENUE_KEY))
    return wire.computed_once(entries, record=read_record(F.col("value")))


def parse_store_snapshot(store: DataFrame) -> DataFrame:
    """Typed current-order entries, one per key whose value is a record.

    writer is 'relay' for keys starting 'id:' and 'totals' otherwise; id is
    the key without that prefix. Field values follow the wire rules; a
    missing or unreadable field is NULL.
    """
    records = _records(store).where("record is not null")
    relay = F.col("key").startswith(RELAY_PREFIX)
    return records.select(
        "key",
        F.when(relay, F.lit("relay")).otherwise(F.lit("totals")).alias("writer"),
        F.when(relay, F.substring(F.col("key"), len(RELAY_PREFIX) + 1, 1 << 30)).otherwise(F.col("key")).alias("id"),
        wire.integer_text_value(F.col("record.revenue")).alias("revenue"),
        wire.flag_text_value(F.col("record.revenue_counted")).alias("revenue_counted"),
        parse_wire_time(F.col("record.timestamp")).alias("stored_time"),
    )


def non_record_keys(store: DataFrame) -> DataFrame:
    """Keys (other than the totals) whose value is not a record, for a data-quality report."""
    return _records(store).where("record is null").drop("record")


def totals_entries(entries: DataFrame) -> DataFrame:
    """Entries written by the totals job (bare keys)."""
    return entries.where(F.col("writer") == "totals")


def relay_entries(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("writer") == "relay")


def reconcile_saved_totals(store: DataFrame) -> DataFrame:
    """Saved totals against the totals implied by the stored orders, and the gaps."""
    entries = totals_entries(parse_store_snapshot(store))
    counted = F.coalesce(F.col("revenue_counted"), F.lit(False)) & F.col("revenue").isNotNull()
    stored = entries.agg(
        F.count_if(counted).cast("bigint").alias("stored_orders"),
        F.coalesce(F.sum(F.when(counted, F.col("revenue"))), F.lit(0)).cast("bigint").alias("stored_revenue"),
    )
    saved = seed_totals(store).select(
        F.col("total_orders").alias("saved_orders"), F.col("total_revenue").alias("saved_revenue")
    )
    # Both sides are single-row aggregates; the join pairs one row with one row.
    both = saved.join(stored, how="inner", on=F.lit(True))
    return both.select(
        "saved_orders",
        "saved_revenue",
        "stored_orders",
        "stored_revenue",
        (F.col("saved_orders") - F.col("stored_orders")).alias("orders_gap"),
        (F.col("saved_revenue") - F.col("stored_revenue")).alias("revenue_gap"),
    )


def store_key_conflicts(store: DataFrame) -> DataFrame:
    """Ids stored under both key forms whose versions differ (NULL equals NULL)."""
    entries = parse_store_snapshot(store)
    t = totals_entries(entries).select(
        "id",
        F.col("revenue").alias("totals_revenue"),
        F.col("revenue_counted").alias("totals_revenue_counted"),
        F.col("stored_time").alias("_t_time"),
    )
    r = relay_entries(entries).select(
        "id",
        F.col("revenue").alias("relay_revenue"),
        F.col("revenue_counted").alias("relay_revenue_counted"),
        F.col("stored_time").alias("_r_time"),
    )
    same = (
        F.col("totals_revenue").eqNullSafe(F.col("relay_revenue"))
        & F.col("totals_revenue_counted").eqNullSafe(F.col("relay_revenue_counted"))
        & F.col("_t_time").eqNullSafe(F.col("_r_time"))
    )
    return t.join(r, "id").where(~same).select(
        "id", "totals_revenue", "totals_revenue_counted", "relay_revenue", "relay_revenue_counted"
    )


def migrate_store_values(store: DataFrame) -> DataFrame:
    """Every key, with stored orders rewritten as typed JSON and other values unchanged."""
    parsed = parse_store_snapshot(store).select(
        "key",
        wire.typed_order_payload(
            F.col("id"), F.col("revenue"), F.col("revenue_counted"), F.col("stored_time")
        ).alias("_new"),
    )
    joined = store.join(parsed, "key", "left")
    converted = F.col("_new").isNotNull()
    return joined.select(
        "key",
        F.when(converted, F.col("_new")).otherwise(F.col("value")).alias("value"),
        converted.alias("converted"),
    )


def store_entries(current: DataFrame, prefix: str = "") -> DataFrame:
    """Current orders as store rows: key is prefix + id, value the wire payload."""
    return current.select(
        F.concat(F.lit(prefix), F.col("id")).alias("key"),
        wire.order_payload(F.col("id"), F.col("revenue"), F.col("revenue_counted"), F.col("event_time")).alias("value"),
    )


def history_store_drift(history: DataFrame, store: DataFrame) -> DataFrame:
    """Ids whose latest landed version is missing from, or differs in, the totals entries."""
    latest = latest_orders(history).select(
        "id", F.col("revenue").alias("history_revenue"), F.col("revenue_counted").alias("history_counted")
    )
    stored = totals_entries(parse_store_snapshot(store)).select(
        "id", F.col("revenue").alias("store_revenue"), F.col("revenue_counted").alias("store_counted"), F.lit(True).alias("_has")
    )
    joined = latest.join(stored, "id", "left")
    same = F.col("history_revenue").eqNullSafe(F.col("store_revenue")) & F.col("history_counted").eqNullSafe(
        F.col("store_counted")
    )
    status = F.when(F.col("_has").isNull(), F.lit("missing")).when(~same, F.lit("different"))
    return joined.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "id", "status", "history_revenue", "history_counted", "store_revenue", "store_counted"
    )


def upsert_orders(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of versions into the totals entries: the batch's latest version wins."""
    latest = latest_orders(batch).select(
        "id", "revenue", "revenue_counted", "event_time", F.lit("batch").alias("source")
    )
    stored = totals_entries(parse_store_snapshot(store)).select(
        "id", "revenue", "revenue_counted", F.col("stored_time").alias("event_time"), F.lit("store").alias("source")
    )
    kept = stored.join(latest.select("id"), "id", "left_anti")
    return latest.unionByName(kept)


def stored_entry_payloads(merged: DataFrame) -> DataFrame:
    """Store rows (bare key, JSON value) of merged current orders, for writing back."""
    return merged.select(
        F.col("id").alias("key"),
        wire.order_payload(F.col("id"), F.col("revenue"), F.col("revenue_counted"), F.col("event_time")).alias("value"),
    )


def merge_entries(current: DataFrame, rows: DataFrame) -> DataFrame:
    """The store with ``rows`` (key, value) written over it; every other key stays as it is."""
    kept = current.select("key", "value").join(rows.select("key"), "key", "left_anti")
    return rows.select("key", "value").unionByName(kept)


__all__ = [
    "ENTRY_COLUMNS",
    "history_store_drift",
    "merge_entries",
    "migrate_store_values",
    "non_record_keys",
    "parse_store_snapshot",
    "reconcile_saved_totals",
    "seed_totals",
    "store_entries",
    "store_key_conflicts",
    "upsert_orders",
]
