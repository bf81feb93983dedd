"""Accepted order messages in arrival order, and the per-message ledger over them.

Arrival order is (envelope timestamp, partition, offset). The order columns
handed to the sequence operators are integers: epoch microseconds of the
arrival, then partition and offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertally.operators.decode import accepted, decode_envelopes
from ordertally.operators.joins import skew_aware_join
from ordertally.operators.ledger import change_deltas, totals_of
from ordertally.operators.sequence import KeySplits, plan_key_splits, with_previous
from ordertally.session import default_parallelism, materialize

ARRIVAL_ORDER = ["_arrival_us", "partition", "offset"]


MESSAGE_COLUMNS = ["partition", "offset", "arrival", "id", "revenue", "revenue_counted", "event_time", "_arrival_us"]


def accepted_messages(envelopes: DataFrame) -> DataFrame:
    """Accepted decoded messages with an integer arrival-order column ``_arrival_us``."""
    return with_arrival_order(accepted(decode_envelopes(envelopes)))


def with_arrival_order(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("_arrival_us", F.unix_micros(F.col("arrival"))).select(*MESSAGE_COLUMNS)


def land_decoded(envelopes: DataFrame) -> DataFrame:
    """Decode every envelope once and store the typed rows (with reject reasons) in the working folder.

    Copies of an envelope are exact, so they decode to identical rows; the
    copies are removed after decoding, which shuffles the compact typed rows
    instead of the raw payloads (raw bytes are kept for rejected rows only,
    for the quarantine). Filters on the stored table read typed columns with
    pushdown; on the unstored plan the optimizer would inline the JSON
    decoding into every filter condition and decode each payload several times.
    """
    cores = default_parallelism(envelopes.sparkSession)
    if envelopes.rdd.getNumPartitions() < cores:
        # Too few input splits to keep every core decoding (small or unsplittable files).
        envelopes = envelopes.repartition(cores)
    decoded = decode_envelopes(envelopes).select(
        "partition", "offset", "arrival", "id", "revenue", "revenue_counted", "event_time", "reject_reason",
        F.when(F.col("reject_reason").isNotNull(), F.col("key")).alias("raw_key"),
        F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("raw_value"),
    )
    return materialize(decoded.distinct(), "decoded-messages")


def land_accepted_messages(envelopes: DataFrame) -> DataFrame:
    """Accepted messages from the stored decoded table."""
    return with_arrival_order(accepted(land_decoded(envelopes)))


def message_splits(messages: DataFrame) -> KeySplits:
    return plan_key_splits(messages, ["id"], ARRIVAL_ORDER)


def with_previous_message(messages: DataFrame, splits: KeySplits | None = None, landed: bool = False) -> DataFrame:
    """Each message with revenue and flag of the same id's preceding message (``has_previous``)."""
    return with_previous(
        messages, ["id"], ARRIVAL_ORDER, ["revenue", "revenue_counted"], splits=splits, landed=landed
    )


def first_messages(messages: DataFrame) -> DataFrame:
    """The first message of every id; a partial group limit runs before the shuffle."""
    w = Window.partitionBy("id").orderBy(*ARRIVAL_ORDER)
    return messages.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_messages(messages: DataFrame) -> DataFrame:
    """The last message of every id."""
    w = Window.partitionBy("id").orderBy(*[F.col(c).desc() for c in ARRIVAL_ORDER])
    return messages.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def lookup_previous(
    messages: DataFrame, totals_store: DataFrame, splits: KeySplits | None = None, landed: bool = False
) -> DataFrame:
    """Attach the version each message replaces: the preceding message, else the stored entry.

    Only first messages (at most one per id) are joined with the store, so the
    join is on unique keys and a hot id never meets the store in one task.
    """
    prev = with_previous_message(messages, splits, landed)
    inner = prev.where(F.col("has_previous")).select(
        "partition", "offset", "id", "arrival", "_arrival_us", "revenue", "revenue_counted",
        F.lit("message").alias("prev_source"), "prev_revenue", "prev_revenue_counted",
    )
    firsts = prev.where(~F.col("has_previous")).drop("prev_revenue", "prev_revenue_counted", "has_previous")
    stored = totals_store.select(
        "id",
        F.lit("store").alias("prev_source"),
        F.col("revenue").alias("prev_revenue"),
        F.col("revenue_counted").alias("prev_revenue_counted"),
    )
    from_store = firsts.join(stored, "id", "left").select(
        "partition", "offset", "id", "arrival", "_arrival_us", "revenue", "revenue_counted",
        "prev_source", "prev_revenue", "prev_revenue_counted",
    )
    return inner.unionByName(from_store)


def message_changes(
    messages: DataFrame,
    totals_store: DataFrame | None = None,
    splits: KeySplits | None = None,
    landed: bool = False,
) -> DataFrame:
    """Create/update rows with signed deltas, one per message.

    With a store of current orders, an id's first message retracts the stored
    version (a NULL flag or revenue there contributes nothing); without one,
    the store is empty and first messages are creates.
    """
    if totals_store is None:
        return change_deltas(with_previous_message(messages, splits, landed))
    looked = lookup_previous(messages, totals_store, splits, landed)
    return change_deltas(
        looked.withColumn("has_previous", F.col("prev_source").isNotNull()).withColumn(
            "prev_revenue_counted",
            F.when(F.col("prev_revenue").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("prev_revenue_counted")),
        )
    ).withColumn("change", F.when(F.col("prev_source") == "message", F.lit("update")).otherwise(F.col("change")))


def new_orders(messages: DataFrame, totals_store: DataFrame) -> DataFrame:
    """First message of every id the store does not hold."""
    return first_messages(messages).join(totals_store.select("id"), "id", "left_anti")


def updated_orders(messages: DataFrame, totals_store: DataFrame) -> DataFrame:
    """Every message that new_orders does not return; joined on the unique envelope coordinates."""
    created = new_orders(messages, totals_store).select("partition", "offset")
    return messages.join(created, ["partition", "offset"], "left_anti")


def probe_existing(messages: DataFrame, store: DataFrame) -> DataFrame:
    """Whether the relay key 'id:' + id exists in the store, with its raw value."""
    keyed = messages.withColumn("_store_key", F.concat(F.lit("id:"), F.col("id")))
    lookup = store.select(F.col("key").alias("_store_key"), F.col("value").alias("stored_value"))
    joined = skew_aware_join(keyed, lookup, ["_store_key"], "left")
    return joined.select(
        "partition", "offset", "id", F.col("stored_value").isNotNull().alias("exists"), "stored_value"
    )


def stream_totals_of(messages: DataFrame) -> DataFrame:
    """Totals of the ids' last messages; the last message comes from a partial group limit."""
    return totals_of(latest_messages(messages))


__all__ = [
    "ARRIVAL_ORDER",
    "accepted_messages",
    "first_messages",
    "latest_messages",
    "lookup_previous",
    "message_changes",
    "message_splits",
    "new_orders",
    "probe_existing",
    "stream_totals_of",
    "updated_orders",
    "with_previous_message",
]
