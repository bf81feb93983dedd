"""Decoding of order-topic envelopes into typed order rows.

Every envelope yields exactly one row. The first failing check names the
``reject_reason``, in this order:

* ``corrupt_message``: value NULL, empty, not valid UTF-8, or not one JSON object;
* ``missing_id``: id absent, null, empty, or not a string or integer;
* ``bad_revenue``: revenue not a JSON integer or a string of optional '-' and
  ASCII digits that fits 64 bits;
* ``bad_flag``: revenue_counted not JSON true/false nor exactly 'True',
  'False', 'true' or 'false'.

Accepted rows have a NULL reason; rejected rows have NULL order fields. The
event time is the ``timestamp`` field when it is exactly a valid
'YYYY-MM-DD HH:MM:SS', else NULL, since no total depends on it. Other fields
are ignored; of a repeated field the last one holds. All of it runs as JVM expressions over Spark's VARIANT type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.functions import wire
from ordertally.functions.timecols import parse_wire_time

DECODED_COLUMNS = [
    "partition",
    "offset",
    "arrival",
    "id",
    "revenue",
    "revenue_counted",
    "event_time",
    "reject_reason",
]

# Reject reasons, in the order the checks run.
REJECT_REASONS = ("corrupt_message", "missing_id", "bad_revenue", "bad_flag")


class RejectedMessageError(ValueError):
    """Raised in strict mode for the first envelope that cannot be decoded."""


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Decode envelopes, keeping the raw key, value and topic next to the decoded columns."""
    wire.keep_last_fields(envelopes.sparkSession)
    texts = envelopes.select(
        "key", "value", "topic", "partition", "offset", F.col("timestamp").alias("arrival"), wire.utf8_text(F.col("value")).alias("_text")
    )
    doc = F.col("_doc")
    typed = wire.computed_once(
        wire.computed_once(texts, _doc=wire.parse_object(F.col("_text"))),
        _id=wire.id_value(wire.field(doc, "id"), F.get_json_object("_text", "$.id")),
        _revenue=wire.integer_field(doc, "revenue"),
        _flag=wire.flag_text_value(wire.field_text(doc, "revenue_counted")),
        _time=parse_wire_time(wire.field_text(doc, "timestamp")),
    )
    reason = (
        F.when(F.col("_doc").isNull(), F.lit("corrupt_message"))
        .when(F.col("_id").isNull() | (F.col("_id") == ""), F.lit("missing_id"))
        .when(F.col("_revenue").isNull(), F.lit("bad_revenue"))
        .when(F.col("_flag").isNull(), F.lit("bad_flag"))
    )
    with_reason = typed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return with_reason.select(
        "key", "value", "topic", "partition", "offset", "arrival",
        F.when(ok, F.col("_id")).alias("id"),
        F.when(ok, F.col("_revenue")).alias("revenue"),
        F.when(ok, F.col("_flag")).alias("revenue_counted"),
        F.when(ok, F.col("_time")).alias("event_time"),
        "reject_reason",
    )


def decode_orders(envelopes: DataFrame, strict: bool = False) -> DataFrame:
    """Typed order rows, one per envelope, with a reject reason for unusable ones.

    With ``strict=True`` the first rejected envelope (in arrival order) raises
    :class:`RejectedMessageError` instead.
    """
    decoded = decode_envelopes(envelopes)
    if strict:
        raise_on_reject(decoded)
    return decoded.select(*DECODED_COLUMNS)


def raise_on_reject(decoded: DataFrame) -> None:
    first = (
        decoded.where(F.col("reject_reason").isNotNull())
        .orderBy("arrival", "partition", "offset")
        .select("partition", "offset", "reject_reason")
        .limit(1)
        .collect()
    )
    if first:
        r = first[0]
        raise RejectedMessageError(
            f"message at partition {r['partition']} offset {r['offset']} rejected: {r['reject_reason']}"
        )


def accepted(decoded: DataFrame) -> DataFrame:
    """Accepted order rows only."""
    return decoded.where(F.col("reject_reason").isNull())


def quarantine(decoded: DataFrame) -> DataFrame:
    """Rejected envelopes with their raw value and reason, for a quarantine table."""
    return decoded.where(F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", "arrival", "key", "value", "reject_reason"
    )


def project_revenue(envelopes: DataFrame) -> DataFrame:
    """Revenue field of every envelope that holds a JSON object, whatever the other fields hold."""
    wire.keep_last_fields(envelopes.sparkSession)
    doc = envelopes.select(
        "partition", "offset", wire.parse_object(wire.utf8_text(F.col("value"))).alias("_doc")
    ).where(F.col("_doc").isNotNull())
    return doc.select(
        "partition", "offset", wire.integer_field(F.col("_doc"), "revenue").alias("revenue")
    )


def decode_payloads(envelopes: DataFrame) -> DataFrame:
    """Values as exact UTF-8 text; NULL when NULL or not valid UTF-8, '' for an empty value."""
    return envelopes.select("partition", "offset", wire.utf8_text(F.col("value")).alias("text"))
