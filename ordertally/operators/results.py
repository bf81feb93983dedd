"""Typing of result-topic payloads: ids, totals, routed orders and batch revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.functions import wire

RESULT_COLUMNS = ["partition", "offset", "arrival", "text", "kind", "id", "total_orders", "total_revenue"]


def _has(doc, *names):
    expr = None
    for n in names:
        present = wire.field(doc, n).isNotNull()
        expr = present if expr is None else (expr & present)
    return expr


def classify_results(envelopes: DataFrame) -> DataFrame:
    """One row per envelope with its text and kind.

    kind is 'id' for a JSON string, 'totals' for an object with total_orders
    and total_revenue, 'order' for one with id, revenue and revenue_counted,
    'batch_revenue' for one with batch_start, revenue_counted and revenue,
    else 'unknown'. Totals accept JSON numbers and numeric strings holding
    whole values.
    """
    wire.keep_last_fields(envelopes.sparkSession)
    texts = envelopes.select(
        "partition", "offset", F.col("timestamp").alias("arrival"), wire.utf8_text(F.col("value")).alias("text")
    )
    docs = texts.withColumn("_doc", wire.parse_document(F.col("text")))
    t = wire.json_type(docs["_doc"])
    is_obj = t.startswith("OBJECT")
    doc = F.col("_doc")
    kind = (
        F.when(t == "STRING", F.lit("id"))
        .when(is_obj & _has(doc, "total_orders", "total_revenue"), F.lit("totals"))
        .when(is_obj & _has(doc, "id", "revenue", "revenue_counted"), F.lit("order"))
        .when(is_obj & _has(doc, "batch_start", "revenue_counted", "revenue"), F.lit("batch_revenue"))
        .otherwise(F.lit("unknown"))
    )
    typed = docs.withColumn("kind", kind)
    totals = F.col("kind") == "totals"
    return typed.select(
        "partition",
        "offset",
        "arrival",
        "text",
        "kind",
        F.when(F.col("kind") == "id", F.try_variant_get(doc, "$", "string")).alias("id"),
        F.when(totals, wire.whole_number_value(wire.field(doc, "total_orders"))).alias("total_orders"),
        F.when(totals, wire.whole_number_value(wire.field(doc, "total_revenue"))).alias("total_revenue"),
    )


def latest_published_totals(classified: DataFrame) -> DataFrame:
    """The last totals message by arrival, partition and offset; no row when there is none."""
    order = F.struct("arrival", "partition", "offset")
    return (
        classified.where(F.col("kind") == "totals")
        .groupBy()
        .agg(
            F.max_by("arrival", order).alias("published_at"),
            F.max_by("total_orders", order).alias("total_orders"),
            F.max_by("total_revenue", order).alias("total_revenue"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") > 0)
        .drop("_n")
    )
