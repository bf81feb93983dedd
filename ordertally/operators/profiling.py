"""Profiles of the order stream for producers and operators of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertally.functions import wire
from ordertally.functions.timecols import ntz_epoch_micros, utc_date, utc_hour
from ordertally.operators.messages import latest_messages, with_previous_message


def reject_summary(decoded: DataFrame) -> DataFrame:
    """Envelopes per arrival hour and outcome ('accepted' or the reject reason)."""
    return (
        decoded.select(
            utc_hour(F.col("arrival")).alias("hour"),
            F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("outcome"),
        )
        .groupBy("hour", "outcome")
        .agg(F.count(F.lit(1)).cast("bigint").alias("messages"))
    )


def payload_field_census(envelopes: DataFrame) -> DataFrame:
    """Top-level fields of JSON-object payloads and the JSON types of their values."""
    wire.keep_last_fields(envelopes.sparkSession)
    docs = envelopes.select(wire.parse_object(wire.utf8_text(F.col("value"))).alias("_doc")).where(
        F.col("_doc").isNotNull()
    )
    fields = docs.select(F.explode(F.try_variant_get(F.col("_doc"), "$", "map<string,variant>")).alias("field", "_v"))
    kind = wire.json_kind(F.col("_v"))
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.count_if(kind == "string").cast("bigint").alias("string_values"),
        F.count_if(kind == "number").cast("bigint").alias("number_values"),
        F.count_if(kind == "boolean").cast("bigint").alias("boolean_values"),
        F.count_if(kind == "null").cast("bigint").alias("null_values"),
        F.count_if(kind == "other").cast("bigint").alias("other_values"),
    )


def late_events(messages: DataFrame, threshold_seconds: int = 60) -> DataFrame:
    """Messages whose event time (read as UTC) lies more than the threshold before arrival."""
    arrival_us = F.unix_micros(F.col("arrival"))
    event_us = ntz_epoch_micros(F.col("event_time"))
    diff = arrival_us - event_us
    lag = ((diff - F.pmod(diff, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")
    return (
        messages.where(F.col("event_time").isNotNull())
        .withColumn("lag_seconds", lag)
        .where(F.col("lag_seconds") > F.lit(threshold_seconds))
        .select("partition", "offset", "id", "event_time", "arrival", "lag_seconds")
    )


def lookalike_ids(ids: DataFrame) -> DataFrame:
    """Digit-only ids that differ only by leading zeros, with their canonical text."""
    digits = ids.select("id").where(F.col("id").rlike(r"^[0-9]+\z")).distinct()
    canon = digits.withColumn("canonical", F.regexp_replace(F.col("id"), r"^0+(?=[0-9])", ""))
    w = Window.partitionBy("canonical")
    return (
        canon.withColumn("variants", F.count(F.lit(1)).over(w).cast("bigint"))
        .where(F.col("variants") >= 2)
        .select("id", "canonical", "variants")
    )


def revision_profile(messages: DataFrame, landed: bool = False) -> DataFrame:
    """Per id: versions, first and last arrival, flag flips and the final state.

    Counts and arrival bounds are a hash aggregation; the final state comes
    from each id's last message (a partial group limit ahead of the shuffle);
    both have one row per id, so joining them is free of key skew.
    """
    prev = with_previous_message(messages, landed=landed)
    flips = F.col("has_previous") & ~F.col("revenue_counted").eqNullSafe(F.col("prev_revenue_counted"))
    stats = prev.groupBy("id").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
        F.count_if(flips).cast("bigint").alias("flag_changes"),
    )
    final = latest_messages(messages).select(
        "id", F.col("revenue").alias("final_revenue"), F.col("revenue_counted").alias("final_counted")
    )
    return stats.join(final, "id").select(
        "id", "versions", "first_arrival", "last_arrival", "flag_changes", "final_revenue", "final_counted"
    )


def hot_order_ids(messages: DataFrame, k: int = 10) -> DataFrame:
    """The k ids with the most messages (ties by id in byte order), with their rank."""
    counts = messages.groupBy("id").agg(F.count(F.lit(1)).cast("bigint").alias("versions"))
    top = counts.orderBy(F.col("versions").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("versions").desc(), F.col("id").asc())
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def approx_distinct_orders_per_hour(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per arrival hour (relative error ``rsd``)."""
    return (
        messages.groupBy(utc_hour(F.col("arrival")).alias("hour"))
        .agg(F.approx_count_distinct("id", rsd).alias("_n"))
        .select("hour", F.greatest(F.col("_n"), F.lit(1)).cast("bigint").alias("distinct_ids"))
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_revenue_quantiles(messages: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of revenue over current counted orders, rank error at most N / accuracy."""
    current = latest_messages(messages).where(F.col("revenue_counted"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = current.agg(F.percentile_approx("revenue", qs, accuracy).alias("_v"))
    return (
        agg.select(F.arrays_zip(qs.alias("q"), F.col("_v").alias("revenue")).alias("_z"))
        .select(F.explode("_z").alias("_e"))
        .select(F.col("_e.q").alias("q"), F.col("_e.revenue").cast("bigint").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )


def daily_revenue_movement(changes: DataFrame) -> DataFrame:
    """Each UTC arrival day's revenue added and retracted by revisions, and net movements."""
    d = F.col("revenue_delta")
    return (
        changes.groupBy(utc_date(F.col("arrival")).alias("day"))
        .agg(
            F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0)).cast("bigint").alias("added_revenue"),
            F.coalesce(-F.sum(F.when(d < 0, d)), F.lit(0)).cast("bigint").alias("retracted_revenue"),
            F.sum("orders_delta").cast("bigint").alias("net_orders"),
        )
        .select(
            "day",
            "added_revenue",
            "retracted_revenue",
            (F.col("added_revenue") - F.col("retracted_revenue")).alias("net_revenue"),
            "net_orders",
        )
    )
