"""Plans over the order topic as stored (``order_messages``), commits and the result topic.

Envelopes are de-duplicated first (copies of one topic, partition and offset
count once); "accepted messages" are those that decode without a reject
reason, in arrival order (timestamp, partition, offset).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.functions.timecols import utc_second
from ordertally.operators import applied, batch_stats, decode, encode, ledger, messages, profiling, results, revisions, store, topic_health
from ordertally.session import materialize
from ordertally.sources import feeds, tables

BATCH_COLUMNS = ["batch_start"]


def _envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.order_messages(spark, tables_dir)


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages, decoded once, copies removed, and landed in the working folder."""
    return messages.land_accepted_messages(tables.read_table(spark, tables_dir, "order_messages"))


def _totals_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.totals_entries(store.parse_store_snapshot(tables.store_snapshot(spark, tables_dir)))


def decode_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order rows with a reject reason for every unusable message."""
    return decode.decode_orders(_envelopes(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.reject_summary(decode.decode_orders(_envelopes(spark, tables_dir)))


def payload_field_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.payload_field_census(_envelopes(spark, tables_dir))


def late_events(spark: SparkSession, tables_dir: str, threshold_seconds: int = 60) -> DataFrame:
    return profiling.late_events(_accepted(spark, tables_dir), threshold_seconds)


def lookalike_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = _accepted(spark, tables_dir).select("id").unionByName(
        tables.read_table(spark, tables_dir, "order_history").select("id")
    )
    return profiling.lookalike_ids(ids)


def revision_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.revision_profile(_accepted(spark, tables_dir), landed=True)


def stream_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create/update rows with signed deltas per accepted message, from an empty store."""
    return messages.message_changes(_accepted(spark, tables_dir), landed=True).select(
        "partition", "offset", "id", "change", "orders_delta", "revenue_delta"
    )


def daily_revenue_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.daily_revenue_movement(messages.message_changes(_accepted(spark, tables_dir), landed=True))


def hot_order_ids(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return profiling.hot_order_ids(_accepted(spark, tables_dir), k)


def approx_distinct_orders_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_distinct_orders_per_hour(_accepted(spark, tables_dir))


def approx_revenue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_revenue_quantiles(_accepted(spark, tables_dir))


def project_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.project_revenue(_envelopes(spark, tables_dir))


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_payloads(tables.read_table(spark, tables_dir, "result_messages"))


def stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every order id, by arrival order."""
    return messages.latest_messages(_accepted(spark, tables_dir)).select(
        "id", "partition", "offset", "revenue", "revenue_counted", "event_time"
    )


def stream_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.stream_totals_of(_accepted(spark, tables_dir))


def lookup_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.lookup_previous(_accepted(spark, tables_dir), _totals_store(spark, tables_dir), landed=True).select(
        "partition", "offset", "id", "prev_source", "prev_revenue", "prev_revenue_counted"
    )


def new_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.new_orders(_accepted(spark, tables_dir), _totals_store(spark, tables_dir)).select(
        "partition", "offset", "id", "revenue", "revenue_counted"
    )


def updated_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.updated_orders(_accepted(spark, tables_dir), _totals_store(spark, tables_dir)).select(
        "partition", "offset", "id", "revenue", "revenue_counted"
    )


def probe_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.probe_existing(_accepted(spark, tables_dir), tables.store_snapshot(spark, tables_dir))


def route_counted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode.routed_orders(_accepted(spark, tables_dir), counted=True)


def route_uncounted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode.routed_orders(_accepted(spark, tables_dir), counted=False)


def publish_batch_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _accepted(spark, tables_dir).withColumn("batch_start", utc_second(F.col("arrival")))
    return batch_stats.batch_revenue_messages(events)


def micro_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes numbered by their one-second arrival batch."""
    env = _envelopes(spark, tables_dir)
    return env.select(
        "partition",
        "offset",
        utc_second(F.col("timestamp")).alias("batch_start"),
        F.unix_seconds(F.col("timestamp")).alias("batch_id"),
        "key",
        "value",
    )


def archive_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw payload lines by one-second batch, invalid UTF-8 replaced, nothing decoded."""
    from ordertally.functions.wire import utf8_text_lenient

    env = _envelopes(spark, tables_dir).where(F.col("value").isNotNull())
    return env.select(
        utc_second(F.col("timestamp")).alias("batch_start"),
        "partition",
        "offset",
        utf8_text_lenient(F.col("value")).alias("line"),
    )


def read_replay_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    env = _envelopes(spark, tables_dir)
    return env.select("partition", "offset", F.col("timestamp").alias("arrival"), "key", "value")


def read_live_orders(spark: SparkSession, tables_dir: str, start: _dt.datetime | None = None) -> DataFrame:
    """Envelopes that arrived strictly after ``start``.

    Without a start, the job is taken to have started at the first arrival in
    the table, so the backlog is that first instant only.
    """
    env = _envelopes(spark, tables_dir)
    if start is None:
        first_us = env.agg(F.min(F.unix_micros(F.col("timestamp")))).first()[0]
        bound = F.timestamp_micros(F.lit(first_us if first_us is not None else 0))
    else:
        bound = F.lit(start)
    return env.where(F.col("timestamp") > bound).select(
        "partition", "offset", F.col("timestamp").alias("arrival"), "key", "value"
    )


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_health.duplicate_deliveries(_envelopes(spark, tables_dir))


def envelope_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_health.envelope_integrity(tables.read_table(spark, tables_dir, "order_messages"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_health.consumer_lag(_envelopes(spark, tables_dir), tables.offset_commits(spark, tables_dir))


def commit_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_health.commit_rewinds(tables.offset_commits(spark, tables_dir))


def resume_from_commits(spark: SparkSession, tables_dir: str, group_id: str = "totals-job") -> DataFrame:
    return topic_health.resume_from_commits(
        tables.read_table(spark, tables_dir, "order_messages").select("topic", "partition", "offset"),
        tables.offset_commits(spark, tables_dir), group_id,
    ).distinct().select("partition", "offset")


def result_consumer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.classify_results(tables.result_messages(spark, tables_dir))


def latest_published_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.latest_published_totals(results.classify_results(tables.result_messages(spark, tables_dir)))


def events_feed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship totals over the shared events table read as a revisable order feed.

    Versions of an id order by event id, then counted after uncounted, then
    by revenue; the last one wins.
    """
    orders = feeds.events_as_orders(tables.read_table(spark, tables_dir, "events"))
    latest = ledger.latest_orders(
        orders.withColumn("_counted_rank", F.col("revenue_counted").cast("int")),
        order=("seq", "_counted_rank", "revenue"),
    )
    return ledger.totals_of(latest)


def orders_feed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship totals over the shared orders table, an order feed without revisions."""
    return ledger.totals_of(feeds.orders_as_orders(tables.read_table(spark, tables_dir, "orders")))


def batch_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second gross analytics over accepted messages (the table form of the analytics job)."""
    events = _accepted(spark, tables_dir).withColumn("batch_start", utc_second(F.col("arrival")))
    return batch_stats.batch_summary(events, "batch_start")


def revision_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals after each one-second batch, seeded from and retracting against the store."""
    accepted = _accepted(spark, tables_dir)
    changes = messages.message_changes(accepted, _totals_store(spark, tables_dir), landed=True).withColumn(
        "batch_start", utc_second(F.col("arrival"))
    )
    seed = store.seed_totals(tables.store_snapshot(spark, tables_dir))
    return ledger.totals_history(changes, "batch_start", start=seed)


def relay_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted message's id as the JSON string the relay publishes."""
    return encode.id_messages(_accepted(spark, tables_dir))


def backfill_then_follow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals over landed history followed by live messages; the last version of each id wins."""
    history = ledger.latest_orders(tables.order_history(spark, tables_dir)).select(
        "id", "revenue", "revenue_counted", F.lit(0).alias("_src")
    )
    live = messages.latest_messages(_accepted(spark, tables_dir)).select(
        "id", "revenue", "revenue_counted", F.lit(1).alias("_src")
    )
    both = history.unionByName(live)
    current = both.groupBy("id").agg(
        F.max_by("revenue", "_src").alias("revenue"), F.max_by("revenue_counted", "_src").alias("revenue_counted")
    )
    return ledger.totals_of(current)


def quarantine_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected order envelopes with their raw key and value and the reason, for producers to fix."""
    decoded = messages.land_decoded(tables.read_table(spark, tables_dir, "order_messages"))
    return decoded.where(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "arrival", F.col("raw_key").alias("key"), F.col("raw_value").alias("value"), "reject_reason"
    )


def ledger_changes_late(spark: SparkSession, tables_dir: str, group_id: str = "totals-job") -> DataFrame:
    """Messages that the ledger received after it had applied a newer version of their order."""
    commits = tables.offset_commits(spark, tables_dir)
    return applied.changes_applied_late(applied.with_applied_at(_accepted(spark, tables_dir), commits, group_id))


def store_version_history(spark: SparkSession, tables_dir: str, group_id: str = "totals-job") -> DataFrame:
    """Every commit of the current-order store with the totals it carried."""
    commits = tables.offset_commits(spark, tables_dir)
    return applied.version_history(
        applied.with_applied_at(_accepted(spark, tables_dir), commits, group_id), commits, group_id
    )


def stale_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer retries that arrived after a newer version and put their order back to an older one."""
    decoded = decode.accepted(decode.decode_envelopes(tables.read_table(spark, tables_dir, "order_messages")))
    found = decoded.select(
        "partition", "offset", "id", "revenue", "revenue_counted", F.unix_micros("arrival").alias("_arrival_us"),
        revisions.delivery_digest(F.col("key"), F.col("value")).alias("delivery"),
    )
    return revisions.stale_redeliveries(materialize(found.distinct(), "deliveries"))


def cohort_revenue_development(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the revenue of the orders first seen on each day develops as revisions arrive."""
    return revisions.cohort_revenue_development(_accepted(spark, tables_dir))


def order_state_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of validity of every order's state, to look up orders and totals as they stood at any moment."""
    return revisions.order_state_periods(_accepted(spark, tables_dir))


def partition_race_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose final share of the totals depends on the order in which topic partitions are read."""
    return revisions.partition_race_orders(_accepted(spark, tables_dir))
