"""Plans that run the streaming jobs over stored topics, and the sink plans.

Each function replays a stored topic (a Parquet dataset of envelopes in the
tables folder) through the job's Structured Streaming query with an
``availableNow`` trigger, into a fresh folder under the shared working
folder, and returns the job's result read back from what it wrote. A
production deployment runs the same jobs on Kafka with a processing-time
trigger (see :mod:`ordertally.streaming`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertally.functions import wire
from ordertally.functions.timecols import format_utc_second, parse_wire_time
from ordertally.operators import batch_stats, decode, ledger, store
from ordertally.operators.messages import land_decoded
from ordertally.plans import history as history_plans
from ordertally.plans import messages as message_plans
from ordertally.session import materialize, scratch_path
from ordertally.sinks import files, text, topics
from ordertally.sinks.store import VersionedTable
from ordertally.sources import tables
from ordertally.sources import topics as topic_sources
from ordertally.sinks.console import print_rows
from ordertally.streaming.jobs import BatchAnalytics, BatchHeads, CallerJob, EnvelopeLanding, OrderRelay, ResultConsumer
from ordertally.streaming.ledger import RevisionLedger
from ordertally.streaming.runner import finish, run_to_end
from ordertally.streaming.runner import for_each_batch as start_batches
from ordertally.streaming.state import VERSION_SCHEMA, current_versions, running_totals, stream_versions, version_changes

def _order_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_sources.read_replay(spark, tables.table_path(tables_dir, "order_messages"))


def _run(spark: SparkSession, stream: DataFrame, job, name: str, out: str) -> None:
    run_to_end(stream, job.process, f"{out}/_checkpoint")


# -- the ledger ---------------------------------------------------------------


def run_revision_ledger(
    spark: SparkSession, tables_dir: str, initial_entries: DataFrame | None = None, seed_totals: DataFrame | None = None
) -> RevisionLedger:
    """Replay the order topic through the revision ledger, from an empty store unless entries and totals are given."""
    job = RevisionLedger(spark, scratch_path(spark, "revision-ledger"), initial_entries, seed_totals)
    finish(job.follow(_order_stream(spark, tables_dir), available_now=True))
    return job


def _ledger_on_store(spark: SparkSession, tables_dir: str) -> RevisionLedger:
    """The revision ledger after the whole order topic, started from the store snapshot."""
    snapshot = tables.store_snapshot(spark, tables_dir)
    return run_revision_ledger(
        spark, tables_dir, store.totals_entries(store.parse_store_snapshot(snapshot)), store.seed_totals(snapshot)
    )


def revision_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deployed ledger: all-time totals after each one-second batch of the order stream.

    Rejected messages are quarantined, and the store with the merged orders and totals is saved.
    """
    job = _ledger_on_store(spark, tables_dir)
    finish(job.quarantine_rejects(_order_stream(spark, tables_dir), available_now=True))
    orders = store.stored_entry_payloads(job.current_orders())
    merged = store.merge_entries(tables.store_snapshot(spark, tables_dir), orders)
    store.merge_entries(merged, _totals_entries(job.totals())).write.parquet(f"{job.out}/store")
    return job.batch_totals()


def stream_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create/update rows with signed deltas per message, from the ledger stream with an empty store."""
    return run_revision_ledger(spark, tables_dir).changes().select(
        "partition", "offset", "id", "change", "orders_delta", "revenue_delta"
    )


def _kept_per_batch(rows: DataFrame, mode: str, name: str, schema: str) -> DataFrame:
    """Run a streaming aggregate to the end of its source, keep what each micro-batch gives, and return it with ``micro_batch``."""
    out = scratch_path(rows.sparkSession, name)
    # A repeated micro-batch overwrites its own folder.
    keep = lambda batch, number: batch.write.mode("overwrite").parquet(f"{out}/rows/micro_batch={number}")
    finish(start_batches(rows, keep, f"{out}/_checkpoint", available_now=True, output_mode=mode))
    if not files.exists(rows.sparkSession, f"{out}/rows"):
        return rows.sparkSession.createDataFrame([], schema + ", micro_batch int")
    return rows.sparkSession.read.schema(schema + ", micro_batch int").parquet(f"{out}/rows")


def stream_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-time totals after the whole topic: a streaming sum over the changes that each order's state gives."""
    totals = running_totals(version_changes(stream_versions(_order_stream(spark, tables_dir))))
    names = ("total_orders", "total_revenue")
    kept = _kept_per_batch(totals, "complete", "stream-totals", "total_orders bigint, total_revenue bigint")
    return kept.agg(*(F.coalesce(F.max_by(c, "micro_batch"), F.lit(0)).alias(c) for c in names))


def stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every order. Each micro-batch writes only the orders that it changed."""
    latest = current_versions(stream_versions(_order_stream(spark, tables_dir)))
    kept = _kept_per_batch(latest, "update", "stream-latest", VERSION_SCHEMA)
    newest = Window.partitionBy("id").orderBy(F.desc("micro_batch"))
    return kept.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").select(
        "id", "partition", "offset", "revenue", "revenue_counted", parse_wire_time(F.col("event_text")).alias("event_time")
    )


def backfill_then_follow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay landed history into the ledger's starting state, then follow the order stream from it.

    The history's latest versions become the ledger's starting state, with
    their totals; the stream then continues from the first message, so no
    version is skipped or applied twice at the switch.
    """
    current = ledger.latest_orders(tables.order_history(spark, tables_dir)).select(
        "id", "revenue", "revenue_counted", F.col("event_time").alias("stored_time")
    )
    return run_revision_ledger(spark, tables_dir, current, ledger.totals_of(current)).totals()


def store_after_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole store that the totals job and the relay job leave behind after the order stream.

    Both jobs' entries and the totals come from the same committed changes of
    one decoded stream, so orders and totals always agree. Where a key is due
    to several rules, the totals win, then the key that is an order's id.
    """
    job = _ledger_on_store(spark, tables_dir)
    own = store.stored_entry_payloads(job.current_orders())
    relayed = own.withColumn("key", F.concat(F.lit(store.RELAY_PREFIX), "key"))
    merged = store.merge_entries(tables.store_snapshot(spark, tables_dir), relayed)
    for rows in (own, _totals_entries(job.totals())):
        merged = store.merge_entries(merged, rows)
    return materialize(merged, "shared-store")


def result_topic_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish what the three jobs report as one feed on the result topic: order ids, batch revenue and all-time totals.

    All of it comes from the ledger's committed changes, once the stream has
    caught up, so every second is complete when it is announced. Messages have
    no key. Within a second, ids come first, in arrival order.
    """
    job = _ledger_on_store(spark, tables_dir)
    changes = materialize(job.changes(), "applied-changes")
    no_order = [F.lit(0).cast(kind).alias(name) for name, kind in (("_arrival_us", "bigint"), ("partition", "int"), ("offset", "bigint"))]
    ids = changes.select("batch_start", F.lit("id").alias("kind"), wire.json_quote(F.col("id")).alias("payload"), "_arrival_us", "partition", "offset")
    revenue = batch_stats.batch_revenue_messages(changes).select("batch_start", F.lit("batch_revenue").alias("kind"), "payload", *no_order)
    totals = job.batch_totals().select(
        "batch_start", F.lit("totals").alias("kind"), wire.totals_payload(F.col("total_orders"), F.col("total_revenue")).alias("payload"), *no_order
    )
    # A stored key, though empty, spreads the feed over tasks as for any other topic. A constant would drop out of the shuffle's hash.
    feed = materialize(ids.unionByName(revenue).unionByName(totals).withColumn("key", F.lit(None).cast("binary")), "result-feed")
    rank = F.when(F.col("kind") == "id", 0).when(F.col("kind") == "batch_revenue", 1).otherwise(2)
    # Only the revenue messages of a second need their text to tell which comes first.
    text = F.when(F.col("kind") == "batch_revenue", F.col("payload"))
    topics.publish(
        feed, f"{job.out}/feed", "order-results", F.col("key"), F.col("payload"),
        [F.unix_seconds("batch_start"), rank, F.col("_arrival_us"), F.col("partition"), F.col("offset"), text], 1, landed=True,
    )
    return feed.select("batch_start", "kind", "payload")


# -- other jobs ----------------------------------------------------------------


def order_relay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relay: republish ids, keep 'id:' entries, probe the store; returns the published ids."""
    out = scratch_path(spark, "order-relay")
    job = OrderRelay(spark, out, tables.store_snapshot(spark, tables_dir))
    _run(spark, _order_stream(spark, tables_dir), job, "order-relay", out)
    return job.published()


def batch_analytics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second gross analytics with text exports, result messages and routed orders."""
    out = scratch_path(spark, "batch-analytics")
    job = BatchAnalytics(spark, out)
    _run(spark, _order_stream(spark, tables_dir), job, "batch-analytics", out)
    return job.summary()


def result_consumer_job(spark: SparkSession, tables_dir: str, echo: bool = True) -> DataFrame:
    """Subscribe to the result topic from the earliest message and type every payload."""
    out = scratch_path(spark, "result-consumer")
    job = ResultConsumer(spark, out, echo=echo)
    stream = topic_sources.read_replay(spark, tables.table_path(tables_dir, "result_messages"))
    _run(spark, stream, job, "result-consumer", out)
    return job.typed()


def _landing(spark: SparkSession, stream: DataFrame) -> EnvelopeLanding:
    out = scratch_path(spark, "landing")
    job = EnvelopeLanding(spark, out)
    _run(spark, stream, job, "landing", out)
    return job


def micro_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the order stream partitioned by one-second batch; a retried batch overwrites its partition."""
    return _landing(spark, _order_stream(spark, tables_dir)).by_second()


def read_replay_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every envelope of the order topic from the earliest, once, with a checkpointed position."""
    return _landing(spark, _order_stream(spark, tables_dir)).envelopes()


def read_live_orders(spark: SparkSession, tables_dir: str, start: _dt.datetime | None = None) -> DataFrame:
    """Envelopes arriving strictly after the job's start (default: the first arrival in the topic)."""
    if start is None:
        first_us = tables.order_messages(spark, tables_dir).agg(F.min(F.unix_micros(F.col("timestamp")))).first()[0]
        start = _dt.datetime.fromtimestamp((first_us or 0) / 1_000_000, tz=_dt.timezone.utc)
    out = scratch_path(spark, "live")
    stream = topic_sources.read_live(spark, tables.table_path(tables_dir, "order_messages"), f"{out}/_checkpoint", start=start)
    job = EnvelopeLanding(spark, out)
    _run(spark, stream, job, "live", out)
    return job.envelopes()


def _decoded_outcomes(batch: DataFrame, batch_id: int) -> DataFrame:
    decoded = decode.decode_orders(batch.distinct())
    return decoded.groupBy(F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("outcome")).agg(
        F.count(F.lit(1)).cast("bigint").alias("messages")
    )


def for_each_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Example caller job on each micro-batch of the order stream: envelopes per decoding outcome."""
    out = scratch_path(spark, "for-each-batch")
    job = CallerJob(spark, out, _decoded_outcomes)
    _run(spark, _order_stream(spark, tables_dir), job, "for-each-batch", out)
    return job.output()


# -- sinks ---------------------------------------------------------------------


def archive_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive raw payloads as text, one folder per arrival second; returns the archived lines."""
    lines = materialize(message_plans.archive_raw(spark, tables_dir), "raw-lines")
    named = lines.withColumn("batch", format_utc_second(F.col("batch_start")))
    text.write_text_by_batch(named, scratch_path(spark, "raw-archive"), "batch", order=["partition", "offset"])
    return lines


def export_counted_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch's counted revenue as one text file per batch folder; returns the lines."""
    lines = history_plans.export_counted_revenue(spark, tables_dir)
    text.write_text_by_batch(lines, scratch_path(spark, "counted-revenue"), "batch_id")
    return lines


def export_uncounted_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncounted orders as wire-payload text, one folder per batch; returns the lines."""
    lines = materialize(history_plans.export_uncounted_orders(spark, tables_dir), "uncounted-lines")
    text.write_text_by_batch(lines, scratch_path(spark, "uncounted-orders"), "batch_id", order=["seq"])
    return lines


def publish_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed orders published to an order topic keyed by id, each id's versions in seq order."""
    out = history_plans.publish_orders(spark, tables_dir)
    topics.publish(out, scratch_path(spark, "order-topic"), "order-events", F.col("key"), F.col("value"), [F.col("seq")])
    return out


def publish_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals after each landed batch published as JSON messages on a result topic."""
    out = history_plans.publish_totals(spark, tables_dir)
    topics.publish(out, scratch_path(spark, "result-topic"), "order-results", F.lit(None).cast("binary"), F.col("payload"), [F.col("batch_id")], 1)
    return out


def publish_batch_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted and uncounted revenue per arrival second, published on a result topic."""
    out = message_plans.publish_batch_revenue(spark, tables_dir)
    topics.publish(
        out, scratch_path(spark, "result-topic"), "order-results", F.lit(None).cast("binary"), F.col("payload"),
        [F.col("batch_start"), F.col("revenue_counted")], 1,
    )
    return out


def route_counted(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = message_plans.route_counted(spark, tables_dir)
    topics.publish(out, scratch_path(spark, "counted-topic"), "counted-orders", F.col("key"), F.col("payload"), [F.col("partition"), F.col("offset")])
    return out


def route_uncounted(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = message_plans.route_uncounted(spark, tables_dir)
    topics.publish(out, scratch_path(spark, "uncounted-topic"), "uncounted-orders", F.col("key"), F.col("payload"), [F.col("partition"), F.col("offset")])
    return out


def _merge_into_store(spark: SparkSession, tables_dir: str, rows: DataFrame, path: str | None, batch_id: int) -> None:
    """Write rows into the key-value store at ``path``, which starts as the store snapshot."""
    target = VersionedTable(spark, path or scratch_path(spark, "kv-store"))
    if target.commit_for_batch(batch_id) is None:
        current = tables.store_snapshot(spark, tables_dir) if target.latest() is None else target.read("key string, value string")
        target.commit(store.merge_entries(current, rows), batch_id)


def store_entries(
    spark: SparkSession, tables_dir: str, prefix: str = "", store_path: str | None = None, batch_id: int = 0
) -> DataFrame:
    """Current orders as store rows, written into the store over existing keys."""
    rows = materialize(history_plans.store_entries(spark, tables_dir, prefix), "store-rows")
    _merge_into_store(spark, tables_dir, rows, store_path, batch_id)
    return rows


def upsert_orders(spark: SparkSession, tables_dir: str, store_path: str | None = None, batch_id: int = 0) -> DataFrame:
    """Merge landed orders into the store's current orders; the store keeps all its other keys.

    Merging the same batch id into the same store again changes nothing.
    """
    merged = materialize(history_plans.upsert_orders(spark, tables_dir), "merged-orders")
    rows = store.stored_entry_payloads(merged.where(F.col("source") == "batch"))
    _merge_into_store(spark, tables_dir, rows, store_path, batch_id)
    return merged


def _totals_entries(totals: DataFrame) -> DataFrame:
    """Totals (one row) as the two store entries that save them."""
    return totals.select(
        F.explode(
            F.array(
                F.struct(F.lit(store.TOTAL_ORDERS_KEY).alias("key"), F.col("total_orders").cast("string").alias("value")),
                F.struct(F.lit(store.TOTAL_REVENUE_KEY).alias("key"), F.col("total_revenue").cast("string").alias("value")),
            )
        ).alias("kv")
    ).select("kv.key", "kv.value")


def decode_orders(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Decode the order topic; rejected envelopes go to a quarantine table with raw value and reason.

    With ``strict=True`` the first rejected envelope raises instead.
    """
    decoded = land_decoded(tables.read_table(spark, tables_dir, "order_messages"))
    if strict:
        decode.raise_on_reject(decoded)
    decoded.where(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "arrival", F.col("raw_key").alias("key"), F.col("raw_value").alias("value"), "reject_reason"
    ).write.parquet(scratch_path(spark, "quarantine"))
    return decoded.select(*decode.DECODED_COLUMNS)


def parse_store_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed current-order entries, written as a table, with a report of keys whose value is not a record."""
    snapshot = tables.store_snapshot(spark, tables_dir)
    out = scratch_path(spark, "store-entries")
    store.parse_store_snapshot(snapshot).write.parquet(f"{out}/entries")
    store.non_record_keys(snapshot).write.parquet(f"{out}/not_records")
    return spark.read.parquet(f"{out}/entries")


def latest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last landed version of every order, written as the current-order table."""
    target = VersionedTable(spark, scratch_path(spark, "current-orders"))
    target.commit(history_plans.latest_orders(spark, tables_dir), 0)
    return target.read(
        "seq bigint, batch_id bigint, id string, revenue bigint, revenue_counted boolean, event_time timestamp_ntz"
    )


def migrate_store_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored orders rewritten as typed JSON, committed as a new store version."""
    target = VersionedTable(spark, scratch_path(spark, "migrated-store"))
    target.commit(history_plans.migrate_store_values(spark, tables_dir), 0)
    return target.read("key string, value string, converted boolean")


def apply_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New saved totals from the landed deltas, saved as the store's totals keys."""
    totals = materialize(history_plans.apply_deltas(spark, tables_dir), "new-totals")
    saved = _totals_entries(totals)
    VersionedTable(spark, scratch_path(spark, "saved-totals")).commit(saved, 0)
    return totals


def head_per_batch(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` landed events of each batch, printed (from the executors) and returned."""
    heads = materialize(history_plans.head_per_batch(spark, tables_dir, n), "batch-heads")
    print_rows(heads.orderBy("batch_id", "position"))
    return heads


def stream_batch_heads(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Replay the order topic and print the first ``n`` messages of each one-second batch as it completes."""
    out = scratch_path(spark, "batch-heads")
    job = BatchHeads(spark, out, n)
    _run(spark, _order_stream(spark, tables_dir), job, "batch-heads", out)
    return job.heads()
