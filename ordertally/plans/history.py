"""Plans over landed orders (``order_history``) and the store snapshot.

Every function takes a SparkSession and the folder that holds the tables, and
returns a DataFrame. Landed orders are de-duplicated first (rows equal in
``seq`` are copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.operators import batch_stats, encode, ledger, store
from ordertally.operators.user_functions import map_records as _map_records
from ordertally.operators.user_functions import reduce_per_batch as _reduce_per_batch
from ordertally.sources import tables


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.order_history(spark, tables_dir)


def _history_with_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed orders as stored. Copies share their seq, so picking each id's highest seq needs no de-duplication."""
    return tables.read_table(spark, tables_dir, "order_history")


def absolute_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders count after all revisions, and the revenue they bring."""
    return ledger.absolute_totals(_history_with_copies(spark, tables_dir))


def latest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last landed version of every order id."""
    return ledger.latest_orders(_history_with_copies(spark, tables_dir)).select(*ledger.ORDER_COLUMNS)


def previous_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed version paired with the version of the same id just before it."""
    prev = ledger.previous_version(_history(spark, tables_dir))
    return prev.select("seq", "id", "prev_seq", "prev_revenue", "prev_revenue_counted")


def _deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.deltas(_history(spark, tables_dir))


def create_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contribution of each order's first version to the all-time totals."""
    return ledger.create_deltas(_deltas(spark, tables_dir))


def update_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retraction of each revised order's old contribution plus its new one."""
    return ledger.update_deltas(_deltas(spark, tables_dir))


def totals_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both all-time totals as they stood after each landed batch."""
    return ledger.totals_history(_deltas(spark, tables_dir))


def apply_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved totals raised and lowered by the deltas of the landed versions."""
    saved = store.seed_totals(tables.store_snapshot(spark, tables_dir))
    return ledger.apply_deltas(saved, _deltas(spark, tables_dir))


def counted_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_stats.counted_count(_history(spark, tables_dir))


def uncounted_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_stats.uncounted_count(_history(spark, tables_dir))


def counted_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_stats.counted_revenue(_history(spark, tables_dir))


def uncounted_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_stats.uncounted_revenue(_history(spark, tables_dir))


def net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_stats.net_revenue(_history(spark, tables_dir))


def head_per_batch(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return batch_stats.head_per_batch(_history(spark, tables_dir), n)


def filter_counted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir).where(F.col("revenue_counted")).select(*ledger.ORDER_COLUMNS)


def filter_uncounted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir).where(~F.col("revenue_counted")).select(*ledger.ORDER_COLUMNS)


def project_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode.project_ids(_history(spark, tables_dir))


def encode_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode.encode_orders(_history(spark, tables_dir))


def format_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode.format_event_time(_history(spark, tables_dir))


def publish_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed orders as wire messages keyed by id (see :mod:`ordertally.sinks.topics` for writing)."""
    return encode.order_messages_out(_history(spark, tables_dir))


def publish_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-time totals after each batch as result-topic JSON payloads."""
    from ordertally.functions.wire import totals_payload

    hist = totals_history(spark, tables_dir)
    return hist.select("batch_id", totals_payload(F.col("total_orders"), F.col("total_revenue")).alias("payload"))


def export_counted_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch's counted revenue as one line of decimal text."""
    sums = batch_stats.counted_revenue(_history(spark, tables_dir))
    return sums.select("batch_id", F.col("counted_revenue").cast("string").alias("line"))


def export_uncounted_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each uncounted order as a wire-payload line, by batch."""
    from ordertally.functions.wire import order_payload

    h = _history(spark, tables_dir).where(~F.col("revenue_counted"))
    return h.select(
        "batch_id",
        "seq",
        order_payload(F.col("id"), F.col("revenue"), F.col("revenue_counted"), F.col("event_time")).alias("line"),
    )


def store_entries(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Current orders as store rows, keyed by bare id (or with a prefix such as 'id:')."""
    return store.store_entries(ledger.latest_orders(_history_with_copies(spark, tables_dir)), prefix)


def map_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Example use of the projection/predicate extension point: counted orders' id and revenue."""
    return _map_records(
        _history(spark, tables_dir),
        ["seq", "id", "revenue", F.col("revenue").cast("string").alias("revenue_text")],
        F.col("revenue_counted"),
    )


def reduce_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Example use of the fold extension point: greatest revenue of each batch, folded in Python."""
    return _reduce_per_batch(_history(spark, tables_dir), "revenue", lambda a, b: a if a >= b else b)


def seed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.seed_totals(tables.store_snapshot(spark, tables_dir))


def parse_store_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.parse_store_snapshot(tables.store_snapshot(spark, tables_dir))


def reconcile_saved_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.reconcile_saved_totals(tables.store_snapshot(spark, tables_dir))


def store_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.store_key_conflicts(tables.store_snapshot(spark, tables_dir))


def migrate_store_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.migrate_store_values(tables.store_snapshot(spark, tables_dir))


def history_store_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.history_store_drift(_history_with_copies(spark, tables_dir), tables.store_snapshot(spark, tables_dir))


def upsert_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.upsert_orders(tables.store_snapshot(spark, tables_dir), _history_with_copies(spark, tables_dir))


def non_record_store_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store keys (other than the saved totals) whose value is not an order record."""
    return store.non_record_keys(tables.store_snapshot(spark, tables_dir))
