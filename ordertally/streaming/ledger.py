"""The revision ledger as a stream: exact all-time totals over revisable orders.

Spark's keyed state holds every order's versions (see
:mod:`ordertally.streaming.state`) and turns the messages of a micro-batch into
change rows. Those rows are all that a micro-batch writes about orders and
totals, and a commit file written last makes them count. The current orders,
the totals after each arrival second and the store's contents are read from the
committed rows, so they agree with each other whatever write a crash interrupts,
and what is written follows the orders that changed.

A message older than the versions that the state keeps is placed by means of
the recorded changes of its order.

When the checkpoint is lost, the job starts a new run. The versions that earlier
runs recorded are read again before the topic, so messages that the topic no longer
holds still count, and those that it still holds count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertally.functions import wire
from ordertally.functions.timecols import parse_wire_time, utc_second
from ordertally.operators.decode import decode_envelopes
from ordertally.operators.ledger import totals_history
from ordertally.operators.messages import message_changes
from ordertally.session import materialize
from ordertally.sinks import files, topics
from ordertally.streaming.runner import for_each_batch
from ordertally.streaming.runs import RUN_LENGTH, checkpoint_path, run_number
from ordertally.streaming.state import CHANGE_SCHEMA, HELD, RECENT, STORED, VERSION_SCHEMA, stored_versions, stream_versions, version_changes

RESULT_TOPIC = "order-results"
LOG_SCHEMA = CHANGE_SCHEMA + ", micro_batch bigint, step int"
QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, arrival timestamp, key binary, value binary, reject_reason string"
VERSION_COLUMNS = [column.split()[0] for column in VERSION_SCHEMA.split(", ")]
MOVED = ["orders_moved", "revenue_moved"]


def arrival(micros: str = "_arrival_us"):
    return F.timestamp_micros(F.col(micros))


class RevisionLedger:
    """One ledger job, whose outputs and checkpoint are kept under ``out_dir``.

    The state keeps the latest ``recent`` versions of every order. ``held`` bounds the versions of one order that a task collects.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, initial_entries: DataFrame | None = None, seed_totals: DataFrame | None = None,
        recent: int = RECENT, held: int = HELD,
    ):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.initial_entries = initial_entries
        self.seed_totals = seed_totals
        self.recent = recent
        self.held = held
        self.run = 0

    # -- start -----------------------------------------------------------------
    def start(self) -> None:
        """Save the totals to start from, and the versions that this run's messages may replace, once per run."""
        self.run = run_number(self.spark, self.out)
        marker = f"{self.out}/start/{self.run}.json"
        if files.exists(self.spark, marker):
            return
        if self.run:
            totals = files.read_json(self.spark, f"{self.out}/start/{self.run - 1}.json")
            # Corrected rows of a message lack its event time.
            recorded = self._log(self.run - 1).groupBy(*VERSION_COLUMNS[:-1]).agg(F.max("event_text").alias("event_text"))
            versions = self._versions(self.run - 1).unionByName(recorded)
        else:
            row = self.seed_totals.first() if self.seed_totals is not None else None
            totals = {"total_orders": int(row["total_orders"]) if row else 0, "total_revenue": int(row["total_revenue"]) if row else 0}
            empty = self.spark.createDataFrame([], VERSION_SCHEMA)
            versions = empty if self.initial_entries is None else stored_versions(self.initial_entries)
        versions.write.mode("overwrite").parquet(f"{self.out}/start/versions-{self.run}")
        files.write_json(self.spark, marker, totals)

    def _versions(self, run: int) -> DataFrame:
        return self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.out}/start/versions-{run}")

    # -- running ---------------------------------------------------------------
    def follow(self, envelopes: DataFrame, available_now: bool = False, processing_time: str = "1 second") -> StreamingQuery:
        """Apply a stream of order-topic envelopes; ``available_now`` stops at the end of what it holds."""
        self.start()
        before = self.spark.readStream.schema(VERSION_SCHEMA).parquet(f"{self.out}/start/versions-{self.run}")
        changes = version_changes(stream_versions(envelopes).unionByName(before), self.recent, self.held)
        return for_each_batch(changes, self.process, checkpoint_path(self.out), available_now=available_now, processing_time=processing_time)

    def quarantine_rejects(self, envelopes: DataFrame, available_now: bool = False) -> StreamingQuery:
        """Keep the envelopes that can't be decoded, with their reason."""
        rejected = decode_envelopes(envelopes).where(F.col("reject_reason").isNotNull())
        writer = rejected.select(*(c.split()[0] for c in QUARANTINE_SCHEMA.split(", "))).writeStream.format("parquet")
        writer = writer.option("checkpointLocation", f"{checkpoint_path(self.out)}/quarantine").option("path", f"{self.out}/quarantine/run={self.run}")
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def process(self, changes: DataFrame, batch_id: int) -> None:
        """Record the change rows of one micro-batch and publish the totals after each of its seconds."""
        number = self.run * RUN_LENGTH + batch_id
        commit = f"{self.out}/_commits/{number}.json"
        if files.exists(self.spark, commit):
            return
        path = f"{self.out}/changes/micro_batch={number}"
        changes.write.mode("overwrite").parquet(f"{path}/step=0")
        recorded = self._read([number])
        early = recorded.where("change is null")
        if not early.isEmpty():
            self._placed(early, number).write.mode("overwrite").parquet(f"{path}/step=1")
            recorded = self._read([number])
        before = self._last_commit() or files.read_json(self.spark, f"{self.out}/start/{self.run}.json")
        start = int(before["total_orders"]), int(before["total_revenue"])
        moved = recorded.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in MOVED)).first()
        self._publish_totals(totals_history(self._movements(recorded), "batch_start", start=start, with_ordinal=True), number)
        files.write_json(self.spark, commit, {"total_orders": start[0] + int(moved[0]), "total_revenue": start[1] + int(moved[1])}, True)

    def _placed(self, early: DataFrame, number: int) -> DataFrame:
        """Change rows for messages older than the versions kept in the state, and for those whose predecessor they became."""
        columns = ["id", "_arrival_us", "partition", "offset", "revenue", "revenue_counted"]
        # With their number known, a few orders pick their changes while the log is read; otherwise all of it would be shuffled.
        orders = materialize(early.select("id").distinct(), "orders-to-place")
        log = self._read([*self.committed_batches(), number]).where("change is not null").join(orders, "id", "left_semi")
        log = materialize(log.select(*columns, "change", *MOVED, "micro_batch", "step"), "changes-of-orders")
        late = early.where(F.col("_arrival_us") > STORED)
        sequence = log.select(*columns).unionByName(late.select(*columns)).distinct().withColumn("arrival", arrival())
        revised = message_changes(sequence, self._versions(self.run).where(F.col("_arrival_us") == STORED))
        known = log.groupBy("partition", "offset").agg(
            F.max_by("change", F.struct("micro_batch", "step")).alias("_change"), *(F.sum(c).alias(f"_{c}") for c in MOVED)
        )
        moved = {c: (F.col(c.replace("moved", "delta")) - F.coalesce(f"_{c}", F.lit(0))).cast("bigint") for c in MOVED}
        rows = revised.join(known, ["partition", "offset"], "left").withColumns(moved)
        rows = rows.where("_change is null or _change <> change or orders_moved <> 0 or revenue_moved <> 0").withColumns({
            "event_text": F.lit(None).cast("string"), "newest": F.lit(False),
            "orders_final": F.lit(0).cast("bigint"), "revenue_final": F.lit(0).cast("bigint"),
        })
        return rows.select(*(F.col(c.split()[0]).cast(c.split()[1]) for c in CHANGE_SCHEMA.split(", ")))

    def _publish_totals(self, per_second: DataFrame, number: int) -> None:
        """One totals message per arrival second of the micro-batch, on the result topic (one partition).

        The last message always holds the current all-time totals. A second
        that receives late messages is announced again. Offsets follow the
        seconds' order, after those of earlier micro-batches.
        """
        per_second.select(
            F.lit(None).cast("binary").alias("key"),
            wire.totals_payload(F.col("total_orders"), F.col("total_revenue")).cast("binary").alias("value"),
            F.lit(RESULT_TOPIC).alias("topic"),
            F.lit(0).alias("partition"),
            (F.lit(number) * F.lit(1 << 32) + F.col("ordinal") - 1).cast("bigint").alias("offset"),
            F.current_timestamp().alias("timestamp"),
        ).write.mode("overwrite").parquet(f"{self.out}/result_topic/micro_batch={number}")

    # -- results ---------------------------------------------------------------
    def committed_batches(self, run: int | None = None) -> list[int]:
        """Numbers of the finished micro-batches of a run (by default, of the current one)."""
        run = self.run if run is None else run
        names = files.list_names(self.spark, f"{self.out}/_commits")
        return sorted(n for n in (int(name.split(".")[0]) for name in names if name.endswith(".json")) if n // RUN_LENGTH == run)

    def _last_commit(self) -> dict | None:
        done = self.committed_batches()
        return files.read_json(self.spark, f"{self.out}/_commits/{done[-1]}.json") if done else None

    def _read(self, batches: list[int]) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        path = f"{self.out}/changes"
        return self.spark.read.schema(LOG_SCHEMA).option("basePath", path).parquet(*(f"{path}/micro_batch={b}" for b in batches))

    def _log(self, run: int | None = None) -> DataFrame:
        """All recorded change rows of a run; messages waiting to be placed are left out."""
        return self._read(self.committed_batches(run)).where("change is not null")

    @staticmethod
    def _movements(log: DataFrame) -> DataFrame:
        """By how much each arrival second moved the totals."""
        placed = log.where("change is not null").groupBy(utc_second(arrival()).alias("batch_start"))
        return placed.agg(F.sum("orders_moved").alias("orders_delta"), F.sum("revenue_moved").alias("revenue_delta"))

    def changes(self) -> DataFrame:
        """One row per applied message; a corrected row replaces the earlier one of its message."""
        values = ["id", "_arrival_us", "revenue", "revenue_counted", "change", "orders_delta", "revenue_delta"]
        latest = self._log().groupBy("partition", "offset").agg(F.max_by(F.struct(*values), F.struct("micro_batch", "step")).alias("_row"))
        return latest.select("partition", "offset", "_row.*").withColumn("arrival", arrival()).withColumn("batch_start", utc_second(F.col("arrival")))

    def batch_totals(self) -> DataFrame:
        """Totals after each arrival second that holds an accepted message."""
        first = files.read_json(self.spark, f"{self.out}/start/{self.run}.json")
        return totals_history(self._movements(self._log()), "batch_start", start=(int(first["total_orders"]), int(first["total_revenue"])))

    def totals(self) -> DataFrame:
        """The all-time totals, one row."""
        latest = self._last_commit() or files.read_json(self.spark, f"{self.out}/start/{self.run}.json")
        return self.spark.createDataFrame([(latest["total_orders"], latest["total_revenue"])], "total_orders bigint, total_revenue bigint")

    def current_orders(self) -> DataFrame:
        """The latest message of every order that has one."""
        newest = Window.partitionBy("id").orderBy(*(F.col(c).desc() for c in ("_arrival_us", "partition", "offset")))
        ranked = self._log().where("newest").withColumn("_rank", F.row_number().over(newest)).where("_rank = 1")
        return ranked.select(*VERSION_COLUMNS).withColumn("event_time", parse_wire_time(F.col("event_text"))).drop("event_text")

    def quarantine(self) -> DataFrame:
        path = f"{self.out}/quarantine/run={self.run}"
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(path) if files.exists(self.spark, path) else self.spark.createDataFrame([], QUARANTINE_SCHEMA)

    def result_topic(self) -> DataFrame:
        """The totals messages of the current run."""
        path = f"{self.out}/result_topic"
        done = [f"{path}/micro_batch={b}" for b in self.committed_batches()]
        return self.spark.read.schema(topics.ENVELOPE_SCHEMA).parquet(*done) if done else self.spark.createDataFrame([], topics.ENVELOPE_SCHEMA)
