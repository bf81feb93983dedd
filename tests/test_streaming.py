"""Streaming jobs: equal to their table forms, across a restart, and unchanged by a replayed batch."""

import datetime as dt
import json
import os
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import assert_same_rows
from ordertally.functions import wire
from ordertally.functions.timecols import utc_second
from ordertally.operators import sequence, store
from ordertally.plans import messages as message_plans
from ordertally.plans import streams
from ordertally.sinks import files, topics
from ordertally.sources import tables
from ordertally.streaming.ledger import RevisionLedger
from ordertally.streaming.state import STORED, place_versions


def write_topic_parts(spark, tables_dir, topic_dir, parts, first, last):
    """Write arrival-ordered slices ``first..last`` of the order topic as separate files."""
    raw = tables.read_table(spark, tables_dir, "order_messages")
    ranked = raw.withColumn("_slice", F.ntile(parts).over(Window.orderBy("timestamp", "partition", "offset")))
    write_batches([ranked.where(F.col("_slice") == i).drop("_slice") for i in range(first, last + 1)], topic_dir, first)


def write_batches(batches, topic_dir, first=0):
    """One file per micro-batch; streams read them in the order of writing."""
    for number, batch in enumerate(batches, first):
        batch.coalesce(1).write.parquet(f"{topic_dir}/part{number}")


def seeded_ledger(spark, tables_dir, out, **kw):
    snapshot = tables.store_snapshot(spark, tables_dir)
    return RevisionLedger(spark, out, store.totals_entries(store.parse_store_snapshot(snapshot)), store.seed_totals(snapshot), **kw)


@pytest.fixture(scope="module")
def topic_tables(small_tables):
    return small_tables


@pytest.fixture(scope="module")
def smallest(data_dir):
    return f"{data_dir}/sf0.001"


def test_versions_are_placed_right_however_they_arrive():
    """Random revisions of one order, cut at random and with copies, against the plain sequence."""
    pick = random.Random(11)
    for _ in range(300):
        stored = [(STORED, -1, -1, pick.randrange(9), pick.random() < 0.5)] if pick.random() < 0.5 else []
        arrivals = {(pick.randrange(6), pick.randrange(3), k): (pick.randrange(-5, 9), pick.random() < 0.5) for k in range(pick.randrange(1, 9))}
        feed = [*arrivals, *pick.choices(list(arrivals), k=3), *(v[:3] for v in stored)]
        pick.shuffle(feed)
        values = arrivals | {v[:3]: v[3:] for v in stored}
        known, moved, final, latest = [], Counter(), 0, {}
        while feed:
            size = pick.randrange(1, 5)
            new = {at: (*values[at], None) for at in feed[:size] if at not in {v[:3] for v in known}}
            feed = feed[size:]
            known, rows = place_versions(known, True, new)
            for row in rows:
                latest[row[:3]] = row[6], row[8], row[9]
                moved[row[:3]] += row[11]
                final += row[13]
        sequence = stored + sorted((*at, *v) for at, v in arrivals.items())
        adds = [(1, v[3]) if v[4] else (0, 0) for v in sequence]
        for place in range(len(stored), len(sequence)):
            before = adds[place - 1] if place else (0, 0)
            at = sequence[place][:3]
            assert latest[at] == ("update" if place else "create", adds[place][0] - before[0], adds[place][1] - before[1])
            assert moved[at] == latest[at][2]
        assert stored or final == adds[-1][1]


def test_one_feed_carries_what_all_jobs_report(spark, smallest):
    ids = message_plans.relay_ids(spark, smallest).join(tables.order_messages(spark, smallest), ["partition", "offset"])
    totals = message_plans.revision_totals(spark, smallest)
    expected = (
        ids.select(utc_second(F.col("timestamp")).alias("batch_start"), F.lit("id").alias("kind"), "payload")
        .unionByName(message_plans.publish_batch_revenue(spark, smallest).select("batch_start", F.lit("batch_revenue").alias("kind"), "payload"))
        .unionByName(totals.select("batch_start", F.lit("totals").alias("kind"), wire.totals_payload(F.col("total_orders"), F.col("total_revenue")).alias("payload")))
    )
    assert_same_rows(streams.result_topic_feed(spark, smallest), expected)


def made_up_topic(spark, sent):
    """Envelopes of (second, partition, offset, id, revenue, counted), made up for a test; without an id, there is no value."""
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([
        (None, order and json.dumps({"id": order, "revenue": revenue, "revenue_counted": counted}).encode(), "order-events", partition, offset,
         start + dt.timedelta(seconds=second))
        for second, partition, offset, order, revenue, counted in sent
    ], topics.ENVELOPE_SCHEMA)


def no_second_copy(rows, name):
    raise AssertionError(f"stored rows were written again as {name}")


def test_the_feed_is_published_in_order_from_its_stored_rows(spark, scratch, monkeypatch):
    sent = [
        (0.5, 0, 1, "7", 10, True), (0.5, 1, 0, "7", 4, False), (0.2, 0, 0, "007", 5, True), (0.3, 1, 1, None, 0, True),
        (0.2, 0, 0, "007", 5, True), (1.1, 0, 2, "007", 6, True),
    ]
    made_up_topic(spark, sent).write.parquet(f"{scratch}/order_messages.parquet")
    spark.createDataFrame([("other", "text")], "key string, value string").write.parquet(f"{scratch}/store_snapshot.parquet")
    publish, places = topics.publish, []

    def watched(messages, location, *args, **options):
        places.append(location)
        with monkeypatch.context() as numbering:
            numbering.setattr(sequence, "materialize", no_second_copy)
            publish(messages, location, *args, **options)

    monkeypatch.setattr(topics, "publish", watched)
    feed = streams.result_topic_feed(spark, scratch)
    published = [bytes(r["value"]).decode() for r in topics.read_topic(spark, places[0]).orderBy("offset").collect()]
    assert published == [
        '"007"', '"7"', '"7"',
        '{"batch_start": "2026-03-02 00:00:00", "revenue_counted": false, "revenue": 4}',
        '{"batch_start": "2026-03-02 00:00:00", "revenue_counted": true, "revenue": 15}',
        '{"total_revenue": 5, "total_orders": 1}',
        '"007"', '{"batch_start": "2026-03-02 00:00:01", "revenue_counted": true, "revenue": 6}', '{"total_revenue": 6, "total_orders": 1}',
    ]
    assert sorted(r["payload"] for r in feed.collect()) == sorted(published)


def test_both_jobs_leave_one_store(spark, smallest):
    expected = {r.key: r.value for r in tables.store_snapshot(spark, smallest).collect()}
    orders = store.stored_entry_payloads(message_plans.stream_latest(spark, smallest)).collect()
    expected |= {f"id:{r.key}": r.value for r in orders} | {r.key: r.value for r in orders}
    last = message_plans.revision_totals(spark, smallest).orderBy(F.desc("batch_start")).first()
    expected |= {store.TOTAL_ORDERS_KEY: str(last.total_orders), store.TOTAL_REVENUE_KEY: str(last.total_revenue)}
    found = streams.store_after_jobs(spark, smallest).collect()
    assert len(found) == len(expected) and {r.key: r.value for r in found} == expected


def expected_relay_store(spark, tables_dir):
    """The given store, with the latest version of every order under its relay key."""
    orders = message_plans.stream_latest(spark, tables_dir).select(
        F.concat(F.lit("id:"), "id").alias("key"),
        wire.order_payload(F.col("id"), F.col("revenue"), F.col("revenue_counted"), F.col("event_time")).alias("value"),
    )
    given = tables.store_snapshot(spark, tables_dir).select("key", "value")
    return given.join(orders, "key", "left_anti").unionByName(orders)


def in_arrival_order(raw):
    middle = raw.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    return [raw.where(F.col("timestamp") <= middle), raw.where(F.col("timestamp") > middle)]


def by_topic_partition(raw):
    return [raw.where("partition >= 4"), raw.where("partition < 2"), raw.where("partition in (2, 3)")]


def with_copies_later(raw):
    return [raw.where("offset % 3 > 0"), raw.where("offset % 3 = 0"), raw]
