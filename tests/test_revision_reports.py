"""Reports on revisions, commits and the shared store, against plain Python over the accepted messages."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ordertally.operators import revisions, store
from ordertally.plans import messages, streams
from ordertally.sinks.store import VersionedTable
from ordertally.sinks.topics import ENVELOPE_SCHEMA, in_key_order
from ordertally.sources import tables


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def accepted(spark, tables_dir):
    """Accepted messages in arrival order, with the raw key and value."""
    raw = tables.order_messages(spark, tables_dir).select("partition", "offset", "key", "value")
    rows = messages._accepted(spark, tables_dir).join(raw, ["partition", "offset"]).collect()
    return sorted(rows, key=lambda r: (r["_arrival_us"], r["partition"], r["offset"]))


def value_of(row):
    return (1, row["revenue"]) if row is not None and row["revenue_counted"] else (0, 0)


def totals(held):
    values = [value_of(r) for r in held.values()]
    return sum(o for o, _ in values), sum(r for _, r in values)


def applied_times(spark, tables_dir, accepted):
    commits = [r for r in tables.offset_commits(spark, tables_dir).collect() if r["group_id"] == "totals-job"]
    out = {}
    for m in accepted:
        times = [c["committed_at"] for c in commits if c["partition"] == m["partition"] and c["committed_offset"] > m["offset"]]
        if times:
            out[m["partition"], m["offset"]] = min(times)
    return out, sorted({c["committed_at"] for c in commits})


def test_changes_late_and_version_history(spark, tables_dir, accepted):
    applied, versions = applied_times(spark, tables_dir, accepted)
    by_id = defaultdict(list)
    for m in accepted:
        if (m["partition"], m["offset"]) in applied:
            by_id[m["id"]].append(m)
    late = set()
    for same in by_id.values():
        for i, m in enumerate(same):
            at = applied[m["partition"], m["offset"]]
            newer = [n for n in same[i + 1:] if applied[n["partition"], n["offset"]] < at]
            if newer:
                late.add((m["partition"], m["offset"], m["id"], m["arrival"], at, newer[-1]["partition"], newer[-1]["offset"]))
    assert {tuple(r) for r in messages.ledger_changes_late(spark, tables_dir).collect()} == late

    expected, held = [], {}
    for version in versions:
        now = {m["id"]: m for m in accepted if applied.get((m["partition"], m["offset"]), versions[-1]) <= version
               and (m["partition"], m["offset"]) in applied}
        changed = sum(held.get(i) != m for i, m in now.items())
        expected.append((version, changed, len(now), *totals(now)))
        held = now
    assert sorted(tuple(r) for r in messages.store_version_history(spark, tables_dir).collect()) == expected


def test_stale_redeliveries(spark, scratch, monkeypatch):
    # Orders made up for this test: (key, id, revenue) in arrival order.
    sent = [
        (b"1", "1", 10), (b"1", "1", 20), (b"1", "1", 10),  # the retry restores 10 and stays current
        (b"2", "2", 5), (b"2", "2", 5), (b"2", "2", 6),  # a retry right after its original restores nothing
        (None, "3", 7), (None, "3", 8), (b"", "3", 7),  # another key is another delivery
        (None, "4", 1), (None, "4", 2), (None, "4", 1), (None, "4", 3),  # restored, then replaced
    ]
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    envelopes = [
        (key, json.dumps({"id": i, "revenue": str(r), "revenue_counted": "True"}).encode(), "order-events", 0, n,
         start + dt.timedelta(seconds=n))
        for n, (key, i, r) in enumerate(sent)
    ]
    envelopes.append(envelopes[6])  # a copy of one envelope is no retry
    envelopes += [(None, None, "order-events", 1, n, start) for n in range(2)]  # nor are messages without a value
    spark.createDataFrame(envelopes, ENVELOPE_SCHEMA).write.parquet(f"{scratch}/order_messages.parquet")
    followed, with_previous = set(), revisions.with_previous

    def noted(rows, *args, **options):
        followed.update(r["id"] for r in rows.select("id").collect())
        return with_previous(rows, *args, **options)

    monkeypatch.setattr(revisions, "with_previous", noted)
    found = sorted(tuple(r) for r in messages.stale_redeliveries(spark, scratch).collect())
    assert found == [(0, 2, "1", 0, -10, True), (0, 11, "4", 0, -1, False)]
    assert followed == {"1", "2", "4"}  # order 3 had no retry, so its messages need not be put in sequence


def test_cohort_revenue_development(spark, tables_dir, accepted):
    day = lambda m: m["_arrival_us"] // 86_400_000_000
    cohort, expected = {}, []
    for m in accepted:
        cohort.setdefault(m["id"], day(m))
    for as_of in sorted({day(m) for m in accepted}):
        last = {m["id"]: m for m in accepted if day(m) <= as_of}
        for first in sorted({cohort[i] for i in last}):
            members = {i: m for i, m in last.items() if cohort[i] == first}
            expected.append((first, as_of, len(members), *totals(members)))
    found = messages.cohort_revenue_development(spark, tables_dir).select(
        F.unix_date("cohort_day"), F.unix_date("as_of_day"), "orders", "counted_orders", "revenue"
    )
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_merges_keep_other_keys_and_happen_once(spark, tables_dir, scratch):
    given = dict(tables.store_snapshot(spark, tables_dir).select("key", "value").collect())
    path = f"{scratch}/store"
    merged = streams.upsert_orders(spark, tables_dir, path)
    written = dict(store.stored_entry_payloads(merged.where("source = 'batch'")).collect())
    target = VersionedTable(spark, path)
    first = target.latest()
    assert dict(target.read("key string, value string").collect()) == given | written
    streams.upsert_orders(spark, tables_dir, path)
    assert target.latest() == first

    relayed = dict(streams.store_entries(spark, tables_dir, "id:", path, 1).collect())
    assert dict(target.read("key string, value string").collect()) == given | written | relayed


def test_store_after_jobs(spark, tables_dir, accepted):
    given = dict(tables.store_snapshot(spark, tables_dir).select("key", "value").collect())
    orders = dict(store.stored_entry_payloads(messages.stream_latest(spark, tables_dir)).collect())
    last = messages.revision_totals(spark, tables_dir).orderBy(F.desc("batch_start")).first()
    expected = given | {f"id:{i}": text for i, text in orders.items()} | orders
    expected |= {store.TOTAL_ORDERS_KEY: str(last["total_orders"]), store.TOTAL_REVENUE_KEY: str(last["total_revenue"])}
    found = streams.store_after_jobs(spark, tables_dir).collect()
    assert len(found) == len(expected) and dict(found) == expected


def test_messages_for_kafka_keep_each_keys_order(spark):
    rows = spark.range(0, 400, numPartitions=7).withColumn("key", (F.col("id") % 13).cast("string"))
    sent = in_key_order(rows, F.col("key"), F.col("id").cast("string"), [F.col("id")]).withColumn("task", F.spark_partition_id())
    by_key, tasks = defaultdict(list), defaultdict(set)
    for r in sent.collect():
        by_key[bytes(r["key"])].append(int(bytes(r["value"])))
        tasks[bytes(r["key"])].add(r["task"])
    assert sum(map(len, by_key.values())) == 400
    assert all(v == sorted(v) for v in by_key.values()) and all(len(t) == 1 for t in tasks.values())


def test_state_periods_and_partition_races(spark, tables_dir, accepted):
    by_id = defaultdict(list)
    for m in accepted:
        by_id[m["id"]].append(m)
    periods, races = set(), set()
    for order, same in by_id.items():
        last_of_instant = list({m["arrival"]: m for m in same}.values())
        began = [m for i, m in enumerate(last_of_instant) if not i or any(m[c] != last_of_instant[i - 1][c] for c in ("revenue", "revenue_counted"))]
        for m, following in zip(began, [*began[1:], None]):
            periods.add((order, m["arrival"], following and following["arrival"], m["revenue"], m["revenue_counted"]))
        finals = {m["partition"]: value_of(m) for m in sorted(same, key=lambda m: m["offset"])}
        if len(set(finals.values())) > 1:
            revenue = [r for _, r in finals.values()]
            races.add((order, len(finals), min(revenue), max(revenue), value_of(same[-1])[1]))
    assert {tuple(r) for r in messages.order_state_periods(spark, tables_dir).collect()} == periods
    assert {tuple(r) for r in messages.partition_race_orders(spark, tables_dir).collect()} == races
