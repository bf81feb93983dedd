"""Queries checked against straightforward Python over the same tables (sf0.01 and the odd copy)."""

import ast
import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pandas as pd
import pyarrow.parquet as pq
import pytest

from ordertally.plans import history, messages

TIME_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\Z")
INT_RE = re.compile(r"-?[0-9]+\Z")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


def table(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pandas()


def wire_time(v):
    if not isinstance(v, str) or not TIME_RE.match(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def wire_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, str) and INT_RE.match(v):
        n = int(v)
        return n if -(2**63) <= n < 2**63 else None
    return None


def wire_flag(v):
    if isinstance(v, bool):
        return v
    return {"True": True, "true": True, "False": False, "false": False}.get(v) if isinstance(v, str) else None


def parse_record(text):
    try:
        v = json.loads(text)
    except (ValueError, TypeError):
        try:
            v = ast.literal_eval(text)
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None
    return v if isinstance(v, dict) else None


def store_entries(tables_dir):
    out = {}
    for key, value in table(tables_dir, "store_snapshot")[["key", "value"]].itertuples(index=False):
        if key in ("abs_totals:orders", "abs_totals:revenue"):
            continue
        rec = parse_record(value)
        if rec is None:
            continue
        relay = key.startswith("id:")
        out[key] = {
            "writer": "relay" if relay else "totals",
            "id": key[3:] if relay else key,
            "revenue": wire_int(rec.get("revenue")),
            "revenue_counted": wire_flag(rec.get("revenue_counted")),
            "stored_time": wire_time(rec.get("timestamp")),
        }
    return out


def decoded_messages(tables_dir):
    env = table(tables_dir, "order_messages").drop_duplicates(["topic", "partition", "offset"])
    rows = []
    for r in env.itertuples(index=False):
        rec = None
        if r.value is not None:
            try:
                text = bytes(r.value).decode("utf-8")
                rec = json.loads(text)
            except (UnicodeDecodeError, ValueError):
                rec = None
        if not isinstance(rec, dict):
            continue
        id_ = rec.get("id")
        id_text = id_ if isinstance(id_, str) else (str(id_) if isinstance(id_, int) and not isinstance(id_, bool) else None)
        revenue, flag = wire_int(rec.get("revenue")), wire_flag(rec.get("revenue_counted"))
        if not id_text or revenue is None or flag is None:
            continue
        arrival = r.timestamp.to_pydatetime().astimezone(dt.timezone.utc).replace(tzinfo=None)
        rows.append((arrival, r.partition, r.offset, id_text, revenue, flag, wire_time(rec.get("timestamp"))))
    rows.sort()
    return rows


def collect(df, cols):
    out = []
    for r in df.collect():
        row = []
        for c in cols:
            v = r[c]
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            row.append(v)
        out.append(tuple(row))
    return sorted(out, key=repr)


def test_parse_store_snapshot(spark, tables_dir):
    expected = sorted(
        ((k, e["writer"], e["id"], e["revenue"], e["revenue_counted"], e["stored_time"]) for k, e in store_entries(tables_dir).items()),
        key=repr,
    )
    got = collect(history.parse_store_snapshot(spark, tables_dir), ["key", "writer", "id", "revenue", "revenue_counted", "stored_time"])
    assert got == expected


def saved_totals(tables_dir):
    from decimal import Decimal, InvalidOperation

    store = dict(table(tables_dir, "store_snapshot")[["key", "value"]].itertuples(index=False))

    def whole(v):
        try:
            d = Decimal(v.strip())
        except (InvalidOperation, AttributeError):
            return 0
        return int(d) if d == d.to_integral_value() and d.is_finite() else 0

    return whole(store.get("abs_totals:orders")), whole(store.get("abs_totals:revenue"))


def test_seed_and_reconcile(spark, tables_dir):
    orders, revenue = saved_totals(tables_dir)
    assert collect(history.seed_totals(spark, tables_dir), ["total_orders", "total_revenue"]) == [(orders, revenue)]
    entries = [e for e in store_entries(tables_dir).values() if e["writer"] == "totals"]
    counted = [e for e in entries if e["revenue_counted"] is True and e["revenue"] is not None]
    so, sr = len(counted), sum(e["revenue"] for e in counted)
    got = collect(history.reconcile_saved_totals(spark, tables_dir), ["saved_orders", "saved_revenue", "stored_orders", "stored_revenue", "orders_gap", "revenue_gap"])
    assert got == [(orders, revenue, so, sr, orders - so, revenue - sr)]


def test_store_key_conflicts(spark, tables_dir):
    entries = store_entries(tables_dir)
    totals = {e["id"]: e for e in entries.values() if e["writer"] == "totals"}
    relay = {e["id"]: e for e in entries.values() if e["writer"] == "relay"}
    expected = []
    for i in totals.keys() & relay.keys():
        t, r = totals[i], relay[i]
        if (t["revenue"], t["revenue_counted"], t["stored_time"]) != (r["revenue"], r["revenue_counted"], r["stored_time"]):
            expected.append((i, t["revenue"], t["revenue_counted"], r["revenue"], r["revenue_counted"]))
    got = collect(history.store_key_conflicts(spark, tables_dir), ["id", "totals_revenue", "totals_revenue_counted", "relay_revenue", "relay_revenue_counted"])
    assert got == sorted(expected, key=repr)


def test_lookups_against_messages_and_store(spark, tables_dir):
    msgs = decoded_messages(tables_dir)
    stored = {e["id"]: e for e in store_entries(tables_dir).values() if e["writer"] == "totals"}
    last = {}
    lookup, created, updated = [], [], []
    for arrival, p, o, i, rev, flag, _ in msgs:
        if i in last:
            lookup.append((p, o, i, "message", last[i][0], last[i][1]))
            updated.append((p, o, i, rev, flag))
        elif i in stored:
            lookup.append((p, o, i, "store", stored[i]["revenue"], stored[i]["revenue_counted"]))
            updated.append((p, o, i, rev, flag))
        else:
            lookup.append((p, o, i, None, None, None))
            created.append((p, o, i, rev, flag))
        last[i] = (rev, flag)
    cols = ["partition", "offset", "id", "prev_source", "prev_revenue", "prev_revenue_counted"]
    assert collect(messages.lookup_previous(spark, tables_dir), cols) == sorted(lookup, key=repr)
    cols = ["partition", "offset", "id", "revenue", "revenue_counted"]
    assert collect(messages.new_orders(spark, tables_dir), cols) == sorted(created, key=repr)
    assert collect(messages.updated_orders(spark, tables_dir), cols) == sorted(updated, key=repr)


def test_probe_existing(spark, tables_dir):
    store = dict(table(tables_dir, "store_snapshot")[["key", "value"]].itertuples(index=False))
    expected = [(p, o, i, ("id:" + i) in store, store.get("id:" + i)) for _, p, o, i, _, _, _ in decoded_messages(tables_dir)]
    got = collect(messages.probe_existing(spark, tables_dir), ["partition", "offset", "id", "exists", "stored_value"])
    assert got == sorted(expected, key=repr)


def test_revision_totals_from_store(spark, tables_dir):
    orders, revenue = saved_totals(tables_dir)
    stored = {e["id"]: e for e in store_entries(tables_dir).values() if e["writer"] == "totals"}

    def contribution(rev, flag):
        return (1, rev) if flag is True and rev is not None else (0, 0)

    current = {i: contribution(e["revenue"], e["revenue_counted"]) for i, e in stored.items()}
    per_second = {}
    for arrival, _, _, i, rev, flag, _ in decoded_messages(tables_dir):
        old = current.get(i, (0, 0))
        new = contribution(rev, flag)
        orders += new[0] - old[0]
        revenue += new[1] - old[1]
        current[i] = new
        per_second[arrival.replace(microsecond=0)] = (orders, revenue)
    expected = sorted(((k, *v) for k, v in per_second.items()), key=repr)
    got = collect(messages.revision_totals(spark, tables_dir), ["batch_start", "total_orders", "total_revenue"])
    assert got == expected


def test_result_typing_and_latest_totals(spark, tables_dir):
    from decimal import Decimal, InvalidOperation

    def whole(v):
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v
        if isinstance(v, float):
            return int(v) if v.is_integer() else None
        if isinstance(v, str):
            try:
                d = Decimal(v.strip())
            except InvalidOperation:
                return None
            return int(d) if d.is_finite() and d == d.to_integral_value() else None
        return None

    expected, totals = [], []
    for r in table(tables_dir, "result_messages").itertuples(index=False):
        text = None
        if r.value is not None:
            try:
                text = bytes(r.value).decode("utf-8")
            except UnicodeDecodeError:
                text = None
        try:
            doc = json.loads(text) if text is not None else None
            parsed = text is not None
        except ValueError:
            doc, parsed = None, False
        kind, id_, to, tr = "unknown", None, None, None
        if parsed and isinstance(doc, str):
            kind, id_ = "id", doc
        elif parsed and isinstance(doc, dict):
            if {"total_orders", "total_revenue"} <= doc.keys():
                kind, to, tr = "totals", whole(doc["total_orders"]), whole(doc["total_revenue"])
            elif {"id", "revenue", "revenue_counted"} <= doc.keys():
                kind = "order"
            elif {"batch_start", "revenue_counted", "revenue"} <= doc.keys():
                kind = "batch_revenue"
        arrival = r.timestamp.to_pydatetime().astimezone(dt.timezone.utc).replace(tzinfo=None)
        expected.append((r.partition, r.offset, arrival, text, kind, id_, to, tr))
        if kind == "totals":
            totals.append((arrival, r.partition, r.offset, to, tr))
    cols = ["partition", "offset", "arrival", "text", "kind", "id", "total_orders", "total_revenue"]
    assert collect(messages.result_consumer_job(spark, tables_dir), cols) == sorted(expected, key=repr)
    latest = max(totals)
    got = collect(messages.latest_published_totals(spark, tables_dir), ["published_at", "total_orders", "total_revenue"])
    assert got == [(latest[0], latest[3], latest[4])]


def test_payload_field_census(spark, tables_dir):
    env = table(tables_dir, "order_messages").drop_duplicates(["topic", "partition", "offset"])
    counts = defaultdict(Counter)
    for v in env["value"]:
        if v is None:
            continue
        try:
            doc = json.loads(bytes(v).decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(doc, dict):
            continue
        for k, x in doc.items():
            kind = ("null" if x is None else "boolean" if isinstance(x, bool) else "number" if isinstance(x, (int, float))
                    else "string" if isinstance(x, str) else "other")
            counts[k][kind] += 1
    expected = sorted(
        ((k, sum(c.values()), c["string"], c["number"], c["boolean"], c["null"], c["other"]) for k, c in counts.items()), key=repr
    )
    cols = ["field", "messages", "string_values", "number_values", "boolean_values", "null_values", "other_values"]
    assert collect(messages.payload_field_census(spark, tables_dir), cols) == expected


def test_archive_lines_and_wire_payloads(spark, tables_dir):
    env = table(tables_dir, "order_messages").drop_duplicates(["topic", "partition", "offset"])
    expected = sorted(
        ((p, o, bytes(v).decode("utf-8", "replace")) for p, o, v in env[["partition", "offset", "value"]].itertuples(index=False) if v is not None),
        key=repr,
    )
    assert collect(messages.archive_raw(spark, tables_dir), ["partition", "offset", "line"]) == expected

    hist = table(tables_dir, "order_history").drop_duplicates()
    def payload(r):
        flag = None if pd.isna(r.revenue_counted) else ("True" if r.revenue_counted else "False")
        ts = None if pd.isna(r.event_time) else r.event_time.strftime("%Y-%m-%d %H:%M:%S")
        return json.dumps({"id": r.id, "revenue": str(r.revenue), "revenue_counted": flag, "timestamp": ts})
    expected = sorted(((int(r.seq), payload(r)) for r in hist.itertuples(index=False)), key=repr)
    assert collect(history.encode_orders(spark, tables_dir), ["seq", "payload"]) == expected


def test_approximate_queries_within_bounds(spark, tables_dir):
    msgs = decoded_messages(tables_dir)
    per_hour = defaultdict(set)
    for arrival, _, _, i, *_ in msgs:
        per_hour[arrival.replace(minute=0, second=0, microsecond=0)].add(i)
    got = dict(collect(messages.approx_distinct_orders_per_hour(spark, tables_dir), ["hour", "distinct_ids"]))
    assert set(got) == set(per_hour)
    for h, ids in per_hour.items():
        assert got[h] >= 1 and abs(got[h] - len(ids)) <= 0.05 * len(ids) + 1e-9

    latest = {}
    for _, _, _, i, rev, flag, _ in msgs:
        latest[i] = (rev, flag)
    values = sorted(rev for rev, flag in latest.values() if flag)
    n = len(values)
    got = dict(collect(messages.approx_revenue_quantiles(spark, tables_dir), ["q", "revenue"]))
    for q in (0.5, 0.9, 0.99):
        ranks = [k + 1 for k, v in enumerate(values) if v == got[q]]
        assert any(abs(r - q * n) <= 0.01 * n for r in ranks), (q, got[q])


def test_quarantine_and_non_record_keys(spark, tables_dir):
    env = table(tables_dir, "order_messages").drop_duplicates(["topic", "partition", "offset"])
    decoded = {(r["partition"], r["offset"]): r["reject_reason"] for r in messages.decode_orders(spark, tables_dir).collect()}
    quarantined = {(r["partition"], r["offset"]): (r["reject_reason"], None if r["value"] is None else bytes(r["value"]))
                   for r in messages.quarantine_messages(spark, tables_dir).collect()}
    expected = {}
    for p, o, v in env[["partition", "offset", "value"]].itertuples(index=False):
        if decoded[(p, o)] is not None:
            expected[(p, o)] = (decoded[(p, o)], None if v is None else bytes(v))
    assert quarantined == expected

    records = set(store_entries(tables_dir))
    keys = set(table(tables_dir, "store_snapshot")["key"]) - {"abs_totals:orders", "abs_totals:revenue"}
    got = {r["key"] for r in history.non_record_store_keys(spark, tables_dir).collect()}
    assert got == keys - records


def test_payload_formats(spark, tables_dir):
    from ordertally.plans import streams

    # Migrated store values: typed JSON for records, other values unchanged.
    store = dict(table(tables_dir, "store_snapshot")[["key", "value"]].itertuples(index=False))
    entries = store_entries(tables_dir)
    expected = {}
    for k, v in store.items():
        e = entries.get(k)
        if e is None:
            expected[k] = (v, False)
        else:
            ts = e["stored_time"].strftime("%Y-%m-%d %H:%M:%S") if e["stored_time"] else None
            expected[k] = (json.dumps({"id": e["id"], "revenue": e["revenue"], "revenue_counted": e["revenue_counted"], "timestamp": ts}), True)
    got = {r["key"]: (r["value"], r["converted"]) for r in history.migrate_store_values(spark, tables_dir).collect()}
    assert got == expected

    msgs = decoded_messages(tables_dir)
    # Batch revenue messages per arrival second and flag.
    sums = defaultdict(int)
    for arrival, _, _, _, rev, flag, _ in msgs:
        sums[(arrival.replace(microsecond=0), flag)] += rev
    expected = {k: json.dumps({"batch_start": k[0].strftime("%Y-%m-%d %H:%M:%S"), "revenue_counted": k[1], "revenue": v})
                for k, v in sums.items()}
    got = {(r["batch_start"].replace(tzinfo=None), r["revenue_counted"]): r["payload"] for r in messages.publish_batch_revenue(spark, tables_dir).collect()}
    assert got == expected

    # Routed orders and relay ids.
    def wire(i, rev, flag, t):
        return json.dumps({"id": i, "revenue": str(rev), "revenue_counted": "True" if flag else "False",
                           "timestamp": t.strftime("%Y-%m-%d %H:%M:%S") if t else None})
    routed = sorted((p, o, i.encode(), wire(i, rev, flag, t)) for _, p, o, i, rev, flag, t in msgs if flag)
    got = sorted((r["partition"], r["offset"], bytes(r["key"]), r["payload"]) for r in messages.route_counted(spark, tables_dir).collect())
    assert got == routed
    relay = sorted((p, o, json.dumps(i)) for _, p, o, i, *_ in msgs)
    assert sorted(tuple(r) for r in streams.order_relay_job(spark, tables_dir).select("partition", "offset", "payload").collect()) == relay


def test_history_against_store(spark, tables_dir):
    hist = table(tables_dir, "order_history").drop_duplicates()
    latest = {}
    for r in hist.sort_values("seq").itertuples(index=False):
        flag = None if pd.isna(r.revenue_counted) else bool(r.revenue_counted)
        ts = None if pd.isna(r.event_time) else r.event_time.to_pydatetime()
        latest[r.id] = (int(r.revenue), flag, ts)
    stored = {e["id"]: e for e in store_entries(tables_dir).values() if e["writer"] == "totals"}

    drift = []
    for i, (rev, flag, _) in latest.items():
        e = stored.get(i)
        if e is None:
            drift.append((i, "missing", rev, flag, None, None))
        elif (e["revenue"], e["revenue_counted"]) != (rev, flag):
            drift.append((i, "different", rev, flag, e["revenue"], e["revenue_counted"]))
    cols = ["id", "status", "history_revenue", "history_counted", "store_revenue", "store_counted"]
    assert collect(history.history_store_drift(spark, tables_dir), cols) == sorted(drift, key=repr)

    merged = [(i, rev, flag, ts, "batch") for i, (rev, flag, ts) in latest.items()]
    merged += [(i, e["revenue"], e["revenue_counted"], e["stored_time"], "store") for i, e in stored.items() if i not in latest]
    cols = ["id", "revenue", "revenue_counted", "event_time", "source"]
    assert collect(history.upsert_orders(spark, tables_dir), cols) == sorted(merged, key=repr)

    def wire(i, rev, flag, ts):
        return json.dumps({"id": i, "revenue": str(rev), "revenue_counted": None if flag is None else ("True" if flag else "False"),
                           "timestamp": ts.strftime("%Y-%m-%d %H:%M:%S") if ts else None})
    entries = sorted(((i, wire(i, *v)) for i, v in latest.items()), key=repr)
    assert collect(history.store_entries(spark, tables_dir), ["key", "value"]) == entries
