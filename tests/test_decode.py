"""Decoding rules for order messages, and the wire round trip."""

import datetime as dt
import json

import pytest

from ordertally.operators import decode, encode

ENV = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
BASE = {"id": "42", "revenue": "1250", "revenue_counted": "True", "timestamp": "2026-03-02 10:00:07"}
ARRIVAL = dt.datetime(2026, 3, 2, 10, 0, 8, tzinfo=dt.timezone.utc)


def with_changes(**changes):
    msg = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            msg.pop(k, None)
        else:
            msg[k] = v
    return json.dumps(msg).encode()


CASES = [
    ("unchanged", with_changes(), ("42", 1250, True, None)),
    ("native values", json.dumps({"id": 42, "revenue": 1250, "revenue_counted": True, "timestamp": "2026-03-02 10:00:07"}).encode(), ("42", 1250, True, None)),
    ("flag False", with_changes(revenue_counted="False"), ("42", 1250, False, None)),
    ("flag false native", with_changes(revenue_counted=False), ("42", 1250, False, None)),
    ("flag lower true", with_changes(revenue_counted="true"), ("42", 1250, True, None)),
    ("flag lower false", with_changes(revenue_counted="false"), ("42", 1250, False, None)),
    ("flag yes", with_changes(revenue_counted="yes"), (None, None, None, "bad_flag")),
    ("flag upper", with_changes(revenue_counted="TRUE"), (None, None, None, "bad_flag")),
    ("flag padded", with_changes(revenue_counted=" True"), (None, None, None, "bad_flag")),
    ("flag missing", with_changes(revenue_counted=...), (None, None, None, "bad_flag")),
    ("flag misspelt", with_changes(revenue_counted=..., revenue_counter="True"), (None, None, None, "bad_flag")),
    ("flag null", with_changes(revenue_counted=None), (None, None, None, "bad_flag")),
    ("revenue zero", with_changes(revenue="0"), ("42", 0, True, None)),
    ("revenue negative", with_changes(revenue="-5"), ("42", -5, True, None)),
    ("revenue abc", with_changes(revenue="abc"), (None, None, None, "bad_revenue")),
    ("revenue decimal", with_changes(revenue="12.5"), (None, None, None, "bad_revenue")),
    ("revenue native decimal", with_changes(revenue=12.5), (None, None, None, "bad_revenue")),
    ("revenue exponent", with_changes(revenue="1e3"), (None, None, None, "bad_revenue")),
    ("revenue native exponent", b'{"id": "42", "revenue": 1e3, "revenue_counted": "True"}', (None, None, None, "bad_revenue")),
    ("revenue padded", with_changes(revenue=" 12"), (None, None, None, "bad_revenue")),
    ("revenue newline", with_changes(revenue="12\n"), (None, None, None, "bad_revenue")),
    ("revenue empty", with_changes(revenue=""), (None, None, None, "bad_revenue")),
    ("revenue too large", with_changes(revenue="9223372036854775808"), (None, None, None, "bad_revenue")),
    ("revenue native too large", b'{"id": "42", "revenue": 9223372036854775808, "revenue_counted": "True"}', (None, None, None, "bad_revenue")),
    ("revenue min long", with_changes(revenue="-9223372036854775808"), ("42", -9223372036854775808, True, None)),
    ("revenue missing", with_changes(revenue=...), (None, None, None, "bad_revenue")),
    ("id leading zero", with_changes(id="007"), ("007", 1250, True, None)),
    ("id missing", with_changes(id=...), (None, None, None, "missing_id")),
    ("id null", with_changes(id=None), (None, None, None, "missing_id")),
    ("id empty", with_changes(id=""), (None, None, None, "missing_id")),
    ("id checked before revenue", with_changes(id="", revenue="abc"), (None, None, None, "missing_id")),
    ("other field repeated", b'{"x": 1, "id": "42", "x": 2, "revenue": 1250, "revenue_counted": true}', ("42", 1250, True, None)),
    ("last value of a repeated field", b'{"id": "1", "revenue": 1250, "revenue_counted": true, "id": "42"}', ("42", 1250, True, None)),
    ("repeated field within a field", b'{"x": {"y": 1, "y": [2]}, "id": "42", "revenue": 1250, "revenue_counted": true}', ("42", 1250, True, None)),
    ("id of 41 digits", b'{"id": ' + b"1234567890" * 4 + b'1, "revenue": 1250, "revenue_counted": true}', ("1234567890" * 4 + "1", 1250, True, None)),
    ("id of 20 digits", b'{"id": 12345678901234567890, "revenue": 1250, "revenue_counted": true}', ("12345678901234567890", 1250, True, None)),
    ("id with a point", b'{"id": 12.5, "revenue": 1250, "revenue_counted": true}', (None, None, None, "missing_id")),
    ("two flat objects", b'{"id": "42"} {"id": "43"}', (None, None, None, "corrupt_message")),
    ("revenue checked before flag", with_changes(revenue="abc", revenue_counted="yes"), (None, None, None, "bad_revenue")),
    ("timestamp missing", with_changes(timestamp=...), ("42", 1250, True, None)),
    ("extra field", with_changes(note="x" * 500), ("42", 1250, True, None)),
    ("reordered and pretty", json.dumps(dict(reversed(list(BASE.items()))), indent=2).encode(), ("42", 1250, True, None)),
    ("truncated", with_changes()[:30], (None, None, None, "corrupt_message")),
    ("json null", b"null", (None, None, None, "corrupt_message")),
    ("json array", b"[1]", (None, None, None, "corrupt_message")),
    ("json string", b'"42"', (None, None, None, "corrupt_message")),
    ("empty", b"", (None, None, None, "corrupt_message")),
    ("null value", None, (None, None, None, "corrupt_message")),
    ("invalid utf-8", b'{"id": "4\xff2", "revenue": "1", "revenue_counted": "True"}', (None, None, None, "corrupt_message")),
    ("trailing text", with_changes() + b" tail", (None, None, None, "corrupt_message")),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(None, value, "order-events", 0, i, ARRIVAL) for i, (_, value, _) in enumerate(CASES)]
    out = decode.decode_orders(spark.createDataFrame(rows, ENV)).collect()
    return {r["offset"]: r for r in out}


@pytest.mark.parametrize("index", range(len(CASES)), ids=[c[0] for c in CASES])
def test_decoding_case(decoded, index):
    name, _, (id_, revenue, counted, reason) = CASES[index]
    row = decoded[index]
    assert (row["id"], row["revenue"], row["revenue_counted"], row["reject_reason"]) == (id_, revenue, counted, reason), name
    assert row["arrival"] is not None


def test_event_time_only_exact_layout(spark):
    stamps = ["2026-03-02 10:00:07", "2026-03-02T10:00:07", "2026-02-30 10:00:00", "2026-03-02 24:00:00", "", "2026-03-02 10:00:07.5"]
    rows = [(None, with_changes(timestamp=s), "t", 0, i, ARRIVAL) for i, s in enumerate(stamps)]
    got = {r["offset"]: r["event_time"] for r in decode.decode_orders(spark.createDataFrame(rows, ENV)).collect()}
    assert got[0] == dt.datetime(2026, 3, 2, 10, 0, 7)
    assert all(got[i] is None for i in range(1, len(stamps)))


def test_strict_mode_raises_on_first_reject(spark):
    rows = [(None, with_changes(), "t", 0, 0, ARRIVAL), (None, b"[1]", "t", 0, 1, ARRIVAL)]
    with pytest.raises(decode.RejectedMessageError, match="corrupt_message"):
        decode.decode_orders(spark.createDataFrame(rows, ENV), strict=True)


def test_wire_round_trip(spark):
    # Made-up orders, including an id with non-ASCII text and a NULL event time.
    orders = spark.createDataFrame(
        [
            (1, 0, "42", 1250, True, dt.datetime(2026, 3, 2, 10, 0, 7)),
            (2, 0, "007", -5, False, None),
            (3, 0, "é\"\\x", 0, True, dt.datetime(2026, 3, 29, 2, 30, 0)),
        ],
        "seq bigint, batch_id bigint, id string, revenue bigint, revenue_counted boolean, event_time timestamp_ntz",
    )
    payloads = {r["seq"]: r["payload"] for r in encode.encode_orders(orders).collect()}
    assert payloads[1] == '{"id": "42", "revenue": "1250", "revenue_counted": "True", "timestamp": "2026-03-02 10:00:07"}'
    assert payloads[2] == '{"id": "007", "revenue": "-5", "revenue_counted": "False", "timestamp": null}'
    assert payloads[3] == json.dumps({"id": "é\"\\x", "revenue": "0", "revenue_counted": "True", "timestamp": "2026-03-29 02:30:00"})
    env = spark.createDataFrame([(None, payloads[s].encode(), "t", 0, s, ARRIVAL) for s in payloads], ENV)
    back = {r["offset"]: (r["id"], r["revenue"], r["revenue_counted"], r["event_time"]) for r in decode.decode_orders(env).collect()}
    for r in orders.collect():
        assert back[r["seq"]] == (r["id"], r["revenue"], r["revenue_counted"], r["event_time"])


def test_format_event_time_ignores_session_zone(spark):
    orders = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 29, 2, 30, 0))], "seq bigint, event_time timestamp_ntz"
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        assert encode.format_event_time(orders).first()["event_text"] == "2026-03-29 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
