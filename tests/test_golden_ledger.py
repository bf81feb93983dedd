"""The golden revision log: every kind of transition, in-batch repeats, a late timestamp."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordertally.operators import ledger

SCHEMA = "seq bigint, batch_id bigint, id string, revenue bigint, revenue_counted boolean, event_time timestamp_ntz"


def t(s):
    return dt.datetime(2024, 1, 1, 0, 0, s)


# (seq, batch, id, revenue, counted, event second, change, orders_delta, revenue_delta)
GOLDEN = [
    (0, 0, "1", 100, True, 10, "create", 1, 100),
    (1, 0, "2", 200, False, 10, "create", 0, 0),
    (2, 0, "3", 300, True, 10, "create", 1, 300),
    (3, 0, "6", 1000, True, 10, "create", 1, 1000),
    (4, 1, "1", 150, True, 11, "update", 0, 50),
    (5, 1, "2", 270, True, 11, "update", 1, 270),
    (6, 1, "3", 310, False, 11, "update", -1, -300),
    (7, 2, "4", 50, False, 12, "create", 0, 0),
    (8, 2, "4", 60, False, 12, "update", 0, 0),
    (9, 3, "1", 150, True, 13, "update", 0, 0),
    (10, 3, "2", 20, True, 13, "update", 0, -250),
    (11, 3, "5", 500, True, 13, "create", 1, 500),
    (12, 3, "5", 400, True, 1, "update", 0, -100),
]


@pytest.fixture()
def orders(spark):
    return spark.createDataFrame([(g[0], g[1], g[2], g[3], g[4], t(g[5])) for g in GOLDEN], SCHEMA)


def test_deltas_match_every_transition(orders):
    got = {r["seq"]: (r["change"], r["orders_delta"], r["revenue_delta"]) for r in ledger.deltas(orders).collect()}
    assert got == {g[0]: (g[6], g[7], g[8]) for g in GOLDEN}


def test_latest_keeps_last_arrival_even_with_older_timestamp(orders):
    assert sorted(r["seq"] for r in ledger.latest_orders(orders).collect()) == [3, 6, 8, 9, 10, 12]


def test_absolute_totals(orders):
    assert ledger.absolute_totals(orders).first().asDict() == {"total_orders": 4, "total_revenue": 1570}


def test_totals_history(orders):
    got = {r["batch_id"]: (r["total_orders"], r["total_revenue"]) for r in ledger.totals_history(ledger.deltas(orders)).collect()}
    assert got == {0: (3, 1400), 1: (3, 1420), 2: (3, 1420), 3: (4, 1570)}


def test_apply_deltas_equals_totals_for_any_batch_split(spark, orders):
    zero = spark.createDataFrame([(0, 0)], "total_orders bigint, total_revenue bigint")
    whole = ledger.apply_deltas(zero, ledger.deltas(orders)).first()
    first = ledger.apply_deltas(zero, ledger.deltas(orders.where("batch_id <= 1")))
    # The second half is computed against the state the first half left, as a stream would.
    second_changes = ledger.deltas(orders).where("batch_id > 1")
    resumed = ledger.apply_deltas(first, second_changes).first()
    assert (whole["total_orders"], whole["total_revenue"]) == (4, 1570)
    assert (resumed["total_orders"], resumed["total_revenue"]) == (4, 1570)


def test_ids_compare_as_exact_text(spark):
    rows = [(0, 0, "7", 10, True, None), (1, 0, "007", 20, True, None), (2, 0, " 7", 30, False, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert ledger.latest_orders(df).count() == 3
    assert ledger.absolute_totals(df).first().asDict() == {"total_orders": 2, "total_revenue": 30}
