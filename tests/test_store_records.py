"""Stored records in all their text forms, against Python's own readers."""

import ast
import json

import pytest
from pyspark.sql import functions as F

from ordertally.operators import store
from ordertally.plans import history, messages

FIELDS = ("revenue", "revenue_counted", "timestamp")
# Values made up for the test.
VALUES = [
    str({"id": "42", "revenue": "7", "revenue_counted": "True", "timestamp": "2026-03-02 10:00:07"}),
    "{u'revenue': u'7', u'revenue_counted': u'False', u'id': u'42'}",
    str({"revenue": 7, "revenue_counted": True, "timestamp": None}),
    str({"revenue": -7, "revenue_counted": False, "note": "it's, True, u'x' {a: None}"}),
    str({"revenue": "7", "note": 'both " and \' and \\ and \n\x00\x85'}),
    "{u'revenue': u'\\xe97', u'note': u'\\U0001f600'}",
    "{'revenue': '7', }", "{ }", "  {'revenue': 12.5}  ", '{"revenue": true, "revenue_counted": "True"}',
    "{'revenue': '7'} x", "{'revenue': '7'}, {'revenue': '8'}", "{'revenue': ", "['revenue']", "{'revenue'}", "", "1234.0", "OK", None,
]


def plainly(value):
    for read in (json.loads, ast.literal_eval):
        try:
            found = read(value)
        except (ValueError, SyntaxError, TypeError):
            continue
        if isinstance(found, dict):
            return tuple(as_text(found.get(name)) for name in FIELDS)
    return None


def as_text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def test_records_read_like_python_and_json(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "value string")
    for row in df.withColumn("record", store.read_record(F.col("value"))).collect():
        assert (None if row.record is None else tuple(row.record)) == plainly(row.value), row.value


@pytest.mark.parametrize("query", [
    history.reconcile_saved_totals, history.store_key_conflicts, history.migrate_store_values, history.upsert_orders, history.non_record_store_keys,
    history.history_store_drift, messages.lookup_previous, messages.new_orders, messages.updated_orders, messages.probe_existing,
])
def test_store_queries_run_no_python(spark, data_dir, query):
    plan = query(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan
