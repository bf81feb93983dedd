"""Each query with reference SQL against DuckDB over the same tables (sf0.01 and the odd copy)."""

import datetime as dt
import decimal

import duckdb
import pytest

from ordertally.plans import history, messages, reference_sql, streams

TABLES = [
    "order_messages", "order_history", "store_snapshot", "result_messages", "offset_commits", "events", "orders",
]
# Queries whose stream form is slower; the table form is compared for them as well.
PLAN_MODULES = [history, messages, streams]


def plan_function(name):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(normalise(v) for v in r) for r in rel.fetchall()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(reference_sql.REFERENCE_SQL))
def test_query_matches_reference_sql(spark, tables_dir, name):
    cols, expected = duck_rows(tables_dir, reference_sql.REFERENCE_SQL[name])
    df = plan_function(name)(spark, tables_dir)
    assert sorted(df.columns) == sorted(cols)
    actual = [tuple(normalise(r[c]) for c in cols) for r in df.collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
