"""Topics stored as folders of part files, exact JSON and number reading, commits, and joins with hot keys."""

import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F

from ordertally.functions import wire
from ordertally.operators import decode
from ordertally.plans import history, messages, streams
from ordertally.sinks import files
from ordertally.sinks.store import VersionedTable
from ordertally.sources import tables


@pytest.mark.parametrize("query", ["read_replay_orders", "stream_totals", "result_consumer_job"])
def test_topic_in_part_files_gives_the_same_rows(spark, data_dir, scratch, query):
    single = f"{data_dir}/sf0.001"
    for name in ("order_messages", "result_messages"):
        tables.read_table(spark, single, name).repartition(4).write.parquet(f"{scratch}/{name}.parquet")
    run = getattr(streams, query)
    expected = run(spark, single)
    assert expected.count() > 0
    assert_same_rows(run(spark, scratch), expected)


# Payloads made up for the test.
@pytest.mark.parametrize(("payload", "reason", "order_id", "revenue"), [
    ('{"id": "1", "revenue": 1250, "revenue_counted": true}', None, "1", 1250),
    ('{"id": "1", "revenue": 1250.0, "revenue_counted": true}', "bad_revenue", None, None),
    ('{"id": 42, "revenue": "7", "revenue_counted": true}', None, "42", 7),
    ('{"id": 42.0, "revenue": "7", "revenue_counted": true}', "missing_id", None, None),
    ('{"id": 123456789012345678901234, "revenue": "7", "revenue_counted": true}', None, "123456789012345678901234", 7),
    (' {"id": "1", "revenue": "7", "revenue_counted": true} \n', None, "1", 7),
    ('{"id": "1", "revenue": "7", "revenue_counted": true} {"id": "2"}', "corrupt_message", None, None),
    ('{"id": "1", "revenue": "7", "revenue_counted": true}}', "corrupt_message", None, None),
    ('{"id": "1", "id": "2", "revenue": "7", "revenue_counted": true}', None, "2", 7),
    ("[1]", "corrupt_message", None, None),
    ("", "corrupt_message", None, None),
])
def test_a_message_is_exactly_one_object(spark, payload, reason, order_id, revenue):
    rows = spark.createDataFrame([(payload,)], "value string").select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.timestamp_seconds(F.lit(0)).alias("timestamp"),
    )
    row = decode.decode_orders(rows).first()
    assert (row.reject_reason, row.id, row.revenue) == (reason, order_id, revenue)


@pytest.mark.parametrize(("text", "value"), [
    ("17", 17), ("1234.0", 1234), ("-5.", -5), ("1e3", 1000), ("1.5e1", 15), ("1200e-2", 12), ("0.000", 0), ("9.2e18", 9_200_000_000_000_000_000),
    ("17.00000000000000000001", None), ("12345678901234567.5", None), ("1234.0000001", None), ("1e-1", None), ("1e99", None), ("abc", None), ("", None), (".", None),
])
def test_whole_numbers_are_exact(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(wire.whole_number_text(F.col("t"))).first()[0] == value


def test_every_committed_batch_is_recognised(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/table")
    for batch in range(6):
        table.commit(spark.range(batch), batch)
    assert [table.commit_for_batch(b)["batch_id"] for b in range(6)] == list(range(6))
    assert table.commit_for_batch(6) is None


def test_documents_are_renamed_into_place(spark, scratch):
    path = f"{scratch}/note.json"
    assert files.write_json(spark, path, {"a": 1})
    assert not files.write_json(spark, path, {"a": 2})
    assert files.write_json(spark, path, {"a": 3}, overwrite=True)
    assert files.read_json(spark, path) == {"a": 3}
    assert [n for n in files.list_names(spark, scratch) if not n.endswith(".crc")] == ["note.json"]


def test_plans_move_no_payloads(spark, data_dir):
    for query in (messages.resume_from_commits, messages.orders_feed_totals):
        plan = query(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "value#" not in plan
    assert "hashpartitioning" not in plan
    assert history.seed_totals(spark, f"{data_dir}/sf0.001").count() == 1
