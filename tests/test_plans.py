"""Physical plans keep the properties that matter at scale."""

from ordertally.operators import ledger
from ordertally.operators.sequence import plan_key_splits, with_previous
from ordertally.plans import history, messages


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_version_limits_before_the_shuffle(spark, small_tables):
    text = plan_text(history.latest_orders(spark, small_tables))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_totals_aggregate_partially_and_read_only_needed_columns(spark, small_tables):
    df = history.absolute_totals(spark, small_tables)
    text = plan_text(df)
    assert "partial_max_by" in text
    assert "event_time" not in text.split("FileScan")[-1].split("ReadSchema")[-1].split("\n")[0]


def test_filters_reach_the_scan(spark, small_tables):
    text = plan_text(history.filter_counted(spark, small_tables))
    assert "PushedFilters: [IsNotNull(revenue_counted), EqualTo(revenue_counted,true)]" in text


def test_ledger_plans_run_no_python(spark, small_tables):
    for df in (
        messages.stream_changes(spark, small_tables),
        messages.revision_profile(spark, small_tables),
        history.totals_history(spark, small_tables),
    ):
        text = plan_text(df)
        assert "EvalPython" not in text and "MapInPandas" not in text and "FlatMapGroupsInPandas" not in text


def test_split_keys_window_on_key_and_part_with_broadcast_carry(spark):
    rows = [("hot", i, i % 7) for i in range(3000)] + [(f"k{i}", i, 1) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t bigint, v bigint")
    splits = plan_key_splits(df, ["k"], ["t"], target_share=0.05)
    assert splits.parts > 2
    text = plan_text(with_previous(df, ["k"], ["t"], ["v"], splits=splits))
    assert "hashpartitioning(k#" in text and "_part" in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_totals_of_latest_versions_without_window(spark):
    df = spark.createDataFrame([(1, 0, "a", 5, True, None)], ", ".join(
        ["seq bigint", "batch_id bigint", "id string", "revenue bigint", "revenue_counted boolean", "event_time timestamp_ntz"]
    ))
    assert "Window" not in plan_text(ledger.absolute_totals(df))
