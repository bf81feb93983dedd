"""Extension points: a caller's projection, predicate and fold."""

from ordertally.operators.user_functions import map_records, reduce_per_batch

ROWS = [(1, 2**60 + 1), (1, None), (1, 5), (2, None), (3, -7), (3, -9)]


def test_python_folds_keep_large_integers_exact_next_to_nulls(spark):
    df = spark.createDataFrame(ROWS, "batch_id long, revenue long").repartition(3)
    largest = reduce_per_batch(df, "revenue", lambda a, b: max(a, b)).collect()
    assert {r.batch_id: r.value for r in largest} == {1: 2**60 + 1, 2: None, 3: -7}
    assert {r.batch_id: r.value for r in reduce_per_batch(df, "revenue", "sum").collect()} == {1: 2**60 + 6, 2: None, 3: -16}


def test_records_are_mapped_by_a_projection_and_a_predicate(spark):
    df = spark.createDataFrame(ROWS, "batch_id long, revenue long")
    assert sorted(tuple(r) for r in map_records(df, ["batch_id", "revenue * 2 AS doubled"], "revenue < 0").collect()) == [(3, -18), (3, -14)]
