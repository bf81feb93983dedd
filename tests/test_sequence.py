"""Skew-safe sequence operators against brute-force answers, with hot-key splitting forced on."""

import random

import pandas as pd
from ordertally.operators.sequence import plan_key_splits, running_totals, with_previous


def made_up_rows(n=3000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One key takes about a third of all rows; the rest follow a long tail.
        key = "hot" if rng.random() < 0.34 else f"k{int(rng.paretovariate(1.2)) % 400}"
        rows.append((key, rng.randrange(10**6), i, rng.randrange(-50, 100)))
    return rows


def test_with_previous_matches_brute_force_when_hot_keys_split(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "k string, t bigint, o bigint, v bigint")
    splits = plan_key_splits(df, ["k"], ["t", "o"], target_share=0.02)
    assert ("hot",) in splits.ranges and splits.ranges[("hot",)][2] >= 3
    got = {r["o"]: (r["prev_v"], r["has_previous"]) for r in with_previous(df, ["k"], ["t", "o"], ["v"], splits=splits).collect()}

    pdf = pd.DataFrame(rows, columns=["k", "t", "o", "v"]).sort_values(["k", "t", "o"])
    pdf["prev"] = pdf.groupby("k")["v"].shift(1)
    pdf["has"] = pdf.groupby("k").cumcount() > 0
    for r in pdf.itertuples():
        expected = (None if pd.isna(r.prev) else int(r.prev), bool(r.has))
        assert got[r.o] == expected, r


def test_with_previous_default_plan(spark):
    rows = made_up_rows(800, seed=5)
    df = spark.createDataFrame(rows, "k string, t bigint, o bigint, v bigint")
    out = with_previous(df, ["k"], ["t", "o"], ["v"])
    assert out.count() == len(rows)
    assert out.where("has_previous").count() == len(rows) - len({r[0] for r in rows})


def test_running_totals_match_cumulative_sum(spark):
    rng = random.Random(9)
    rows = [(i, rng.randrange(-100, 100)) for i in rng.sample(range(100000), 2000)]
    df = spark.createDataFrame(rows, "b bigint, x bigint")
    got = {r["b"]: r["cum_x"] for r in running_totals(df, ["b"], ["x"]).collect()}
    total = 0
    for b, x in sorted(rows):
        total += x
        assert got[b] == total


def test_keyed_running_totals_match_per_key_cumulative_sums(spark):
    rng = random.Random(21)
    rows = [("big" if rng.random() < 0.5 else f"p{rng.randrange(20)}", i, rng.randrange(1, 5)) for i in range(4000)]
    df = spark.createDataFrame(rows, "p string, o bigint, x bigint")
    splits = plan_key_splits(df, ["p"], ["o"], target_share=0.05)
    assert ("big",) in splits.ranges
    got = {r["o"]: r["cum_x"] for r in running_totals(df, ["o"], ["x"], key_cols=["p"], splits=splits).collect()}
    totals = {}
    for p, o, x in sorted(rows, key=lambda r: r[1]):
        totals[p] = totals.get(p, 0) + x
        assert got[o] == totals[p]


def test_topic_offsets_are_dense_per_partition(spark):
    from pyspark.sql import functions as F

    from ordertally.sinks.topics import topic_envelopes

    msgs = spark.createDataFrame([(f"k{i % 37}", i) for i in range(2000)], "k string, s bigint")
    env = topic_envelopes(msgs, "t", F.col("k").cast("binary"), F.col("s").cast("string").cast("binary"), [F.col("s")], 4)
    by_partition = {}
    for r in env.collect():
        by_partition.setdefault(r["partition"], []).append((r["offset"], int(bytes(r["value"]).decode())))
    for rows in by_partition.values():
        rows.sort()
        assert [o for o, _ in rows] == list(range(len(rows)))
        assert [s for _, s in rows] == sorted(s for _, s in rows)
