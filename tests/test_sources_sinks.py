"""Generated orders, topic publishing and reading back."""

import os

from pyspark.sql import functions as F

from ordertally.operators import ledger
from ordertally.sinks.topics import publish, read_topic
from ordertally.sources.generate import generate_orders


def test_generated_orders_are_deterministic_and_uniform(spark):
    a = generate_orders(spark, 20000, ids=50, seed=3)
    b = generate_orders(spark, 20000, ids=50, seed=3).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    stats = a.agg(
        F.countDistinct("id").alias("ids"), F.min("revenue").alias("lo"), F.max("revenue").alias("hi"),
        F.avg(F.col("revenue_counted").cast("int")).alias("counted"),
    ).first()
    assert stats["ids"] == 50 and stats["lo"] >= 1 and stats["hi"] <= 10000
    assert 0.45 < stats["counted"] < 0.55
    assert ledger.absolute_totals(a).first()["total_orders"] <= 50
