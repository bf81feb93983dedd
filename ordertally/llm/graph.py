"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.common import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node, ``root``, that each linked ``node`` can reach. ``links`` has two columns of one type.

    The smallest node itself isn't listed. Alternating star contraction: every
    node points its larger neighbours, then its smaller ones, to the smallest
    neighbour it knows, until each component is a star around its smallest
    node. The steps grow with the logarithm of a component's size. Each step's links go to the checkpoint folder, so
    lost executors cost a reread, and no step lists a node's neighbours in one row.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root").distinct()
    edges = checkpoint(edges)
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()) != before:
        before = now
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    # A node's larger neighbours are the rows that name it as root.
    least = edges.groupBy("node").agg(F.min("root").alias("least")).withColumnRenamed("node", "root")
    return edges.join(least, "root", "left").select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return least.withColumnRenamed("least", "root").unionAll(moved).distinct()
