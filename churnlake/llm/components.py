"""Connected components of a graph given as an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pair(a: Column | str, b: Column | str) -> Column:
    return F.struct(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))


def _contract(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to the smallest node in reach."""
    if larger:
        both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = edges.select(F.inline(both))
    least = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("root"))
    joined = edges.join(least, edges.a == least.node)
    if larger:
        moved = joined.where("b > a").select(F.inline(F.array(_pair("b", "root"))))
    else:
        moved = joined.select(F.inline(F.array(_pair("b", "root"), _pair("a", "root"))))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The component of every node that has an edge, as (``node``, ``root``); the root is the smallest node.

    ``edges`` holds node ids as ``a`` and ``b``. Each round is written to
    ``folder``, a new folder that all executors reach. No node's neighbours are
    ever gathered, so a component may hold any share of the graph.
    """
    spark = edges.sparkSession
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, step = None, 0
    while True:
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.schema("a long, b long").parquet(f"{folder}/{step}")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before, step = state, step + 1
        edges = _contract(_contract(edges, larger=True), larger=False)
