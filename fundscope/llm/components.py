"""Roots of trees, and connected components of a graph of links, by jumping and hooking to smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.common import stage


def tree_roots(rows: DataFrame) -> DataFrame:
    """``rows`` with ``root`` moved up to the top of each ``node``'s tree.

    At first ``root`` is a node's parent, or the node itself. Each round doubles
    the distance that is covered.
    """
    others = [c for c in rows.columns if c != "root"]
    while True:
        above = rows.select(F.col("node").alias("root"), F.col("root").alias("up"))
        moved = F.coalesce(F.col("up") != F.col("root"), F.lit(False)).alias("moved")
        jumped = rows.join(above, "root", "left").select(*others, F.coalesce("up", "root").alias("root"), moved)
        jumped = stage(jumped, "trees")
        rows = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            return rows


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every node in ``links`` (``a``, ``b``).

    Each round links every node's larger neighbours to its smallest neighbour,
    then its smaller ones, until every node points at its root. The number of
    rounds grows with the logarithm of the component's size. A node with very
    many links costs no more than its links: smallest neighbours are found by
    aggregation, and rows are stored between rounds.
    """
    pairs = stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    if pairs.isEmpty():
        return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        pairs = stage(small.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct(), "links")
        # Done when every node has one root and no root has a root of its own.
        ends = pairs.select(F.explode(F.array(F.struct("a", F.lit(1).alias("up")), F.struct(F.col("b").alias("a"), F.lit(0).alias("up")))).alias("e"))
        nodes = ends.groupBy("e.a").agg(F.sum("e.up").alias("up"), F.min("e.up").alias("least"))
        if nodes.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("least") == 0))).isEmpty():
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
