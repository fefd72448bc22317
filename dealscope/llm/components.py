"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.spread import join_totals
from dealscope.session import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and the smallest node reachable from it (``root``), for every linked node.

    Nodes are 64-bit integers.  Large-star and small-star steps alternate: each points a
    node's neighbours at the smallest one, until every component is a star around its
    smallest node.  The number of steps grows with the logarithm of a component's
    diameter.  Each step's links are written as a table, so lost executors cost one step.
    Links from a node to itself and repeated links are harmless; an empty table gives an
    empty result.
    """
    pairs = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root")).where("node != root")
    pairs, before = materialize(pairs.distinct()), None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return _with_roots(pairs)
        before = now
        pairs = materialize(_small_star(_large_star(pairs)))


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = pairs.union(pairs.select("root", "node")).toDF("node", "root")
    near = join_totals(both, _smallest(both), "node").where("root > node")
    return near.select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    near = join_totals(pairs, _smallest(pairs), "node")
    ends = F.explode(F.array("node", "root")).alias("node")
    return near.select(ends, F.col("least").alias("root")).where("node != root").distinct()


def _with_roots(stars: DataFrame) -> DataFrame:
    return stars.union(stars.select("root", "root").distinct())
