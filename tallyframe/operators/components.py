"""Connected components with DataFrame joins.

Each round rewires every node to the smallest id it can see: first its larger neighbours
are linked to the smallest one ("large star"), then its smaller neighbours ("small star").
Paths shrink to a fraction of their length per round, so the number of rounds grows with
the logarithm of the longest path, and the loop ends only when a round changes nothing.
A round is pre-aggregated minimums and equi-joins, so a node with very many neighbours is
a skewed join that adaptive execution splits.  The links are checkpointed after each round:
lineage stays one round long and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import durable


def _nearest(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("low"))


def _round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links (u, v) with v < u."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = _nearest(both).select("u", F.least("u", "low").alias("low"))
    large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
    low = _nearest(large)
    small = large.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return small.union(low.select("u", F.col("low").alias("v"))).distinct()


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links; the sum runs over decimals, so it cannot overflow."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node linked to another one; component = smallest node id
    that it can reach.  Null ends and links of a node to itself say nothing and are skipped."""
    links = durable(edges.where(F.col(a) != F.col(b))
                    .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before, after = None, _state(links)
    while after != before:
        links = durable(_round(links))
        before, after = after, _state(links)
    roots = links.select(F.col("v").alias("u"), "v").distinct()
    return links.union(roots).select(F.col("u").alias("node"), F.col("v").alias("component"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(left, component) for every left node of ``edges``; component = smallest left id.

    Left nodes that share a right node are linked through that node's smallest left one."""
    e = durable(edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct())
    lowest = e.groupBy("r").agg(F.min("l").alias("low"))
    found = connected_components(e.join(lowest, "r"), "l", "low")
    return e.select("l").distinct().join(found, F.col("l") == F.col("node"), "left").select(
        F.col("l").alias(left), F.coalesce("component", "l").alias("component"))
