"""Connected components of links between ids, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.common import save


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "other")
    least = save(both.groupBy("node").agg(F.min("other").alias("least")), "least")
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Point every smaller neighbour of a node, and the node, to the smallest."""
    least = save(edges.groupBy("high").agg(F.min("low").alias("least")), "least")
    moved = (edges.join(least, "high").where("low > least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has two long columns, each row an undirected link. Returns
    (id, component) for every id that has a link to another id. Null ids and
    links of an id to itself are ignored. Two alternating steps flatten the
    graph to stars, in a number of rounds that grows with the logarithm of
    its size. Each round is saved, the minima too: with plain tables on both
    sides of a join, adaptive execution can split a hot node. Nothing passes
    through the driver but a row count and a checksum.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = save(links.where(a != b).select(F.greatest(a, b).alias("high"),
                                            F.least(a, b).alias("low")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
                        ).first()
        if now == state or not now[0]:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())
        state = now
        edges = save(_small_star(_large_star(edges)), "links")
