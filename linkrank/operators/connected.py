"""Connected pages: groups of pages that links join, whatever their direction."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.stats import reliable
from linkrank.operators.graph import vertex_set


def _chosen(links: DataFrame, turn: int) -> DataFrame:
    """(id, chosen): of each linked page and its neighbours, the first in an order drawn by ``turn``."""
    mask = F.lit(random.Random(turn).getrandbits(62))
    ends = links.union(links.select("b", "a"))
    # An id's place is the id with some bits turned over, so the place tells the id.
    near = ends.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(mask)).alias("near"))
    return near.select(F.col("a").alias("id"), F.least(F.col("a").bitwiseXOR(mask), "near")
                       .bitwiseXOR(mask).alias("chosen"))


def connected_pages(edges: DataFrame) -> DataFrame:
    """(node, component, pages) for every page of the distinct edges (src, dst).

    ``component`` is the smallest name among all pages connected with the
    node, itself included, and ``pages`` their number. A page whose only edge
    leads to itself is alone.

    In each round, every page chooses one of its neighbours or itself, and
    the links then join the chosen pages only. As the order by which they
    choose is drawn anew, a fixed share of the linked pages drops out on
    average each round, whatever the shape of the graph, so all rounds
    together cost little more than the first.
    """
    ids = reliable(vertex_set(edges).withColumn("id", F.monotonically_increasing_id()))
    links = reliable(edges.where("src != dst")
                     .join(ids.toDF("src", "a"), "src").join(ids.toDF("dst", "b"), "dst")
                     .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    rounds: list[DataFrame] = []
    while links.take(1):
        chosen = reliable(_chosen(links, len(rounds)))
        rounds.append(chosen)
        links = reliable(links.join(chosen.toDF("a", "of_a"), "a").join(chosen.toDF("b", "of_b"), "b")
                         .where("of_a != of_b")
                         .select(F.least("of_a", "of_b").alias("a"), F.greatest("of_a", "of_b").alias("b"))
                         .distinct())
    # A page's group is what its choice chose, and so on to the last round; smallest rounds first.
    group = ids.select("id", F.col("id").alias("group")).limit(0)
    for chosen in reversed(rounds):
        group = reliable(chosen.join(group.toDF("chosen", "group"), "chosen", "left")
                         .select("id", F.coalesce("group", "chosen").alias("group")))
    named = reliable(ids.join(group, "id", "left").select("node", F.coalesce("group", "id").alias("group")))
    sizes = named.groupBy("group").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("pages"))
    return named.join(sizes, "group").select("node", "component", "pages")
