"""How many ranking rounds a graph needs until its ranks stand still.

Ranks themselves need not be kept for this. A round is linear, so the change
of a page's rank in one round is ``damping`` times the sum of the changes that
its linking pages had in the round before, each divided by the page's
out-degree. Pages whose rank no longer moves drop out by themselves, and a
graph leaves the rounds as soon as nothing in it can move by more than the
tolerance again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators import ranking as R
from linkrank.session import scratch_path
from linkrank.sources import fs


def next_changes(graph: R.PreparedGraph, changes: DataFrame, damping: float) -> DataFrame:
    """The changes (vid, nsplit, rank, graph) of the round after that of ``changes``.

    All pages that link to a page belong to its graph, whose number goes along.
    """
    sums = R.sent_shares(graph, changes, "graph").groupBy("vid").agg(
        (F.sum("share") * damping).alias("rank"), F.min("graph").alias("graph"))
    return graph.vertices.join(sums, "vid").select("vid", "nsplit", "rank", "graph")


def rounds_until_settled(edges: DataFrame, key: str, tolerance: float = 0.001,
                         damping: float = R.DAMPING) -> DataFrame:
    """(key, num_nodes, rounds) for each graph of a distinct edge table (key, src, dst).

    ``rounds`` is the first round after which no page's rank ever changes by
    more than ``tolerance`` in one round; 0 if none does in any round. All
    graphs advance in the same jobs.

    The changes of all pages together shrink by the factor ``damping`` or more
    in each round, so once their sum is within the tolerance, every later
    change of a single page is too. Until then a change may grow again, where
    many pages link to one, so the largest change alone can't end the search.
    """
    if tolerance <= 0 or not 0 <= damping < 1:
        raise ValueError("needs a tolerance above 0 and a damping from 0 to below 1")
    spark = edges.sparkSession
    graph = R.prepare_graph(edges, [key])
    sizes = {r[key]: r["n"] for r in graph.ids.groupBy(key).agg(F.count(F.lit(1)).alias("n")).collect()}
    kind = graph.ids.schema[key].dataType.simpleString()
    # Graphs go by numbers here: sums that carry a name along would have to sort all shares.
    numbers = {k: n for n, k in enumerate(sizes)}
    codes = spark.createDataFrame([(n, k) for k, n in numbers.items()], f"graph int, name {kind}")
    of_graph = graph.ids.join(F.broadcast(codes), graph.ids[key].eqNullSafe(codes["name"])).select(
        "vid", "graph")
    rounds = dict.fromkeys(numbers.values(), 0)
    start = graph.vertices.select("vid", "nsplit", F.lit(1.0).alias("rank"))
    with R.planned_partitions(spark, graph.partitions):
        changes = (R.rank_round(graph, start, damping).join(of_graph, "vid")
                   .select("vid", "nsplit", (F.col("rank") - 1).alias("rank"), "graph"))
        at, earlier = 1, None
        while True:
            path = scratch_path(spark, "rank-changes")
            changes.where("rank != 0").write.parquet(path)
            if earlier:
                fs.delete_own(spark, earlier)
            changes, earlier = spark.read.schema(changes.schema).parquet(path), path
            moving = []
            for r in changes.groupBy("graph").agg(F.max(F.abs("rank")).alias("most"),
                                                  F.sum(F.abs("rank")).alias("all")).collect():
                if r["most"] > tolerance:
                    rounds[r["graph"]] = at
                if r["all"] > tolerance:
                    moving.append(r["graph"])
            if not moving:
                break
            changes = next_changes(graph, changes.where(F.col("graph").isin(moving)), damping)
            at += 1
    fs.delete_own(spark, earlier)
    graph.release()
    schema = f"{key} string, num_nodes long, rounds int"
    return spark.createDataFrame([(k, n, rounds[numbers[k]]) for k, n in sizes.items()], schema)
