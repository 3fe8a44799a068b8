"""Graph construction and graph-level aggregates over an edge table (src, dst).

Aggregations here use partial (map-side) aggregation, so a hub page that
sources or receives a large share of all edges shrinks to one row per map
task before any shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.hashing import md5_bucket
from linkrank.functions.stats import reliable


def distinct_edges(pairs: DataFrame) -> DataFrame:
    """Collapse parallel edges; self-loops are kept."""
    return pairs.select("src", "dst").distinct()


def vertex_set(edges: DataFrame) -> DataFrame:
    """Every name that is the source or target of an edge, once."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def adjacency_list(edges: DataFrame) -> DataFrame:
    """Per source: its distinct targets sorted by code point, and their number.

    The output holds one array per source by definition, so a hub's full
    target list ends up in one row; ranking never uses this table and works
    on flat edges instead.
    """
    return edges.groupBy("src").agg(
        F.sort_array(F.collect_list("dst")).alias("outlinks"),
        F.count(F.lit(1)).alias("out_degree"))


def degree_table(edges: DataFrame) -> DataFrame:
    """(node, in_degree, out_degree) for every vertex, from one aggregate.

    Each edge is emitted twice, once per endpoint, and one grouped sum gives
    both degrees; a self-loop counts once in each.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("node"), F.lit(1).alias("i"), F.lit(0).alias("o")),
    )).alias("e")).select("e.*")
    return ends.groupBy("node").agg(F.sum("i").cast("long").alias("in_degree"),
                                    F.sum("o").cast("long").alias("out_degree"))


def graph_stats(edges: DataFrame) -> DataFrame:
    """One row: num_links, num_nodes, nodes_with_outlinks."""
    deg = degree_table(edges)
    return deg.agg(
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("long").alias("num_links"),
        F.count(F.lit(1)).alias("num_nodes"),
        F.count_if(F.col("out_degree") > 0).alias("nodes_with_outlinks"))


def graph_profile(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sizes, dangling and unlinked pages, self-loops and largest degrees.

    One row, or one row per group of ``keys`` (for example per shard). Each
    edge is emitted once per endpoint and summed per vertex (a partial
    aggregate), then the vertex table is reduced per group.
    """
    keys = list(keys)
    ends = edges.select(*keys, F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.lit(0).alias("i"), F.lit(1).alias("o"),
                 (F.col("src") == F.col("dst")).cast("int").alias("s")),
        F.struct(F.col("dst").alias("node"), F.lit(1).alias("i"), F.lit(0).alias("o"),
                 F.lit(0).alias("s")),
    )).alias("e")).select(*keys, "e.*")
    deg = ends.groupBy(*keys, "node").agg(F.sum("i").alias("i"), F.sum("o").alias("o"),
                                          F.sum("s").alias("s"))
    stats = [
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("edges"),
        F.count(F.lit(1)).alias("vertices"),
        F.count_if(F.col("o") == 0).alias("no_out_links"),
        F.count_if(F.col("i") == 0).alias("no_in_links"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("self_loops"),
        F.max("i").cast("long").alias("max_in_degree"),
        F.max("o").cast("long").alias("max_out_degree"),
    ]
    return deg.groupBy(*keys).agg(*stats) if keys else deg.agg(*stats)


def top_in_degree(edges: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most linked-to vertices, ties by node; planned as a top-k."""
    deg = degree_table(edges)
    top = deg.orderBy(F.desc("in_degree"), F.asc("node")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("in_degree"), F.asc("node"))).alias("position"),
        "node", "in_degree")


def approx_graph_size(pairs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct edges and vertices with HyperLogLog++ sketches.

    Sketches ignore repeats, merge across tasks without a shuffle of the
    data, and with ``rsd`` 0.01 stay well inside a 5% relative error.
    """
    # Exploding duplicates each edge struct, which a sketch ignores; one scan
    # and one aggregate give both estimates.
    both = pairs.select(F.struct("src", "dst").alias("e"),
                        F.explode(F.array("src", "dst")).alias("n"))
    return both.agg(
        F.approx_count_distinct("e", rsd).cast("long").alias("approx_edges"),
        F.approx_count_distinct("n", rsd).cast("long").alias("approx_vertices"))


def edge_layouts(edges: DataFrame, partitions: int = 100) -> DataFrame:
    """Compare ways to spread a distinct edge table over a square number of partitions.

    The layouts deal an edge by a hash of its source, of its target, of both
    together (``pair``), or by one hash for the row and one for the column of a
    square (``grid``). One row per layout: ``max_edges`` in its fullest
    partition; ``skew``, how many times the average that is; ``page_copies``,
    the pages that the edges of each partition touch, summed; and
    ``copies_per_page``. More copies mean more ranks to send in each round.
    An empty table gives no rows.
    """
    side = math.isqrt(partitions)
    if side * side != partitions:
        raise ValueError("the number of partitions must be a square")
    src, dst = F.col("src"), F.col("dst")
    places = {"source": md5_bucket(src, partitions), "target": md5_bucket(dst, partitions),
              "pair": md5_bucket(F.concat(src, F.lit(">"), dst), partitions),
              "grid": side * md5_bucket(src, side) + md5_bucket(dst, side)}
    edges = reliable(edges.select("src", "dst"))
    n_edges, n_pages = edges.count(), vertex_set(edges).count()
    dealt = edges.select("src", "dst", F.explode(F.array(
        *[F.struct(F.lit(name).alias("layout"), place.alias("part")) for name, place in places.items()]
    )).alias("at")).select("at.layout", "at.part", "src", "dst")
    fullest = (dealt.groupBy("layout", "part").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("layout").agg(F.max("n").alias("max_edges")))
    copies = (dealt.select("layout", "part", F.explode(F.array("src", "dst")).alias("node")).distinct()
              .groupBy("layout").agg(F.count(F.lit(1)).alias("page_copies")))
    return fullest.join(copies, "layout").select(  # without edges, there is nothing to divide
        "layout", "max_edges", (F.col("max_edges") / F.lit(n_edges / partitions)).alias("skew"),
        "page_copies", (F.col("page_copies") / F.lit(float(n_pages))).alias("copies_per_page"))
