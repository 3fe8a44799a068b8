"""Damped iterative link ranking over a distinct edge table.

The model (kept exactly): every vertex starts at 1.0; each round, for every
vertex v at once, ``r(v) = (1 - d) + d * sum(r(u) / outdeg(u))`` over edges
u -> v. There is no division by the vertex count and no convergence test;
rank held by vertices without out-links is not passed on.

Names are replaced by 64-bit vertex ids once. Execution plan of one round,
on flat edges of ids (never per-source arrays):

1. ranks -> one row per (source, split) -> shuffle on (src, split)
2. join with the edges, which were partitioned once on (src, split) and
   persisted, so the edges are not shuffled again in any round
3. partial + final sum of the shares by target (map-side combine)
4. left join from the persisted vertex table, partitioned by vertex id,
   which is co-partitioned with the sum, so pages without in-links get the
   base rank without another shuffle of the vertices.

A source with a huge out-degree is split into several ``split`` buckets by a
hash of the target, so no single task has to join all of its edges; its rank
row is repeated once per bucket, which adds at most one row per
``split_edges`` edges.

Every round's ranks are written to a state folder (under the session's
checkpoint folder unless given) and read back. That cuts the lineage, keeps
the plan the same size in every round, survives lost executors, and lets a
stopped run resume from the last completely saved round.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.functions.stats import BROADCAST_ROW_LIMIT, with_global_position
from linkrank.session import checkpoint_dir
from linkrank.sources import fs
from linkrank.sources.buckets import read_buckets, write_buckets

DAMPING = 0.85
ITERATIONS = 10
# Vertices whose ranks may be broadcast to every task in the broadcast plan.
BROADCAST_VERTEX_LIMIT = 250_000
# Edges per partition of the laid-out graph; the partition count is capped by
# the session's shuffle partitions and floored by its default parallelism.
EDGES_PER_PARTITION = 2_000_000


def base_rank(damping: float) -> float:
    """The rank of a vertex with no in-links: 1 - damping (0.15 by default)."""
    return float(f"{1.0 - damping:.12g}")


def init_ranks(vertices: DataFrame, value: float = 1.0) -> DataFrame:
    """(node, rank) with the same starting rank for every vertex."""
    return vertices.select("node", F.lit(float(value)).alias("rank"))


def rank_contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """(src, dst, contrib): each source's rank divided by its out-degree, per edge."""
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_d"))
    # The share is found per source first, so the edges are joined only once.
    shares = deg.join(ranks.withColumnRenamed("node", "src"), "src").select(
        "src", (F.col("rank") / F.col("_d")).alias("contrib"))
    return edges.join(shares, "src").select("src", "dst", "contrib")


def sum_contributions(contribs: DataFrame, damping: float = DAMPING) -> DataFrame:
    """(node, rank) for pages with in-links: base + damping * sum of shares."""
    return contribs.groupBy("dst").agg(F.sum("contrib").alias("_s")).select(
        F.col("dst").alias("node"),
        (F.lit(base_rank(damping)) + F.lit(damping) * F.col("_s")).alias("rank"))


def fill_missing_ranks(vertices: DataFrame, ranks: DataFrame,
                       damping: float = DAMPING) -> DataFrame:
    """Every vertex with its rank, or the base rank when it has none."""
    return vertices.select("node").join(ranks, "node", "left").select(
        "node", F.coalesce("rank", F.lit(base_rank(damping))).alias("rank"))


@dataclass
class PreparedGraph:
    """Edges and vertices laid out for repeated rounds, with integer vertex ids."""

    keys: list[str]
    ids: DataFrame        # keys, node, vid: the name of every vertex id (checkpointed)
    edges: DataFrame      # s, d (vertex ids), deg (double), split
    vertices: DataFrame   # vid, nsplit (0 without out-links)
    n_edges: int
    n_vertices: int
    strategy: str
    partitions: int

    def release(self) -> None:
        self.edges.unpersist()
        self.vertices.unpersist()

    def named(self, ranks: DataFrame) -> DataFrame:
        """(keys..., node, rank) for ranks keyed by vertex id."""
        return ranks.join(self.ids, "vid").select(*self.keys, "node", "rank")


def prepare_graph(edges: DataFrame, keys: Sequence[str] = (), strategy: str = "auto",
                  partitions: int | None = None, split_edges: int | None = None,
                  ids_path: str | None = None) -> PreparedGraph:
    """Lay out a distinct edge table (keys, src, dst) for ranking rounds.

    Names become 64-bit vertex ids once, in a dictionary written to the
    checkpoint folder; every round then moves ids and doubles instead of
    names. Ids are unique across key groups, so graphs of different keys
    stay apart without carrying the keys through the rounds.

    ``strategy`` is ``copartitioned`` (edges partitioned once by source and
    reused) or ``broadcast`` (ranks broadcast to the edges, which then never
    move); ``auto`` and ``broadcast`` broadcast only when the counted vertices
    are within ``BROADCAST_VERTEX_LIMIT`` and co-partition otherwise.

    With ``ids_path`` the dictionary is kept there; when a committed one is
    already there (a run being resumed) it is reused, so saved ranks keep
    their meaning. It belongs to one set of edges: other edges raise a
    ``ValueError``.
    """
    spark = edges.sparkSession
    keys = list(keys)
    # The edges feed the dictionary and the id lookups below; keep them
    # instead of re-deriving them (parsing the whole dump) several times.
    e = edges.select(*keys, "src", "dst").persist(StorageLevel.MEMORY_AND_DISK)
    ids_saved = _vertex_ids(e, keys, ids_path)
    n_vertices = ids_saved.count()
    # Both the dictionary and the degree table (one row per source) have at
    # most n_vertices rows, a proven bound for the broadcast decisions below.
    small = n_vertices <= BROADCAST_ROW_LIMIT

    lookup = F.broadcast(ids_saved) if small else ids_saved
    src_ids = lookup.select(*keys, F.col("node").alias("src"), F.col("vid").alias("s"))
    dst_ids = lookup.select(*keys, F.col("node").alias("dst"), F.col("vid").alias("d"))
    flat = (e.join(src_ids, [*keys, "src"]).join(dst_ids, [*keys, "dst"])
            .select("s", "d").persist(StorageLevel.MEMORY_AND_DISK))
    counted = flat.groupBy("s").agg(F.count(F.lit(1)).alias("deg")).persist(
        StorageLevel.MEMORY_AND_DISK)
    n_edges = int(counted.agg(F.sum("deg")).first()[0] or 0)
    e.unpersist()
    n = partitions or _partitions_for(spark, n_edges)
    if split_edges is None:
        split_edges = max(1, math.ceil(n_edges / n))
    nsplit = F.greatest(F.lit(1), F.ceil(F.col("deg") / F.lit(split_edges))).cast("int")
    deg = counted.withColumn("nsplit", nsplit)

    vertices = (ids_saved.select("vid")
                .join(deg.select(F.col("s").alias("vid"), "nsplit"), "vid", "left")
                .select("vid", F.coalesce("nsplit", F.lit(0)).alias("nsplit"))
                .repartition(n, "vid")
                .persist(StorageLevel.MEMORY_AND_DISK))
    # Materialised now, the cached table reports its partitioning by vertex id
    # when rounds are planned, so the rounds join it without a shuffle.
    vertices.count()

    if strategy not in ("auto", "broadcast", "copartitioned"):
        raise ValueError(f"unknown strategy {strategy!r}")
    if strategy != "copartitioned":
        # Broadcasting needs a proven bound: beyond it, co-partition instead.
        strategy = "broadcast" if n_vertices <= BROADCAST_VERTEX_LIMIT else "copartitioned"

    split = F.pmod(F.xxhash64("d"), F.col("nsplit")).cast("int")
    laid = (flat.join(F.broadcast(deg) if small else deg, "s")
            .select("s", "d", F.col("deg").cast("double").alias("deg"), split.alias("split")))
    if strategy == "copartitioned":
        laid = laid.repartition(n, "s", "split")
    laid = laid.persist(StorageLevel.MEMORY_AND_DISK)
    laid.count()
    counted.unpersist()
    flat.unpersist()
    return PreparedGraph(keys, ids_saved, laid, vertices, n_edges, n_vertices, strategy, n)


_SAVED_EDGES = "s bigint, d bigint, deg double, split int"
_SAVED_VERTICES = "vid bigint, nsplit int"


def save_graph(graph: PreparedGraph, edges: DataFrame, path: str) -> None:
    """Keep a laid-out graph in buckets under ``path``, for runs that go on later.

    Graphs whose ``edges`` don't come from files are not kept: nothing would
    tell whether a later run has the same ones.
    """
    spark, files = edges.sparkSession, edges.inputFiles()
    if not files or fs.exists(spark, path):
        return
    write_buckets(graph.edges, f"{path}/edges", graph.partitions, ["s", "split"])
    write_buckets(graph.vertices, f"{path}/vertices", graph.partitions, ["vid"])
    # Written last, so a layout that was cut short is never used.
    spark.createDataFrame(
        [(fs.fingerprint(spark, files), graph.n_edges, graph.n_vertices, graph.strategy, graph.partitions)],
        "files string, n_edges long, n_vertices long, strategy string, partitions int"
    ).coalesce(1).write.parquet(f"{path}/about")


def saved_graph(edges: DataFrame, keys: Sequence[str], ids_path: str, path: str) -> PreparedGraph | None:
    """The graph that :func:`save_graph` kept, or None. ``edges`` are not computed.

    A changed input file raises a ``ValueError``. The same files are taken to
    give the same edges, so a run must be continued by the query that began it.
    """
    spark = edges.sparkSession
    if not fs.committed(spark, f"{path}/about") or not fs.committed(spark, ids_path):
        return None
    about = spark.read.parquet(f"{path}/about").first()
    if about["files"] != fs.fingerprint(spark, edges.inputFiles()):
        raise ValueError("the input files changed since the run to resume; start it anew")
    n = about["partitions"]
    laid = read_buckets(spark, f"{path}/edges", _SAVED_EDGES, n, ["s", "split"])
    vertices = read_buckets(spark, f"{path}/vertices", _SAVED_VERTICES, n, ["vid"])
    laid, vertices = (df.persist(StorageLevel.MEMORY_AND_DISK) for df in (laid, vertices))
    laid.count(), vertices.count()  # cached now, so that rounds are planned with their buckets
    return PreparedGraph(list(keys), spark.read.parquet(ids_path), laid, vertices, about["n_edges"],
                         about["n_vertices"], about["strategy"], n)


def _partitions_for(spark: SparkSession, n_edges: int) -> int:
    """Partitions for the laid-out graph: they follow its edges, with at least one per core."""
    floor = min(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(1, floor, math.ceil(n_edges / EDGES_PER_PARTITION))


def _vertex_ids(edges: DataFrame, keys: list[str], ids_path: str | None) -> DataFrame:
    """(keys..., node, vid) for every endpoint, materialised so ids never change."""
    spark = edges.sparkSession
    if ids_path:
        mark = edges.agg(F.count(F.lit(1)).alias("edges"),
                         F.sum(F.xxhash64(*keys, "src", "dst").cast("decimal(38,0)")).alias("sum"))
        if fs.committed(spark, ids_path):
            if spark.read.parquet(f"{ids_path}_edges").first() != mark.first():
                raise ValueError("the edges differ from those of the run to resume; start it anew")
            return spark.read.parquet(ids_path)
        mark.write.mode("overwrite").parquet(f"{ids_path}_edges")
    names = edges.select(*keys, F.explode(F.array("src", "dst")).alias("node")).distinct()
    ids = names.withColumn("vid", F.monotonically_increasing_id())
    if ids_path:
        ids.write.mode("overwrite").parquet(ids_path)
        return spark.read.parquet(ids_path)
    ids = ids.persist(StorageLevel.MEMORY_AND_DISK)
    checkpoint_dir(spark)
    saved = ids.checkpoint(eager=True)
    ids.unpersist()
    return saved


def sent_shares(graph: PreparedGraph, ranks: DataFrame, *more: str) -> DataFrame:
    """(vid, share, more...): what each page gets over each of its in-links.

    ``ranks`` has (vid, nsplit, rank) and the columns named in ``more``, which
    go along with the shares.
    """
    senders = ranks.where(F.col("nsplit") > 0)
    if graph.strategy == "broadcast":
        shares = graph.edges.join(
            F.broadcast(senders.select(F.col("vid").alias("s"), "rank", *more)), "s")
    else:
        shares = graph.edges.join(senders.select(
            F.col("vid").alias("s"), "rank", *more,
            F.explode(F.sequence(F.lit(0), F.col("nsplit") - 1)).alias("split")), ["s", "split"])
    return shares.select(F.col("d").alias("vid"), (F.col("rank") / F.col("deg")).alias("share"), *more)


def rank_round(graph: PreparedGraph, ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One synchronous round: (vid, nsplit, rank) -> the same columns."""
    sums = sent_shares(graph, ranks).groupBy("vid").agg(F.sum("share").alias("s"))
    base = base_rank(damping)
    return graph.vertices.join(sums, "vid", "left").select(
        "vid", "nsplit",
        F.when(F.col("s").isNull(), F.lit(base))
        .otherwise(F.lit(base) + F.lit(damping) * F.col("s")).alias("rank"))


RANK_STATE_SCHEMA = T.StructType([
    T.StructField("vid", T.LongType()),
    T.StructField("nsplit", T.IntegerType()),
    T.StructField("rank", T.DoubleType()),
])


class RankState:
    """Saved rounds of one ranking run, one folder ``<path>/run-<n>/round=<k>`` per round.

    A new run takes the next free number, so it never reads what an earlier
    one left; with ``resume`` the latest run is continued.
    """

    def __init__(self, spark: SparkSession, path: str, resume: bool = False):
        self.spark = spark
        n = 0
        while fs.exists(spark, f"{path.rstrip('/')}/run-{n}"):
            n += 1
        self.path = f"{path.rstrip('/')}/run-{max(n - 1, 0) if resume else n}"

    def round_path(self, k: int) -> str:
        return f"{self.path}/round={k}"

    @property
    def ids_path(self) -> str:
        """Where the run's vertex-id dictionary is kept (hidden from the round reader)."""
        return f"{self.path}/_ids"

    @property
    def layout_path(self) -> str:
        """Where the run's laid-out graph is kept."""
        return f"{self.path}/_layout"

    def last_round(self, upto: int) -> int | None:
        """The highest round in 0..upto whose write was committed, or None."""
        for k in range(upto, -1, -1):
            if fs.committed(self.spark, self.round_path(k)):
                return k
        return None

    def save(self, ranks: DataFrame, k: int) -> DataFrame:
        # The committer writes _SUCCESS only after every file of the round is
        # in place, so a round cut short is never taken for a finished one.
        ranks.select("vid", "nsplit", "rank").write.mode("overwrite").parquet(self.round_path(k))
        return self.load(k)

    def load(self, k: int) -> DataFrame:
        return self.spark.read.schema(RANK_STATE_SCHEMA).parquet(self.round_path(k))

    def all_rounds(self, upto: int) -> DataFrame:
        """Every saved round 0..upto as (vid, nsplit, rank, round)."""
        df = self.spark.read.parquet(self.path)
        return df.where(F.col("round") <= upto)


def default_state_path(spark: SparkSession) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/rank-state-{uuid.uuid4().hex[:12]}"


@contextmanager
def planned_partitions(spark: SparkSession, n: int):
    """Plan shuffles inside the block with ``n`` partitions, then restore the setting.

    A round's sum by target is then partitioned like the cached vertex table
    it is joined with, so the vertices are never shuffled again.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_rounds(graph: PreparedGraph, iterations: int = ITERATIONS, damping: float = DAMPING,
               state: RankState | None = None, resume: bool = False,
               stop_after: int | None = None, on_round=None) -> tuple[DataFrame, RankState]:
    """Run rounds 1..iterations, saving each; returns (final named ranks, state).

    With ``resume`` the run continues after the last completely saved round
    of ``state``, never applying a round twice. Resuming needs the same
    dictionary of vertex ids; how hot sources are split may have changed. ``stop_after`` ends
    this run after that round (a time-boxed run to be resumed later).
    ``on_round`` is called with (round, seconds) after each round is saved.
    """
    spark = graph.edges.sparkSession
    state = state or RankState(spark, default_state_path(spark))
    start = state.last_round(iterations) if resume else None
    if start is None:
        ranks = state.save(graph.vertices.select("vid", "nsplit", F.lit(1.0).alias("rank")), 0)
        start = 0
    else:
        saved = state.load(start).select("vid", "rank")
        ranks = graph.vertices.join(saved, "vid").select("vid", "nsplit", "rank")
    for k in range(start + 1, iterations + 1):
        if stop_after is not None and k > stop_after:
            break
        t0 = time.perf_counter()
        with planned_partitions(spark, graph.partitions):
            ranks = state.save(rank_round(graph, ranks, damping), k)
        if on_round is not None:
            on_round(k, time.perf_counter() - t0)
    return graph.named(ranks), state


def pagerank(edges: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING,
             keys: Sequence[str] = (), strategy: str = "auto",
             state_path: str | None = None, resume: bool = False) -> DataFrame:
    """(keys..., node, rank) after ``iterations`` rounds over distinct edges.

    ``keys`` rank several independent graphs at once (for example one per
    shard); all graphs advance together in the same jobs. With ``state_path``
    the rounds and the laid-out graph are kept there, and ``resume`` goes on
    from them without computing ``edges`` again.
    """
    spark = edges.sparkSession
    state = RankState(spark, state_path, resume) if state_path else None
    graph = saved_graph(edges, keys, state.ids_path, state.layout_path) if state and resume else None
    if graph is None:
        graph = prepare_graph(edges, keys, strategy, ids_path=state.ids_path if state else None)
        if state:
            save_graph(graph, edges, state.layout_path)
    final, used = run_rounds(graph, iterations, damping, state=state, resume=resume)
    graph.release()
    if state is None:  # nobody can resume this run: only its last round is needed
        for k in range(iterations):
            fs.delete_own(spark, used.round_path(k))
    return final


def rank_mass_by_iteration(state: RankState, iterations: int) -> DataFrame:
    """Per round 0..iterations: total rank, largest rank, largest change.

    All saved rounds are read once; each vertex's previous rank comes from a
    window over its own rounds (about ``iterations`` rows per vertex).
    """
    rounds = state.all_rounds(iterations)
    w = Window.partitionBy("vid").orderBy("round")
    change = F.abs(F.col("rank") - F.lag("rank").over(w))
    per = rounds.select("round", "rank", change.alias("chg"))
    return (per.groupBy("round")
            .agg(F.sum("rank").alias("total_rank"), F.max("rank").alias("max_rank"),
                 F.max("chg").alias("max_change"))
            .select(F.col("round").cast("int").alias("iteration"), "total_rank", "max_rank",
                    "max_change"))


def sort_ranks(ranks: DataFrame) -> DataFrame:
    """(position, node, rank), highest rank first, ties by node.

    Positions come from a distributed numbering (range partitions plus
    per-partition offsets), not a single-partition window.
    """
    return with_global_position(ranks.select("node", "rank"),
                                [F.desc("rank"), F.asc("node")]).select(
        "position", "node", "rank")


def top_k_ranks(ranks: DataFrame, k: int = 100) -> DataFrame:
    """(position, node, rank) of the ``k`` highest ranks, ties by node.

    ``orderBy().limit(k)`` is planned as a per-partition top-k, so at most k
    rows per task reach the final merge.
    """
    order = [F.desc("rank"), F.asc("node")]
    top = ranks.select("node", "rank").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
                      "node", "rank")
