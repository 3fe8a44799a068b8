"""Queries that compare: relations, naming, shards, configurations and implementations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions import text
from linkrank.functions.stats import with_global_position
from linkrank.operators import graph as G
from linkrank.operators import ranking as R
from linkrank.operators import rankings as K
from linkrank.operators import runs as U
from linkrank.operators import sampling as S
from linkrank.operators import triples as P
from linkrank.sources import tables

HUBS = 400
# Means closer than this are the same but for the order in which ranks were added.
SAME_RANK = 1e-9


def rank_each_predicate(spark: SparkSession, tables_dir: str,
                        predicate: str | None = None) -> DataFrame:
    """Rank the graph of every predicate, or of one, to choose a relation to rank pages by.

    All graphs advance together, with the predicate as part of every key.
    """
    triples = P.parse_triples(tables.dump_lines(spark, tables_dir))
    if predicate is not None:
        triples = triples.where(F.col("predicate") == F.lit(predicate))
    pairs = P.drop_empty_endpoints(P.uri_local_name(triples))
    edges = pairs.select("predicate", "src", "dst").distinct()
    return R.pagerank(edges, keys=["predicate"]).select("predicate", "node", "rank")


def merged_name_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of full IRIs beside that of the short name they share.

    Only IRIs whose short name stands for another IRI too are listed: there
    the short graph has merged different pages.
    """
    links = P.filter_predicate(P.parse_triples(tables.dump_lines(spark, tables_dir)))
    full = links.where((text.local_name(F.col("subject")) != "")
                       & (text.local_name(F.col("object")) != "")).select(
        F.col("subject").alias("src"), F.col("object").alias("dst")).distinct()
    short = full.select(text.local_name(F.col("src")).alias("src"),
                        text.local_name(F.col("dst")).alias("dst")).distinct()
    iris = R.pagerank(full).select(F.col("node").alias("iri"),
                                   text.local_name(F.col("node")).alias("name"),
                                   F.col("rank").alias("iri_rank"))
    merged = iris.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("name")
    names = R.pagerank(short).select(F.col("node").alias("name"), F.col("rank").alias("merged_rank"))
    return iris.join(merged.join(names, "name"), "name").select(
        "iri", F.col("name").alias("node"), "iri_rank", "merged_rank")


def hub_share_by_shard(spark: SparkSession, tables_dir: str, hubs: int = HUBS,
                       shards: int = S.SHARDS) -> DataFrame:
    """Per shard of the 10% sample, the share of link lines that point at a hub page.

    Hubs are the ``hubs`` pages of the whole dump with the most linking pages,
    so the table of them stays small however large the dump is.
    """
    lines = tables.dump_lines(spark, tables_dir)
    degrees = G.degree_table(G.distinct_edges(P.link_pairs(lines)))
    top = (degrees.orderBy(F.desc("in_degree"), F.asc("node")).limit(hubs)
           .select(F.col("node").alias("dst"), F.lit(1).alias("hub")))
    sharded = S.sample_and_shard(lines, shards=shards).select("shard", "file", "line_no", "value")
    counts = (P.link_pairs(sharded).join(F.broadcast(top), "dst", "left").groupBy("shard")
              .agg(F.count(F.lit(1)).alias("links"), F.count("hub").alias("to_hubs")))
    every = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    return every.join(counts, "shard", "left").select(
        "shard", F.coalesce("links", F.lit(0)).cast("long").alias("link_lines"),
        F.coalesce("to_hubs", F.lit(0)).cast("long").alias("hub_lines"),
        (F.col("to_hubs") / F.col("links")).alias("hub_share"))


def changes_between_configs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Pages whose mean rank differs between two configurations that ranked the same input.

    ``rows`` are those of usable ranking files; a run record in the same folder
    tells a file's input. Each pair of configurations is listed once, the page
    that moves most first.
    """
    folder = F.regexp_replace("source_file", "/[^/]*$", "").alias("folder")
    inputs = runs.where(F.col("input_path").isNotNull()).select(folder, "input_path").distinct()
    means = (K.with_config(rows).where(F.col("node").isNotNull() & F.col("rank").isNotNull())
             .select("config", "node", "rank", folder).join(inputs, "folder")
             .groupBy("input_path", "config", "node").agg(F.avg("rank").alias("rank")))
    a = means.select("input_path", "node", F.col("config").alias("config_a"),
                     F.col("rank").alias("rank_a"))
    b = means.select("input_path", "node", F.col("config").alias("config_b"),
                     F.col("rank").alias("rank_b"))
    moved = (a.join(b, ["input_path", "node"]).where(F.col("config_a") < F.col("config_b"))
             .withColumn("change", F.col("rank_b") - F.col("rank_a"))
             .where(F.abs("change") > SAME_RANK))
    pair = ["input_path", "config_a", "config_b"]
    placed = with_global_position(
        moved, [*map(F.asc, pair), F.desc(F.round(F.abs("change"), 9)), F.asc("node")], "_at")
    first = placed.groupBy(*pair).agg(F.min("_at").alias("_first"))
    return placed.join(first, pair).select(
        *pair, "node", "rank_a", "rank_b", "change",
        (F.col("_at") - F.col("_first") + 1).cast("long").alias("position"))


def rank_changes_between_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a change of sample or cluster moves in the rankings."""
    return changes_between_configs(K.scan_rank_csv(tables.ranking_lines(spark, tables_dir)),
                                   tables.run_records(spark, tables_dir))


def compare_implementations(runs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Mean run time of both ranking implementations on equal input, rounds and hardware.

    A record that counts vertices with out-links is of the ``rdd``
    implementation, one that counts parsed lines of ``df``. Speed-ups compare
    with the fewest workers the implementation ran on, all else being equal.
    """
    latest = U.latest_per_output(runs, ["output_path", "source_file", "input_path",
                                        "num_iterations", "total_time_seconds",
                                        "nodes_with_outlinks", "parsed_lines"])
    kind = F.when(F.col("nodes_with_outlinks").isNotNull(), "rdd").when(
        F.col("parsed_lines").isNotNull(), "df")
    timed = latest.select("input_path", "num_iterations", "total_time_seconds", kind.alias("kind"),
                          U.cluster_of(F.col("output_path")).alias("cluster_id")).dropna()
    same = ["input_path", "num_iterations", "worker_type"]
    times = timed.join(clusters.select("cluster_id", "worker_type", "n_workers"), "cluster_id") \
        .groupBy(*same, "n_workers").agg(*[
            f(F.when(F.col("kind") == k, F.col("total_time_seconds"))).alias(f"{k}_{name}")
            for k in ("df", "rdd") for f, name in ((F.count, "runs"), (F.avg, "time"))])

    def speedup(k: str) -> F.Column:
        time = F.col(f"{k}_time")
        fewest = F.min_by(time, F.when(time.isNotNull(), F.col("n_workers")))
        return F.try_divide(fewest.over(Window.partitionBy(*same)), time).alias(f"{k}_speedup")

    return times.select(*same, "n_workers", "df_runs", "rdd_runs", "df_time", "rdd_time",
                        F.try_divide("rdd_time", "df_time").alias("rdd_to_df"),
                        speedup("df"), speedup("rdd"))


def compare_implementations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which implementation is faster, and what each gains from more workers."""
    return compare_implementations(tables.run_records(spark, tables_dir),
                                   tables.clusters(spark, tables_dir))
