"""Queries and jobs that sample and shard ``dump_lines`` by subject.

The sampler job keeps every line of the subjects whose MD5 bucket falls
under the sampling rate and writes them into one text folder per shard, so
each subject's lines share one shard. Run it from the command line with::

    python -m linkrank.plans.sample_queries --input DUMP --output OUT [--rate 0.1] [--shards 10]
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import ranking as R
from linkrank.operators import sampling as S
from linkrank.operators import triples as P
from linkrank.sources import sinks, tables
from linkrank.sources.text import read_dump


def _subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.statement_subjects(tables.dump_lines(spark, tables_dir))


def _line_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects without the lines' text, which takes one scan of the dump."""
    return S.line_subjects(S.subject_marks(tables.dump_lines(spark, tables_dir)))


def statement_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statement line with the subject it belongs to."""
    return _subjects(spark, tables_dir)


def hash_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct subject with its 10- and 100-bucket."""
    return S.hash_bucket(_line_subjects(spark, tables_dir))


def sample_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the subjects a 10% sample keeps."""
    return S.sample_by_subject(_subjects(spark, tables_dir))


def sample_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a 10% sample keeps, in lines and subjects."""
    lines = tables.dump_lines(spark, tables_dir)
    return S.sample_stats(lines, S.line_subjects(S.subject_marks(lines)))


def shard_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines per shard, 10 shards, empty ones included."""
    return S.shard_sizes(S.with_shard(S.sample_by_subject(_line_subjects(spark, tables_dir))))


def sample_rate_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects and lines kept at several sampling rates."""
    return S.sample_rate_curve(_line_subjects(spark, tables_dir))


def sink_subject_shards(spark: SparkSession, tables_dir: str,
                        output_path: str | None = None) -> DataFrame:
    """Write a 10% sample into 10 shard folders; return the written rows.

    The kept rows are written once as Parquet beside the shard folders; the
    text shards and the returned rows both read that copy, so subjects are
    carried forward only once.
    """
    from linkrank.session import scratch_path

    base = (output_path or scratch_path(spark, "shards")).rstrip("/")
    S.sample_and_shard(tables.dump_lines(spark, tables_dir)).write.mode("overwrite").parquet(
        f"{base}/kept")
    kept = spark.read.parquet(f"{base}/kept")
    sinks.sink_subject_shards(kept, f"{base}/shards")
    return kept.select("shard", "file", "line_no", "value")


@dataclass
class SampleRun:
    rows: DataFrame
    stats: DataFrame
    sizes: DataFrame


def sample_shard(spark: SparkSession, input_path: str, output_path: str,
                 rate: float = S.SAMPLE_RATE, shards: int = S.SHARDS) -> SampleRun:
    """The sampler job.

    Writes ``<output>/shards/shard=<i>/`` (the kept lines' text, in file and
    line order), ``<output>/kept`` (the kept rows with subject and shard, as
    Parquet), and the reports ``<output>/stats`` and ``<output>/shard_sizes``
    (JSON). Returns the kept rows read back from ``kept``.
    """
    lines = read_dump(spark, input_path)
    marks = S.subject_marks(lines)
    sharded = S.with_shard(S.sample_by_subject(S.statement_subjects(lines, marks=marks), rate), shards)
    base = output_path.rstrip("/")
    sharded.write.mode("overwrite").parquet(f"{base}/kept")
    kept = spark.read.parquet(f"{base}/kept")
    sinks.sink_subject_shards(kept, f"{base}/shards")
    stats = S.sample_stats(lines, S.line_subjects(marks), rate)
    stats.coalesce(1).write.mode("overwrite").json(f"{base}/stats")
    sizes = S.shard_sizes(kept, shards)
    sizes.coalesce(1).write.mode("overwrite").json(f"{base}/shard_sizes")
    return SampleRun(kept.select("file", "line_no", "value", "subject", "shard"), stats, sizes)


def sample_shard_job(spark: SparkSession, tables_dir: str,
                     output_path: str | None = None) -> DataFrame:
    """The sampler job over a tables folder's dump_lines."""
    from linkrank.session import scratch_path

    run = sample_shard(spark, tables.table_path(tables_dir, "dump_lines"),
                       output_path or scratch_path(spark, "sample"))
    return run.rows


def shard_then_rank(spark: SparkSession, tables_dir: str,
                    output_path: str | None = None, shard: int = 0) -> DataFrame:
    """Sample and shard the dump, then run the ranking job on one shard alone."""
    from linkrank.plans.rank_job import rank_links
    from linkrank.session import scratch_path

    base = (output_path or scratch_path(spark, "shard-rank")).rstrip("/")
    run = sample_shard(spark, tables.table_path(tables_dir, "dump_lines"), f"{base}/sample")
    shard_lines = S.shard_of(run.rows, shard)
    shard_lines.write.mode("overwrite").parquet(f"{base}/shard{shard}.parquet")
    ranked = rank_links(spark, f"{base}/shard{shard}.parquet", f"{base}/rank")
    return ranked.ranks


def rank_each_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank every shard as its own graph, all shards in the same jobs.

    The shard number is part of every key of the ranking, so the shards'
    graphs never mix and advance together round by round.
    """
    sharded = S.sample_and_shard(tables.dump_lines(spark, tables_dir))
    pairs = P.link_pairs(sharded.select("shard", "file", "line_no", "value"))
    edges = pairs.select("shard", "src", "dst").distinct()
    return R.pagerank(edges, keys=["shard"]).select("shard", "node", "rank")


def shard_graph_profile(spark: SparkSession, tables_dir: str,
                        shards: int = S.SHARDS) -> DataFrame:
    """Per shard of the 10% sample: kept lines and the size profile of its link graph.

    Shards are ranked as separate graphs; their sizes, dangling pages and
    largest degrees show how unequal the parallel ranking work will be. Every
    shard has a row, with zeros (and null largest degrees) when it is empty.
    """
    from linkrank.operators import graph as G

    sharded = S.sample_and_shard(tables.dump_lines(spark, tables_dir))
    lines = sharded.groupBy("shard").agg(F.count(F.lit(1)).alias("lines"))
    pairs = P.link_pairs(sharded.select("shard", "file", "line_no", "value"))
    profile = G.graph_profile(pairs.select("shard", "src", "dst").distinct(), ["shard"])
    every = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    counts = ["lines", "edges", "vertices", "no_out_links", "no_in_links", "self_loops"]
    return (every.join(lines, "shard", "left").join(profile, "shard", "left")
            .select("shard", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                    "max_in_degree", "max_out_degree"))


def main(argv: list[str] | None = None) -> None:
    from linkrank.session import build_session

    ap = argparse.ArgumentParser(description="Sample a triple dump by subject and shard it.")
    ap.add_argument("--input", required=True)
    ap.add_argument("--output", required=True)
    ap.add_argument("--rate", type=float, default=S.SAMPLE_RATE)
    ap.add_argument("--shards", type=int, default=S.SHARDS)
    args = ap.parse_args(argv)
    spark = build_session("linkrank-sample")
    run = sample_shard(spark, args.input, args.output, args.rate, args.shards)
    run.stats.show(truncate=False)
    run.sizes.orderBy("shard").show()


if __name__ == "__main__":
    main()
