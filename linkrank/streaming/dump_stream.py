"""Streaming jobs over dump files as they arrive.

Each dump file is landed as a Parquet dataset of its decoded lines ``(file,
line_no, value)``, in as many parts as it needs, and then announced by a row
``(file, path)`` in a manifest folder. The jobs read the manifest as a stream,
take all files announced since the last batch in whole, and keep per-batch
tables (see :mod:`batches`):

* ``ingest_edges``: add the new distinct link edges to an edge table.
* ``count_predicates``: keep per-predicate line and subject counts current.
* ``shard_stream``: sample and shard each file's lines into shard folders.

Every job keeps a log of the files it has taken in; a file delivered again
(same file name, as after a restart or a re-upload of the same file) adds
nothing. Each file is processed whole, so statements never span batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.operators import graph as G
from linkrank.operators import sampling as S
from linkrank.operators import triples as P
from linkrank.sources.tables import DUMP_LINES
from linkrank.streaming.batches import BatchTable, run_available

MANIFEST = T.StructType([T.StructField("file", T.StringType()),
                         T.StructField("path", T.StringType())])
FILES = T.StructType([T.StructField("file", T.StringType())])
EDGES = T.StructType([T.StructField("src", T.StringType()), T.StructField("dst", T.StringType())])
PAIRS = T.StructType([T.StructField("predicate", T.StringType()),
                      T.StructField("subject", T.StringType())])
DELTAS = T.StructType([T.StructField("predicate", T.StringType()),
                       T.StructField("n_lines", T.LongType()),
                       T.StructField("n_subjects", T.LongType())])
KEPT = T.StructType(DUMP_LINES.fields + [T.StructField("subject", T.StringType()),
                                         T.StructField("shard", T.IntegerType())])


def announce(spark: SparkSession, manifest: str, file: str, path: str) -> None:
    """Tell the streams that all parts of a dump file have landed under ``path``."""
    announce_all(spark, manifest, [(file, path)])


def announce_all(spark: SparkSession, manifest: str, files: Sequence[tuple[str, str]]) -> None:
    """Announce several dump files, given as (file, path), in one write."""
    spark.createDataFrame(files, MANIFEST).coalesce(1).write.mode("append").parquet(manifest)


def _new_lines(batch: DataFrame, log: BatchTable, batch_id: int) -> DataFrame:
    """All lines of the announced files not taken in by an earlier batch; logs their names."""
    fresh = (batch.join(log.before(batch_id), "file", "left_anti")
             .groupBy("file").agg(F.min("path").alias("path")))
    paths = [r["path"] for r in fresh.collect()]  # one row per file of a micro-batch
    log.write(fresh.select("file"), batch_id)
    spark = batch.sparkSession
    if not paths:
        return spark.createDataFrame([], DUMP_LINES)
    return spark.read.schema(DUMP_LINES).parquet(*paths).dropDuplicates(["file", "line_no"])


def ingest_edges(spark: SparkSession, manifest: str, output: str, checkpoint: str) -> DataFrame:
    """Stream announced dump files into a table of distinct edges; return the table."""
    out = output.rstrip("/")
    log = BatchTable(spark, f"{out}/files", FILES)
    edges = BatchTable(spark, f"{out}/edges", EDGES)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = _new_lines(batch, log, batch_id)
        fresh = G.distinct_edges(P.link_pairs(lines)).join(
            edges.before(batch_id), ["src", "dst"], "left_anti")
        edges.write(fresh, batch_id)

    run_available(spark, manifest, MANIFEST, checkpoint, process)
    return edges.read()


def count_predicates(spark: SparkSession, manifest: str, output: str,
                     checkpoint: str) -> DataFrame:
    """Stream announced dump files into per-predicate counts; return the current counts.

    Each batch stores its (predicate, subject) pairs not seen before and a
    small delta row per predicate; the counts are the sums of the deltas.
    """
    out = output.rstrip("/")
    log = BatchTable(spark, f"{out}/files", FILES)
    pairs = BatchTable(spark, f"{out}/pairs", PAIRS)
    deltas = BatchTable(spark, f"{out}/deltas", DELTAS)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = _new_lines(batch, log, batch_id)
        per_pair = P.parse_triples(lines).groupBy("predicate", "subject").agg(
            F.count(F.lit(1)).alias("n"))
        per_pair = per_pair.join(pairs.before(batch_id).withColumn("_seen", F.lit(True)),
                                 ["predicate", "subject"], "left").persist(StorageLevel.MEMORY_AND_DISK)
        pairs.write(per_pair.where(F.col("_seen").isNull()), batch_id)
        deltas.write(per_pair.groupBy("predicate").agg(
            F.sum("n").cast("long").alias("n_lines"),
            F.count_if(F.col("_seen").isNull()).cast("long").alias("n_subjects")), batch_id)
        per_pair.unpersist()

    run_available(spark, manifest, MANIFEST, checkpoint, process)
    return deltas.read().groupBy("predicate").agg(
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.sum("n_subjects").cast("long").alias("n_subjects"))


def shard_stream(spark: SparkSession, manifest: str, output: str, checkpoint: str,
                 rate: float = S.SAMPLE_RATE, shards: int = S.SHARDS) -> DataFrame:
    """Stream announced dump files into sampled, sharded lines; return all kept rows.

    Kept rows go to ``<output>/kept`` (Parquet) and their text to
    ``<output>/shards/shard=<i>/batch_id=<n>/``, in file and line order.
    """
    out = output.rstrip("/")
    log = BatchTable(spark, f"{out}/files", FILES)
    kept = BatchTable(spark, f"{out}/kept", KEPT)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = _new_lines(batch, log, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        rows = S.with_shard(S.sample_by_subject(S.statement_subjects(lines), rate), shards)
        kept.write(rows, batch_id)
        lines.unpersist()
        written = spark.read.parquet(f"{kept.path}/batch_id={batch_id}")
        order = ["shard", "file", "line_no"]
        (written.repartitionByRange(*order).sortWithinPartitions(*order)
         .select("shard", F.lit(batch_id).alias("batch_id"), "value")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("shard", "batch_id").text(f"{out}/shards"))

    run_available(spark, manifest, MANIFEST, checkpoint, process)
    return kept.read()
