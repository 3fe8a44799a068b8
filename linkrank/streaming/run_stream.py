"""Run tables: streaming ingest of run records, and upserts keyed by output folder.

``ingest_runs`` reads landed run-record rows as a stream and appends each
distinct record once; a file read twice (an identical row) adds nothing.

``merge_runs`` upserts a batch of records into a run table keyed by
``output_path``: a rerun written to the same folder replaces the older
record. The table is kept as numbered versions ``<path>/version=<n>/``; a
merge reads the newest committed version, reduces it together with the
batch to one row per key, and writes the next version. The reduction picks
the same winner whatever the order of the batches, so replaying a batch
leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.functions import text
from linkrank.operators.runs import MERGE_COLUMNS, latest_per_output
from linkrank.sources import fs
from linkrank.sources.tables import RUN_RECORDS
from linkrank.streaming.batches import BatchTable, run_available

RUN_TABLE_COLUMNS = ["source_file", "config", "written_at", "output_path", "num_iterations",
                     "num_nodes", "num_links", "total_time_seconds",
                     "avg_iteration_time_seconds"]


def record_key(df: DataFrame) -> F.Column:
    """A digest of every column of a record; equal rows get equal keys."""
    row = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                    {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return F.sha2(row, 256)


def ingest_runs(spark: SparkSession, landing: str, output: str, checkpoint: str) -> DataFrame:
    """Stream landed run-record rows into a run table; return the table."""
    fields = [f for f in RUN_RECORDS.fields if f.name in RUN_TABLE_COLUMNS and f.name != "config"]
    schema = T.StructType([T.StructField("record_key", T.StringType()),
                           T.StructField("config", T.StringType())] + fields)
    runs = BatchTable(spark, f"{output.rstrip('/')}/runs", schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select(record_key(batch).alias("record_key"), "*").dropDuplicates(
            ["record_key"])
        fresh = keyed.join(runs.before(batch_id).select("record_key"), "record_key", "left_anti")
        runs.write(fresh.withColumn("config", text.run_group(F.col("source_file"))), batch_id)

    run_available(spark, landing, RUN_RECORDS, checkpoint, process)
    return runs.read().select(*RUN_TABLE_COLUMNS)


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The newest committed version number of a run table, or None."""
    root = path.rstrip("/")
    if not fs.exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fsys = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    for status in fsys.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.committed(spark, f"{root}/{name}"):
            versions.append(int(name.split("=", 1)[1]))
    return max(versions) if versions else None


def merge_runs(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Upsert ``batch`` into the run table at ``path``; return the new version."""
    root = path.rstrip("/")
    current = latest_version(spark, root)
    rows = batch.select(*MERGE_COLUMNS)
    if current is not None:
        rows = spark.read.parquet(f"{root}/version={current}").select(*MERGE_COLUMNS).unionByName(
            rows)
    nxt = 0 if current is None else current + 1
    latest_per_output(rows).write.mode("overwrite").parquet(f"{root}/version={nxt}")
    return spark.read.parquet(f"{root}/version={nxt}").select(*MERGE_COLUMNS)
