"""Readers for the tables the jobs work on, with declared schemas.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``dump_lines``: one row per line of a dump file (file, line_no, value).
* ``dump_files``: one row per dump file (file, lang, codec, modified_at).
* ``run_records``: one row per run-record JSON file read.
* ``ranking_lines``: one row per CSV row of a ranking file, header included.
* ``clusters``: one row per cluster that ran jobs.

Only the columns a query selects are read: Parquet scans prune columns and
take pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DUMP_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

DUMP_FILES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("codec", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

TOP_ENTRY = T.StructType([
    T.StructField("node", T.StringType()),
    T.StructField("rank", T.DoubleType()),
])

# A run record: the union of the fields both ranking jobs write.
RUN_RECORD_FIELDS = T.StructType([
    T.StructField("input_path", T.StringType()),
    T.StructField("output_path", T.StringType()),
    T.StructField("num_iterations", T.LongType()),
    T.StructField("num_nodes", T.LongType()),
    T.StructField("num_links", T.LongType()),
    T.StructField("total_lines", T.LongType()),
    T.StructField("parsed_lines", T.LongType()),
    T.StructField("wikilink_lines", T.LongType()),
    T.StructField("nodes_with_outlinks", T.LongType()),
    T.StructField("total_time_seconds", T.DoubleType()),
    T.StructField("avg_iteration_time_seconds", T.DoubleType()),
    T.StructField("iteration_times", T.ArrayType(T.DoubleType())),
    T.StructField("top_10", T.ArrayType(TOP_ENTRY)),
])

RUN_RECORDS = T.StructType(
    [T.StructField("source_file", T.StringType()),
     T.StructField("written_at", T.TimestampType())] + list(RUN_RECORD_FIELDS.fields))

RANKING_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("node", T.StringType()),
    T.StructField("rank", T.StringType()),
])

CLUSTERS = T.StructType([
    T.StructField("cluster_id", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("n_workers", T.IntegerType()),
    T.StructField("master_type", T.StringType()),
    T.StructField("worker_type", T.StringType()),
    T.StructField("worker_disk_gb", T.IntegerType()),
    T.StructField("image_version", T.StringType()),
    T.StructField("worker_vcpus", T.IntegerType()),
])

SCHEMAS = {
    "dump_lines": DUMP_LINES,
    "dump_files": DUMP_FILES,
    "run_records": RUN_RECORDS,
    "ranking_lines": RANKING_LINES,
    "clusters": CLUSTERS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder with its declared column order."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_lines")


def dump_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_files")


def run_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_records")


def ranking_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ranking_lines")


def clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "clusters")
