"""Writers for rankings, run records and subject shards, and their readers.

CSV follows RFC 4180: fields holding a comma, a quote or a line break are
quoted and quotes are doubled (``escape='"'``), so page names such as
``Paris,_Texas`` or ``a"b`` survive, and ``NA`` stays a name. Every writer
replaces an earlier output at the same path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.session import scratch_path
from linkrank.sources import fs
from linkrank.sources.tables import TOP_ENTRY

RANK_SCHEMA = "node string, rank double"
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

RUN_RECORD_SCHEMA = T.StructType([
    T.StructField("num_iterations", T.LongType()),
    T.StructField("total_lines", T.LongType()),
    T.StructField("parsed_lines", T.LongType()),
    T.StructField("wikilink_lines", T.LongType()),
    T.StructField("num_links", T.LongType()),
    T.StructField("num_nodes", T.LongType()),
    T.StructField("nodes_with_outlinks", T.LongType()),
    T.StructField("iteration_times", T.ArrayType(T.DoubleType())),
    T.StructField("total_time_seconds", T.DoubleType()),
    T.StructField("avg_iteration_time_seconds", T.DoubleType()),
    T.StructField("top_10", T.ArrayType(TOP_ENTRY)),
])

METADATA_SCHEMA = T.StructType([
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


def _order() -> list:
    """Highest rank first, ties by node in code-point order."""
    return [F.desc("rank"), F.asc("node")]


def sink_ranks_csv(ranks: DataFrame, path: str, k: int | None = None) -> None:
    """Write ranks (or the top ``k``) as a CSV folder, highest first, ties by node.

    The sort is a range-partitioned parallel sort; part files are numbered in
    order, so reading the folder's files by name gives the global order.
    """
    df = ranks.select("node", "rank")
    df = df.orderBy(*_order()).limit(k) if k is not None else df.orderBy(*_order())
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def sink_single_csv(ranks: DataFrame, path: str, k: int | None = None) -> None:
    """Write ranks as one CSV file with one header row, in rank order.

    The rows are sorted and written in parallel, each task a range of ranks;
    the part files are then joined in order, after a file with the header, to
    ``<path>/part-00000.csv``.
    """
    spark = ranks.sparkSession
    parts = scratch_path(spark, "csv-parts")
    df = ranks.select("node", "rank")
    df = df.orderBy(*_order()).limit(k) if k is not None else df.orderBy(*_order())
    df.write.options(**CSV_OPTIONS | {"header": "false"}).csv(parts)
    # Replaces an earlier output and leaves one file, which holds the header alone.
    (spark.createDataFrame([], RANK_SCHEMA).coalesce(1)
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))
    header = fs.part_files(spark, path)
    fs.join_files(spark, header + fs.part_files(spark, parts), f"{path.rstrip('/')}/part-00000.csv")
    for own in (*header, parts):
        fs.delete_own(spark, own)


def read_ranks_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ranking CSV folder or file written by the sinks above.

    A file is split across tasks, unless a quoted name somewhere holds a line
    break: then ``multiLine`` is needed, which reads each file in one task.
    Such a name leaves a line with an odd number of quotes.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    broken = spark.read.option("lineSep", "\n").text(path).where(
        (quotes % 2 == 1) | line.contains("\r"))
    return spark.read.schema(RANK_SCHEMA).options(**CSV_OPTIONS).option(
        "multiLine", str(bool(broken.take(1))).lower()).csv(path)


def sink_run_metadata(spark: SparkSession, record: dict, path: str) -> DataFrame:
    """Write one run record as a JSON object at ``path``, replacing an earlier one."""
    row = tuple(record.get(f.name) for f in METADATA_SCHEMA.fields)
    df = spark.createDataFrame([row], METADATA_SCHEMA)
    df.coalesce(1).write.mode("overwrite").json(path)
    return df


def read_run_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read run-record JSON written by :func:`sink_run_metadata`."""
    return spark.read.schema(METADATA_SCHEMA).json(path)


def sink_subject_shards(lines: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write lines' values as text into one folder per shard, in (file, line_no) order.

    Rows are range-partitioned on (shard, file, line_no), so a shard may span
    several part files, each holding a contiguous run of lines, and a shard
    holding most of the data is still written by many tasks.
    """
    spark = lines.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["shard", "file", "line_no"]
    (lines.select("shard", "file", "line_no", "value")
     .repartitionByRange(n, *order).sortWithinPartitions(*order)
     .select("shard", "value")
     .write.mode("overwrite").partitionBy("shard").text(path))
