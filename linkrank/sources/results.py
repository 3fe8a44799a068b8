"""Readers for the files ranking jobs leave behind: run-record JSON and ranking CSV.

Both turn a results folder (searched recursively) into the tables the report
queries read: run records with their ``source_file``, and ranking files as
rows of raw cells ``(source_file, line_no, node, rank)`` before any header
check, so the reports decide which files are usable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.functions.stats import broadcast_if_small
from linkrank.sources.tables import RUN_RECORD_FIELDS, RUN_RECORDS


def output_name(path: F.Column) -> F.Column:
    """The name of an output: Spark writes each output as a folder of ``part-`` files,
    so a part file stands for its folder."""
    return F.regexp_replace(path, "/part-[^/]*$", "")


def read_run_records(spark: SparkSession, path: str, pattern: str = "*.json") -> DataFrame:
    """Run records from every JSON file under ``path`` matching ``pattern``.

    Each file holds one JSON object, on one line or spread over several.
    ``source_file`` is the file's path (for a Spark ``part-`` file, its output
    folder) and ``written_at`` its modification time. Files that are empty or
    not JSON give no row.
    """
    schema = T.StructType(RUN_RECORD_FIELDS.fields
                          + [T.StructField("_corrupt_record", T.StringType())])
    raw = (spark.read.schema(schema)
           .option("multiLine", "true")
           .option("recursiveFileLookup", "true")
           .option("pathGlobFilter", pattern)
           .option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt_record")
           .json(path)
           .select("*", output_name(F.col("_metadata.file_path")).alias("source_file"),
                   F.col("_metadata.file_modification_time").alias("written_at")))
    # Keep only rows that parsed: the filter reads the corrupt-record column
    # together with the record's fields, as Spark requires.
    good = raw.where(F.col("_corrupt_record").isNull())
    return good.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RUN_RECORDS.fields])


def read_ranking_cells(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Rows of every CSV file under ``path`` as (source_file, line_no, node, rank) cells.

    Cells are read as text with RFC 4180 quoting; the first two columns are
    kept whatever the header says. ``source_file`` is the file's path, or for
    a Spark ``part-`` file its output folder (a folder written in parallel
    holds several such files, each with its own header row). Each file is read whole by one task (a
    quoted cell may hold a line break), so a file's rows are numbered from
    the first id of that file, looked up in a small table with one row per
    file.
    """
    raw = (spark.read.schema("node string, rank string")
           .option("header", "false").option("quote", '"').option("escape", '"')
           .option("multiLine", "true").option("recursiveFileLookup", "true")
           .option("pathGlobFilter", pattern)
           .csv(path)
           .select(F.col("_metadata.file_path").alias("_path"), "node", "rank",
                   F.monotonically_increasing_id().alias("_mid")))
    firsts = raw.groupBy("_path").agg(F.min("_mid").alias("_first"))
    return (raw.join(broadcast_if_small(firsts), "_path")
            .select(output_name(F.col("_path")).alias("source_file"),
                    (F.col("_mid") - F.col("_first") + 1).alias("line_no"), "node", "rank"))
