"""Reading dump text: plain or bzip2 line files, or a decoded line table.

Spark's text source reads a file, a folder or a glob, one row per line; the
codec follows the file extension and bzip2 files are split across tasks.
Line numbers are not part of the text source, so ``scan_text_lines`` derives
them without moving a whole file into one task: it counts the lines of each
input split, turns the counts into per-split offsets (a small table with one
row per split), and adds each line's position inside its split.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.stats import broadcast_if_small
from linkrank.sources.tables import DUMP_LINES


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line_no, value) for every line of the text files at ``path``.

    ``file`` is the file's path below the folder that holds all files read, so
    files of the same name in different folders stay apart; ``line_no`` counts
    from 1 within each file. If the files are split differently while they are
    read a second time, the query fails instead of losing lines.
    """
    source = spark.read.text(path)
    folders = {f.rpartition("/")[0] for f in source.inputFiles()}
    above = len(posixpath.commonpath(folders)) + 1 if len(folders) > 1 else None
    folder = F.regexp_extract("_metadata.file_path", "^(.*/)[^/]*$", 1)
    below = F.substring(folder, above + 1, 1 << 30) if above else F.lit("")
    raw = source.select(
        F.col("_metadata.file_path").alias("_path"),
        F.concat(below, "_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        "value",
        F.monotonically_increasing_id().alias("_mid"),
    )
    # Within one task, a split's lines are read in order and numbered
    # consecutively by the id, so (id - first id of the split) is the line's
    # position inside its split.
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                F.min("_mid").alias("_first"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_block", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    known = F.coalesce("_offset", F.raise_error(F.lit("the text files were split differently")))
    return (raw.join(broadcast_if_small(offsets), ["_path", "_block"], "left")
            .select("file",
                    (known + F.col("_mid") - F.col("_first") + 1).alias("line_no"),
                    "value"))


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Dump lines from a Parquet line table (``*.parquet``) or from text files."""
    if path.rstrip("/").endswith(".parquet"):
        df = spark.read.parquet(path)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in DUMP_LINES.fields])
    return scan_text_lines(spark, path)
