"""Statistics over written ranking files, read as rows of CSV cells.

A ranking file is usable when its first row is the header ``node,rank``;
every other file (another header, no header, an unrelated summary) is
skipped whole. Configurations come from the file name, as for run records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions import text
from linkrank.functions.stats import broadcast_if_small, reliable, value_counts
from linkrank.operators.runs import approx_quantiles, box_stats

# A decimal number in plain or exponent form; anything else reads as null.
NUMBER = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
BINS = 50
TOP_N = 20


def scan_rank_csv(cells: DataFrame, header: bool = True) -> DataFrame:
    """(source_file, line_no, node, rank) for data rows of usable files.

    Usable files are found with a left semi join against the files whose row
    1 is exactly ``node,rank``; the header table has one row per file. With
    ``header=False`` the files have no header: every file is usable and its
    first row holds data.
    """
    if not header:
        return _ranked_cells(cells)
    headers = cells.where((F.col("line_no") == 1) & (F.col("node") == "node")
                          & (F.col("rank") == "rank")).select("source_file").distinct()
    usable = cells.join(broadcast_if_small(headers), "source_file", "left_semi")
    return _ranked_cells(usable.where(F.col("line_no") > 1))


def _ranked_cells(cells: DataFrame) -> DataFrame:
    """Cells as names and numbers; an empty name or an unreadable rank is null."""
    rank = F.when(F.col("rank").rlike(NUMBER), F.col("rank").try_cast("double"))
    return cells.select(
        "source_file", "line_no", F.nullif(F.col("node"), F.lit("")).alias("node"),
        rank.alias("rank"))


def with_config(rows: DataFrame) -> DataFrame:
    return rows.withColumn("config", text.run_group(F.col("source_file")))


def mean_rank_across_runs(rows: DataFrame) -> DataFrame:
    """(config, node, rank, n_files): mean of a node's non-null ranks per config."""
    usable = with_config(rows).where(F.col("node").isNotNull() & F.col("rank").isNotNull())
    return usable.groupBy("config", "node").agg(
        F.avg("rank").alias("rank"),
        F.count_distinct("source_file").alias("n_files"))


def top_pages_per_group(means: DataFrame, n: int = TOP_N) -> DataFrame:
    """(config, position, node, rank): the ``n`` highest mean ranks per config.

    The row-number filter is planned as a group limit, which keeps only the
    top ``n`` per config in each task before the shuffle.
    """
    w = Window.partitionBy("config").orderBy(F.desc("rank"), F.asc("node"))
    return (means.select("config", "node", "rank", F.row_number().over(w).alias("position"))
            .where(F.col("position") <= n)
            .select("config", F.col("position").cast("int").alias("position"), "node", "rank"))


def rank_box_stats(rows: DataFrame) -> DataFrame:
    """Box-plot figures of non-null ranks pooled per config."""
    return box_stats(with_config(rows).where(F.col("rank").isNotNull()), "config", "rank")


def rank_histogram(rows: DataFrame, bins: int = BINS) -> DataFrame:
    """(config, bin, lo, hi, n): equal-width bins over each config's own range.

    A constant config gets the range v - 0.5 .. v + 0.5. The last bin also
    holds the maximum; empty bins are listed with n = 0.
    """
    vals = reliable(value_counts(with_config(rows), ["config"], "rank"))
    ranges = vals.groupBy("config").agg(F.min("rank").alias("mn"), F.max("rank").alias("mx"))
    ranges = ranges.select(
        "config",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo0"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi0"))
    ranges = ranges.withColumn("w", (F.col("hi0") - F.col("lo0")) / F.lit(bins))
    b = F.least(F.floor((F.col("rank") - F.col("lo0")) / F.col("w")) + 1, F.lit(bins)).cast("int")
    counts = vals.join(ranges, "config").groupBy("config", b.alias("bin")).agg(
        F.sum("copies").alias("n"))
    grid = ranges.select("config", "lo0", "w",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["config", "bin"], "left").select(
        "config", "bin",
        (F.col("lo0") + (F.col("bin") - 1) * F.col("w")).alias("lo"),
        (F.col("lo0") + F.col("bin") * F.col("w")).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def ranking_agreement(rows: DataFrame, means: DataFrame) -> DataFrame:
    """Per usable file: distinct nodes listed and the largest gap to the config's mean rank."""
    usable = with_config(rows).where(F.col("node").isNotNull() & F.col("rank").isNotNull())
    joined = usable.join(means.select("config", "node", F.col("rank").alias("mean")),
                         ["config", "node"])
    return joined.groupBy("config", "source_file").agg(
        F.count_distinct("node").alias("n_nodes"),
        F.max(F.abs(F.col("rank") - F.col("mean"))).alias("max_abs_diff"))


def approx_rank_quantiles(rows: DataFrame) -> DataFrame:
    """Per config: exact count and approximate 50th, 90th and 99th percentiles of rank."""
    return approx_quantiles(with_config(rows), "config", "rank",
                            {"p50": 0.5, "p90": 0.9, "p99": 0.99})


# How the first row of a ranking file tells what the file holds.
_HEADER, _DATA, _NEITHER = 2, 1, 0


def recover_rankings(cells: DataFrame, header: bool | None = None) -> DataFrame:
    """(source_file, line_no, node, rank, problem) for every data row of ranking files.

    Mends what an unquoted writer broke: a name with commas was split, so the
    two cells are joined again and the rank is what follows the last comma.
    Row 1 tells each file's kind: ``node,rank`` in any case of its letters is a
    header, a name with a number is data of a file without one. With
    ``header=False`` every file has data from row 1 on; with ``header=True``
    row 1 is always left out.

    ``problem`` is null for a recovered row. Else it is ``unknown_header`` or
    ``no_first_row`` for all rows of a file that can't be used, ``empty_name``
    or ``unreadable_rank``; ``node`` and ``rank`` then hold what could be read.
    Rows read twice count once. Names are never changed.
    """
    line = F.concat(F.coalesce("node", F.lit("")), F.lit(","), F.coalesce("rank", F.lit("")))
    last = F.substring_index("_line", ",", -1)
    number = F.when(last.rlike(NUMBER), last.try_cast("double"))
    rows = (cells.select("source_file", "line_no", "node", "rank").distinct()
            .select("source_file", "line_no", line.alias("_line"))
            .select("source_file", "line_no",
                    F.expr("left(_line, length(_line) - length(substring_index(_line, ',', -1)) - 1)")
                    .alias("node"), number.alias("rank"), last.alias("_last")))
    problem = (F.when(F.col("node") == "", "empty_name")
               .when(F.col("rank").isNull(), "unreadable_rank"))
    if header is not None:
        used = rows.where(F.col("line_no") > 1) if header else rows
    else:
        # Java's (?i) ignores the case of ASCII letters only.
        kind = (F.when(F.col("node").rlike(r"\A(?i)node\z") & F.col("_last").rlike(r"\A(?i)rank\z"),
                       _HEADER).when(problem.isNull(), _DATA).otherwise(_NEITHER))
        files = (rows.where(F.col("line_no") == 1).groupBy("source_file")
                 .agg(F.max(kind).alias("_kind")))
        used = (rows.join(broadcast_if_small(files), "source_file", "left")
                .where((F.col("line_no") > 1) | (F.col("_kind") != _HEADER)))
        problem = (F.when(F.col("_kind").isNull(), "no_first_row")
                   .when(F.col("_kind") == _NEITHER, "unknown_header").otherwise(problem))
    return used.select("source_file", "line_no", "node", "rank", problem.alias("problem"))
