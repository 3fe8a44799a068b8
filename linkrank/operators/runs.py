"""Summaries of run records: one row per run-record file of a ranking job.

Runs are grouped into configurations by file name (see
``linkrank.functions.text.run_group``). Grouped statistics are partial
aggregates; percentiles use the distributed order statistics of
``linkrank.functions.stats`` so no configuration is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import text
from linkrank.functions.decimals import WHOLE, fixed, quotient, root_quotient
from linkrank.functions.stats import (broadcast_if_small, exact_quantiles, quantiles_of_places,
                                      value_counts, with_places)

METRICS = ("num_nodes", "num_links", "total_time_seconds", "avg_iteration_time_seconds")


def run_group_key(runs: DataFrame, repeat: str = text.REPEAT_NUMBER) -> DataFrame:
    """(source_file, config) for every row, repeats kept."""
    return with_config(runs, repeat).select("source_file", "config")


def with_config(runs: DataFrame, repeat: str = text.REPEAT_NUMBER) -> DataFrame:
    """Add ``config``; ``repeat`` is the part of a file name that tells a config's runs apart."""
    return runs.withColumn("config", text.run_group(F.col("source_file"), repeat))


def scan_run_metadata(runs: DataFrame) -> DataFrame:
    """Run rows with ``file_name`` = the text after the last '/' of source_file."""
    return runs.select("source_file", text.file_name(F.col("source_file")).alias("file_name"),
                       "written_at", "output_path", "num_iterations", "num_nodes", "num_links",
                       "total_time_seconds", "iteration_times")


def run_summary(runs: DataFrame, repeat: str = text.REPEAT_NUMBER) -> DataFrame:
    """Per config: run count, mean and population deviation of four metrics, min and max time."""
    return with_config(runs, repeat).groupBy("config").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("num_nodes").alias("nodes_mean"), F.stddev_pop("num_nodes").alias("nodes_std"),
        F.avg("num_links").alias("links_mean"), F.stddev_pop("num_links").alias("links_std"),
        F.avg("total_time_seconds").alias("time_mean"),
        F.stddev_pop("total_time_seconds").alias("time_std"),
        F.min("total_time_seconds").alias("time_min"),
        F.max("total_time_seconds").alias("time_max"),
        F.avg("avg_iteration_time_seconds").alias("iter_mean"),
        F.stddev_pop("avg_iteration_time_seconds").alias("iter_std"),
    )


def two_decimals(c) -> F.Column:
    """A number as text, correctly rounded to 2 decimals from its exact binary value."""
    return F.regexp_replace(F.format_number(c, 2), ",", "")


def with_time_text(summary: DataFrame) -> DataFrame:
    """Add ``time_text`` = 'mean ± std', each rounded to 2 decimals."""
    return summary.withColumn("time_text", F.concat_ws(
        " ± ", two_decimals(F.col("time_mean")), two_decimals(F.col("time_std"))))


def run_metric_stats(runs: DataFrame) -> DataFrame:
    """(config, metric, mean, std) for the four metrics; a missing value counts as 0."""
    filled = with_config(runs).select(
        "config", *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in METRICS])
    long = filled.unpivot("config", list(METRICS), "metric", "value")
    return long.groupBy("config", "metric").agg(F.avg("value").alias("mean"),
                                                F.stddev_pop("value").alias("std"))


def iteration_stats(runs: DataFrame) -> DataFrame:
    """Per config and 1-based round: runs reaching it, mean, min, max, q1, q3."""
    per_round = with_config(runs).select(
        "config", F.posexplode("iteration_times").alias("pos", "t")).select(
        "config", (F.col("pos") + 1).cast("int").alias("iteration"), "t")
    basic = per_round.groupBy("config", "iteration").agg(
        F.count("t").alias("runs"), F.avg("t").alias("mean"),
        F.min("t").alias("min"), F.max("t").alias("max"))
    quart = exact_quantiles(per_round, ["config", "iteration"], "t", {"q1": 0.25, "q3": 0.75})
    return basic.join(quart.drop("n"), ["config", "iteration"], "left").select(
        "config", "iteration", "runs", "mean", "min", "max", "q1", "q3")


def box_stats(values: DataFrame, key: str, value: str) -> DataFrame:
    """Box-plot figures per ``key`` over non-null ``value``.

    (key, n, mean, q1, median, q3, whisker_lo, whisker_hi, n_outliers): the
    whiskers are the furthest values within 1.5 x IQR of the box, outliers
    the values beyond them. ``values`` is read once; every figure comes from
    the counts of its distinct values.
    """
    rows = values.select(key, F.col(value).alias("_v"))
    places = with_places(value_counts(rows, [key], "_v"), [key], "_v")
    box = quantiles_of_places(places, [key], "_v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    inside = F.col("_v").between(F.col("q1") - reach, F.col("q3") + reach)
    return places.join(box, key).groupBy(key, "n", "q1", "median", "q3").agg(
        (F.sum(F.col("_v") * F.col("copies")) / F.sum("copies")).alias("mean"),
        F.min(F.when(inside, F.col("_v"))).alias("whisker_lo"),
        F.max(F.when(inside, F.col("_v"))).alias("whisker_hi"),
        F.sum(F.when(inside, 0).otherwise(F.col("copies"))).alias("n_outliers"),
    ).select(key, "n", "mean", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")


def runtime_box_stats(runs: DataFrame) -> DataFrame:
    """Box-plot figures of total run time per config."""
    return box_stats(with_config(runs), "config", "total_time_seconds")


def approx_quantiles(values: DataFrame, key: str, value: str, probs: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per key: exact count and approximate percentiles (values taken from the data).

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks; with accuracy 10,000 the rank error is about n / 10,000.
    """
    vals = values.select(key, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    names = list(probs)
    agg = vals.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [probs[k] for k in names], accuracy).alias("_q"))
    return agg.select(key, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])


def approx_runtime_quantiles(runs: DataFrame) -> DataFrame:
    """Per config: run count, approximate median and 90th percentile of total time."""
    return approx_quantiles(with_config(runs), "config", "total_time_seconds",
                            {"p50": 0.5, "p90": 0.9})


_CONTENT = ["input_path", "output_path", "num_iterations", "num_nodes", "num_links",
            "total_lines", "parsed_lines", "wikilink_lines", "nodes_with_outlinks",
            "total_time_seconds", "avg_iteration_time_seconds", "iteration_times", "top_10"]


def duplicate_run_records(runs: DataFrame) -> DataFrame:
    """Groups of distinct files whose record content is identical.

    Content is every field but source_file and written_at; nulls equal
    nulls and arrays compare element by element (grouping semantics).
    """
    files = runs.select("source_file", *_CONTENT).dropDuplicates(["source_file"])
    groups = files.groupBy(*_CONTENT).agg(
        F.min("source_file").alias("first_file"),
        F.count(F.lit(1)).alias("n_files"),
        F.sort_array(F.collect_list("source_file")).alias("files"))
    return groups.where(F.col("n_files") >= 2).select("first_file", "n_files", "files",
                                                      "output_path")


def run_record_validation(runs: DataFrame) -> DataFrame:
    """(source_file, problems) for records with missing or inconsistent fields."""
    r = runs.dropDuplicates(["source_file"])
    times = F.col("iteration_times")
    n_times = F.size(times)
    mean_times = F.aggregate(times, F.lit(0.0), lambda acc, x: acc + x) / n_times
    checks = [
        ("no_total_time", F.col("total_time_seconds").isNull()),
        ("no_counts", F.col("num_nodes").isNull() | F.col("num_links").isNull()),
        ("no_iteration_times", times.isNull()),
        ("length_mismatch", times.isNotNull() & (
            F.col("num_iterations").isNull() | (n_times != F.col("num_iterations")))),
        ("avg_mismatch", times.isNotNull() & (n_times > 0)
         & F.col("avg_iteration_time_seconds").isNotNull()
         & (F.abs(F.col("avg_iteration_time_seconds") - mean_times) > 0.01)),
    ]
    codes = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks]),
                     lambda x: x.isNotNull())
    return (r.select("source_file", codes.alias("problems"))
            .where(F.size("problems") > 0))


def cluster_of(output_path) -> F.Column:
    """The cluster id at the end of an output path, or null without a '/'."""
    return F.when(F.instr(output_path, "/") > 0, F.substring_index(output_path, "/", -1))


def run_cluster_mismatch(runs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Records whose file-name size label disagrees with the cluster's label or worker count.

    The cluster table is a handful of rows and is broadcast.
    """
    files = runs.select("source_file", "output_path").dropDuplicates(["source_file"])
    label = F.regexp_extract(text.file_name(F.col("source_file")), "runmeta_([0-9]+)_", 1)
    tagged = files.select("source_file",
                          cluster_of(F.col("output_path")).alias("cluster_id"),
                          F.when(label != "", label).try_cast("int").alias("file_label"))
    c = clusters.select("cluster_id", F.col("label").alias("cluster_label"), "n_workers")
    joined = tagged.join(broadcast_if_small(c), "cluster_id")
    return joined.where(F.col("file_label").isNotNull() & (
        (F.col("file_label") != F.col("cluster_label"))
        | (F.col("file_label") != F.col("n_workers")))).select(
        "source_file", "cluster_id", "file_label", "cluster_label", "n_workers")


def runtime_by_cluster(runs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per cluster: distinct runs, mean times and worker vCPU-hours."""
    files = runs.select("source_file", "output_path", "total_time_seconds",
                        "avg_iteration_time_seconds").dropDuplicates(["source_file"])
    tagged = files.withColumn("cluster_id", cluster_of(F.col("output_path")))
    c = clusters.select("cluster_id", "n_workers", "worker_vcpus")
    per = tagged.join(broadcast_if_small(c), "cluster_id").groupBy(
        "cluster_id", "n_workers", "worker_vcpus").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("total_time_seconds").alias("mean_total_time"),
        F.avg("avg_iteration_time_seconds").alias("mean_iteration_time"),
        F.sum("total_time_seconds").alias("_t"))
    return per.select(
        "cluster_id", "n_workers", "runs", "mean_total_time", "mean_iteration_time",
        (F.col("_t") * F.col("n_workers") * F.col("worker_vcpus") / 3600.0).alias("vcpu_hours"))


MERGE_COLUMNS = ["output_path", "source_file", "written_at", "input_path", "num_iterations",
                 "num_nodes", "num_links", "total_time_seconds"]


def latest_per_output(rows: DataFrame, columns: list[str] = MERGE_COLUMNS) -> DataFrame:
    """One row per non-null output_path: latest written_at, then smallest source_file.

    ``min_by`` over (-written_at, source_file) is a partial aggregate, so a
    folder rewritten very many times costs one candidate per task.
    """
    cols = [c for c in columns if c != "output_path"]
    order = F.struct((-F.unix_micros("written_at")).alias("t"), F.col("source_file").alias("f"))
    best = (rows.where(F.col("output_path").isNotNull())
            .groupBy("output_path")
            .agg(F.min_by(F.struct(*cols), order).alias("r")))
    return best.select("output_path", *[F.col(f"r.{c}").alias(c) for c in cols])


# A run's number within its configuration: all digits at the end of its file name.
RUN_NUMBER = "[0-9]+$"
# Statistics of the results table: column, its value, decimals shown, and decimals read.
_TABLE = (("nodes", "num_nodes", 0, 0), ("links", "num_links", 0, 0),
          ("total_time", "total_time_seconds", 2, 6),
          ("iteration_time", "avg_iteration_time_seconds", 2, 6))


def benchmark_table(runs: DataFrame, repeat: str = RUN_NUMBER) -> DataFrame:
    """The results table for publication: one row of formatted figures per configuration.

    ``runs`` has one row per run. ``nodes``, ``links``, ``total_time`` and
    ``iteration_time`` read "mean ± deviation" (population deviation) over the
    runs that have the value; ``min_time`` and ``max_time`` are the fastest and
    slowest total time. A figure without values is null. Times count as the
    decimals they print as, to the microsecond; figures are rounded once from
    exact sums, halves to the even digit.
    """
    def whole(value: str, read: int) -> F.Column:
        return (F.col(value).try_cast("decimal(26,6)") * F.lit(10 ** read)).cast(WHOLE)

    values = with_config(runs, repeat).select(
        "config", *[whole(value, read).alias(name) for name, value, _, read in _TABLE])
    sums = values.groupBy("config").agg(
        F.count(F.lit(1)).alias("runs"), F.min("total_time").alias("_least"),
        F.max("total_time").alias("_most"),
        *[f for name, *_ in _TABLE for f in (
            F.count(name).cast(WHOLE).alias(f"_n_{name}"), F.sum(name).cast(WHOLE).alias(f"_s_{name}"),
            F.sum((F.col(name) * F.col(name)).cast(WHOLE)).cast(WHOLE).alias(f"_q_{name}"))])

    def figure(name: str, shown: int, read: int) -> F.Column:
        n, total, squares = (F.col(f"_{part}_{name}") for part in "nsq")
        unit = (n * F.lit(10 ** (read - shown))).cast(WHOLE)
        spread = ((n * squares).cast(WHOLE) - (total * total).cast(WHOLE)).cast(WHOLE)
        return F.when(n > 0, F.concat(fixed(quotient(total, unit), shown), F.lit(" ± "),
                                      fixed(root_quotient(spread, unit), shown)))

    cents = F.lit(10 ** 4).cast(WHOLE)
    return sums.select(
        "config", "runs", *[figure(name, shown, read).alias(name) for name, _, shown, read in _TABLE],
        fixed(quotient(F.col("_least"), cents), 2).alias("min_time"),
        fixed(quotient(F.col("_most"), cents), 2).alias("max_time"))
