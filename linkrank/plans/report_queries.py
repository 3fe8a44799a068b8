"""Queries and report jobs over run records, ranking files and clusters.

* The run report groups run records into configurations and writes one
  summary row per configuration as CSV and as an HTML table.
* The ranking report reads ranking CSV cells, keeps usable files, and per
  configuration writes the 20 pages with the highest mean rank, the box-plot
  figures and the 50-bin histogram of the pooled ranks.

Run them from the command line with::

    python -m linkrank.plans.report_queries runs TABLES OUT
    python -m linkrank.plans.report_queries ranks TABLES OUT
    python -m linkrank.plans.report_queries runs RESULTS OUT --files
"""

from __future__ import annotations

import argparse
import html

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import REPEAT_NUMBER
from linkrank.operators import rankings as K
from linkrank.operators import runs as U
from linkrank.sources import tables
from linkrank.sources.sinks import CSV_OPTIONS


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.run_records(spark, tables_dir)


def _usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.scan_rank_csv(tables.ranking_lines(spark, tables_dir))


def scan_run_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.scan_run_metadata(_runs(spark, tables_dir))


def run_group_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.run_group_key(_runs(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.run_summary(_runs(spark, tables_dir))


def run_metric_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.run_metric_stats(_runs(spark, tables_dir))


def iteration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.iteration_stats(_runs(spark, tables_dir))


def runtime_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.runtime_box_stats(_runs(spark, tables_dir))


def approx_runtime_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.approx_runtime_quantiles(_runs(spark, tables_dir))


def duplicate_run_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.duplicate_run_records(_runs(spark, tables_dir))


def run_record_validation(spark: SparkSession, tables_dir: str,
                          quarantine_path: str | None = None) -> DataFrame:
    """Records with problems; they are also written to a quarantine table."""
    from linkrank.session import scratch_path

    bad = U.run_record_validation(_runs(spark, tables_dir))
    target = quarantine_path or scratch_path(spark, "quarantine-runs")
    bad.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def run_cluster_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.run_cluster_mismatch(_runs(spark, tables_dir), tables.clusters(spark, tables_dir))


def runtime_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.runtime_by_cluster(_runs(spark, tables_dir), tables.clusters(spark, tables_dir))


def scan_rank_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _usable(spark, tables_dir)


def mean_rank_across_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.mean_rank_across_runs(_usable(spark, tables_dir))


def top_pages_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.top_pages_per_group(K.mean_rank_across_runs(_usable(spark, tables_dir)))


def rank_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.rank_box_stats(_usable(spark, tables_dir))


def rank_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.rank_histogram(_usable(spark, tables_dir))


def ranking_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _usable(spark, tables_dir)
    return K.ranking_agreement(rows, K.mean_rank_across_runs(rows))


def approx_rank_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_rank_quantiles(_usable(spark, tables_dir))


def merge_run_records(spark: SparkSession, tables_dir: str,
                      table_path: str | None = None) -> DataFrame:
    """Upsert the run records into a run table keyed by output folder; return it."""
    from linkrank.session import scratch_path
    from linkrank.streaming.run_stream import merge_runs

    return merge_runs(spark, _runs(spark, tables_dir), table_path or scratch_path(spark, "runs"))


SUMMARY_COLUMNS = ["config", "runs", "nodes_mean", "nodes_std", "links_mean", "links_std",
                   "time_mean", "time_std", "time_min", "time_max", "iter_mean", "iter_std",
                   "time_text"]


def html_table(df: DataFrame, columns: list[str], order: list[str]) -> DataFrame:
    """One text row per line of an HTML table: header, one <tr> per row, footer.

    Rows are rendered by Spark expressions; the header and footer are two
    fixed lines, and the line order comes from a sort key, so the table is
    written by a single task only because it is one file.
    """
    spark = df.sparkSession
    cells = [F.concat(F.lit("<td>"), F.coalesce(F.col(c).cast("string"), F.lit("")),
                      F.lit("</td>")) for c in columns]
    body = df.orderBy(*order).select(
        F.lit(1).alias("_part"), F.monotonically_increasing_id().alias("_i"),
        F.concat(F.lit("<tr>"), *cells, F.lit("</tr>")).alias("value"))
    head_html = ("<table border=\"1\" class=\"dataframe\">\n<thead><tr>"
                 + "".join(f"<th>{html.escape(c)}</th>" for c in columns)
                 + "</tr></thead>\n<tbody>")
    edges = spark.createDataFrame([(0, 0, head_html), (2, 0, "</tbody>\n</table>")],
                                  "_part int, _i long, value string")
    return body.unionByName(edges).orderBy("_part", "_i").select("value")


def summarise_runs(spark: SparkSession, runs: DataFrame, output_path: str,
                   repeat: str = REPEAT_NUMBER) -> DataFrame:
    """Write the per-configuration run summary as CSV and HTML; return it."""
    summary = U.with_time_text(U.run_summary(runs, repeat)).select(*SUMMARY_COLUMNS)
    return _write_table(summary, f"{output_path.rstrip('/')}/summary")


def _write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write one row per config as ``<path>_csv`` and ``<path>_html``; read the CSV back."""
    rows.orderBy("config").coalesce(1).write.mode("overwrite").options(
        **CSV_OPTIONS).csv(f"{path}_csv")
    safe = rows.withColumn("config", F.regexp_replace(
        F.regexp_replace(F.regexp_replace("config", "&", "&amp;"), "<", "&lt;"), ">", "&gt;"))
    html_table(safe, rows.columns, ["config"]).coalesce(1).write.mode("overwrite").text(
        f"{path}_html")
    return rows.sparkSession.read.schema(rows.schema).options(**CSV_OPTIONS).csv(f"{path}_csv")


def summarise_runs_job(spark: SparkSession, tables_dir: str,
                       output_path: str | None = None) -> DataFrame:
    """The run report over a tables folder's run_records."""
    from linkrank.session import scratch_path

    return summarise_runs(spark, _runs(spark, tables_dir),
                          output_path or scratch_path(spark, "run-report"))


def write_benchmark_table(runs: DataFrame, output_path: str, repeat: str = U.RUN_NUMBER) -> DataFrame:
    """Write the results table over the latest record of each output folder, as CSV and HTML.

    ``repeat`` is the part of a run file's name that tells the runs of one
    configuration apart.
    """
    columns = [*U.MERGE_COLUMNS, "avg_iteration_time_seconds"]
    return _write_table(U.benchmark_table(U.latest_per_output(runs, columns), repeat),
                        f"{output_path.rstrip('/')}/benchmark")


def benchmark_table_job(spark: SparkSession, tables_dir: str,
                        output_path: str | None = None) -> DataFrame:
    """The benchmark's results table for publication, each run counted once."""
    from linkrank.session import scratch_path

    return write_benchmark_table(_runs(spark, tables_dir),
                                 output_path or scratch_path(spark, "benchmark-table"))


def write_recovered_rankings(cells: DataFrame, output_path: str, header: bool | None = None
                             ) -> DataFrame:
    """Write recovered rankings, and a quarantine of the rows that stay unusable, with reasons.

    Both are folders of Parquet files, one per kind: ``<output>/rows/usable=true``
    holds (source_file, line_no, node, rank), ``usable=false`` also the problem.
    Returns the recovered rows, read back.
    """
    path = f"{output_path.rstrip('/')}/rows"
    (K.recover_rankings(cells, header).withColumn("usable", F.col("problem").isNull())
     .write.mode("overwrite").partitionBy("usable").parquet(path))
    return (cells.sparkSession.read
            .schema("source_file string, line_no long, node string, rank double, problem string, "
                    "usable boolean").parquet(path)
            .where("usable").select("source_file", "line_no", "node", "rank"))


def recover_rankings_job(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                         header: bool | None = None) -> DataFrame:
    """Rankings from files without a header or with names split at commas, too."""
    from linkrank.session import scratch_path

    return write_recovered_rankings(tables.ranking_lines(spark, tables_dir),
                                    output_path or scratch_path(spark, "recovered-rankings"), header)


def report_rankings(spark: SparkSession, cells: DataFrame, output_path: str,
                    header: bool = True) -> DataFrame:
    """Write the ranking report (top 20, box figures, histogram per config)."""
    rows = K.scan_rank_csv(cells, header)
    top = K.top_pages_per_group(K.mean_rank_across_runs(rows))
    base = output_path.rstrip("/")
    top.write.mode("overwrite").parquet(f"{base}/top_pages")
    K.rank_box_stats(rows).write.mode("overwrite").parquet(f"{base}/box_stats")
    K.rank_histogram(rows).write.mode("overwrite").parquet(f"{base}/histogram")
    return spark.read.parquet(f"{base}/top_pages")


def rank_report_job(spark: SparkSession, tables_dir: str,
                    output_path: str | None = None) -> DataFrame:
    """The ranking report over a tables folder's ranking_lines."""
    from linkrank.session import scratch_path

    return report_rankings(spark, tables.ranking_lines(spark, tables_dir),
                           output_path or scratch_path(spark, "rank-report"))


def main(argv: list[str] | None = None) -> None:
    from linkrank.session import build_session
    from linkrank.sources.results import read_ranking_cells, read_run_records

    ap = argparse.ArgumentParser(description="Summarise run records or ranking files.")
    ap.add_argument("report", choices=["runs", "ranks"])
    ap.add_argument("source", help="a tables folder, or with --files a folder of job outputs")
    ap.add_argument("output")
    ap.add_argument("--files", action="store_true",
                    help="read run-record JSON / ranking CSV files found under SOURCE")
    ap.add_argument("--repeat-pattern", default=REPEAT_NUMBER,
                    help="part of a run file's name that tells the runs of a configuration apart")
    ap.add_argument("--no-header", action="store_true", help="ranking files have no header row")
    args = ap.parse_args(argv)
    spark = build_session("linkrank-report")
    if args.report == "runs":
        runs = read_run_records(spark, args.source) if args.files else _runs(spark, args.source)
        summarise_runs(spark, runs, args.output, args.repeat_pattern).show(truncate=False)
    else:
        cells = (read_ranking_cells(spark, args.source) if args.files
                 else tables.ranking_lines(spark, args.source))
        report_rankings(spark, cells, args.output, not args.no_header).show(truncate=False)


if __name__ == "__main__":
    main()
