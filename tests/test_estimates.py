"""Queries whose result SQL cannot state: estimates and measured run records."""

import math

import pytest
from pyspark.sql import functions as F

from linkrank.operators import rankings as K
from linkrank.plans import graph_queries as gq
from linkrank.plans import rank_job
from linkrank.plans import report_queries as rq
from linkrank.sources import tables


def rank_error_ok(values, p, got):
    n = len(values)
    at_most = sum(1 for v in values if v <= got)
    below = sum(1 for v in values if v < got)
    return got in values and at_most >= (p - 0.01) * n and below <= (p + 0.01) * n


def test_approx_graph_size_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    est = gq.approx_graph_size(spark, folder).first()
    exact = gq.graph_stats(spark, folder).first()
    assert abs(est["approx_edges"] - exact["num_links"]) <= 0.05 * exact["num_links"]
    assert abs(est["approx_vertices"] - exact["num_nodes"]) <= 0.05 * exact["num_nodes"]


def test_approx_runtime_quantiles_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    runs = tables.run_records(spark, folder).where(F.col("total_time_seconds").isNotNull())
    from linkrank.functions.text import run_group
    values = {}
    for r in runs.select(run_group(F.col("source_file")).alias("c"), "total_time_seconds").collect():
        values.setdefault(r["c"], []).append(r["total_time_seconds"])
    got = rq.approx_runtime_quantiles(spark, folder).collect()
    assert {r["config"] for r in got} == set(values)
    for r in got:
        vals = values[r["config"]]
        assert r["n"] == len(vals)
        assert rank_error_ok(vals, 0.5, r["p50"]) and rank_error_ok(vals, 0.9, r["p90"])


def test_approx_rank_quantiles_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    usable = K.with_config(rq.scan_rank_csv(spark, folder)).where(F.col("rank").isNotNull())
    values = {}
    for r in usable.select("config", "rank").collect():
        values.setdefault(r["config"], []).append(r["rank"])
    for r in rq.approx_rank_quantiles(spark, folder).collect():
        vals = values[r["config"]]
        assert r["n"] == len(vals)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert rank_error_ok(vals, p, r[col])


def test_run_record_counts_and_rounding(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rec = rank_job.run_record_job(spark, folder).first()
    funnel = gq.ingest_funnel(spark, folder).first()
    stats = gq.graph_stats(spark, folder).first()
    assert rec["num_iterations"] == 10 and len(rec["iteration_times"]) == 10
    assert (rec["total_lines"], rec["parsed_lines"], rec["wikilink_lines"]) == tuple(funnel)
    assert (rec["num_links"], rec["num_nodes"], rec["nodes_with_outlinks"]) == tuple(stats)
    assert all(t == round(t, 2) for t in rec["iteration_times"])
    top = gq.top_k_ranks(spark, folder, 10).orderBy("position").collect()
    assert [(t["node"], t["rank"]) for t in rec["top_10"]] == [(t["node"], round(t["rank"], 6)) for t in top]
    assert rec["avg_iteration_time_seconds"] == pytest.approx(
        sum(rec["iteration_times"]) / 10, abs=0.011)


def test_run_metadata_job_reads_back(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    back = rank_job.sink_run_metadata_job(spark, folder, f"{scratch}/meta").first()
    assert back["output_path"] == f"{scratch}/meta" and back["input_path"].endswith("dump_lines.parquet")
    assert back["num_iterations"] == 10 and len(back["top_10"]) == 10
    assert math.isclose(back["top_10"][0]["rank"], round(back["top_10"][0]["rank"], 6))
