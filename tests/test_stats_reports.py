import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.functions.stats import exact_quantiles, with_global_position
from linkrank.operators import rankings as K
from linkrank.operators import runs as U
from linkrank.sources.tables import RANKING_LINES, RUN_RECORDS


def test_global_position(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("v"))
    got = [r["position"] for r in with_global_position(df, [F.desc("v")]).orderBy(F.desc("v")).collect()]
    assert got == list(range(1, 1001))


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(g, float(x)) for g in ("a", "b", "c") for x in rng.normal(size=37 + ord(g))]
    rows.append(("d", 5.0))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "q3": 0.75}).collect()}
    for g in "abcd":
        vals = np.array([v for k, v in rows if k == g])
        assert got[g]["n"] == len(vals)
        assert got[g]["q1"] == pytest.approx(np.percentile(vals, 25), abs=1e-12)
        assert got[g]["q3"] == pytest.approx(np.percentile(vals, 75), abs=1e-12)


def runs_df(spark, rows):
    base = {f.name: None for f in RUN_RECORDS.fields}
    return spark.createDataFrame([{**base, **r} for r in rows], RUN_RECORDS)


def test_run_group_key(spark):
    df = runs_df(spark, [{"source_file": f"out/c/{n}"} for n in
                         ("run_a1.json", "run_a2.json", "run_a10.json", "ranks.csv", "x.y.json")])
    got = [r["config"] for r in U.run_group_key(df).collect()]
    assert got == ["run_a", "run_a", "run_a1", "ranks", "x.y"]


def test_summary_uses_population_deviation(spark):
    rows = [{"source_file": f"o/c/runmeta_4_df{i + 1}.json", "total_time_seconds": t}
            for i, t in enumerate([68.36, 83.10, 86.30])]
    df = runs_df(spark, rows)
    s = U.with_time_text(U.run_summary(df)).first()
    assert s["runs"] == 3 and s["time_text"] == "79.25 ± 7.81"
    assert (s["time_min"], s["time_max"]) == (68.36, 86.30) and s["nodes_mean"] is None
    box = U.runtime_box_stats(df).first()
    assert (round(box["q1"], 2), round(box["median"], 2), round(box["q3"], 2)) == (75.73, 83.10, 84.70)
    assert box["n_outliers"] == 0 and box["whisker_lo"] == 68.36


def test_metric_stats_count_missing_as_zero(spark):
    df = runs_df(spark, [{"source_file": "a/b/r1.json", "num_nodes": 4},
                         {"source_file": "a/b/r2.json"}])
    got = {r["metric"]: (r["mean"], r["std"]) for r in U.run_metric_stats(df).collect()}
    assert got["num_nodes"] == (2.0, 2.0) and got["num_links"] == (0.0, 0.0)


def test_iteration_stats_uses_runs_reaching_each_round(spark):
    df = runs_df(spark, [{"source_file": "a/b/r1.json", "iteration_times": [1.0, 2.0]},
                         {"source_file": "a/b/r2.json", "iteration_times": [3.0]},
                         {"source_file": "a/b/r3.json", "iteration_times": None}])
    got = {r["iteration"]: (r["runs"], r["mean"], r["q1"], r["q3"]) for r in U.iteration_stats(df).collect()}
    assert got == {1: (2, 2.0, 1.5, 2.5), 2: (1, 2.0, 2.0, 2.0)}


def test_validation_codes(spark):
    df = runs_df(spark, [
        {"source_file": "ok", "total_time_seconds": 1.0, "num_nodes": 1, "num_links": 1,
         "num_iterations": 2, "iteration_times": [0.5, 0.5], "avg_iteration_time_seconds": 0.5},
        {"source_file": "bad", "num_iterations": 3, "iteration_times": [0.5, 0.7],
         "avg_iteration_time_seconds": 0.9},
        {"source_file": "bad", "num_iterations": 3, "iteration_times": [0.5, 0.7],
         "avg_iteration_time_seconds": 0.9}])
    got = {r["source_file"]: r["problems"] for r in U.run_record_validation(df).collect()}
    assert got == {"bad": ["no_total_time", "no_counts", "length_mismatch", "avg_mismatch"]}


def test_duplicates_and_latest_per_output(spark):
    import datetime as dt
    t = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
    df = runs_df(spark, [
        {"source_file": "b", "written_at": t, "output_path": "o/1", "num_nodes": 3},
        {"source_file": "a", "written_at": t, "output_path": "o/1", "num_nodes": 3},
        {"source_file": "c", "written_at": t - dt.timedelta(days=1), "output_path": "o/1", "num_nodes": 3},
        {"source_file": "d", "written_at": t, "output_path": "o/2", "num_nodes": 4}])
    dup = U.duplicate_run_records(df).collect()
    assert [(r["first_file"], r["n_files"], r["files"]) for r in dup] == [("a", 3, ["a", "b", "c"])]
    latest = {r["output_path"]: r["source_file"] for r in U.latest_per_output(df).collect()}
    assert latest == {"o/1": "a", "o/2": "d"}


def cells(spark, rows):
    return spark.createDataFrame(rows, RANKING_LINES)


def test_scan_rank_csv_and_histogram(spark):
    rows = [("x/r1.csv", 1, "node", "rank"), ("x/r1.csv", 2, "A", "2.5"), ("x/r1.csv", 3, "NA", "1e0"),
            ("x/r1.csv", 4, "", "NaN"), ("x/r1.csv", 5, "B", "_Orvada,2.31"),
            ("x/r2.csv", 1, "node", "rank"), ("x/r2.csv", 2, "A", "1.5"),
            ("x/bad1.csv", 1, "Node", "Rank"), ("x/bad1.csv", 2, "Z", "9")]
    usable = K.scan_rank_csv(cells(spark, rows))
    got = {(r["source_file"], r["line_no"]): (r["node"], r["rank"]) for r in usable.collect()}
    assert got == {("x/r1.csv", 2): ("A", 2.5), ("x/r1.csv", 3): ("NA", 1.0),
                   ("x/r1.csv", 4): (None, None), ("x/r1.csv", 5): ("B", None),
                   ("x/r2.csv", 2): ("A", 1.5)}
    means = {(r["config"], r["node"]): (r["rank"], r["n_files"]) for r in K.mean_rank_across_runs(usable).collect()}
    assert means == {("r", "A"): (2.0, 2), ("r", "NA"): (1.0, 1)}
    hist = K.rank_histogram(usable).orderBy("bin").collect()
    assert len(hist) == 50 and sum(r["n"] for r in hist) == 3
    assert hist[-1]["n"] == 1 and hist[0]["n"] == 1 and math.isclose(hist[-1]["hi"], 2.5)


def test_histogram_constant_group(spark):
    rows = [("x/k1.csv", 1, "node", "rank"), ("x/k1.csv", 2, "A", "2.0"), ("x/k1.csv", 3, "B", "2.0")]
    hist = K.rank_histogram(K.scan_rank_csv(cells(spark, rows))).orderBy("bin").collect()
    assert hist[0]["lo"] == 1.5 and hist[-1]["hi"] == 2.5 and hist[25]["n"] == 2


def test_percentiles_where_most_values_are_equal(spark):
    rng = np.random.default_rng(5)
    values = {g: np.where(rng.random(400) < 0.9, 0.15, rng.exponential(size=400)) for g in ("a", None)}
    df = spark.createDataFrame([(g, float(x)) for g, xs in values.items() for x in xs],
                               "g string, v double").repartition(4)
    got = exact_quantiles(df, ["g"], "v", {"q1": 0.25, "p97": 0.97}).collect()
    assert len(got) == 2
    for r in got:
        want = np.percentile(values[r["g"]], [25, 97])
        assert (r["n"], r["q1"], r["p97"]) == (400, *map(pytest.approx, want))


def test_ranking_files_without_a_header(spark):
    rows = [("x/k1.csv", 1, "A", "2.0"), ("x/k1.csv", 2, "B", "1.0")]
    assert K.scan_rank_csv(cells(spark, rows)).count() == 0
    got = K.scan_rank_csv(cells(spark, rows), header=False).collect()
    assert {(r["node"], r["rank"]) for r in got} == {("A", 2.0), ("B", 1.0)}


def test_runs_grouped_by_another_pattern(spark):
    df = spark.createDataFrame([("o/runmeta_2_df1.json",), ("o/runmeta_2_df12.json",)],
                               "source_file string")
    assert {r["config"] for r in U.run_group_key(df).collect()} == {"runmeta_2_df", "runmeta_2_df1"}
    assert {r["config"] for r in U.run_group_key(df, "[0-9]+$").collect()} == {"runmeta_2_df"}
