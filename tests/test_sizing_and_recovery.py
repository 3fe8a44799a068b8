"""Rounds until ranks settle, sample fidelity, the results table and recovered rankings.

All rankings, run records and dump lines are made up for the tests.
"""

import hashlib
import math
import os
from collections import Counter, defaultdict
from fractions import Fraction

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import edges_df, lines_df
from linkrank.functions.decimals import WHOLE, fixed, quotient, root_quotient
from linkrank.operators import convergence
from linkrank.operators import graph as G
from linkrank.operators import runs as U
from linkrank.operators.convergence import rounds_until_settled
from linkrank.operators.rankings import recover_rankings, scan_rank_csv
from linkrank.plans import rank_job
from linkrank.plans import report_queries as rq
from linkrank.sources import tables

SIX = [("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("C", "E"), ("D", "C"), ("F", "F")]
LINK = "http://dbpedia.org/ontology/wikiPageWikiLink"


def rounds_directly(edges, tolerance, upto=400):
    """The last of many rounds in which some rank moved by more than the tolerance."""
    names = sorted({n for e in edges for n in e})
    place = {n: i for i, n in enumerate(names)}
    matrix = np.zeros((len(names),) * 2)
    for a, b in edges:
        matrix[place[b], place[a]] = 1 / sum(x == a for x, _ in edges)
    ranks, last = np.ones(len(names)), 0
    for k in range(1, upto):
        new = 0.15 + 0.85 * matrix @ ranks
        last = k if np.abs(new - ranks).max() > tolerance else last
        ranks = new
    return len(names), last


def test_rounds_add_up_changes_without_sorting_them(spark, monkeypatch):
    plans = []
    step = convergence.next_changes

    def planned(graph, changes, damping):
        after = step(graph, changes, damping)
        plans.append(after._jdf.queryExecution().executedPlan().toString())
        return after

    monkeypatch.setattr(convergence, "next_changes", planned)
    edges = spark.createDataFrame([("x", "a", "b"), ("x", "b", "a"), ("x", "c", "a")],
                                  "run string, src string, dst string")
    assert [r["num_nodes"] for r in rounds_until_settled(edges, "run", 0.1).collect()] == [3]
    assert plans and all("HashAggregate" in p and "SortAggregate" not in p for p in plans)


def test_rounds_until_settled_per_graph(spark):
    rng = np.random.default_rng(4)
    hub = [(f"p{i}", "hub") for i in range(30)] + [("hub", "p0"), ("p0", "p1")]
    cycle = [(f"c{i}", f"c{(i + 1) % 9}") for i in range(9)] + [("x", "c0"), ("c3", "x")]
    mixed = sorted({(f"n{a}", f"n{b}") for a, b in rng.integers(0, 12, (40, 2))})
    graphs = {"six": SIX, "loops": [("A", "A"), ("B", "B")], "hub": hub, "cycle": cycle, "mixed": mixed}
    edges = spark.createDataFrame([(g, a, b) for g, e in graphs.items() for a, b in e],
                                  "run string, src string, dst string")
    for tolerance in (0.001, 0.01):
        found = {r["run"]: (r["num_nodes"], r["rounds"])
                 for r in rounds_until_settled(edges, "run", tolerance).collect()}
        assert found == {g: rounds_directly(e, tolerance) for g, e in graphs.items()}
    assert found["six"] == (6, 10)
    assert rounds_until_settled(edges.limit(0), "run").collect() == []
    with pytest.raises(ValueError):
        rounds_until_settled(edges, "run", 0)


def half_even_root(value, places):
    """The square root of a fraction, rounded half to even, as a whole number of 10 ** -places."""
    scaled = value * 100 ** places
    down = math.isqrt(scaled.numerator // scaled.denominator)
    half = Fraction(2 * down + 1, 2) ** 2
    return down + (scaled > half or (scaled == half and down % 2))


def figure(values, places):
    """'mean ± deviation' computed with fractions."""
    if not values:
        return None
    values = [Fraction(repr(v)) for v in values]
    mean = sum(values) / len(values)
    spread = half_even_root(sum((v - mean) ** 2 for v in values) / len(values), places)
    whole = spread // 10 ** places
    tail = f".{spread % 10 ** places:0{places}d}" if places else ""
    return f"{round(mean, places):.{places}f} ± {whole}{tail}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_benchmark_table_is_exact(spark, data_dir, scratch, folder):
    path = os.path.join(data_dir, folder)
    runs = U.latest_per_output(tables.run_records(spark, path),
                               [*U.MERGE_COLUMNS, "avg_iteration_time_seconds"]).collect()
    configs = defaultdict(list)
    for r in runs:
        configs[r.source_file.rpartition("/")[2].rpartition(".")[0].rstrip("0123456789")].append(r)

    def column(rows, name):
        return [v for r in rows if (v := r[name]) is not None]

    found = rq.write_benchmark_table(tables.run_records(spark, path), f"{scratch}/table").collect()
    assert {r.config for r in found} == set(configs)
    for r in found:
        rows = configs[r.config]
        times = column(rows, "total_time_seconds")
        assert tuple(r)[1:] == (
            len(rows), figure(column(rows, "num_nodes"), 0), figure(column(rows, "num_links"), 0),
            figure(times, 2), figure(column(rows, "avg_iteration_time_seconds"), 2),
            f"{min(times):.2f}" if times else None, f"{max(times):.2f}" if times else None)
    page = "".join(r.value for r in spark.read.text(f"{scratch}/table/benchmark_html").collect())
    assert page.count("<tr>") == len(found) + 1 and " ± " in page


def test_halves_round_to_the_even_digit(spark):
    rows = [("r_df1.json", 68.36), ("r_df12.json", 68.37), ("s1", 68.36), ("s2", 83.10), ("s3", 86.30)]
    runs = spark.createDataFrame(
        [(f"x/{name}", t, None, None, None) for name, t in rows],
        "source_file string, total_time_seconds double, num_nodes long, num_links long, "
        "avg_iteration_time_seconds double")
    first, second = sorted(U.benchmark_table(runs).collect())
    assert (first.config, first.runs, first.total_time, first.nodes) == ("r_df", 2, "68.36 ± 0.00", None)
    assert (second.total_time, second.min_time, second.max_time) == ("79.25 ± 7.81", "68.36", "86.30")
    cases = [(-25, 10), (25, 10), (35, 10), (-4, 10), (10 ** 30 + 5, 10 ** 15)]
    df = spark.createDataFrame([(str(a), str(b)) for a, b in cases], "a string, b string").select(
        F.col("a").cast(WHOLE).alias("a"), F.col("b").cast(WHOLE).alias("b"))
    whole = [r[0] for r in df.select(quotient(F.col("a"), F.col("b"))).collect()]
    assert whole == [round(Fraction(a, b)) for a, b in cases]
    roots = df.where("a between 1 and 99").select(
        root_quotient((F.col("a") * F.col("a")).cast(WHOLE), F.col("b")))
    assert [r[0] for r in roots.collect()] == [2, 4]
    texts = df.limit(2).select(fixed(F.col("a").cast("long"), 2), fixed(F.col("a").cast("long"), 0))
    assert [tuple(r) for r in texts.collect()] == [("-0.25", "-25"), ("0.25", "25")]


CELLS = {
    "plain": [("node", "rank"), ("A", "2.5"), ("Foo", "_Orvada,2.31"), ("a,b", "1"), (None, "3"), ("B", "NaN"),
              ("NA", "1e-1"), (" x ", "4"), ("C", None)],
    "bare": [("A", "2.5"), ("B", "x")],
    "capitals": [("NODE", "Rank"), ("A", "1")],
    "other": [("Configuration", "Runs"), ("df", "3")],
    "sign": [("node", "ranK"), ("A", "1")],  # a Kelvin sign is no ASCII letter
}


def cells_df(spark, files):
    rows = [(f, i, *c) for f, cells in files.items() for i, c in enumerate(cells, 1)]
    return spark.createDataFrame(rows + rows[:3] + [("headless", 2, "A", "1")],
                                 "source_file string, line_no long, node string, rank string")


def test_damaged_rankings_are_recovered(spark):
    rows = {(r.source_file, r.line_no): (r.node, r.rank, r.problem)
            for r in recover_rankings(cells_df(spark, CELLS)).collect()}
    assert {k: v[:2] for k, v in rows.items() if v[2] is None} == {
        ("plain", 2): ("A", 2.5), ("plain", 3): ("Foo,_Orvada", 2.31), ("plain", 4): ("a,b", 1.0),
        ("plain", 7): ("NA", 0.1), ("plain", 8): (" x ", 4.0), ("bare", 1): ("A", 2.5),
        ("capitals", 2): ("A", 1.0)}
    assert {k: v[2] for k, v in rows.items() if v[2]} == {
        ("plain", 5): "empty_name", ("plain", 6): "unreadable_rank", ("plain", 9): "unreadable_rank",
        ("bare", 2): "unreadable_rank", ("other", 1): "unknown_header", ("other", 2): "unknown_header",
        ("sign", 1): "unknown_header", ("sign", 2): "unknown_header", ("headless", 2): "no_first_row"}


def test_files_can_be_declared_to_have_no_header(spark):
    rows = recover_rankings(cells_df(spark, {"odd": [("df", "3"), ("x", "y")]}), header=False)
    assert sorted((r.source_file, r.node, r.rank) for r in rows.where("problem is null").collect()) == [
        ("headless", "A", 1.0), ("odd", "df", 3.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_usable_rows_are_recovered_unchanged(spark, data_dir, scratch, folder):
    cells = tables.ranking_lines(spark, os.path.join(data_dir, folder))
    recovered = [tuple(r) for r in rq.write_recovered_rankings(cells, scratch).collect()]
    usable = {tuple(r) for r in scan_rank_csv(cells).where("node is not null and rank is not null")
              .collect()}
    assert usable < set(recovered) and len(set(recovered)) == len(recovered)
    assert spark.read.parquet(f"{scratch}/rows").where("not usable and problem is null").count() == 0


def test_edge_layouts_of_a_small_graph(spark):
    rows = {r.layout: r for r in G.edge_layouts(edges_df(spark, SIX)).collect()}
    assert {k: r.page_copies for k, r in rows.items()} == {"source": 10, "target": 11, "pair": 13, "grid": 10}
    fullest = max(Counter(int(hashlib.md5(a.encode()).hexdigest(), 16) % 100 for a, _ in SIX).values())
    assert rows["source"].max_edges == fullest
    assert rows["source"].skew == pytest.approx(100 * fullest / 7)
    assert rows["pair"].copies_per_page == pytest.approx(13 / 6)
    assert G.edge_layouts(edges_df(spark, SIX).limit(0)).collect() == []


def test_the_anchored_job_ranks_only_triples_that_start_their_line(spark, scratch):
    links = [f"<http://x/A> <{LINK}> <http://x/B> .", f"  <http://x/A> <{LINK}> <http://x/C> .",
             f"# <http://x/A> <{LINK}> <http://x/D> ."]
    lines_df(spark, links).write.parquet(f"{scratch}/dump_lines.parquet")
    assert {r.node for r in rank_job.rank_links_anchored_job(spark, scratch).collect()} == {"A", "B"}
    assert {r.node for r in rank_job.rank_links_job(spark, scratch).collect()} == {"A", "B", "C", "D"}
