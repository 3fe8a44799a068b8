import math

import pytest
from pyspark.sql import functions as F

from frames import edges_df
from linkrank.operators import graph as G
from linkrank.operators import ranking as R

SIX = [("A", "B"), ("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("C", "E"), ("D", "C"), ("F", "F")]
AFTER_10 = {"A": 0.494396193, "B": 0.361180619, "C": 0.799769674, "D": 0.15, "E": 0.494396193,
            "F": 1.0}


def ranks(df):
    return {r["node"]: r["rank"] for r in df.collect()}


def test_graph_sizes(spark):
    e = G.distinct_edges(edges_df(spark, SIX))
    s = G.graph_stats(e).first()
    assert (s["num_links"], s["num_nodes"], s["nodes_with_outlinks"]) == (7, 6, 5)
    p = G.graph_profile(e).first()
    assert (p["no_out_links"], p["no_in_links"], p["self_loops"]) == (1, 1, 1)
    deg = {r["node"]: (r["in_degree"], r["out_degree"]) for r in G.degree_table(e).collect()}
    assert deg["F"] == (1, 1) and deg["C"] == (3, 2) and deg["D"] == (0, 1)


def test_adjacency_sorted(spark):
    adj = {r["src"]: (r["outlinks"], r["out_degree"])
           for r in G.adjacency_list(G.distinct_edges(edges_df(spark, SIX))).collect()}
    assert adj["A"] == (["B", "C"], 2) and adj["F"] == (["F"], 1) and "E" not in adj


@pytest.mark.parametrize("strategy", ["broadcast", "copartitioned"])
def test_six_node_graph(spark, strategy):
    e = G.distinct_edges(edges_df(spark, SIX))
    graph = R.prepare_graph(e, strategy=strategy)
    final, _ = R.run_rounds(graph, 10)
    got = ranks(final)
    graph.release()
    assert set(got) == set(AFTER_10)
    for node, value in AFTER_10.items():
        assert math.isclose(got[node], value, abs_tol=1e-9)


def test_round_one_and_two(spark):
    e = G.distinct_edges(edges_df(spark, SIX))
    one = ranks(R.pagerank(e, 1))
    assert math.isclose(one["C"], 2.275) and one["D"] == 0.15 and one["F"] == 1.0
    two = ranks(R.pagerank(e, 2))
    assert math.isclose(two["A"], 1.116875) and math.isclose(two["B"], 0.394375)


def test_single_round_operators(spark):
    e = G.distinct_edges(edges_df(spark, SIX))
    v = G.vertex_set(e)
    contrib = R.rank_contributions(e, R.init_ranks(v))
    per_src = {r["src"]: r["s"] for r in contrib.groupBy("src").agg(F.sum("contrib").alias("s")).collect()}
    assert all(math.isclose(s, 1.0) for s in per_src.values())
    filled = ranks(R.fill_missing_ranks(v, R.sum_contributions(contrib)))
    assert filled == pytest.approx(ranks(R.pagerank(e, 1)))


def test_split_hot_sources_changes_nothing(spark):
    # one source with many edges, split into several buckets
    pairs = [("hub", f"n{i}") for i in range(60)] + [(f"n{i}", "hub") for i in range(0, 60, 3)]
    e = edges_df(spark, pairs)
    plain = ranks(R.pagerank(e, 5, strategy="broadcast"))
    graph = R.prepare_graph(e, strategy="copartitioned", split_edges=7)
    hub = graph.ids.where("node = 'hub'").join(graph.vertices, "vid").first()
    assert hub["nsplit"] == 9
    split, _ = R.run_rounds(graph, 5)
    got = ranks(split)
    graph.release()
    assert got == pytest.approx(plain, rel=1e-12)


def test_keys_rank_graphs_separately(spark):
    rows = [(0, s, d) for s, d in SIX] + [(1, "A", "B")]
    e = spark.createDataFrame(rows, "shard int, src string, dst string").distinct()
    got = {(r["shard"], r["node"]): r["rank"] for r in R.pagerank(e, 10, keys=["shard"]).collect()}
    assert math.isclose(got[(0, "C")], AFTER_10["C"], abs_tol=1e-9)
    assert got[(1, "A")] == 0.15 and math.isclose(got[(1, "B")], 0.15 + 0.85 * 0.15)


def test_duplicates_and_order_change_nothing(spark):
    e1 = G.distinct_edges(edges_df(spark, SIX))
    e2 = G.distinct_edges(edges_df(spark, list(reversed(SIX)) * 3)).repartition(3)
    assert ranks(R.pagerank(e1, 10)) == pytest.approx(ranks(R.pagerank(e2, 10)), rel=1e-12)


def test_no_dangling_keeps_total(spark):
    ring = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")]
    got = ranks(R.pagerank(edges_df(spark, ring), 10))
    assert math.isclose(sum(got.values()), 3.0) and min(got.values()) >= 0.15


def test_resume_with_other_partitions(spark, scratch):
    hub = [("hub", f"p{i}") for i in range(40)] + [(f"p{i}", "hub") for i in range(0, 40, 3)]
    e = G.distinct_edges(edges_df(spark, hub))
    state = R.RankState(spark, f"{scratch}/state")
    first = R.prepare_graph(e, strategy="copartitioned", partitions=1, ids_path=state.ids_path)
    R.run_rounds(first, 10, state=state, stop_after=4)
    later = R.prepare_graph(e, strategy="copartitioned", partitions=8, ids_path=state.ids_path)
    final, _ = R.run_rounds(later, 10, state=state, resume=True)
    assert ranks(final) == pytest.approx(ranks(R.pagerank(e, 10)), abs=1e-9)


def test_a_new_run_ignores_old_state_and_a_changed_graph_is_refused(spark, scratch):
    old, new = edges_df(spark, SIX), edges_df(spark, [("a", "b"), ("b", "c"), ("c", "new")])
    R.pagerank(old, 10, state_path=f"{scratch}/s")
    with pytest.raises(ValueError, match="edges differ"):
        R.pagerank(new, 10, state_path=f"{scratch}/s", resume=True)
    fresh = ranks(R.pagerank(new, 3, state_path=f"{scratch}/s"))
    assert set(fresh) == {"a", "b", "c", "new"}
    assert ranks(R.pagerank(new, 10, state_path=f"{scratch}/s", resume=True)) == pytest.approx(
        ranks(R.pagerank(new, 10)), abs=1e-9)


def test_resume_after_stop(spark, scratch):
    e = G.distinct_edges(edges_df(spark, SIX))
    state = R.RankState(spark, f"{scratch}/state")
    first = R.prepare_graph(e, ids_path=state.ids_path)
    R.run_rounds(first, 10, state=state, stop_after=4)
    first.release()
    assert state.last_round(10) == 4
    # a restart prepares the graph again; the saved id dictionary is reused
    graph = R.prepare_graph(e.repartition(3), strategy="copartitioned", ids_path=state.ids_path)
    seen = []
    final, _ = R.run_rounds(graph, 10, state=state, resume=True, on_round=lambda k, s: seen.append(k))
    assert seen == [5, 6, 7, 8, 9, 10]
    got = ranks(final)
    graph.release()
    assert got == pytest.approx(AFTER_10, abs=1e-9)


def test_rank_mass(spark, scratch):
    e = G.distinct_edges(edges_df(spark, SIX))
    graph = R.prepare_graph(e)
    _, state = R.run_rounds(graph, 10)
    graph.release()
    rows = {r["iteration"]: r for r in R.rank_mass_by_iteration(state, 10).collect()}
    assert rows[0]["total_rank"] == 6.0 and rows[0]["max_change"] is None
    assert math.isclose(rows[1]["max_change"], 1.275)
    assert math.isclose(rows[10]["total_rank"], sum(AFTER_10.values()), abs_tol=1e-8)


def test_sort_and_top_k(spark):
    e = G.distinct_edges(edges_df(spark, SIX))
    r = R.pagerank(e, 10)
    order = [x["node"] for x in R.sort_ranks(r).orderBy("position").collect()]
    assert order == ["F", "C", "A", "E", "B", "D"]
    top = R.top_k_ranks(r, 2).collect()
    assert [(x["position"], x["node"]) for x in top] == [(1, "F"), (2, "C")]


def test_empty_graph_ranks_to_nothing(spark):
    e = spark.createDataFrame([], "src string, dst string")
    assert R.pagerank(e, 10).count() == 0


def test_approx_graph_size(spark):
    pairs = [(f"s{i % 500}", f"d{i % 777}") for i in range(5000)] * 2
    est = G.approx_graph_size(edges_df(spark, pairs)).first()
    e = G.distinct_edges(edges_df(spark, pairs))
    exact = G.graph_stats(e).first()
    assert abs(est["approx_edges"] - exact["num_links"]) <= 0.05 * exact["num_links"]
    assert abs(est["approx_vertices"] - exact["num_nodes"]) <= 0.05 * exact["num_nodes"]


def test_a_resumed_run_does_not_compute_its_edges_again(spark, scratch):
    pairs = [(f"n{i}", f"n{(i * 7) % 60}") for i in range(60)] + [("hub", f"n{i}") for i in range(60)]
    edges_df(spark, pairs).write.parquet(f"{scratch}/edges")
    edges = spark.read.parquet(f"{scratch}/edges")
    R.pagerank(edges, 4, state_path=f"{scratch}/state", strategy="copartitioned")
    unusable = edges.withColumn("src", F.raise_error(F.lit("computed again")).cast("string"))
    got = ranks(R.pagerank(unusable, state_path=f"{scratch}/state", resume=True))
    assert got == pytest.approx(ranks(R.pagerank(edges)))

    kept = R.saved_graph(edges, [], f"{scratch}/state/run-0/_ids", f"{scratch}/state/run-0/_layout")
    plan = kept.edges._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange" not in plan
    kept.release()
    edges_df(spark, [("x", "y")]).write.mode("append").parquet(f"{scratch}/edges")
    with pytest.raises(ValueError, match="changed"):
        R.pagerank(spark.read.parquet(f"{scratch}/edges"), state_path=f"{scratch}/state", resume=True)
