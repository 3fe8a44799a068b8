"""Comparison queries against values worked out by hand or in plain Python."""

import pytest

from linkrank.functions.text import LINK_PREDICATE
from linkrank.operators import sampling as S
from linkrank.operators import triples as P
from linkrank.plans import comparison_queries as C
from linkrank.plans import graph_queries as gq
from linkrank.sources import tables


def test_link_predicate_ranks_as_the_link_graph(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = {r["node"]: r["rank"] for r in C.rank_each_predicate(spark, folder, LINK_PREDICATE).collect()}
    want = {r["node"]: r["rank"] for r in gq.pagerank(spark, folder).collect()}
    assert got == pytest.approx(want)


def test_merged_names_share_one_rank(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    ranks = {r["node"]: r["rank"] for r in gq.pagerank(spark, folder).collect()}
    links = P.filter_predicate(P.parse_triples(tables.dump_lines(spark, folder))).collect()
    iris = {i for r in links if r["subject"][-1] != "/" and r["object"][-1] != "/"
            for i in (r["subject"], r["object"])}
    names = [i.rsplit("/", 1)[-1] for i in iris]
    want = {i for i in iris if names.count(i.rsplit("/", 1)[-1]) > 1}
    got = C.merged_name_ranks(spark, folder).collect()
    assert {r["iri"] for r in got} == want and len(got) == len(want)
    assert all(r["merged_rank"] == pytest.approx(ranks[r["node"]]) for r in got)


def test_hub_share_counts_lines(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    degrees = gq.degree_table(spark, folder).collect()
    hubs = {r["node"] for r in sorted(degrees, key=lambda r: (-r["in_degree"], r["node"]))[:20]}
    lines = S.sample_and_shard(tables.dump_lines(spark, folder))
    pairs = P.link_pairs(lines.select("shard", "file", "line_no", "value")).collect()
    got = {r["shard"]: r for r in C.hub_share_by_shard(spark, folder, hubs=20).collect()}
    assert sorted(got) == list(range(10))
    for shard, r in got.items():
        own = [p["dst"] in hubs for p in pairs if p["shard"] == shard]
        assert (r["link_lines"], r["hub_lines"]) == (len(own), sum(own))
        assert r["hub_share"] == (pytest.approx(sum(own) / len(own)) if own else None)


def test_changes_between_configs(spark):
    rows = spark.createDataFrame(
        [("o/r1/a1.csv", "X", 1.0), ("o/r1/a2.csv", "X", 2.0), ("o/r1/b1.csv", "X", 2.5),
         ("o/r1/a1.csv", "Y", 3.0), ("o/r1/b1.csv", "Y", 1.0), ("o/r1/a1.csv", "Z", 1.0),
         ("o/r1/b1.csv", "Z", 1.0), ("o/r2/b1.csv", "X", 9.0)],
        "source_file string, node string, rank double")
    runs = spark.createDataFrame([("o/r1/m1.json", "in"), ("o/r1/m2.json", "in"), ("o/r2/m1.json", None)],
                                 "source_file string, input_path string")
    got = C.changes_between_configs(rows, runs).orderBy("position").collect()
    assert [tuple(r) for r in got] == [("in", "a", "b", "Y", 3.0, 1.0, -2.0, 1),
                                       ("in", "a", "b", "X", 1.5, 2.5, 1.0, 2)]


def test_compare_implementations(spark, data_dir):
    runs = tables.run_records(spark, f"{data_dir}/sf0.001").limit(0)
    made = spark.createDataFrame(
        [("a/c2", 10.0, 5, None), ("b/c2", 20.0, None, 7), ("c/c4", 5.0, None, 7), ("d/none", 1.0, 5, None)],
        "output_path string, total_time_seconds double, nodes_with_outlinks long, parsed_lines long"
    ).selectExpr("*", "'in' input_path", "10L num_iterations", "output_path source_file",
                 "timestamp'2025-11-01' written_at")
    clusters = spark.createDataFrame([("c2", "m", 2), ("c4", "m", 4)],
                                     "cluster_id string, worker_type string, n_workers int")
    got = C.compare_implementations(runs.unionByName(made, allowMissingColumns=True), clusters)
    assert [tuple(r)[3:] for r in got.orderBy("n_workers").collect()] == [
        (2, 1, 1, 20.0, 10.0, 0.5, 1.0, 1.0), (4, 1, 0, 5.0, None, None, 4.0, None)]
