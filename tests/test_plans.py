"""Plan shape: built-in expressions only, pruned scans, no repeated shuffles of the edges."""

import re

from pyspark.sql import functions as F

from frames import edges_df
from linkrank.operators import ranking as R
from linkrank.operators import sampling as S
from linkrank.operators.triples import drop_comment_lines
from linkrank.plans import graph_queries as gq
from linkrank.plans import report_queries as rq
from linkrank.plans import sample_queries as sq
from linkrank.sources import fs, sinks, tables


def formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def top_tree(df):
    """Operator names of the physical plan; cached relations count as leaves."""
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    names, todo = [], [plan]
    while todo:
        node = todo.pop()
        names.append(node.nodeName())
        children = node.children()
        todo.extend(children.apply(i) for i in range(children.size()))
    return names


def test_no_python_in_plans(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for q in (gq.distinct_edges, gq.classify_lines, sq.statement_subjects, sq.hash_bucket,
              rq.run_summary, rq.rank_histogram, rq.scan_rank_csv):
        plan = formatted(q(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, q.__name__


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = formatted(rq.run_group_key(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<source_file:string>" in plan


def test_subjects_read_the_dump_at_most_twice(spark, data_dir, monkeypatch):
    lines = tables.dump_lines(spark, f"{data_dir}/sf0.001")
    marked = []
    monkeypatch.setattr(S, "drop_comment_lines", lambda rows: marked.append(rows) or drop_comment_lines(rows))
    plan = formatted(S.statement_subjects(lines))
    assert len(marked) == 1  # one scan saves the marks, one more reads the lines that name a subject
    assert len(re.findall(r"Location:[^\n]*dump_lines", plan)) == 1
    marks = S.subject_marks(lines)
    assert "dump_lines" not in formatted(S.line_subjects(marks))


def test_single_csv_is_sorted_in_parallel(spark, scratch, monkeypatch):
    joined = []
    monkeypatch.setattr(fs, "delete_own", lambda spark, path: joined.append(path))
    ranks = spark.range(20_000).select(F.concat(F.lit("n"), "id").alias("node"),
                                       (F.col("id") % 977).cast("double").alias("rank"))
    conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        sinks.sink_single_csv(ranks, f"{scratch}/one")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    parts = fs.part_files(spark, joined[-1])
    sizes = [spark.read.text(p).count() for p in parts]
    assert len(sizes) > 1 and max(sizes) < 15_000 and sum(sizes) == 20_000
    with open(f"{scratch}/one/part-00000.csv", encoding="utf-8") as file:
        rows = [line.strip().split(",") for line in file]
    assert rows[0] == ["node", "rank"]
    assert rows[1:] == sorted(rows[1:], key=lambda r: (-float(r[1]), r[0])) and len(rows) == 20_001


def test_copartitioned_round_does_not_shuffle_edges(spark):
    pairs = [(f"n{i}", f"n{(i * 7) % 50}") for i in range(50)] + [("hub", f"n{i}") for i in range(50)]
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        graph = R.prepare_graph(edges_df(spark, pairs), strategy="copartitioned")
        ranks = graph.vertices.select("vid", "nsplit", F.lit(1.0).alias("rank"))
        tree = top_tree(R.rank_round(graph, ranks))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        graph.release()
    # one shuffle brings the ranks to the edges' partitioning, one sums the
    # shares; the cached edges and vertices are read in place
    assert sum(1 for n in tree if n.startswith("Exchange")) == 2
    assert sum(1 for n in tree if n.startswith("InMemoryTableScan")) >= 2
    assert any(n.startswith("SortMergeJoin") for n in tree)


def test_round_plan_stays_small(spark, scratch):
    pairs = [(f"n{i}", f"n{(i * 3) % 20}") for i in range(20)]
    graph = R.prepare_graph(edges_df(spark, pairs))
    state = R.RankState(spark, f"{scratch}/s")
    sizes = []
    R.run_rounds(graph, 5, state=state,
                 on_round=lambda k, s: sizes.append(len(formatted(state.load(k)))))
    graph.release()
    assert max(sizes) - min(sizes) < 200
