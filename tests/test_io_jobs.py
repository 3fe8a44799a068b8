import bz2
import glob
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from frames import edges_df, lines_df
from linkrank.operators import ranking as R
from linkrank.operators import sampling as S
from linkrank.plans.rank_job import EmptyStageError, rank_links
from linkrank.plans.report_queries import summarise_runs
from linkrank.sources import sinks
from linkrank.sources.tables import RUN_RECORDS
from linkrank.sources.text import scan_text_lines

ODD_NAMES = ["Paris,_Texas", 'a"b', "Dáil", "NA", "None", "x\ny"]


def test_one_csv_file_is_read_by_many_tasks(spark, scratch):
    ranks = spark.range(20000).selectExpr("concat('page \"', id, '\", a') as node", "id / 7 as rank")
    sinks.sink_single_csv(ranks, f"{scratch}/one")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        back = sinks.read_ranks_csv(spark, f"{scratch}/one")
        assert back.rdd.getNumPartitions() > 3
        assert back.exceptAll(ranks).count() == 0 and back.count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_ranks_of_the_anchored_job_are_read_by_many_tasks(spark, scratch):
    link = "<http://dbpedia.org/ontology/wikiPageWikiLink>"
    lines = lines_df(spark, [f"<http://x/page_{i}> {link} <http://x/page_{i * 7 % 900}> ." for i in range(900)])
    lines.write.parquet(f"{scratch}/lines.parquet")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        run = rank_links(spark, f"{scratch}/lines.parquet", f"{scratch}/out", 1, anchored=True)
        assert run.ranks.rdd.getNumPartitions() > 1 and run.ranks.count() == 900
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_csv_round_trip_keeps_odd_names(spark, scratch):
    ranks = spark.createDataFrame([(n, 1.0 + i / 3) for i, n in enumerate(ODD_NAMES)], sinks.RANK_SCHEMA)
    sinks.sink_ranks_csv(ranks, f"{scratch}/folder")
    sinks.sink_ranks_csv(ranks, f"{scratch}/folder")  # a rerun replaces the output
    back = sorted(tuple(r) for r in sinks.read_ranks_csv(spark, f"{scratch}/folder").collect())
    assert back == sorted(tuple(r) for r in ranks.collect())
    simple = ranks.where(~F.col("node").contains("\n"))
    sinks.sink_single_csv(simple, f"{scratch}/one")
    files = glob.glob(f"{scratch}/one/part-*.csv")
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read().splitlines()
    assert text[0] == "node,rank" and text.count("node,rank") == 1
    assert '"Paris,_Texas"' in text[-1] or any('"Paris,_Texas"' in t for t in text)
    assert any(t.startswith('"a""b"') for t in text)
    ranked = [t.rsplit(",", 1)[1] for t in text[1:]]
    assert ranked == sorted(ranked, key=float, reverse=True)
    back = {r["node"]: r["rank"] for r in sinks.read_ranks_csv(spark, f"{scratch}/one").collect()}
    assert back == {r["node"]: r["rank"] for r in simple.collect()}


def test_scan_text_lines_numbers_lines_across_splits(spark, scratch):
    os.makedirs(f"{scratch}/dump")
    texts = {"a.ttl": [f"<s{i}> <p> <o{i}> ." for i in range(3000)],
             "b.ttl.bz2": [f"line {i} é" for i in range(500)] + ["", "  tail"]}
    with open(f"{scratch}/dump/a.ttl", "w", encoding="utf-8") as f:
        f.write("\n".join(texts["a.ttl"]) + "\n")
    with bz2.open(f"{scratch}/dump/b.ttl.bz2", "wt", encoding="utf-8") as f:
        f.write("\n".join(texts["b.ttl.bz2"]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = scan_text_lines(spark, f"{scratch}/dump").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {(f, i + 1): v for f, vals in texts.items() for i, v in enumerate(vals)}
    assert {(r["file"], r["line_no"]): r["value"] for r in got} == want


def test_subject_shard_folders(spark, scratch):
    vals = [f"<http://x/s{i}> <p> <o{j}> ." for i in range(200) for j in range(i % 4 + 1)]
    rows = S.with_shard(S.sample_by_subject(S.statement_subjects(lines_df(spark, vals)), 1.0))
    sinks.sink_subject_shards(rows, f"{scratch}/shards", partitions=7)
    for shard in range(10):
        want = [r["value"] for r in rows.where(F.col("shard") == shard).orderBy("line_no").collect()]
        parts = sorted(glob.glob(f"{scratch}/shards/shard={shard}/part-*.txt"))
        got = [line for p in parts for line in open(p, encoding="utf-8").read().splitlines()]
        assert got == want


def test_rank_job_writes_outputs_and_reruns(spark, scratch):
    link = "<http://dbpedia.org/ontology/wikiPageWikiLink>"
    pairs = [("A", "B"), ("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("C", "E"), ("D", "C"), ("F", "F")]
    vals = [f"<http://x/r/{s}> {link} <http://x/r/{d}> ." for s, d in pairs] + ["# comment", ""]
    lines_df(spark, vals).write.parquet(f"{scratch}/dump.parquet")
    for anchored in (False, True):
        out = f"{scratch}/out-{anchored}"
        for _ in range(2):
            run = rank_links(spark, f"{scratch}/dump.parquet", out, anchored=anchored)
        got = {r["node"]: r["rank"] for r in run.ranks.collect()}
        assert got["F"] == 1.0 and got["D"] == 0.15 and len(got) == 6
        meta = json.loads(open(glob.glob(f"{out}/metadata.json/part-*.json")[0]).read())
        assert meta["num_links"] == 7 and meta["num_nodes"] == 6 and meta["total_lines"] == 10
        assert len(meta["iteration_times"]) == 10
        if anchored:
            assert meta["nodes_with_outlinks"] == 5 and meta["top_10"][0] == {"node": "F", "rank": 1.0}
            assert len(glob.glob(f"{out}/ranks/part-*.csv")) == 1
        else:
            assert meta["parsed_lines"] == 8 and meta["wikilink_lines"] == 8
        top = sinks.read_ranks_csv(spark, f"{out}/top100").collect()
        assert len(top) == 6


def test_rank_job_names_the_empty_stage(spark, scratch):
    lines_df(spark, ["no triple here"]).write.parquet(f"{scratch}/a.parquet")
    with pytest.raises(EmptyStageError, match="parse"):
        rank_links(spark, f"{scratch}/a.parquet", f"{scratch}/oa")
    lines_df(spark, ["<a> <p> <b> ."]).write.parquet(f"{scratch}/b.parquet")
    with pytest.raises(EmptyStageError, match="link predicate"):
        rank_links(spark, f"{scratch}/b.parquet", f"{scratch}/ob")
    link = "<http://dbpedia.org/ontology/wikiPageWikiLink>"
    lines_df(spark, [f"<a/> {link} <b/> ."]).write.parquet(f"{scratch}/c.parquet")
    with pytest.raises(EmptyStageError, match="edges"):
        rank_links(spark, f"{scratch}/c.parquet", f"{scratch}/oc")


def test_run_metadata_round_trip(spark, scratch):
    record = {"input_path": "in", "output_path": "out", "num_iterations": 2, "num_nodes": 3,
              "num_links": 4, "total_lines": 5, "total_time_seconds": 1.23,
              "avg_iteration_time_seconds": 0.5, "iteration_times": [0.4, 0.6],
              "top_10": [("Dáil", 1.5), ("a,b", 0.15)]}
    sinks.sink_run_metadata(spark, record, f"{scratch}/m")
    sinks.sink_run_metadata(spark, record, f"{scratch}/m")
    back = sinks.read_run_metadata(spark, f"{scratch}/m").first().asDict(recursive=True)
    assert back["top_10"] == [{"node": "Dáil", "rank": 1.5}, {"node": "a,b", "rank": 0.15}]
    assert back["iteration_times"] == [0.4, 0.6] and back["parsed_lines"] is None


def test_summary_report_files(spark, scratch):
    base = {f.name: None for f in RUN_RECORDS.fields}
    runs = spark.createDataFrame(
        [{**base, "source_file": f"o/c/run<{i}>{i}.json", "total_time_seconds": t}
         for i, t in enumerate([68.36, 83.10, 86.30])], RUN_RECORDS)
    summary = summarise_runs(spark, runs, f"{scratch}/report").collect()
    assert len(summary) == 3
    html = open(glob.glob(f"{scratch}/report/summary_html/part-*.txt")[0]).read()
    assert html.startswith("<table") and html.rstrip().endswith("</table>")
    assert html.count("<tr><td>") == 3 and "run&lt;0&gt;" in html


def test_read_results_folder(spark, scratch):
    from linkrank.operators import rankings as K
    from linkrank.sources.results import read_ranking_cells, read_run_records
    record = {"input_path": "in", "output_path": "out/cluster_1", "num_iterations": 2,
              "num_nodes": 3, "num_links": 4, "total_lines": 5, "total_time_seconds": 1.25,
              "avg_iteration_time_seconds": 0.5, "iteration_times": [0.4, 0.6],
              "top_10": [("a,b", 1.5)]}
    sinks.sink_run_metadata(spark, record, f"{scratch}/res/c1/runmeta_2_df1")
    os.makedirs(f"{scratch}/res/c1/junk")
    open(f"{scratch}/res/c1/junk/broken.json", "w").write("{not json")
    open(f"{scratch}/res/c1/junk/empty.json", "w").write("")
    runs = read_run_records(spark, f"{scratch}/res").collect()
    assert len(runs) == 1 and runs[0]["num_links"] == 4
    assert runs[0]["source_file"].endswith("/c1/runmeta_2_df1")
    assert runs[0]["top_10"][0]["node"] == "a,b" and runs[0]["written_at"] is not None

    ranks = spark.createDataFrame([(n, 3.0 - i / 4) for i, n in enumerate(ODD_NAMES)], sinks.RANK_SCHEMA)
    sinks.sink_ranks_csv(ranks, f"{scratch}/res/c1/ranks_2_df1", )
    os.makedirs(f"{scratch}/res/c1/other")
    open(f"{scratch}/res/c1/other/summary.csv", "w").write("Configuration,Runs\nx,3\n")
    cells = read_ranking_cells(spark, f"{scratch}/res")
    usable = K.scan_rank_csv(cells)
    assert sorted((r["node"], r["rank"]) for r in usable.collect()) == sorted(
        (r["node"], r["rank"]) for r in ranks.collect())
    lines = sorted(r["line_no"] for r in cells.where(F.col("source_file").endswith("summary.csv")).collect())
    assert lines == [1, 2]


def test_rank_job_on_text_files_equals_line_table(spark, scratch, data_dir):
    from linkrank.sources.tables import dump_lines
    lines = dump_lines(spark, f"{data_dir}/sf0.001")
    os.makedirs(f"{scratch}/text")
    for i, row in enumerate(lines.select("file").distinct().collect()):
        vals = [r["value"] for r in lines.where(F.col("file") == row["file"]).orderBy("line_no").collect()]
        opener = bz2.open if i % 2 else open
        with opener(f"{scratch}/text/f{i}.ttl" + (".bz2" if i % 2 else ""), "wt", encoding="utf-8") as f:
            f.write("\n".join(vals) + "\n")
    from_text = rank_links(spark, f"{scratch}/text", f"{scratch}/out-text")
    from_table = rank_links(spark, f"{data_dir}/sf0.001/dump_lines.parquet", f"{scratch}/out-table")
    a = {r["node"]: r["rank"] for r in from_text.ranks.collect()}
    b = {r["node"]: r["rank"] for r in from_table.ranks.collect()}
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], rel=1e-12) for k in a)
    assert from_text.record["total_lines"] == from_table.record["total_lines"] == lines.count()


def test_page_names_keep_their_white_space(spark, scratch):
    rows = [(" lead", 3.0), ("trail ", 2.0), (" ", 1.0)]
    ranks = spark.createDataFrame(rows, "node string, rank double")
    for write in (sinks.sink_ranks_csv, sinks.sink_single_csv):
        write(ranks, f"{scratch}/{write.__name__}")
        got = sinks.read_ranks_csv(spark, f"{scratch}/{write.__name__}").collect()
        assert sorted(map(tuple, got)) == sorted(rows)


def test_files_of_one_name_in_two_folders_stay_apart(spark, scratch):
    for folder in ("x", "y"):
        lines = spark.createDataFrame([(f"{folder}{i}",) for i in range(5)], "value string")
        lines.coalesce(1).write.text(f"{scratch}/parts/{folder}")
        os.makedirs(f"{scratch}/dump/{folder}")
        [part] = glob.glob(f"{scratch}/parts/{folder}/part-*")
        shutil.copyfile(part, f"{scratch}/dump/{folder}/l.ttl")
    got = {(r["file"], r["line_no"]): r["value"]
           for r in scan_text_lines(spark, f"{scratch}/dump/*").collect()}
    assert got == {(f"{f}/l.ttl", i + 1): f"{f}{i}" for f in ("x", "y") for i in range(5)}
