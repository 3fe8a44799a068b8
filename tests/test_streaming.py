import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from frames import lines_df
from linkrank.operators import graph as G
from linkrank.operators import triples as P
from linkrank.sources.tables import RUN_RECORDS
from linkrank.streaming import dump_stream, run_stream

LINK = "<http://dbpedia.org/ontology/wikiPageWikiLink>"


def land(spark, df, scratch, landing, name, mtime):
    tmp = f"{scratch}/tmp-{name}"
    df.coalesce(1).write.parquet(tmp)
    part = [p for p in os.listdir(tmp) if p.startswith("part-")][0]
    shutil.copyfile(f"{tmp}/{part}", f"{landing}/{name}.parquet")
    os.utime(f"{landing}/{name}.parquet", (mtime, mtime))


def land_dump(spark, df, scratch, name):
    """Land a dump file in several parts and announce it."""
    path = f"{scratch}/{name}-{len(os.listdir(scratch))}"
    df.repartition(3).write.parquet(path)
    dump_stream.announce(spark, f"{scratch}/manifest", df.first()["file"], path)


def dump_files(spark):
    a = lines_df(spark, [f"<http://x/{i}> {LINK} <http://x/{i % 7}> ." for i in range(40)], "a.ttl")
    b = lines_df(spark, ["  <p> <o> ."] + [f"<http://x/{i}> {LINK} <http://x/h> ." for i in range(30)]
                 + [f"<http://x/{i}> <http://x/other> <http://x/{i}> ." for i in range(5)], "b.ttl")
    c = lines_df(spark, [f"<http://x/{i}> {LINK} <http://x/{i % 7}> ." for i in range(5)], "c.ttl")
    return [("a", a), ("b", b), ("c", c)]


def test_edge_stream_resumes_and_ignores_redelivery(spark, scratch):
    landing = f"{scratch}/manifest"
    files = dump_files(spark)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    land_dump(spark, files[0][1], scratch, "a")
    first = dump_stream.ingest_edges(spark, landing, out, ckpt).count()
    assert first > 0
    land_dump(spark, files[1][1], scratch, "b")
    land_dump(spark, files[0][1], scratch, "a")   # the same file again
    land_dump(spark, files[2][1], scratch, "c")
    got = dump_stream.ingest_edges(spark, landing, out, ckpt)
    whole = files[0][1].union(files[1][1]).union(files[2][1])
    want = G.distinct_edges(P.link_pairs(whole))
    assert got.count() == want.count() == got.distinct().count()
    assert got.exceptAll(want).count() == 0


def batches_of_a_backlog(spark, scratch, job, table):
    for name, df in dump_files(spark):
        land_dump(spark, df, scratch, name)
    job(spark, f"{scratch}/manifest", f"{scratch}/out", f"{scratch}/ckpt")
    return [x for x in os.listdir(f"{scratch}/out/{table}") if x.startswith("batch")]


def test_edges_of_a_backlog_are_one_batch(spark, scratch):
    assert batches_of_a_backlog(spark, scratch, dump_stream.ingest_edges, "edges") == ["batch_id=0"]


def test_predicate_counts_of_a_backlog_are_one_batch(spark, scratch):
    assert batches_of_a_backlog(spark, scratch, dump_stream.count_predicates, "deltas") == ["batch_id=0"]


def test_shards_of_a_backlog_are_one_batch(spark, scratch):
    assert batches_of_a_backlog(spark, scratch, dump_stream.shard_stream, "kept") == ["batch_id=0"]


def lines_read(spark, scratch, monkeypatch, job):
    """Lines of one file, and how many a job over it read."""
    seen, new_lines = spark.sparkContext.accumulator(0), dump_stream._new_lines

    def counted(*args):
        def count(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch
        lines = new_lines(*args)
        return lines.mapInArrow(count, lines.schema)

    monkeypatch.setattr(dump_stream, "_new_lines", counted)
    name, df = dump_files(spark)[0]
    land_dump(spark, df, scratch, name)
    job(spark, f"{scratch}/manifest", f"{scratch}/out", f"{scratch}/ck")
    return df.count(), seen.value


def test_predicate_counts_read_lines_once(spark, scratch, monkeypatch):
    there, read = lines_read(spark, scratch, monkeypatch, dump_stream.count_predicates)
    assert read == there


def test_shards_read_lines_once(spark, scratch, monkeypatch):
    there, read = lines_read(spark, scratch, monkeypatch, dump_stream.shard_stream)
    assert read == there


def test_predicate_and_shard_streams(spark, scratch):
    landing = f"{scratch}/manifest"
    files = dump_files(spark)
    for name, df in files:
        land_dump(spark, df, scratch, name)
    counts = dump_stream.count_predicates(spark, landing, f"{scratch}/pc", f"{scratch}/pck")
    land_dump(spark, files[1][1], scratch, "b")
    counts = dump_stream.count_predicates(spark, landing, f"{scratch}/pc", f"{scratch}/pck")
    whole = files[0][1].union(files[1][1]).union(files[2][1])
    want = P.predicate_counts(P.parse_triples(whole))
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, want.collect()))
    kept = dump_stream.shard_stream(spark, landing, f"{scratch}/sh", f"{scratch}/shk")
    assert kept.count() == kept.dropDuplicates(["file", "line_no"]).count()
    assert kept.groupBy("subject").agg(F.count_distinct("shard").alias("k")).where("k > 1").count() == 0


def test_records_half_a_millisecond_apart_are_two_runs(spark):
    base = {f.name: None for f in RUN_RECORDS.fields}
    t = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([{**base, "written_at": t + dt.timedelta(microseconds=m)}
                                for m in (0, 500, 500)], RUN_RECORDS)
    assert df.select(run_stream.record_key(df)).distinct().count() == 2


def test_run_stream_and_merge(spark, scratch):
    base = {f.name: None for f in RUN_RECORDS.fields}
    t = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
    rows = [{**base, "source_file": f"o/c{i % 2}/runmeta_2_df{i}.json",
             "written_at": t + dt.timedelta(hours=i), "output_path": f"o/c{i % 2}",
             "total_time_seconds": float(i)} for i in range(6)]
    df = spark.createDataFrame(rows, RUN_RECORDS)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    land(spark, df.where("total_time_seconds < 3"), scratch, landing, "r1", 1000)
    run_stream.ingest_runs(spark, landing, f"{scratch}/runs", f"{scratch}/rk")
    land(spark, df, scratch, landing, "r2", 2000)    # repeats the first three rows
    got = run_stream.ingest_runs(spark, landing, f"{scratch}/runs", f"{scratch}/rk")
    assert got.count() == 6 and set(r["config"] for r in got.collect()) == {"runmeta_2_df"}

    table = f"{scratch}/merged"
    run_stream.merge_runs(spark, df.where("total_time_seconds >= 3"), table)
    run_stream.merge_runs(spark, df.where("total_time_seconds < 3"), table)
    once = {r["output_path"]: r["source_file"] for r in run_stream.merge_runs(spark, df, table).collect()}
    again = {r["output_path"]: r["source_file"] for r in run_stream.merge_runs(spark, df, table).collect()}
    assert once == again == {"o/c0": "o/c0/runmeta_2_df4.json", "o/c1": "o/c1/runmeta_2_df5.json"}
