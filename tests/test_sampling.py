import hashlib

import pytest
from pyspark.sql import functions as F

from frames import lines_df
from linkrank.operators import sampling as S

KEYS = ["http://example.org/resource/A", "http://example.org/resource/B",
        "http://example.org/resource/C", "http://example.org/resource/Dáil"]


def py_bucket(key, n):
    return int(hashlib.md5(key.encode("utf-8")).hexdigest(), 16) % n


def test_statement_subjects_carry_and_blocks(spark):
    # made-up statements: continuation lines, a blank node, a comment and a
    # leading continuation before the first statement of the file
    vals = ["  orphan", "<s1> <p> <o> .", "   <p> <o2> .", "# c", "", "_:b <p> <o> .",
            "<<s2>> <p> <o> .", "\tx", "<s3> <p> <o> ."]
    df = lines_df(spark, vals)
    expect = {2: "s1", 3: "s1", 6: "s1", 7: "s2", 8: "s2", 9: "s3"}
    for block in (1, 2, 3, 1 << 20):
        got = {r["line_no"]: r["subject"] for r in S.statement_subjects(df, block).collect()}
        assert got == expect


def test_subjects_do_not_cross_files(spark):
    a = lines_df(spark, ["<s1> <p> <o> ."], "a")
    b = lines_df(spark, ["  cont", "<s2> <p> <o> ."], "b")
    got = {(r["file"], r["line_no"]): r["subject"] for r in S.statement_subjects(a.union(b), 1).collect()}
    assert got == {("a", 1): "s1", ("b", 2): "s2"}


@pytest.fixture(scope="module")
def subject_lines(spark):
    vals = []
    for i in range(400):
        vals.append(f"<http://x/s{i}> <p> <o> .")
        vals.extend(["   <p> <o> ."] * (i % 3))
    return S.statement_subjects(lines_df(spark, vals)).cache()


def test_samples_nest_and_keep_whole_subjects(spark, subject_lines):
    small = {r["subject"] for r in S.sample_by_subject(subject_lines, 0.05).collect()}
    big = S.sample_by_subject(subject_lines, 0.2)
    assert small <= {r["subject"] for r in big.collect()}
    per = {r["subject"]: r["n"] for r in big.groupBy("subject").agg(F.count("*").alias("n")).collect()}
    full = {r["subject"]: r["n"] for r in subject_lines.groupBy("subject").agg(F.count("*").alias("n")).collect()}
    assert all(per[s] == full[s] for s in per)
    assert S.sample_by_subject(subject_lines, 1.0).count() == subject_lines.count()


def test_no_subject_in_two_shards(spark, subject_lines):
    sharded = S.with_shard(S.sample_by_subject(subject_lines, 0.5))
    assert sharded.groupBy("subject").agg(F.count_distinct("shard").alias("k")).where("k > 1").count() == 0
    sizes = {r["shard"]: r["n_lines"] for r in S.shard_sizes(sharded).collect()}
    assert sorted(sizes) == list(range(10)) and sum(sizes.values()) == sharded.count()


def test_rate_curve_is_monotone(spark, subject_lines):
    rows = S.sample_rate_curve(subject_lines).orderBy("rate").collect()
    subj = [r["sampled_subjects"] for r in rows]
    lines = [r["sampled_lines"] for r in rows]
    assert subj == sorted(subj) and lines == sorted(lines)
    assert rows[-1]["sampled_lines"] == subject_lines.count()
    assert rows[-1]["sampled_subjects"] == 400


def test_sample_stats(spark, subject_lines):
    lines = lines_df(spark, ["# header"] + ["x"] * 9)
    row = S.sample_stats(lines, subject_lines).first()
    kept = S.sample_by_subject(subject_lines)
    assert row["total_lines"] == 10 and row["total_subjects"] == 400
    assert row["sampled_subjects"] == kept.select("subject").distinct().count()
    assert row["sampled_lines"] == kept.count()
    assert row["sampled_subject_share"] == pytest.approx(row["sampled_subjects"] / 400)
