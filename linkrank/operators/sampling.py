"""Subject sampling and sharding of dump lines.

A statement is a line starting with '<' plus the continuation lines after
it; every line of a statement belongs to its subject. Sampling keeps whole
subjects, chosen by an MD5 bucket, so a subject's out-links are never split;
sharding sends all of a subject's lines to one shard.

Carrying the subject forward is a running "last non-null" in line order.
Ordering a whole file in one task would not scale, so lines are cut into
blocks of ``block_lines`` consecutive line numbers: the running value is
taken inside each block, and lines at the start of a block that precede its
first statement take the last subject of the earlier blocks of the same file,
looked up in a small table with one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions import text
from linkrank.functions.hashing import kept_buckets, md5_bucket
from linkrank.operators.triples import drop_comment_lines
from linkrank.session import scratch_path

BLOCK_LINES = 1 << 20
SAMPLE_RATE = 0.1
SHARDS = 10
CURVE_RATES = (0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1.0)


def subject_marks(lines: DataFrame) -> DataFrame:
    """(file, line_no, subject, value), saved: the name that a line states, else its text.

    Statement lines only. Lines of one subject stand together in a dump, so
    the saved names take little room beside the lines themselves. Reading them
    takes one scan of the dump, and everything but the text of the lines that
    name their subject can then be found without another.
    """
    spark = lines.sparkSession
    v, head = F.col("value"), F.col("value").startswith("<")
    marks = drop_comment_lines(lines).select(
        "file", "line_no", F.when(head, text.strip_angle(text.first_token(v))).alias("subject"),
        F.when(~head, v).alias("value"))
    path = scratch_path(spark, "subject-marks")
    marks.write.parquet(path)
    return spark.read.schema(marks.schema).parquet(path)


def carried_subjects(marks: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """(file, line_no, value, subject) of the lines that don't name their subject.

    The subject is null for lines before the first statement of their file.
    """
    blk = F.floor((F.col("line_no") - 1) / F.lit(block_lines)).cast("long")
    marked = marks.withColumn("_blk", blk)
    in_block = Window.partitionBy("file", "_blk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = marked.withColumn("_local", F.last("subject", ignorenulls=True).over(in_block)).where(
        F.col("value").isNotNull())

    blocks = marked.groupBy("file", "_blk").agg(
        F.max_by("subject", F.when(F.col("subject").isNotNull(), F.col("line_no"))).alias("_last"))
    earlier = Window.partitionBy("file").orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = blocks.select("file", "_blk",
                          F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    return (local.join(carry, ["file", "_blk"], "left")
            .select("file", "line_no", "value", F.coalesce("_local", "_carry").alias("subject")))


def line_subjects(marks: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """(file, line_no, subject) for every statement line, from :func:`subject_marks` alone."""
    heads = marks.where(F.col("subject").isNotNull()).select("file", "line_no", "subject")
    rest = carried_subjects(marks, block_lines).where(F.col("subject").isNotNull())
    return heads.unionByName(rest.drop("value"))


def statement_subjects(lines: DataFrame, block_lines: int = BLOCK_LINES,
                       marks: DataFrame | None = None) -> DataFrame:
    """(file, line_no, value, subject) for every statement line.

    Comments and white-space-only lines are dropped first; lines before the
    first statement of their file have no subject and are dropped too.
    Subjects never carry across files. Lines that name their subject stay
    where they are; only the text of the others is shuffled. ``lines`` are
    read twice, or once if their :func:`subject_marks` are given.
    """
    marks = subject_marks(lines) if marks is None else marks
    v = F.col("value")
    heads = lines.where(v.startswith("<")).select(
        "file", "line_no", "value", text.strip_angle(text.first_token(v)).alias("subject"))
    return heads.unionByName(
        carried_subjects(marks, block_lines).where(F.col("subject").isNotNull()))


def hash_bucket(subjects: DataFrame, mods: Sequence[int] = (10, 100)) -> DataFrame:
    """(subject, bucket<m> ...) for each distinct subject."""
    distinct = subjects.select("subject").distinct()
    return distinct.select("subject", *[md5_bucket(F.col("subject"), m).alias(f"bucket{m}")
                                        for m in mods])


def sample_by_subject(subject_lines: DataFrame, rate: float = SAMPLE_RATE) -> DataFrame:
    """Rows whose subject's 100-bucket is below the rate's bucket count."""
    return subject_lines.where(md5_bucket(F.col("subject"), 100) < F.lit(kept_buckets(rate)))


def with_shard(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` = the subject's MD5 bucket modulo ``shards``."""
    return rows.withColumn("shard", md5_bucket(F.col("subject"), shards))


def sample_stats(lines: DataFrame, subject_lines: DataFrame,
                 rate: float = SAMPLE_RATE) -> DataFrame:
    """One row: lines read, subjects seen and kept, kept lines, and two rates.

    Lines are first counted per subject (a partial aggregate, so a subject
    with a third of all lines is one row per task); the per-subject table is
    then reduced to a single row.
    """
    spark = lines.sparkSession
    total_lines = lines.count()
    per_subject = subject_lines.groupBy("subject").agg(F.count(F.lit(1)).alias("n"))
    kept = md5_bucket(F.col("subject"), 100) < F.lit(kept_buckets(rate))
    row = per_subject.agg(
        F.count(F.lit(1)).alias("total_subjects"),
        F.count_if(kept).alias("sampled_subjects"),
        F.coalesce(F.sum(F.when(kept, F.col("n"))), F.lit(0)).cast("long").alias("sampled_lines"),
    ).first()
    share = row["sampled_subjects"] / row["total_subjects"] if row["total_subjects"] else None
    per_100 = 100.0 * row["sampled_subjects"] / total_lines if total_lines else None
    return spark.createDataFrame(
        [(total_lines, row["total_subjects"], row["sampled_subjects"], row["sampled_lines"],
          per_100, share)],
        "total_lines bigint, total_subjects bigint, sampled_subjects bigint, "
        "sampled_lines bigint, subjects_per_100_lines double, sampled_subject_share double")


def shard_sizes(sharded: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(shard, n_lines) for shards 0..shards-1, empty shards counted as 0."""
    spark = sharded.sparkSession
    counts = sharded.groupBy("shard").agg(F.count(F.lit(1)).alias("n_lines"))
    every = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    return every.join(counts, "shard", "left").select(
        "shard", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"))


def sample_rate_curve(subject_lines: DataFrame, rates: Sequence[float] = CURVE_RATES,
                      shards: int = SHARDS) -> DataFrame:
    """Per rate: kept subjects, kept lines and the largest shard's line count.

    Subjects are reduced to their 100-bucket first: 100 rows of (subjects,
    lines) carry everything every rate needs, because a subject's shard is
    its 100-bucket modulo the shard count when the shard count divides 100.
    """
    if 100 % shards:
        raise ValueError("the shard count must divide 100")
    spark = subject_lines.sparkSession
    per_subject = subject_lines.groupBy("subject").agg(F.count(F.lit(1)).alias("n"))
    per_bucket = (per_subject.select(md5_bucket(F.col("subject"), 100).alias("b"), "n")
                  .groupBy("b").agg(F.count(F.lit(1)).alias("subjects"),
                                    F.sum("n").alias("lines")))
    rate_rows = spark.createDataFrame([(float(r), kept_buckets(r)) for r in rates],
                                      "rate double, kb int")
    # Each bucket row is repeated once per rate (a fixed, small list) and kept
    # where the rate keeps that bucket.
    rate_list = F.array(*[F.struct(F.lit(float(r)).alias("rate"), F.lit(kept_buckets(r)).alias("kb"))
                          for r in rates])
    kept = (per_bucket.select("b", "subjects", "lines", F.explode(rate_list).alias("r"))
            .where(F.col("b") < F.col("r.kb"))
            .select(F.col("r.rate").alias("rate"), F.pmod(F.col("b"), F.lit(shards)).alias("shard"),
                    "subjects", "lines"))
    per_shard = kept.groupBy("rate", "shard").agg(F.sum("subjects").alias("s"),
                                                  F.sum("lines").alias("l"))
    per_rate = per_shard.groupBy("rate").agg(F.sum("s").alias("s"), F.sum("l").alias("l"),
                                             F.max("l").alias("m"))
    return rate_rows.join(per_rate, "rate", "left").select(
        "rate",
        F.coalesce("s", F.lit(0)).cast("long").alias("sampled_subjects"),
        F.coalesce("l", F.lit(0)).cast("long").alias("sampled_lines"),
        F.coalesce("m", F.lit(0)).cast("long").alias("max_shard_lines"))


def sample_and_shard(lines: DataFrame, rate: float = SAMPLE_RATE,
                     shards: int = SHARDS) -> DataFrame:
    """(file, line_no, value, subject, shard) for every kept line."""
    return with_shard(sample_by_subject(statement_subjects(lines), rate), shards)


def shard_of(sharded: DataFrame, shard: int) -> DataFrame:
    """Lines of one shard, as a line table."""
    return sharded.where(F.col("shard") == F.lit(shard)).select("file", "line_no", "value")
