"""Exact duplicates: texts that are the same, character by character.

Copies are removed in three steps, so that a text with very many copies never
meets in one task as it is. Each task first reduces its own rows to one per
text. These are merged by digest and salt, and the winners of the salts are
merged once more by digest. Every step groups by the whole text besides its
digest, so two texts never count as equal because their digests are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.common import few_or_shuffled, save, texts

SALTS = 8


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     salts: int = SALTS) -> DataFrame:
    """For each row, which row of the same text stays.

    Returns one row per input row: ``id_col``, ``keep_id`` (the largest id of
    the rows with this text), ``group_size``, ``kept`` and ``text_sha256`` (of
    the text in UTF-8). A null text counts as empty, and empty texts are
    equal. A row without an id stays only if no row of its text has one; rows
    repeated with the same id and text are all kept or all dropped.
    """
    rows = texts(docs, id_col, text_col).withColumns({
        "text_sha256": F.sha2("text", 256), "check": F.xxhash64("text")})
    content = ["text_sha256", "check", "text"]
    merged = (rows.withColumn("salt", F.spark_partition_id() % salts)
              .groupBy(*content, "salt")
              .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    winners = save(merged.groupBy(*content)
                   .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
                   .drop("text"), "winners")
    return (rows.drop("text").join(winners, ["text_sha256", "check"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that stay when every text is kept once."""
    verdict = save(exact_duplicates(docs, id_col, text_col), "verdict")
    lost = verdict.where(~F.col("kept")).select(
        F.col(id_col).alias("lost_id"), F.col("text_sha256").alias("lost_text")).distinct()
    digest = F.sha2(F.coalesce(docs[text_col].cast("string"), F.lit("")), 256)
    same = docs[id_col].eqNullSafe(lost["lost_id"]) & (digest == lost["lost_text"])
    left = docs.join(few_or_shuffled(lost), same, "left_anti")
    # Rows repeated with the same id and text were all kept; one of each is left.
    again = (verdict.where("kept").groupBy(F.col(id_col).alias("again_id"), "text_sha256").count()
             .where("count > 1").select("again_id").distinct())
    if not again.take(1):
        return left
    repeated = left[id_col].eqNullSafe(again["again_id"])
    again = few_or_shuffled(again)
    return left.join(again, repeated, "left_anti").union(
        left.join(again, repeated, "left_semi").dropDuplicates([id_col, text_col]))
