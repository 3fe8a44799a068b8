"""Corpus queries over a tables folder: each applies one operator to a whole table.

Every function takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import (
    conversations,
    exact_dedup,
    licences,
    mixing,
    near_dedup,
    packing,
    page_text,
    passages,
    token_counts,
    token_files,
    vector_dedup,
    whitening,
)
from linkrank.llm import toxicity as tox
from linkrank.llm.common import table
from linkrank.session import scratch_path


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and the one that stays."""
    return near_dedup.near_duplicates(table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group with the same text."""
    return exact_dedup.exact_duplicates(table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = tox.toxicity(table(spark, tables_dir, "documents"),
                          table(spark, tables_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted",
                         F.size("sentences").cast("long").alias("n_toxic_sentences"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return vector_dedup.near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.page_texts(table(spark, tables_dir, "pages"))


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids stand in the corpus files, read back from them."""
    return token_files.read_token_files(
        token_files.write_token_files(table(spark, tables_dir, "documents")))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licences.licence_notices(table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with each other."""
    return passages.repeated_passages(table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings on their 32 main components, uncorrelated and of equal variance."""
    return whitening.whitened_vectors(table(spark, tables_dir, "embeddings"))


def repaired_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest repair of every conversation after a fixed share of its turns was damaged."""
    chats = table(spark, tables_dir, "conversations")
    return conversations.repair_conversations(conversations.damaged(chats), chats.select("conv_id"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, counted once per text through a new cache."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"),
                                     scratch_path(spark, "token-count-cache"))
