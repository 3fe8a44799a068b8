"""Token counts of documents, kept in a cache by content so that no text is encoded twice.

The cache is a Parquet folder with one row per text and tokenizer: the SHA-256
of the text, the SHA-256 of the tokenizer's file, and the number of tokens. A
changed text or tokenizer file has another digest, so nothing in the cache
ever has to be corrected. A run looks up its digests, encodes one copy of each
text that the cache lacks, and appends the new counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import few_or_shuffled, save, texts
from linkrank.llm.tokens import tokenizer_path
from linkrank.sources import fs

TOKENIZER = "piece_bpe_32k.model"
LIMIT = 4096
# Texts are encoded together until they hold this many characters.
TOGETHER = 1 << 20

_STORED = "digest binary, tokenizer string, n_tokens long"


@lru_cache(maxsize=2)
def _counter(path: str) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of texts as the library for the file's type encodes them."""
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda some: [len(ids) for ids in pieces.encode(some, num_threads=1)]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda some: [len(e.ids) for e in
                         tokenizer.encode_batch_fast(some, add_special_tokens=False)]


def file_digest(path: str) -> str:
    """The SHA-256 of a tokenizer's file, which stands for its version."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def _together(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``TOGETHER`` characters, every text whole."""
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = max(int(np.searchsorted(ends, before + TOGETHER, "right")), at + 1)
        yield at, to
        at = to


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, counts = batch.column("text"), []
            sizes = np.array([len(t.as_py()) for t in column], np.int64)
            for at, to in _together(sizes):
                counts += _counter(path)(column.slice(at, to - at).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])
    return run


def _stored(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Digests and counts that the cache holds for one tokenizer version."""
    if not fs.exists(spark, cache):
        return spark.createDataFrame([], "digest binary, n_tokens long")
    return (spark.read.schema(_STORED).parquet(cache).where(F.col("tokenizer") == version)
            .select("digest", "n_tokens"))


def count_tokens(docs: DataFrame, cache: str, tokenizer: str | None = None, limit: int = LIMIT,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The number of tokens of each whole text, without special tokens.

    ``cache`` is a folder on shared storage that this function creates and
    adds to; ``tokenizer`` the path of a ``.json`` file (tokenizers library) or
    a ``.model`` file (sentencepiece). Returns one row per input row:
    ``id_col``, ``n_bytes`` (of the UTF-8 text), ``n_tokens``, ``over_limit``
    (more than ``limit`` tokens), and ``text_sha256``. A null text counts as
    empty and has no tokens; rows with the same id or the same text, or without
    an id, each have their own row. Other columns are left out.

    A text is encoded once however many rows hold it. If two jobs add the same
    text at the same time, the cache has its count twice, which changes nothing.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or tokenizer_path(TOKENIZER)
    version = file_digest(tokenizer)
    whole = texts(docs, id_col, text_col).withColumn("digest", F.unhex(F.sha2("text", 256)))
    rows = save(whole.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"),
                "text-digests")
    wanted = save(rows.select("digest").distinct(), "wanted-digests")
    missing = save(wanted.join(_stored(spark, cache, version), "digest", "left_anti"),
                   "missing-digests")
    if not missing.isEmpty():
        # Copies are merged before the shuffle; the join then needs no other one.
        one_each = whole.groupBy("digest").agg(F.first("text").alias("text"))
        new = save(one_each.join(few_or_shuffled(missing), "digest", "left_semi")
                   .mapInArrow(_encode(tokenizer), "digest binary, n_tokens long"), "new-counts")
        (new.select("digest", F.lit(version).alias("tokenizer"), "n_tokens")
         .write.mode("append").parquet(cache))
    # Saved as a plain table, so that the join below can split a text that very many rows share.
    counts = save(_stored(spark, cache, version).join(wanted, "digest", "left_semi")
                  .groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")), "token-counts")
    return rows.join(counts, "digest").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        F.lower(F.hex("digest")).alias("text_sha256"))
