"""Near-duplicate documents by circulant MinHash with exact confirmation.

Each document's set of word shingles gets a signature of minima. All
coordinates come from two permutations of the 32-bit numbers: the first mixes
the shingles, the second is shifted by one more step for each coordinate.
Groups of coordinates (bands) are the keys under which documents meet. Of
documents that meet, links are confirmed on the full sets.

With the default 40 bands of 5 coordinates, two documents with a similarity of
exactly 0.75 meet with a probability of 1 - 2e-5, and more similar ones almost
surely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm import words as W
from linkrank.llm.common import (
    few_or_shuffled,
    groups,
    in_groups,
    only_ids,
    pair_blocks,
    save,
    texts,
)
from linkrank.llm.components import components

SHINGLE_WORDS = 5
PERCENT = 75
BANDS = 40
ROWS = 5
# Shingles that one task compares at once within a key; larger keys are split in blocks.
BLOCK_SHINGLES = 500_000

_U32 = np.uint32


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """MinHash coordinates of non-empty shingle sets, one row per set.

    Coordinate k of a set is the least value of ``second(first(x) + k * step)``
    over its shingles x. Both functions are permutations of the 32-bit numbers.
    """
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    first = (np.concatenate(sets) >> np.uint64(32)).astype(_U32)  # shingles are mixed already
    out = np.empty((coordinates, len(sets)), _U32)
    x, y = np.empty_like(first), np.empty_like(first)
    for k in range(coordinates):
        np.add(first, _U32(k * 0x9E3779B1 & 0xFFFFFFFF), out=x)
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
            np.right_shift(x, _U32(shift), out=y)
            np.bitwise_xor(x, y, out=x)
            np.multiply(x, _U32(factor), out=x)
        out[k] = np.minimum.reduceat(x, starts)
    return out.T


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per set and band; equal keys mean equal coordinates of that band."""
    keys = np.broadcast_to(W.mix(np.arange(1, bands + 1, dtype=np.uint64)),
                           (len(signature), bands)).copy()
    for r in range(rows):
        keys = W.mix(keys ^ signature[:, r::rows][:, :bands].astype(np.uint64))
    return keys.view(np.int64)


def _fingerprints(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(W.shingle_sets(batch.column(1), size))
            n = np.array([len(s) for s in sets], dtype=np.int64)
            mark = np.zeros((2, len(sets)), dtype=np.uint64)
            keys: list[np.ndarray] = []
            full = np.flatnonzero(n)
            for at in range(0, len(full), 64):
                some = [sets[i] for i in full[at: at + 64]]
                keys.extend(band_keys(signatures(some, bands * rows), bands, rows))
                for i, s in zip(full[at: at + 64], some, strict=True):
                    mark[:, i] = s.sum(dtype=np.uint64), W.mix(s).sum(dtype=np.uint64)
            ends = np.concatenate([[0], np.cumsum(np.where(n > 0, bands, 0))])
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), *(pa.array(m.view(np.int64)) for m in mark),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
                ["id", "n", "mark1", "mark2", "keys"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in W.shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])
    return run


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def _late_links(percent: int):
    """Links between different components among the documents of each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in groups(batches, "block"):
            found = _compare(block, percent)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(side, pa.int64()) for side in zip(*found, strict=True)], ["a", "b"])
    return run


def _compare(block: pa.Table, percent: int) -> list[tuple[int, int]]:
    ids, side = block["id"].to_numpy(), block["side"].to_numpy()
    group = np.unique(block["component"].to_numpy(), return_inverse=True)[1]
    if not group.any():
        return []
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in block["shingles"]]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(values), dtype=np.int64)
    main = np.argmax(np.bincount(group))  # its members meet all others when those are tried
    found: dict[tuple[int, int], tuple[int, int]] = {}  # one link joins two components
    for i in np.flatnonzero(group != main):
        own = at[starts[i]: starts[i] + sizes[i]]
        marked[own] = 1
        both = np.add.reduceat(marked[at], starts)
        marked[own] = 0
        near = 100 * both >= percent * (sizes + sizes[i] - both)
        other = near & (group != group[i]) & ((side != side[i]) | (side == 2))
        for j in np.flatnonzero(other):
            found.setdefault((int(group[i]), int(group[j])), (int(ids[i]), int(ids[j])))
    return [*found.values()]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``id_col``, ``n_shingles`` (size of its
    set), ``component_id`` (the smallest id reachable over links) and ``kept``
    (whether that is its own id). A document without words has no shingles,
    links with nothing and is kept. Rows without an id can't be linked: they
    get a null component and are kept. Rows that share an id are taken as
    separate texts under one id, which links what they link.

    Documents with equal sets are one class, and only the smallest id of a
    class goes on. In every key, all documents are compared with the one of
    smallest id. Where a key still holds several components, documents outside
    its largest component are compared with all others, block by block. So
    every two documents that meet are compared or already connected.
    """
    base = texts(docs, id_col, text_col)
    prints = save(base.mapInArrow(
        _fingerprints(shingle_words, bands, rows),
        "id long, n long, mark1 long, mark2 long, keys array<long>"), "fingerprints")
    same_set = ["n", "mark1", "mark2"]
    classes = save(prints.where("n > 0 and id is not null").groupBy(*same_set)
                   .agg(F.min("id").alias("first"), F.first("keys").alias("keys")), "classes")

    met = classes.select(F.col("first").alias("id"), "n", F.explode("keys").alias("key"))
    pivots = save(met.groupBy("key").agg(F.min(F.struct("id", "n")).alias("pivot"),
                                         F.count(F.lit(1)).alias("members"))
                  .where("members > 1").select("key", "pivot"), "pivots")
    shared = save(met.join(pivots, "key"), "keys")
    sets = save(only_ids(base, shared.select("id").distinct())
                .mapInArrow(_sets(shingle_words), "id long, shingles binary"), "sets")

    pairs = (shared.where("id != pivot.id")
             .where(F.least("n", "pivot.n") * 100 >= F.greatest("n", "pivot.n") * percent)
             .select("id", F.col("pivot.id").alias("pivot")).distinct())
    links = save(pairs.join(sets, "id")
                 .join(sets.toDF("pivot", "others"), "pivot")
                 .select("id", "pivot", "shingles", "others")
                 .mapInArrow(_similar(percent), "id long, pivot long"), "confirmed")
    linked = components(links)

    rest = save(shared.where("id != pivot.id").join(linked, "id", "left")
                .select("key", "id", "n", F.coalesce("component", "id").alias("component")), "rest")
    split = (rest.groupBy("key")
             .agg(F.sum("n").alias("shingles_in_key"), F.min("component").alias("least"),
                  F.max("component").alias("most"))
             .where("least < most").select("key", "shingles_in_key"))
    parts = F.ceil(F.col("shingles_in_key") / F.lit(BLOCK_SHINGLES))
    blocks = (pair_blocks(rest.join(split, "key"), "key", parts, "id").join(sets, "id")
              .select("block", "id", "component", "side", "shingles"))
    more = save(in_groups(blocks, "block").mapInArrow(_late_links(percent), "a long, b long")
                .distinct(), "late-links")
    if more.take(1):
        linked = components(linked.union(more))

    return (prints.join(classes.select(*same_set, "first"), same_set, "left")
            .join(linked.select(F.col("id").alias("first"), "component"), "first", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
                        ) -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each group of near-duplicates."""
    verdict = near_duplicates(docs, id_col, text_col)
    lost = save(verdict.groupBy(F.col(id_col).alias("lost_id")).agg(F.max("kept").alias("kept"))
                .where(~F.col("kept")).select("lost_id"), "lost")
    return docs.join(few_or_shuffled(lost), docs[id_col] == lost["lost_id"], "left_anti")
