"""Token ids of a corpus in compact files that can be read from any place.

The ids are kept in the order of the documents and cut into shards. Each shard
is compressed with its own grammar, as Re-Pair does: the frequent pairs of
neighbouring ids are replaced by new symbols, again and again, until no pair is
frequent. A shard holds its rules, how many ids each rule expands to, the rest
of the sequence and the ends of its documents. So a range of ids is decoded
without the ids before it.

A file set is a Parquet dataset with one row per shard, which every storage that
Spark writes to can hold. The layout of ``payload``, in little-endian order:

    magic "RPG1", then as uint64: documents, rules, symbols, alphabet size
    int64  id of each document; then uint8 each, 1 if it has an id
    int64  end of each document, in ids from the start of the shard
    uint32 left and right symbol of each rule (rule r is symbol alphabet + r)
    uint32 ids that each rule expands to
    uint32 the symbols
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.common import few_or_shuffled, save, texts
from linkrank.llm.tokens import encoder, tokenizer_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SHARD_TOKENS = 1 << 20
# A pair is frequent if it stands in one of so many places, and at least LEAST_COUNT times.
FREQUENT = 1 << 14
LEAST_COUNT = 8

_SLOT_BITS = 20

_HEAD = struct.Struct("<4s4Q")
_MAGIC = b"RPG1"


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def compress(ids: np.ndarray, frequent: int = FREQUENT, least: int = LEAST_COUNT
             ) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Alphabet size, rules (left and right symbols), expansion lengths, and the sequence.

    Each round counts all pairs of neighbours and replaces every frequent one
    by a new symbol, from left to right where occurrences overlap. The rounds
    end when no pair is frequent.
    """
    alphabet = int(ids.max()) + 1 if len(ids) else 1
    sequence = ids.astype(np.uint64)
    slot_rule = np.zeros(1 << _SLOT_BITS, np.int64)
    rules, sizes = np.zeros((0, 2), np.uint32), np.ones(0, np.int64)
    while len(sequence) > 1:
        pairs = sequence[:-1] << np.uint64(32) | sequence[1:]
        ordered = np.sort(pairs)
        cuts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        counts = np.diff(np.append(cuts, len(ordered)))
        new = ordered[cuts[counts >= max(least, len(ids) // frequent)]]
        if not len(new):
            break
        # Rules are looked up by a hash of their pair. Where two pairs share a slot, the
        # other one stays frequent and is replaced in the next round.
        slots = _slot(new)
        slot_rule[slots] = np.arange(len(new))
        new = new[slot_rule[slots] == np.arange(len(new))]
        slot_rule[_slot(new)] = np.arange(len(new))
        rule = slot_rule[_slot(pairs)]
        rule[rule >= len(new)] = 0  # a slot of an earlier round
        hit = np.flatnonzero(new[rule] == pairs)
        run = np.concatenate([[True], hit[1:] != hit[:-1] + 1])  # in a run, every second one
        first = np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))
        hit = hit[(np.arange(len(hit)) - first) % 2 == 0]
        sequence[hit] = rule[hit] + alphabet + len(rules)
        sequence = np.delete(sequence, hit + 1)
        sides = np.stack([new >> np.uint64(32), new & np.uint64(0xFFFFFFFF)], 1).astype(np.int64)
        known = np.concatenate([[1], sizes])
        sizes = np.concatenate([sizes, known[np.maximum(sides - alphabet + 1, 0)].sum(axis=1)])
        rules = np.concatenate([rules, sides.astype(np.uint32)])
    return alphabet, rules, sizes, sequence.astype(np.uint32)


def pack_shard(documents: list[int | None], ends: np.ndarray, ids: np.ndarray) -> bytes:
    alphabet, rules, sizes, sequence = compress(ids)
    return b"".join([
        _HEAD.pack(_MAGIC, len(documents), len(rules), len(sequence), alphabet),
        np.array([d or 0 for d in documents], "<i8").tobytes(),
        np.array([d is not None for d in documents], np.uint8).tobytes(),
        ends.astype("<i8").tobytes(), rules.astype("<u4").T.tobytes(),
        sizes.astype("<u4").tobytes(), sequence.astype("<u4").tobytes()])


class Shard:
    """A shard read from its bytes; ``read`` decodes any range of its ids."""

    def __init__(self, payload: bytes):
        magic, documents, rules, symbols, self.alphabet = _HEAD.unpack_from(payload)
        if magic != _MAGIC:
            raise ValueError("not a shard of token ids")
        at = _HEAD.size

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(payload, kind, n, at)
            at += found.nbytes
            return found

        ids, known = take("<i8", documents), take("u1", documents)
        self.documents = [int(i) if k else None for i, k in zip(ids, known, strict=True)]
        self.ends = take("<i8", documents)
        self.rules = take("<u4", 2 * rules).reshape(2, rules).astype(np.int64)
        self.sizes = np.concatenate([[1], take("<u4", rules)]).astype(np.int64)
        self.symbols = take("<u4", symbols).astype(np.int64)
        self.places = np.concatenate([[0], np.cumsum(self._size(self.symbols))])
        self.expanded, self.begins = self._expand()

    def _size(self, symbols: np.ndarray) -> np.ndarray:
        return self.sizes[np.maximum(symbols - self.alphabet + 1, 0)]

    def _expand(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all symbols, one after the other, and where each symbol's begin."""
        sizes = self.sizes[1:]
        begins = np.concatenate([np.arange(self.alphabet), self.alphabet + np.cumsum(sizes) - sizes])
        ids = np.empty(self.alphabet + sizes.sum(), np.uint32)
        ids[:self.alphabet] = np.arange(self.alphabet)
        for rule, (left, right) in enumerate(self.rules.T.tolist(), self.alphabet):
            at = begins[rule]
            for side in (left, right):  # both are older than the rule
                n = self.sizes[max(side - self.alphabet + 1, 0)]
                ids[at: at + n] = ids[begins[side]: begins[side] + n]
                at += n
        return ids, begins

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop``, without decoding those before."""
        a = int(np.searchsorted(self.places, start, "right")) - 1
        b = int(np.searchsorted(self.places, stop, "left"))
        symbols = self.symbols[a:b]
        size = self._size(symbols)
        before = np.cumsum(size) - size
        found = self.expanded[np.arange(size.sum()) + np.repeat(self.begins[symbols] - before, size)]
        skip = start - int(self.places[a]) if len(found) else 0
        return found[skip: skip + stop - start].astype(np.uint32)


def _write(path: str, end_id: int, shard_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        part, number = TaskContext.get().partitionId(), 0
        documents: list[int | None] = []
        parts: list[np.ndarray] = []
        held = 0

        def shard() -> pa.RecordBatch:
            payload = pack_shard(documents, np.cumsum([len(p) for p in parts]),
                                 np.concatenate(parts))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()),
                 pa.array([held], pa.int64()), pa.array([payload], pa.binary())],
                ["part", "number", "tokens", "payload"])

        for batch in batches:
            ids, begin = encode(batch.column("text"))
            for i, document in enumerate(batch.column("id").to_pylist()):
                documents.append(document)
                parts.append(np.append(ids[begin[i]: begin[i + 1]], np.uint32(end_id)))
                held += len(parts[-1])
                if held >= shard_tokens:
                    yield shard()
                    number, held = number + 1, 0
                    documents.clear()
                    parts.clear()
        if documents:
            yield shard()
    return run


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload, start in zip(batch.column("payload"), batch.column("start").to_pylist(),
                                  strict=True):
            shard = Shard(payload.as_buffer())
            ids = shard.read(0, int(shard.places[-1])).astype("<u4")
            begin = np.concatenate([[0], shard.ends[:-1]])
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin, shard.ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard.documents, pa.int64()), pa.array(begin + start),
                 pa.array(shard.ends - begin), pa.array(crc, pa.int64())],
                ["id", "start", "n_tokens", "ids_crc32"])


def write_token_files(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer: str | None = None, end_id: int = END_ID,
                      shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode all documents and write their ids, in ascending order of the document ids.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Rows without an id come first. Returns the files, read back: one row per
    shard with ``part`` and ``number`` (their order), ``tokens`` and ``payload``.
    """
    path = tokenizer or tokenizer_path(TOKENIZER)
    ordered = (texts(docs, id_col, text_col).repartitionByRange(F.col("id").asc_nulls_first())
               .sortWithinPartitions(F.col("id").asc_nulls_first(), F.xxhash64("text")))
    return save(ordered.mapInArrow(_write(path, end_id, shard_tokens),
                                   "part int, number int, tokens long, payload binary"), "tokens")


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Decode token files to one row per document.

    Returns ``id_col``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers).
    """
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard, of a million ids each.
    starts = files.select("part", "number", F.coalesce(F.sum("tokens").over(before), F.lit(0))
                          .alias("start"))
    return (files.join(few_or_shuffled(starts), ["part", "number"]).select("payload", "start")
            .mapInArrow(_read, "id long, start long, n_tokens long, ids_crc32 long")
            .withColumnRenamed("id", id_col))
