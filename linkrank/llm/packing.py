"""Best-fit packing of documents into sequences of a fixed number of tokens.

Best-fit decreasing takes pieces from the longest to the shortest and puts
each into the tightest sequence that still has room. Which sequence that is
depends on the lengths alone, so the choice is made for all pieces of one
length together: a segment tree over the remaining capacities finds the
tightest open sequences in logarithmic time, and they are filled as a run.
The work and the memory depend on the number of distinct lengths, at most the
sequence length, and not on the number of documents. Spark then counts the
lengths, numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.common import number_in_groups, save, texts
from linkrank.llm.tokens import encoder, tokenizer_path

SEQUENCE_TOKENS = 2048
TOKENIZER = "byte_bpe_50k.json"
END_ID = 0


class Run(NamedTuple):
    """Pieces of one length, in order, that fill sequences ``each`` at a time."""

    length: int
    rank: int  # number of the run's first piece among those of its length
    each: int
    sequence: int  # the first piece's sequence; the next ``each`` pieces go to the next one
    offset: int


class OpenSequences:
    """Counts of open sequences by remaining capacity, in a segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.total = [0] * (2 * self.leaves)
        self.groups: dict[int, list[tuple[int, int]]] = {}  # capacity: (first sequence, count)

    def _count(self, capacity: int, more: int) -> None:
        at = self.leaves + capacity
        while at:
            self.total[at] += more
            at >>= 1

    def add(self, capacity: int, first: int, count: int) -> None:
        if capacity and count:
            self.groups.setdefault(capacity, []).append((first, count))
            self._count(capacity, count)

    def tightest(self, length: int) -> int | None:
        """The least capacity of an open sequence that has room for ``length``."""
        at = self.leaves + length
        while not self.total[at]:
            while at & 1:  # a right child: what is larger lies beyond its parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.total[2 * at] else 2 * at + 1
        return at - self.leaves

    def take(self, capacity: int) -> tuple[int, int]:
        first, count = self.groups[capacity].pop()
        self._count(capacity, -count)
        return first, count


def best_fit(lengths: Mapping[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing of ``lengths`` (how many pieces of each) into sequences."""
    open_ones, runs, sequences = OpenSequences(capacity), [], 0
    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            room = open_ones.tightest(length)
            if room is None:  # open as many new ones as the rest of this length needs
                room = capacity
                first, count = sequences, -(-left // (capacity // length))
                sequences += count
            else:
                first, count = open_ones.take(room)
            each = room // length
            full = min(count, left // each)
            if full:
                runs.append(Run(length, rank, each, first, capacity - room))
                open_ones.add(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if left and full < count:  # the last pieces don't fill a whole share
                runs.append(Run(length, rank, left, first + full, capacity - room))
                open_ones.add(room - left * length, first + full, 1)
                rank, left, full = rank + left, 0, full + 1
            open_ones.add(room, first + full, count - full)
    return runs


def _pieces(path: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for batch in batches:
            ids, begin = encode(batch.column(1))
            rows = []
            for i in range(len(batch)):
                own = np.append(ids[begin[i]: begin[i + 1]], np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((i, k, a, b - a, zlib.crc32(own[a:b])))
            at, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(piece.astype(np.int32)),
                 pa.array(start), pa.array(length), pa.array(crc)],
                ["id", "piece", "start", "length", "ids_crc32"])
    return run


def _places(runs: list[Run]):
    table = np.array(runs, np.int64).reshape(-1, 5)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    keys = table[:, 0] << 48 | table[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, each, sequence, offset = table[
                np.searchsorted(keys, length << 48 | rank, "right") - 1].T
            past = rank - first
            columns = [*batch.columns[:-1], pa.array(sequence + past // each),
                       pa.array(offset + past % each * length)]
            yield pa.RecordBatch.from_arrays(
                columns, [*batch.schema.names[:-1], "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``capacity`` tokens.

    A document is its text's ids and ``end_id``; a null or empty text is that
    id alone. Documents longer than a sequence are cut into full pieces, of
    which the first may be shorter. Returns one row per piece: ``id_col``,
    ``piece`` (from 0), ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset`` (its place in the sequence, without gaps).
    Repeated rows and rows without an id are packed like any others. An empty
    table gives no rows. ``tokenizer`` is a file's path.
    """
    path = tokenizer or tokenizer_path(TOKENIZER)
    pieces = save(texts(docs, id_col, text_col).mapInArrow(
        _pieces(path, capacity, end_id),
        "id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    ranked = number_in_groups(pieces, ["length"], [F.col("id"), F.col("piece"), F.col("ids_crc32")],
                              sum(lengths.values()), "rank")
    schema = "id long, piece int, start long, length long, ids_crc32 long"
    placed = ranked.select(*pieces.columns, "rank").mapInArrow(
        _places(best_fit(lengths, capacity)), schema + ", sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_col)
