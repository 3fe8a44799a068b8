"""Words and word shingles of whole texts, computed on whole Arrow columns.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; letters A-Z count as a-z. The work is done on
the UTF-8 bytes with NumPy, many texts at a time, so no Python loop runs per
word. Words and shingles are 64-bit hashes.

A null or empty text, or one of white space only, has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are taken together until they hold this many bytes; a longer text is taken alone.
CHUNK_BYTES = 1 << 18

_U64 = np.uint64
_rng = np.random.default_rng(20240607)
_BASE = int(_rng.integers(1 << 62, 1 << 63)) | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTER = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * _U64(2) + _U64(1)
_SLOT = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * _U64(2) + _U64(1)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LETTER = _LETTER[_FOLD]
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """The words of consecutive texts: text i has words ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray  # int64, one more than there are texts
    hashes: np.ndarray  # uint64, one per word
    begin: np.ndarray  # int64, first byte of each word, counted from the start of ``data``
    end: np.ndarray  # int64, the byte after each word
    data: np.ndarray  # uint8, the bytes of the texts
    text_begin: np.ndarray  # int64, first byte of each text


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit numbers that spreads every input bit."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def _power(n: int, base: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= CHUNK_BYTES + 1:
            _powers[base] = have
    return have[:n]


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; nulls are empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    size = int(offsets[-1])
    return (np.frombuffer(data, np.uint8, size) if data is not None and size
            else np.zeros(0, np.uint8)), offsets


def chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``CHUNK_BYTES`` together, every text whole."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1
        to = min(max(to, at + 1), n)
        yield at, to
        at = to


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of the texts between ``offsets``, with a 64-bit hash for each."""
    lo, hi = int(offsets[0]), int(offsets[-1])
    data, bounds = data[lo:hi], offsets - lo
    n = hi - lo
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~_BLANK[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = bounds[(bounds > 0) & (bounds < n)]  # a word never runs on into the next text
    starts[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_LETTER[data] * _power(n, _BASE), out=total[1:])
    hashes = mix((total[end] - total[begin]) * _power(n + 1, _INVERSE)[begin])
    return Words(np.searchsorted(begin, bounds), hashes, begin, end, data, bounds[:-1])


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each place on, and the first of each text.

    A text with fewer words has one shingle, all of its words; one without
    words has none.
    """
    counts = np.diff(found.first)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(made)])
    n = len(found.hashes)
    rolled = np.zeros(n, dtype=np.uint64)
    for k in range(min(size, n)):
        rolled[: n - k] += found.hashes[k:] * _SLOT[k]
    at = np.arange(first[-1]) + np.repeat(found.first[:-1] - first[:-1], made)
    out = mix(rolled[at])
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = found.hashes[found.first[i]: found.first[i + 1]]
        out[first[i]] = mix((own * _SLOT[: len(own)]).sum(dtype=np.uint64, keepdims=True)
                            + _U64(len(own)))[0]
    return out, first


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text of a column, in order."""
    data, offsets = column_bytes(column)
    for lo, hi in chunks(offsets):
        out, first = shingles(words(data, offsets[lo: hi + 1]), size)
        for i in range(hi - lo):
            own = np.sort(out[first[i]: first[i + 1]])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) > 1 else own
