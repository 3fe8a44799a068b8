"""Near-duplicate passages across documents, by compact windows of min-hashes.

For one hash function, the least hash among the word shingles of a passage is
its signature. The Cartesian tree over a text's hashes shows which passages
share one: all that hold a certain shingle and stay within the window where no
smaller hash stands. So a text of n words has about 2 n / t such compact
windows for passages of t words or more, instead of a signature for each
passage.

Where compact windows of several hash functions overlap, all passages within
the overlap share all their signatures. This interval join gives one key for
each overlap. Texts meet where a key is equal, each with the text of smallest id
that has it, and passages are verified on the shingles themselves.

That text may have no more than a part of the passage, such as a common line.
Where a key still has windows that no verified passage explains, all its texts
are therefore compared with each other, on the shingles around their windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm import words as W
from linkrank.llm.common import drop_saved, groups, in_groups, only_ids, pair_blocks, save, texts

PASSAGE_WORDS = 50
SHINGLE_WORDS = 5
PERCENT = 75
# Hash functions joined to one key. An exact copy of a passage always has equal keys. One of 0.75
# similarity has an equal key in one of four pairs with a chance of 0.96 for each 50 words of it.
PAIRS = ((0, 1), (2, 3), (4, 5), (6, 7))
# Windows of one key that a task compares at once; larger keys are split in blocks.
BLOCK_WINDOWS = 20_000

_FIELDS = ["key", "id", "at"]
_PASSAGE = "begin long, end long, other_begin long, other_end long, similarity double"


def compact_windows(hashes: np.ndarray, first: np.ndarray, span: int
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, left and right end of each compact window of at least ``span`` hashes.

    ``hashes`` are 32-bit numbers, text i has those from ``first[i]`` to
    ``first[i + 1]``. The least hash of a window stands at its place, and the
    ends are as far apart as no smaller hash comes in (the first of equal ones
    is the least).
    """
    n = len(hashes)
    if n < span:
        return (np.zeros(0, np.int64),) * 3
    least = hashes.astype(np.uint64) << np.uint64(32) | np.arange(n, dtype=np.uint64)
    value, width = least, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: n - span + 1], least[span - width: n - width + 1])
    inside = np.zeros(n + 1, np.int64)  # starts of spans that end within their text
    long = np.diff(first) >= span
    np.add.at(inside, first[:-1][long], 1)
    np.add.at(inside, first[1:][long] - span + 1, -1)
    roots = least[: n - span + 1][np.cumsum(inside[: n - span + 1]) > 0]
    at = (roots & np.uint64(0xFFFFFFFF)).astype(np.int64)
    at = at[np.concatenate([[True], at[1:] != at[:-1]])] if len(at) else at
    text = np.searchsorted(first, at, "right") - 1
    low, high = np.searchsorted(text, text), np.searchsorted(text, text, "right")
    before, after = _greater_around(value[at], low, high)
    left, right = first[text], first[text + 1]
    inner = before > low  # a smaller hash stands before it in its text
    left[inner] = at[before[inner] - 1] + 1
    inner = after < high
    right[inner] = at[after[inner]]
    return at, left, right


def _greater_around(keys: np.ndarray, low: np.ndarray, high: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
    """The stretch around each key where all others are greater: the key's subtree.

    It ends at ``low`` and ``high`` at the latest. All keys grow their
    stretches together, by half the length each time.
    """
    least = [keys]  # of 1, 2, 4, ... keys from each place on
    while 2 ** len(least) <= len(keys):
        width = 2 ** (len(least) - 1)
        least.append(np.minimum(least[-1][:-width], least[-1][width:]))
    begin = np.arange(len(keys))
    end = begin + 1
    for level in reversed(range(len(least))):
        width, last = 1 << level, len(least[level]) - 1
        grows = begin - width >= low
        grows &= least[level][np.maximum(begin - width, 0)] > keys
        begin[grows] -= width
        grows = end + width <= high
        grows &= least[level][np.minimum(end, last)] > keys
        end[grows] += width
    return begin, end


def joint_windows(windows: Sequence[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Join the compact windows of several hash functions where they overlap.

    Each function's windows are given as the place of the least hash and the
    first start of a passage that has it, in order. Returns for every overlap
    the place under each function.
    """
    starts = np.unique(np.concatenate([begin for _, begin in windows]))
    return [at[np.searchsorted(begin, starts, "right") - 1] for at, begin in windows]


def _windows(size: int, span: int, keys: Sequence[Sequence[int]]):
    """Keys of each text's joint windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = W.column_bytes(batch.column(1))
            for lo, hi in W.chunks(offsets):
                shingles, first = W.shingles(W.words(data, offsets[lo: hi + 1]), size)
                hashes, windows = {}, {}
                for k in sorted({k for key in keys for k in key}):
                    hashes[k] = W.mix(shingles + np.uint64((k + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
                    at, left, _ = compact_windows((hashes[k] >> np.uint64(32)).astype(np.uint32),
                                                  first, span)
                    windows[k] = at, np.maximum(left, at - span + 1)
                if not len(windows[k][0]):
                    continue
                for key in keys:
                    places = joint_windows([windows[k] for k in key])
                    joint = np.full(len(places[0]), key[0], np.uint64)
                    for k, at in zip(key, places, strict=True):
                        joint = W.mix(joint + hashes[k][at])
                    text = np.searchsorted(first, places[0], "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(joint.view(np.int64)), pa.array(ids[lo + text], pa.int64()),
                         pa.array((places[0] - first[text]).astype(np.int32))], _FIELDS)
    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each window to the first one with the same key, if that is of another text.

    Rows come sorted by key and id.
    """
    last: list[np.ndarray] | None = None
    for batch in batches:
        own = [c.to_numpy() for c in batch.columns]
        if last is not None:
            own = [np.concatenate([a, b]) for a, b in zip(last, own, strict=True)]
        key, ids = own[0], own[1]
        if not len(key):
            continue
        starts = np.concatenate([[True], key[1:] != key[:-1]])
        first = np.maximum.accumulate(np.where(starts, np.arange(len(key)), 0))
        last = [c[first[-1]: first[-1] + 1] for c in own]
        hit = np.flatnonzero(ids[first] != ids)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c[hit]) for c in own), *(pa.array(own[c][first[hit]]) for c in (1, 2))],
            [*_FIELDS, "other", "other_at"])


def _positions(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = W.column_bytes(batch.column(1))
            rows = []
            for lo, hi in W.chunks(offsets):
                found, first = W.shingles(W.words(data, offsets[lo: hi + 1]), size)
                found = (found >> np.uint64(32)).astype(np.uint32)  # half the bytes to shuffle
                rows += [found[a:b].tobytes() for a, b in zip(first, first[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())],
                                             ["id", "shingles"])
    return run


def _runs(places: np.ndarray, gap: int, span: int) -> list[tuple[int, int]]:
    """First and last of the places that follow each other with at most ``gap`` steps.

    Only runs that reach over ``span`` places or more are listed.
    """
    if not len(places) or places[-1] - places[0] + 1 < span:
        return []
    cuts = np.flatnonzero(places[1:] - places[:-1] > gap)
    first = [int(places[0]), *places[cuts + 1].tolist()]
    last = [*places[cuts].tolist(), int(places[-1])]
    return [(x, y) for x, y in zip(first, last, strict=True) if y - x + 1 >= span]


def _distinct(x: np.ndarray) -> np.ndarray:
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def _held(a: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values of ``a`` are among the sorted ones, of which there is at least one."""
    return ordered[np.minimum(np.searchsorted(ordered, a), len(ordered) - 1)] == a


def shared_passages(a: np.ndarray, b: np.ndarray, size: int, span: int, percent: int
                    ) -> list[tuple[int, int, int, int, float]]:
    """Verified passages of two texts, from their shingles.

    Returns begin and end of each passage in words, in both texts, and its
    similarity.
    """
    if min(len(a), len(b)) < span:
        return []
    if np.array_equal(a, b):
        return [(0, len(a) - 1 + size, 0, len(a) - 1 + size, 1.0)]
    out: list[tuple[int, int, int, int, float]] = []
    # An edit touches as many shingles as a shingle has words; two may stand side by side.
    gap = 2 * size + 1
    for x, y in _runs(np.flatnonzero(_held(a, _distinct(b))), gap, span):
        part = _distinct(a[x: y + 1])
        for u, v in _runs(np.flatnonzero(_held(b, part)), gap, span):
            other = _distinct(b[u: v + 1])
            for w, z in _runs(x + np.flatnonzero(_held(a[x: y + 1], other)), gap, span):
                mine = _distinct(a[w: z + 1])
                both = int(_held(mine, other).sum())
                share = both / (len(mine) + len(other) - both)
                if 100 * share >= percent:
                    out.append((w, z + size, u, v + size, share))
    return out


def _verify(size: int, span: int, percent: int):
    names = ["id", "other", "begin", "end", "other_begin", "other_end", "similarity"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(len(batch)):
                a, b = (np.frombuffer(batch.column(c)[i].as_buffer(), np.uint32)
                        for c in ("shingles", "shingles2"))
                x, y = batch.column("id")[i].as_py(), batch.column("other")[i].as_py()
                rows += [(x, y, *p) for p in shared_passages(a, b, size, span, percent)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], pa.float64() if k == 6 else pa.int64())
                 for k in range(7)], names)
    return run


def _unexplained(met: DataFrame, found: DataFrame, size: int) -> DataFrame:
    """(key, windows, id, at, open): windows that may share a passage with a text not yet compared.

    These are the windows of every key that has an open one, which is outside
    all verified passages, and at least two texts besides the first.
    """
    known = found.groupBy("id").agg(F.collect_set(F.struct("begin", "end")).alias("known"))
    is_open = F.expr(f"known is null or not exists(known, p -> at between p.begin and p.end - {size})")
    marked = met.join(known, "id", "left").select("key", "id", "at", is_open.alias("open"))
    keys = (marked.groupBy("key").agg(F.max(F.when(F.col("open"), F.col("id"))).alias("last"),
                                      F.min("id").alias("least"), F.count(F.lit(1)).alias("windows"))
            .where("least < last").select("key", "windows"))
    return marked.join(keys, "key")


def _shared_around(size: int, span: int, percent: int):
    """Pairs of texts in each block that share a passage around their windows."""
    def pairs(blocks: list[pa.Table]) -> pa.RecordBatch:
        found = np.array(sorted(_compare(pa.concat_tables(blocks), size, span, percent)), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in found.reshape(-1, 2).T], ["id", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0  # most blocks are small, so many are compared in one go
        for block in groups(batches, "block"):
            waiting.append(block)
            rows += len(block)
            if rows >= BLOCK_WINDOWS:
                yield pairs(waiting)
                waiting, rows = [], 0
        if waiting:
            yield pairs(waiting)
    return run


def _starts(*ordered: np.ndarray) -> np.ndarray:
    """Where the values of sorted columns change, the first place included."""
    new = np.zeros(len(ordered[0]), bool)
    new[:1] = True
    for c in ordered:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _ranges(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    sizes = end - begin
    return np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)


def _extent(row: np.ndarray, place: np.ndarray, gap: int
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row that has places: their number, how far they reach, whether they are one run."""
    begin = _starts(row)
    end = np.append(begin[1:], len(row)) - 1
    wide = np.zeros(len(place), np.int64)
    np.cumsum(place[1:] - place[:-1] > gap, out=wide[1:])
    return end - begin + 1, place[end] - place[begin] + 1, wide[end] == wide[begin]


def _may_share(own: np.ndarray, others: np.ndarray, sizes: np.ndarray, repeats: np.ndarray,
               slots: np.ndarray, size: int, span: int, percent: int) -> np.ndarray:
    """Which of the other windows may share a passage with one, by the shingles around them.

    ``others`` has the shingles of one window after the other, each with at
    least one in common; ``repeats`` tells how many of them stood there before.
    Where the common ones are a single run in both, the similarity of the
    passage is known from their number, but for repeats. ``slots`` has -1 for
    every shingle, before and after.
    """
    gap = 2 * size + 1
    need = -(-2 * percent * span // (100 + percent))
    values, slot = np.unique(own, return_inverse=True)
    slots[values] = np.arange(len(values))
    at = slots[others]
    slots[values] = -1
    hit = np.flatnonzero(at >= 0)
    row = np.repeat(np.arange(len(sizes)), sizes)[hit]
    held = np.zeros((len(sizes), len(values)), bool)
    held[row, at[hit]] = True
    number, reach, whole = _extent(*np.nonzero(held[:, slot]), gap)
    _, other_reach, other_whole = _extent(row, hit, gap)
    both = held.sum(axis=1)
    union = reach - (len(own) - len(values)) + other_reach - repeats - both
    alike = (other_reach >= span) & (100 * both >= percent * union)
    return (number >= need) & (reach >= span) & (alike | ~whole | ~other_whole)


def _compare(blocks: pa.Table, size: int, span: int, percent: int) -> set[tuple[int, int]]:
    """Match each open window to the first one of its block and a smaller id that shares a passage.

    Windows with the same shingles around them are compared as one. Two are
    only compared if they have one of the rarer shingles in common.
    """
    need = -(-2 * percent * span // (100 + percent))
    ids, block, side = (blocks[c].to_numpy() for c in ("id", "block", "side"))
    around = blocks["around"].combine_chunks().dictionary_encode()
    text = around.indices.to_numpy()
    order = np.lexsort((ids, side, text, block))
    begin = _starts(*(c[order] for c in (block, text, side)))
    least, most = ids[order][begin], ids[order][np.append(begin[1:], len(ids)) - 1]
    by_id = np.argsort(least, kind="stable")
    number = np.empty(len(ids), np.int64)  # of the surroundings, by the least id that has them
    number[order] = np.repeat(np.argsort(by_id), np.diff(begin, append=len(ids)))
    first, least, most = order[begin][by_id], least[by_id], most[by_id]
    side, block = side[first], np.unique(block[first], return_inverse=True)[1]
    shingles = [np.frombuffer(around.dictionary[t].as_buffer(), np.uint32) for t in text[first].tolist()]
    seekers: dict[int, set[int]] = {}
    is_open = blocks["open"].to_numpy()
    for k, i in zip(number[is_open].tolist(), ids[is_open].tolist(), strict=True):
        seekers.setdefault(k, set()).add(i)

    sizes = np.array([len(s) for s in shingles])
    ends, row = np.cumsum(sizes), np.repeat(np.arange(len(sizes)), sizes)
    flat = block[row].astype(np.uint64) << np.uint64(32) | np.concatenate(shingles)
    order = np.argsort(flat, kind="stable")
    begin, holders = _starts(flat[order]), row[order]
    value = np.empty(len(flat), np.int64)
    value[order] = np.repeat(np.arange(len(begin)), np.diff(begin, append=len(flat)))
    # Shingles of a single text can't be shared: after a common line, few others are left.
    common = np.minimum.reduceat(least[holders], begin) < np.maximum.reduceat(most[holders], begin)
    hit = np.flatnonzero(common[value])
    if not len(hit):
        return set()
    fit = np.zeros(len(sizes), bool)
    hits, reach, _ = _extent(row[hit], hit, 0)
    fit[row[hit][_starts(row[hit])]] = (hits >= need) & (reach >= span)
    kept = fit[holders]
    holders, held = holders[kept], value[order][kept]
    bounds = np.searchsorted(held, np.arange(len(begin) + 1))
    frequency = np.diff(bounds)
    repeats = sizes - np.bincount(holders[_starts(held, holders)], minlength=len(sizes))
    slots, met = np.full(len(begin), -1), np.zeros(len(sizes), bool)

    found: set[tuple[int, int]] = set()
    for i in sorted(k for k in seekers if fit[k]):
        own = value[ends[i] - sizes[i]: ends[i]]
        # Of ``need`` common shingles, one is among the rarest that are left without the others.
        rarest = own[np.argsort(frequency[own])[: len(own) - need + 1]]
        met[:] = False
        met[holders[_ranges(bounds[rarest], bounds[rarest + 1])]] = True
        others = np.flatnonzero(met)
        others = others[(least[others] < max(seekers[i])) & ((side[others] != side[i]) | (side[others] == 2))]
        if not len(others):
            continue
        theirs = value[_ranges(ends[others] - sizes[others], ends[others])]
        near = _may_share(own, theirs, sizes[others], repeats[others], slots, size, span, percent)
        for j in others[near].tolist():
            if shared_passages(shingles[i], shingles[j], size, span, percent):
                found.update((k, int(least[j])) for k in seekers[i] if k > least[j])
                break
    return found


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      passage_words: int = PASSAGE_WORDS, shingle_words: int = SHINGLE_WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """Passages of ``passage_words`` words or more that stand in another document too.

    Returns one row per passage found: ``id_col``, ``begin`` and ``end`` (in
    words), the document with a smaller id that has it (``other_id``,
    ``other_begin``, ``other_end``) and their ``similarity`` (Jaccard, of word
    shingles). Each passage is matched to a document that has it, not to all, so
    a passage in very many documents gives few rows for each. Documents without
    such a passage, shorter ones, null texts and rows without an id give no
    rows. Rows that share an id are not compared with each other.
    """
    span = passage_words - shingle_words + 1
    base = texts(docs, id_col, text_col).where("id is not null")

    windows = base.mapInArrow(_windows(shingle_words, span, PAIRS), "key long, id long, at int")
    met = save(windows.repartition("key").sortWithinPartitions("key", "id", "at").mapInArrow(
        _meet, "key long, id long, at int, other long, other_at int"), "met")

    def positions(ids: DataFrame) -> DataFrame:
        return save(only_ids(base, ids).mapInArrow(_positions(shingle_words),
                                                   "id long, shingles binary"), "positions")

    def verified(pairs: DataFrame, places: DataFrame) -> DataFrame:
        return save(pairs.join(places, "id").join(places.toDF("other", "shingles2"), "other")
                    .mapInArrow(_verify(shingle_words, span, percent),
                                f"id long, other long, {_PASSAGE}"), "passages")

    pairs = save(met.select("id", "other").distinct(), "pairs")
    places = positions(pairs.select("id").union(pairs.select("other")).distinct())
    found = verified(pairs, places)

    still = save(_unexplained(met, found, shingle_words), "unexplained")
    drop_saved(met)
    # As far as a passage that holds the window's place can reach.
    around = F.expr(f"substring(shingles, 4 * greatest(at - {span - 1}, 0) + 1, "
                    f"4 * (least(at, {span - 1}) + {span}))")
    blocks = pair_blocks(still.join(places, "id").select("key", "windows", "id", "open", around.alias("around")),
                         "key", F.ceil(F.col("windows") / F.lit(BLOCK_WINDOWS)), "id")
    late = save(in_groups(blocks.select("block", "id", "side", "open", "around"), "block")
                .mapInArrow(_shared_around(shingle_words, span, percent), "id long, other long")
                .distinct().join(pairs, ["id", "other"], "left_anti"), "late-pairs")
    more = verified(late, places)
    for done in (pairs, places, still, late):
        drop_saved(done)
    return found.union(more).distinct().select(
        F.col("id").alias(id_col), "begin", "end", F.col("other").alias("other_id"),
        "other_begin", "other_end", "similarity")
