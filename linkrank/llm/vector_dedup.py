"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors with a high cosine have close values on almost every random line. Two
vectors collide on a line if one lies in the window around the other. Pairs
are counted over many lines, and those that collide on enough of them are
verified with the exact cosine. The count is chosen so that a pair at the
threshold passes it almost surely.

Any two vectors collide on some lines, so counting all pairs would be
quadratic. Therefore pairs are only counted where the vectors fall in the same
cell of a grid over a few further projections. There are several grids, with
random offsets; their number follows from the wanted recall, and the number of
projections in a grid grows with the logarithm of the table, so that cells
stay small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.common import groups, in_groups, pair_blocks, save
from linkrank.llm.components import components

COSINE = 0.95
# Chance that a pair exactly at the threshold is missed, for the grids and for the count each.
MISSED = 1e-5
LINES = 48
WINDOW = 1.6  # of a line's window, in distances at the threshold
CELL_WIDTH = 4.75  # of a grid, in the same unit
CELL_VECTORS = 250
BLOCK_VECTORS = 2000
SEED = 11


def _normal(x: float) -> float:
    return 0.5 * (1 + math.erf(x / math.sqrt(2)))


def least_collisions(lines: int = LINES, window: float = WINDOW, missed: float = MISSED) -> int:
    """The largest count that a pair at the threshold reaches with a chance of 1 - ``missed``."""
    p, below = 2 * _normal(window) - 1, 0.0
    for count in range(lines + 1):
        below += math.comb(lines, count) * p ** count * (1 - p) ** (lines - count)
        if below > missed:
            return count
    return lines


def grid_shape(rows: int, distance: float, missed: float = MISSED) -> tuple[int, int]:
    """Projections in each grid, and the number of grids, for a table of ``rows`` vectors."""
    def same_cell(width: float) -> float:  # width in units of the distance between two vectors
        return (2 * _normal(width) - 1
                - 2 / (math.sqrt(2 * math.pi) * width) * (1 - math.exp(-width * width / 2)))

    far = same_cell(CELL_WIDTH * distance / math.sqrt(2))
    depth = max(1, math.ceil(math.log(max(rows / CELL_VECTORS, 1.5)) / -math.log(far)))
    near = same_cell(CELL_WIDTH) ** depth
    return depth, math.ceil(math.log(missed) / math.log(1 - near))


@lru_cache(maxsize=8)
def _directions(size: int, number: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).standard_normal((size, number))


def _cells(vectors: np.ndarray, depth: int, grids: int, width: float) -> np.ndarray:
    """The cell of each unit vector in each grid, as one number per grid."""
    size = vectors.shape[1]
    random = np.random.default_rng([SEED + 1, size])
    place = vectors @ _directions(size, depth * grids, SEED + 2) / width
    steps = np.floor(place + random.random(depth * grids)).astype(np.int64).reshape(-1, grids, depth)
    factors = random.integers(1, 1 << 62, (grids, depth)) * 2 + 1
    return ((steps * factors).sum(axis=2) >> 32).astype(np.int32)


def _place(depth: int, grids: int, width: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            sizes = np.diff(vectors.offsets.to_numpy())
            values, starts = vectors.values.to_numpy(), vectors.offsets.to_numpy()[:-1]
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                own = values[starts[rows][:, None] + np.arange(size)]
                own = own / np.linalg.norm(own, axis=1, keepdims=True)
                cells = _cells(own, depth, grids, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows)),
                     batch.column("copies").take(pa.array(rows)),
                     pa.array([v.tobytes() for v in own], pa.binary()),
                     pa.array([c.tobytes() for c in cells], pa.binary()),
                     pa.array(cells.tolist(), pa.list_(pa.int32()))],
                    ["id", "copies", "unit", "cells", "cell"])
    return run


def _root(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _links(block: pa.Table, cosine: float, window: float, least: int
           ) -> list[tuple[int, int, int | None]]:
    """Links within a block: (id, linked rows, None), and (id, 0, id) where they join trees."""
    n = len(block)
    unit = np.frombuffer(b"".join(block["unit"].to_pylist()), np.float64).reshape(n, -1)
    lines = (unit @ _directions(unit.shape[1], LINES, SEED)).astype(np.float32)
    order = np.argsort(lines[:, 0], kind="stable")
    unit, lines = unit[order], lines[order]
    ids, copies = block["id"].to_numpy()[order], block["copies"].to_numpy()[order]
    side = block["side"].to_numpy()[order]
    cells = np.frombuffer(b"".join(block["cells"].to_pylist()), np.int32).reshape(n, -1)[order]
    grid = block["grid"][0].as_py()
    # The first line is only used to end the search early, with a window that misses nothing.
    ends = np.searchsorted(lines[:, 0], lines[:, 0] + 3 * window, "right")
    linked, parent, joined = np.zeros(n, np.int64), np.arange(n), []
    for i in range(n - 1):
        near = slice(i + 1, int(ends[i]))
        hits = (np.abs(lines[near] - lines[i]) <= window).sum(axis=1)
        found = i + 1 + np.flatnonzero(hits >= least)
        found = found[(side[found] != side[i]) | (side[i] == 2)]
        found = found[unit[found] @ unit[i] >= cosine]
        if not len(found):
            continue
        # A pair that shares an earlier grid's cell is counted there.
        first = found[np.argmax(cells[found] == cells[i], axis=1) == grid]
        linked[i] += copies[first].sum()
        linked[first] += copies[i]
        for j in found:
            a, b = _root(parent, i), _root(parent, int(j))
            if a != b:
                parent[b] = a
                joined.append((int(ids[i]), 0, int(ids[j])))
    return [(int(ids[i]), int(linked[i]), None) for i in np.flatnonzero(linked)] + joined


def _count(cosine: float, window: float, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in groups(batches, "block"):
            found = _links(block, cosine, window, least) if len(block) > 1 else []
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*found, strict=True)],
                    ["id", "linked", "other"])
    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id",
                           vector_col: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more.

    Returns one row per input row: ``id_col``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable over links, its own
    included) and ``kept`` (whether that is its own). Vectors that are null,
    empty or zero, or that hold null, NaN or infinite numbers, link with
    nothing, and so do rows without an id. Vectors of different lengths never
    link. Equal vectors are linked to each other and stand for one another, so
    their pairs are not listed. A pair at the threshold is missed with a chance
    of about 2e-5.
    """
    values = vectors[vector_col].cast("array<double>")
    rows = save(vectors.select(
        vectors[id_col].cast("long").alias("id"),
        F.when(F.exists(values, lambda x: x != 0)
               & F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))),
               values).alias("vector")), "vectors")
    usable = rows.where("vector is not null and id is not null")
    classes = save(usable.groupBy("vector").agg(F.min("id").alias("id"),
                                                F.count(F.lit(1)).alias("copies")), "distinct")
    distance = math.sqrt(2 - 2 * cosine)
    depth, grids = grid_shape(classes.count(), distance)
    placed = save(classes.select("id", "copies", "vector").mapInArrow(
        _place(depth, grids, CELL_WIDTH * distance),
        "id long, copies long, unit binary, cells binary, cell array<int>"), "cells")

    met = placed.select("id", F.posexplode("cell").alias("grid", "cell"),
                        F.octet_length("unit").alias("size")).withColumn(
                            "key", F.xxhash64("grid", "cell", "size"))
    filled = save(met.groupBy("key").agg(F.count(F.lit(1)).alias("members"))
                  .where("members > 1"), "cells")
    members = pair_blocks(met.join(filled, "key"), "key",
                          F.ceil(F.col("members") / BLOCK_VECTORS), "id")
    blocks = members.select("block", "side", "grid", "id").join(placed.drop("cell"), "id")
    found = save(in_groups(blocks, "block").mapInArrow(
        _count(cosine, WINDOW * distance, least_collisions()),
        "id long, linked long, other long"), "links")

    counts = found.groupBy("id").agg(F.sum("linked").alias("linked"))
    linked = components(found.where("other is not null").select("id", "other"))
    summary = save(classes.join(counts, "id", "left").join(linked, "id", "left")
                   .select("vector", F.coalesce("linked", F.lit(0)).alias("linked"), "copies",
                           F.coalesce("component", "id").alias("component")), "summary")
    return (rows.join(summary, "vector", "left")
            .withColumn("alone", F.col("id").isNull() | F.col("copies").isNull())
            .select(F.col("id").alias(id_col),
                    F.when(F.col("alone"), 0).otherwise(F.col("linked") + F.col("copies") - 1)
                    .cast("long").alias("n_links"),
                    F.when(F.col("alone"), F.col("id")).otherwise(F.col("component"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
