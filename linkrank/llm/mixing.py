"""Mixing sources to target weights, in words, with whole documents.

Every source gets a target number of words. The whole copies of the source
that fit are taken, and for the remaining budget documents are chosen by their
exact length: each length first gives its proportional share, and bounded
knapsack dynamic programming closes what is left. Which documents of a length
are taken follows from a seeded hash, so a rerun takes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.common import number_in_groups, save

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
SEED = 17
# The dynamic programme fills the words of this many of the longest documents, in at most so many
# steps; where these are more than a word long, it runs again on what they leave.
LONGEST_DOCUMENTS = 4
STEPS = 1 << 18


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """Target words of each source, from one row (source, source_size) per source.

    Sources in the order of their names' code points, null last, get the
    weights in turn. The targets add up to ``share`` times all words. None
    exceeds ``most`` times its source's words; what is cut goes to the others
    by weight. So the target is the smaller of that limit and ``level`` times
    the weight, and the level follows from the sources sorted by the level at
    which they reach their limit.
    """
    n = len(weights)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(n)) + 1).cast("int"))
    rows = (sizes.withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * float(most))
            .withColumn("reached", F.col("limit") / F.col("weight")))
    order = Window.orderBy("reached", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (rows.withColumn("level", level)
            .withColumn("place", F.row_number().over(order))
            .withColumn("level", F.min(F.when(F.col("reached") >= F.col("level"),
                                              F.struct("place", "level"))).over(everything)["level"])
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit"))
                    .alias("target")))


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come to ``budget``.

    The sum is exact if the last documents can be combined to it, else the
    closest below it that they reach. What is filled by combining is at least
    as much as the few longest documents hold, so none of these blocks a fit.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.array([int(c) * budget // total for c in counts.tolist()], np.int64)
    left = budget - int((taken * lengths).sum())
    order = np.argsort(-lengths, kind="stable")
    room = LONGEST_DOCUMENTS * int(lengths.max())
    for i in order:  # long documents first, until combining can close the rest
        more = min(int(counts[i] - taken[i]), max(left - room, 0) // max(int(lengths[i]), 1))
        taken[i] += more
        left -= more * int(lengths[i])
    while left > 0:
        step = -(-left // STEPS)
        more = _combine(-(-lengths // step), counts - taken, left // step, order)
        words = int((more * lengths).sum())
        taken += more
        left -= words
        if step == 1 or not words:
            break
    for i in order:  # rounding to steps may have left out a document that fits
        more = min(int(counts[i] - taken[i]), left // max(int(lengths[i]), 1))
        taken[i] += more
        left -= more * int(lengths[i])
    return taken


def _combine(lengths: np.ndarray, spare: np.ndarray, budget: int, order: np.ndarray) -> np.ndarray:
    """Bounded knapsack: documents of each length whose sum is the largest up to ``budget``."""
    taken = np.zeros(len(lengths), np.int64)
    reached = np.zeros(budget + 1, dtype=bool)
    reached[0] = True
    item_of = np.full(budget + 1, -1, np.int64)  # the item that first reached a sum
    items: list[tuple[int, int]] = []
    for i in order:
        length = int(lengths[i])
        left = min(int(spare[i]), budget // length) if length else 0
        copies = 1
        while left and not reached[budget]:  # 1, 2, 4, ... copies make every number up to spare
            some = min(copies, left)
            left, copies = left - some, copies * 2
            words = some * length
            new = np.zeros_like(reached)
            new[words:] = reached[:-words] & ~reached[words:]
            item_of[new] = len(items)
            reached |= new
            items.append((int(i), some))
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, some = items[item_of[at]]
        taken[i] += some
        at -= some * int(lengths[i])
    return taken


def _fit_source(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("size")
    source_size, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
    whole = int(target // source_size) if source_size else 1
    rest = round(target - whole * source_size)
    fitted = fit_lengths(group["size"].to_numpy(np.int64), group["documents"].to_numpy(np.int64), rest)
    return group[["source", "size", "source_size", "target"]].assign(whole=whole, partly=fitted)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                most: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """How often a mix of the sources takes each document.

    A document's size is its number of words, runs of characters other than
    ASCII white space; a null text has none. Returns one row per input row:
    ``id_col``, ``size``, ``source_size``, ``target`` (its source's target in
    words), ``copies`` (how often it is taken, at most ``most``) and ``taken``
    (size times copies). Rows without a source are a source of their own.
    Repeated rows are documents of their own. An empty table gives no rows.
    """
    sized = save(docs.select(
        docs[id_col].cast("long").alias("id"), docs[source_col].cast("string").alias("source"),
        F.coalesce(F.regexp_count(docs[text_col].cast("string"), F.lit(r"[^\x20\x09-\x0D]+")),
                   F.lit(0)).cast("long").alias("size")), "sizes")
    lengths = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents"))
    targets = source_targets(
        lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size")),
        weights, share, most)
    same_source = lengths["source"].eqNullSafe(targets["source"])
    plan = save(lengths.join(targets, same_source).drop(targets["source"])
                .groupBy("source").applyInPandas(
                    _fit_source, "source string, size long, source_size long, target double, "
                                 "whole long, partly long"), "plan").withColumnsRenamed(
                                     {"source": "of_source", "size": "of_size"})
    ranked = number_in_groups(sized, ["source", "size"],
                              [F.xxhash64(F.lit(seed), F.col("id")), F.col("id")],
                              sized.count(), "rank")
    return (ranked.join(plan, F.col("source").eqNullSafe(F.col("of_source"))
                        & (F.col("size") == F.col("of_size")))
            .withColumn("copies", F.col("whole") + (F.col("rank") < F.col("partly")).cast("long"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mixed(docs: DataFrame, id_col: str = "doc_id", **options: object) -> DataFrame:
    """The rows of ``docs``, all columns, each as often as the mix takes it.

    ``options`` are those of ``mix_sources``. Rows that share an id are taken
    equally often.
    """
    copies = save(mix_sources(docs, id_col, **options).groupBy(F.col(id_col).alias("mixed_id"))
                  .agg(F.max("copies").cast("int").alias("copies")).where("copies > 0"), "copies")
    rows = docs.select(F.struct("*").alias("row"))
    return (rows.join(copies, F.col(f"row.{id_col}").eqNullSafe(F.col("mixed_id")))
            .select("row", F.explode(F.expr("sequence(1, copies)"))).select("row.*"))
