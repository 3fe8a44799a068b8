"""Shared steps: intermediate tables, numbering and walking through groups, blocks of pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.session import scratch_path
from linkrank.sources import fs

# Rows of text handed to a Python worker at once; whole texts can be long.
TEXT_BATCH_ROWS = 1000
# Ids that may be broadcast, after they were counted (about 16 MB in memory).
BROADCAST_IDS = 400_000

_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs no more than the step
    being run, and several readers of the table don't compute it again. Rows
    go to Python workers in small batches while it is written.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    rows = spark.conf.get(_BATCH)
    spark.conf.set(_BATCH, str(TEXT_BATCH_ROWS))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH, rows)
    return spark.read.schema(df.schema).parquet(path)


def drop_saved(saved: DataFrame) -> None:
    """Remove a table that ``save`` wrote, when nothing will read it any more."""
    for folder in {name.rpartition("/")[0] for name in saved.inputFiles()}:
        fs.delete_own(saved.sparkSession, folder)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id (as long) and the text (null as empty), named ``id`` and ``text``."""
    return docs.select(docs[id_col].cast("long").alias("id"),
                       F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))


def only_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``id`` is in ``ids`` (one column, ``id``, distinct).

    The ids are broadcast if a count proves them few, so that long texts
    stay where they are; else both sides are shuffled.
    """
    return df.join(few_or_shuffled(ids), "id", "left_semi")


def few_or_shuffled(rows: DataFrame) -> DataFrame:
    """Mark ``rows`` for broadcast if a count proves them few."""
    return F.broadcast(rows) if rows.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else rows


def number_in_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                     rows: int, name: str) -> DataFrame:
    """Number the rows of each group from 0, without one task per group.

    Every group is dealt into about sqrt(``rows``) parts by a hash of the
    order columns. Rows are numbered within their part and shifted by the
    sizes of the parts before it, so a group that holds most rows is spread
    over many tasks. The numbering is the same on every run if the order
    columns tell the rows apart.
    """
    parts = max(1, math.isqrt(max(rows, 1)))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = (dealt.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"))
             .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                     F.col("_part").alias("_p"),
                     F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift")))
    numbered = dealt.withColumn("_row", F.row_number().over(
        Window.partitionBy(*keys, "_part").orderBy(*order)))
    same = F.col("_part") == F.col("_p")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    return (numbered.join(shift, same)
            .withColumn(name, F.col("_shift") + F.col("_row") - 1)
            .drop("_part", "_p", "_shift", "_row", *[f"_k{i}" for i in range(len(keys))]))


def in_groups(df: DataFrame, key: str) -> DataFrame:
    """Rows brought together by the long column ``key``, for ``groups`` to walk through."""
    return df.repartition(key).sortWithinPartitions(key)


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key``, one after the other, from sorted batches.

    Cheaper than a grouped function where most groups have a few rows.
    """
    open_parts: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = batch.column(key).to_numpy()
        if not len(values):
            continue
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if open_parts and values[a] != last:
                yield pa.Table.from_batches(open_parts)
                open_parts = []
            last = values[a]
            open_parts.append(batch.slice(a, b - a))
    if open_parts:
        yield pa.Table.from_batches(open_parts)


def pair_blocks(members: DataFrame, key: str, parts: Column, *order: str) -> DataFrame:
    """Deal the members of each ``key`` to blocks so that any two of them meet once.

    A key with p parts gives p * (p + 1) / 2 blocks, one for each pair of
    parts, so no block grows with its key. ``block`` identifies the block;
    ``side`` is 2 where a part meets itself, else 0 or 1.
    """
    own = F.pmod(F.xxhash64(*order, key), F.col("_parts")).cast("int")
    return (members.withColumn("_parts", parts.cast("int")).withColumn("_own", own)
            .withColumn("_met", F.explode(F.expr("sequence(0, _parts - 1)")))
            .withColumn("block", F.xxhash64(key, F.least("_own", "_met"), F.greatest("_own", "_met")))
            .withColumn("side", F.when(F.col("_own") == F.col("_met"), 2)
                        .when(F.col("_own") < F.col("_met"), 0).otherwise(1))
            .drop("_parts", "_own", "_met"))
