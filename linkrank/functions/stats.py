"""Distributed building blocks for ordered statistics.

* ``broadcast_if_small`` broadcasts a small side only after counting it.
* ``with_global_position`` numbers rows of a total order without moving the
  data into one task: range-partition, sort each partition, then add each
  partition's offset from a table of per-partition counts (one row per
  partition, so its size is bounded by the partition count).
* ``exact_quantiles`` finds linearly interpolated percentiles per group. Equal
  values are counted first, then running counts over the distinct values give
  the order statistics, so neither a large group nor a very common value is
  gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a side that may be broadcast after it has been counted.
BROADCAST_ROW_LIMIT = 500_000

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it small, else leave it.

    Callers pass small aggregated sides (one row per group, per partition or
    per file). Beyond the limit the join falls back to a shuffle join, which
    adaptive execution can still split when a key is skewed.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def reliable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder, cutting its lineage.

    The rows are cached first: writing a checkpoint runs its own job, which
    would otherwise compute them a second time.
    """
    from pyspark import StorageLevel

    from linkrank.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in the given total order.

    The order must be total (break ties explicitly) for positions to be
    reproducible. Cost: one range shuffle and one checkpoint of the rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order)
               .sortWithinPartitions(*order)
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = reliable(ordered)
    part = F.shiftright(F.col("_mid"), _ROW_BITS).alias("_part")
    counts = ordered.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"),
    )
    mask = (1 << _ROW_BITS) - 1
    return (ordered.withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(mask)) + 1)
            .drop("_part", "_offset", "_mid"))


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, value, copies): how often each non-null value stands in each group.

    Copies are added up in each task before the shuffle, so a value that most
    rows hold costs one row per task.
    """
    return (df.where(F.col(value).isNotNull()).groupBy(*keys, value)
            .agg(F.count(F.lit(1)).alias("copies")))


def with_places(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add ``before``, the smaller values of the group, and ``total``, all its values.

    ``counts`` comes from :func:`value_counts`. It is range-partitioned and
    saved; running counts are taken within partitions and shifted by those of
    the partitions before.
    """
    keys = list(keys)
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(value).asc()]
    dealt = reliable(counts.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    earlier = (Window.unboundedPreceding, -1)
    parts = dealt.groupBy(*keys, "_part").agg(F.sum("copies").alias("_n")).select(
        F.struct(*keys).alias("_group"), F.col("_part").alias("_p"),
        F.coalesce(F.sum("_n").over(group.orderBy("_part").rowsBetween(*earlier)), F.lit(0))
        .alias("_shift"),
        F.sum("_n").over(group).alias("total"))
    within = Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(*earlier)
    # Structs with null fields are equal, so groups with a null key are found too.
    return (dealt.withColumn("_own", F.coalesce(F.sum("copies").over(within), F.lit(0)))
            .join(parts, (F.struct(*keys) == F.col("_group")) & (F.col("_part") == F.col("_p")))
            .select(*keys, value, "copies", (F.col("_own") + F.col("_shift")).alias("before"),
                    "total"))


def quantiles_of_places(places: DataFrame, keys: Sequence[str], value: str,
                        probs: dict[str, float]) -> DataFrame:
    """Percentiles per group from the rows of :func:`with_places`; see :func:`exact_quantiles`."""
    def value_at(place: Column) -> Column:
        here = (F.col("before") <= place) & (place < F.col("before") + F.col("copies"))
        return F.max(F.when(here, F.col(value)))

    at = {name: (F.col("total") - 1) * F.lit(float(p)) for name, p in probs.items()}
    found = places.groupBy(*keys, "total").agg(
        *[value_at(F.floor(h)).alias(f"_lo_{name}") for name, h in at.items()],
        *[value_at(F.ceil(h)).alias(f"_hi_{name}") for name, h in at.items()])
    return found.select(*keys, F.col("total").alias("n"), *[
        (F.col(f"_lo_{name}") + (F.col(f"_hi_{name}") - F.col(f"_lo_{name}")) * (h - F.floor(h)))
        .alias(name) for name, h in at.items()])


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """Linearly interpolated percentiles of ``value`` per group of ``keys``.

    For n sorted values the p-th percentile sits at position (n - 1) * p,
    counted from 0, interpolating between its two neighbours. Null values are
    ignored. Returns one row per group: keys, n, then one column per entry of
    ``probs`` (output name to fraction).
    """
    return quantiles_of_places(with_places(value_counts(df, keys, value), keys, value),
                               keys, value, probs)
