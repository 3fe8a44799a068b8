"""Exactly-once micro-batch tables for Structured Streaming ``foreachBatch`` sinks.

A :class:`BatchTable` stores each micro-batch's rows under
``<path>/batch_id=<n>/``. Writing a batch replaces only its own folder, so
when a stopped query replays its last, uncommitted batch (same id, same
input) the rewrite leaves the table as if the batch had run once. Reading
"everything before batch n" lets a batch drop rows, files or keys that
earlier batches already stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.sources import fs


class BatchTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _all(self) -> DataFrame:
        if not fs.exists(self.spark, self.path):
            return self.spark.createDataFrame(
                [], T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())]))
        return self.spark.read.schema(
            T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        ).parquet(self.path)

    def before(self, batch_id: int) -> DataFrame:
        """Rows written by batches with a smaller id (all committed)."""
        return self._all().where(F.col("batch_id") < F.lit(batch_id)).drop("batch_id")

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.select(*[f.name for f in self.schema.fields])
         .write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}"))

    def read(self) -> DataFrame:
        return self._all().drop("batch_id")


def run_available(spark: SparkSession, landing: str, schema: T.StructType, checkpoint: str,
                  process: Callable[[DataFrame, int], None],
                  files_per_batch: int | None = None) -> None:
    """Process every file landed so far, then stop.

    All of them make one batch, so that a backlog of many files costs one
    comparison with the stored rows instead of one for each file.
    ``files_per_batch`` cuts it into smaller batches, oldest files first.

    Progress lives in ``checkpoint``: a later call with the same checkpoint
    continues with the files that arrived since, and a batch cut short by a
    stop is replayed with the same id.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (reader.parquet(landing).writeStream.foreachBatch(lambda df, bid: process(df, int(bid)))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
