"""The corpus pipeline over a small folder of tables, with extra columns."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from linkrank.llm import exact_dedup, near_dedup

EXTRA = ("lost_id", "lost_text", "again_id", "kept", "component_id", "id", "copy")


def test_stages_run_in_order_and_keep_their_columns(spark, data_dir, scratch, monkeypatch):
    small = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{small}/documents.parquet").withColumns(
        {name: F.lit("extra") for name in EXTRA})
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{small}/labels.parquet").write.parquet(f"{scratch}/labels.parquet")

    results = {}
    stages = [(name, lambda *given, name=name, stage=stage: results.setdefault(name, stage(*given)))
              for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = corpus_pipeline.run(spark, scratch)

    *before, mixed = [results[name] for name in ("toxicity", "exact dedup", "near dedup", "source mix")]
    assert all(df.columns == docs.columns for df in (*before, mixed))
    counts = [docs.count(), *(df.count() for df in before)]
    assert counts == sorted(counts, reverse=True) and counts[1] > counts[0] / 2
    unique = before[1]
    assert unique.count() == unique.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert near_dedup.near_duplicates(before[2]).where("not kept").count() == 0
    places = defaultdict(list)
    for r in packed.collect():
        places[r.sequence_id].append((r.offset, r.length))
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in mixed.select("doc_id").collect()}
    for parts in places.values():
        assert sum(n for _, n in parts) <= 2048
        assert sorted(a for a, _ in parts) == [sum(n for b, n in parts if b < a) for a, _ in sorted(parts)]


def test_copies_go_although_columns_have_internal_names(spark):
    rows = [(1, "same text", "a"), (2, "same text", "b"), (2, "same text", "b"), (3, "other", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lost_id string")
    docs = docs.withColumn("again_id", F.lit(1)).withColumn("lost_text", F.lit(2))
    assert sorted(r.doc_id for r in exact_dedup.without_copies(docs).collect()) == [2, 3]
