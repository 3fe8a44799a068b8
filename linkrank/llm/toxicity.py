"""Toxicity of documents, learned from document labels by multiple-instance learning.

A document is a bag of sentences. Each sentence gets a probability from a
linear model of its words' spellings, or 0 if none of them speaks for toxicity,
so a clean text stays clean at any length. The document's score is the noisy-or
of its sentences: the probability that at least one of them is toxic. Only
documents carry labels, yet the gradient of the noisy-or moves the sentences
that explain a label, so the model also tells which sentences are to blame.

A word is seen as itself and as its first 3, 4, 5 and 6 letters, so unseen
forms of a known stem are recognised in any language.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.common import only_ids, save, texts

# Labelled documents of each label that the model is fitted on, at most.
SAMPLE_PER_LABEL = 2500
THRESHOLD = 0.7
BUCKETS = 1 << 18
PREFIXES = (3, 4, 5, 6)
STEPS = 300
# Words whose features a worker remembers.
REMEMBERED_WORDS = 100_000

_SENTENCE_END = re.compile(r"[.!?。！？]+\s+|\n+")
_BLAMED = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
_WORD = re.compile(r"[^\W\d_]+")


class Model(NamedTuple):
    weights: np.ndarray  # float32, one per bucket
    bias: float


def sentences(text: str) -> list[tuple[int, int]]:
    """Start and end of each sentence; together they cover the text."""
    cuts = [0, *(m.end() for m in _SENTENCE_END.finditer(text)), len(text)]
    return [(a, b) for a, b in zip(cuts, cuts[1:], strict=False) if a < b]


def features(word: str) -> list[int]:
    """Buckets of a lower-case word and of its beginnings."""
    found = [zlib.crc32(word.encode()) % BUCKETS]
    found += [zlib.crc32(f"{word[:n]}*".encode()) % BUCKETS for n in PREFIXES if len(word) >= n]
    return found


def sentence_features(text: str, known: dict[str, list[int]]) -> list[list[int]]:
    """The distinct features of each sentence; ``known`` remembers those of words."""
    found = []
    for a, b in sentences(text):
        own: set[int] = set()
        for word in _WORD.findall(text[a:b].lower()):
            if word not in known:
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                known[word] = features(word)
            own.update(known[word])
        found.append([*own])
    return found


def fit(document: np.ndarray, sentence: np.ndarray, x: np.ndarray, labels: np.ndarray) -> Model:
    """Fit the sentence model so that the noisy-or of each document explains its label.

    ``document`` has the document of each sentence, ``sentence`` and ``x`` the
    sentence and the bucket of each feature. A feature never speaks for a
    sentence being clean, and a sentence without features is clean. Both labels
    weigh the same.
    """
    doc_of, s, y, n = document, sentence, labels.astype(np.float64), len(document)
    if not len(x) or not 0 < y.sum() < len(y):
        return Model(np.zeros(BUCKETS, np.float32), -8.0)  # nothing to learn from: all clean
    weights, bias = np.zeros(BUCKETS), -8.0
    squares, bias_square = np.full(BUCKETS, 1e-8), 1e-8
    cost = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    suspect = np.bincount(s, minlength=n) > 0
    for _ in range(STEPS):
        z = bias + np.bincount(s, weights[x], n)
        p = suspect / (1 + np.exp(-np.clip(z, -30, 30)))
        none = np.exp(np.bincount(doc_of, np.log1p(-np.minimum(p, 1 - 1e-12)), len(y)))
        pull = np.where(y > 0, -none / np.maximum(1 - none, 1e-9), 1.0) * cost
        g = p * pull[doc_of]
        slope = np.bincount(x, g[s], BUCKETS) + 1e-6 * weights
        squares += slope ** 2
        weights = np.maximum(weights - 1.0 * slope / np.sqrt(squares), 0)
        bias_square += g.sum() ** 2
        bias -= 0.3 * g.sum() / np.sqrt(bias_square)
    return Model(weights.astype(np.float32), float(bias))


class Scorer:
    """Scores texts with a model; remembers what each word adds to its sentence."""

    def __init__(self, model: Model):
        self.model = model
        self.known: dict[str, tuple[int, ...]] = {}
        self.live = set(np.flatnonzero(model.weights).tolist())

    def _features(self, word: str) -> tuple[int, ...]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        found = self.known[word] = tuple(f for f in features(word) if f in self.live)
        return found

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's probability, and its sentences likelier toxic than not."""
        weights, bias, known = self.model.weights, self.model.bias, self.known
        clean, blamed = 0.0, []
        for a, b in sentences(text):
            own: set[int] = set()
            for word in _WORD.findall(text[a:b].lower()):
                found = known.get(word)
                own.update(self._features(word) if found is None else found)
            if not own:
                continue
            z = bias + sum(float(weights[f]) for f in own)
            clean -= np.logaddexp(0.0, z)
            if z > 0:
                blamed.append((a, b, float(1 / (1 + np.exp(-z)))))
        return float(-np.expm1(clean)), blamed


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, list[int]] = {}
    for batch in batches:
        bags = [sentence_features(t, known) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(bags, pa.list_(pa.list_(pa.int32())))],
            ["label", "bag"])


def _only(kept: np.ndarray):
    """Leave only the features in ``kept``, so that little is left to fit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bag = batch.column("bag")
            inner = bag.flatten()
            values = inner.flatten().to_numpy()
            use = np.isin(values, kept)
            before = np.concatenate([[0], np.cumsum(use)])
            ends = before[inner.offsets.to_numpy() - inner.offsets[0].as_py()]
            offsets = bag.offsets.to_numpy() - bag.offsets[0].as_py()
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array(values[use])))], ["label", "bag"])
    return run


def evidence(bags: DataFrame) -> np.ndarray:
    """Features that stand out in toxic documents: far more often than chance gives.

    A feature needs three documents at least, and four standard deviations.
    """
    total = bags.agg(F.avg("label")).first()[0] or 0.0
    counts = (bags.select("label", F.explode(F.array_distinct(F.flatten("bag"))).alias("feature"))
              .groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")))
    spread = F.sqrt(F.col("n") * (total * (1 - total)))
    found = counts.where((F.col("n") >= 3)
                         & (F.col("toxic") - F.col("n") * total - 0.5 > 4 * spread))
    return np.array([r[0] for r in found.select("feature").collect()], np.int32)


def _scores(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            found = [scorer.score(t) for t in batch.column(1).to_pylist()]
            blamed = [[{"begin": a, "end": b, "score": p} for a, b, p in x] for _, x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p for p, _ in found], pa.float64()),
                 pa.array(blamed, _BLAMED)], ["id", "score", "sentences"])
    return run


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", per_label: int = SAMPLE_PER_LABEL) -> Model:
    """Fit a model on at most ``per_label`` documents of each label, with their whole texts."""
    sample = save(training_sample(labels, id_col, label_col, per_label), "sample")
    rows = (only_ids(texts(docs, id_col, text_col), sample.select("id"))
            .join(F.broadcast(sample), "id").select("label", "text"))
    bags = save(rows.mapInArrow(_bags, "label int, bag array<array<int>>"), "bags")
    found = evidence(bags)
    few = bags.mapInArrow(_only(found), "label int, bag array<array<int>>").toArrow()
    bag = few["bag"].combine_chunks()
    per_document = np.diff(bag.offsets.to_numpy())
    inner = bag.flatten()
    per_sentence = np.diff(inner.offsets.to_numpy())
    return fit(np.repeat(np.arange(len(per_document)), per_document),
               np.repeat(np.arange(len(per_sentence)), per_sentence),
               inner.flatten().to_numpy(), few["label"].to_numpy())


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "toxic", per_label: int = SAMPLE_PER_LABEL,
             threshold: float = THRESHOLD) -> DataFrame:
    """Score every document with a model learned from the labelled ones.

    Returns one row per input row: ``id_col``, ``score`` (0 to 1, the
    probability that a sentence is toxic), ``predicted`` (1 from ``threshold``
    on) and ``sentences`` (begin, end and score of each sentence that is
    likelier toxic than not). Null and empty texts have no sentences and score
    0. Labels other than 0 and 1 are ignored; with none of one kind, every
    document counts as clean. An empty table gives no rows.
    """
    model = train(docs, labels, id_col, text_col, label_col, per_label)
    scored = save(texts(docs, id_col, text_col).mapInArrow(
        _scores(model), "id long, score double, "
                        "sentences array<struct<begin: int, end: int, score: double>>"), "scores")
    return (scored
            .select(F.col("id").alias(id_col), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted"), "sentences"))


def without_toxic(docs: DataFrame, labels: DataFrame, text_col: str = "text",
                  threshold: float = THRESHOLD, **learning: str | int) -> DataFrame:
    """The rows of ``docs``, all columns, whose score stays below ``threshold``."""
    model = train(docs, labels, text_col=text_col, **learning)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            clean = [scorer.score(t or "")[0] < threshold
                     for t in batch.column(text_col).to_pylist()]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return save(docs.mapInArrow(run, docs.schema), "clean")


def training_sample(labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic",
                    per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """At most ``per_label`` ids of each label, the same ones on every run."""
    known = labels.select(F.col(id_col).cast("long").alias("id"),
                          F.col(label_col).cast("int").alias("label")).where(
                              "id is not null and label in (0, 1)")
    known = known.groupBy("id").agg(F.max("label").alias("label"))
    order = [F.xxhash64("id"), F.col("id")]
    return known.where("label = 1").orderBy(*order).limit(per_label).union(
        known.where("label = 0").orderBy(*order).limit(per_label))
