"""Toxicity scores by a factorization machine over hashed terms.

Besides a weight, every term has a short vector, and the product of two terms'
vectors adds to the score when both occur.  The model so learns combinations, such
as an insult with the name of a group, that terms weighed alone miss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwatch.llm.folds import in_fold
from roomwatch.llm.hashing import PUNCTUATION, word_hashes
from roomwatch.sources.tables import read_table

TERM_BITS = 18
FACTORS = 4
# Labelled documents that the model is fitted on at most.
TRAINING_DOCUMENTS = 20_000
ROUNDS = 80
LEARNING_RATE = 0.05
WEIGHT_PENALTY = 1e-4
# A term must occur in so many training documents to carry weight.
LEAST_DOCUMENTS = 10


@dataclass(frozen=True)
class FactorizationMachine:
    """Bias, term weights and term vectors; its size does not depend on the data."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of the label for texts with the given distinct terms."""
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        n = len(bounds) - 1
        z = self.bias + np.bincount(owner, self.weights[terms], n)
        for factor in self.vectors:
            v = factor[terms]
            z += (np.bincount(owner, v, n) ** 2 - np.bincount(owner, v * v, n)) / 2
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def term_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashed terms, with the bounds between texts."""
    hashes, bounds = word_hashes(texts, PUNCTUATION)
    terms = (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    both = np.unique(owner << TERM_BITS | terms)
    return both & ((1 << TERM_BITS) - 1), np.searchsorted(both >> TERM_BITS, np.arange(len(texts) + 1))


def fit(terms: np.ndarray, bounds: np.ndarray, labels: np.ndarray, seed: int = 1) -> FactorizationMachine:
    """Fit by gradient descent with Adam's step sizes on all rows at once.

    Labels of one kind only give a constant score; so do none, one below one half.
    """
    size, n = 1 << TERM_BITS, len(labels)
    share = (labels.sum() + 0.5) / (n + 2)
    bias = float(np.log(share / (1 - share)))
    if not n or labels.min() == labels.max():
        return FactorizationMachine(bias, np.zeros(size, np.float32), np.zeros((FACTORS, size), np.float32))
    owner = np.repeat(np.arange(n), np.diff(bounds))
    common = np.bincount(terms, minlength=size) >= LEAST_DOCUMENTS
    owner, terms = owner[common[terms]], terms[common[terms]]
    used, at = np.unique(terms, return_inverse=True)
    rows = np.random.default_rng(seed).normal(0, 0.01, (FACTORS + 1, len(used)))
    rows[0] = 0
    mean, spread, offset, offset_mean, offset_spread = np.zeros_like(rows), np.zeros_like(rows), bias, 0.0, 0.0
    for turn in range(1, ROUNDS + 1):
        sums = np.array([np.bincount(owner, r[at], n) for r in rows])
        squares = np.bincount(owner, (rows[1:] ** 2).sum(axis=0)[at], n)
        z = offset + sums[0] + ((sums[1:] ** 2).sum(axis=0) - squares) / 2
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / n
        plain = np.bincount(at, error[owner], len(used))
        gradient = np.array([plain, *(np.bincount(at, (error * s)[owner], len(used)) - plain * r
                                      for s, r in zip(sums[1:], rows[1:], strict=True))]) + WEIGHT_PENALTY * rows
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient ** 2
        offset_mean, offset_spread = 0.9 * offset_mean + 0.1 * error.sum(), 0.999 * offset_spread + 0.001 * error.sum() ** 2
        step = LEARNING_RATE * np.sqrt(1 - 0.999 ** turn) / (1 - 0.9 ** turn)
        rows -= step * mean / (np.sqrt(spread) + 1e-8)
        offset -= step * offset_mean / (np.sqrt(offset_spread) + 1e-8)
    full = np.zeros((FACTORS + 1, size), np.float32)
    full[:, used] = rows
    return FactorizationMachine(float(offset), full[0], full[1:])


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, bounds = term_sets(batch.column(1))
        sets = [t.astype(np.int32).tobytes() for t in np.split(terms, bounds[1:-1])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["toxic", "terms"])


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> FactorizationMachine:
    """Fit on the labelled documents, or on ``limit`` of them picked by a hash of the id.

    Rows without an id or a label are left out.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limit))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int"), "text")
            .mapInArrow(_term_rows, "toxic int, terms binary").toArrow())
    sets = [np.frombuffer(t.as_py(), np.int32) for t in rows.column("terms")]
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    terms = np.concatenate(sets).astype(np.int64) if sets else np.zeros(0, np.int64)
    return fit(terms, bounds, rows.column("toxic").to_numpy().astype(np.float64))


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """All columns of ``docs``, with ``score`` from 0 to 1 for its ``text``.

    Null and empty texts get the score of a text without known terms.  A column
    that is already named ``score`` is replaced.
    """
    kept = docs.drop("score")
    text = kept.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights, model.vectors))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = FactorizationMachine(*shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                scores = machine.scores(*term_sets(batch.column(text)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    from pyspark.sql.types import DoubleType, StructType
    return kept.mapInArrow(run, StructType([*kept.schema.fields]).add("score", DoubleType()))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose score stays below ``threshold``, with their own columns."""
    renamed = docs.withColumnRenamed("score", "_own_score")
    kept = score(renamed, train(docs, labels)).where(F.col("score") < threshold).drop("score")
    return kept.withColumnRenamed("_own_score", "score").select(*docs.columns)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is; one label in five is held out for testing."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, data_dir, "labels").where(~in_fold("doc_id", 5, 0)))
    return score(docs, model).select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
