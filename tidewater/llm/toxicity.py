"""Toxicity scores from a sparse logistic model over hashed words.

Features are the words of a text, their first letters, its word pairs and its pairs with one
word left out between them, each hashed into a fixed table. The model is trained with
FTRL-proximal: every weight has its own learning rate, and the L1 term keeps weights at zero
until the labels speak for them. What is left is small enough to send to every task,
whatever the size of the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.hashing import PUNCTUATION, Words, _mix, word_runs
from tidewater.llm.text import table

BUCKETS = 1 << 20
TRAINING_ROWS = 12_000
THRESHOLD = 0.3

_PAIR, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def feature_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, document) of every word, word stem, word pair and skip pair of a run of documents."""
    h, size = words.hashes, np.diff(words.bounds)
    doc = np.repeat(np.arange(len(size)), size)
    buckets, docs = [h, words.stems], [doc, doc]
    for gap, salt in ((1, _PAIR), (2, _SKIP)):
        if len(h) > gap:
            same = doc[:-gap] == doc[gap:]
            buckets.append(_mix(h[:-gap] * salt + h[gap:])[same])
            docs.append(doc[gap:][same])
    return (np.concatenate(buckets) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(docs)


class FtrlProximal:
    """Logistic regression on sets of active features, trained one example at a time."""

    def __init__(self, size: int = BUCKETS, alpha: float = 1.0, beta: float = 1.0,
                 l1: float = 3.0, l2: float = 0.1):
        self.z, self.n = np.zeros(size + 1), np.zeros(size + 1)  # the last one is the intercept
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        rate = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return np.where(np.abs(z) > self.l1, -(z - np.sign(z) * self.l1) / rate, 0.0)

    def learn(self, active: np.ndarray, label: int) -> None:
        at = np.append(active, len(self.z) - 1)
        w = self.weights(at)
        g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g

    def sparse(self) -> tuple[np.ndarray, np.ndarray, float]:
        """Buckets with a weight, their weights, and the intercept."""
        w = self.weights(slice(None))
        at = np.flatnonzero(w[:-1])
        return at, w[at], float(w[-1])


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 4, seed: int = 0) -> FtrlProximal:
    """Fit the model to labelled texts, in a new random order in each epoch."""
    examples = []
    for words in word_runs(texts, PUNCTUATION):
        buckets, docs = feature_buckets(words)
        order = np.argsort(docs, kind="stable")
        cuts = np.searchsorted(docs[order], np.arange(1, len(words.bounds) - 1))
        examples += [np.unique(x).astype(np.int32) for x in np.split(buckets[order], cuts)]
    model, rng = FtrlProximal(), np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            model.learn(examples[i], int(labels[i]))
    return model


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """At most ``rows`` labelled texts, the first by a hash of their ID: (text, toxic)."""
    picked = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # Bounded by ``rows``, so it can go to every task.
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")


def fitted(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Sparse weights learned in one task from a bounded sample of (text, toxic)."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = pa.Table.from_batches(batches, schema=pa.schema([("text", pa.string()), ("toxic", pa.int32())]))
        if not len(seen):
            return
        at, w, intercept = train(seen["text"], seen["toxic"].to_numpy()).sparse()
        yield pa.record_batch({"at": np.append(at, -1), "weight": np.append(w, intercept)})

    rows = sample.repartition(1).mapInArrow(fit, "at long, weight double").toPandas().sort_values("at")
    if rows.empty:
        return np.zeros(0, np.int64), np.zeros(0), 0.0
    return rows["at"].to_numpy()[1:], rows["weight"].to_numpy()[1:], float(rows["weight"].iloc[0])


def scored(docs: DataFrame, weights: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """doc_id and score of every row; a text without words gets the intercept's score."""
    at, values, intercept = weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(BUCKETS, np.float32)
        dense[at] = values
        for batch in batches:
            sums = np.full(batch.num_rows, intercept)
            for words in word_runs(batch.column("text"), PUNCTUATION):
                buckets, docs_at = feature_buckets(words)
                hit = np.flatnonzero(dense[buckets])
                # A feature counts once in a document, as in training.
                pairs = np.unique(docs_at[hit] * BUCKETS + buckets[hit])
                np.add.at(sums, words.first + pairs // BUCKETS, dense[pairs % BUCKETS])
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "score": 1 / (1 + np.exp(-np.clip(sums, -30, 30)))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all IDs, by checksum, whose labels are kept for measuring the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every text: doc_id, held_out, score and predicted (1 from ``threshold`` on).

    The model learns from at most ``TRAINING_ROWS`` labelled rows that aren't held out. A
    NULL text counts as empty. Without any labels every score is 0.5. Other columns of
    ``docs`` are left out, and repeated rows stay.
    """
    model = fitted(training_sample(docs, labels.where(~is_held_out(F.col("doc_id")))))
    return scored(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from ``labels``."""
    return toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
