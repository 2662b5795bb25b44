"""Quality selection by importance resampling over hashed n-grams.

Two generative models of text are counted: one over documents labelled good, one over the
whole corpus. Each gives a probability to every word and word pair, hashed into a fixed
number of buckets. Every document has the same say in them, so that one very long text does
not speak for its language. The log of their ratio, summed over a document, is its importance:
how much likelier good writing produces it than the corpus at large. Adding Gumbel noise and
keeping the top k draws a sample without replacement in proportion to importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.hashing import NOT_PUNCTUATION, PUNCTUATION, Words, _mix, word_runs
from tidewater.llm.text import bundled, scratch_table, table, unbundled

BUCKETS = 1 << 13
TARGET_ROWS = 20_000
# Documents' worth of n-grams that each bucket is taken to hold more in both models. What few
# labelled documents happen to lack counts as neutral then, not as bad.
SMOOTHING = 2.0

_DOCUMENT = 1 << 30  # what the n-grams of one document add up to; whole numbers give the same sum in any order
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _ngrams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first document, their number, buckets, documents) for runs of the texts.

    N-grams are words, word pairs and runs of punctuation.
    """
    for words in word_runs(texts, PUNCTUATION):
        h, doc = words.hashes, _documents(words)
        same = doc[:-1] == doc[1:]
        pairs = _mix(h[:-1] * _PAIR + h[1:])[same]
        yield words.first, len(words.bounds) - 1, _buckets(np.concatenate([h, pairs])), np.concatenate(
            [doc, doc[1:][same]])
    for marks in word_runs(texts, NOT_PUNCTUATION):
        yield marks.first, len(marks.bounds) - 1, _buckets(marks.hashes), _documents(marks)


def _documents(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def ngram_shares(docs: DataFrame) -> np.ndarray:
    """Share of each bucket in a document's n-grams, summed over all documents.

    Only these fixed-size sums leave the tasks.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            sizes = np.zeros(batch.num_rows, np.int64)
            runs = []
            for first, n, buckets, at in _ngrams(batch.column("text")):
                sizes[first:first + n] += np.bincount(at, minlength=n)
                runs.append((first, buckets.astype(np.uint16), at.astype(np.int32)))
            each = _DOCUMENT // np.maximum(sizes, 1)
            for first, buckets, at in runs:
                total += np.bincount(buckets, each[first + at], minlength=BUCKETS).astype(np.int64)
        at = np.flatnonzero(total)
        yield pa.record_batch({"bucket": at, "n": total[at]})

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
        F.sum(F.col("n").cast("decimal(20,0)")).alias("n")).toPandas()
    shares = np.zeros(BUCKETS)
    shares[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(float) / _DOCUMENT
    return shares


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of how often each bucket occurs in the target over how often it would in as much raw text.

    Both are drawn together by ``SMOOTHING``, which matters the less the more is expected.
    """
    expected = raw * (target.sum() / raw.sum())
    return np.log((target + SMOOTHING) / (expected + SMOOTHING))


def importance(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """Append ``log_weight``, the summed log ratio of a document's n-grams, to whole rows."""
    ratio = ratio.astype(np.float32)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros(batch.num_rows)
            for first, n, buckets, at in _ngrams(batch.column("text")):
                sums[first:first + n] += np.bincount(at, ratio[buckets], minlength=n)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                                   "log_weight": sums})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key")).mapInArrow(
        weigh, f"doc_id {kind}, text_key long, log_weight double")


def gumbel(seed: int):
    """Gumbel noise from a hash of the row, the same whenever a task runs again."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text_key"), 11) + F.lit(0.5)) / float(1 << 53)
    return -F.log(-F.log(u))


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value of a column, by counting in ever finer bins.

    Only ``bins`` counts come to the driver at a time. Values closer than a double can
    tell apart count as one.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low is not None and high > low:
        width = (high - low) / bins
        if low + width <= low:
            break
        inside = rows.where(F.col(column).between(low, high))
        at = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        counts = {r["at"]: (r["n"], r["a"], r["b"]) for r in inside.groupBy(at.alias("at")).agg(
            F.count(F.lit(1)).alias("n"), F.min(column).alias("a"), F.max(column).alias("b")).collect()}
        for i in sorted(counts, reverse=True):
            n, a, b = counts[i]
            if above + n >= k:
                low, high = a, b
                break
            above += n
        else:
            return low
    return low if low is not None else 0.0


def resampled(docs: DataFrame, labels: DataFrame, target_rows: int = TARGET_ROWS, sharpness: float = 4.0,
              seed: int = 0) -> DataFrame:
    """Judge each document: doc_id, text_key, log_weight, and ``kept`` if it is in the sample.

    The target model is counted over at most ``target_rows`` documents labelled good, the
    raw one over all. ``sharpness`` is a power of the weights, above 1 to let chance decide
    only close cases. k is the number of documents that rejection sampling would accept on
    average, the sum of all weights capped at 1: a document at least as likely under good
    writing counts in full, junk hardly at all. A text without words has weight 1. Equal
    rows share their fate, so ties at the k-th place are kept. Without a document labelled
    good all weights are 1 and everything is kept.
    """
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    good = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_rows)
    target = ngram_shares(docs.join(F.broadcast(good), "doc_id", "left_semi"))  # bounded by target_rows
    raw = ngram_shares(docs)
    ratio = log_ratio(target, raw) if target.any() else np.zeros(BUCKETS)

    path = scratch_table(docs.sparkSession, "importance")
    importance(docs, ratio).write.parquet(path)
    weights = docs.sparkSession.read.parquet(path).withColumn("drawn", F.col("log_weight") * sharpness + gumbel(seed))
    k = weights.agg(F.sum(F.exp(F.least("log_weight", F.lit(0.0))))).first()[0] or 0
    least = kth_largest(weights, "drawn", max(1, round(k)))
    return weights.withColumn("kept", F.col("drawn") >= least)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every row of ``documents``, and whether it is kept."""
    return resampled(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")).drop("text_key")


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality sample keeps, with all their own columns.

    Missing IDs and texts, texts without words, repeated rows and empty tables are treated as
    in :func:`resampled`.
    """
    judged = resampled(docs, table(spark, tables_dir, "labels"))
    kept = judged.where("kept").select("text_key").distinct()
    rows = bundled(docs, "doc_id", "text").withColumn("text_key", F.xxhash64("doc_id", "text"))
    return unbundled(rows.join(kept, "text_key", "left_semi"), docs)
