"""Ranked lexical search of a whole corpus for many items at once.

Items have many terms in common, so their scores are not added up one by one. Terms that
occur in exactly the same items form one shared set, and sets that several items use
together are joined pair by pair into a graph of partial sums. For each document every
partial sum is computed once, and all items that lead to it in the graph use it.

Documents are read in two passes: the first writes their terms and counts to the shared
folder, the second scores them. Items are taken in blocks, so a task holds the graph of
one block and the best documents so far, whatever the number of documents or items.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.hashing import PUNCTUATION, word_runs
from tidewater.llm.text import scratch_table, table

BEST = 20
ITEMS_PER_BLOCK = 1024

_NO_ID = -(1 << 63)
_CELLS = 1 << 20  # partial sums held at a time
_INDEX = "id long, n long, terms array<long>, counts array<int>"
_FOUND = "item int, doc_id long, score long"


def term_index(texts: DataFrame) -> DataFrame:
    """Number of terms, distinct term hashes and their counts for each row (id, text).

    Terms are runs of digits, letters and non-ASCII characters; A to Z count as a to z.
    NULL and empty texts have none.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_runs(batch.column("text"), PUNCTUATION):
                n = np.diff(words.bounds)
                row = np.repeat(np.arange(len(n)), n)
                order = np.lexsort((words.hashes, row))
                row, term = row[order], words.hashes[order].view(np.int64)
                first = np.flatnonzero(np.diff(term, prepend=0) | np.diff(row, prepend=-1))
                ends = np.searchsorted(row[first], np.arange(len(n) + 1)).astype(np.int32)
                counts = np.diff(first, append=len(row)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(words.first, len(n)), pa.array(n.astype(np.int64)),
                     pa.ListArray.from_arrays(ends, term[first]), pa.ListArray.from_arrays(ends, counts)],
                    ["id", "n", "terms", "counts"])

    return texts.select("id", "text").mapInArrow(index, _INDEX)


class SharedSums(NamedTuple):
    """How the items' scores are added up.

    The values of terms are added to the first partial sums; each step then adds two partial
    sums, level by level; each item adds up the few that are left for it.
    """

    terms: np.ndarray  # sorted term hashes
    first_set: np.ndarray  # sets that take term i: sets[first_set[i]:first_set[i + 1]]
    sets: np.ndarray
    size: int  # number of partial sums
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # (sum, left, right)
    parts: np.ndarray  # partial sums of item i: parts[first_part[i]:first_part[i + 1]]
    first_part: np.ndarray


def share_sums(items: list[dict[int, int]]) -> SharedSums:
    """Find the term sets that items share; each item maps its terms to their counts, and has some.

    The second occurrence of a term in an item counts as a term of its own, so that items
    which repeat it still share the first one.
    """
    holders = defaultdict(list)
    for i, counts in enumerate(items):
        for term, count in counts.items():
            for k in range(count):
                holders[term, k].append(i)
    number: dict[tuple[int, ...], int] = {}
    takes = sorted((term, number.setdefault(tuple(who), len(number))) for (term, _), who in holders.items())
    of_item: list[list[int]] = [[] for _ in items]
    for who, s in number.items():
        for i in who:
            of_item[i].append(s)

    size, depth, steps = len(number), [0] * len(number), defaultdict(list)
    while True:
        uses = Counter(s for sums in of_item for s in sums)
        for sums in of_item:
            sums.sort(key=lambda s: (-uses[s], s))  # those used most often stand side by side
        pairs = Counter(p for sums in of_item for p in zip(sums, sums[1:]))
        joined: dict[tuple[int, int], int] = {}
        for i, sums in enumerate(of_item):
            out, at = [], 0
            while at < len(sums):
                pair = tuple(sums[at:at + 2])
                if pairs[pair] > 1:
                    if pair not in joined:
                        joined[pair] = size
                        depth.append(1 + max(depth[pair[0]], depth[pair[1]]))
                        steps[depth[size]].append((size, *pair))
                        size += 1
                    out.append(joined[pair])
                    at += 2
                else:
                    out.append(sums[at])
                    at += 1
            of_item[i] = out
        if not joined:
            break

    terms, first_set = np.unique(np.array([t for t, _ in takes], dtype=np.int64), return_index=True)
    return SharedSums(
        terms, np.append(first_set, len(takes)), np.array([s for _, s in takes]), size,
        [tuple(np.array(steps[d]).T) for d in sorted(steps)],
        np.concatenate(of_item), np.cumsum([0, *map(len, of_item)]))


def _best_of(index: DataFrame, shared: SharedSums, weights: np.ndarray, documents: int, length: int,
             best: int) -> DataFrame:
    """The ``best`` documents of each task for each item."""
    most = max(1, _CELLS // shared.size)

    def scores(ids: np.ndarray, n: np.ndarray, row: np.ndarray, term: np.ndarray, tf: np.ndarray) -> np.ndarray:
        at = np.searchsorted(shared.terms, term).clip(max=len(shared.terms) - 1)
        known = shared.terms[at] == term
        at, row, tf = at[known], row[known], tf[known].astype(np.int64)
        m = 75 + 25 * n * documents // length
        value = weights[at] * (1_000_000_000 * tf // (1000 * tf + 12 * m[row]))
        times = shared.first_set[at + 1] - shared.first_set[at]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        sets = shared.sets[np.repeat(shared.first_set[at], times) + nth]
        sums = np.zeros((shared.size, len(ids)), dtype=np.int64)
        np.add.at(sums.reshape(-1), sets * len(ids) + np.repeat(row, times), np.repeat(value, times))
        for out, left, right in shared.levels:
            sums[out] = sums[left] + sums[right]
        return np.add.reduceat(sums[shared.parts], shared.first_part[:-1], axis=0)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((3, 0), dtype=np.int64)  # item, document, score
        least = np.ones(len(shared.first_part) - 1, dtype=np.int64)

        def prune(found: np.ndarray) -> np.ndarray:
            item, doc, score = found = found[:, np.lexsort((found[1], -found[2], found[0]))]
            rank = np.arange(len(item)) - np.searchsorted(item, item)
            last = rank == best - 1
            least[item[last]] = score[last]
            return found[:, rank < best]

        for batch in batches:
            ids, n = (batch.column(c).to_numpy() for c in ("id", "n"))
            terms, counts = batch.column("terms"), batch.column("counts")
            ends = terms.offsets.to_numpy()
            for a in range(0, len(ids), most):
                b = min(a + most, len(ids))
                row = np.repeat(np.arange(b - a), np.diff(ends[a:b + 1]))
                inside = slice(ends[a], ends[b])
                score = scores(ids[a:b], n[a:b], row, terms.values.to_numpy()[inside],
                               counts.values.to_numpy()[inside])
                item, doc = np.nonzero(score >= least[:, None])
                kept = np.concatenate([kept, [item, ids[a:b][doc], score[item, doc]]], axis=1)
                if kept.shape[1] > 2 * best * len(least):
                    kept = prune(kept)
        kept = prune(kept)
        yield pa.RecordBatch.from_arrays(
            [pa.array(kept[0].astype(np.int32)), pa.array(kept[1]), pa.array(kept[2])], ["item", "doc_id", "score"])

    return index.mapInArrow(search, _FOUND)


def search(docs: DataFrame, items: DataFrame, best: int = BEST, items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """Rank ``docs`` (doc_id, text) for each of ``items`` (item_id, text): item_id, rank, doc_id, score.

    A document's score adds up, over the item's terms, the term's weight (higher for terms
    in few documents) times a share that grows with its count in the document and shrinks
    with the document's length. Only documents with a score above 0 are listed, ``best`` of
    them at most. Equal scores are ranked by ``doc_id``, a NULL ID first; repeated rows are
    ranked one after another. Items of one ID are searched together, repeated rows once. Items
    or documents without terms appear nowhere, and other columns are left out.
    """
    spark = docs.sparkSession
    path = scratch_table(spark, "term-index")
    term_index(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), "text")) \
        .where("n > 0").write.parquet(path)
    index = spark.read.parquet(path)
    documents, length = index.agg(F.count("n"), F.sum("n")).first()

    asked = term_index(items.select(F.coalesce(F.col("item_id").cast("long"), F.lit(_NO_ID)).alias("id"), "text")
                       .distinct())
    asked = (asked.select("id", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
             .groupBy("id", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("count")))
    held = index.select(F.explode("terms").alias("term")).join(asked.select("term").distinct(), "term") \
        .groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    path = scratch_table(spark, "searched-items")
    asked.join(held, "term").write.parquet(path)
    asked = spark.read.parquet(path)
    blocks = math.ceil(asked.select("id").distinct().count() / items_per_block)

    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        of_item, df = defaultdict(dict), {}
        for r in rows:
            of_item[r["id"]][r["term"]], df[r["term"]] = r["count"], r["df"]
        if not of_item:
            continue
        shared = share_sums(list(of_item.values()))
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1)))
                            for t in shared.terms.tolist()], dtype=np.int64)
        ids = F.array(*[F.lit(i) for i in of_item])
        found = found.unionByName(_best_of(index, shared, weights, documents, length, best)
                                  .select(F.get(ids, "item").alias("item_id"), "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    known = lambda c: F.nullif(F.col(c), F.lit(_NO_ID)).alias(c)
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select(known("item_id"), "rank", known("doc_id"), "score"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that are most like each item of the ``benchmark`` table."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
