"""Passages that repeat across documents, found by chaining shared seeds.

Seeds are runs of ``SEED`` words whose hash is the smallest among their neighbours, so equal
passages have equal seeds. Every seed links its documents to the first one that has it;
copies of a passage thus give one pair each, not one for every two of them. The matches of a
pair that keep their order in both documents are chained, with a cost for gaps, through a
Fenwick tree. Each chain is then aligned word by word and extended at its ends, and counts if
it covers enough words that are mostly the same.

The parts of a passage may also occur in other, earlier documents, which its seeds then lead
to. So where a text is made of repeated seeds but is not yet covered, all runs of the least
length are looked up as a whole; this finds every passage that an earlier document has word
for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.hashing import SPACE, shingle_hashes, window_hashes, word_runs
from tidewater.llm.text import bundled, scratch_table, table, unbundled

SEED = 8
NEIGHBOURS = 12  # an equal run of SEED + NEIGHBOURS - 1 words always shares a seed
PASSAGE_WORDS = 50
SAME_SHARE = 0.8

_GAP_COST = 0.1  # per word that a gap has in either document
_APART = 2 * NEIGHBOURS  # seeds of a text, and its ends, are less than this apart
_REACH = 2 * (SEED + NEIGHBOURS)  # words beyond a chain that its alignment looks at


def _thinned(keys: np.ndarray, docs: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Which places to keep where one key recurs in a document within ``width`` words, over and over.

    The first and the last of them stay, and one for each ``width`` words between.
    """
    order = np.lexsort((at, docs, keys))
    keys, docs, at = keys[order], docs[order], at[order]
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (np.diff(keys) != 0) | (np.diff(docs) != 0) | (np.diff(at) >= width)
    begin = np.flatnonzero(new[:-1])
    step = (at - np.repeat(at[begin], np.diff(np.append(begin, len(at))))) // width
    keep = new[:-1] | new[1:]
    keep[1:] |= np.diff(step) != 0
    out = np.zeros(len(at), bool)
    out[order[keep]] = True
    return out


def seeds(docs: DataFrame) -> DataFrame:
    """The seeds of every text: seed, doc_id and the seed's first word."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_runs(batch.column("text"), SPACE):
                spans, whole = shingle_hashes(words, SEED)
                spans = np.where(whole, spans, np.iinfo(np.uint64).max)
                picked = np.zeros(len(spans), bool)
                n = len(spans) - NEIGHBOURS + 1
                if n > 0:
                    windows = np.lib.stride_tricks.sliding_window_view(spans, NEIGHBOURS)
                    picked[np.arange(n) + windows.argmin(axis=1)] = True
                picked &= whole
                doc = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
                picked = np.flatnonzero(picked)
                picked = picked[_thinned(spans[picked], doc[picked], picked, NEIGHBOURS)]
                doc = doc[picked]
                at = picked - words.bounds[doc]
                yield pa.record_batch({
                    "seed": spans[picked].astype(np.int64),
                    "doc_id": batch.column("doc_id").take(pa.array(doc + words.first)), "at": at.astype(np.int32)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(
        find, f"seed long, doc_id {kind}, at int")


def matches(found: DataFrame) -> DataFrame:
    """Documents with seeds that others have: doc_id, first_id and the seeds' places in both.

    ``first_id`` is the first document with the seeds, which may be the document itself.
    """
    spread = found.repartition("seed")
    first = spread.groupBy("seed").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("_last")).where("first.doc_id <> _last")
    pairs = spread.join(first, "seed")
    return pairs.groupBy("doc_id", F.col("first.doc_id").alias("first_id")).agg(
        F.sort_array(F.collect_list(F.struct("at", F.col("first.at").alias("first_at")))).alias("places"))


class _HighestBefore:
    """Fenwick tree: the best (score, index) among the places before one."""

    def __init__(self, size: int):
        self._best = [(-np.inf, -1)] * (size + 1)

    def put(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        while place < len(self._best):
            if value > self._best[place]:
                self._best[place] = value
            place += place & -place

    def get(self, place: int) -> tuple[float, int]:
        best = (-np.inf, -1)
        while place:
            best = max(best, self._best[place])
            place -= place & -place
        return best


def _anchors(at: np.ndarray, first_at: np.ndarray) -> np.ndarray:
    """Seeds merged where they follow each other at the same distance: (at, first_at, words)."""
    order = np.lexsort((at, at - first_at))
    at, first_at = at[order], first_at[order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at - first_at) != 0) | (np.diff(at) > SEED + NEIGHBOURS)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(at)) - 1
    out = np.stack([at[begin], first_at[begin], at[end] - at[begin] + SEED], axis=1)
    return out[np.lexsort((out[:, 1], out[:, 0]))]


def chains(at: np.ndarray, first_at: np.ndarray) -> list[np.ndarray]:
    """Chains of anchors in order in both documents, the best one first; each anchor in one chain.

    A chain scores its anchors' words less the cost of the gaps. An anchor may begin up to
    a seed before the one before it ends.
    """
    anchors = _anchors(at, first_at)
    rank = {v: i for i, v in enumerate(np.unique(anchors[:, 1]).tolist())}
    tree = _HighestBefore(len(rank))
    score, before = np.zeros(len(anchors)), np.full(len(anchors), -1)
    waiting: list[int] = []
    for i, (a, b, n) in enumerate(anchors.tolist()):
        # Anchors at the same place can't follow each other.
        while waiting and anchors[waiting[0], 0] < a:
            j = waiting.pop(0)
            ends = anchors[j, 0] + anchors[j, 1] + 2 * anchors[j, 2]
            tree.put(rank[int(anchors[j, 1])], (score[j] + _GAP_COST * ends, j))
        best, j = tree.get(rank[b])
        gain = best - _GAP_COST * (a + b)
        if j >= 0:
            overlap = max(0, int(anchors[j, 0] + anchors[j, 2]) - a, int(anchors[j, 1] + anchors[j, 2]) - b)
            gain -= overlap
        score[i], before[i] = (n + gain, j) if gain > 0 else (n, -1)
        waiting.append(i)
    out, used = [], np.zeros(len(anchors), bool)
    for i in np.argsort(-score, kind="stable").tolist():
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = int(before[i])
        if chain:
            out.append(anchors[chain[::-1]])
    return out


def chained(pairs: DataFrame) -> DataFrame:
    """A row for each chain: doc_id, first_id, the words it spans in both, and its anchors."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, anchors = [], []
            places = batch.column("places")
            flat, bounds = places.flatten(), places.offsets.to_numpy()
            at, first_at = flat.field("at").to_numpy(), flat.field("first_at").to_numpy()
            bounds = bounds - bounds[0]
            for i in range(batch.num_rows):
                own = slice(bounds[i], bounds[i + 1])
                for chain in chains(at[own], first_at[own]):
                    rows.append(i)
                    anchors.append(chain)
            spans = np.array([(c[0, 0], c[-1, 0] + c[-1, 2], c[0, 1], c[-1, 1] + c[-1, 2]) for c in anchors],
                             dtype=np.int32).reshape(-1, 4).T
            ids = pa.array(rows, pa.int64())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(ids), "first_id": batch.column("first_id").take(ids),
                **dict(zip(("begin", "end", "first_begin", "first_end"), spans)),
                "anchors": pa.array([c.ravel().astype(np.int32) for c in anchors], pa.list_(pa.int32()))})

    kind = pairs.schema["doc_id"].dataType.simpleString()
    return pairs.mapInArrow(link, f"doc_id {kind}, first_id {kind}, begin int, end int, first_begin int, "
                                  "first_end int, anchors array<int>")


def slices(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Word hashes of the wanted runs of words: doc_id, begin, end and ``words``.

    ``begin`` and ``end`` may lie outside the text; ``words`` then starts at its first word.
    """
    asked = wanted.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans").to_pylist()
            for words in word_runs(batch.column("text"), SPACE):
                rows, begin, end, hashes = [], [], [], []
                for i in range(len(words.bounds) - 1):
                    own = words.hashes[words.bounds[i]:words.bounds[i + 1]].astype(np.int32)
                    for s in spans[words.first + i]:
                        rows.append(words.first + i)
                        begin.append(s["begin"])
                        end.append(s["end"])
                        hashes.append(own[max(0, s["begin"]):s["end"]])
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    "begin": pa.array(begin, pa.int32()), "end": pa.array(end, pa.int32()),
                    "words": pa.array(hashes, pa.list_(pa.int32()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    one = docs.select("doc_id", "text").join(asked, "doc_id")
    return one.mapInArrow(cut, f"doc_id {kind}, begin int, end int, words array<int>").dropDuplicates(
        ["doc_id", "begin", "end"])


def _extend(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """(words, same words) by which a chain's end grows along two texts, until too few agree."""
    n = min(len(a), len(b))
    if not n:
        return 0, 0
    same = a[:n] == b[:n]
    score = np.cumsum(np.where(same, 1, -2))
    best = int(score.argmax())
    return (best + 1, int(same[:best + 1].sum())) if score[best] > 0 else (0, 0)


def _shared_in_order(a: np.ndarray, b: np.ndarray) -> int:
    """Words of the longest common subsequence of two short gaps."""
    row = np.zeros(len(b) + 1, np.int64)
    for x in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == x)))
    return int(row[-1])


def align(anchors: np.ndarray, own: np.ndarray, own_from: int, first: np.ndarray, first_from: int
          ) -> tuple[int, int, int]:
    """(begin, end, same words) of a chain after alignment, in words of its document."""
    a0, b0, _ = anchors[0]
    grown, same = _extend(own[:a0 - own_from][::-1], first[:b0 - first_from][::-1])
    begin, end, first_end = int(a0) - grown, int(a0), int(b0)
    for a, b, n in anchors.tolist():
        same += _shared_in_order(own[end - own_from:max(a, end) - own_from],
                                 first[first_end - first_from:max(b, first_end) - first_from])
        fresh = max(0, a + n - max(a, end))
        x, y = own[a + n - fresh - own_from:a + n - own_from], first[b + n - fresh - first_from:b + n - first_from]
        same += int((x == y).sum())
        end, first_end = max(end, a + n), max(first_end, b + n)
    grown, more = _extend(own[end - own_from:], first[first_end - first_from:])
    return begin, end + grown, same + more


def _inside(begin: np.ndarray, end: np.ndarray, least: int, n: int) -> np.ndarray:
    """Which of ``n`` places begin a run of ``least`` words that lies in one of the spans."""
    long = end - begin >= least
    edges = np.bincount(begin[long], minlength=n + 1) - np.bincount(end[long] - least + 1, minlength=n + 1)
    return np.cumsum(edges)[:n] > 0


def equal_runs(docs: DataFrame, matched: DataFrame, known: DataFrame, least: int) -> DataFrame:
    """Runs of at least ``least`` words that an earlier document has word for word, outside known passages.

    ``matched`` is that of :func:`matches`. Only where seeds that others have follow each other
    can a whole run be repeated. The columns are those of :func:`repeated_passages`.
    """
    places = matched.groupBy("doc_id").agg(F.flatten(F.collect_list("places.at")).alias("_places"))
    spans = known.groupBy("doc_id").agg(
        F.collect_list("begin").alias("_begins"), F.collect_list("end").alias("_ends"))
    rows = docs.select("doc_id", "text").join(places, "doc_id").join(spans, "doc_id", "left")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_runs(batch.column("text"), SPACE):
                n, total = len(words.bounds) - 1, len(words.hashes)

                def listed(name: str) -> tuple[np.ndarray, np.ndarray]:
                    """The documents and values of a list column."""
                    own = batch.column(name).slice(words.first, n)
                    sizes = own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                    return np.repeat(np.arange(n), sizes), own.flatten().to_numpy().astype(np.int64)

                doc, at = listed("_places")
                at = at + words.bounds[doc]
                here = at < words.bounds[doc + 1]  # rows that share an ID may differ in length
                order = np.lexsort((at[here], doc[here]))
                doc, at = doc[here][order], at[here][order]
                new = np.ones(len(at) + 1, bool)
                new[1:-1] = (np.diff(doc) != 0) | (np.diff(at) > _APART)
                begin, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
                repeated = _inside(np.maximum(at[begin] - _APART, words.bounds[doc[begin]]),
                                   np.minimum(at[last] + SEED + _APART, words.bounds[doc[last] + 1]), least, total)
                doc, begin = listed("_begins")
                covered = _inside(begin + words.bounds[doc], np.minimum(
                    listed("_ends")[1] + words.bounds[doc], words.bounds[doc + 1]), least, total)

                at = np.flatnonzero(repeated)
                hashes = window_hashes(words, least)[at]
                doc = np.searchsorted(words.bounds, at, side="right") - 1
                keep = _thinned(hashes, doc, at, least // 2)
                at, hashes, doc = at[keep], hashes[keep], doc[keep]
                yield pa.record_batch({
                    "run": hashes.astype(np.int64),
                    "doc_id": batch.column("doc_id").take(pa.array(doc + words.first)),
                    "at": pa.array((at - words.bounds[doc]).astype(np.int32), mask=covered[at])})

    kind = docs.schema["doc_id"].dataType.simpleString()
    spread = rows.mapInArrow(find, f"run long, doc_id {kind}, at int").repartition("run")
    first = spread.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("_last")).where(
        "first_id <> _last")
    found = spread.where("at IS NOT NULL").join(first, "run").where("doc_id <> first_id")

    # Runs that overlap are one passage.
    in_order = Window.partitionBy("doc_id", "first_id").orderBy("at")
    begins = F.coalesce(F.col("at") - F.lag("at").over(in_order) >= least, F.lit(True))
    passages = found.withColumn("_new", begins.cast("int")).withColumn("_passage", F.sum("_new").over(in_order)).groupBy(
        "doc_id", "first_id", "_passage").agg(F.min("at").alias("begin"), (F.max("at") + least).alias("end"))
    return passages.select("doc_id", "begin", "end", "first_id", (F.col("end") - F.col("begin")).alias("same"))


def repeated_passages(docs: DataFrame, least: int = PASSAGE_WORDS, share: float = SAME_SHARE) -> DataFrame:
    """Passages of at least ``least`` words that an earlier document has too.

    Returns doc_id, begin and end (its words from ``begin`` up to before ``end``), first_id
    (the earlier document by doc_id) and same (words that agree, at least ``share`` of all).
    Words are what white space separates; A to Z count as a to z. Rows with a NULL ID or
    text have no passages, and repeats inside one document are not looked for. Rows that
    share a doc_id count as one document.
    """
    spark = docs.sparkSession
    path = scratch_table(spark, "matches")
    matches(seeds(docs)).write.parquet(path)
    matched = spark.read.parquet(path)
    path = scratch_table(spark, "chains")
    chained(matched.where("doc_id <> first_id")).write.parquet(path)
    found = spark.read.parquet(path)
    own = found.select("doc_id", (F.col("begin") - _REACH).alias("begin"), (F.col("end") + _REACH).alias("end"))
    theirs = found.select(F.col("first_id").alias("doc_id"), (F.col("first_begin") - _REACH).alias("begin"),
                          (F.col("first_end") + _REACH).alias("end"))
    path = scratch_table(spark, "slices")
    slices(docs, own.unionByName(theirs)).write.parquet(path)
    words = spark.read.parquet(path)

    def side(of: str, begin: str, end: str, name: str) -> DataFrame:
        return words.select(F.col("doc_id").alias(of), (F.col("begin") + _REACH).alias(begin),
                            (F.col("end") - _REACH).alias(end), F.col("words").alias(name))

    both = found.join(side("doc_id", "begin", "end", "own"), ["doc_id", "begin", "end"]).join(
        side("first_id", "first_begin", "first_end", "first"), ["first_id", "first_begin", "first_end"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = lambda name: batch.column(name)
            out = []
            for i in range(batch.num_rows):
                whole = [np.asarray(column(c)[i].values) for c in ("anchors", "own", "first")]
                out.append(align(whole[0].reshape(-1, 3), whole[1], max(0, column("begin")[i].as_py() - _REACH),
                                 whole[2], max(0, column("first_begin")[i].as_py() - _REACH)))
            begin, end, same = np.array(out, dtype=np.int32).reshape(-1, 3).T
            yield pa.record_batch({"doc_id": column("doc_id"), "begin": begin, "end": end,
                                   "first_id": column("first_id"), "same": same})

    kind = docs.schema["doc_id"].dataType.simpleString()
    judged = both.select("doc_id", "begin", "first_id", "first_begin", "anchors", "own", "first").mapInArrow(
        judge, f"doc_id {kind}, begin int, end int, first_id {kind}, same int")
    length = F.col("end") - F.col("begin")
    path = scratch_table(spark, "passages")
    judged.where((length >= least) & (F.col("same") >= share * length)).write.parquet(path)
    aligned = spark.read.parquet(path)
    return aligned.unionByName(equal_runs(docs, matched, aligned, least))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Documents without the given runs of words; what has no words left then is dropped.

    All other rows stay as they are, also those without an ID, text or words.
    """
    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    own = bundled(docs, "doc_id", "text")
    rows = own.join(spans, "doc_id", "left").select(*own.columns, "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            spans = batch.column("spans").to_pylist()
            touched = np.array([i for i, s in enumerate(spans) if s], dtype=np.int64)
            kept = np.ones(batch.num_rows, bool)
            for words in word_runs(batch.column("text").take(pa.array(touched)), SPACE):
                for k in range(len(words.bounds) - 1):
                    i, own = touched[words.first + k], slice(words.bounds[k], words.bounds[k + 1])
                    texts[i], kept[i] = _cut(texts[i], spans[i], words.starts[own], words.ends[own])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()),
                                   "row": batch.column("row")}).filter(pa.array(kept))

    return unbundled(rows.mapInArrow(cut, own.schema), docs)


def _cut(text: str, spans: list[dict], starts: np.ndarray, ends: np.ndarray) -> tuple[str, bool]:
    """A text without some runs of words, and whether any word is left."""
    gone = np.zeros(len(starts) + 1, np.int64)
    for s in spans:
        gone[s["begin"]] += 1
        gone[min(s["end"], len(starts))] -= 1
    gone = np.cumsum(gone)[:-1] > 0
    data, parts, at = text.encode(), [], 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    for first, stop in zip(edges[::2].tolist(), edges[1::2].tolist()):
        parts.append(data[at:starts[first]])
        at = int(starts[stop]) if stop < len(starts) else int(ends[-1])
    return b"".join([*parts, data[at:]]).decode(), not gone.all()


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table."""
    return repeated_passages(table(spark, tables_dir, "documents"))


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has, with all their own columns.

    ``n_chars`` is brought up to date. Odd rows are treated as in :func:`without_passages`.
    """
    shorter = without_passages(docs, repeated_passages(docs))
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shorter
