"""Best-fit packing of tokenized documents into sequences of a fixed length.

Only the lengths decide how pieces fit together, and there are at most as many lengths as
tokens in a sequence. So the pieces are counted by length, the packing is planned over
those counts, and each piece then looks up its place by its length and its rank among the
pieces of that length. The plan has the same size for any number of documents.

The plan is a best-two-fit: a sequence is filled greedily with the largest pieces that
still fit; then its smallest piece gives way to two others that fit the wider gap more
tightly, if there are such.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import scratch_table, table, tokenizer_file

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
MARKER = "<|endoftext|>"  # the vocabulary's one special token, whose ID follows all others

# How the vocabulary's byte-level pre-tokenizer splits a text.
_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class Pattern(NamedTuple):
    """``count`` sequences that each hold pieces of these lengths, in this order."""

    lengths: tuple[int, ...]
    count: int


def _largest(lengths: list[int], at_most: int) -> int:
    """Index of the largest of the sorted lengths that is at most ``at_most``, or -1."""
    return bisect_right(lengths, at_most) - 1


def _best_pair(lengths: list[int], left: dict[int, int], gap: int) -> tuple[int, int]:
    """Two remaining lengths with the largest sum that is at most ``gap``, or (0, 0)."""
    best, low, high = (0, 0), 0, _largest(lengths, gap)
    while low <= high:
        a, b = lengths[low], lengths[high]
        if a + b > gap:
            high -= 1
            continue
        if a + b > sum(best) and (low != high or left[a] > 1):
            best = (b, a)
        low += 1
    return best


def plan_packing(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Pattern]:
    """Patterns that place all pieces, ``counts`` of each length from 1 to ``size``."""
    left = {n: c for n, c in counts.items() if c > 0}
    lengths = sorted(left)
    patterns = []

    def take(n: int) -> None:
        left[n] -= 1
        if not left[n]:
            lengths.remove(n)

    def give_back(n: int) -> None:
        if not left[n]:
            lengths.insert(bisect_right(lengths, n), n)
        left[n] += 1

    while lengths:
        inside, gap = [], size
        while (i := _largest(lengths, gap)) >= 0:
            inside.append(lengths[i])
            gap -= lengths[i]
            take(lengths[i])
        if gap and len(inside) > 1:
            smallest = inside[-1]
            pair = _best_pair(lengths, left, gap + smallest)
            if sum(pair) > smallest:
                give_back(smallest)
                inside.pop()
                for n in pair:
                    inside.append(n)
                    take(n)
        # The same choice holds again for as long as the pieces last.
        uses = {n: inside.count(n) for n in inside}
        again = min(left[n] // k for n, k in uses.items())
        for n, k in uses.items():
            left[n] -= again * k
            if not left[n] and n in lengths:
                lengths.remove(n)
        patterns.append(Pattern(tuple(inside), again + 1))
    return patterns


class _Places:
    """Where the pieces of each length go, by their rank among the pieces of that length."""

    def __init__(self, patterns: list[Pattern]):
        slots: dict[int, list[tuple[int, int, int]]] = {}
        first = 0
        for lengths, count in patterns:
            offset = 0
            for n in lengths:
                slots.setdefault(n, []).append((count, first, offset))
                offset += n
            first += count
        self._slots = {}
        for n, rows in slots.items():
            count, sequence, offset = np.array(rows, dtype=np.int64).T
            self._slots[n] = np.cumsum(count) - count, sequence, offset

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequences, offsets = np.empty_like(rank), np.empty_like(rank)
        for n in np.unique(length):
            mine = length == n
            start, sequence, offset = self._slots[int(n)]
            i = np.searchsorted(start, rank[mine], side="right") - 1
            sequences[mine] = sequence[i] + rank[mine] - start[i]
            offsets[mine] = offset[i]
        return sequences, offsets


_encoders: dict[str, object] = {}


def _encoder(path: str):
    """The vocabulary as a tiktoken encoding, read once in each Python process."""
    if path not in _encoders:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        _encoders[path] = tiktoken.Encoding(
            os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks,
            special_tokens={MARKER: len(ranks)})
    return _encoders[path]


def pieces_of(ids: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(start, ids) of the pieces of a document: the first takes what full pieces leave over."""
    start, end = 0, len(ids) % size or size
    while start < len(ids):
        yield start, ids[start:end]
        start, end = end, end + size


def tokenized_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of each document: doc_id, piece, start, length, ids_crc32.

    A document is its text's tokens and one end token; NULL counts as an empty text. The marker
    ``<|endoftext|>`` in a text becomes its own token, as in the vocabulary's own tokenizer.
    """
    kept = docs.select("doc_id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            rows, numbers = [], []
            for i, text in enumerate(batch.column("text")):
                tokens = encoder.encode(text.as_py() or "", allowed_special="all")
                ids = np.array([*tokens, END_OF_TEXT], dtype="<u4")
                for k, (start, piece) in enumerate(pieces_of(ids, size)):
                    rows.append(i)
                    numbers.append((k, start, len(piece), zlib.crc32(piece.tobytes())))
            k, start, length, crc = np.array(numbers, dtype=np.int64).reshape(-1, 4).T
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                "piece": k.astype(np.int32), "start": start, "length": length, "ids_crc32": crc})

    kind = kept.schema["doc_id"].dataType.simpleString()
    return kept.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def packed(pieces: DataFrame, size: int = SEQUENCE_TOKENS, groups: int = 64) -> DataFrame:
    """Append sequence_id and offset to pieces with a ``length``.

    ``pieces`` is read more than once and must give the same rows each time, as a written table
    does. A piece that fills a sequence needs no place beside others; its sequence has a negative
    ID. Other pieces of one length are ranked in ``groups`` hash groups, so that a length which
    many pieces share does not end up in one task.
    """
    full = pieces.where(F.col("length") == size).select(
        *pieces.columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    grouped = pieces.where(F.col("length") < size).withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    counts = grouped.groupBy("length", "_group").count()
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = _Places(plan_packing(totals, size))
    before = counts.select("length", "_group", (F.sum("count").over(
        Window.partitionBy("length").orderBy("_group")) - F.col("count")).alias("_before"))
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = grouped.withColumn("_rank", F.row_number().over(order)).join(
        F.broadcast(before), ["length", "_group"])  # at most size * groups rows
    ranked = ranked.select(*pieces.columns, (F.col("_before") + F.col("_rank") - 1).alias("_rank"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sequence, offset = places.find(rows["length"].to_numpy(np.int64), rows.pop("_rank").to_numpy(np.int64))
            yield rows.assign(sequence_id=sequence, offset=offset)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(place, f"{fields}, sequence_id long, offset long").unionByName(full)


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document in a sequence of at most ``size`` tokens, in as few as it can.

    Returns a row for each piece: doc_id, piece, start (tokens of the document before it),
    length, ids_crc32, sequence_id and offset. Only documents longer than a sequence are
    cut. Repeated rows are placed each on its own, and an empty table gives none. The pieces, a few numbers each, are written to the shared folder before they are
    counted, so texts are tokenized once.
    """
    path = scratch_table(docs.sparkSession, "pieces")
    tokenized_pieces(docs, vocabulary, size).write.parquet(path)
    return packed(docs.sparkSession.read.parquet(path), size)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packing of the whole ``documents`` table with the byte-level vocabulary."""
    return pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
