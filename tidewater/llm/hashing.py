"""Word and shingle hashes of whole Arrow batches, computed with numpy.

Texts are handled as UTF-8 bytes. A batch is cut into runs of documents of a few
megabytes, so memory stays bounded however many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RUN_BYTES = 2 << 20
STEM_BYTES = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODE = _mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# Everything but ASCII punctuation, so that its runs are the words.
NOT_PUNCTUATION = np.ones(256, dtype=bool)
NOT_PUNCTUATION[33:48] = NOT_PUNCTUATION[58:65] = NOT_PUNCTUATION[91:97] = NOT_PUNCTUATION[123:127] = False

PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[:128] = True
PUNCTUATION[48:58] = PUNCTUATION[65:91] = PUNCTUATION[97:123] = False


class Words(NamedTuple):
    """Words of the documents first, first + 1, ... of a batch."""

    first: int
    hashes: np.ndarray  # one 64-bit hash for each word, in order
    bounds: np.ndarray  # words of document i: hashes[bounds[i]:bounds[i + 1]]
    starts: np.ndarray  # byte where each word starts in its document
    ends: np.ndarray  # byte after its last
    stems: np.ndarray  # hash of its first STEM_BYTES bytes, which inflected forms share


def word_runs(texts: pa.Array, separators: np.ndarray = SPACE) -> Iterator[Words]:
    """Hash the words of every text; A to Z count as a to z, NULL as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + _RUN_BYTES, side="right")) - 1)
        j = min(j, len(texts))
        yield _hash_run(i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], separators)
        i = j


def _hash_run(first: int, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(first, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none,
                     np.zeros(0, np.uint64))
    data = _LOWER[data]
    inside = ~separators[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]  # a word ends where its document ends
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(first, np.zeros(0, np.uint64), bounds, starts, ends, np.zeros(0, np.uint64))
    lengths = ends - starts
    chars = data[inside]
    word_at = np.cumsum(lengths) - lengths
    place = np.arange(len(chars)) - np.repeat(word_at, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, dtype=np.uint64))
    codes = _BYTE_CODE[chars] * powers[place]
    hashes = _mix(np.add.reduceat(codes, word_at))
    codes[place >= STEM_BYTES] = 0
    stems = _mix(np.add.reduceat(codes, word_at) ^ _STEP)
    base = np.repeat(offsets[:-1], np.diff(bounds))
    return Words(first, hashes, bounds, starts - base, ends - base, stems)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of ``size`` words from each word on, and whether they lie in one document."""
    h = words.hashes
    out = np.zeros(len(h), dtype=np.uint64)
    for k in range(min(size, len(h))):
        out[:len(h) - k] = _mix(out[:len(h) - k] * _STEP + h[k:])
    last = np.repeat(words.bounds[1:], np.diff(words.bounds)) - size
    return out, np.arange(len(h)) <= last


def window_hashes(words: Words, size: int) -> np.ndarray:
    """Hash of ``size`` words from each word on, in a time that doesn't grow with ``size``.

    Those of the last ``size - 1`` words of all are 0; others may reach into the next document.
    """
    h = words.hashes
    out = np.zeros(len(h), dtype=np.uint64)
    if len(h) >= size:
        sums = np.zeros(len(h) + 1, dtype=np.uint64)
        np.cumsum(h * np.cumprod(np.full(len(h), _STEP, dtype=np.uint64)), out=sums[1:])
        back = np.cumprod(np.full(len(h), pow(int(_STEP), -1, 1 << 64), dtype=np.uint64))
        n = len(h) - size + 1
        out[:n] = _mix((sums[size:] - sums[:n]) * back[:n])
    return out


def sequence_hash(h: np.ndarray) -> np.uint64:
    """Hash of a whole sequence of word hashes."""
    powers = np.cumprod(np.full(len(h), _STEP, dtype=np.uint64))
    return _mix(np.array([(h * powers).sum(dtype=np.uint64) + np.uint64(len(h))], dtype=np.uint64))[0]


def shingle_sets(words: Words, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each document.

    A text of fewer than ``size`` words is one shingle, one without words has none.
    """
    out, whole = shingle_hashes(words, size)
    b = words.bounds
    for i in range(len(b) - 1):
        n = b[i + 1] - b[i]
        if n >= size:
            yield words.first + i, np.unique(out[b[i]:b[i + 1] - size + 1])
        elif n:
            yield words.first + i, np.array([sequence_hash(words.hashes[b[i]:b[i + 1]])])
        else:
            yield words.first + i, np.zeros(0, np.uint64)
