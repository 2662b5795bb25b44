"""Packing, sharding and the trained models: exact accounts of rows, and held-out accuracy."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from tidewater.llm import packing, quality, sharding, toxicity
from tidewater.llm.text import tokenizer_file

ODD = [(1, None), (2, ""), (3, "short text"), (4, "word " * 3000), (5, "word " * 3000), (5, "word " * 3000),
       (None, "no id"), (7, "<|endoftext|> é 漢字 \n\n  x"), (8, "a <|endoftext|> b<|endoftext|>")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, "x") for r in ODD], "doc_id long, text string, piece string")


def test_pieces_are_the_tokenizers_ids(spark, odd):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    got = packing.pack_documents(odd, tokenizer_file("byte_bpe_50k.tiktoken")).toPandas()
    expected = []
    for doc_id, text in ODD:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        expected += [(-1 if doc_id is None else doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                     for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert sorted(map(tuple, got.fillna({"doc_id": -1})[columns].astype(int).to_numpy().tolist())) == sorted(expected)
    check_sequences(got)
    assert packing.pack_documents(odd.where("false"), tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0


def check_sequences(got, size=1024):
    got = got.sort_values(["sequence_id", "offset"])
    by = got.groupby("sequence_id").length
    assert (got.offset == by.cumsum() - got.length).all() and by.sum().max() <= size


@pytest.mark.parametrize("seed", range(5))
def test_plans_place_every_piece_once(seed):
    rng = random.Random(seed)
    counts = {rng.randrange(1, 65): rng.randrange(1, 200) for _ in range(40)}
    placed: dict[int, int] = {}
    patterns = packing.plan_packing(counts, 64)
    for lengths, n in patterns:
        assert sum(lengths) <= 64
        for x in lengths:
            placed[x] = placed.get(x, 0) + n
    assert placed == counts
    # No packing needs fewer sequences than this.
    least = max(sum(k * v for k, v in counts.items()) / 64, sum(v for k, v in counts.items() if k > 32))
    assert sum(p.count for p in patterns) <= 11 / 9 * least + 1


def test_two_pieces_replace_the_smallest_where_they_fit_better():
    # Greedy takes 6 and 3 of 10; 2 and 2 fill the gap behind 6 completely.
    assert packing.plan_packing({6: 1, 3: 1, 2: 2}, 10)[0] == packing.Pattern((6, 2, 2), 1)


def test_shards_are_even_and_complete(spark, odd):
    many = odd.crossJoin(spark.range(77).select("id")).drop("id")
    got = sharding.shuffled_shards(many, 16, bucket_bytes=100_000).toPandas()
    assert len(got) == 77 * len(ODD)
    sizes = got.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert len(sizes) == 16 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["count"]).all() and (
        sizes["nunique"] == sizes["count"]).all()
    assert (got.groupby("doc_id", dropna=False).shard.nunique() > 10).all()
    assert sharding.shuffled_shards(odd.where("false")).count() == 0


def test_fisher_yates_is_a_uniform_permutation():
    seen = {tuple(sharding.fisher_yates(3, s)) for s in range(200)}
    assert len(seen) == 6 and all(sorted(p) == [0, 1, 2] for p in seen)


def writing(rng, bad: str | None = None, words: int = 60) -> str:
    """Made-up text, with one of the words that the test's labels go by."""
    out = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(9)}" for _ in range(words)]
    if bad:
        out[rng.randrange(words)] = bad
    return " ".join(out)


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(0)
    rows = [(i, writing(rng, rng.choice(["nasty", "awful"]) if i % 5 == 0 else None), int(i % 5 == 0), None)
            for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    labels = docs.select("doc_id", "toxic")
    got = toxicity.toxicity(docs, labels).toPandas()
    assert len(got) == len(rows)
    assert all(h == (zlib.crc32(str(i).encode()) % 4 == 2) for i, h in zip(got.doc_id, got.held_out))
    held = got[got.held_out]
    assert (held.predicted == (held.doc_id % 5 == 0)).mean() > 0.98
    odd = spark.createDataFrame([(1, None), (None, ""), (3, "x" * 9999)], "doc_id long, text string")
    assert toxicity.toxicity(odd, labels).where("score BETWEEN 0 AND 1").count() == 3
    assert toxicity.toxicity(odd, labels.where("false")).where("score = 0.5").count() == 3


def test_quality_keeps_good_writing(spark):
    rng = random.Random(1)
    rows = [(i, writing(rng) if i % 6 else "### " * rng.randrange(5, 80), int(i % 6 > 0), "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, drawn string")
    labels = docs.where("doc_id % 3 = 1 OR doc_id % 12 = 0").select("doc_id", "quality")
    got = quality.resampled(docs, labels).toPandas()
    assert len(got) == len(rows)
    good = got.doc_id % 6 > 0
    assert got.kept[good].mean() > 0.98 and got.kept[~good].mean() < 0.02
    odd = spark.createDataFrame([(1, None), (None, ""), (3, "x" * 9999), (3, "x" * 9999)], "doc_id long, text string")
    assert quality.resampled(odd, labels.where("false")).where("kept").count() == 4
    assert quality.resampled(odd.where("false"), labels).count() == 0


def test_kth_largest(spark):
    values = [float(i % 50) for i in range(500)] + [1e9, -1e9]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(values, reverse=True)
    for k in (1, 2, 11, 250, 502):
        assert quality.kth_largest(rows, "v", k, bins=16) == ordered[k - 1]
