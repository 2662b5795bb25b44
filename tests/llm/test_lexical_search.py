"""Ranked search against a search that scores every document for every item on its own."""

from __future__ import annotations

import collections
import math
import random
import re

from tidewater.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def one_by_one(docs, items, best=20):
    counts = [(i, collections.Counter(terms(t))) for i, t in docs]
    sizes = [c.total() for _, c in counts]
    n_docs, length = sum(n > 0 for n in sizes), sum(sizes)
    df = collections.Counter(t for _, c in counts for t in c)
    asked = collections.defaultdict(list)
    for item, text in set(items):
        asked[item] += terms(text)
    out = []
    for item, words in asked.items():
        found = []
        for (doc, c), n in zip(counts, sizes):
            m = 75 + 25 * n * n_docs // length if n else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in words if c[t])
            if score > 0:
                found.append((-score, doc is not None, doc or 0, doc))
        out += [(item, r + 1, doc, -s) for r, (s, _, _, doc) in enumerate(sorted(found)[:best])]
    return out


def test_ranks_equal_a_search_item_by_item(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["the", "The", "é", "x1", f"w{rng.randrange(60)}", f"w{rng.randrange(9)}"])
    text = lambda n: rng.choice([" ", "-", ", "]).join(word() for _ in range(n))
    docs = [(i, text(rng.randrange(1, 80))) for i in range(120)]
    docs += [(500, None), (501, ""), (502, "...\n"), (None, "w1 w2 w3"), (503, text(20000)), docs[3], docs[3],
             (504, docs[3][1]), (505, "漢字 w1")]
    shared = text(12)
    items = [(i, shared + " " + text(5)) for i in range(30)] + [
        (40, "the the THE the w1"), (41, None), (42, "?!"), (43, "unknown"), (None, "w4 w5"), (44, "w1"), (44, "w1"),
        (44, "w2 w1"), (45, "漢字")]
    rows = lambda data, key: spark.createDataFrame([(*r, "x") for r in data], f"{key} long, text string, terms string")
    expected = sorted(one_by_one(docs, items), key=str)
    for block in (1024, 7):  # all items in one block, then in several
        got = lexical_search.search(rows(docs, "doc_id").repartition(5), rows(items, "item_id"), items_per_block=block)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect()), key=str) == expected


def test_items_share_partial_sums():
    items = [{t: 1 for t in range(40)} | {100 + i: 2} for i in range(10)]
    shared = lexical_search.share_sums(items)
    steps = sum(len(out) for out, _, _ in shared.levels) + len(shared.parts) - len(items)
    assert len(shared.sets) == 40 + 20 and steps <= 10  # one by one, they take 410


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert lexical_search.search(docs.limit(0), items).count() == 0
