"""Training-data operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from tidewater.llm import decontamination, fingerprints, html_text, near_duplicates, passages, url_rules

DOCS = "doc_id long, text string, source string, key long, words string, block int"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up(n: int, seed: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}é" if rng.random() < 0.1 else f"W{rng.randrange(vocabulary)}"
                    for _ in range(n))


def documents(spark, texts):
    """A documents table with columns whose names the operators use inside."""
    rows = [(i, t, "s", 1, "x", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def odd_texts():
    base, shared = made_up(120, 1), made_up(60, 2)
    edited = base.split()
    edited[50] = "other"
    return [None, "", "  \n", "one", "one two three", "one two three", base, base, " ".join(edited),
            made_up(40, 3) + "\n" + shared + " " + made_up(40, 4), made_up(30, 5) + " " + shared,
            "the " * 300, made_up(6000, 6), "x" * 5000, "!!! ??? ..."]


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, odd_texts())


def alphanumeric(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def test_contamination_equals_a_search_for_every_window(spark, odd):
    texts = odd_texts()
    items = [("b", " ".join(texts[9].split()[35:80])), ("a", texts[6]), ("short", "two Three"), ("none", None),
             ("blank", "..."), (None, "the the the the"), ("a", "one")]
    windows = collections.defaultdict(set)
    for item, text in items:
        w = alphanumeric(text)
        size = min(13, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            windows[tuple(w[i:i + size])].add(item)
    got = {r.doc_id: r for r in decontamination.contamination(
        odd, spark.createDataFrame(items, "item_id string, text string")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        w, hit, ids = alphanumeric(text), set(), set()
        for size in {len(k) for k in windows}:
            for at in range(len(w) - size + 1):
                if found := windows.get(tuple(w[at:at + size])):
                    hit |= set(range(at, at + size))
                    ids |= found - {None}
        joined = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        r = got[i]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(w), len(hit), len(ids), joined), text
        assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(w))
        assert r.source == "s"


def test_contamination_of_and_by_nothing(spark, odd):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(odd, none).where("contaminated OR n_hit > 0").count() == 0
    assert decontamination.contamination(odd.where("false"), none).count() == 0


def components_by_hand(texts):
    sets = []
    for text in texts:
        w = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((label[a], label[b]))
                label = [low if v == high else v for v in label]
    return [(len(s), c) for s, c in zip(sets, label)]


def test_near_duplicates_equal_all_pairs(spark, odd):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(odd).collect()}
    assert [got[i] for i in range(len(got))] == components_by_hand(odd_texts())


def test_near_duplicates_link_along_a_chain(spark):
    # Each text differs from the one before by a few words; the first and last have little in common.
    text = made_up(150, 11, 5000).split()
    chain = []
    for i in range(25):
        text = text[:i * 6] + [f"new{i}"] * 2 + text[i * 6 + 2:]
        chain.append(" ".join(text))
    texts = chain + [made_up(50, s, 60) for s in range(12, 30)]
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(got))] == components_by_hand(texts)


def test_near_duplicates_link_through_a_row_without_an_id(spark):
    text = made_up(100, 70, 10**6).split()
    start, end = [f"start{k}" for k in range(8)], [f"end{k}" for k in range(8)]
    texts = [" ".join(w) for w in (text, text[:-8] + end, start + text[8:-8] + end)]
    rows = [(5, texts[0]), (None, texts[1]), (7, texts[2]), (None, "a text of its own without any ID")]
    assert [c for _, c in components_by_hand([t for _, t in rows])] == [0, 0, 0, 3]
    assert components_by_hand([texts[0], texts[2]])[1][1] == 1  # not linked directly
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(5, 5), (None, 5), (7, 5), (None, None)}


def test_one_of_each_group_with_missing_and_repeated_ids(spark):
    a, b, c, d, e = (made_up(100, 50 + i, 10**6) for i in range(5))
    rows = [(None, a), (None, b), (None, b + " more"), (3, c), (3, c), (3, d), (5, d + " more"), (None, c), (7, e),
            (8, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    out = near_duplicates.one_of_each_group(spark, docs, "")
    assert out.columns == docs.columns
    got = collections.Counter((r.doc_id, r.text) for r in out.collect())
    first_b = next(t for t in (b, b + " more") if (None, t) in got)
    assert got == collections.Counter([(None, a), (None, first_b), (3, c), (3, d), (7, e), (8, None), (None, "")])


def test_near_duplicates_of_nothing(spark, odd):
    assert near_duplicates.near_duplicates(odd.where("false")).count() == 0


def test_passages_are_found_and_cut(spark, odd):
    texts = odd_texts()
    found = passages.repeated_passages(odd)
    got = {(r.doc_id, r.first_id): (r.begin, r.end) for r in found.collect()}
    assert got[(7, 6)] == (0, 120) and got[(8, 6)] == (0, 120)
    begin, end = got[(10, 9)]
    assert 26 <= begin <= 30 and end == 90
    assert {d for d, _ in got} == {7, 8, 10}
    left = {r.doc_id: r for r in passages.without_passages(odd, found).collect()}
    assert set(range(len(texts))) - set(left) == {7, 8}
    assert left[10].text.split() == texts[10].split()[:begin]
    assert all(left[i].text == t for i, t in enumerate(texts) if i not in (7, 8, 10))
    assert left[10].words == "x"
    assert passages.repeated_passages(odd.where("false")).count() == 0


def test_passages_whose_parts_are_known_from_other_documents(spark):
    texts, whole = [], []
    for k in range(40):
        parts = [made_up(27, 1000 + 2 * k, 10**6), made_up(27, 1001 + 2 * k, 10**6)]
        texts += [f"{made_up(30, 2000 + 4 * k + j, 10**6)} {part}" for j, part in enumerate(parts)]
        whole.append(" ".join(parts))
    n = len(texts)
    texts += [f"{made_up(30, 3000 + 2 * k, 10**6)} {w} {made_up(30, 3001 + 2 * k, 10**6)}" for k, w in enumerate(whole)]
    texts += [f"{made_up(20, 4000 + k, 10**6)} {w}" for k, w in enumerate(whole)]
    covered = collections.defaultdict(set)
    for r in passages.repeated_passages(documents(spark, texts)).collect():
        covered[r.doc_id] |= set(range(r.begin, r.end))
    assert covered == {n + 40 + k: set(range(20, 74)) for k in range(40)}


def test_passages_with_changed_words(spark):
    texts = [made_up(60, 5000 + k, 10**6) for k in range(60)]
    for k in range(60):
        words = texts[k].split()
        for at in (6, 15, 24, 42, 50, 57):  # 17 equal words are left in the middle, enough for a seed or two
            words[at] = "changed"
        texts.append(" ".join(words))
    found = {r.doc_id for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert len(found) >= 57


def test_passages_of_one_word_over_and_over(spark):
    texts = ["the " * 70 + made_up(30, 1, 10**6), made_up(30, 2, 10**6) + " the" * 300]
    covered = set()
    for r in passages.repeated_passages(documents(spark, texts)).collect():
        assert (r.doc_id, r.first_id) == (1, 0)
        covered |= set(range(r.begin, r.end))
    assert covered == set(range(30, 330))


def test_chains_follow_the_order_of_both_documents():
    import numpy as np

    at = np.array([0, 20, 40, 60, 45])
    first_at = np.array([100, 120, 145, 165, 10])
    best = passages.chains(at, first_at)[0]
    assert best[0].tolist()[:2] == [0, 100] and best[-1, 1] + best[-1, 2] == 173


def edited(texts, i):
    own, following = texts[i] or "", texts[(i + 1) % len(texts)] or ""
    m = len(own) // 4
    return own[:len(own) - m] + following[:m]


@pytest.mark.parametrize("spacing", [1, 1000])
def test_fingerprints_of_edited_texts(spark, spacing):
    texts = odd_texts()
    rows = [(i * spacing, t, "n") for i, t in enumerate(texts)]
    got = {r.doc_id // spacing: r for r in fingerprints.edited_fingerprints(
        spark.createDataFrame(rows, "doc_id long, text string, next string")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].n_chars == len(text or "")
        assert got[i].edited_sha256 == hashlib.sha256(edited(texts, i).encode()).hexdigest()
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert got[6].fingerprint == got[7].fingerprint != got[8].fingerprint
    assert got[6].near_next == 1 and got[7].near_next > 0.8 and got[12].near_next == 0
    assert got[12].near_edited > 0.9
    assert fingerprints.edited_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_likeness_is_near_the_exact_containment(spark):
    texts = [made_up(2000, 100 + i, 10**6) for i in range(20)]
    texts = [" ".join(t.split()[:2000 - 90 * i] + texts[(i + 1) % 20].split()[:90 * i]) for i, t in enumerate(texts)]
    shingles = lambda t: {tuple(w) for w in zip(*(alphanumeric(t)[k:] for k in range(5)))}
    exact = lambda a, b: len(shingles(a) & shingles(b)) / min(len(shingles(a)), len(shingles(b)))
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert abs(got[i].near_edited - exact(text, edited(texts, i))) < 0.12
        assert abs(got[i].near_next - exact(text, texts[(i + 1) % 20])) < 0.12


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="no-sidebar">
<header><a href=/>Home</a></header><nav><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></nav>
<div class="cookie-notice">We use cookies.</div><main><article><header><h1>Fish &amp; chips</h1></header>
<p>First <b>bold</b>&nbsp;words<br>next   line<script>var a = "<p>no</p>";</script></p>
<p>Second.<aside>Related things</aside><form>Your mail <input><button>Send</button></form>
<p>Last one &lt;here&gt; <a href=c>with a link</a></p>
<section id="comments"><p>Nice article, thanks for all of it!</p></section></article></main>
<div class="sidebar">More</div><footer>&copy; us</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "", "", "x"), (4, "v", "<article><p>cut of", "x"),
            (4, "v", "<article><p>cut of", "x"), (5, "w", "<p>&#x41;&amp;&#66;</p><p>" + "long text " * 30, "x")]
    out = html_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    got = sorted((r.page_id, r.text, r.n_chars) for r in out.collect())
    assert got[0][1] == "Fish & chips First bold words next line Second. Last one <here> with a link"
    assert [g[1] for g in got[1:5]] == ["", "", "cut of", "cut of"]
    assert got[5][1].endswith("long text")
    assert all(n == len(t) for _, t, n in got)


LONG = "The ferry left the harbour before dawn and crossed the strait in calm weather, " * 3
PAGES = [
    # Without an article element words and links decide.
    (f"<body><div><a href=/c>Contact</a></div><p>{LONG}</p></body>", LONG),
    (f"<body><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul><h1>Title here</h1><p>{LONG}</p><p>The end.</p></body>",
     f"Title here {LONG} The end."),
    (f"<body><p>{LONG}</p><p>More pages</p><a href=/a>One</a><p><a href=/b>Two</a></p></body>", LONG),
    # What stands outside the article is not part of it, a list of links inside it neither.
    (f"<div>News ticker: rain</div><article><p>{LONG}</p><p>Of.</p></article>", f"{LONG} Of."),
    (f"<article><ul><li><a href=#1>First part</a><li><a href=#2>Second part</a></ul><p>{LONG}</p></article>", LONG),
    (f"<article><h1><a href=/x>A linked title</a></h1><p>{LONG}</p></article>", f"A linked title {LONG}"),
    # Broken and unusual markup.
    (f"<html><head><title>T</title><meta charset=utf-8><body><p>{LONG}</p>", LONG),
    (f"<article><p title='it's'>{LONG}</p><p>It's over.</p></article>", f"{LONG} It's over."),
    (f'<article><p title="never closed>{LONG}</p><p>Next.</p></article>', f"{LONG} Next."),
    (f"<article><p>Press <button>OK<p>{LONG}</article>", "Press"),
    # Names that only contain a word for furniture.
    ('<article><p class="share-price">Up 3 %</p><div class="search-results-study">Found it</div></article>',
     "Up 3 % Found it"),
    (f'<article><p>{LONG}</p><div class="share-buttons">Tell friends</div><div id="comments-area">Nice!</div></article>',
     LONG),
    # A form around the whole page, and one inside it.
    (f"<form><nav><a href=/>Home</a></nav><p>{LONG}</p></form>", LONG),
    (f"<p>{LONG}</p><form>Your mail address <input></form>", LONG),
    ("<nav><a href=/>Home</a></nav><footer>us</footer>", ""),
]


@pytest.mark.parametrize("page, text", PAGES)
def test_main_text_of_made_up_pages(page, text):
    assert html_text.main_text(page, html_text.trained_tree()) == " ".join(text.split())


def test_tree_follows_words_and_links_at_any_length():
    sizes = (1, 2, 7, 19, 40, 1000)
    rows = [(*a, *b, *c) for a in [(0, 0)] + [(n, d) for n in sizes for d in (0, 1)] for b in [(n, d) for n in sizes for d in (0, 1)]
            for c in [(0, 0)] + [(n, d) for n in sizes for d in (0, 1)]]
    tree = html_text.trained_tree()
    judge = lambda *place: html_text.is_main(tree, html_text.np.array([(*r, *place) for r in rows], dtype=float))
    assert not judge(0, 1).any() and not judge(1, 1).any()
    assert judge(1, 0).tolist() == [not (r[3] and (r[1] or r[5])) for r in rows]
    assert all(main != bool(r[3]) for r, main in zip(rows, judge(0, 0)) if r[3] or r[2] >= 40 or not r[1] + r[5])


def test_pages_of_nothing(spark):
    assert html_text.extracted(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_url_rules(spark):
    urls = {
        "https://A.Example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://x.org": ("x.org", "", None, None),
        "http://x.org/": ("x.org", "/", "org/", "allow"),
        "http://notexample.org/es/2": ("notexample.org", "/es/2", "org/", "allow"),
        "http://shop.com/de/1": ("shop.com", "/de/1", "com/de/", "block"),
        "http://shop.com?u=http://y.org/": ("shop.com", "", None, None),
        "no url": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None)}
    rows = [(i, u, "h") for i, u in enumerate(urls)]
    got = {r.page_id: r for r in url_rules.judged_urls(
        spark.createDataFrame(rows, "page_id long, url string, host string")).collect()}
    assert len(got) == len(urls)
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if rule else got[i].verdict in ("allow", "block")


def test_url_templates_learn_from_settled_urls(spark):
    rules = (url_rules.Rule("block", "a.net", "/buy/1"), url_rules.Rule("allow", "a.net", "/news/1"))
    rows = [(i, f"http://a.net/{kind}/{d}{i}.html") for i in range(200) for kind in ("buy", "news") for d in (1, 2)]
    out = url_rules.judged_urls(spark.createDataFrame(rows, "page_id long, url string"), rules)
    got = {(r.kind, r.verdict) for r in out.where("rule IS NULL").selectExpr("split(path, '/')[1] AS kind", "verdict").collect()}
    assert got == {("buy", "block"), ("news", "allow")}


def test_url_templates_of_any_depth(spark):
    # Both lie below /shop, and only the second segment tells them apart.
    rules = (url_rules.Rule("block", "a.net", "/shop/item/1"), url_rules.Rule("allow", "a.net", "/shop/help/pay"))
    urls = [f"http://a.net/shop/item/{d}{i}" for i in range(100) for d in (1, 2)]
    urls += [f"http://a.net/shop/{kind}" for kind in ("help/pay", "help/send", "help/return") for _ in range(40)]
    out = url_rules.judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    assert {r.verdict for r in out.where("path LIKE '/shop/item/2%'").collect()} == {"block"}
    assert {r.verdict for r in out.where("path LIKE '/shop/help/%'").collect()} == {"allow"}

    paths = [f"/{user}/x/{kind}/{i}" for i, user in enumerate(f"name{j}" for j in range(200)) for kind in ("cast", "text")]
    rows = spark.createDataFrame([("h", p, None if i % 4 > 1 else ("block" if "cast" in p else "allow"))
                                  for i, p in enumerate(paths)], "host string, path string, verdict string")
    judged = url_rules.judged_templates(url_rules.with_template(rows)).collect()
    assert {tuple(r.template): r.purity > 0.5 for r in judged} == {("*", "x", "cast", "*"): True, ("*", "x", "text", "*"): False}


def test_urls_of_nothing_and_without_examples(spark):
    pages = spark.createDataFrame([(1, "http://x.net/a/b"), (1, "http://x.net/a/b"), (None, None), (2, "http://x.net/" + "d/" * 3000)],
                                  "page_id long, url string")
    assert [r.verdict for r in url_rules.judged_urls(pages).collect()] == ["allow"] * 4
    assert url_rules.judged_urls(pages.where("false")).count() == 0
