"""Main text of web pages, by classifying flat text blocks.

A page is cut into the blocks that a reader sees as lines or paragraphs. Each block is
described by its own and its neighbours' word counts and link densities, by whether it lies in
an article, and by whether its place rules it out, such as a menu. A decision tree learned from
a small table of labelled blocks says which blocks are main text: words and links settle pages
without an article, and lists of links inside one.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.text import table

# Elements that hold no markup, and whose content is never read.
_RAW = "script|style|noscript|textarea|title|iframe"
# Quotes have a meaning only after an equals sign.
_ATTRIBUTES = r"(?:[^>=]|=(?:\s*(?:\"[^\"]*\"|'[^']*'))?)*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(" + _RAW + r")\b" + _ATTRIBUTES + r">.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)(" + _ATTRIBUTES + r")(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)", re.I | re.S)
_SPACE = re.compile(r"\s+")
_HINT = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that run inside a line; any other one starts a new block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = frozenset("nav header footer aside menu dialog".split())
_UNREAD = frozenset("template select button svg object canvas math".split())
_ARTICLE = frozenset("article main".split())
# A class, id or role marks furniture if it has one of these words ...
_FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer form masthead menu modal nav navbar navigation newsletter notice notices popup promo "
    "promoted promotion related respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget widgets".split())
# ... and no others but these, which only say what shape it has or where it is.
_SHAPE_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container content group inner item items left links "
    "list main outer overlay page panel post posts primary right secondary section site slot text top unit wrap "
    "wrapper".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# What the place of a block says about it.
_OPEN, _IN_FORM, _IN_FURNITURE, _NEVER_READ = range(4)


class Block(NamedTuple):
    """A line or paragraph of a page."""

    text: str
    words: int
    link_density: float  # share of its words that are links
    in_article: bool
    place: int


def _place(name: str, attributes: str, in_article: bool) -> int:
    """What an element says about the blocks inside it."""
    if name in _UNREAD:
        return _NEVER_READ
    if name == "form":
        return _IN_FORM  # some sites wrap the whole page in one
    if name in _FURNITURE:
        return _OPEN if name == "header" and in_article else _IN_FURNITURE  # an article's header holds its title
    if attributes and name not in ("html", "body", *_ARTICLE):
        for quoted, single, bare in _HINT.findall(attributes):
            for label in (quoted or single or bare).split():
                words = {w.lower() for w in _WORDS.findall(label)}
                if words & _FURNITURE_WORDS and words <= _FURNITURE_WORDS | _SHAPE_WORDS:
                    return _IN_FURNITURE
    return _OPEN


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; broken and unclosed markup is read as far as it goes."""
    out: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    open_elements: list[tuple[str, bool, int]] = []  # name, in article and place around it
    article, place = False, _OPEN
    link_depth = None  # number of open elements around the current link

    def close() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text and place != _NEVER_READ:
            words = text.count(" ") + 1
            in_links = len(html.unescape("".join(linked)).split())
            out.append(Block(text, words, min(1.0, in_links / words), article, place))
        parts.clear()
        linked.clear()

    def read(text: str) -> None:
        parts.append(text)
        if link_depth is not None:
            linked.append(text)

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            read(page[at:token.start()])
        at = token.end()
        end, name, attributes = token[2], token[3], token[4]
        if name is None:
            if token[1]:
                close()
            continue
        name = name.lower()
        if name == "a":
            link_depth = None if end else len(open_elements)
        inline = name in _INLINE
        if not inline:
            close()
        if end:
            depth = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] == name), None)
            if depth is not None:
                if open_elements[depth][1:] != (article, place):
                    close()
                article, place = open_elements[depth][1:]
                del open_elements[depth:]
                if link_depth is not None and link_depth > depth:
                    link_depth = None  # the link was never closed
        elif name not in _VOID and not (attributes or "").endswith("/"):
            inner = article or name in _ARTICLE, max(place, _place(name, attributes, article))
            # Paragraphs and inline elements are often left open and hold no others of interest.
            if inner != (article, place) or not (inline or name in ("p", "li", "td", "tr", "option")):
                if inner != (article, place):
                    close()
                open_elements.append((name, article, place))
                article, place = inner
    if at < len(page):
        read(page[at:])
    close()
    return out


def features(page: list[Block]) -> np.ndarray:
    """A row for each block: words and link density of the one before, itself and the next,
    whether it lies in an article, and whether its place rules it out.

    Neighbours count only if they lie in the same part of the page. Furniture is ruled out. So is
    what lies outside the article or in a form, if the page has text in a better place.
    """
    parts = [(b.in_article, b.place) for b in page]
    rank = [2 * b.in_article + (b.place == _OPEN) if b.place < _IN_FURNITURE else -1 for b in page]
    best = max(rank, default=0)
    own = [(b.words, b.link_density) for b in page]
    rows = []
    for i, part in enumerate(parts):
        before = own[i - 1] if i and parts[i - 1] == part else (0, 0.0)
        after = own[i + 1] if i + 1 < len(page) and parts[i + 1] == part else (0, 0.0)
        rows.append((*before, *own[i], *after, part[0], rank[i] < max(best, 0)))
    return np.array(rows, dtype=float).reshape(-1, 8)


# Labelled blocks, made up for training: words and link density of the block before, of the
# block and of the next, in an article, ruled out by its place; main text or not.
LABELLED_BLOCKS = """
  0 0.0    1 0.0    0 0.0  1 0  1
  0 0.0    6 1.0   60 0.0  1 0  1
  1 0.0  300 1.0    1 1.0  1 0  0
  1 0.7    4 0.3    0 0.0  1 0  1
  1 1.0    4 0.3    0 0.0  1 0  1
  1 1.0   25 0.7   15 0.0  1 0  1
  2 1.0    3 1.0   60 0.0  1 0  0
  3 1.0    2 0.0    3 1.0  1 0  1
  3 1.0   60 0.1    0 0.0  1 0  1
  4 0.7    1 0.0    4 0.7  1 0  1
  4 0.7   15 0.0    1 1.0  1 0  1
  4 0.7   60 1.0   60 0.0  1 0  1
  4 1.0    1 0.3   60 1.0  1 0  1
  4 1.0    6 1.0    5 1.0  1 0  0
  4 1.0   15 0.3    0 0.0  1 0  1
  4 1.0   60 1.0    1 0.7  1 0  0
  9 0.0    8 0.0   60 0.0  1 0  1
 15 0.0  300 1.0  300 0.0  1 0  1
 60 0.3    4 1.0  300 0.7  1 0  1
 60 0.7   15 1.0    4 1.0  1 0  0
 60 0.7   25 0.7    1 1.0  1 0  1
 60 0.7   60 1.0    1 0.0  1 0  1
 60 1.0    1 0.7   60 0.0  1 0  1
 60 1.0  300 1.0   15 1.0  1 0  0
 70 0.0   25 0.4    7 0.0  1 0  1
300 0.3    4 0.7   15 0.3  1 0  1
300 0.3   15 1.0    4 0.7  1 0  1
300 1.0    1 0.0   60 0.7  1 0  1
  0 0.0    2 0.0    2 1.0  0 0  0
  0 0.0    5 0.0   60 0.0  0 0  1
  0 0.0   30 0.0    0 0.0  0 0  1
  1 0.0    1 0.3   15 0.7  0 0  1
  1 1.0    1 0.0    0 0.0  0 0  0
  1 1.0   25 1.0    4 0.0  0 0  0
  2 1.0    4 0.0    3 1.0  0 0  0
  3 1.0    6 0.0    4 0.0  0 0  1
  3 1.0    6 0.0   45 0.0  0 0  1
  3 1.0   30 0.0    0 0.0  0 0  1
  4 0.0    4 0.0    1 0.7  0 0  1
  4 1.0    4 0.0    1 0.7  0 0  1
  4 1.0    4 0.3    0 0.0  0 0  0
  4 1.0   15 0.3    1 1.0  0 0  0
 15 0.0   25 0.7   60 1.0  0 0  0
 15 0.7    1 0.3    0 0.0  0 0  1
 40 0.0    2 1.0   40 0.0  0 0  0
 40 0.0   14 0.9    3 1.0  0 0  0
 45 0.0    5 0.0   60 0.0  0 0  1
 60 0.0   15 0.0  300 1.0  0 0  0
 60 0.0   30 0.3    3 1.0  0 0  1
 60 0.3    4 0.7    1 1.0  0 0  0
 60 0.7  300 0.7  300 0.7  0 0  0
 60 1.0    4 1.0  300 0.7  0 0  0
 60 1.0  300 0.7    1 1.0  0 0  0
300 0.0    4 0.0    0 0.0  0 0  1
300 0.0    4 0.3  300 0.3  0 0  1
300 0.0    4 1.0   60 0.3  0 0  0
300 0.3   25 0.7    4 0.0  0 0  0
300 1.0   15 0.0    0 0.0  0 0  0
  0 0.0    1 1.0   15 0.3  1 1  0
  0 0.0   40 0.0   50 0.0  1 1  0
 15 0.0   60 1.0  300 0.7  1 1  0
  0 0.0    5 0.0    0 0.0  0 1  0
 60 0.0    7 0.0    0 0.0  0 1  0
 60 0.0   35 0.1   50 0.0  0 1  0
 90 0.0   90 0.0   90 0.0  0 1  0
"""


class Node(NamedTuple):
    """A split at ``feature <= limit``, or a leaf with ``main`` set."""

    feature: int
    limit: float
    low: Node | None
    high: Node | None
    main: bool | None


def grow_tree(rows: np.ndarray, labels: np.ndarray) -> Node:
    """Split by the lowest Gini impurity until the labels of a leaf agree."""
    if labels.min() == labels.max():
        return Node(0, 0.0, None, None, bool(labels[0]))
    best = None
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, f] <= limit
            impurity = sum(len(y) * y.mean() * (1 - y.mean()) for y in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, f, limit
    if best is None:
        return Node(0, 0.0, None, None, bool(labels.mean() >= 0.5))
    _, f, limit = best
    low = rows[:, f] <= limit
    return Node(f, limit, grow_tree(rows[low], labels[low]), grow_tree(rows[~low], labels[~low]), None)


def trained_tree(labelled: str = LABELLED_BLOCKS) -> Node:
    """The tree learned from a table of labelled blocks."""
    rows = np.array([line.split() for line in labelled.strip().splitlines()], dtype=float)
    return grow_tree(rows[:, :-1], rows[:, -1])


def is_main(tree: Node, rows: np.ndarray) -> np.ndarray:
    """The tree's verdict on each row of features."""
    if tree.main is not None:
        return np.full(len(rows), tree.main)
    low = rows[:, tree.feature] <= tree.limit
    return np.where(low, is_main(tree.low, rows), is_main(tree.high, rows))


def main_text(page: str | None, tree: Node) -> str:
    """The blocks of main text, joined by a space; empty if there are none."""
    found = blocks(page or "")
    return " ".join(b.text for b, main in zip(found, is_main(tree, features(found))) if main)


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (in code points) of every page.

    A NULL page gives an empty text. Repeated rows stay, other columns are left out.
    """
    tree = trained_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py(), tree) for x in batch.column("html")]
            yield pa.record_batch({
                "page_id": batch.column("page_id"), "url": batch.column("url"),
                "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extracted(table(spark, tables_dir, "pages"))
