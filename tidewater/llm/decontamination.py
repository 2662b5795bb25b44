"""Benchmark decontamination by winnowed fingerprints.

A window is a run of 13 consecutive words of a benchmark item. To find every document that
holds one, both sides are hashed in runs of ``GRAM`` words, and of each ``window - GRAM + 1``
neighbouring hashes only the smallest is kept. A shared window then always shares a kept
hash, while a join meets about a fifth of all positions. Each hit is extended word by word
on both sides, and counts if the common run reaches the window.

Items of fewer than 13 words are one window of their own length. Each such length adds its
own selection over the documents, and none if no item has it.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import (
    alphanumeric_word_count, alphanumeric_words, bind, bundled, hash_pair, runs_joined, table, text_key,
    unbundled)

WINDOW_WORDS = 13
GRAM = 6

_PLACE_BITS = 31  # a kept hash holds its position in the low bits
_PLACE = (1 << _PLACE_BITS) - 1
_HASH = ((1 << 63) - 1) ^ _PLACE


def winnow(words: Column, window: int) -> Column:
    """Kept hashes of an array of words: the run's hash in the high bits, its position below."""
    gram = min(GRAM, window)

    def grams(w: Column) -> Column:
        runs = runs_joined(w, gram, hash_pair) if gram > 1 else F.transform(w, lambda x: F.xxhash64(x))
        whole = F.slice(runs, F.lit(1),
                        F.greatest(F.size(w) - (gram - 1), F.lit(0)))
        return F.transform(whole, lambda x, i: x.bitwiseAND(F.lit(_HASH)).bitwiseOR(i.cast("long")))

    # The last groups are incomplete and keep their smallest hash too, which does no harm.
    return F.array_distinct(runs_joined(bind(words, grams), window - gram + 1, F.least))


def _fingerprints(texts: DataFrame, key: str, window: int) -> DataFrame:
    """A row (key, gram, at) for each kept hash of ``words``."""
    kept = texts.select(key, F.explode(winnow(F.col("words"), window)).alias("kept"))
    return kept.select(key, F.shiftright("kept", _PLACE_BITS).alias("gram"),
                       F.col("kept").bitwiseAND(F.lit(_PLACE)).cast("int").alias("at"))


def _item_fingerprints(items: DataFrame, window: int) -> DataFrame:
    """Kept hashes of the items with the words that a window around them can reach."""
    reach = window - min(GRAM, window)
    at = F.col("at")
    prints = _fingerprints(items.select(F.struct("item_id", "words").alias("item"), "words"), "item", window)
    around = prints.select(
        "gram", F.col("item.item_id").cast("string").alias("id"),
        F.reverse(F.slice("item.words", F.greatest(at - reach, F.lit(0)) + 1, F.least(at, F.lit(reach)))).alias("before"),
        F.slice("item.words", at + 1, F.lit(window)).alias("after"))
    return around.groupBy("gram", "before", "after").agg(F.collect_set("id").alias("ids")).withColumn(
        "window", F.lit(window))


def candidates(texts: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Texts that share a kept hash with an item: (key, hits), a hit for each shared position.

    ``texts`` holds ``key`` and ``words``, ``items`` an ``item_id`` and ``words``. Every text
    that holds a whole window is among them.
    """
    items = items.where(F.size("words") > 0).withColumn("n", F.least(F.size("words"), F.lit(window)))
    hits = None
    for n in sorted(r.n for r in items.select("n").distinct().collect()):  # at most ``window`` numbers
        theirs = _item_fingerprints(items.where(F.col("n") == n), n)
        found = _fingerprints(texts, "key", n).join(theirs, "gram").drop("gram")
        hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        hits = _item_fingerprints(items, window).select(
            F.lit(None).cast(texts.schema["key"].dataType).alias("key"), F.lit(0).alias("at"), "*").drop("gram")
    return hits.groupBy("key").agg(F.collect_set(F.struct("at", "before", "after", "ids", "window")).alias("hits"))


def _common(length: Column, same) -> Column:
    """How many of the first ``length`` places are the same."""
    places = F.transform(F.sequence(F.lit(0), length), lambda k: F.coalesce(same(k), F.lit(False)))
    return F.array_position(places, F.lit(False)).cast("int") - 1


def _extended(words: Column, hit: Column) -> Column:
    """The run of words around a hit that the text and the item share."""
    at, before, after = hit["at"], hit["before"], hit["after"]
    # One place past the end is never the same, so each search stops.
    left = _common(F.size(before), lambda k: F.get(words, at - 1 - k) == F.get(before, k))
    right = _common(F.size(after), lambda k: F.get(words, at + k) == F.get(after, k))
    return F.struct((at - left).alias("first"), (at + right - 1).alias("last"),
                    (left + right >= hit["window"]).alias("whole"), hit["ids"].alias("ids"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  share: int = 20) -> DataFrame:
    """Words of each document that lie in a window of the benchmark.

    Returns ``docs`` with n_words, n_hit, n_items, items_sha256 (of the sorted item IDs,
    comma-joined) and contaminated: at least one in ``share`` words is hit. Equal texts are
    looked up once. A NULL text has no words, a benchmark row without words no window, and
    a NULL item ID counts as hit but names no item. Columns of ``docs`` with one of these
    names are replaced.
    """
    texts = docs.select(text_key(F.col("text")).alias("key"), alphanumeric_words(F.col("text")).alias("words"))
    items = benchmark.select("item_id", alphanumeric_words(F.col("text")).alias("words"))
    hits = candidates(texts, items, window)

    made = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    own = docs.drop(*made)
    rows = bundled(own, "text").withColumn("key", text_key(F.col("text"))).join(hits, "key", "left")
    runs = F.when(F.col("hits").isNotNull(), bind(
        alphanumeric_words(F.col("text")),
        lambda w: F.filter(F.transform(F.col("hits"), lambda h: _extended(w, h)), lambda r: r["whole"])))
    rows = rows.withColumn("runs", runs).withColumns({
        "places": F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"])))),
        "ids": F.array_sort(F.array_distinct(F.flatten(F.transform("runs", lambda r: r["ids"]))))})
    size = lambda c: F.coalesce(F.size(c), F.lit(0)).cast("long")
    rows = rows.withColumns({
        "n_words": alphanumeric_word_count(F.col("text")).cast("long"),
        "n_hit": F.when(F.col("places").isNull(), 0).otherwise(size("places")),
        "n_items": F.when(F.col("ids").isNull(), 0).otherwise(size("ids")),
        "items_sha256": F.sha2(F.coalesce(F.array_join("ids", ","), F.lit("")), 256)})
    rows = rows.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words")))
    return unbundled(rows, own, *made)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of the whole ``documents`` table by the ``benchmark`` table."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return contamination(docs, table(spark, tables_dir, "benchmark")).drop("text")


def without_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the benchmark doesn't contaminate, with all their own columns.

    A document without words is clean, and repeated rows stay. Nothing goes if the benchmark
    is empty.
    """
    judged = contamination(bundled(docs, "text"), table(spark, tables_dir, "benchmark"))
    return unbundled(judged.where(~F.col("contaminated")), docs)
