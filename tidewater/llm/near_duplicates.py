"""Near-duplicate groups by a Jaccard join with adaptive multi-match prefixes.

Each document is the set of its five-word shingles. All sets are sorted in one order, rare
shingles first. If two sets are similar enough, then the first few shingles of each, its
prefix, must share one; with a prefix longer by l - 1, they must share l. So only documents
that meet in their prefixes are compared.

A document whose prefix is made of common shingles would meet very many others. Its prefix
is lengthened as long as that lowers the estimated number of documents to compare it with,
and a pair then has to share correspondingly more.

Large groups of copies would still give a pair for every two members. Therefore each document
is first compared with a few others that its prefix shingles point to. Documents that this
brings into one group need no further comparison; only pairs between different groups are
left for the full join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.hashing import SPACE, _mix, shingle_sets, word_runs
from tidewater.llm.text import bundled, release, scratch_table, table, text_key, unbundled
from tidewater.operators.links import components

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
LONGEST = 4  # most shingles that a pair may have to share
FEW = 16  # a shingle that so many sets hold at most is joined directly
PARTS = 32  # parts of the hash range in which widely held shingles are counted

WIDESPREAD_SHARE = 0.01
MOST_WIDESPREAD = 100_000

_TOKEN_BITS = 40  # enough to find candidates, which are compared by whole hashes
# Shingles whose frequency is counted: those in the lowest share of the hash range. It is
# wide enough to hold the prefix of nearly every document; the others add their next ones.
_COUNTED = 0.26


def _prefix(n, percent: int, extra: int):
    """Shingles of a set of ``n`` that must hold ``extra`` shared ones, if it is similar."""
    return n - -(-n * percent // 100) + extra


def _set_key(shingles: np.ndarray) -> int:
    return int(_mix(np.array([_mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def widespread(docs: DataFrame, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Shingles that a good part of all documents has, as sorted tokens.

    They go last in the order of all shingles, so a passage that very many documents share
    stays out of their prefixes. Which shingles these are changes the number of documents
    compared, not the result, so counting them run by run is exact enough. At most
    ``MOST_WIDESPREAD`` come back.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in word_runs(batch.column("text"), SPACE):
                sets = [s for _, s in shingle_sets(run, words)]
                tokens, n = np.unique(np.concatenate(sets) >> np.uint64(64 - _TOKEN_BITS), return_counts=True)
                often = n > max(3, len(sets) * WIDESPREAD_SHARE)
                yield pa.record_batch({"token": tokens[often].astype(np.int64), "n": n[often]})

    found = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    rows = found.orderBy(F.desc("n"), "token").limit(MOST_WIDESPREAD).toPandas()
    return np.sort(rows["token"].to_numpy(np.int64))


def prefix_candidates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, set_key, n_shingles and the first shingles, as tokens, of every row.

    Equal sets have equal keys. Only the first of them in each task carries its shingles;
    an empty set has no key.
    """
    last = widespread(docs, words)
    limit = int(_COUNTED * (1 << _TOKEN_BITS))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, sizes, tokens = [], [], []
            for run in word_runs(batch.column("text"), SPACE):
                for _, shingles in shingle_sets(run, words):
                    n = len(shingles)
                    key = _set_key(shingles) if n else None
                    sizes.append(n)
                    keys.append(key)
                    if n and key not in seen:
                        seen.add(key)
                        low = (shingles >> np.uint64(64 - _TOKEN_BITS)).astype(np.int64)
                        if len(last):
                            common = last[np.minimum(np.searchsorted(last, low), len(last) - 1)] == low
                            low = np.concatenate([low[~common], low[common] + (1 << _TOKEN_BITS)])
                        tokens.append(low[:max(np.searchsorted(low, limit), _prefix(n, percent, LONGEST))])
                    else:
                        tokens.append(None)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "set_key": pa.array(keys, pa.int64()),
                "n_shingles": pa.array(sizes, pa.int64()), "tokens": pa.array(tokens, pa.list_(pa.int64()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, set_key long, n_shingles long, tokens array<long>")


def adaptive_prefixes(described: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Prefix shingles that more than one set has: set_key, n, wanted, token, level.

    ``level`` is the shortest prefix, from 1 on, that holds the token, and ``wanted`` the
    level that the set chose.
    """
    limit = int(_COUNTED * (1 << _TOKEN_BITS))
    held = described.where("tokens IS NOT NULL")
    spread = held.select(F.posexplode("tokens").alias("place", "token"), F.col("set_key").alias("key"))
    # The place in the order is known for those whose frequency isn't counted.
    spread = spread.select("token", "key", F.when(F.col("token") >= limit, F.col("place")).alias("place"))
    spread = spread.repartition("token")
    common = spread.groupBy("token").agg(
        F.count(F.lit(1)).alias("df"), F.min("key").alias("_a"), F.max("key").alias("_b")).where("_a <> _b")
    shared = spread.join(common.select("token", "df"), "token").groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct(
            (F.col("token") >= limit).alias("late"),
            F.when(F.col("token") < limit, F.col("df")).otherwise(0).alias("rank"), "token", "df", "place"))).alias("tokens"))
    sizes = held.groupBy(F.col("set_key").alias("key")).agg(
        F.max("n_shingles").alias("n"),
        F.max(F.size(F.filter("tokens", lambda t: t < limit))).alias("early"))
    # Shingles that no other set has come first in the order.
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    placed = shared.join(sizes, "key").withColumn(
        "alone", F.col("early") - F.size(F.filter("tokens", lambda t: ~t["late"]))).withColumn(
        "beyond", (2 - first).cast("int"))
    placed = placed.withColumn("tokens", F.filter(F.transform("tokens", lambda t, i: F.struct(
        F.greatest(F.coalesce(t["place"], F.col("alone") + i) + F.col("beyond"), F.lit(1)).alias("level"), t["token"].alias("token"), t["df"].alias("df"))),
        lambda t: t["level"] <= LONGEST))

    def cost(level: int) -> Column:
        """At most so many sets share ``level`` shingles of the prefix with this one."""
        met = F.aggregate(F.filter("tokens", lambda t: t["level"] <= level), F.lit(0).cast("long"),
                          lambda total, t: total + t["df"] - 1)
        return met / level

    choice = F.least(*[F.struct(cost(k).alias("cost"), F.lit(k).alias("level")) for k in range(1, LONGEST + 1)])
    return placed.withColumn("wanted", choice["level"]).select(
        F.col("key").alias("set_key"), "n", "wanted", (F.col("alone") / F.col("n")).alias("apart"),
        F.explode("tokens").alias("t")).select(
        "set_key", "n", "wanted", "apart", "t.token", "t.level").where("level <= wanted")


def likely_pairs(prefixes: DataFrame, neighbours: int = 16, group: int = 64) -> DataFrame:
    """Pairs (a, b) that are likely to be similar, a few for each set.

    Each prefix shingle names, of the sets that have it, the one with the fewest shingles of
    its own, which is probably what the others were copied from. A set is paired with the
    one that most of its shingles name. Copies that have grown apart from their origin are
    linked through others: every shingle also deals its sets into random groups of about
    ``group`` and names the next one in the group; ``neighbours`` of those are paired too.
    """
    by_token = prefixes.groupBy("token").agg(
        F.count(F.lit(1)).alias("sets"), F.min(F.struct("apart", "set_key"))["set_key"].alias("hub"))
    named = prefixes.select("token", "set_key").join(by_token, "token")
    votes = named.where("set_key <> hub").groupBy("set_key", "hub").count()
    best = votes.groupBy("set_key").agg(F.max(F.struct("count", "hub"))["hub"].alias("other"))

    mixed = F.xxhash64("token", "set_key")
    dealt = named.select("token", "set_key", mixed.alias("at"), F.pmod(
        F.xxhash64("set_key", "token"), F.ceil(F.col("sets") / group)).alias("group"))
    near = dealt.select("set_key", F.lead("set_key").over(
        Window.partitionBy("token", "group").orderBy("at")).alias("other")).where("other IS NOT NULL")
    near = near.groupBy("set_key").agg(F.slice(F.array_sort(F.collect_set(
        F.struct(F.xxhash64("set_key", "other").alias("at"), "other"))), 1, neighbours).alias("others")).select(
        "set_key", F.explode("others.other").alias("other"))
    return best.unionByName(near).select(
        F.least("set_key", "other").alias("a"), F.greatest("set_key", "other").alias("b")).where("a <> b").distinct()


def shingles_of(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """set_key and the whole set of shingle hashes of each row with words."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in word_runs(batch.column("text"), SPACE):
                sets = [s for _, s in shingle_sets(run, words) if len(s)]
                yield pa.record_batch({
                    "set_key": pa.array([_set_key(s) for s in sets], pa.int64()),
                    "shingles": pa.array([s.astype(np.int64) for s in sets], pa.list_(pa.int64()))})

    return docs.select("text").mapInArrow(whole, "set_key long, shingles array<long>")


def similar(pairs: DataFrame, sets: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The pairs (a, b) of set keys whose sets are similar enough."""
    both = pairs.join(sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    union = F.size("x") + F.size("y") - shared
    return both.where(100 * shared >= percent * union).select("a", "b")


def held_by_few(prefixes: DataFrame, sets: DataFrame, percent: int = SIMILAR_PERCENT) -> tuple[DataFrame, DataFrame]:
    """Shingles that up to ``FEW`` of the sets in ``prefixes`` hold, and what is left for each set.

    The first table has set_key, shingle and holders. The second has set_key, n, ``common``
    (shingles that another set holds too), ``wide`` (those that more than ``FEW`` hold) and
    the number of these in each of ``PARTS`` parts of the hash range, without the sets that
    have too few in common to be similar to any other.
    """
    known = prefixes.select("set_key", "n").distinct()
    held = sets.join(known.select("set_key"), "set_key", "left_semi").select(
        "set_key", F.explode("shingles").alias("shingle")).repartition("shingle")
    holders = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") <= FEW)
    held = held.join(holders, "shingle", "left").checkpoint()
    wide = F.col("holders").isNull()
    part = F.pmod("shingle", F.lit(PARTS))
    counts = held.groupBy("set_key").agg(
        F.count_if(F.col("holders") == 1).alias("lone"), F.count_if(wide).alias("wide"),
        *[F.count_if(wide & (part == k)).cast("int").alias(f"wide{k}") for k in range(PARTS)])
    return held.where(~wide), known.join(counts, "set_key").withColumn("common", F.col("n") - F.col("lone")).drop(
        "lone").where(100 * F.col("common") >= percent * F.col("n")).checkpoint()


def remaining_pairs(prefixes: DataFrame, few: DataFrame, known: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """All pairs (a, b) of different components that may still be similar.

    ``few`` and ``known`` are those of :func:`held_by_few`, the latter with each set's
    ``component``. Copies of one text that were each edited in their own way meet in most of
    their prefixes, though few are similar. But in each part of the hash range two sets share
    at most the smaller of their numbers of widely held shingles. Copies lack theirs in
    different parts, so the sum of these is close to what they do share. Pairs that it allows
    come from the prefixes. All others need shingles held by few as well, and joining those
    gives no more than ``FEW`` rows for each.
    """
    def enough(shared: Column) -> Column:
        return 100 * shared >= percent * (F.col("x.n") + F.col("y.n") - shared)

    apart = (F.col("x.set_key") < F.col("y.set_key")) & (F.col("x.component") != F.col("y.component"))
    wide = reduce(Column.__add__, [F.least(f"x.wide{k}", f"y.wide{k}") for k in range(PARTS)])

    # A set whose widely held shingles are too few for any partner needs no prefix.
    able = prefixes.select("set_key", "wanted", "token", "level").join(
        known.where(100 * F.col("wide") >= percent * F.col("n")), "set_key")
    x, y = able.alias("x"), able.alias("y")
    needed = F.least("x.wanted", "y.wanted")
    met = x.join(y, (F.col("x.token") == F.col("y.token")) & apart & enough(wide)
                 & (F.greatest("x.level", "y.level") <= needed))
    by_prefix = met.groupBy(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b")).agg(
        F.count_distinct("x.token").alias("shared"), F.min(needed).alias("needed")).where("shared >= needed")

    linking = few.where("holders > 1").select("set_key", "shingle").join(
        known.select("set_key", "n", "common", "component"), "set_key")
    x, y = linking.alias("x"), linking.alias("y")
    both = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & apart & enough(F.least("x.common", "y.common")))
    both = both.groupBy(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b")).agg(F.count(F.lit(1)).alias("shared"))
    by_few = both.join(known.alias("x"), F.col("a") == F.col("x.set_key")).join(
        known.alias("y"), F.col("b") == F.col("y.set_key")).where(enough(wide + F.col("shared")))
    return by_prefix.select("a", "b").unionByName(by_few.select("a", "b")).distinct()


def with_component(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Append the component of each ``set_key``, which is the key itself without links."""
    return rows.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))


def joined_to_largest(rows: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """Give each ``component`` of the rows the name of the largest one that a link (a, b) leads to.

    Only if that is larger than itself. Rows of one name stay connected, which is all that
    leaving out pairs inside a component needs; it takes one step instead of many rounds.
    """
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    ends = with_component(ends.withColumnRenamed("a", "set_key"), groups).select(
        F.col("component").alias("_from"), F.col("b").alias("set_key"))
    ends = with_component(ends, groups).join(sizes, "component", "left").select("_from", F.struct(
        F.coalesce("size", F.lit(1)).alias("size"), "component").alias("_to"))
    moved = ends.groupBy("_from").agg(F.max("_to").alias("_to")).join(
        sizes.withColumnRenamed("component", "_from"), "_from", "left").where(
        F.col("_to") > F.struct(F.coalesce("size", F.lit(1)).alias("size"), F.col("_from").alias("component"))).select(
        F.col("_from").alias("component"), F.col("_to.component").alias("_to"))
    return rows.join(moved, "component", "left").withColumn("component", F.coalesce("_to", "component")).drop("_to")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    The component is the smallest doc_id that links reach from the document. A text
    without words, or NULL, has no shingle and is linked with nothing; one of fewer than
    ``words`` words is a single shingle. A row without an ID links others too; alone it has no
    component. Repeated rows stay, other columns are left out.
    """
    spark = docs.sparkSession
    shingles = scratch_table(spark, "shingles")
    prefix_candidates(docs, words, percent).write.parquet(shingles)
    described = spark.read.parquet(shingles)

    path = scratch_table(spark, "prefixes")
    adaptive_prefixes(described, percent).write.parquet(path)
    prefixes = spark.read.parquet(path)
    # Only the keys are needed from here on.
    path = scratch_table(spark, "keys")
    described.drop("tokens").write.parquet(path)
    described = spark.read.parquet(path)
    release(spark, shingles)

    # One document stands for each set that may have a partner.
    meeting = prefixes.select("set_key").distinct()
    chosen = described.join(meeting, "set_key", "left_semi").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    path = scratch_table(spark, "sets")
    # A row without an ID cannot be looked up by it, but may link two others.
    texts = docs.join(chosen.select("doc_id"), "doc_id", "left_semi").select("text").unionByName(
        docs.where("doc_id IS NULL").select("text").distinct())
    shingles_of(texts, words).join(
        meeting, "set_key", "left_semi").dropDuplicates(["set_key"]).write.parquet(path)
    sets = spark.read.parquet(path)
    release(spark)

    tried = likely_pairs(prefixes).checkpoint()
    links = similar(tried, sets, percent).checkpoint()
    groups = components(links)

    # Shingles that still lie in more than one group.
    placed = with_component(prefixes, groups)
    open_tokens = placed.groupBy("token").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).where(
        "_a <> _b").select("token")
    left = placed.join(open_tokens, "token", "left_semi").drop("component").checkpoint()
    few, known = held_by_few(left, sets, percent)

    # Whole sets tell better than prefixes which one the others were copied from.
    better = left.drop("apart").join(known.select("set_key", (1 - F.col("wide") / F.col("n")).alias("apart")), "set_key")
    again = with_component(with_component(likely_pairs(better).withColumnRenamed("a", "set_key"), groups).select(
        F.col("set_key").alias("a"), F.col("b").alias("set_key"), F.col("component").alias("_a")), groups).where(
        "_a <> component").select("a", F.col("set_key").alias("b")).join(tried, ["a", "b"], "left_anti").checkpoint()
    found = similar(again, sets, percent).checkpoint()
    links = links.unionByName(found)

    more = remaining_pairs(left, few, joined_to_largest(with_component(known, groups), found, groups), percent).join(
        tried.unionByName(again), ["a", "b"], "left_anti")
    links = links.unionByName(similar(more, sets, percent)).checkpoint()
    release(spark, path)
    groups = components(links)

    members = with_component(described.where("set_key IS NOT NULL").select("doc_id", "set_key"), groups)
    lowest = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = members.groupBy("set_key", "component").agg(F.min("doc_id")).join(lowest, "component").select(
        "set_key", "component_id")
    return described.select("doc_id", "set_key", "n_shingles").join(by_set, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest ID, with its own columns.

    Rows without an ID are documents like all others and come last in a group. Of rows that
    share both ID and text one stays; those that share only the ID are told apart.
    """
    no_id, text = F.col("doc_id").isNull(), text_key(F.col("text"))
    # No field is NULL, so that every key equals itself in a join.
    key = F.struct(no_id.alias("no_id"), F.coalesce("doc_id", F.lit(0).cast(docs.schema["doc_id"].dataType)).alias("id"),
                   text["a"].alias("a"), text["b"].alias("b"))
    grouped = near_duplicates(docs.select(key.alias("doc_id"), "text"))
    kept = grouped.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    rows = bundled(docs, "doc_id", "text").withColumn("key", key)
    return unbundled(rows.join(kept, "key", "left_semi").dropDuplicates(["key"]), docs)
