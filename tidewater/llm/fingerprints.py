"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

A hash is kept or not by its own value alone, so the sketches of two texts hold the same
sample of the shingles they share, and the sketch of a union is the union of the sketches.
That makes containment estimates fair between a short note and a whole book, which
fixed-size sketches are not.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.ranking import with_global_position
from tidewater.llm.text import alphanumeric_words, bind, hash_pair, runs_joined, table

SHINGLE_WORDS = 5
KEPT_FRACTION = 1 / 8

_LOWEST, _RANGE = -(1 << 63), 1 << 64


def sketch(text: Column, fraction: float = KEPT_FRACTION, words: int = SHINGLE_WORDS) -> Column:
    """Sorted distinct shingle hashes of a text that lie in the lowest ``fraction``.

    A text with fewer than ``words`` words is one shingle. So that short texts can be
    compared too, the smallest hash stays even if it lies above the fraction. NULL and
    texts without words give an empty sketch.
    """
    limit = F.lit(_LOWEST + int(_RANGE * fraction))

    def lowest(spans: Column) -> Column:
        low = F.filter(spans, lambda x: x < limit)
        return F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low))).otherwise(
            F.filter(F.array(F.array_min(spans)), lambda x: x.isNotNull()))

    def whole(w: Column) -> Column:
        count = F.greatest(F.size(w) - (words - 1), F.least(F.size(w), F.lit(1)))
        return F.slice(runs_joined(w, words, hash_pair), F.lit(1), count)

    return bind(bind(alphanumeric_words(text), whole), lowest)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the larger one holds too.

    Two empty sketches are alike (1), an empty and another one are not (0).
    """
    least = F.least(F.size(a), F.size(b))
    return (F.when(least > 0, F.size(F.array_intersect(a, b)) / least)
            .when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(0.0))


def as_string(hashes: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash, in order."""
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def with_next(docs: DataFrame, columns: dict[str, Column], block: int = 4096) -> DataFrame:
    """Append the values that the next document holds, by ``doc_id``; after the last comes the first.

    ``columns`` maps each new name to an expression over ``doc_id`` and ``text``; a name
    that ``docs`` has stands for that column. IDs are integers. They are cut into blocks of ``block`` consecutive values: a window finds the
    next row inside a block, and one row for each block leads to the start of the next
    block. Rows with equal IDs follow each other by text, a NULL ID comes first, and a
    single row is its own next.
    """
    rows = docs.withColumns({
        "_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST)),
        "_block": F.coalesce(F.floor(F.col("doc_id") / block), F.lit(_LOWEST))})
    firsts = rows.groupBy("_block").agg(F.min("_id").alias("_id"))
    # Sparse IDs make nearly a block for each row, so the blocks are numbered by a distributed sort.
    numbered = with_global_position(firsts, [F.col("_block")], "_at")
    following = F.pmod(F.col("_at") - 1, F.lit(max(numbered.count(), 1)))
    links = numbered.select(F.col("_block").alias("_before"), "_at").join(
        numbered.select("_id", following.alias("_at")), "_at").drop("_at")
    heads = (rows.join(links, "_id").groupBy("_before").agg(F.min("text").alias("text"))
             .select(F.col("_before").alias("_block"),
                     F.struct(*[c.alias(n) for n, c in columns.items()]).alias("_head")))
    # The columns are shuffled as they are, each once, and only then bundled.
    inside = Window.partitionBy("_block").orderBy("_id", "text")
    followed = rows.withColumns({f"_own_{n}": c for n, c in columns.items() if n not in docs.columns})
    name = {n: n if n in docs.columns else f"_own_{n}" for n in columns}
    followed = followed.withColumns(
        {"_followed": F.lead(F.lit(True)).over(inside)} | {f"_next_{n}": F.lead(name[n]).over(inside) for n in columns})
    return followed.join(heads, "_block").select(
        *docs.columns, F.struct(*[F.col(name[n]).alias(n) for n in columns]).alias("_own"),
        F.when(F.col("_followed"), F.struct(*[F.col(f"_next_{n}").alias(n) for n in columns]))
        .otherwise(F.col("_head")).alias("_next"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and a copy of it whose end comes from the next document.

    In the copy the last quarter of the characters gives way to as many from the start of
    the next document by ``doc_id``. ``near_edited`` and ``near_next`` say how much of the
    document the sketches find in that copy and in the next document. Repeated rows stay,
    a NULL text counts as empty, and other columns of ``docs`` are left out.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Sketches do not compress, so they are made after the shuffle, from the texts.
    rows = with_next(texts, {"text": F.col("text")})
    n, m = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - m),
                      F.substring("_next.text", F.lit(1), m))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"),
                       sketch(F.col("text")).alias("own"), sketch(F.col("_next.text")).alias("following"))
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       "own", "following", sketch(F.col("edited")).alias("changed"))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256",
        as_string(F.col("own")).alias("fingerprint"),
        as_string(F.col("changed")).alias("edited_fingerprint"),
        containment(F.col("own"), F.col("changed")).alias("near_edited"),
        containment(F.col("own"), F.col("following")).alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table."""
    return edited_fingerprints(table(spark, tables_dir, "documents"))
