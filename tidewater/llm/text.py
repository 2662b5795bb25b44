"""Text expressions and settings shared by the training-data operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import shared_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Everything that separates alphanumeric words: ASCII apart from digits and letters.
NON_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATORS = "".join(chr(i) for i in range(128) if not chr(i).isalnum())


def ascii_lower(c: Column) -> Column:
    """Lower-case A to Z only; every other character stays as it is."""
    return F.translate(c, _UPPER, _UPPER.lower())


def alphanumeric_words(c: Column) -> Column:
    """Lower-cased runs of digits, letters and non-ASCII characters; NULL has none."""
    # Trimmed first, so that the split leaves no empty piece at either end.
    return bind(F.btrim(ascii_lower(c), F.lit(_SEPARATORS)), lambda t: F.when(
        F.length(t) > 0, F.split(t, NON_ALPHANUMERIC)).otherwise(F.array().cast("array<string>")))


def alphanumeric_word_count(c: Column) -> Column:
    """Number of such words; NULL has none."""
    t = F.btrim(c, F.lit(_SEPARATORS))
    return F.when(F.length(t) > 0, F.size(F.split(t, NON_ALPHANUMERIC))).otherwise(0)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once for all its uses."""
    return F.element_at(F.transform(F.array(value), use), 1)


def hash_pair(a: Column, b: Column) -> Column:
    """64-bit hash of two values in order."""
    return F.xxhash64(a, b)


def runs_joined(values: Column, width: int, join: Callable[[Column, Column], Column]) -> Column:
    """Combine each element of an array with the ``width - 1`` after it.

    The reach doubles from step to step, so ``width`` elements take about log2(width)
    passes. The last ``width - 1`` results are incomplete.
    """
    def grow(level: Column, reach: int) -> Column:
        if reach == width:
            return level
        pair = lambda a, b: join(a, b)
        if 2 * reach <= width:
            return bind(F.zip_with(level, _from(level, reach), pair), lambda v: grow(v, 2 * reach))
        # The rest overlaps with what is there if ``join`` allows it, else it is a new run.
        rest = width - reach
        tail = _from(level, rest) if join is F.least else _from(runs_joined(values, rest, join), reach)
        return F.zip_with(level, tail, pair)

    return bind(values, lambda v: grow(v, 1))


def _from(a: Column, start: int) -> Column:
    return F.slice(a, start + 1, F.greatest(F.size(a) - start, F.lit(0)))


def text_key(c: Column) -> Column:
    """128 bits that identify a text (NULL counts as empty)."""
    t = F.coalesce(c, F.lit(""))
    return F.struct(F.xxhash64(t).alias("a"), F.xxhash64(F.lit(7), t).alias("b"))


def bundled(rows: DataFrame, *used: str) -> DataFrame:
    """The columns in use and a struct ``row`` of all others, so that a job can add any name."""
    return rows.select(*used, F.struct(F.lit(True).alias("_"), *[
        rows[f"`{c}`"].alias(f"_{c}") for c in rows.columns if c not in used]).alias("row"))


def unbundled(rows: DataFrame, like: DataFrame, *more: str) -> DataFrame:
    """The columns of ``like`` in their order, out of rows that were bundled, then ``more``."""
    return rows.select(*[F.col("row").getField(f"_{c}").alias(c) if f"_{c}" in rows.schema["row"].dataType.names
                         else F.col(c) for c in like.columns], *more)


def scratch_table(spark: SparkSession, name: str) -> str:
    """A fresh path for an intermediate table in the cluster's shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def release(spark: SparkSession, *paths: str) -> None:
    """Delete scratch tables that nothing reads any more, and have Spark drop old shuffle files.

    Spark keeps the files of a shuffle until its driver collects garbage, which may take long
    enough for many steps to fill the disks.
    """
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    spark._jvm.System.gc()


def table(spark: SparkSession, tables_dir: str, name: str):
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
