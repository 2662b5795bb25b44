"""A global shuffle of documents into equal shards, by a two-pass external shuffle.

The first pass scatters rows uniformly over buckets that fit into a task's memory, by a
seeded hash. The second shuffles each bucket with Fisher-Yates. One bucket after the other
then forms a random order of all rows, which is cut into shards whose row counts differ by
one at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import table

BUCKET_BYTES = 16 << 20


def fisher_yates(n: int, seed: int) -> np.ndarray:
    """A random permutation of 0 to n - 1: each place swaps with one that isn't settled yet."""
    out = np.arange(n)
    picks = np.random.default_rng(seed).integers(0, np.arange(n, 0, -1)) if n else out
    for i, k in enumerate(picks.tolist()):
        out[i], out[i + k] = out[i + k], out[i]
    return out


def shuffled_shards(docs: DataFrame, shards: int = 16, seed: int = 0,
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Append ``shard`` and ``slot``, the row's place in its shard, to whole documents.

    The hash covers doc_id, the text and the row's place in the input, so repeated rows
    spread like any others; the same files and ``seed`` give the same order again. NULLs
    are kept. Columns of ``docs`` named shard or slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    total = docs.agg(F.sum(size.cast("long")).alias("n")).first().n or 0
    buckets = max(1, -(-total // bucket_bytes))
    mixed = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"), F.monotonically_increasing_id())
    rows = docs.withColumn("_order", mixed).withColumn("_bucket", F.pmod("_order", F.lit(buckets)))

    counts = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_bucket")
    starts = counts.select("_bucket", (F.sum("_rows").over(running) - F.col("_rows")).alias("_start"),
                           F.sum("_rows").over(Window.partitionBy()).alias("_all"))

    def shuffle(key: tuple, bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values("_order", kind="stable", ignore_index=True)
        bucket = bucket.take(fisher_yates(len(bucket), seed + int(key[0])))
        return bucket.drop(columns="_order").assign(_place=np.arange(len(bucket), dtype=np.int64))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    placed = rows.groupBy("_bucket").applyInPandas(shuffle, f"{fields}, _bucket long, _place long")
    at, n = F.col("_start") + F.col("_place"), F.col("_all")
    # Shard s holds the places from ceil(s * n / shards) on.
    shard = F.floor(at * shards / n)
    first = lambda s: F.expr("0") + F.floor((s * n + (shards - 1)) / shards)
    return placed.join(starts, "_bucket").withColumn("shard", shard.cast("int")).withColumn(
        "slot", (at - first(F.col("shard"))).cast("long")).select(*docs.columns, "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 0) -> None:
    """Write shuffled documents as Parquet, a folder for each shard, rows in order of slot."""
    out = shuffled_shards(docs, shards, seed)
    out.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every row of ``documents``, with a checksum of the text that went there."""
    out = shuffled_shards(table(spark, tables_dir, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return out.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
