"""Exact global positions and tiles without a single-partition window.

``Window.orderBy`` with no ``partitionBy`` moves every row into one task. For
a table of passengers that does not scale, so positions are computed the
distributed way: a range-partitioned sort, a row counter within each sorted
partition, and an offset per partition from a tiny table of partition sizes
(one row per partition). The sorted data is checkpointed to the shared
folder first, so that the sizes and the rows come from the same sort even if
an executor is lost and work is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Append the 0-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) for the
    positions to be deterministic.
    """
    from tidewater.session import shared_dir

    shared_dir(df.sparkSession)
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_mid", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _PARTITION_BITS)
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    within = F.col("_mid") - F.shiftleft(part, _PARTITION_BITS)
    return (sorted_rows.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + within)
            .drop("_mid", "_part", "_offset"))


def tile_of(position: Column, n: Column, tiles: int) -> Column:
    """NTILE bucket (1-based) of a 0-based position among n rows.

    Buckets differ in size by at most one and the larger ones come first.
    """
    q = F.floor(n / tiles)
    r = n % tiles
    big = r * (q + 1)
    return F.when(position < big, F.floor(position / (q + 1)) + 1).otherwise(
        F.floor((position - big) / q) + 1 + r).cast("int")
