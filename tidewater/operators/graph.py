"""Connected components of entities that share linking keys.

Entities (bookings, members) are linked through shared keys (e-mail addresses, member
numbers, bookings). They are numbered first, so that all rounds handle numbers instead of
texts. Every key links its entities to one of them. Each round then merges every entity into
the smallest of its neighbours and goes on with the links that are left between the merged
ones, so rounds shrink quickly and finished components drop out.

A key that a tenth of all entities share, such as a tour operator's account, is only ever
reduced to a combinable minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import saved


def _merge_rounds(pairs: DataFrame) -> DataFrame | None:
    """The number that stands for each linked number's component: (n, root); None without links.

    ``pairs`` holds links between different numbers, as a and b.
    """
    rounds = []
    while not pairs.isEmpty():
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = saved(both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("n"), F.least("a", "b").alias("root")))
        rounds.append(merged)
        ends = [merged.select(F.col("n").alias(c), F.col("root").alias(f"{c}_root")) for c in ("a", "b")]
        pairs = saved(pairs.join(ends[0], "a").join(ends[1], "b").where("a_root <> b_root").select(
            F.greatest("a_root", "b_root").alias("a"), F.least("a_root", "b_root").alias("b")).distinct())
    roots = rounds.pop() if rounds else None
    while rounds:
        later = roots.select(F.col("n").alias("root"), F.col("root").alias("last"))
        roots = rounds.pop().join(later, "root", "left").select("n", F.coalesce("last", "root").alias("root"))
    return roots


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Label every node with the smallest node ID of its component, and count that: (node, label, size).

    ``nodes`` holds one column ``node``; ``edges`` links ``node`` to ``key``. Edges of other
    nodes are ignored.
    """
    # Numbers don't follow the order of IDs: chains of neighbouring IDs would take many rounds.
    numbered = saved(nodes.select(F.col(node).alias("node")).where("node IS NOT NULL").distinct()
                     .withColumn("n", F.monotonically_increasing_id()))
    held = saved(edges.select(F.col(node).alias("node"), F.col(key).alias("key")).where(
        "node IS NOT NULL AND key IS NOT NULL").join(numbered, "node").select("n", "key"))
    hubs = held.groupBy("key").agg(F.min("n").alias("hub"), F.max("n").alias("last")).where("hub < last")
    roots = _merge_rounds(saved(held.join(hubs, "key").where("n <> hub").select(
        F.col("n").alias("a"), F.col("hub").alias("b")).distinct()))
    if roots is None:
        return numbered.select("node", F.col("node").alias("label"), F.lit(1).cast("long").alias("size"))
    placed = saved(numbered.join(roots, "n", "left").select("node", "root"))
    linked = placed.where("root IS NOT NULL")
    components = linked.groupBy("root").agg(F.min("node").alias("label"), F.count(F.lit(1)).alias("size"))
    return linked.join(components, "root").select("node", "label", "size").unionByName(
        placed.where("root IS NULL").select("node", F.col("node").alias("label"), F.lit(1).cast("long").alias("size")))


def with_component_size(labels: DataFrame, id_col: str, label_col: str, size_col: str) -> DataFrame:
    """Name the columns of :func:`connected_components`."""
    return labels.select(F.col("node").alias(id_col), F.col("label").alias(label_col), F.col("size").alias(size_col))
