"""Connected components of a graph given by pairs, in a logarithmic number of rounds.

Each round alternates two steps. In the large-star step every node links its larger
neighbours to its smallest neighbour; in the small-star step it links its smaller neighbours
and itself to the smallest of them. Paths shorten by about half each round, until every node
hangs directly on the smallest of its component.

A node with very many neighbours never has them gathered in one place: its smallest one is a
combinable minimum, and the join that hands it out is one that Spark can split by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import shared_dir


def _star(pairs: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours on one side of each node to the smallest of its neighbours and itself.

    ``pairs`` holds each link once, as a > b.
    """
    flipped = pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = pairs.unionByName(flipped) if larger else pairs
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    if larger:
        # The larger neighbours b of a go to m, which is a itself or smaller.
        linked = flipped.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = pairs.join(least, "a").select("b", "m").unionByName(least.select(F.col("a").alias("b"), "m"))
        linked = linked.select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.where("a > b").distinct()


def components(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label each linked node with the smallest node of its component: (node, component).

    Nodes without a link, and links from a node to itself or to NULL, are left out.
    """
    shared_dir(pairs.sparkSession)  # makes sure that checkpoints have a place
    pairs = pairs.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        f"`{a}` IS NOT NULL AND `{b}` IS NOT NULL AND `{a}` <> `{b}`").distinct().checkpoint()
    state = None
    while True:
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                        F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == state or not now[0]:
            break
        state = now
        pairs = _star(_star(pairs, larger=True), larger=False).checkpoint()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
