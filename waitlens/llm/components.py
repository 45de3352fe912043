"""Connected components of a graph given as links, by repeated star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.llm.store import keep


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link the ends ``b`` of every ``a`` to the smallest node among ``a`` and its ends."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: ``node`` and ``component``.

    ``links`` has numbers ``a`` and ``b``; their order, repeats and loops do not matter.
    Alternating large-star and small-star steps bring every node next to the smallest of
    its component in a number of rounds that grows with the logarithm of its size.  Only
    minima are aggregated, so a node with very many links is never gathered in one place.
    """
    links = keep(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        large = (_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a != b").distinct())
        small = _to_smallest(large)
        links = keep(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                     .union(small.select("a", F.col("least").alias("b"))).where("a != b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = now
