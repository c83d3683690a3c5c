"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkoutlens.llm.storage import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each ``b`` and its neighbours tied to the smallest of them."""
    least = links.groupBy("b").agg(F.least(F.min("a"), F.first("b")).alias("least"))
    return links.join(least, "b").select("b", "a", "least")


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it can reach) of every id in
    ``links`` (columns ``a`` and ``b``).

    Rounds of large-star and small-star steps tie each id to the smallest
    neighbour seen so far, until nothing changes.  Each round is written out."""
    pairs = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "components")
    state = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Large star: the greater neighbours of an id move to its smallest.
        large = _to_smallest(both).where("a > b").select(F.col("least").alias("a"), F.col("a").alias("b")).distinct()
        # Small star: an id and its smaller neighbours move to the smallest.
        tied = _to_smallest(large)
        small = tied.select(F.col("least").alias("a"), "b").union(tied.select(F.col("least").alias("a"), F.col("a").alias("b")))
        pairs = stored(small.where("a != b").distinct(), "components")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return pairs.select(F.col("b").alias("id"), F.col("a").alias("component")).union(pairs.select("a", "a").distinct())
