"""Connected groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbooks.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (the lowest id it is connected with) for
    every id in ``links`` (a, b).

    Each round hangs every id, and all that its neighbours know, under the
    lowest neighbour, until all links lead from an id straight to the lowest
    of its group. Rounds grow with the logarithm of the longest chain; each
    is written to the shared work folder. An id with very many links costs no
    more than its links, since only minimums are taken over them.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    before = None
    while True:
        # Large step: neighbours above an id move to its lowest neighbour.
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small step: an id and its lower neighbours move to the lowest of them.
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(low, "u")
        edges = stored(moved.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").union(
            low.select("u", F.col("m").alias("v"))).distinct(), "groups")
        # Settled when the set of links stays the same.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())
