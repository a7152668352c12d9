"""Connected components of a graph given as a table of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in links (a, b); a component is named for its smallest id.

    Alternates two steps until each id points at its component's smallest: every node passes its
    smallest neighbour to the larger ones, then to the smaller ones. Both combine before the shuffle,
    and the number of rounds grows with the logarithm of the longest path. The links are read several
    times, so they have to be the same each time: write them first if their order or choice may change. Links with a null end and
    links of an id with itself are left out.
    """
    a, b = F.col("a"), F.col("b")
    edges = links.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(smaller.union(least).distinct())
        ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
            edges.select("v", F.lit(0), F.lit(1)))
        unfinished = ends.groupBy("id").agg(F.sum("below").alias("below"), F.max("above").alias("above")).filter(
            "below > 1 or (below = 1 and above = 1)")
        if unfinished.isEmpty():
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
