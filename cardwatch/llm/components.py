"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of ``links(a, b)``.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows.
    The links shrink to stars in a number of rounds that grows with the
    logarithm of the longest chain.  A node's neighbours are never gathered:
    their minimum is aggregated and joined back.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = saved(links.where("a != b").select(larger, smaller).distinct(), "links")
    before = None
    while (state := _state(links)) != before:
        before = state
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours b of a go to the smallest node around a.
        links = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("m"))
        tied = links.join(lowest, "a")
        links = (
            tied.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(lowest.select("a", "m"))
            .where("a != b")
            .distinct()
        )
        links = saved(links, "links")
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return row[0], row[1]
