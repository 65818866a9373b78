"""Connected components of a link table, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id of ``links(a, b)``; component is its smallest id.

    Each pass hangs the neighbours of an id under the smallest of them, first the
    larger neighbours, then the smaller ones, until every id points at the smallest
    of its component. Passes are written to the shared work folder, so a lost
    executor never repeats more than one; their number grows with the logarithm of
    the longest chain. Links with a null or to itself add nothing.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        down = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = down.where("a <> b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("low"))
        links = (down.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", F.col("low").alias("b"))).distinct())
        links = stored(links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
