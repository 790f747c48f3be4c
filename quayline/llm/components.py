"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``links`` (columns a, b): columns node, root.

    Alternates two contractions until nothing changes: every node first points its larger
    neighbours, then its smaller neighbours and itself, at the smallest node it knows. The
    number of links never grows and paths shrink geometrically. Minima are pre-aggregated
    before each shuffle, and every round is stored, so a lost executor costs one round.
    """
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours b of a point at the least node around a.
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Now a > b everywhere: smaller neighbours, and a itself, point at the least of them.
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(small, "a")
        following = stored(
            moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(small.select("a", F.col("m").alias("b")))
            .filter("a != b")
            .distinct(),
            "links",
        )
        if _same(links, following):
            return following.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = following


def _same(a: DataFrame, b: DataFrame) -> bool:
    """Whether two sets of links are equal, by their size and two sums of hashes."""

    def summary(links: DataFrame):
        parts = [F.count(F.lit(1)), *(F.sum(F.xxhash64("a", "b", F.lit(i)).cast("decimal(38,0)")) for i in (0, 1))]
        return links.agg(*parts).first()

    return summary(a) == summary(b)
