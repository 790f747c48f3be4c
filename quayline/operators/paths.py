"""Shortest paths over a graph that no single machine has to hold."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.sources.storage import kept


def shortest_from_any(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """For every node that can be reached, the length of the shortest path from any start, and that start.

    ``edges`` has columns a, b and length, positive and usable both ways; ``starts`` has node.
    Returns node, length and start. Nodes that don't occur in ``edges`` are allowed.

    Every round follows the edges from the nodes whose path became shorter in the round
    before, so there are as many rounds as edges in the longest of the shortest paths, and
    late rounds touch few nodes. Candidates are reduced to the shortest per node before they
    are shuffled. Each round is stored; a lost executor costs no more than its part of one round.

    An edge no shorter than a known path to its end can never shorten that path. Such edges, most of
    a dense graph after the first round, are left out after rounds 1, 2, 4, 8 and so on.
    """
    best = kept(starts.select("node", F.lit(0.0).alias("length"), F.col("node").alias("start")).distinct(), "paths")
    both = edges.select("a", "b", "length").union(edges.select("b", "a", "length")).filter("length is not null")
    edges = kept(both.join(best.select(F.col("node").alias("b")), "b", "left_anti"), "edges")
    shorter = best
    for done in count(1):
        ahead = shorter.withColumnsRenamed({"node": "a", "length": "so_far"}).join(edges, "a")
        path = F.min(F.struct((F.col("so_far") + F.col("length")).alias("length"), "start"))
        reached = ahead.groupBy(F.col("b").alias("node")).agg(path.alias("path")).select("node", "path.length", "path.start")
        known = best.select("node", F.col("length").alias("known"))
        shorter = reached.join(known, "node", "left").filter("known is null or length < known").drop("known")
        shorter = kept(shorter, "shorter-paths")
        if shorter.isEmpty():
            return best
        best = kept(best.join(shorter.select("node"), "node", "left_anti").union(shorter), "paths")
        if done & (done - 1) == 0:
            known = best.select(F.col("node").alias("b"), F.col("length").alias("known"))
            edges = kept(edges.join(known, "b", "left").filter("known is null or length < known").drop("known"), "edges")
