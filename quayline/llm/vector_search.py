"""Approximate nearest neighbours through low-dimensional projections.

Vectors are projected to a few dimensions with normally distributed weights, so the squared
projected distance of two vectors, divided by their true one, follows a chi-square
distribution. The projections lie in a kd-tree whose top levels deal them out to cells,
searched by one task for every few thousand queries. A query takes the tree's leaves in order of projected distance and verifies
the true similarity of their vectors, until the chi-square test says that a nearer vector
would by now have been met; cells beyond that distance never see the query.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.llm.common import stored

DIMENSIONS = 8
CONFIDENCE = 0.95
CELL = 16_384
"""Vectors of a cell, about."""
LEAF = 128
QUERIES = 4_096
"""Queries that one task puts to a cell, about."""
SPLIT_SAMPLE = 20_000
"""Most projections that set the borders of the cells; every vector is indexed."""


def chi_square(x: float) -> float:
    """Cumulative chi-square distribution with ``DIMENSIONS`` (an even number) degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(DIMENSIONS // 2))


def stopping_ratio() -> float:
    """Squared projected distance, in squared true distances, at which the test holds."""
    low, high = 0.0, 200.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle) < CONFIDENCE else (low, middle)
    return high


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def project(vectors: np.ndarray) -> np.ndarray:
    weights = np.random.default_rng(11).normal(size=(vectors.shape[1], DIMENSIONS))
    return unit(vectors) @ weights


def split(points: np.ndarray, rows: np.ndarray, size: float, low: np.ndarray, high: np.ndarray):
    """Halve points at the median of their widest dimension until ``size`` are left; yields rows and box."""
    spread = np.ptp(points[rows], axis=0) if len(rows) else np.zeros(DIMENSIONS)
    if len(rows) <= size or not spread.max():
        yield rows, low, high
        return
    axis = int(spread.argmax())
    values = points[rows, axis]
    border = np.partition(values, len(values) // 2)[len(values) // 2]
    if not (values < border).any():
        border = values[values > border].min()
    left_high, right_low = high.copy(), low.copy()
    left_high[axis] = right_low[axis] = border
    yield from split(points, rows[values < border], size, low, left_high)
    yield from split(points, rows[values >= border], size, right_low, high)


def boxes(points: np.ndarray, size: float) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    infinite = np.full(DIMENSIONS, np.inf)
    return list(split(points, np.arange(len(points)), size, -infinite, infinite))


def box_distance(query: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from a projected query to each box."""
    return (np.maximum(np.maximum(low - query, query - high), 0) ** 2).sum(axis=-1)


def search_cell(points: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The nearest ``k`` of a cell's vectors for each query; ``reach`` bounds the squared true distance.

    Of equally near vectors those with the smaller ``_first`` are taken.
    """
    columns = ["_query", "_point", "_first", "score"]
    if not len(points) or not len(queries):
        return pd.DataFrame(columns=columns)
    points = points.sort_values("_first", kind="stable")
    keys, first, vectors = points["_point"].to_numpy(), points["_first"].to_numpy(), unit(np.stack(points["_vector"]))
    projected = project(vectors)
    rows = [r for r, _, _ in boxes(projected, LEAF)]
    low = np.stack([projected[r].min(axis=0) for r in rows])
    high = np.stack([projected[r].max(axis=0) for r in rows])
    ratio, found = stopping_ratio(), []
    targets = unit(np.stack(queries["_vector"]))
    for query, target, place, reach in zip(queries["_query"], targets, project(targets), queries["reach"]):
        distance = box_distance(place, low, high)
        best_rows, best = np.empty(0, int), np.empty(0)
        for leaf in np.argsort(distance, kind="stable"):
            if distance[leaf] > reach * ratio:
                break
            best_rows = np.append(best_rows, rows[leaf])
            best = np.append(best, vectors[rows[leaf]] @ target)
            order = np.lexsort((best_rows, -best))[:k]
            best_rows, best = best_rows[order], best[order]
            if len(best) == k:
                reach = min(reach, 2 - 2 * best[-1])
        found.append(pd.DataFrame({"_query": query, "_point": keys[best_rows], "_first": first[best_rows], "score": best}))
    return pd.concat(found)[columns]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows by cosine for every row that ``is_query`` marks.

    Columns query_id, rank, vec_id, score; a row is no neighbour of itself, and ties go to the
    smaller id. Rows whose id or vector is null, or whose vector is zero or not finite, take no
    part. Shorter vectors count as filled up with zeros. Rows that share an id are rows of their
    own: each is searched for, and each can be found. Equal vectors are searched once: of each,
    the k + 1 smallest ids stand for all its rows, which is all that k neighbours can hold.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("_id"), vector.alias("_vector"), is_query.alias("_asks")).filter(
        F.col("_id").isNotNull() & usable(F.col("_vector"))
    )
    longest = rows.agg(F.max(F.size("_vector"))).first()[0] or 0
    rows = rows.withColumn(
        "_vector", F.concat("_vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("_vector")))
    )
    order = Window.partitionBy("_vector").orderBy("_id")
    first = rows.select("_id", "_vector").withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= k + 1)
    points = stored(
        first.groupBy("_vector")
        .agg(F.min("_id").alias("_first"), F.array_sort(F.collect_list("_id")).alias("_ids"))
        .withColumn("_point", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    asking = stored(
        rows.filter("_asks").join(points.select("_vector", "_point"), "_vector").select(
            F.col("_id").alias("query_id"), F.col("_point").alias("_query")
        ),
        "query-rows",
    )

    n = points.count()
    share = min(1.0, SPLIT_SAMPLE / max(n, 1))
    by_hash = F.pmod(F.xxhash64("_point"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = points.filter(by_hash).select("_vector").toArrow().column(0).to_pylist()
    size = CELL * max(len(sample), 1) / max(n, 1)
    cells = boxes(project(np.array(sample)), size) if sample else boxes(np.zeros((0, DIMENSIONS)), 1)
    low, high = np.stack([c[1] for c in cells]), np.stack([c[2] for c in cells])
    ratio = stopping_ratio()

    def home(frames):
        for frame in frames:
            if len(frame):
                places = project(np.stack(frame["_vector"]))
                yield frame.assign(cell=[int(box_distance(p, low, high).argmin()) for p in places])

    def further(frames):
        """Cells other than the home cell that may hold nearer vectors."""
        for frame in frames:
            if len(frame):
                places = project(np.stack(frame["_vector"]))
                near = [
                    [int(c) for c in np.flatnonzero(box_distance(p, low, high) <= reach * ratio) if c != own]
                    for p, reach, own in zip(places, frame["reach"], frame["cell"])
                ]
                yield frame.drop(columns="cell").assign(cell=near).explode("cell").dropna(subset=["cell"])

    id_type = rows.schema["_id"].dataType.simpleString()
    homed = stored(
        points.drop("_ids").mapInPandas(home, f"_vector array<double>, _first {id_type}, _point long, cell int"), "cells"
    )
    asked = stored(
        homed.join(asking.select(F.col("_query").alias("_point")), "_point", "left_semi").select(
            "_vector", F.col("_point").alias("_query"), F.lit(4.0).alias("reach"), "cell"
        ),
        "homed-queries",
    )

    def search(wanted: DataFrame) -> DataFrame:
        parts = wanted.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / QUERIES).alias("_parts"))
        dealt = wanted.join(parts, "cell").withColumn("_part", F.pmod(F.xxhash64("_query"), "_parts")).drop("_parts")
        copied = homed.join(parts, "cell").select(
            *homed.columns, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("_part")
        )
        return dealt.groupBy("cell", "_part").cogroup(copied.groupBy("cell", "_part")).applyInPandas(
            lambda q, p: search_cell(p, q, k + 1), f"_query long, _point long, _first {id_type}, score double"
        )

    near = stored(search(asked), "first-neighbours")
    reached = near.groupBy("_query").agg(
        F.when(F.count(F.lit(1)) > k, 2 - 2 * F.min("score")).otherwise(4.0).alias("reach")
    )
    rest = asked.drop("reach").join(reached, "_query", "left").fillna(4.0, ["reach"])
    routed = rest.select("_vector", "_query", "reach", "cell").mapInPandas(further, asked.schema)
    found = near.union(search(stored(routed, "further-cells")))
    nearer = Window.partitionBy("_query").orderBy(F.desc("score"), "_first")
    best = found.withColumn("_n", F.row_number().over(nearer)).filter(F.col("_n") <= k + 1)
    itself = F.col("_point") == F.col("_query")
    entries = F.transform("_ids", lambda i: F.struct((-F.col("score")).alias("_far"), i.alias("vec_id"), itself.alias("_same")))
    listed = (
        best.join(points.select("_point", "_ids"), "_point")
        .groupBy("_query")
        .agg(F.array_sort(F.flatten(F.collect_list(entries))).alias("_near"))
    )
    own = F.array_position(F.transform("_near", lambda e: e["_same"] & (e["vec_id"] == F.col("query_id"))), True)
    others = F.filter("_near", lambda e, i: i + 1 != F.col("_own"))
    return (
        asking.join(listed, "_query")
        .withColumn("_own", own)
        .select("query_id", F.posexplode(F.slice(others, 1, k)).alias("rank", "_found"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), "_found.vec_id", (-F.col("_found._far")).alias("score"))
    )
