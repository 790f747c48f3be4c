"""Nearest points on the globe that meet a minimum, without comparing all pairs.

Points are placed on the unit sphere, and the cube around it is cut into cells, each again
into 64, level by level. A cell knows the box around its points and the largest value among
them. A search goes down the levels: a cell whose largest value is enough certainly holds a
match no farther than the far corner of its box, so every cell that begins beyond the
nearest such corner is left out. A few cells a level remain, however far the match is.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.sources.storage import kept

EARTH_KM = 6371.0
LEVELS = 7
"""Cells of the last level are less than a kilometre wide."""
AXES = ("x", "y", "z")
SLACK = 1e-9
"""Allowance for rounding in comparisons of distances on the unit sphere, some millimetres."""


def _placed(df: DataFrame, lat: str, lon: str) -> DataFrame:
    phi, lam = F.radians(lat), F.radians(lon)
    return df.withColumns({"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)})


def _cell(level: int) -> Column:
    """Number of a point's cell: two bits a level for each axis, the top level first."""
    steps = [F.least(F.floor((F.col(a) + 1) / 2 * 4**level), F.lit(4**level - 1)) for a in AXES]
    return (steps[0] * 4**level + steps[1]) * 4**level + steps[2]


def _squared(*parts: Column) -> Column:
    return sum((p * p for p in parts[1:]), parts[0] * parts[0])


def nearest_with_minimum(searches: DataFrame, points: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """For every search the nearest point whose value is at least the search's own, with the distance in kilometres.

    Both have a unique ``key``, ``value`` and coordinates in degrees. Returns key, found (the
    point's key) and distance_km; ties, to a millimetre, go to the lowest key. Rows without a
    value or coordinates take no part, and searches without a match are left out.
    """
    complete = f"value is not null and {lat} is not null and {lon} is not null"
    # Of points in one place with one value, only the first can be an answer.
    points = points.filter(complete).groupBy(lat, lon, "value").agg(F.min("key").alias("found"))
    points = _placed(points, lat, lon)
    cells = F.array(*[F.struct(F.lit(n).alias("level"), _cell(n).alias("cell"), _cell(n - 1).alias("parent")) for n in range(1, LEVELS + 1)])
    box = [f(a).alias(f"{name}_{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max))]
    tree = points.select("*", F.inline(cells)).groupBy("level", "cell", "parent").agg(F.max("value").alias("most"), *box)
    tree = kept(tree, "cells")

    near = F.sqrt(_squared(*[F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)) for a in AXES]))
    far = F.sqrt(_squared(*[F.greatest(F.abs(F.col(f"low_{a}") - F.col(a)), F.abs(F.col(f"high_{a}") - F.col(a))) for a in AXES]))
    own = ["key", "value", *AXES]
    left = _placed(searches.filter(complete), lat, lon).select(*own, F.lit(0).cast("long").alias("cell"))
    for level in range(1, LEVELS + 1):
        below = tree.filter(F.col("level") == level).drop("level").withColumnsRenamed({"cell": "below", "parent": "cell"})
        # Only the bound of each search is shuffled, not all the cells it is taken from.
        enough = left.join(below, "cell").filter("most >= value").groupBy("key").agg(F.min(far).alias("enough"))
        seen = left.join(enough, "key").join(below, "cell").filter("most >= value").filter(near <= F.col("enough") + SLACK)
        left = kept(seen.select(*own, F.col("below").alias("cell")), "cells-left")

    points = points.select(_cell(LEVELS).alias("cell"), "found", F.col("value").alias("has"), *[F.col(a).alias(f"to_{a}") for a in AXES])
    half = F.sqrt(_squared(*[F.col(f"to_{a}") - F.col(a) for a in AXES])) / 2
    km = 2 * EARTH_KM * F.asin(F.least(half, F.lit(1.0)))
    pairs = left.join(points, "cell").filter("has >= value").withColumn("distance_km", km)
    best = F.min(F.struct(F.round("distance_km", 6), "found", "distance_km")).alias("best")
    return pairs.groupBy("key").agg(best).select("key", "best.found", "best.distance_km")


def around(points: DataFrame, radius_km: float, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """For every place, what lies within ``radius_km`` and the nearest usable point beyond it.

    ``points`` has a unique ``key``, ``amount``, ``usable`` and coordinates in degrees, none
    of them null but ``amount``. Returns one row per distinct place: its coordinates, n_within and
    amount_within (itself included, null amounts as 0), and found (a point's key) with
    distance_km, both null if nothing usable lies beyond. Ties, to a millimetre, go to the lowest key.

    Cells that lie within the radius as a whole count at once by their sums, so the work for
    a place follows the length of the circle around it, not the number of points inside.
    """
    usable = F.min(F.when(F.col("usable"), F.col("key"))).alias("found")
    places = points.groupBy(lat, lon).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"), usable, F.min("key").alias("place"))
    places = kept(_placed(places, lat, lon), "places")
    cells = F.array(*[F.struct(F.lit(n).alias("level"), _cell(n).alias("below"), _cell(n - 1).alias("cell")) for n in range(1, LEVELS + 1)])
    box = [f(a).alias(f"{name}_{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max))]
    tree = places.select("*", F.inline(cells)).groupBy("level", "below", "cell")
    tree = kept(tree.agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.count("found").alias("n_usable"), *box), "cells")

    near = F.sqrt(_squared(*[F.greatest(F.col(f"low_{a}") - F.col(f"at_{a}"), F.col(f"at_{a}") - F.col(f"high_{a}"), F.lit(0.0)) for a in AXES]))
    far = F.sqrt(_squared(*[F.greatest(F.abs(F.col(f"low_{a}") - F.col(f"at_{a}")), F.abs(F.col(f"high_{a}") - F.col(f"at_{a}"))) for a in AXES]))
    edge = 2 * math.sin(min(radius_km / EARTH_KM, math.pi) / 2)
    within, beyond = F.col("far") < edge - SLACK, F.col("near") > edge + SLACK
    own = ["place", *[f"at_{a}" for a in AXES], "enough"]
    left = places.select("place", *[F.col(a).alias(f"at_{a}") for a in AXES], F.lit(None).cast("double").alias("enough"), F.lit(0).cast("long").alias("cell"))
    sums = [F.sum("n").alias("n"), F.sum("amount").alias("amount")]
    counted = []
    for level in range(1, LEVELS + 1):
        children = tree.filter(F.col("level") == level).drop("level")
        if level <= 2:  # at most 64 and 4,096 cells
            children = F.broadcast(children)
        # Only the bound of each place is shuffled, not all the cells it is taken from.
        seen = left.join(children, "cell").withColumns({"near": near, "far": far})
        nearer = seen.filter(beyond & (F.col("n_usable") > 0)).groupBy("place").agg(F.min("far").alias("nearer"))
        left = left.join(nearer, "place", "left").withColumn("enough", F.least("enough", "nearer"))
        hopeless = beyond & ((F.col("n_usable") == 0) | (F.col("near") > F.col("enough") + SLACK))
        seen = left.join(children, "cell").withColumns({"near": near, "far": far}).filter(~F.coalesce(hopeless, F.lit(False)))
        seen = kept(seen.select(*own, "below", "n", "amount", within.alias("inside")), "cells-around")
        counted.append(seen.filter("inside").groupBy("place").agg(*sums))
        left = seen.filter("not inside").select(*own, F.col("below").alias("cell"))

    last = places.select(_cell(LEVELS).alias("cell"), "n", "amount", "found", *AXES)
    half = F.sqrt(_squared(*[F.col(a) - F.col(f"at_{a}") for a in AXES])) / 2
    km = 2 * EARTH_KM * F.asin(F.least(half, F.lit(1.0)))
    pairs = kept(left.join(last, "cell").select("place", "n", "amount", "found", km.alias("distance_km")), "pairs-around")
    counted.append(pairs.filter(F.col("distance_km") <= radius_km).groupBy("place").agg(*sums))
    totals = reduce(DataFrame.union, counted).groupBy("place").agg(
        F.sum("n").alias("n_within"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_within")
    )
    open_ones = pairs.filter((F.col("distance_km") > radius_km) & F.col("found").isNotNull())
    nearest = open_ones.groupBy("place").agg(F.min(F.struct(F.round("distance_km", 6), "found", "distance_km")).alias("best"))
    return places.select(lat, lon, "place").join(totals, "place").join(nearest, "place", "left").select(
        lat, lon, "n_within", "amount_within", "best.found", "best.distance_km"
    )
