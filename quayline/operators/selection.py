"""Exact medians of columns with any number of distinct values.

The median is found by narrowing: a sketch of bounded size proposes two values close to the
wanted rank, exact counts tell where the rank lies, and only rows in that range are looked
at again. The sketch decides how fast the range shrinks, never the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEW = 100_000
"""Values that one task may hold and sort."""
MARGIN = 0.001
"""How far below and above the wanted rank the proposed values lie, as a share of the rows."""
ACCURACY = 10_000


def exact_median(df: DataFrame, column: str, few: int = FEW) -> float | None:
    """Median of the non-null values, interpolated between the middle two; None if there are none.

    Runs right away. Each pass cuts the rows still in question to a few thousandths, so
    a trillion values take three passes.
    """
    values = df.select(F.col(column).cast("double").alias("v")).filter("v is not null")
    n = values.count()
    if n <= few:
        return values.agg(F.median("v")).first()[0]
    lower = value_at(values, (n - 1) // 2, n, few)
    if n % 2:
        return lower
    v = F.col("v")
    upto, following = values.agg(F.count_if(v <= lower), F.min(F.when(v > lower, v))).first()
    return 0.5 * lower + 0.5 * (lower if upto > n // 2 else following)


def value_at(values: DataFrame, rank: int, n: int, few: int = FEW) -> float:
    """The value with ``rank`` smaller or equal ones before it, of the ``n`` rows of column v."""
    v = F.col("v")
    while n > few:
        shares = [max(0.0, rank / n - MARGIN), min(1.0, rank / n + MARGIN)]
        low, high = values.agg(F.percentile_approx("v", shares, ACCURACY)).first()[0]
        counts = values.agg(F.count_if(v < low), F.count_if(v <= low), F.count_if(v < high), F.count_if(v <= high))
        below_low, upto_low, below_high, upto_high = counts.first()
        if rank < below_low:
            values, n = values.filter(v < low), below_low
        elif rank < upto_low:
            return low
        elif rank < below_high:
            values, n, rank = values.filter((v > low) & (v < high)), below_high - upto_low, rank - upto_low
        elif rank < upto_high:
            return high
        else:
            values, n, rank = values.filter(v > high), n - upto_high, rank - upto_high
    return values.agg(F.get(F.sort_array(F.collect_list("v")), F.lit(rank))).first()[0]
