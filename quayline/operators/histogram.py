"""Equal-width histograms computed on the cluster.

Bins run from the minimum ``lo`` to the maximum ``hi`` of the non-null values (from
``lo - 0.5`` to ``hi + 0.5`` when they are equal). Bin ``i`` is
``[lo + i*w, lo + (i+1)*w)`` with ``w = (hi - lo) / bins``, and the last bin is closed on
both sides. A value's bin is the number of inner edges ``lo + i*w`` that are <= it, the
rule NumPy applies, which float division alone gets wrong near the edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bin_index(v: Column, lo: Column, w: Column, bins: int) -> Column:
    """Bin of ``v``: a division estimate corrected by one step against the exact edges."""
    est = F.least(F.greatest(F.floor((v - lo) / w), F.lit(0)), F.lit(bins - 1)).cast("int")

    def edge(i: Column) -> Column:
        return lo + i.cast("double") * w

    return (
        F.when((est > 0) & (edge(est) > v), est - 1)
        .when((est < bins - 1) & (edge(est + 1) <= v), est + 1)
        .otherwise(est)
    )


def histogram(df: DataFrame, value: str | Column, bins: int) -> DataFrame:
    """Counts per bin, with empty bins as 0; no rows if there is no value.

    Returns ``bin, bin_lo, bin_hi, n``. The range is a scalar subquery, and the counts per
    bin are partial-aggregated before the shuffle, so no row of the table is moved.
    """
    v = F.col(value) if isinstance(value, str) else value
    vals = df.select(v.cast("double").alias("__v")).filter(F.col("__v").isNotNull())
    rng = vals.agg(F.min("__v").alias("__lo0"), F.max("__v").alias("__hi0"))
    widen = F.when(F.col("__lo0") == F.col("__hi0"), 0.5).otherwise(0.0)
    rng = rng.select((F.col("__lo0") - widen).alias("__lo"), (F.col("__hi0") + widen).alias("__hi"))
    m = rng.select(F.struct("__lo", ((F.col("__hi") - F.col("__lo")) / F.lit(float(bins))).alias("__w"))).scalar()
    lo, w = m.getField("__lo"), m.getField("__w")
    counts = vals.groupBy(bin_index(F.col("__v"), lo, w, bins).alias("bin")).agg(F.count(F.lit(1)).alias("__n"))
    domain = (
        df.sparkSession.range(bins)
        .select(F.col("id").cast("int").alias("bin"), lo.alias("__lo"), w.alias("__w"))
        .filter(F.col("__lo").isNotNull())
    )
    b = F.col("bin").cast("double")
    return domain.join(counts, on="bin", how="left").select(
        F.col("bin").cast("bigint").alias("bin"),
        (F.col("__lo") + b * F.col("__w")).alias("bin_lo"),
        (F.col("__lo") + (b + 1.0) * F.col("__w")).alias("bin_hi"),
        F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("n"),
    )
