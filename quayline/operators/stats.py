"""Statistical operators, each a single aggregate followed by a projection.

Moments come from Spark's ``regr_*`` and central-moment aggregates, which are merged
across partitions without collecting any values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions import pearson_p, t_two_sided_p


def pearson_r(sxy: Column, sxx: Column, syy: Column) -> Column:
    """r from co-moments; NULL when either variable is constant (no error, unlike ``corr``)."""
    return F.when((sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))


def pearson_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n, r, two-sided p-value, significance at 5%, slope and intercept of y on x.

    Only rows where both x and y are non-null take part.
    """
    X, Y = F.col(x), F.col(y)
    m = df.agg(
        F.regr_count(Y, X).alias("n"),
        F.regr_sxy(Y, X).alias("sxy"),
        F.regr_sxx(Y, X).alias("sxx"),
        F.regr_syy(Y, X).alias("syy"),
        F.regr_avgx(Y, X).alias("mx"),
        F.regr_avgy(Y, X).alias("my"),
    )
    r = pearson_r(F.col("sxy"), F.col("sxx"), F.col("syy"))
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    out = m.select(
        F.col("n").cast("bigint").alias("n"),
        r.alias("r"),
        slope.alias("slope"),
        F.col("mx"),
        F.col("my"),
    )
    p = pearson_p(F.col("r"), F.col("n"))
    return out.select(
        "n",
        "r",
        p.alias("p_value"),
        (p < 0.05).alias("significant"),
        "slope",
        (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair in long form ``(col_a, col_b, r)``.

    All pairs come from one aggregate; each unordered pair is computed once and mirrored,
    so r(a, b) = r(b, a) exactly, and the diagonal is 1 unless the column is constant
    or has fewer than two values.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            k = f"{i}_{columns.index(b)}"
            pairs.append((a, b, k))
            aggs += [
                F.regr_count(F.col(b), F.col(a)).alias(f"n_{k}"),
                F.regr_sxy(F.col(b), F.col(a)).alias(f"sxy_{k}"),
                F.regr_sxx(F.col(b), F.col(a)).alias(f"sxx_{k}"),
                F.regr_syy(F.col(b), F.col(a)).alias(f"syy_{k}"),
            ]
    m = df.agg(*aggs)
    structs = []
    for a, b, k in pairs:
        n, sxy, sxx, syy = (F.col(f"{p}_{k}") for p in ("n", "sxy", "sxx", "syy"))
        if a == b:
            r = F.when((n >= 2) & (sxx > 0), F.lit(1.0))
        else:
            r = F.when(n >= 2, pearson_r(sxy, sxx, syy))
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("r")))
    return m.select(F.inline(F.array(*structs)))


def pooled_t_test(df: DataFrame, value: str, group: Column, high="high", low="low") -> DataFrame:
    """Two-sided pooled-variance Student t-test of ``value`` between two labelled groups.

    ``group`` evaluates to ``high``, ``low`` or NULL (in neither). NULL values are skipped.
    t = (mean_high - mean_low) / sqrt(s2 * (1/n_high + 1/n_low)), where s2 pools the
    squared deviations of both groups over n_high + n_low - 2 degrees of freedom.
    """
    v = F.col(value)
    in_h = group == F.lit(high)
    in_l = group == F.lit(low)
    vh = F.when(in_h, v)
    vl = F.when(in_l, v)
    m = df.agg(
        F.count(vh).alias("n_high"),
        F.count(vl).alias("n_low"),
        F.avg(vh).alias("mean_high"),
        F.avg(vl).alias("mean_low"),
        F.var_pop(vh).alias("vp_high"),
        F.var_pop(vl).alias("vp_low"),
    )
    nh, nl = F.col("n_high"), F.col("n_low")
    dof = nh + nl - 2
    ss = F.coalesce(F.col("vp_high") * nh, F.lit(0.0)) + F.coalesce(F.col("vp_low") * nl, F.lit(0.0))
    s2 = F.try_divide(ss, dof.cast("double"))
    se = F.sqrt(s2 * (F.try_divide(F.lit(1.0), nh) + F.try_divide(F.lit(1.0), nl)))
    t = F.when((nh >= 1) & (nl >= 1) & (dof >= 1), F.try_divide(F.col("mean_high") - F.col("mean_low"), se))
    return m.select(
        "n_high",
        "n_low",
        "mean_high",
        "mean_low",
        t.alias("t_stat"),
        dof.alias("dof"),
    ).select(
        "n_high",
        "n_low",
        "mean_high",
        "mean_low",
        "t_stat",
        t_two_sided_p(F.col("t_stat"), F.col("dof")).alias("p_value"),
    ).withColumn("significant", F.col("p_value") < 0.05)


def zscore_summary(df: DataFrame, value: str, keys: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """Per key: n non-null values, mean, population std and count of |z| > threshold.

    Two aggregates: moments per key, then a count against them. Keys must be non-null.
    The moments table has one row per key, so adaptive execution broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    v = F.col(value)
    moments = df.groupBy(*keys).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("std_pop")
    )
    z = F.try_divide(F.abs(v - F.col("mean")), F.col("std_pop"))
    outliers = (
        df.select(*keys, value)
        .join(moments, on=list(keys), how="inner")
        .groupBy(*keys)
        .agg(F.count_if((F.col("std_pop") > 0) & (z > threshold)).alias("n_outliers"))
    )
    return moments.join(outliers, on=list(keys), how="left").select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        "mean",
        "std_pop",
        F.coalesce(F.col("n_outliers"), F.lit(0)).cast("bigint").alias("n_outliers"),
    )
