"""Analyses of the country logistics scores, alone and against port depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions import indicator, to_number
from quayline.operators.histogram import histogram
from quayline.operators.ranking import top_k
from quayline.operators.rows import scalar
from quayline.operators.selection import exact_median
from quayline.operators.stats import correlation_matrix, pearson_test, pooled_t_test
from quayline.schemas import DIMENSION_COLUMNS, SCORE_COLUMNS


def top_countries(lpi: DataFrame, k: int = 15, focus: str = "Morocco") -> DataFrame:
    """The k best-scored rows, a flag for the focus country and the mean score of all rows."""
    world = scalar(lpi, F.avg("lpi_score"))
    ranked = top_k(lpi.filter(F.col("lpi_score").isNotNull()), k, [F.col("lpi_score").desc(), F.col("_ord").asc()])
    return ranked.select(
        "position", "_ord", "country", "iso3", "lpi_score",
        indicator(F.col("country") == F.lit(focus)).alias("is_focus"),
        world.alias("world_mean"),
    )


def dimension_correlations(lpi: DataFrame, columns=DIMENSION_COLUMNS) -> DataFrame:
    return correlation_matrix(lpi, list(columns))


def country_vs_world(lpi: DataFrame, iso3: str = "MAR") -> DataFrame:
    pick = F.when(F.col("iso3") == F.lit(iso3), F.col("_ord"))
    return lpi.agg(
        F.min_by("lpi_score", pick).alias("country_score"),
        F.avg("lpi_score").alias("world_mean"),
    ).select(F.lit(iso3).alias("iso3"), "country_score", "world_mean")


def lpi_summary(lpi: DataFrame, iso3: str = "MAR") -> DataFrame:
    pick = F.when(F.col("iso3") == F.lit(iso3), F.col("_ord"))
    return lpi.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.avg("lpi_score").alias("mean_score"),
        F.min("lpi_score").alias("min_score"),
        F.max("lpi_score").alias("max_score"),
        F.min_by("lpi_score", pick).alias("focus_score"),
        F.min_by("rank", pick).cast("bigint").alias("focus_rank"),
    )


def score_range_check(lpi: DataFrame, columns=SCORE_COLUMNS, lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """Per score column: values below, above and outside the nominal range, and missing values."""
    aggs = []
    for c in columns:
        aggs += [
            F.count_if(F.col(c) < lo).alias(f"{c}__below"),
            F.count_if(F.col(c) > hi).alias(f"{c}__above"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
        ]
    m = lpi.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__below").cast("bigint").alias("n_below"),
            F.col(f"{c}__above").cast("bigint").alias("n_above"),
            (F.col(f"{c}__below") + F.col(f"{c}__above")).cast("bigint").alias("n_out_of_range"),
            F.col(f"{c}__null").cast("bigint").alias("n_null"),
        )
        for c in columns
    ]
    return m.select(F.inline(F.array(*rows)))


def score_groups(lpi: DataFrame):
    """The exact median score and a column labelling rows ``high`` (>= median) or ``low``."""
    med = F.lit(exact_median(lpi, "lpi_score")).cast("double")
    s = F.col("lpi_score")
    grp = F.when(s >= med, F.lit("high")).when(s < med, F.lit("low"))
    return med, grp


def timeliness_test(lpi: DataFrame) -> DataFrame:
    med, grp = score_groups(lpi)
    t = pooled_t_test(lpi, "timeliness", grp)
    return t.select(
        med.alias("median_score"), "n_high", "n_low", "mean_high", "mean_low", "t_stat", "p_value", "significant"
    )


def timeliness_histograms(lpi: DataFrame, bins: int = 10) -> DataFrame:
    _, grp = score_groups(lpi)
    groups = [histogram(lpi.filter(grp == g), "timeliness", bins).select(F.lit(g).alias("grp"), "*") for g in ("high", "low")]
    return groups[0].unionByName(groups[1])


def port_depth_by_iso3(wpi: DataFrame) -> DataFrame:
    """Mean parsed (not imputed) depth per non-null iso3, for codes with a parsable depth."""
    depth = to_number("max_depth")
    return (
        wpi.filter(F.col("iso3").isNotNull())
        .groupBy("iso3")
        .agg(F.avg(depth).alias("mean_depth"))
        .filter(F.col("mean_depth").isNotNull())
    )


def score_depth_points(lpi: DataFrame, wpi: DataFrame) -> DataFrame:
    """Country rows joined to the mean depth of their ports; the port side is aggregated first."""
    depth = port_depth_by_iso3(wpi)
    return lpi.select("_ord", "country", "iso3", "lpi_score").join(depth, on="iso3", how="inner").select(
        "_ord", "country", "iso3", "lpi_score", "mean_depth"
    )


def score_depth_fit(lpi: DataFrame, wpi: DataFrame) -> DataFrame:
    return pearson_test(score_depth_points(lpi, wpi), "lpi_score", "mean_depth")


def score_depth_line(lpi: DataFrame, wpi: DataFrame, steps: int = 50) -> DataFrame:
    """The fit evaluated at ``steps`` evenly spaced scores from the lowest to the highest point."""
    pts = score_depth_points(lpi, wpi).filter(F.col("lpi_score").isNotNull() & F.col("mean_depth").isNotNull())
    fit = pearson_test(pts, "lpi_score", "mean_depth")
    rng = pts.agg(F.min("lpi_score").alias("lo"), F.max("lpi_score").alias("hi"))
    lo, hi = rng.select("lo").scalar(), rng.select("hi").scalar()
    step = F.col("step")
    x = F.when(step == steps - 1, hi).otherwise(lo + step.cast("double") * ((hi - lo) / F.lit(float(steps - 1))))
    return (
        fit.filter(F.col("slope").isNotNull())
        .select("slope", "intercept", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step"))
        .select(F.col("step").cast("bigint").alias("step"), x.alias("x"), "slope", "intercept")
        .select("step", "x", (F.col("slope") * F.col("x") + F.col("intercept")).alias("y"))
    )
