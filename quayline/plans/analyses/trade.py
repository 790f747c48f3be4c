"""Analyses of bilateral trade flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.operators.ranking import top_k

EXPORT, IMPORT = "Export", "Import"


def _group_totals(df: DataFrame, key: str) -> DataFrame:
    """Sum of values per non-null key; NULL values skipped, an all-NULL sum is 0."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.coalesce(F.sum("trade_value_usd"), F.lit(0.0)).alias("__total"))
    )


def top_exporters(trade: DataFrame, year: int = 2023, k: int = 10) -> DataFrame:
    rows = trade.filter((F.col("year") == year) & (F.col("flow") == EXPORT))
    ranked = top_k(_group_totals(rows, "reporter"), k, [F.col("__total").desc(), F.col("reporter").asc()])
    return ranked.select("position", "reporter", (F.col("__total") / F.lit(1e12)).alias("exports_trillion"))


def trade_by_year(trade: DataFrame) -> DataFrame:
    return (
        trade.filter(F.col("year").isNotNull() & F.col("flow").isin(EXPORT, IMPORT))
        .groupBy("year", "flow")
        .agg((F.coalesce(F.sum("trade_value_usd"), F.lit(0.0)) / F.lit(1e12)).alias("total_trillion"))
    )


def top_partners(trade: DataFrame, reporter: str = "Morocco", k: int = 5) -> DataFrame:
    rows = trade.filter((F.col("reporter") == reporter) & (F.col("flow") == EXPORT))
    ranked = top_k(_group_totals(rows, "partner"), k, [F.col("__total").desc(), F.col("partner").asc()])
    return ranked.select("position", "partner", (F.col("__total") / F.lit(1e9)).alias("exports_billion"))


def trade_summary(trade: DataFrame) -> DataFrame:
    """Rows, mean value in billions and the reporter with the largest export total."""
    stats = trade.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        (F.avg("trade_value_usd") / F.lit(1e9)).alias("mean_value_billion"),
    )
    totals = _group_totals(trade.filter(F.col("flow") == EXPORT), "reporter")
    best = totals.orderBy(F.col("__total").desc(), F.col("reporter").asc()).limit(1)
    return stats.select("n_rows", "mean_value_billion", best.select("reporter").scalar().alias("top_exporter"))


def trade_partner_concentration(cleaned_trade: DataFrame) -> DataFrame:
    """Per reporter and year: export partners, total, the top partner's share and the HHI.

    HHI is the sum of squared partner shares (1 for a single partner). Two stacked
    aggregates: per partner, then per reporter and year; ties for the top partner go to
    the smaller partner text.
    """
    exports = cleaned_trade.filter(
        (F.col("flow") == EXPORT) & F.col("reporter").isNotNull() & F.col("partner").isNotNull() & F.col("year").isNotNull()
    )
    per_partner = exports.groupBy("year", "reporter", "partner").agg(F.sum("trade_value_usd").alias("__v"))
    per = per_partner.groupBy("year", "reporter").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_partners"),
        F.sum("__v").alias("exports_usd"),
        F.min_by(
            "partner",
            F.struct(F.coalesce(-F.col("__v"), F.lit(float("inf"))).alias("a"), F.col("partner").alias("b")),
        ).alias("top_partner"),
        F.max("__v").alias("__top"),
        F.sum(F.col("__v") * F.col("__v")).alias("__sq"),
    )
    total = F.col("exports_usd")
    return per.select(
        "year", "reporter", "n_partners", "exports_usd", "top_partner",
        F.try_divide(F.col("__top"), total).alias("top_share"),
        F.try_divide(F.col("__sq"), total * total).alias("hhi"),
    )
