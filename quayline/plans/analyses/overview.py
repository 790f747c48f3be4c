"""Cross-dataset views: headline histograms, raw profiles and the country risk profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.operators.histogram import histogram
from quayline.operators.profile import quality_profile

# One headline column per dataset, in display order.
HEADLINE_COLUMNS = [
    ("country_scores", "lpi_score"),
    ("port_index", "congestion_index"),
    ("trade_flows", "trade_value_usd"),
    ("waterway_transits", "total_transits"),
    ("route_legs", "distance_km"),
]


def headline_histograms(tables: dict[str, DataFrame], bins: int) -> DataFrame:
    parts = []
    for dataset, column in HEADLINE_COLUMNS:
        h = histogram(tables[dataset], column, bins)
        parts.append(h.select(F.lit(dataset).alias("dataset"), F.lit(column).alias("column_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def overview_histograms(tables: dict[str, DataFrame], bins: int = 12) -> DataFrame:
    return headline_histograms(tables, bins)


def dashboard_histograms(tables: dict[str, DataFrame], bins: int = 10) -> DataFrame:
    return headline_histograms(tables, bins)


def raw_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [quality_profile(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def country_risk_profile(lpi: DataFrame, ports: DataFrame, trade: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per country code of the cleaned scores, with port, route and export figures.

    Each side is aggregated to one row per code before it is joined, so the joins are
    between small tables whatever the size of ports, routes and flows.
    """
    countries = (
        lpi.filter(F.col("iso3").isNotNull())
        .groupBy("iso3")
        .agg(
            F.min_by("lpi_score", F.col("_ord")).alias("lpi_score"),
            F.min_by("resilience_score", F.col("_ord")).alias("resilience_score"),
        )
    )
    port_side = ports.filter(F.col("iso3").isNotNull()).groupBy("iso3").agg(
        F.count(F.lit(1)).alias("__np"), F.avg("risk_score").alias("mean_port_risk")
    )
    route_side = (
        routes.filter(F.col("country_iso").isNotNull())
        .groupBy(F.col("country_iso").alias("iso3"))
        .agg(F.count(F.lit(1)).alias("__nr"), F.count_if(F.col("risk_level") == "High").alias("__nh"))
    )
    export_side = (
        trade.filter(F.col("reporter_iso").isNotNull() & (F.col("flow") == "Export"))
        .groupBy(F.col("reporter_iso").alias("iso3"))
        .agg(F.sum("trade_value_usd").alias("__ex"))
    )
    out = (
        countries.join(port_side, "iso3", "left")
        .join(route_side, "iso3", "left")
        .join(export_side, "iso3", "left")
    )
    n_routes = F.coalesce(F.col("__nr"), F.lit(0))
    return out.select(
        "iso3", "lpi_score", "resilience_score",
        F.coalesce(F.col("__np"), F.lit(0)).cast("bigint").alias("n_ports"),
        "mean_port_risk",
        n_routes.cast("bigint").alias("n_routes"),
        (F.try_divide(F.col("__nh"), n_routes) * F.lit(100.0)).alias("pct_high_risk"),
        F.coalesce(F.col("__ex"), F.lit(0.0)).alias("exports_usd"),
    )
