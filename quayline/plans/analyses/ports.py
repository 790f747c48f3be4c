"""Analyses and checks of the port index."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.functions import indicator, remove_text, to_number
from quayline.operators.matrix import zero_filled_counts
from quayline.operators.ranking import ordered_domain, top_k
from quayline.operators.rows import scalar
from quayline.operators.sphere import around, nearest_with_minimum
from quayline.operators.stats import pearson_test
from quayline.plans.cleaning.ports import bad_coordinates, clean_ports, risk_score

# Harbor size codes in display order, with their display names.
HARBOR_SIZES = ["VL", "L", "M", "S"]
HARBOR_LABELS = ["Very Large", "Large", "Medium", "Small"]
NAME_PREFIX = "Port of "


def harbor_sizes(spark: SparkSession, wpi: DataFrame) -> DataFrame:
    """Port counts per size code in fixed order; absent codes count 0, other values are ignored."""
    counts = (
        wpi.filter(F.col("harbor_size").isin(HARBOR_SIZES))
        .groupBy("harbor_size")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    domain = ordered_domain(spark, "harbor_size", HARBOR_SIZES, label=HARBOR_LABELS)
    return (
        domain.join(F.broadcast(counts), on="harbor_size", how="left")
        .select("position", "harbor_size", "label", F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("n_ports"))
    )


def depth_by_country(wpi: DataFrame, k: int = 8) -> DataFrame:
    """Mean parsed depth of the k countries listing the most ports; ties go to the earlier country."""
    per = (
        wpi.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_ports"),
            F.min("_ord").alias("__first"),
            F.avg(to_number("max_depth")).alias("mean_depth"),
        )
    )
    return top_k(per, k, [F.col("n_ports").desc(), F.col("__first").asc()]).select(
        "position", "country", "n_ports", "mean_depth"
    )


def congestion_volume_correlation(wpi: DataFrame) -> DataFrame:
    return pearson_test(wpi, "annual_teu_millions", "congestion_index").select("n", "r", "p_value", "significant")


def top_congested_ports(wpi: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k(
        wpi.filter(F.col("congestion_index").isNotNull()), k, [F.col("congestion_index").desc(), F.col("_ord").asc()]
    )
    return ranked.select(
        "position", "_ord", "port_name", remove_text("port_name", NAME_PREFIX).alias("short_name"),
        "congestion_index", "annual_teu_millions",
    )


def critical_ports(wpi: DataFrame, threshold: float = 0.6, k: int = 6) -> DataFrame:
    ranked = top_k(
        wpi.filter(F.col("congestion_index") > threshold), k, [F.col("congestion_index").desc(), F.col("_ord").asc()]
    )
    return ranked.select(
        "position", "_ord", remove_text("port_name", NAME_PREFIX).alias("short_name"), "congestion_index"
    )


def riskiest_ports(wpi: DataFrame, k: int = 8) -> DataFrame:
    """Top k by the port risk score computed on parsed depths without imputation."""
    depth = to_number("max_depth")
    deepest = scalar(wpi, F.max(depth))
    scored = wpi.withColumn("risk_score", risk_score(F.try_divide(depth, deepest), F.col("congestion_index")))
    ranked = top_k(scored.filter(F.col("risk_score").isNotNull()), k, [F.col("risk_score").desc(), F.col("_ord").asc()])
    label = F.concat(remove_text("port_name", NAME_PREFIX), F.lit(" ("), F.col("country"), F.lit(")"))
    return ranked.select(
        "position", "_ord", "port_name", "country", "risk_score", label.alias("label"),
        indicator(F.col("risk_score") > 0.5).alias("high_risk"),
    )


def port_summary(wpi: DataFrame, threshold: float = 0.6) -> DataFrame:
    return wpi.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.avg("congestion_index").alias("mean_congestion"),
        F.count_if(F.col("congestion_index") > threshold).cast("bigint").alias("n_critical"),
        F.avg(to_number("max_depth")).alias("mean_depth"),
    )


def port_coordinate_quarantine(wpi: DataFrame) -> DataFrame:
    """Listings with impossible coordinates, set aside for review; cleaning keeps them."""
    return wpi.filter(bad_coordinates()).select("_ord", "port_name", "country", "latitude", "longitude")


def port_depth_parse(wpi: DataFrame) -> DataFrame:
    depth = to_number("max_depth")
    return wpi.select("_ord", F.col("max_depth").alias("raw"), depth.alias("depth"), depth.isNotNull().alias("parsed"))


def port_risk_by_country(cleaned_ports: DataFrame) -> DataFrame:
    return zero_filled_counts(cleaned_ports, "iso3", "risk_category", "n_ports")


def approx_depth_median_imputation(wpi: DataFrame) -> DataFrame:
    """Port cleaning with a sketch median of depth, for inputs with very many distinct depths."""
    return clean_ports(wpi, median_method="approx").select("_ord", "max_depth", "risk_score", "infrastructure_score")


def same_spelling() -> Callable[[str], Column]:
    """A text without what spellings differ in: composition of accents, letter case, stray spaces."""

    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            if text is None:
                return None
            return unicodedata.normalize("NFC", " ".join(unicodedata.normalize("NFC", text).casefold().split()))

        return texts.map(one)

    return plain


def merge_port_spellings(cleaned_ports: DataFrame) -> DataFrame:
    """Every listing with the first listing of the same port, however spelt, and their number.

    Accents, punctuation and words tell ports apart. A listing without a name or country is
    a port of its own.
    """
    plain = same_spelling()
    listings = cleaned_ports.select("_ord", "port_name", "country").withColumns(
        {"name_key": plain("port_name"), "country_key": plain("country")}
    )
    unnamed = F.col("name_key").isNull() | F.col("country_key").isNull()
    port = Window.partitionBy("name_key", "country_key", F.when(unnamed, F.col("_ord")))
    return listings.select(
        "_ord",
        "port_name",
        "country",
        F.min("_ord").over(port).alias("kept_ord"),
        F.count(F.lit(1)).over(port).alias("n_listings"),
    )


def congested_port_diversions(cleaned_ports: DataFrame, threshold: float = 0.6) -> DataFrame:
    """For every congested listing, the nearest one that is not congested and at least as deep, in any country.

    Listings without possible coordinates are left out; a congested one that no other can replace has nulls.
    """
    ports = cleaned_ports.dropna(subset=["latitude", "longitude"]).filter(~bad_coordinates())
    ports = ports.withColumnsRenamed({"_ord": "key", "max_depth": "value"})
    full = ports.filter(F.col("congestion_index") > threshold)
    found = nearest_with_minimum(full, ports.filter(F.col("congestion_index") <= threshold))
    names = ports.select(F.col("key").alias("found"), F.col("port_name").alias("alt_port_name"))
    return full.join(found.join(names, "found"), "key", "left").select(
        F.col("key").alias("_ord"), "port_name", F.col("found").alias("alt_ord"), "alt_port_name", "distance_km"
    )


def regional_port_closures(cleaned_ports: DataFrame, radius_km: float = 100.0, threshold: float = 0.6) -> DataFrame:
    """For every listing, what an event that closes all ports around it takes out, and where ships can go instead.

    The event closes every listing within ``radius_km``. Ships divert to the nearest one beyond
    whose congestion is known and at most ``threshold``. Listings without possible coordinates are left out.
    """
    ports = cleaned_ports.dropna(subset=["latitude", "longitude"]).filter(~bad_coordinates())
    usable = F.coalesce(F.col("congestion_index") <= threshold, F.lit(False)).alias("usable")
    points = ports.select(F.col("_ord").alias("key"), F.col("annual_teu_millions").alias("amount"), usable, "latitude", "longitude")
    names = ports.select(F.col("_ord").alias("found"), F.col("port_name").alias("next_port_name"))
    found = around(points, radius_km).join(names, "found", "left")
    return ports.select("_ord", "port_name", "latitude", "longitude").join(found, ["latitude", "longitude"]).select(
        "_ord", "port_name", F.col("n_within").alias("n_closed"), F.col("amount_within").alias("teu_closed_millions"),
        F.col("found").alias("next_ord"), "next_port_name", "distance_km",
    )
