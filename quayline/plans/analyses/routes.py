"""Analyses of port-to-city road routes, the largest dataset.

Every aggregate here is partial-aggregated before its shuffle, so the country or
port holding a large share of routes is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.operators.matrix import zero_filled_counts
from quayline.operators.paths import shortest_from_any
from quayline.operators.ranking import top_k_per_group

HIGH = "High"
RISK_LEVELS = ["Low", "Medium", HIGH]
CONGESTED = 0.6  # a port above this congestion index takes no more ships
BAND_KM, LAST_BAND = 100, 50


def distance_vs_duration(routes: DataFrame) -> DataFrame:
    return routes.filter(F.col("risk_level").isNotNull()).select("_ord", "risk_level", "distance_km", "duration_minutes")


def risk_by_country(routes: DataFrame) -> DataFrame:
    return zero_filled_counts(routes, "country_iso", "risk_level", "n_routes")


def route_summary(routes: DataFrame) -> DataFrame:
    n_high = F.count_if(F.col("risk_level") == HIGH)
    n = F.count(F.lit(1))
    return routes.agg(
        n.cast("bigint").alias("n_rows"),
        F.avg("distance_km").alias("mean_distance"),
        n_high.cast("bigint").alias("n_high"),
        (F.try_divide(n_high, n) * F.lit(100.0)).alias("pct_high"),
    )


def corridor_summary(cleaned_routes: DataFrame) -> DataFrame:
    return (
        cleaned_routes.filter(F.col("country_iso").isNotNull())
        .groupBy("country_iso", "corridor")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_routes"),
            F.coalesce(F.sum("cost_estimate_usd"), F.lit(0.0)).alias("total_cost_usd"),
            F.coalesce(F.sum("co2_kg"), F.lit(0.0)).alias("total_co2_kg"),
            F.avg("speed_kmh").alias("mean_speed_kmh"),
        )
    )


def alternative_ports_for_city(cleaned_routes: DataFrame, k: int = 3) -> DataFrame:
    """For each city the k nearest ports by road distance (ties by port name), nearest first."""
    usable = cleaned_routes.filter(
        F.col("destination_city").isNotNull() & F.col("start_port").isNotNull() & F.col("distance_km").isNotNull()
    )
    ranked = top_k_per_group(
        usable, ["destination_city"], k, [F.col("distance_km").asc(), F.col("start_port").asc()], position="choice"
    )
    return ranked.select("destination_city", "choice", "start_port", "distance_km", "duration_hours", "cost_estimate_usd")


def approx_route_distance_quantiles(routes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch quantiles of distance per country; rank error at most n/accuracy per country."""
    q = F.percentile_approx("distance_km", [0.5, 0.9], accuracy)
    return (
        routes.filter(F.col("country_iso").isNotNull() & F.col("distance_km").isNotNull())
        .groupBy("country_iso")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("__q"))
        .select("country_iso", "n", F.col("__q")[0].alias("p50_km"), F.col("__q")[1].alias("p90_km"))
    )


def approx_cities_per_port(routes: DataFrame, rsd: float | None = None) -> DataFrame:
    """Routes and distinct destination cities per port.

    By default the distinct count is exact, from two stacked aggregates: (port, city)
    pairs are collapsed map-side and shuffled once, then counted per port. That costs
    one shuffle of distinct pairs, whereas a HyperLogLog sketch costs a dense register
    array per port in every task. Pass ``rsd`` to use the sketch instead, for few ports
    with very many cities.
    """
    ports = routes.filter(F.col("start_port").isNotNull())
    if rsd is not None:
        return ports.groupBy("start_port").agg(
            F.count(F.lit(1)).cast("bigint").alias("n_routes"),
            F.approx_count_distinct("destination_city", rsd).cast("bigint").alias("n_cities"),
        )
    pairs = ports.groupBy("start_port", "destination_city").agg(F.count(F.lit(1)).alias("__n"))
    return pairs.groupBy("start_port").agg(
        F.sum("__n").cast("bigint").alias("n_routes"),
        F.count("destination_city").cast("bigint").alias("n_cities"),
    )


def port_alternatives_by_risk(
    cleaned_routes: DataFrame, cleaned_ports: DataFrame, k: int = 3, excluded=("Critique",)
) -> DataFrame:
    """For each city the k nearest ports by road distance, skipping ports in an excluded risk class.

    A port name listed in several economies is skipped if any of its listings is
    excluded, and carries its highest risk score. Ports are aggregated to one row per
    name before the join, so the routes are not shuffled for it when that table is
    small enough to broadcast.
    """
    risk = (
        cleaned_ports.filter(F.col("port_name").isNotNull())
        .groupBy(F.col("port_name").alias("start_port"))
        .agg(
            F.max("risk_score").alias("port_risk_score"),
            F.coalesce(F.bool_or(F.col("risk_category").isin(list(excluded))), F.lit(False)).alias("__blocked"),
        )
    )
    usable = cleaned_routes.filter(
        F.col("destination_city").isNotNull() & F.col("start_port").isNotNull() & F.col("distance_km").isNotNull()
    )
    kept = usable.join(risk, on="start_port", how="left").filter(~F.coalesce(F.col("__blocked"), F.lit(False)))
    ranked = top_k_per_group(
        kept, ["destination_city"], k, [F.col("distance_km").asc(), F.col("start_port").asc()], position="choice"
    )
    return ranked.select("destination_city", "choice", "start_port", "distance_km", "duration_hours", "port_risk_score")


def port_route_exposure(cleaned_routes: DataFrame) -> DataFrame:
    """Per port and destination country: routes, their share of the port's routes, mean
    road distance and the share of High-risk routes.

    A port whose routes go mostly to one country is the one whose loss cuts that country
    off. Two aggregates, per (port, country) and per port, both reduced map-side; the
    per-port totals are joined to the per-pair rows.
    """
    usable = cleaned_routes.filter(F.col("start_port").isNotNull() & F.col("country_iso").isNotNull())
    pairs = usable.groupBy("start_port", "country_iso").agg(
        F.count(F.lit(1)).alias("n_routes"),
        F.avg("distance_km").alias("mean_distance_km"),
        F.count_if(F.col("risk_level") == HIGH).alias("__high"),
    )
    totals = usable.groupBy("start_port").agg(F.count(F.lit(1)).alias("__port_routes"))
    return pairs.join(totals, on="start_port", how="inner").select(
        "start_port", "country_iso",
        F.col("n_routes").cast("bigint").alias("n_routes"),
        (F.col("n_routes") / F.col("__port_routes")).alias("route_share"),
        "mean_distance_km",
        (F.col("__high") / F.col("n_routes")).alias("high_risk_share"),
    )


def port_closure_impact(cleaned_routes: DataFrame, max_extra_km: float = 100.0) -> DataFrame:
    """For each city: its nearest port, the port it falls back to if that one closes, and
    the extra road distance.

    A city with no other port, or whose fallback is more than ``max_extra_km`` further,
    depends on a single port (``single_point``). The two nearest ports per city come from
    a partial group limit (at most two rows per city leave each map task); the pair is
    folded into one row within the same partitioning, so no further shuffle runs.
    """
    usable = cleaned_routes.filter(
        F.col("destination_city").isNotNull() & F.col("start_port").isNotNull() & F.col("distance_km").isNotNull()
    )
    two = top_k_per_group(
        usable, ["destination_city"], 2, [F.col("distance_km").asc(), F.col("start_port").asc()], position="__choice"
    )

    def pick(col: str, choice: int):
        return F.max(F.when(F.col("__choice") == choice, F.col(col)))

    pairs = two.groupBy("destination_city").agg(
        pick("start_port", 1).alias("start_port"),
        pick("distance_km", 1).alias("nearest_km"),
        pick("start_port", 2).alias("fallback_port"),
        pick("distance_km", 2).alias("fallback_km"),
    )
    extra = F.col("fallback_km") - F.col("nearest_km")
    return pairs.select(
        "start_port", "destination_city", "nearest_km", "fallback_port", "fallback_km",
        extra.alias("extra_km"),
        (F.col("fallback_port").isNull() | (extra > F.lit(float(max_extra_km)))).alias("single_point"),
    )


def predict_route_risk(cleaned_routes: DataFrame, held_out: Column | None = None, weight: float = 10.0) -> DataFrame:
    """A risk level for every route without a known one, and for the rated routes held out.

    Routes are compared with rated ones of the same country and distance band. The shares of
    the three levels there are drawn towards the country's, and those towards the shares of
    all routes, each counting as ``weight`` routes; so a rare band follows its country. By
    default every fifth position in the file is held out.
    """
    held_out = F.col("_ord") % 5 == 0 if held_out is None else held_out
    level = F.col("risk_level")
    known = F.coalesce(level.isin(RISK_LEVELS), F.lit(False))
    band = F.least(F.floor(F.col("distance_km") / BAND_KM), F.lit(LAST_BAND))
    routes = cleaned_routes.select("_ord", "risk_level", "country_iso", band.alias("band"), (known & ~held_out).alias("rated"))
    cells = routes.groupBy("country_iso", "band").agg(
        *[F.count_if(F.col("rated") & (level == name)).alias(name) for name in RISK_LEVELS]
    )
    everywhere = cells.select(F.struct(*[F.sum(name).alias(name) for name in RISK_LEVELS])).scalar()
    country = Window.partitionBy("country_iso")

    def shares(counts: list[Column], prior: list[Column]) -> list[Column]:
        n = sum(counts, F.lit(weight))
        return [(c + p * weight) / n for c, p in zip(counts, prior)]

    share = [F.lit(1 / len(RISK_LEVELS))] * len(RISK_LEVELS)
    share = shares([everywhere.getField(name) for name in RISK_LEVELS], share)
    share = shares([F.sum(name).over(country) for name in RISK_LEVELS], share)
    share = shares([F.col(name) for name in RISK_LEVELS], share)
    likeliest = F.greatest(*[F.struct(s.alias("share"), F.lit(name).alias("level")) for s, name in zip(share, RISK_LEVELS)])
    cells = cells.select(
        F.col("country_iso").alias("_country"), F.col("band").alias("_band"), likeliest["level"].alias("predicted_level")
    )
    same_cell = F.col("country_iso").eqNullSafe(F.col("_country")) & F.col("band").eqNullSafe(F.col("_band"))
    return routes.filter(~F.col("rated")).join(cells, same_cell).select("_ord", "risk_level", "predicted_level")


def reroute_from_open_ports(cleaned_routes: DataFrame, cleaned_ports: DataFrame) -> DataFrame:
    """For every city, the shortest road from any port that is not congested, through other cities and ports if need be.

    A port is closed if any listing of its name is congested; roads through it stay open.
    Routes without a port, city or distance are left out.
    """
    roads = cleaned_routes.select("start_port", "destination_city", "distance_km").dropna()
    closed = cleaned_ports.filter(F.col("congestion_index") > CONGESTED).select(F.col("port_name").alias("start_port")).distinct()
    open_roads = roads.join(closed, "start_port", "left_anti")
    direct = open_roads.groupBy("destination_city").agg(F.min("distance_km").alias("direct_km"))

    # A port and a city of one name are different places.
    port, city = F.concat(F.lit("port "), "start_port"), F.concat(F.lit("city "), "destination_city")
    edges = roads.select(port.alias("a"), city.alias("b"), F.col("distance_km").alias("length"))
    paths = shortest_from_any(edges, open_roads.select(port.alias("node")).distinct())
    chains = paths.filter(F.startswith("node", F.lit("city "))).select(
        F.substring("node", 6, 1 << 30).alias("destination_city"),
        F.substring("start", 6, 1 << 30).alias("start_port"),
        F.col("length").alias("chain_km"),
    )
    cities = roads.select("destination_city").distinct()
    found = cities.join(direct, "destination_city", "left").join(chains, "destination_city", "left")
    return found.select("destination_city", "start_port", "direct_km", "chain_km")
