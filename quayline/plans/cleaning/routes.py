"""Cleaning of port-to-city road routes (dataset ``Routes``).

Non-positive distances are dropped (and, once one exists, missing ones too);
implausible durations are replaced by the time at 70 km/h; hours, cost, CO2 and a
distance corridor are added; repeated (port, city) pairs are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.functions import bin_left_closed, round_half_even
from quayline.operators.rows import keep_first, keep_positive
from quayline.plans.audit import Action, actions_frame, removal

SPEED_RANGE = (10.0, 150.0)  # plausible km/h
REPAIR_SPEED_KMH = 70.0
COST_PER_KM_USD = 2.1
CO2_KG_PER_KM = 0.062
# Left-closed distance corridors: below 100 km, below 500 km, the rest (missing included).
CORRIDOR_THRESHOLDS = [100, 500]
CORRIDOR_LABELS = ["Court (<100km)", "Moyen (100-500km)", "Long (>500km)"]
KEYS = ["start_port", "destination_city"]

OUTPUT_COLUMNS = [
    "_ord", "start_port", "destination_city", "country_iso", "distance_km", "duration_minutes", "risk_level",
    "speed_kmh", "duration_hours", "cost_estimate_usd", "co2_kg", "corridor",
]


def speed_kmh(distance: Column, minutes: Column) -> Column:
    """distance / (minutes / 60) to one place; NULL for a zero or missing duration."""
    return round_half_even(F.try_divide(distance, minutes / F.lit(60.0)), 1)


def needs_repair(distance: Column, minutes: Column, speed_range=SPEED_RANGE) -> Column:
    """Zero duration, or a rounded speed outside the plausible range; a NULL duration never qualifies."""
    s = speed_kmh(distance, minutes)
    lo, hi = speed_range
    return F.coalesce((minutes == 0) | (s < lo) | (s > hi), F.lit(False))


def repaired_minutes(distance: Column) -> Column:
    return round_half_even(distance / F.lit(REPAIR_SPEED_KMH) * F.lit(60.0), 0)


def distance_filter(raw: DataFrame, guard: Column | None = None) -> DataFrame:
    return keep_positive(raw, "distance_km", guard)


def clean_routes(raw: DataFrame, distance_guard: Column | None = None) -> DataFrame:
    """Clean routes; ``distance_guard`` overrides the table-wide "any distance <= 0" flag."""
    dist, mins = F.col("distance_km"), F.col("duration_minutes")
    # Repeats go first, so that only the columns received are sorted and shuffled for it.
    df = keep_first(distance_filter(raw, distance_guard), KEYS).withColumn(
        "duration_minutes", F.when(needs_repair(dist, mins), repaired_minutes(dist)).otherwise(mins)
    )
    df = df.withColumns(
        {
            "speed_kmh": speed_kmh(dist, F.col("duration_minutes")),
            "duration_hours": round_half_even(F.col("duration_minutes") / F.lit(60.0), 2),
            "cost_estimate_usd": round_half_even(dist * F.lit(COST_PER_KM_USD), 0),
            "co2_kg": round_half_even(dist * F.lit(CO2_KG_PER_KM), 1),
            "corridor": bin_left_closed(dist, CORRIDOR_THRESHOLDS, CORRIDOR_LABELS),
        }
    )
    extra = [c for c in raw.columns if c not in OUTPUT_COLUMNS]
    return df.select(*OUTPUT_COLUMNS, *extra)


def route_speed_check(raw: DataFrame) -> DataFrame:
    """Routes kept by the distance filter whose duration would be repaired, with the repair."""
    dist, mins = F.col("distance_km"), F.col("duration_minutes")
    return (
        distance_filter(raw)
        .filter(needs_repair(dist, mins))
        .select(
            "_ord", "start_port", "destination_city", "distance_km", "duration_minutes",
            speed_kmh(dist, mins).alias("speed_kmh"),
            repaired_minutes(dist).alias("repaired_minutes"),
        )
    )


def routes_metrics(raw: DataFrame) -> DataFrame:
    dist, mins = F.col("distance_km"), F.col("duration_minutes")
    pos = F.coalesce(dist > 0, F.lit(False))
    fix = needs_repair(dist, mins)
    return raw.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(dist <= 0).alias("n_le0"),
        F.count_if(pos).alias("n_pos"),
        F.count_if(pos & fix).alias("fix_pos"),
        F.count_if(fix).alias("fix_all"),
    )


def routes_actions(spark: SparkSession, raw: DataFrame, cleaned: DataFrame, order: int = 5) -> DataFrame:
    m = routes_metrics(raw).select(F.struct("*")).scalar()
    g = m.getField
    rows_in = g("rows_in")
    rows_out = cleaned.select(F.count(F.lit(1))).scalar()
    flag = g("n_le0") > 0
    after = F.when(flag, g("n_pos")).otherwise(rows_in)
    fixed = F.when(flag, g("fix_pos")).otherwise(g("fix_all"))
    dups = after - rows_out
    acts = [
        Action(
            F.when(flag, "Filtrage").otherwise("Validation"),
            F.when(flag, F.format_string("Routes without a positive distance taken out: %d", g("n_le0"))).otherwise("Every route has a positive distance"),
            g("n_le0"),
            *removal(g("n_le0"), rows_in, after),
        ),
        Action(
            F.when(fixed > 0, "Correction").otherwise("Validation"),
            F.when(fixed > 0, F.format_string("Travel times no lorry could keep, estimated from an average speed of 70 km/h: %d", fixed)).otherwise("Every travel time is believable"),
            fixed,
        ),
        Action("Enrichissement", "Derived hours on the road, cost, emissions and the corridor's name"),
        Action("Doublons", F.format_string("Further records of a port and city already linked: %d", dups), dups, *removal(dups, rows_in, rows_out)),
        Action("Export", F.format_string("Table holds %d routes", rows_out)),
    ]
    return actions_frame(spark, "Routes", order, acts)
