"""Analyses of monthly waterway transits, per waterway."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayline.operators.asof import first_from
from quayline.operators.rows import keep_first
from quayline.plans.cleaning.canal import NORMAL, with_dates

# Disruption events: the first month of each disruption, and its display name.
EVENTS = [
    (dt.date(2020, 4, 1), "COVID-19"),
    (dt.date(2021, 3, 1), "Ever Given"),
    (dt.date(2023, 12, 1), "Crise Houthi"),
]
# Timeline markers: month and label.
MARKERS = [(dt.date(2021, 3, 1), "Ever Given"), (dt.date(2023, 12, 1), "Houthi")]
BLOCKAGE = "Ever Given Blockage"
HOUTHI = "Houthi Crisis"


def events_everywhere(suez: DataFrame, events=EVENTS) -> DataFrame:
    """The events once for every waterway with a dated row, as a table for ``traffic_events``."""
    rows = [F.struct(F.lit(day).alias("event_date"), F.lit(name).alias("event")) for day, name in events]
    return with_dates(suez).select("waterway").distinct().select("waterway", F.inline(F.array(*rows)))


def traffic_events(suez: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Per event: its waterway's total in the first row in file order dated on or after the event.

    ``events`` has waterway, event_date and event, in any number.
    """
    events = events_everywhere(suez) if events is None else events
    timed = events.select("waterway", "event_date", "event", F.col("event_date").cast("timestamp_ntz").alias("date"))
    found = first_from(timed, with_dates(suez), ["waterway"], "date", ["total_transits"])
    return found.select("waterway", "event_date", "event", "total_transits")


def traffic_by_event(suez: DataFrame) -> DataFrame:
    t = F.col("total_transits")
    return (
        suez.filter(F.col("event_flag").isNotNull())
        .groupBy("waterway", "event_flag")
        .agg(F.avg(t).alias("mean_transits"), F.min(t).alias("min_transits"), F.max(t).alias("max_transits"))
        .withColumns(
            {
                "below": F.col("mean_transits") - F.col("min_transits"),
                "above": F.col("max_transits") - F.col("mean_transits"),
            }
        )
    )


def crisis_impact(suez: DataFrame) -> DataFrame:
    t = F.col("total_transits")
    normal = F.coalesce(F.col("event_flag") == NORMAL, F.lit(False))
    per = suez.groupBy("waterway").agg(
        F.avg(F.when(normal, t)).alias("normal_mean"), F.avg(F.when(~normal, t)).alias("crisis_mean")
    )
    impact = F.try_divide(F.col("normal_mean") - F.col("crisis_mean"), F.col("normal_mean")) * F.lit(100.0)
    return per.withColumn("impact_pct", impact)


def canal_summary(suez: DataFrame) -> DataFrame:
    t = F.col("total_transits")
    flag = F.col("event_flag")
    return suez.groupBy("waterway").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.avg(F.when(flag == NORMAL, t)).alias("mean_normal"),
        F.avg(F.when(flag == BLOCKAGE, t)).alias("mean_blockage"),
        F.avg(F.when(flag == HOUTHI, t)).alias("mean_houthi"),
    )


def traffic_timeline(suez: DataFrame, markers=MARKERS, height: float = 0.9) -> DataFrame:
    """Each dated month with its waterway's peak and event markers at ``height`` times the peak.

    The peak is a per-waterway aggregate joined back, one small row per waterway.
    """
    dated = with_dates(suez)
    peaks = dated.groupBy("waterway").agg(F.max("total_transits").alias("peak"))
    marker = None
    for day, name in markers:
        cond = F.col("date") == F.lit(day).cast("timestamp_ntz")
        marker = F.when(cond, F.lit(name)) if marker is None else marker.when(cond, F.lit(name))
    out = dated.join(peaks, on="waterway", how="inner").withColumn("marker", marker)
    return out.select(
        "_ord", "waterway", "date", "total_transits", "peak", "marker",
        F.when(F.col("marker").isNotNull(), F.lit(height) * F.col("peak")).alias("marker_height"),
    )


def waterway_calendar_check(suez: DataFrame) -> DataFrame:
    """Months between a waterway's first and last valid month reported other than once.

    ``status`` is ``missing`` (no report) or ``repeated`` (more than one). The calendar
    of each waterway is generated from its own span, one row per month, and joined with
    the per-month report counts.
    """
    dated = with_dates(suez).select("waterway", F.trunc(F.col("date").cast("date"), "month").alias("__m"))
    counts = dated.groupBy("waterway", "__m").agg(F.count(F.lit(1)).alias("__n"))
    span = dated.groupBy("waterway").agg(F.min("__m").alias("__lo"), F.max("__m").alias("__hi"))
    months = span.select("waterway", F.explode(F.sequence("__lo", "__hi", F.expr("INTERVAL 1 MONTH"))).alias("__m"))
    n = F.coalesce(F.col("__n"), F.lit(0)).cast("bigint")
    return (
        months.join(counts, on=["waterway", "__m"], how="left")
        .filter(n != 1)
        .select(
            "waterway",
            F.date_format("__m", "yyyy-MM").alias("year_month"),
            n.alias("n_reports"),
            F.when(n == 0, F.lit("missing")).otherwise(F.lit("repeated")).alias("status"),
        )
    )


def canal_diversion_load(cleaned_canal: DataFrame) -> DataFrame:
    """Crisis months of each waterway with the transit shortfall against its Normal mean.

    ``shortfall`` is the Normal mean minus the month's total (negative when traffic was
    above normal) and ``shortfall_pct`` that gap as a share of the Normal mean. The Normal
    mean is a per-waterway aggregate of the cleaned totals, one row per waterway, joined
    back to the crisis months.
    """
    flag = F.col("event_flag")
    normal = cleaned_canal.groupBy("waterway").agg(
        F.avg(F.when(F.coalesce(flag == NORMAL, F.lit(False)), F.col("total_transits"))).alias("normal_mean")
    )
    crisis = cleaned_canal.filter(F.col("is_crisis") == 1)
    gap = F.col("normal_mean") - F.col("total_transits")
    return crisis.join(normal, on="waterway", how="inner").select(
        "_ord", "waterway", "year_month", "event_flag", "total_transits", "normal_mean",
        gap.alias("shortfall"),
        (F.try_divide(gap, F.col("normal_mean")) * F.lit(100.0)).alias("shortfall_pct"),
    )


def canal_disruption_episodes(cleaned: DataFrame) -> DataFrame:
    """Every run of crisis months of a waterway, with its lowest month and its recovery.

    Traffic has recovered in the first later month that reaches the waterway's normal mean,
    whatever that month's flag. Of repeated months the first in file order counts.
    """
    by_month = Window.partitionBy("waterway").orderBy("year_month")
    later = by_month.rowsBetween(1, Window.unboundedFollowing)
    crisis = F.col("is_crisis") == 1
    month = F.col("year_month")
    months = keep_first(cleaned, ["waterway", "year_month"]).withColumns(
        {
            "starts": crisis & (F.lag("is_crisis", 1, 0).over(by_month) != 1),
            "recovery_month": F.min(F.when(F.col("transit_vs_normal") >= 1, month)).over(later),
        }
    )
    total = F.col("total_transits")
    episodes = (
        months.withColumn("episode", F.count_if("starts").over(by_month))
        .filter(crisis)
        .groupBy("waterway", "episode")
        .agg(
            F.min(month).alias("start_month"),
            F.max(month).alias("end_month"),
            F.count(F.lit(1)).alias("n_months"),
            F.min(total).alias("low_transits"),
            F.min_by(month, F.when(total.isNotNull(), F.struct(total, month))).alias("low_month"),
            F.max_by("recovery_month", month).alias("recovery_month"),
        )
    )
    first_day = [F.to_date(F.concat(c, F.lit("-01"))) for c in (F.col("recovery_month"), F.col("end_month"))]
    return episodes.drop("episode").withColumn("months_to_recover", F.months_between(*first_day).cast("bigint"))


def waterway_diversion_gains(cleaned: DataFrame, events: DataFrame) -> DataFrame:
    """For every event, how its waterway's mean traffic changed, and which other waterway gained most.

    ``events`` has waterway, start_month and end_month (``yyyy-MM``), in any number. A change
    is the mean of the months of the event less that of the 12 months before; months without
    a total are skipped. Of repeated months the first in file order counts.

    Changes are computed once per distinct period, of which a calendar has few, and each
    period keeps its two best waterways: one of them is not the event's own.
    """
    months = keep_first(cleaned, ["waterway", "year_month"]).select("waterway", "year_month", "total_transits")
    start, end = (F.to_date(F.concat(c, F.lit("-01"))) for c in ("start_month", "end_month"))
    period = ["start_month", "end_month"]
    calendar = events.select(*period).distinct().select(
        *period, F.explode(F.sequence(F.add_months(start, -12), end, F.expr("interval 1 month"))).alias("month")
    )
    calendar = calendar.select(*period, F.date_format("month", "yyyy-MM").alias("year_month"))
    during = F.col("year_month") >= F.col("start_month")
    total = F.col("total_transits")
    change = F.avg(F.when(during, total)) - F.avg(F.when(~during, total))
    changes = months.join(calendar, "year_month").groupBy(*period, "waterway").agg(change.alias("change"))

    best_first = Window.partitionBy(*period).orderBy(F.col("change").desc(), "waterway")
    gains = changes.filter("change > 0").withColumn("place", F.row_number().over(best_first)).filter("place <= 2")
    gains = gains.groupBy(*period).agg(F.sort_array(F.collect_list(F.struct("place", "waterway", "change"))).alias("gains"))
    other = F.get(F.filter("gains", lambda g: g["waterway"] != F.col("waterway")), F.lit(0))
    return (
        events.select("waterway", *period)
        .join(changes, ["waterway", *period], "left")
        .join(gains, period, "left")
        .select(
            "waterway", *period, F.col("change").alias("own_change"),
            other["waterway"].alias("gain_waterway"), other["change"].alias("gain"),
        )
    )
