"""Cleaning of monthly waterway transits (dataset ``Suez``).

Every rule applies within one waterway, rows taken in file order: invalid dates are
dropped; if any month's total is off from northbound + southbound by more than 5,
every total of that waterway is replaced by the sum; calendar, change, rolling and
crisis features are added. Nothing is sorted, deduplicated or filled in.

Statistics of whole waterways are aggregates. Features of neighbouring months share one
window over ranges of file positions, so a long series spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.functions import indicator, parse_date, round_half_even
from quayline.operators.series import COPY, FILL, RANGE, RANGE_WIDTH, in_ranges, rolling_mean, series_window
from quayline.operators.stats import zscore_summary
from quayline.plans.audit import Action, actions_frame, removal

SERIES = ["waterway"]
TOLERANCE = 5
NORMAL = "Normal"

OUTPUT_COLUMNS = [
    "_ord", "waterway", "date", "northbound", "southbound", "total_transits", "event_flag",
    "quarter", "quarter_label", "year_month", "mom_change_pct", "rolling_3m", "rolling_12m",
    "is_crisis", "transit_vs_normal",
]


def with_dates(raw: DataFrame, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Parse ``date`` strictly; rows whose date does not parse are dropped."""
    return raw.withColumn("date", parse_date("date", fmt)).filter(F.col("date").isNotNull())


def off_total(tol: int = TOLERANCE) -> Column:
    s = F.col("northbound") + F.col("southbound")
    return F.coalesce(F.abs(s - F.col("total_transits")) > tol, F.lit(False))


def repaired(dated: DataFrame, tol: int = TOLERANCE) -> DataFrame:
    """Totals after the per-waterway repair, plus ``__normal_mean`` of the repaired Normal totals."""
    s = F.col("northbound") + F.col("southbound")
    normal = F.col("event_flag") == NORMAL
    whole = dated.groupBy(F.col("waterway").alias("__series")).agg(
        F.max(off_total(tol)).alias("__repair"),
        F.avg(F.when(normal, s)).alias("__nm_sum"),
        F.avg(F.when(normal, F.col("total_transits"))).alias("__nm_raw"),
    )
    return (
        dated.join(whole, F.col("waterway").eqNullSafe(F.col("__series")))
        .withColumns(
            {
                "total_transits": F.when(F.col("__repair"), s).otherwise(F.col("total_transits")),
                "__normal_mean": F.when(F.col("__repair"), F.col("__nm_sum")).otherwise(F.col("__nm_raw")),
            }
        )
        .drop("__series", "__repair", "__nm_sum", "__nm_raw")
    )


def clean_canal(
    raw: DataFrame, fmt: str = "yyyy-MM-dd", tol: int = TOLERANCE, width: int = RANGE_WIDTH
) -> DataFrame:
    """The cleaned months; ``width`` file positions of a waterway make up one task."""
    total = "total_transits"
    df = in_ranges(repaired(with_dates(raw, fmt), tol), total, SERIES, reach=11, width=width)
    w = series_window([*SERIES, RANGE])
    q = F.quarter("date").cast("bigint")
    df = df.withColumns(
        {
            "__filled": F.last(FILL, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "rolling_3m": round_half_even(rolling_mean(total, w, 3), 1),
            "rolling_12m": round_half_even(rolling_mean(total, w, 12), 1),
        }
    )
    df = df.withColumns(
        {
            "quarter": q,
            "quarter_label": F.concat(F.lit("Q"), q.cast("string")),
            "year_month": F.date_format("date", "yyyy-MM"),
            "mom_change_pct": round_half_even(
                F.try_divide(F.col("__filled"), F.lag("__filled").over(w)) - F.lit(1.0), 4
            ),
            "is_crisis": indicator(~F.coalesce(F.col("event_flag") == NORMAL, F.lit(False))),
            "transit_vs_normal": round_half_even(F.try_divide(F.col(total), F.col("__normal_mean")), 3),
        }
    )
    extra = [c for c in raw.columns if c not in OUTPUT_COLUMNS]
    return df.filter(~F.col(COPY)).select(*OUTPUT_COLUMNS, *extra)


def canal_zscore_outliers(raw: DataFrame, threshold: float = 3.0, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Per waterway: moments of the repaired totals and the count of |z| > threshold."""
    return zscore_summary(repaired(with_dates(raw, fmt)), "total_transits", SERIES, threshold)


def canal_metrics(raw: DataFrame, fmt: str = "yyyy-MM-dd") -> DataFrame:
    d = parse_date("date", fmt)
    return raw.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(d.isNull()).alias("bad_dates"),
        F.count_if(d.isNotNull() & off_total()).alias("off_rows"),
    )


def canal_actions(spark: SparkSession, raw: DataFrame, cleaned: DataFrame, order: int = 4) -> DataFrame:
    m = canal_metrics(raw).select(F.struct("*")).scalar()
    g = m.getField
    rows_in = g("rows_in")
    rows_out = cleaned.select(F.count(F.lit(1))).scalar()
    outliers = canal_zscore_outliers(raw).select(F.coalesce(F.sum("n_outliers"), F.lit(0))).scalar()
    off = g("off_rows")
    acts = [
        Action(
            "Dates",
            F.when(g("bad_dates") > 0, F.format_string("Months whose date cannot be read, taken out: %d", g("bad_dates"))).otherwise("Every month has a readable date"),
            g("bad_dates"),
            *removal(g("bad_dates"), rows_in, rows_out),
        ),
        Action(
            F.when(off > 0, "Correction").otherwise("Validation"),
            F.when(off > 0, F.format_string("Totals more than 5 ships off the two directions, added up again: %d", off)).otherwise("Both directions add up to the totals"),
            off,
        ),
        Action("Outliers", F.format_string("Months over three deviations from their waterway's mean, left in: %d", outliers), outliers),
        Action("Enrichissement", "Derived calendar fields, changes and averages over time, and how far a crisis cut traffic"),
        Action("Export", F.format_string("Table holds %d months", rows_out)),
    ]
    return actions_frame(spark, "Suez", order, acts)
