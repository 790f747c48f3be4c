"""Small hand-made tables through the five cleaning jobs, with expected values worked out by hand."""

import datetime as dt

import pytest

from quayline.plans.cleaning.canal import clean_canal
from quayline.plans.cleaning.routes import clean_routes
from quayline.schemas import  ROUTE_LEGS, WATERWAY_TRANSITS


def by_ord(df):
    return {r["_ord"]: r for r in df.collect()}


def port_row(o, name, lat, depth, cong, an, dr, ra, country="X"):
    return (o, name, country, "XXX", "M", lat, 0.0, depth, cong, 1.0, an, dr, ra)


def trade_rows(with_negative=True):
    rows = [
        (0, 2023, "A", "AAA", "B", "BBB", "Export", 10e9),
        (1, 2023, "A", "AAA", "B", "BBB", "Import", 4e9),
        (2, 2023, "A", "AAA", "B", "BBB", "Export", 17e9),
        (3, 2023, "A", "AAA", "C", "CCC", "Import", 1e9),
        (4, 2023, "A", "AAA", "A", "AAA", "Export", 5e9),
        (5, 2020, "B", "BBB", "A", "AAA", "Export", 5e9),
        (6, 2022, "B", "BBB", "A", "AAA", "Export", -1.0),
        (7, 2022, "B", "BBB", "C", "CCC", "Export", None),
        (8, 2024, "B", "BBB", "C", "CCC", "Re-export", 60e9),
    ]
    if not with_negative:
        rows = [r for r in rows if r[0] != 6]
    return rows


def test_clean_canal_repairs_every_total_of_the_waterway(spark):
    rows = [
        (0, "W", "2021-01-01", 50, 50, 102, "Normal"),
        (1, "W", "2021-02-01", 60, 60, 120, "Normal"),
        (2, "W", "bad", 1, 1, 2, "Normal"),
        (3, "W", "2021-03-01", 30, 30, 70, "Ever Given Blockage"),
        (4, "W", "2021-04-01", 45, 45, 90, None),
        (5, "V", "2021-01-01", 10, 10, 21, "Normal"),
    ]
    out = by_ord(clean_canal(spark.createDataFrame(rows, WATERWAY_TRANSITS)))
    assert sorted(out) == [0, 1, 3, 4, 5]
    got = {o: (r.total_transits, r.mom_change_pct, r.rolling_3m, r.rolling_12m, r.is_crisis, r.transit_vs_normal) for o, r in out.items()}
    assert got[0] == (100, None, 100.0, 100.0, 0, 0.909)
    assert got[1] == (120, 0.2, 110.0, 110.0, 0, 1.091)
    assert got[3] == (60, -0.5, 93.3, 93.3, 1, 0.545)
    assert got[4] == (90, 0.5, 90.0, 92.5, 1, 0.818)
    assert got[5] == (21, None, 21.0, 21.0, 0, 1.0)
    assert out[0].date == dt.datetime(2021, 1, 1)
    assert (out[3].quarter, out[3].quarter_label, out[3].year_month) == (1, "Q1", "2021-03")


def test_clean_canal_keeps_totals_within_tolerance(spark):
    rows = [
        (0, "W", "2021-01-01", 50, 50, 102, "Normal"),
        (1, "W", "2021-02-01", 30, 30, 65, "Normal"),
    ]
    out = by_ord(clean_canal(spark.createDataFrame(rows, WATERWAY_TRANSITS)))
    assert (out[0].total_transits, out[1].total_transits) == (102, 65)


def test_clean_routes_repairs_durations_and_rounds_half_even(spark):
    rows = [
        (0, "P1", "D1", "X", 100.0, 60.0, "Low"),
        (1, "P1", "D2", "X", 500.0, 100.0, "High"),
        (2, "P2", "D1", "X", 25.0, 0.0, "Medium"),
        (3, "P2", "D2", "X", -5.0, 10.0, "Low"),
        (4, "P1", "D1", "X", 80.0, 60.0, "Low"),
        (5, "P3", "D1", "X", 0.5, 60.0, "Low"),
    ]
    out = by_ord(clean_routes(spark.createDataFrame(rows, ROUTE_LEGS)))
    assert sorted(out) == [0, 1, 2, 5]
    got = {o: (r.duration_minutes, r.speed_kmh, r.duration_hours, r.cost_estimate_usd, r.co2_kg, r.corridor) for o, r in out.items()}
    assert got[0] == (60.0, 100.0, 1.0, 210.0, 6.2, "Moyen (100-500km)")
    assert got[1] == (429.0, 69.9, 7.15, 1050.0, 31.0, "Long (>500km)")
    assert got[2] == (21.0, 71.4, 0.35, 52.0, 1.6, "Court (<100km)")
    assert got[5] == (0.0, None, 0.0, 1.0, 0.0, "Court (<100km)")
