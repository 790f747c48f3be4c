"""Medians against sorting, events and revisions against plain loops."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from quayline.operators.selection import exact_median
from quayline.plans.analyses.canal import traffic_events, waterway_diversion_gains
from quayline.plans.analyses.consistency import stale_cleaned_values
from quayline.plans.analyses.ports import regional_port_closures
from quayline.schemas import RAW_SCHEMAS
from tests.test_diversions import distance


@pytest.mark.parametrize("n", [40_000, 40_001])
def test_median_of_distinct_values_in_small_memory(spark, n):
    # Values over 600 orders of magnitude, all different.
    values = spark.range(n).select(((F.col("id") * 7919) % n).alias("i")).select(
        (F.signum(F.col("i") - 15_000) * F.pow(F.lit(10.0), F.abs(F.col("i") - 15_000) / 100 - 100)).alias("x")
    )
    want = statistics.median(r.x for r in values.collect())
    assert exact_median(values, "x", few=50) == pytest.approx(want, rel=1e-15)


@pytest.mark.parametrize(
    "values", [[], [None, None], [3.0], [1.0, 2.0, None], [5.0] * 300 + [1.0, 9.0], [1.0] * 150 + [2.0] * 150, list(map(float, range(-99, 400)))]
)
def test_median_of_odd_columns(spark, values):
    known = [v for v in values if v is not None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert exact_median(df, "x", few=3) == (statistics.median(known) if known else None)


def test_thousands_of_events_from_a_table(spark):
    rng = random.Random(5)
    day = dt.date(2019, 1, 1)
    months = [
        (i, rng.choice("ab"), rng.choice([str(day + dt.timedelta(rng.randrange(2000))), "bad", None]), rng.choice([None, i * 10]))
        for i in range(600)
    ]
    events = [(rng.choice("abc"), rng.choice([None, day + dt.timedelta(rng.randrange(2100))]), f"event {i}") for i in range(3000)]
    found = traffic_events(
        spark.createDataFrame(months, "_ord long, waterway string, date string, total_transits long"),
        spark.createDataFrame(events, "waterway string, event_date date, event string"),
    ).collect()
    want = set()
    for waterway, on, name in events:
        after = (t for _, w, d, t in months if w == waterway and on and d and d != "bad" and d >= str(on))
        want.add((waterway, on, name, next(after, None)))
    assert len(found) == len(events) and set(map(tuple, found)) == want


def test_gains_of_other_waterways(spark):
    def series(name, before, during):
        return [(name, f"2020-{m:02}", before if m < 7 else during) for m in range(1, 10)]

    months = series("cut", 100, 40) + series("b", 10, 30) + series("a", 50, 70) + series("down", 90, 80) + series("empty", None, None)
    rows = [(i, *m) for i, m in enumerate(months)] + [(99, "a", "2020-08", 9999)]  # a repeated month, which doesn't count
    events = [("cut", "2020-07", "2020-09"), ("a", "2020-07", "2020-09"), ("empty", "2020-07", "2020-07"), ("cut", "2018-01", "2018-02")]
    found = waterway_diversion_gains(
        spark.createDataFrame(rows, "_ord long, waterway string, year_month string, total_transits long"),
        spark.createDataFrame(events, "waterway string, start_month string, end_month string"),
    )
    assert {tuple(r) for r in found.collect()} == {
        (*events[0], -60.0, "a", 20.0),
        (*events[1], 20.0, "b", 20.0),
        (*events[2], None, "a", 20.0),
        (*events[3], None, None, None),
    }


def test_revised_values(spark):
    def table(name, rows):
        fields = RAW_SCHEMAS[name].fieldNames()
        return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], RAW_SCHEMAS[name])

    port = {"port_name": "Aa", "country": None, "max_depth": "12", "railway": "Yes"}
    flow = {"year": 2022, "reporter": "X", "partner": "Y", "flow": "Export", "reporter_iso": "X", "partner_iso": "Y"}
    road = {"start_port": "Aa", "destination_city": "C"}
    tables = {
        "country_scores": table("country_scores", [{"_ord": 1, "country": "X", "rank": 4}, {"_ord": 2, "country": "x", "rank": 5}]),
        "port_index": table(
            "port_index",
            [{**port, "_ord": 3}, {**port, "_ord": 8, "max_depth": "12m", "railway": None}, {**port, "_ord": 5, "drydock": "No"}],
        ),
        "trade_flows": table(
            "trade_flows",
            [{**flow, "_ord": 1, "trade_value_usd": -1.0}, {**flow, "_ord": 2, "trade_value_usd": 5.0}, {**flow, "_ord": 4, "trade_value_usd": 5.0}],
        ),
        "route_legs": table("route_legs", [{**road, "_ord": 1, "distance_km": 2.0}, {**road, "_ord": 9, "distance_km": 2.5}]),
    }
    assert {tuple(r) for r in stale_cleaned_values(tables).collect()} == {
        ("WPI", 3, 8, "max_depth", "12", "12m"),
        ("WPI", 3, 8, "railway", "Yes", None),
        ("Routes", 1, 9, "distance_km", "2.0", "2.5"),
    }


def test_regional_closures_equal_all_pairs(spark):
    rng = random.Random(6)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    places += [(rng.gauss(35, 0.8), rng.gauss(-6, 0.8)) for _ in range(200)]  # many ports of one coast
    places += [(10.0, 179.9), (10.0, -179.9), (10.0, -179.0), (90.0, 12.0), (89.5, -170.0), (88.0, 3.0), (0.0, 180.0), (0.0, -180.0)] * 2
    rows = [(i, f"port {i}", *p, rng.choice([0.1, 0.6, 0.61, None]), rng.choice([1.5, 0.25, None])) for i, p in enumerate(places)]
    nowhere = [(900, "nowhere", 95.0, 0.0, 0.1, 1.0), (901, "unknown", None, 0.0, 0.1, 1.0)]
    schema = "_ord long, port_name string, latitude double, longitude double, congestion_index double, annual_teu_millions double"
    found = {r._ord: r for r in regional_port_closures(spark.createDataFrame(rows + nowhere, schema)).collect()}
    assert set(found) == {r[0] for r in rows}
    for row in rows:
        away = [(distance(row[2:4], other[2:4]), other) for other in rows]
        closed = [other for km, other in away if km <= 100]
        km, key, name = min((round(km, 5), o[0], o[1]) for km, o in away if km > 100 and o[4] is not None and o[4] <= 0.6)
        got = found[row[0]]
        assert (got.n_closed, got.next_ord, got.next_port_name) == (len(closed), key, name)
        assert got.teu_closed_millions == pytest.approx(sum(o[5] or 0 for o in closed)) and got.distance_km == pytest.approx(km, abs=1e-4)
    alone = regional_port_closures(spark.createDataFrame(rows[:1], schema)).first()
    assert (alone.n_closed, alone.next_ord, alone.distance_km) == (1, None, None)
