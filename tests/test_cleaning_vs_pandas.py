"""The cleaning jobs against straightforward pandas versions of the same rules, on random dirty tables.

The random tables are made up for the test: few distinct keys (so repeats are common),
missing values everywhere, out-of-range numbers and dirty text.
"""

import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quayline.plans.cleaning.canal import clean_canal
from quayline.plans.cleaning.routes import clean_routes
from quayline.schemas import  ROUTE_LEGS, WATERWAY_TRANSITS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def rnd(x, d):
    if x is None or (isinstance(x, float) and (math.isnan(x) or math.isinf(x))):
        return None
    return float(np.round(x, d)) + 0.0


def maybe(strategy):
    return st.one_of(st.none(), strategy)


def spark_rows(df, cols):
    out = {}
    for r in df.collect():
        out[r["_ord"]] = tuple(r[c] for c in cols)
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same(spark_out, pandas_out):
    assert set(spark_out) == set(pandas_out)
    for k in pandas_out:
        assert all(close(a, b) for a, b in zip(spark_out[k], pandas_out[k])), (k, spark_out[k], pandas_out[k])


def first_per_key(rows, key):
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r["_ord"]):
        k = key(r)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def right_bin(x, edges, labels):
    if x is None:
        return None
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        if lo < x <= hi:
            return lab
    return None


score = maybe(st.sampled_from([0.0, 0.5, 1.0, 2.5, 2.75, 3.0, 3.25, 3.5, 4.0, 4.6, 5.0, 5.7, 6.2]))


depth_text = maybe(st.sampled_from(["10", " 12.5 ", "1e1", "unknown", "", "n/a", "12m", "30", "4.0", "\t8\n", "NaN", "1d"]))
facility = maybe(st.sampled_from(["Yes", " Yes ", "yes", "Y", "No", "No "]))


@SETTINGS
@given(st.lists(st.tuples(
    st.sampled_from(["W", "V"]), st.sampled_from(["2021-01-01", "2021-02-01", " 2021-03-01", "bad", "2021-13-01", "01/03/2021", None]),
    maybe(st.integers(0, 60)), maybe(st.integers(0, 60)), maybe(st.integers(0, 130)), maybe(st.sampled_from(["Normal", "normal", "Houthi Crisis"]))), min_size=1, max_size=25))
def test_clean_canal(spark, rows):
    data = [(i, w, d, n, s, t, e) for i, (w, d, n, s, t, e) in enumerate(rows)]
    cols = ["total_transits", "mom_change_pct", "rolling_3m", "rolling_12m", "is_crisis", "transit_vs_normal"]
    got = spark_rows(clean_canal(spark.createDataFrame(data, WATERWAY_TRANSITS)), cols)
    pdf = pd.DataFrame(data, columns=[f.name for f in WATERWAY_TRANSITS.fields])
    pdf["date"] = pd.to_datetime(pdf["date"].str.strip(), format="%Y-%m-%d", errors="coerce")
    pdf = pdf.dropna(subset=["date"])
    want = {}
    for _, g in pdf.groupby("waterway", sort=False):
        g = g.sort_values("_ord").copy()
        parts = g["northbound"].astype("Float64") + g["southbound"].astype("Float64")
        off = ((parts - g["total_transits"].astype("Float64")).abs() > 5).fillna(False)
        tot = parts if off.any() else g["total_transits"].astype("Float64")
        tot = tot.astype("float64")
        filled = tot.ffill()
        prev = filled.shift(1)
        mom = [None if pd.isna(a) or pd.isna(b) or b == 0 else rnd(a / b - 1, 4) for a, b in zip(filled, prev)]
        r3 = tot.rolling(3, min_periods=1).mean()
        r12 = tot.rolling(12, min_periods=1).mean()
        normal = tot[g["event_flag"] == "Normal"].mean()
        for j, o in enumerate(g["_ord"]):
            t = tot.iloc[j]
            ratio = None if pd.isna(t) or pd.isna(normal) or normal == 0 else rnd(t / normal, 3)
            want[o] = (None if pd.isna(t) else int(t), mom[j], rnd(r3.iloc[j], 1), rnd(r12.iloc[j], 1),
                       0 if g["event_flag"].iloc[j] == "Normal" else 1, ratio)
    assert_same(got, want)


@SETTINGS
@given(st.lists(st.tuples(
    st.sampled_from(["P1", "P2", None]), st.sampled_from(["D1", "D2"]), maybe(st.sampled_from([-3.0, 0.0, 0.5, 25.0, 99.99, 100.0, 480.0, 500.0, 800.0])),
    maybe(st.sampled_from([0.0, 1.0, 30.0, 60.0, 400.0, 3000.0]))), min_size=1, max_size=30))
def test_clean_routes(spark, rows):
    data = [(i, p, c, "XX", d, m, "Low") for i, (p, c, d, m) in enumerate(rows)]
    cols = ["duration_minutes", "speed_kmh", "duration_hours", "cost_estimate_usd", "co2_kg", "corridor"]
    got = spark_rows(clean_routes(spark.createDataFrame(data, ROUTE_LEGS)), cols)
    recs = [dict(zip([f.name for f in ROUTE_LEGS.fields], r)) for r in data]
    if any(d["distance_km"] is not None and d["distance_km"] <= 0 for d in recs):
        recs = [d for d in recs if d["distance_km"] is not None and d["distance_km"] > 0]

    def speed(d, m):
        return None if d is None or m is None or m == 0 else rnd(d / (m / 60), 1)

    want = {}
    for d in first_per_key(recs, lambda d: (d["start_port"], d["destination_city"])):
        dist, mins = d["distance_km"], d["duration_minutes"]
        s = speed(dist, mins)
        if mins is not None and (mins == 0 or (s is not None and (s < 10 or s > 150))):
            mins = None if dist is None else rnd(dist / 70 * 60, 0)
        corridor = "Court (<100km)" if dist is not None and dist < 100 else ("Moyen (100-500km)" if dist is not None and dist < 500 else "Long (>500km)")
        want[d["_ord"]] = (mins, speed(dist, mins), None if mins is None else rnd(mins / 60, 2),
                           None if dist is None else rnd(dist * 2.1, 0), None if dist is None else rnd(dist * 0.062, 1), corridor)
    assert_same(got, want)
