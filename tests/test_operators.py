"""Single operators on hand-made columns, against values worked out by hand or with NumPy."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayline.functions import pearson_p, round_half_even, t_two_sided_p, to_number
from quayline.operators.histogram import histogram
from quayline.operators.matrix import zero_filled_counts
from quayline.operators.ranking import top_k
from quayline.operators.rows import keep_first
from quayline.operators.series import COPY, FILL, RANGE, in_ranges, rolling_mean, series_window, with_pct_change
from quayline.operators.stats import correlation_matrix, pearson_test, pooled_t_test


def series(spark, values, kind="double"):
    return spark.createDataFrame([(i, "s", v) for i, v in enumerate(values)], f"_ord BIGINT, k STRING, v {kind}")


def test_pct_change_carries_last_value_over_gaps(spark):
    df = with_pct_change(series(spark, [None, 10.0, None, 20.0, 0.0, 5.0]), "v", "pc", ["k"])
    assert [r.pc for r in df.orderBy("_ord").collect()] == [None, None, 0.0, 1.0, -1.0, None]


def test_rolling_mean_skips_missing_values(spark):
    df = series(spark, [None, 10.0, None, 20.0, 30.0])
    out = df.withColumn("m", rolling_mean("v", series_window(["k"]), 3)).orderBy("_ord")
    assert [r.m for r in out.collect()] == [None, 10.0, 10.0, 15.0, 25.0]


@pytest.mark.parametrize("width", [1, 4, 50, 1000])
def test_series_in_ranges_equals_whole_series(spark, width):
    rng = np.random.default_rng(width)
    keys = [None if k == 2 else f"s{k}" for k in rng.integers(0, 3, 300)]
    values = [None if gap else float(v) for gap, v in zip(rng.random(300) < 0.6, rng.integers(0, 9, 300))]
    values[40:140] = [None] * 100
    df = spark.createDataFrame([(i, k, v, "x") for i, (k, v) in enumerate(zip(keys, values))], "_ord BIGINT, k STRING, v DOUBLE, more STRING")

    def features(rows, fill, w):
        filled = F.last(fill, ignorenulls=True).over(w.rowsBetween(-1_000_000, 0))
        rows = rows.withColumns({"filled": filled, "mean": rolling_mean("v", w, 12)})
        return rows.withColumn("before", F.lag("filled").over(w))

    columns = ["_ord", "k", "v", "more", "filled", "mean", "before"]
    whole = features(df, "v", series_window(["k"])).select(columns)
    ranges = features(in_ranges(df, "v", ["k"], 11, width=width), FILL, series_window(["k", RANGE]))
    assert ranges.filter(~F.col(COPY)).select(columns).orderBy("_ord").collect() == whole.orderBy("_ord").collect()


def test_histogram_matches_numpy_edges(spark):
    values = [i / 100 for i in range(101)]
    h = histogram(series(spark, values), "v", 10).orderBy("bin").collect()
    counts, _ = np.histogram(values, bins=10)
    assert [r.n for r in h] == list(counts) == [10, 10, 11, 9, 10, 11, 10, 9, 10, 11]


def test_histogram_of_a_constant_spans_one_unit(spark):
    h = histogram(series(spark, [7.0, 7.0]), "v", 4).orderBy("bin").collect()
    assert [r.n for r in h] == [0, 0, 2, 0]
    assert (h[0].bin_lo, h[-1].bin_hi) == (6.5, 7.5)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40), st.integers(1, 12))
def test_histogram_counts_equal_numpy(spark, values, bins):
    h = histogram(series(spark, values), "v", bins).orderBy("bin").collect()
    lo, hi = min(values), max(values)
    rng = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
    counts, _ = np.histogram(values, bins=bins, range=rng)
    assert [r.n for r in h] == list(counts)


def test_to_number_accepts_only_literals(spark):
    df = spark.createDataFrame([(" 12.5 ",), ("12m",), ("1e1",), ("1d",), ("NaN",), ("\t7\n",), ("inf",), ("",), (None,)], "s STRING")
    assert [r.x for r in df.select(to_number("s").alias("x")).collect()] == [12.5, None, 10.0, None, None, 7.0, None, None, None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(-10**6, 10**6), min_size=1, max_size=20), st.integers(0, 3))
def test_round_half_even_matches_numpy(spark, ints, places):
    values = [i / 8.0 for i in ints]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    got = [r.x for r in df.select(round_half_even("v", places).alias("x")).collect()]
    assert got == [float(np.round(v, places)) + 0.0 for v in values]


def test_keep_first_treats_missing_keys_as_equal(spark):
    df = spark.createDataFrame([(2, None, 1), (1, None, 2), (3, "a", 3)], "_ord BIGINT, k STRING, v INT")
    assert sorted(r._ord for r in keep_first(df, ["k"]).collect()) == [1, 3]


def test_top_k_breaks_ties_by_position(spark):
    df = spark.createDataFrame([(0, 1.0), (1, 3.0), (2, 3.0), (3, None)], "_ord BIGINT, v DOUBLE")
    top = top_k(df.filter("v IS NOT NULL"), 1, [F.col("v").desc(), F.col("_ord").asc()]).collect()
    assert [(r._ord, r.position) for r in top] == [(1, 1)]


def test_correlation_of_a_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "a DOUBLE, b DOUBLE")
    r = {(x.col_a, x.col_b): x.r for x in correlation_matrix(df, ["a", "b"]).collect()}
    assert r[("a", "b")] is None and r[("b", "a")] is None and r[("a", "a")] is None and r[("b", "b")] == 1.0


def test_pearson_test_and_fit(spark):
    df = spark.createDataFrame(list(zip([1.0, 2.0, 3.0, 4.0, 5.0], [2.0, 4.0, 5.0, 4.0, 5.0])), "x DOUBLE, y DOUBLE")
    r = pearson_test(df, "x", "y").first()
    assert r.n == 5
    assert math.isclose(r.r, 0.774597, rel_tol=1e-5)
    assert math.isclose(r.p_value, 0.124027, rel_tol=1e-4)
    assert math.isclose(r.slope, 0.6, rel_tol=1e-12) and math.isclose(r.intercept, 2.2, rel_tol=1e-12)
    assert r.significant is False


def test_pooled_t_test(spark):
    df = spark.createDataFrame([("high", 4.0), ("high", 5.0), ("high", 5.0), ("low", 2.0), ("low", 4.0), (None, 9.0)], "g STRING, v DOUBLE")
    r = pooled_t_test(df, "v", F.col("g")).first()
    assert (r.n_high, r.n_low) == (3, 2)
    assert math.isclose(r.t_stat, 1.936492, rel_tol=1e-6)
    assert math.isclose(r.p_value, 0.148220, rel_tol=1e-5)


@pytest.mark.parametrize("t,v,p", [(1.0, 1, 0.5), (2.0, 2, 1 - 2 / math.sqrt(6))])
def test_t_p_value_closed_forms(spark, t, v, p):
    got = spark.range(1).select(t_two_sided_p(F.lit(t), F.lit(v)).alias("p")).first().p
    assert math.isclose(got, p, rel_tol=1e-12)


def test_pearson_p_edges(spark):
    row = spark.range(1).select(
        pearson_p(F.lit(1.0), F.lit(10)).alias("one"), pearson_p(F.lit(0.5), F.lit(2)).alias("two")
    ).first()
    assert (row.one, row.two) == (0.0, None)


def test_zero_filled_counts(spark):
    df = spark.createDataFrame([("A", "x"), ("A", "x"), ("B", "y"), (None, "z"), ("C", None)], "r STRING, c STRING")
    got = {(x.r, x.c): x.n for x in zero_filled_counts(df, "r", "c", "n").collect()}
    assert got == {("A", "x"): 2, ("A", "y"): 0, ("B", "x"): 0, ("B", "y"): 1}


def test_first_rows_of_a_frequent_key_and_missing_keys(spark):
    df = spark.range(5000).selectExpr("5000 - id as _ord", "if(id % 10 = 0, null, 'often') as k", "if(id % 2 = 0, null, 9007199254740992L + id % 3) as n")
    want = {}
    for r in df.orderBy("_ord").collect():
        want.setdefault((r.k, r.n), r._ord)
    found = keep_first(df, ["k", "n"])
    assert {(r.k, r.n): r._ord for r in found.collect()} == want and found.count() == len(want) == 5
    assert found.columns == ["_ord", "k", "n"]
