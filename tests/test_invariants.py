"""Invariants of the cleaning jobs and histograms on the raw tables."""

import os

import pytest
from pyspark.sql import functions as F

from quayline.plans.analyses.overview import HEADLINE_COLUMNS, overview_histograms
from quayline.plans.cleaning.canal import clean_canal
from quayline.plans.cleaning.routes import clean_routes
from quayline.sources.tables import read_tables
from tests.conftest import data_root

FOLDERS = [f for f in ["sf0.01", "odd"] if os.path.isdir(os.path.join(data_root(), f))]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, spark):
    return read_tables(spark, os.path.join(data_root(), request.param))


def test_canal_keeps_every_dated_row(tables):
    out = clean_canal(tables["waterway_transits"])
    assert out.select("_ord").distinct().count() == out.count()
    assert out.filter(F.col("date").isNull()).count() == 0


def test_histogram_counts_sum_to_non_null_counts(tables):
    h = {(r.dataset, r.n_sum) for r in overview_histograms(tables).groupBy("dataset").agg(F.sum("n").alias("n_sum")).collect()}
    want = {(t, tables[t].filter(F.col(c).isNotNull()).count()) for t, c in HEADLINE_COLUMNS}
    assert h == want
