"""Jobs without expected-result SQL against brute-force pandas computations on the same tables."""

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from quayline.plans import jobs
from quayline.plans.analyses.ports import approx_depth_median_imputation
from quayline.plans.analyses.routes import approx_cities_per_port, approx_route_distance_quantiles
from quayline.plans.pipeline import clean_all_datasets
from quayline.sources.tables import read_table
from tests.conftest import data_root

FOLDERS = [f for f in ["sf0.01", "odd"] if os.path.isdir(os.path.join(data_root(), f))]


def raw_pdf(folder, table):
    return pd.read_parquet(os.path.join(data_root(), folder, f"{table}.parquet"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_distance_quantiles_within_rank_bound(spark, folder):
    path = os.path.join(data_root(), folder)
    got = {r.country_iso: r for r in approx_route_distance_quantiles(read_table(spark, path, "route_legs")).collect()}
    pdf = raw_pdf(folder, "route_legs").dropna(subset=["country_iso", "distance_km"])
    assert set(got) == set(pdf["country_iso"].unique())
    for code, g in pdf.groupby("country_iso"):
        values = np.sort(g["distance_km"].to_numpy())
        n = len(values)
        r = got[code]
        assert r.n == n
        for q, v in [(0.5, r.p50_km), (0.9, r.p90_km)]:
            exact_rank = math.ceil(q * n)
            lo_rank = np.searchsorted(values, v, side="left") + 1
            hi_rank = np.searchsorted(values, v, side="right")
            assert lo_rank <= hi_rank, "value is not one of the distances"
            assert lo_rank - 0.01 * n <= exact_rank <= hi_rank + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_cities_per_port_exact_and_sketch(spark, folder):
    path = os.path.join(data_root(), folder)
    pdf = raw_pdf(folder, "route_legs")
    pdf = pdf[pdf["start_port"].notna()]
    want_routes = pdf.groupby("start_port").size().to_dict()
    want_cities = pdf.groupby("start_port")["destination_city"].nunique().to_dict()
    routes = read_table(spark, path, "route_legs")
    exact = {r.start_port: (r.n_routes, r.n_cities) for r in approx_cities_per_port(routes).collect()}
    assert exact == {p: (want_routes[p], want_cities.get(p, 0)) for p in want_routes}
    sketch = {r.start_port: (r.n_routes, r.n_cities) for r in approx_cities_per_port(routes, rsd=0.01).collect()}
    for p, (n, c) in sketch.items():
        assert n == want_routes[p] and abs(c - want_cities[p]) <= 0.05 * want_cities[p]


def pandas_profile(pdf):
    body = pdf.drop(columns=["_ord"])
    return len(body), body.shape[1], int(body.isna().sum().sum()), int(body.duplicated().sum())


def test_quality_report_and_audit_counts_brute_force(spark, sf001):
    run = clean_all_datasets(spark, sf001, tempfile.mkdtemp(prefix="run-"))
    report = {r.file: (r.n_rows, r.n_columns, r.missing_cells, r.duplicate_rows) for r in run.quality_report.collect()}
    for name, stored in run.cleaned.items():
        assert report[name] == pandas_profile(stored.toPandas()), name
    log = run.audit_log.toPandas()
    raw = pd.read_parquet(os.path.join(sf001, "route_legs.parquet"))
    neg = int((raw["distance_km"] <= 0).sum())
    routes = log[log["dataset"] == "Routes"].sort_values("step")
    assert list(routes["action"]) == ["Filtrage" if neg else "Validation", routes["action"].iloc[1], "Enrichissement", "Doublons", "Export"]
    assert routes["n_affected"].iloc[0] == neg
    kept = raw[raw["distance_km"] > 0] if neg else raw
    if neg:
        assert (routes["lignes_avant"].iloc[0], routes["lignes_apres"].iloc[0]) == (len(raw), len(kept))
    else:
        assert pd.isna(routes["lignes_apres"].iloc[0])
    final = run.cleaned["routes_clean"].count()
    assert routes["n_affected"].iloc[3] == len(kept) - final
    lpi_raw = pd.read_parquet(os.path.join(sf001, "country_scores.parquet"))
    lpi = log[log["dataset"] == "LPI"].sort_values("step")
    assert len(lpi) == 11
    out_of_range = [int(((lpi_raw[c] < 1) | (lpi_raw[c] > 5)).sum()) for c in
                    ["lpi_score", "customs", "infrastructure", "logistics_quality", "tracking_tracing", "timeliness", "international_shipments"]]
    assert list(lpi["n_affected"].iloc[1:8]) == out_of_range
    summary = {r.dataset: (r.rows_in, r.rows_out) for r in run.summary.collect()}
    assert summary["Routes"] == (len(raw), final)
    assert list(log.sort_values("step")["step"]) == list(range(1, len(log) + 1))
    assert 34 <= len(log) <= 35


def test_quarantines_partition_the_input(spark, sf001):
    kept = {r._ord for r in jobs.clean_trade(spark, sf001).collect()}
    dropped = {r._ord for r in jobs.trade_rule_quarantine(spark, sf001).collect()}
    raw = pd.read_parquet(os.path.join(sf001, "trade_flows.parquet"))
    assert not kept & dropped and kept | dropped == set(raw["_ord"])
    ports = pd.read_parquet(os.path.join(sf001, "port_index.parquet"))
    bad = ports[(ports["latitude"].abs() > 90) | (ports["longitude"].abs() > 180)]
    assert {r._ord for r in jobs.port_coordinate_quarantine(spark, sf001).collect()} == set(bad["_ord"])
