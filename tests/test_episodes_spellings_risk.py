"""Hand-worked cases of waterway episodes, port spellings and route risk."""

from pyspark.sql import functions as F

from quayline.plans import jobs
from quayline.plans.analyses.canal import canal_disruption_episodes
from quayline.plans.analyses.ports import merge_port_spellings
from quayline.plans.analyses.routes import RISK_LEVELS, predict_route_risk


def test_episodes_end_and_recover(spark):
    months = [
        (0, "A", "2021-01", 1, 50, 0.5),
        (1, "A", "2021-02", 1, 40, 0.4),
        (2, "A", "2021-02", 0, 99, 1.5),  # repeated month: the first row counts
        (3, "A", "2021-04", 1, 40, 0.4),  # a missing month does not end the episode
        (4, "A", "2021-05", 0, 80, 0.8),
        (5, "A", "2022-01", 1, None, 1.0),  # recovered, though flagged again
        (6, "B", "2021-01", 0, 90, 1.0),
    ]
    schema = "_ord LONG, waterway STRING, year_month STRING, is_crisis LONG, total_transits LONG, transit_vs_normal DOUBLE"
    out = canal_disruption_episodes(spark.createDataFrame(months, schema)).orderBy("start_month").collect()
    assert [tuple(r) for r in out] == [
        ("A", "2021-01", "2021-04", 3, 40, "2021-02", "2022-01", 9),
        ("A", "2022-01", "2022-01", 1, None, None, None, None),
    ]


def test_spellings_of_one_port(spark):
    ports = [
        (1, "Séte", "France"),
        (2, "  séTE ", "FRANCE"),
        (3, "Sete", "France"),
        (4, None, "France"),
        (5, None, "France"),
        (6, "Le  Havre", "France"),
        (7, "le havre", "France"),
    ]
    out = merge_port_spellings(spark.createDataFrame(ports, "_ord LONG, port_name STRING, country STRING"))
    found = {r._ord: (r.port_name, r.kept_ord, r.n_listings) for r in out.collect()}
    assert found == {
        1: ("Séte", 1, 2), 2: ("  séTE ", 1, 2), 3: ("Sete", 3, 1), 4: (None, 4, 1), 5: (None, 5, 1),
        6: ("Le  Havre", 6, 2), 7: ("le havre", 6, 2),
    }


def test_route_risk_beats_the_country_majority(spark, sf001):
    routes = jobs._cleaned(spark, sf001, "route_legs")
    out = jobs.predict_route_risk(spark, sf001)
    unrated = ~F.coalesce(F.col("risk_level").isin(RISK_LEVELS), F.lit(False))
    assert out.count() == out.select("_ord").distinct().count() == routes.filter(unrated | (F.col("_ord") % 5 == 0)).count()
    assert out.filter(~F.coalesce(F.col("predicted_level").isin(RISK_LEVELS), F.lit(False))).count() == 0
    rated = routes.filter(~unrated)
    majority = rated.filter("_ord % 5 != 0").groupBy("country_iso").agg(F.mode("risk_level").alias("usual"))
    held_out = out.join(rated.select("_ord", "country_iso"), "_ord")
    right = held_out.agg(F.avg((F.col("predicted_level") == F.col("risk_level")).cast("int"))).first()[0]
    usual = held_out.join(majority, "country_iso").agg(F.avg((F.col("usual") == F.col("risk_level")).cast("int"))).first()[0]
    assert right >= usual


def test_risk_of_routes_without_any_rated_one(spark):
    schema = "_ord LONG, risk_level STRING, country_iso STRING, distance_km DOUBLE"
    rows = [(0, "High", "A", 10.0), (1, None, None, None)]
    out = predict_route_risk(spark.createDataFrame(rows, schema)).collect()
    assert {r._ord for r in out} == {0, 1} and all(r.predicted_level in RISK_LEVELS for r in out)
