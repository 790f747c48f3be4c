"""Job entry points: each takes a Spark session and the folder of raw tables, Parquet or CSV.

A job reads only the tables it needs, runs one analysis or cleaning plan and returns
the result as a lazy DataFrame. Jobs that produce stored outputs (cleaned tables,
reports, quarantines) commit them under the session's workspace (see
``quayline.sources.storage.workspace``) and return what was stored. Analyses of cleaned
data read the committed cleaned table for the same inputs, writing it first if it is
missing, so the cleaning shuffles run once per input version, not once per analysis.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline import __version__
from quayline.plans.analyses import canal as canal_a
from quayline.plans.analyses import consistency
from quayline.plans.analyses import lpi as lpi_a
from quayline.plans.analyses import overview
from quayline.plans.analyses import ports as ports_a
from quayline.plans.analyses import routes as routes_a
from quayline.plans.analyses import trade as trade_a
from quayline.plans.cleaning import canal, routes, trade
from quayline.plans.pipeline import clean_all_datasets as run_all
from quayline.plans.pipeline import clean_dataset, commit_cleaned, commit_quality_report
from quayline.schemas import RAW_SCHEMAS
from quayline.sources.storage import commit_table, input_fingerprint, publish, read_committed, read_published, workspace
from quayline.sources.tables import read_table, read_tables, table_path


def output_root(spark: SparkSession) -> str:
    return f"{workspace(spark)}/quayline"


def _t(spark, folder, name) -> DataFrame:
    return read_table(spark, folder, name)


def _cleaned(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The cleaned table for these inputs as stored, written first if not yet committed."""
    return commit_cleaned(spark, folder, table, output_root(spark))


def _quarantine(spark: SparkSession, folder: str, table: str, name: str, df: DataFrame) -> DataFrame:
    fp = input_fingerprint(spark, [table_path(spark, folder, table)], {"q": name, "v": __version__})
    return read_committed(spark, commit_table(spark, df, output_root(spark), name, fp))


# Cleaning jobs: each commits its cleaned table, profiles and log, and returns the stored table.

def clean_lpi(spark: SparkSession, folder: str) -> DataFrame:
    return clean_dataset(spark, folder, "country_scores", output_root(spark))


def clean_ports(spark: SparkSession, folder: str) -> DataFrame:
    return clean_dataset(spark, folder, "port_index", output_root(spark))


def clean_trade(spark: SparkSession, folder: str) -> DataFrame:
    return clean_dataset(spark, folder, "trade_flows", output_root(spark))


def clean_canal(spark: SparkSession, folder: str) -> DataFrame:
    return clean_dataset(spark, folder, "waterway_transits", output_root(spark))


def clean_routes(spark: SparkSession, folder: str) -> DataFrame:
    return clean_dataset(spark, folder, "route_legs", output_root(spark))


def clean_all_datasets(spark: SparkSession, folder: str) -> DataFrame:
    return run_all(spark, folder, output_root(spark)).summary


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return commit_quality_report(spark, folder, output_root(spark))


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    return run_all(spark, folder, output_root(spark)).audit_log


def raw_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return overview.raw_quality_profile(read_tables(spark, folder, list(RAW_SCHEMAS)))


# Country scores.

def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return lpi_a.top_countries(_t(spark, folder, "country_scores"))


def dimension_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return lpi_a.dimension_correlations(_t(spark, folder, "country_scores"))


def country_vs_world(spark: SparkSession, folder: str) -> DataFrame:
    return lpi_a.country_vs_world(_t(spark, folder, "country_scores"))


def lpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return lpi_a.lpi_summary(_t(spark, folder, "country_scores"))


def score_range_check(spark: SparkSession, folder: str) -> DataFrame:
    return lpi_a.score_range_check(_t(spark, folder, "country_scores"))


def timeliness_test(spark: SparkSession, folder: str) -> DataFrame:
    return lpi_a.timeliness_test(_t(spark, folder, "country_scores"))


def timeliness_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return lpi_a.timeliness_histograms(_t(spark, folder, "country_scores"))


def score_depth_points(spark: SparkSession, folder: str) -> DataFrame:
    return lpi_a.score_depth_points(_t(spark, folder, "country_scores"), _t(spark, folder, "port_index"))


def score_depth_fit(spark: SparkSession, folder: str) -> DataFrame:
    return lpi_a.score_depth_fit(_t(spark, folder, "country_scores"), _t(spark, folder, "port_index"))


def score_depth_line(spark: SparkSession, folder: str) -> DataFrame:
    return lpi_a.score_depth_line(_t(spark, folder, "country_scores"), _t(spark, folder, "port_index"))


# Ports.

def harbor_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return ports_a.harbor_sizes(spark, _t(spark, folder, "port_index"))


def depth_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return ports_a.depth_by_country(_t(spark, folder, "port_index"))


def congestion_volume_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return ports_a.congestion_volume_correlation(_t(spark, folder, "port_index"))


def top_congested_ports(spark: SparkSession, folder: str) -> DataFrame:
    return ports_a.top_congested_ports(_t(spark, folder, "port_index"))


def critical_ports(spark: SparkSession, folder: str) -> DataFrame:
    return ports_a.critical_ports(_t(spark, folder, "port_index"))


def riskiest_ports(spark: SparkSession, folder: str) -> DataFrame:
    return ports_a.riskiest_ports(_t(spark, folder, "port_index"))


def port_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ports_a.port_summary(_t(spark, folder, "port_index"))


def port_coordinate_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    rows = ports_a.port_coordinate_quarantine(_t(spark, folder, "port_index"))
    return _quarantine(spark, folder, "port_index", "port_coordinate_quarantine", rows)


def port_depth_parse(spark: SparkSession, folder: str) -> DataFrame:
    return ports_a.port_depth_parse(_t(spark, folder, "port_index"))


def port_risk_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return ports_a.port_risk_by_country(_cleaned(spark, folder, "port_index"))


def merge_port_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return ports_a.merge_port_spellings(_cleaned(spark, folder, "port_index"))


def approx_depth_median_imputation(spark: SparkSession, folder: str) -> DataFrame:
    return ports_a.approx_depth_median_imputation(_t(spark, folder, "port_index"))


# Trade.

def top_exporters(spark: SparkSession, folder: str) -> DataFrame:
    return trade_a.top_exporters(_t(spark, folder, "trade_flows"))


def trade_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return trade_a.trade_by_year(_t(spark, folder, "trade_flows"))


def top_partners(spark: SparkSession, folder: str) -> DataFrame:
    return trade_a.top_partners(_t(spark, folder, "trade_flows"))


def trade_summary(spark: SparkSession, folder: str) -> DataFrame:
    return trade_a.trade_summary(_t(spark, folder, "trade_flows"))


def trade_balance_by_pair(spark: SparkSession, folder: str) -> DataFrame:
    return trade.trade_balance_by_pair(trade.trade_filters(_t(spark, folder, "trade_flows")))


def trade_partner_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return trade_a.trade_partner_concentration(_cleaned(spark, folder, "trade_flows"))


def trade_rule_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    rows = trade.trade_rule_quarantine(_t(spark, folder, "trade_flows"))
    return _quarantine(spark, folder, "trade_flows", "trade_rule_quarantine", rows)


# Waterway transits.

def traffic_events(spark: SparkSession, folder: str) -> DataFrame:
    return canal_a.traffic_events(_t(spark, folder, "waterway_transits"))


def traffic_by_event(spark: SparkSession, folder: str) -> DataFrame:
    return canal_a.traffic_by_event(_t(spark, folder, "waterway_transits"))


def crisis_impact(spark: SparkSession, folder: str) -> DataFrame:
    return canal_a.crisis_impact(_t(spark, folder, "waterway_transits"))


def canal_summary(spark: SparkSession, folder: str) -> DataFrame:
    return canal_a.canal_summary(_t(spark, folder, "waterway_transits"))


def traffic_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return canal_a.traffic_timeline(_t(spark, folder, "waterway_transits"))


def canal_zscore_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return canal.canal_zscore_outliers(_t(spark, folder, "waterway_transits"))


def canal_diversion_load(spark: SparkSession, folder: str) -> DataFrame:
    return canal_a.canal_diversion_load(_cleaned(spark, folder, "waterway_transits"))


def canal_disruption_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return canal_a.canal_disruption_episodes(_cleaned(spark, folder, "waterway_transits"))


def waterway_diversion_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic lost in every disruption episode, and the waterway that gained most meanwhile."""
    cleaned = _cleaned(spark, folder, "waterway_transits")
    return canal_a.waterway_diversion_gains(cleaned, canal_a.canal_disruption_episodes(cleaned))


def waterway_calendar_check(spark: SparkSession, folder: str) -> DataFrame:
    return canal_a.waterway_calendar_check(_t(spark, folder, "waterway_transits"))


# Routes.

def distance_vs_duration(spark: SparkSession, folder: str) -> DataFrame:
    return routes_a.distance_vs_duration(_t(spark, folder, "route_legs"))


def risk_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return routes_a.risk_by_country(_t(spark, folder, "route_legs"))


def route_summary(spark: SparkSession, folder: str) -> DataFrame:
    return routes_a.route_summary(_t(spark, folder, "route_legs"))


def corridor_summary(spark: SparkSession, folder: str) -> DataFrame:
    return routes_a.corridor_summary(_cleaned(spark, folder, "route_legs"))


def alternative_ports_for_city(spark: SparkSession, folder: str) -> DataFrame:
    return routes_a.alternative_ports_for_city(_cleaned(spark, folder, "route_legs"))


def port_route_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return routes_a.port_route_exposure(_cleaned(spark, folder, "route_legs"))


def port_closure_impact(spark: SparkSession, folder: str) -> DataFrame:
    return routes_a.port_closure_impact(_cleaned(spark, folder, "route_legs"))


def port_alternatives_by_risk(spark: SparkSession, folder: str) -> DataFrame:
    return routes_a.port_alternatives_by_risk(_cleaned(spark, folder, "route_legs"), _cleaned(spark, folder, "port_index"))


def reroute_from_open_ports(spark: SparkSession, folder: str) -> DataFrame:
    return routes_a.reroute_from_open_ports(_cleaned(spark, folder, "route_legs"), _cleaned(spark, folder, "port_index"))


def congested_port_diversions(spark: SparkSession, folder: str) -> DataFrame:
    return ports_a.congested_port_diversions(_cleaned(spark, folder, "port_index"))


def regional_port_closures(spark: SparkSession, folder: str) -> DataFrame:
    return ports_a.regional_port_closures(_cleaned(spark, folder, "port_index"))


def predict_route_risk(spark: SparkSession, folder: str) -> DataFrame:
    return routes_a.predict_route_risk(_cleaned(spark, folder, "route_legs"))


def route_speed_check(spark: SparkSession, folder: str) -> DataFrame:
    return routes.route_speed_check(_t(spark, folder, "route_legs"))


def approx_route_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return routes_a.approx_route_distance_quantiles(_t(spark, folder, "route_legs"))


def approx_cities_per_port(spark: SparkSession, folder: str) -> DataFrame:
    return routes_a.approx_cities_per_port(_t(spark, folder, "route_legs"))


# Across datasets.

def overview_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return overview.overview_histograms(read_tables(spark, folder))


def dashboard_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return overview.dashboard_histograms(read_tables(spark, folder))


def country_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    return overview.country_risk_profile(
        _cleaned(spark, folder, "country_scores"),
        _cleaned(spark, folder, "port_index"),
        _cleaned(spark, folder, "trade_flows"),
        _cleaned(spark, folder, "route_legs"),
    )


def unmatched_references(spark: SparkSession, folder: str) -> DataFrame:
    """Port names and country codes without a match in the table they refer to."""
    return consistency.unmatched_references(read_tables(spark, folder, consistency.TABLES))


def trade_mirror_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Reported exports against what the partners report as imports."""
    return consistency.trade_mirror_gaps(_cleaned(spark, folder, "trade_flows"))


def stale_cleaned_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values in the cleaned tables that a later submission revised."""
    return consistency.stale_cleaned_values(read_tables(spark, folder, consistency.TABLES))


REPORT = {
    "fig1": [overview_histograms],
    "fig2": [top_countries, dimension_correlations],
    "fig3": [harbor_sizes, depth_by_country, congestion_volume_correlation, top_congested_ports],
    "fig4": [traffic_events, traffic_by_event],
    "fig5": [top_exporters, trade_by_year],
    "fig6": [distance_vs_duration, risk_by_country],
    "fig7": [score_depth_points, score_depth_fit, score_depth_line, timeliness_test, timeliness_histograms],
    "fig8": [
        dashboard_histograms, country_vs_world, critical_ports, crisis_impact, top_partners, traffic_timeline, riskiest_ports,
    ],
    "summary": [lpi_summary, port_summary, canal_summary, trade_summary, route_summary],
}
"""The jobs whose results make up each figure and the closing summary."""


def analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the numbers behind every figure and the summary, one table per job, and count their rows.

    ``storage.read_published(spark, f"{output_root(spark)}/analysis", <job>)`` reads a result. New
    inputs replace it; a run that stopped goes on where it stopped, and a repeated one writes nothing.
    """
    root = f"{output_root(spark)}/analysis"
    inputs = input_fingerprint(spark, [table_path(spark, folder, t) for t in RAW_SCHEMAS], {"v": __version__})
    written = []
    for part, results in REPORT.items():
        for job in results:
            name = job.__name__
            commit_table(spark, lambda job=job: job(spark, folder), root, name, inputs)
            publish(spark, root, name, inputs)
            rows = read_published(spark, root, name).agg(F.count(F.lit(1)).alias("n_rows"))
            written.append(rows.select(F.lit(part).alias("part"), F.lit(name).alias("result"), "n_rows"))
    return reduce(DataFrame.union, written)
