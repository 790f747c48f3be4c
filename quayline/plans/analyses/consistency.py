"""Checks of the tables against each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.plans.cleaning import lpi, ports, routes, trade
from quayline.schemas import ORD

REFERENCES = [
    ("route_legs", "start_port", "port_index", "port_name"),
    ("port_index", "iso3", "country_scores", "iso3"),
    ("route_legs", "country_iso", "country_scores", "iso3"),
    ("trade_flows", "reporter_iso", "country_scores", "iso3"),
    ("trade_flows", "partner_iso", "country_scores", "iso3"),
]
"""Referring table and column, and the table and column it refers to."""

TABLES = ["country_scores", "port_index", "trade_flows", "route_legs"]


def unmatched_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Values, NULL included, that the column they refer to does not hold, with their number of rows."""

    def missing(table: str, column: str, other: str, key: str) -> DataFrame:
        values = tables[table].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
        known = tables[other].select(F.col(key).alias("value")).distinct()
        return values.join(known, "value", "left_anti").select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "n_rows"
        )

    return reduce(DataFrame.union, (missing(*r) for r in REFERENCES))


def trade_mirror_gaps(cleaned_trade: DataFrame) -> DataFrame:
    """Exports as the exporter reports them beside the same flow as the importer reports it.

    A side's first report of a year counts. Both sides meet in one aggregation, without a join.
    """
    exported = F.col("flow") == "Export"
    sides = cleaned_trade.filter(
        F.col("flow").isin("Export", "Import") & F.col("reporter_iso").isNotNull() & F.col("partner_iso").isNotNull()
    )

    def first_report(side):
        return F.min_by("trade_value_usd", F.when(side, F.col("_ord")))

    flows = sides.groupBy(
        "year",
        F.when(exported, F.col("reporter_iso")).otherwise(F.col("partner_iso")).alias("exporter_iso"),
        F.when(exported, F.col("partner_iso")).otherwise(F.col("reporter_iso")).alias("importer_iso"),
    ).agg(first_report(exported).alias("export_usd"), first_report(~exported).alias("import_usd"))
    gap = F.col("export_usd") - F.col("import_usd")
    larger = F.when(gap.isNotNull(), F.greatest("export_usd", "import_usd"))
    return flows.withColumns({"gap_usd": gap, "gap_pct": F.try_divide(F.abs(gap), larger) * 100})


def stale_cleaned_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw values of the rows that cleaning keeps which the last submission of the same key revised.

    One row per kept row and column that differ; null equals only null, and text is compared exactly.
    """
    submitted = [
        ("LPI", tables["country_scores"], lpi.KEYS),
        ("WPI", tables["port_index"], ports.KEYS),
        ("Trade", trade.trade_filters(tables["trade_flows"]), trade.FLOW_KEY),
        ("Routes", routes.distance_filter(tables["route_legs"]), routes.KEYS),
    ]
    return reduce(DataFrame.union, [_revisions(rows, keys).select(F.lit(name).alias("dataset"), "*") for name, rows, keys in submitted])


def _revisions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Columns in which the first and the last row of a key differ, with both values as text."""
    columns = [c for c in rows.columns if c != ORD]
    row = F.struct(ORD, *columns)
    ends = rows.groupBy(*[F.col(k).alias(f"key_{k}") for k in keys]).agg(
        F.min_by(row, ORD).alias("kept"), F.max_by(row, ORD).alias("later")
    )
    values = [
        F.when(
            ~F.col("kept")[c].eqNullSafe(F.col("later")[c]),
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("kept")[c].cast("string").alias("kept_value"),
                F.col("later")[c].cast("string").alias("later_value"),
            ),
        )
        for c in columns
    ]
    revised = ends.filter(F.col("later")[ORD] > F.col("kept")[ORD])
    return revised.select(
        F.col("kept")[ORD].alias(ORD), F.col("later")[ORD].alias("later_ord"), F.inline(F.array_compact(F.array(*values)))
    )
