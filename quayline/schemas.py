"""Declared schemas of the five raw datasets.

Every raw table carries ``_ord BIGINT``, the row's position in its source file. File
order decides which repeat wins, and the order of lags and rolling windows.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

ORD = "_ord"

_TYPES = {"BIGINT": LongType(), "DOUBLE": DoubleType(), "STRING": StringType()}


def _schema(ddl: str) -> StructType:
    """A flat schema from ``"name TYPE, ..."`` with BIGINT, DOUBLE and STRING columns, all nullable."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)

COUNTRY_SCORES = _schema(
    "_ord BIGINT, rank BIGINT, country STRING, iso3 STRING, lpi_score DOUBLE, customs DOUBLE, "
    "infrastructure DOUBLE, logistics_quality DOUBLE, tracking_tracing DOUBLE, timeliness DOUBLE, "
    "international_shipments DOUBLE"
)

PORT_INDEX = _schema(
    "_ord BIGINT, port_name STRING, country STRING, iso3 STRING, harbor_size STRING, "
    "latitude DOUBLE, longitude DOUBLE, max_depth STRING, congestion_index DOUBLE, "
    "annual_teu_millions DOUBLE, anchorage STRING, drydock STRING, railway STRING"
)

TRADE_FLOWS = _schema(
    "_ord BIGINT, year BIGINT, reporter STRING, reporter_iso STRING, partner STRING, "
    "partner_iso STRING, flow STRING, trade_value_usd DOUBLE"
)

WATERWAY_TRANSITS = _schema(
    "_ord BIGINT, waterway STRING, date STRING, northbound BIGINT, southbound BIGINT, "
    "total_transits BIGINT, event_flag STRING"
)

ROUTE_LEGS = _schema(
    "_ord BIGINT, start_port STRING, destination_city STRING, country_iso STRING, "
    "distance_km DOUBLE, duration_minutes DOUBLE, risk_level STRING"
)

RAW_SCHEMAS: dict[str, StructType] = {
    "country_scores": COUNTRY_SCORES,
    "port_index": PORT_INDEX,
    "trade_flows": TRADE_FLOWS,
    "waterway_transits": WATERWAY_TRANSITS,
    "route_legs": ROUTE_LEGS,
}

SCORE_COLUMNS = [
    "lpi_score",
    "customs",
    "infrastructure",
    "logistics_quality",
    "tracking_tracing",
    "timeliness",
    "international_shipments",
]

DIMENSION_COLUMNS = ["customs", "infrastructure", "logistics_quality", "tracking_tracing", "timeliness"]

FACILITY_COLUMNS = ["anchorage", "drydock", "railway"]
