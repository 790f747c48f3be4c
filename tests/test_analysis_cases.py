"""Analyses on a few hand-made rows, against values worked out by hand."""

import pytest

from quayline.plans.analyses import canal, ports, trade
from quayline.schemas import PORT_INDEX, TRADE_FLOWS, WATERWAY_TRANSITS


def listed(df, *columns):
    """Rows of a ranked result in its order."""
    return [tuple(r[c] for c in columns) for r in df.orderBy("position").collect()]


@pytest.fixture(scope="module")
def flows(spark):
    rows = [
        (0, 2023, "A", "AAA", "B", "BBB", "Export", 3e12),
        (1, 2023, "C", "CCC", "B", "BBB", "Export", 5e12),
        (2, 2023, "A", "AAA", "C", "CCC", "Export", 2e12),
        (3, 2023, "A", "AAA", "C", "CCC", "Import", 9e12),
        (4, 2022, "D", "DDD", "B", "BBB", "Export", 7e12),
        (5, 2023, "E", "EEE", "B", "BBB", "Export", None),
        (6, 2023, None, None, "B", "BBB", "Export", 1e12),
    ]
    return spark.createDataFrame(rows, TRADE_FLOWS)


@pytest.fixture(scope="module")
def months(spark):
    rows = [
        (0, "W", "2021-01-01", 50, 50, 100, canal.NORMAL),
        (1, "W", "2021-02-01", 30, 30, 60, canal.NORMAL),
        (2, "W", "2021-03-01", 10, 10, 20, canal.BLOCKAGE),
        (3, "W", "2021-04-01", None, None, None, None),
        (4, "V", "2021-01-01", 3, 4, 7, canal.HOUTHI),
    ]
    return spark.createDataFrame(rows, WATERWAY_TRANSITS)


def test_exporters_and_partners_by_total(flows):
    assert listed(trade.top_exporters(flows), "reporter", "exports_trillion") == [("A", 5.0), ("C", 5.0), ("E", 0.0)]
    assert listed(trade.top_exporters(flows, k=1), "reporter") == [("A",)]
    assert listed(trade.top_partners(flows, "A"), "partner", "exports_billion") == [("B", 3000.0), ("C", 2000.0)]


def test_trade_totals(flows):
    totals = {(r.year, r.flow): r.total_trillion for r in trade.trade_by_year(flows).collect()}
    assert totals == {(2022, "Export"): 7.0, (2023, "Export"): 11.0, (2023, "Import"): 9.0}
    assert tuple(trade.trade_summary(flows).first()) == (7, 4500.0, "D")


def test_traffic_by_event_and_crisis(months):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in canal.traffic_by_event(months).collect()}
    assert found == {
        ("W", canal.NORMAL): (80.0, 60, 100, 20.0, 20.0),
        ("W", canal.BLOCKAGE): (20.0, 20, 20, 0.0, 0.0),
        ("V", canal.HOUTHI): (7.0, 7, 7, 0.0, 0.0),
    }
    assert {tuple(r) for r in canal.crisis_impact(months).collect()} == {("W", 80.0, 20.0, 75.0), ("V", None, 7.0, None)}
    assert {tuple(r) for r in canal.canal_summary(months).collect()} == {("W", 4, 80.0, 20.0, None), ("V", 1, None, None, 7.0)}


def test_harbor_sizes_and_depths(spark):
    sizes = [("X", "L", "10"), ("X", "S", "bad"), ("Y", "L", "4"), ("Y", "L", "8"), ("Z", "?", "1"), (None, None, "2")]
    rows = [(i, f"P{i}", c, None, s, None, None, d, None, None, None, None, None) for i, (c, s, d) in enumerate(sizes)]
    index = spark.createDataFrame(rows, PORT_INDEX)
    assert listed(ports.harbor_sizes(spark, index), "harbor_size", "n_ports") == [("VL", 0), ("L", 3), ("M", 0), ("S", 1)]
    assert listed(ports.depth_by_country(index, 2), "country", "n_ports", "mean_depth") == [("X", 2, 10.0), ("Y", 2, 6.0)]
