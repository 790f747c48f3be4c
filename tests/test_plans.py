"""Physical plans: no Python in the hot path, partial limits for first rows, pruned scans."""

import os

import pytest

from quayline.plans import jobs
from tests.conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = ["top_countries", "riskiest_ports", "corridor_summary", "alternative_ports_for_city", "trade_balance_by_pair", "traffic_events", "country_risk_profile"]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_first_row_per_key_limits_before_the_shuffle(spark):
    from quayline.plans.cleaning.routes import clean_routes
    from quayline.sources.tables import read_table

    df = clean_routes(read_table(spark, os.path.join(data_root(), "sf0.001"), "route_legs"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text
    before_shuffle = plan_text(df).split("Exchange hashpartitioning(start_port")[1]
    assert "MapInArrow" in before_shuffle and "Sort" not in before_shuffle


def shuffled_columns(df) -> list[dict[str, str]]:
    """Name and type of the columns in every shuffle of the plan."""
    found = []
    for node in _nodes(df._jdf.queryExecution().executedPlan()):
        if node.nodeName() == "Exchange":
            output = [node.output().apply(i) for i in range(node.output().size())]
            found.append({a.name(): a.dataType().simpleString() for a in output})
    return found


def test_scans_read_only_needed_columns(spark):
    df = jobs.route_summary(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<distance_km:double,risk_level:string>" in text or "distance_km:double,risk_level:string" in text
    assert "start_port" not in text.split("ReadSchema")[-1].split("\n")[0]


PASS_THROUGH = {"Sort", "Project", "Exchange", "ShuffleQueryStage", "AQEShuffleRead", "WholeStageCodegen", "InputAdapter", "ResultQueryStage", "Filter"}
BOUNDED = {"TakeOrderedAndProject", "GlobalLimit", "CollectLimit", "LocalLimit"}


def _nodes(plan):
    stack = [plan]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
            continue
        if name in ("ShuffleQueryStage", "ResultQueryStage", "BroadcastQueryStage"):
            stack.append(node.plan())
        yield node
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))


def _bounded_below(node) -> bool:
    child = node
    while True:
        kids = child.children()
        if child.nodeName() in ("ShuffleQueryStage", "ResultQueryStage"):
            child = child.plan()
            continue
        if kids.size() != 1:
            return False
        child = kids.apply(0)
        name = child.nodeName()
        if name in BOUNDED:
            return True
        if not any(name.startswith(p) for p in PASS_THROUGH):
            return False


def test_windows_without_partition_keys_only_rank_a_bounded_input(spark):
    """A window with no partition key runs in one task, so it may only number a top-k result."""
    from quayline.__main__ import job_names

    folder = os.path.join(data_root(), "sf0.001")
    checked = 0
    for name in job_names():
        if name in ("clean_all_datasets", "quality_report", "audit_log"):
            continue
        df = getattr(jobs, name)(spark, folder)
        df.write.format("noop").mode("overwrite").save()
        for node in _nodes(df._jdf.queryExecution().executedPlan()):
            if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
                checked += 1
                assert _bounded_below(node), name
    assert checked > 0


def test_port_closure_impact_on_hand_made_routes(spark):
    from quayline.plans.analyses.routes import port_closure_impact

    rows = [
        ("P1", "C1", 10.0),
        ("P2", "C1", 10.0),  # tie with P1: the name decides, P1 is nearest
        ("P3", "C1", 50.0),
        ("P1", "C2", 20.0),  # only port of C2
        ("P2", "C3", 5.0),
        ("P3", "C3", 300.0),
        ("P4", "C3", None),
        (None, "C4", 1.0),
        ("P1", None, 1.0),
    ]
    df = spark.createDataFrame(rows, "start_port STRING, destination_city STRING, distance_km DOUBLE")
    got = {r.destination_city: tuple(r)[:1] + tuple(r)[2:] for r in port_closure_impact(df).collect()}
    assert got == {
        "C1": ("P1", 10.0, "P2", 10.0, 0.0, False),
        "C2": ("P1", 20.0, None, None, None, True),
        "C3": ("P2", 5.0, "P3", 300.0, 295.0, True),
    }


def test_port_closure_impact_needs_one_shuffle(spark):
    df = jobs.port_closure_impact(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df)
    assert text.count("Exchange") == 1 and "Partial" in text
