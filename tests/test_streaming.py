"""Streaming cleaners on hand-made arrivals, compared with the batch jobs on the same rows."""

import os
import tempfile

import pytest

from quayline.plans.cleaning.canal import clean_canal
from quayline.plans.cleaning.routes import clean_routes
from quayline.schemas import ROUTE_LEGS, WATERWAY_TRANSITS
from quayline.streaming import jobs as streams


def arrive(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def same(a, b):
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_route_repeats_across_batches_keep_the_first(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    source, state = os.path.join(base, "source"), os.path.join(base, "state")
    rows = [
        (0, "P1", "D1", "X", 100.0, 60.0, "Low"),
        (1, "P2", "D1", "X", 50.0, 30.0, "High"),
        (2, "P1", "D1", "X", 120.0, 80.0, "Medium"),
        (3, "P3", "D2", "X", None, 10.0, None),
    ]
    arrive(spark, source, "piece-0", rows[:2], ROUTE_LEGS)
    arrive(spark, source, "piece-1", rows[2:], ROUTE_LEGS)
    out = streams.route_legs_stream_clean(spark, f"{source}/*", state)
    assert same(out, clean_routes(spark.createDataFrame(rows, ROUTE_LEGS)))
    assert sorted(r._ord for r in out.collect()) == [0, 1, 3]


def test_bucket_count_is_kept_when_shuffle_partitions_change(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    source, state = os.path.join(base, "source"), os.path.join(base, "state")
    rows = [(i, f"W{i % 5}", f"2021-{i // 5 + 1:02d}-01", 10 + i, 30 + i, 40 + 2 * i, "Normal") for i in range(40)]
    arrive(spark, source, "piece-0", rows[:20], WATERWAY_TRANSITS)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        streams.canal_transits_stream(spark, f"{source}/*", state)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert os.listdir(os.path.join(state, "layout")) == ["buckets=3"]
    # Later months of a waterway land in the bucket of its earlier ones.
    arrive(spark, source, "piece-1", rows[20:], WATERWAY_TRANSITS)
    out = streams.canal_transits_stream(spark, f"{source}/*", state)
    assert same(out, clean_canal(spark.createDataFrame(rows, WATERWAY_TRANSITS)))
    assert os.listdir(os.path.join(state, "layout")) == ["buckets=3"]
    with pytest.raises(ValueError):
        streams.canal_cleaner(state, buckets=5).bucket_count(spark)


def test_small_arrival_writes_only_its_own_keys(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    source, state = os.path.join(base, "source"), os.path.join(base, "state")
    rows = [(i, f"P{i}", None if i % 9 == 0 else "D", "X", 10.0 + i, 30.0 + i, "Low") for i in range(2, 500)]
    arrive(spark, source, "piece-0", rows, ROUTE_LEGS)
    streams.route_legs_stream_clean(spark, f"{source}/*", state)
    before = spark.read.parquet(f"{state}/first_rows").count()
    # An older record of a known pair, a newer one, and the first distance that makes missing ones unusable.
    late = [(0, "P5", "D", "X", None, 5.0, "High"), (900, "P9", None, "X", 7.0, 9.0, "Low"), (1, "P6", "D", "X", -3.0, 9.0, "Low")]
    arrive(spark, source, "piece-1", late, ROUTE_LEGS)
    out = streams.route_legs_stream_clean(spark, f"{source}/*", state)
    assert same(out, clean_routes(spark.createDataFrame(rows + late, ROUTE_LEGS)))
    assert before == 498 and spark.read.parquet(f"{state}/first_rows").count() == 498 + 3


def test_first_rows_need_no_state_store(spark, tmp_path):
    rows = [(i, f"P{i % 7}", "D", "X", 10.0 + i, 30.0, "Low") for i in range(20)]
    arrive(spark, f"{tmp_path}/source", "piece-0", rows, ROUTE_LEGS)
    out = streams.route_legs_stream_clean(spark, f"{tmp_path}/source/*", f"{tmp_path}/routes")
    assert sorted(r._ord for r in out.collect()) == list(range(7))
    # Spark keeps the state of a stream's aggregation in this folder of its checkpoint.
    assert list(tmp_path.glob("routes/*/offsets")) and not list(tmp_path.glob("routes/*/state"))


def test_arrivals_without_usable_rows_give_an_empty_table(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    arrive(spark, f"{base}/routes", "piece-0", [], ROUTE_LEGS)
    assert streams.route_legs_stream_clean(spark, f"{base}/routes/*", f"{base}/routes-state").count() == 0
    rows = [(0, "Hamburg", "Kiel", "DEU", 96.0, 70.0, "Low")]
    arrive(spark, f"{base}/routes", "piece-1", rows, ROUTE_LEGS)
    out = streams.route_legs_stream_clean(spark, f"{base}/routes/*", f"{base}/routes-state")
    assert same(out, clean_routes(spark.createDataFrame(rows, ROUTE_LEGS)))
    # A month whose date cannot be read.
    arrive(spark, f"{base}/months", "piece-0", [(0, "A", "bad", 1, 1, 2, "Normal")], WATERWAY_TRANSITS)
    out = streams.canal_transits_stream(spark, f"{base}/months/*", f"{base}/months-state")
    assert out.count() == 0 and "rolling_3m" in out.columns


def test_event_statistics_are_written_by_the_tasks_that_keep_them(spark, monkeypatch):
    folder, root = tempfile.mkdtemp(prefix="events-"), tempfile.mkdtemp(prefix="events-")
    rows = [(i, f"w{i % 3}", "2020-01-01", 1, 1, i, "Normal") for i in range(9)]
    arrive(spark, folder, "a", rows, WATERWAY_TRANSITS)
    plans, publish = [], streams.publish

    def watched(session, df, final):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return publish(session, df, final)

    monkeypatch.setattr(streams, "publish", watched)
    got = streams.event_traffic_stream(spark, os.path.join(folder, "*"), root).collect()
    assert sorted((r.waterway, r.min_transits, r.mean_transits, r.max_transits) for r in got) == [
        ("w0", 0, 3.0, 6), ("w1", 1, 4.0, 7), ("w2", 2, 5.0, 8),
    ]
    assert plans and not any("Repartition 1, false" in plan for plan in plans)
