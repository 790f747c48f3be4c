"""Atomic commits, restart behaviour and the CSV reader on hand-made files."""

import os
import tempfile

from quayline.schemas import ROUTE_LEGS
from quayline.sources.csv import normalize_headers, read_csv_table, write_csv
from quayline.sources.storage import commit_table, committed_path, is_committed, read_committed

import pytest


def test_commit_is_skipped_once_committed(spark):
    root = tempfile.mkdtemp(prefix="commit-")
    df = spark.createDataFrame([(1, "a")], "x INT, y STRING")
    path = commit_table(spark, df, root, "t", "fp1")
    assert path == committed_path(root, "t", "fp1") and is_committed(spark, path)
    calls = []

    def build():
        calls.append(1)
        return df

    assert commit_table(spark, build, root, "t", "fp1") == path and not calls
    assert read_committed(spark, path).collect()[0].y == "a"


def test_commit_ignores_a_stopped_earlier_attempt(spark):
    root = tempfile.mkdtemp(prefix="commit-")
    # A staging folder left by an earlier run that stopped mid-write.
    os.makedirs(os.path.join(root, "t", "_staging-fp1-dead"))
    with open(os.path.join(root, "t", "_staging-fp1-dead", "part-0.parquet"), "w") as f:
        f.write("partial")
    df = spark.createDataFrame([(1,), (2,)], "x INT")
    path = commit_table(spark, df, root, "t", "fp1")
    assert sorted(r.x for r in read_committed(spark, path).collect()) == [1, 2]


def test_headers_are_normalised_and_collisions_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "`  Start Port ` INT, `DISTANCE KM` INT")
    assert normalize_headers(df).columns == ["start_port", "distance_km"]
    with pytest.raises(ValueError):
        normalize_headers(spark.createDataFrame([(1, 2)], "`A B` INT, `a_b ` INT"))


def test_csv_reader_types_tokens_and_file_order(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "routes.csv")
    lines = [
        ' Start Port ,DESTINATION CITY,country_iso,Distance Km,duration_minutes,risk_level,extra',
        '"Port ""A""",D1,XX,12.5,60,High,e1',
        'P2,NA,XX,n/a,1e1,,e2',
        'P3,D3,N/A,abc,30,Low,e3',
    ]
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    rows = read_csv_table(spark, folder, ROUTE_LEGS).orderBy("_ord").collect()
    assert [r._ord for r in rows] == [0, 1, 2]
    assert rows[0].start_port == 'Port "A"' and rows[0].distance_km == 12.5 and rows[0].duration_minutes == 60.0
    assert rows[1].destination_city is None and rows[1].distance_km is None and rows[1].duration_minutes == 10.0
    assert rows[1].risk_level is None and rows[2].country_iso is None and rows[2].distance_km is None
    assert rows[2].extra == "e3"


def test_csv_round_trip_keeps_values(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame(
        [(0, ' Port "Q" ', "City, North", "XX", 1.5, 2.0, "Low"), (1, "P", None, "YY", None, 3.0, "high")], ROUTE_LEGS
    )
    write_csv(df, os.path.join(folder, "out"))
    back = read_csv_table(spark, os.path.join(folder, "out"), ROUTE_LEGS).orderBy("_ord").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.orderBy("_ord").collect()]


def test_cleaning_run_writes_csv_outputs_that_read_back_equal(spark):
    from quayline.plans.pipeline import clean_all_datasets
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "sf0.001")
    as_parquet = clean_all_datasets(spark, folder, tempfile.mkdtemp(prefix="run-pq-"))
    as_csv = clean_all_datasets(spark, folder, tempfile.mkdtemp(prefix="run-csv-"), fmt="csv")
    for name, stored in as_parquet.cleaned.items():
        other = as_csv.cleaned[name].select(*stored.columns)
        assert stored.exceptAll(other).count() == 0 and other.exceptAll(stored).count() == 0, name
    key = ["file", "n_rows", "n_columns", "missing_cells", "duplicate_rows"]
    assert sorted(map(tuple, as_parquet.quality_report.select(*key).collect())) == sorted(map(tuple, as_csv.quality_report.select(*key).collect()))
    cols = ["step", "dataset", "action", "n_affected", "lignes_avant", "lignes_apres"]
    assert sorted(map(tuple, as_parquet.audit_log.select(*cols).collect())) == sorted(map(tuple, as_csv.audit_log.select(*cols).collect()))
