"""Every job that has expected-result SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from quayline.plans import jobs
from quayline.plans.expected_sql import expected_sql, expected_sql_names
from tests.conftest import data_root
from tests.frames import assert_same_rows, duckdb_result

FOLDERS = [f for f in ["sf0.001", "sf0.01", "odd"] if os.path.isdir(os.path.join(data_root(), f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", expected_sql_names())
def test_job_matches_expected_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    job = getattr(jobs, name)
    got = job(spark, path).toPandas()
    ref = duckdb_result(path, expected_sql(name))
    assert_same_rows(got, ref, name)
