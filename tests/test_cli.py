import os
import tempfile

from quayline.__main__ import job_names, main
from tests.conftest import data_root


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.split()
    assert out == job_names() and "riskiest_ports" in out and "clean_all_datasets" in out


def test_run_writes_the_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    assert main(["run", "top_countries", os.path.join(data_root(), "sf0.001"), "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 15
