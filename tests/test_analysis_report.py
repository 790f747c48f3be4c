"""The written report holds what its jobs return, and a repeated run leaves it as it is."""

from quayline.plans import jobs
from quayline.sources.storage import published_versions, read_published


def test_report_holds_every_result(spark, sf0001):
    rows = jobs.analysis_report(spark, sf0001).collect()
    names = [job.__name__ for results in jobs.REPORT.values() for job in results]
    assert [r.result for r in rows] == names and len(set(names)) == len(names) == 30
    root = f"{jobs.output_root(spark)}/analysis"
    for row in rows:
        assert row.n_rows == read_published(spark, root, row.result).count()
    riskiest = read_published(spark, root, "riskiest_ports")
    assert sorted(riskiest.collect()) == sorted(jobs.riskiest_ports(spark, sf0001).collect())
    before = {name: published_versions(spark, root, name) for name in names}
    assert jobs.analysis_report(spark, sf0001).collect() == rows
    assert {name: published_versions(spark, root, name) for name in names} == before
