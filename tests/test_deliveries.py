"""Fixed places of published tables, and the comparison of two versions."""

import os
import tempfile

import pytest

from quayline.plans.deliveries import compare_rows, last_changes, publish_delivery
from quayline.plans.pipeline import BY_TABLE, commit_cleaned, publish_cleaned
from quayline.sources.storage import commit_table, publish, published_versions, read_published
from tests.conftest import data_root


def test_readers_get_complete_versions_only(spark):
    root = tempfile.mkdtemp(prefix="published-")
    with pytest.raises(ValueError):
        read_published(spark, root, "t")
    one, two = (spark.range(n).toDF("x") for n in (1, 2))
    commit_table(spark, one, root, "t", "a")
    publish(spark, root, "t", "a")
    earlier = read_published(spark, root, "t")
    with pytest.raises(ValueError):
        publish(spark, root, "t", "b")  # not written yet
    commit_table(spark, two, root, "t", "b")
    assert read_published(spark, root, "t").count() == 1
    publish(spark, root, "t", "b")
    publish(spark, root, "t", "b")
    assert read_published(spark, root, "t").count() == 2 and earlier.count() == 1
    publish(spark, root, "t", "a")  # back to the first
    assert [os.path.basename(v) for v in published_versions(spark, root, "t")] == ["a", "b", "a"]
    assert read_published(spark, root, "t").count() == 1


def test_rows_are_compared_in_every_column(spark):
    before = spark.createDataFrame([(1, "a", None), (2, "b", 1.0), (3, "c", 1.0), (4, None, None), (6, "x", 0.5)], "k long, s string, v double")
    now = spark.createDataFrame([(1, None, "a"), (2, 1.0, "B"), (3, None, "c"), (4, None, None), (5, 2.0, "n")], "k long, v double, s string")
    assert compare_rows(before, now, "k").first().asDict() == {
        "rows_before": 5, "rows_now": 5, "n_added": 1, "n_removed": 1, "n_changed": 2, "n_unchanged": 2,
    }
    assert compare_rows(before, before.select("k", "s"), "k").first().n_changed == 3


def test_a_stopped_delivery_leaves_whole_tables_and_goes_on(spark):
    root = tempfile.mkdtemp(prefix="delivery-")
    old, new = (os.path.join(data_root(), f) for f in ("sf0.001", "odd"))
    publish_delivery(spark, old, root)
    # The next run stops after the first of five tables, with the second written but not published.
    commit_cleaned(spark, new, "country_scores", root)
    publish_cleaned(spark, new, "country_scores", root)
    commit_cleaned(spark, new, "port_index", root)

    def rows(table, folder):
        cleaned = BY_TABLE[table].clean
        from quayline.sources.tables import read_table

        return sorted(map(str, cleaned(read_table(spark, folder, table)).collect()))

    def current(table):
        return sorted(map(str, read_published(spark, root, BY_TABLE[table].output).collect()))

    assert current("country_scores") == rows("country_scores", new) and current("port_index") == rows("port_index", old)
    publish_delivery(spark, new, root)
    changes = last_changes(spark, root).collect()
    assert len(changes) == 5 and current("port_index") == rows("port_index", new)
    assert all(r.rows_before == r.n_removed + r.n_changed + r.n_unchanged for r in changes)
    publish_delivery(spark, new, root)
    assert last_changes(spark, root).collect() == changes
