"""Publishing cleaned tables delivery by delivery, and what each delivery changed.

Each dataset has one place under the output folder; a new delivery replaces what readers
find there, one complete table at a time. The versions before stay stored, so two of them
can be compared after the fact, and a report that was interrupted can be repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.operators.profile import is_nested, row_digest
from quayline.plans.pipeline import DATASETS, commit_cleaned, publish_cleaned
from quayline.schemas import ORD
from quayline.sources.storage import published_versions, read_committed


def compare_rows(before: DataFrame, now: DataFrame, key: str = ORD) -> DataFrame:
    """One row of counts: rows only in ``now`` (added), only in ``before`` (removed), in both but different, and equal.

    Rows are matched by ``key``, which is unique and never null. Rows differ if any column
    does, by name; nulls are equal, and a column that one side lacks counts as null there.
    """
    columns = sorted({*before.columns, *now.columns} - {key})
    # Columns that both have alike are compared by a hash, so the join moves a few bytes a row.
    types = dict(before.dtypes)
    alike = [c for c, kind in now.dtypes if c != key and types.get(c) == kind and not is_nested(now, c)]
    others = [c for c in columns if c not in alike]

    def packed(df: DataFrame, name: str) -> DataFrame:
        own = [(F.col(c) if c in df.columns else F.lit(None)).alias(c) for c in others]
        return df.select(key, F.struct(*row_digest(alike, parts=1), *own).alias(name))

    both = packed(before, "before").join(packed(now, "now"), key, "full")
    old, new = F.col("before").isNotNull(), F.col("now").isNotNull()
    same = F.col("before").eqNullSafe(F.col("now"))
    return both.agg(
        F.count_if(old).alias("rows_before"),
        F.count_if(new).alias("rows_now"),
        F.count_if(~old).alias("n_added"),
        F.count_if(~new).alias("n_removed"),
        F.count_if(old & new & ~same).alias("n_changed"),
        F.count_if(old & new & same).alias("n_unchanged"),
    )


def publish_delivery(spark: SparkSession, folder: str, out_root: str) -> None:
    """Clean every raw table of ``folder`` and put it in the place of the last delivery's.

    A run that stopped between two tables goes on where it stopped; a repeated one changes nothing.
    """
    for dataset in DATASETS:
        commit_cleaned(spark, folder, dataset.table, out_root)
        publish_cleaned(spark, folder, dataset.table, out_root)


def last_changes(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per dataset: what its current version changed against the one published before it.

    All rows of a first version are added ones; datasets that were never published are left out.
    """
    reports = []
    for dataset in DATASETS:
        versions = published_versions(spark, out_root, dataset.output)
        if versions:
            now = read_committed(spark, versions[-1])
            before = read_committed(spark, versions[-2]) if len(versions) > 1 else now.limit(0)
            reports.append(compare_rows(before, now).select(F.lit(dataset.label).alias("dataset"), "*"))
    if not reports:
        raise ValueError(f"nothing is published under {out_root}")
    return reduce(DataFrame.union, reports)
