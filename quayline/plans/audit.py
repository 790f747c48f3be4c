"""Audit log rows: one row per cleaning action, with the rows it touched.

A dataset's actions are built from one-row metric structs (aggregates over the raw and
the cleaned table), expanded with ``inline``; no driver-side list is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

AUDIT_SCHEMA_COLUMNS = [
    "step",
    "dataset",
    "action",
    "detail",
    "n_affected",
    "lignes_avant",
    "lignes_apres",
    "timestamp",
]


@dataclass
class Action:
    """One logged action; ``when`` (a boolean column) drops the row when false."""

    action: Column | str
    detail: Column | str
    n_affected: Column | None = None
    lignes_avant: Column | None = None
    lignes_apres: Column | None = None
    when: Column | None = None


def _c(v, kind: str) -> Column:
    if v is None:
        return F.lit(None).cast(kind)
    if isinstance(v, Column):
        return v.cast(kind)
    return F.lit(v).cast(kind)


def now_text() -> Column:
    return F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")


def removal(n_affected: Column, before: Column, after: Column):
    """``lignes_avant`` and ``lignes_apres`` are set only when the step removed rows."""
    removed = n_affected > 0
    return F.when(removed, before), F.when(removed, after)


def actions_frame(spark: SparkSession, dataset: str, order: int, actions: list[Action]) -> DataFrame:
    """Rows ``(__dataset_order, __seq, dataset, action, ...)`` for one dataset, step not yet numbered."""
    structs = []
    for i, a in enumerate(actions):
        structs.append(
            F.struct(
                F.lit(order).alias("__dataset_order"),
                F.lit(i).alias("__seq"),
                F.lit(dataset).alias("dataset"),
                _c(a.action, "string").alias("action"),
                _c(a.detail, "string").alias("detail"),
                _c(a.n_affected, "bigint").alias("n_affected"),
                _c(a.lignes_avant, "bigint").alias("lignes_avant"),
                _c(a.lignes_apres, "bigint").alias("lignes_apres"),
                (F.lit(True) if a.when is None else F.coalesce(a.when, F.lit(False))).alias("__keep"),
            )
        )
    return spark.range(1).select(F.inline(F.array(*structs))).filter("__keep").drop("__keep")


def number_steps(frames: list[DataFrame]) -> DataFrame:
    """Union the datasets' actions and number them from 1 in dataset, then action, order.

    The log holds a few dozen rows, so it is numbered in a single partition.
    """
    allrows = frames[0]
    for f in frames[1:]:
        allrows = allrows.unionByName(f)
    w = Window.orderBy("__dataset_order", "__seq")
    return allrows.coalesce(1).select(
        F.row_number().over(w).cast("bigint").alias("step"),
        "dataset",
        "action",
        "detail",
        "n_affected",
        "lignes_avant",
        "lignes_apres",
        now_text().alias("timestamp"),
    )
