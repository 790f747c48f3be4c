"""Matching of events with the rows that follow them, for event tables of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayline.schemas import ORD


def first_from(events: DataFrame, rows: DataFrame, keys: Sequence[str], at: str, take: Sequence[str], order: str = ORD) -> DataFrame:
    """Every event with the columns ``take`` of the first row in ``order`` of its keys whose ``at`` is the event's or later.

    Both tables have ``keys`` and ``at``. Events without such a row have nulls, as have events
    without a time. Rows and events are merged latest first, so that the first row so far is
    the answer: one sort and one pass, however many events there are.
    """
    own = [c for c in events.columns if c not in (*keys, at)]
    merged = rows.filter(F.col(at).isNotNull()).select(*keys, at, F.struct(order, *take).alias("row")).unionByName(
        events.select(*keys, at, F.struct(F.lit(True).alias("is_event"), *own).alias("event")), allowMissingColumns=True
    )
    latest_first = Window.partitionBy(*keys).orderBy(F.col(at).desc_nulls_first(), F.col("event").isNotNull())
    so_far = latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = merged.withColumn("first", F.min("row").over(so_far)).filter("event is not null")
    return found.select(*keys, at, *[F.col(f"event.{c}") for c in own], *[F.col(f"first.{c}") for c in take])
