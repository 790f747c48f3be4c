"""Row-ordered series features over windows partitioned by series key.

Windows are ordered by file position. With ``series_window(keys)`` each series is one task.
``in_ranges`` cuts series of any length into ranges of positions, which run as tasks of
their own: each range gets copies of the few rows before it and the last known value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayline.schemas import ORD

RANGE = "__range"
FILL = "__fill"
COPY = "__copy"
RANGE_WIDTH = 1_000_000
"""File positions of a range, and so the most rows of a series in one task."""


def series_window(keys: Sequence[str], order: str = ORD) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(F.col(order).asc())


def with_pct_change(df: DataFrame, value: str, out: str, keys: Sequence[str], order: str = ORD) -> DataFrame:
    """Adds ``out = f / previous f - 1``, where f carries the last non-null value forward.

    NULL on the first row of a series, while f is undefined, and when the previous f is 0.
    """
    w = series_window(keys, order)
    filled = F.last(F.col(value), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (
        df.withColumn("__filled", filled)
        .withColumn(out, F.try_divide(F.col("__filled"), F.lag("__filled").over(w)) - F.lit(1.0))
        .drop("__filled")
    )


def rolling_mean(value: str, w: WindowSpec, rows: int) -> Column:
    """Mean of the non-null values of the row and its ``rows - 1`` predecessors; NULL if all are NULL."""
    return F.avg(F.col(value)).over(w.rowsBetween(1 - rows, 0))


def in_ranges(
    df: DataFrame, value: str, keys: Sequence[str], reach: int, order: str = ORD, width: int = RANGE_WIDTH
) -> DataFrame:
    """``df`` prepared for windows over ``series_window([*keys, RANGE])``, at most ``width`` positions each.

    Each range is led by copies of the ``reach`` rows before it in the series, marked by ``COPY``
    and holding only keys, ``order`` and ``value``, so frames of up to ``reach`` preceding rows
    are complete. ``FILL`` is the row's own value, in copies the last non-null one before the
    range, so carrying it forward gives what a window over the whole series would. Filter out
    the copies afterwards. ``order`` must be unique and not null.

    Between ranges only their ends are ordered by series: one row for each ``width`` positions.
    """
    ranged = df.withColumn(RANGE, F.floor(F.col(order) / width))
    newest = F.row_number().over(Window.partitionBy(*keys, RANGE).orderBy(F.desc(order)))
    ends = (
        ranged.select(*keys, RANGE, order, value, newest.alias("__n"))
        .groupBy(*keys, RANGE)
        .agg(
            F.array_sort(F.collect_list(F.when(F.col("__n") <= reach, F.struct(order, value)))).alias("__rows"),
            F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("__last"),
        )
    )
    w = Window.partitionBy(*keys).orderBy(RANGE)
    earlier = F.flatten(F.collect_list("__rows").over(w.rowsBetween(-reach, -1)))
    copies = (
        ends.withColumns(
            {"__rows": earlier, FILL: F.last("__last", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))}
        )
        .withColumn("__rows", F.slice("__rows", F.greatest(F.size("__rows") - reach + 1, F.lit(1)), reach))
        .select(*keys, RANGE, FILL, F.inline("__rows"), F.lit(True).alias(COPY))
    )
    return ranged.withColumns({FILL: F.col(value), COPY: F.lit(False)}).unionByName(copies, allowMissingColumns=True)
