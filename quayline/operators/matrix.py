"""Zero-filled two-key count matrices in long form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zero_filled_counts(df: DataFrame, row_key: str, col_key: str, count_name: str) -> DataFrame:
    """Counts per (row_key, col_key) for every observed row key and every observed column key.

    Rows with a NULL key are not counted. The table is counted once, with a partial count
    before the shuffle; the pairs are then formed from the distinct keys alone, as many as
    the matrix has cells.
    """
    kept = df.filter(F.col(row_key).isNotNull() & F.col(col_key).isNotNull())
    counts = kept.groupBy(row_key, col_key).agg(F.count(F.lit(1)).alias(count_name))
    cells = counts.select(row_key).distinct().crossJoin(counts.select(col_key).distinct())
    return cells.join(counts, [row_key, col_key], "left").fillna(0, [count_name])
