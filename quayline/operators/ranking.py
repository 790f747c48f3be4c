"""Top-k selections and fixed-order domains.

Global top-k is ``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k
followed by a single merge of k rows per partition; positions are numbered on those k
rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], position: str = "position") -> DataFrame:
    """The first k rows by ``order`` (which must end in a unique tie-breaker), numbered from 1."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(position, F.row_number().over(w).cast("bigint"))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, order: Sequence[Column], position: str = "position"
) -> DataFrame:
    """The first k rows of each group by ``order``, numbered from 1.

    Planned with a partial group limit before the shuffle, so a hot group ships at most
    k rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w).cast("bigint")).filter(F.col(position) <= k)


def ordered_domain(spark: SparkSession, name: str, values: Sequence, position: str = "position", **extra) -> DataFrame:
    """A small table of fixed values with their 1-based position, plus aligned extra columns."""
    rows = []
    for i, v in enumerate(values):
        rows.append((i + 1, v, *[extra[c][i] for c in extra]))
    cols = [position, name, *extra]
    return spark.createDataFrame(rows, cols).withColumn(position, F.col(position).cast("bigint"))
