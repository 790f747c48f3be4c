"""Row-level table operators: first row per key, table-wide guards, scalar statistics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.schemas import ORD


def _without_later(keys: Sequence[str], order: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Drops rows of a batch whose key has a row of lower ``order`` in the same batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranked = pc.sort_indices(batch.column(order), null_placement="at_start")
            places = pa.table([*[batch.column(k).take(ranked) for k in keys], np.arange(len(ranked))], names=[*keys, "__place"])
            first = places.group_by(list(keys)).aggregate([("__place", "min")])["__place_min"].combine_chunks()
            yield batch.take(ranked.take(first))

    return run


def keep_first(df: DataFrame, keys: Sequence[str], order: str = ORD) -> DataFrame:
    """One row per key: the one with the lowest ``order``. NULL keys are equal; text compares exactly.

    Repeats within a batch go before the shuffle, so a key repeated a billion times sends one
    row per batch. Rows are sorted after the shuffle only: sorting a whole input split takes
    more memory than a task has, and then goes through the disk.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    dealt = df.mapInArrow(_without_later(keys, order), df.schema).repartition(*keys)
    return dealt.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def table_flag(df: DataFrame, predicate: Column) -> Column:
    """Scalar column: true when any row of ``df`` satisfies ``predicate`` (NULL counts as false).

    Evaluated once as an uncorrelated scalar subquery, a single partial aggregate.
    """
    return F.coalesce(df.select(F.bool_or(predicate)).scalar(), F.lit(False))


def keep_positive(df: DataFrame, column: str, guard: Column | None = None) -> DataFrame:
    """If any value of ``column`` is <= 0 keep only rows where it is > 0 (NULLs go too); else keep all.

    ``guard`` supplies the "any value <= 0" flag when ``df`` is only part of the table
    (a streaming job cleaning one group of keys passes the flag of everything received).
    """
    c = F.col(column)
    flag = table_flag(df, c <= 0) if guard is None else guard
    return df.filter(~flag | (c > 0))


def scalar(df: DataFrame, agg: Column) -> Column:
    """A whole-table statistic usable in any expression over any table."""
    return df.select(agg).scalar()
