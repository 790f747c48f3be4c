"""Cleaned tables that keep the first row per key of everything a stream has brought.

Which row of a key survives the cleaning can depend on the whole table: one non-positive
value anywhere makes rows without a value unusable. So each key keeps the first row of any
value and the first with a positive one.

Every micro-batch appends those of its own keys to ``root/first_rows`` and reads nothing
else, however many keys came before. The oldest row over all appends is the current one, so
a micro-batch that is run again after a stop adds nothing new.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayline.schemas import ORD
from quayline.sources.storage import exists


class FirstRows(NamedTuple):
    rows: DataFrame
    """Of each key, one or two rows, among them the one that survives."""
    guard: Column
    """Whether any row received so far has a non-positive value."""


def keep_first_rows(source: DataFrame, keys: Sequence[str], value: str, root: str, usable: Column | None = None) -> None:
    """Run the stream ``source`` to its present end; only ``usable`` rows can be first."""
    order = F.col(ORD) if usable is None else F.when(usable, F.col(ORD))
    row = F.struct(*source.columns)

    def append(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy(*keys).agg(
            F.min_by(row, order).alias("first"),
            F.min_by(row, F.when(F.col(value) > 0, order)).alias("first_positive"),
            F.coalesce(F.bool_or(F.col(value) <= 0), F.lit(False)).alias("non_positive"),
        )
        # Mostly both are the same row, which is stored once.
        other = F.nullif("first_positive", "first").alias("first_positive")
        firsts.select("first", other, "non_positive").write.mode("append").parquet(f"{root}/first_rows")

    query = (
        source.writeStream.foreachBatch(append)
        .option("checkpointLocation", f"{root}/arrivals_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def first_rows(spark: SparkSession, root: str, schema: StructType) -> FirstRows:
    """What ``keep_first_rows`` has gathered under ``root`` from rows of ``schema``."""
    stored = StructType().add("first", schema).add("first_positive", schema).add("non_positive", "boolean")
    path = f"{root}/first_rows"
    states = spark.read.schema(stored).parquet(path) if exists(spark, path) else spark.createDataFrame([], stored)
    rows = states.select(F.inline(F.array_compact(F.array("first", "first_positive"))))
    return FirstRows(rows, F.coalesce(states.select(F.bool_or("non_positive")).scalar(), F.lit(False)))
