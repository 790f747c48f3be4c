"""Helpers shared by the corpus operators: stored intermediates and size-checked joins."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayline.sources.storage import workspace

BROADCAST_ROWS = 300_000
"""Most rows of a narrow table (ids, hashes, offsets) that are sent to every executor."""
BROADCAST_BYTES = 64 << 20
"""Most bytes of such a table, written as text."""
ROWS_AT_ONCE = 512
SIEVE_BITS = 1 << 27
"""Bits of a sieve, 16 MB; must be a power of two."""


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared workspace."""
    return f"{workspace(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared workspace and read it back.

    Cuts the lineage in a way that survives lost executors, and computes ``df`` once.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_narrow(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join with a stored table of narrow rows, sparing ``left`` its shuffle if ``right`` is small.

    ``right`` is measured first; beyond ``BROADCAST_ROWS`` or ``BROADCAST_BYTES`` Spark plans the join.
    """
    if _small(right):
        right = F.broadcast(right)
    return left.join(right, on, how)


def join_texts(texts: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Inner or left join of whole texts with a stored table that has rows for some of them.

    If ``right`` is too large to be sent to every executor, only texts that may have a row in it are shuffled.
    """
    if _small(right):
        return texts.join(F.broadcast(right), on, how)
    keys = shared(texts.sparkSession, sieve(right.select(F.xxhash64(*on))))

    @F.pandas_udf("boolean")
    def may_match(hashes: pd.Series) -> pd.Series:
        return pd.Series(keys().holds(hashes.to_numpy()))

    found = may_match(F.xxhash64(*on))
    joined = texts.filter(found).join(right, on, how)
    return joined.unionByName(texts.filter(~found), allowMissingColumns=True) if how == "left" else joined


def _small(df: DataFrame) -> bool:
    return df.count() <= BROADCAST_ROWS and _bytes(df) <= BROADCAST_BYTES


def _bytes(df: DataFrame) -> int:
    """Size of all values of columns whose values vary in length."""
    varying = [f.name for f in df.schema if isinstance(f.dataType, (T.StringType, T.BinaryType, T.ArrayType, T.StructType))]
    if not varying:
        return 0
    return df.agg(F.sum(F.length(F.to_json(F.struct(*varying))))).first()[0] or 0


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared(spark: SparkSession, value) -> Callable[[], object]:
    """Send a model of bounded size to every executor; the result gives tasks their copy.

    Classes travel with the value, so workers need no installed copy of this package. A
    worker unpacks its copy once and keeps it for later tasks, with anything it remembers.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def unpacked() -> object:
        if not hasattr(packed, "unpacked"):
            packed.unpacked = cloudpickle.loads(packed.value)
        return packed.unpacked

    return unpacked


class Sieve:
    """Bits that tell which hashes may belong to a set: all that do, and a few others."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes & (len(self.words) * 64 - 1)
        return (self.words[slot >> 6] >> (slot & 63)) & 1 == 1


def sieve(hashes: DataFrame) -> Sieve:
    """A sieve of the only column of ``hashes``, evenly spread longs.

    Its size is fixed. The more hashes it gets, the more others it lets through, so whatever
    passes must still be compared exactly.
    """
    slot = F.col(hashes.columns[0]).bitwiseAND(SIEVE_BITS - 1).alias("slot")
    bits = hashes.select(slot).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")
    )
    found = bits.toArrow()
    words = np.zeros(SIEVE_BITS // 64, np.int64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    return Sieve(words)


def with_column(df: DataFrame, name: str, kind: T.DataType, values: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """``df`` with a new column ``name``, which ``values`` computes for ``ROWS_AT_ONCE`` rows at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*part.columns, values(part)], names=[*part.schema.names, name])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(name, kind)]))


def filed(docs: DataFrame) -> DataFrame:
    """``docs`` itself if its rows are read from files, else a stored copy."""
    try:
        docs.select("_metadata.row_index")
        return docs
    except AnalysisException:
        return stored(docs, "contents")


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs``, read from files, without the rows stored at the places (_file, _row) of ``dropped``."""
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    rows = docs.select(F.struct("*").alias("_own"), *place)
    return join_narrow(rows, dropped, ["_file", "_row"], "left_anti").select("_own.*")


def located(docs: DataFrame) -> DataFrame:
    """``docs`` with _file and _row, where each row is stored; this tells apart rows that are equal otherwise."""
    return filed(docs).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
