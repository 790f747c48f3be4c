"""Exact deduplication of texts with a keyed, disk-backed streaming state.

Arriving documents are reduced to index rows: digest of the text, stable identifier and
content locator (file and row). A streaming aggregation folds them into one state row per
digest, held in RocksDB and its checkpoint without expiry, so documents that arrive later
meet everything seen before. A digest hit counts as a copy only after the full bytes of
both texts were compared; texts that merely share a digest are told apart.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.llm.common import filed, join_narrow, located, new_folder, stored, without_rows

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # An open store holds a few MB of disk, so each is closed once its part is committed.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

COPIES = 1_000
"""Most copies of one text that have to meet in one task."""


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def remember(index: DataFrame, folder: str) -> DataFrame:
    """Add index rows to the state kept in ``folder`` and return the whole state.

    ``index`` has columns _digest, _id, _file and _row. The result has one row per digest
    ever added to this folder: the entry with the largest identifier, and how many there are.
    """
    spark = index.sparkSession
    index.write.mode("append").parquet(f"{folder}/arrivals")
    arrivals = spark.readStream.schema(index.schema).parquet(f"{folder}/arrivals")
    known = arrivals.groupBy("_digest").agg(
        F.max(F.struct("_id", "_file", "_row")).alias("kept"), F.count(F.lit(1)).alias("size")
    )
    with _settings(spark, STATE_SETTINGS):
        query = (
            known.writeStream.outputMode("update")
            .format("noop")
            .option("checkpointLocation", f"{folder}/state")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    state = spark.read.format("statestore").load(f"{folder}/state")
    kept, size = state.schema["value"].dataType.fieldNames()
    return state.select(
        F.col("key._digest").alias("_digest"),
        F.col("value").getField(kept).alias("_kept"),
        F.col("value").getField(size).alias("_size"),
    )


def copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
    folder: str | None = None,
) -> DataFrame:
    """One row per row of ``docs``: its id, the id kept for its text, the group's size, and whether it stays.

    Columns: _id, _file, _row, _digest, keep_id, group_size, kept. Null texts equal empty
    ones. Of equal texts the largest id stays; rows that repeat an id as well are told apart
    by where they are stored, so exactly one row of each text stays. A null id loses to any other.

    With a ``folder``, which starts empty and holds texts and state from then on, documents also
    meet those of earlier calls with it. Sizes count all calls, and a newcomer with a larger id takes the
    place of a row kept before. The result has the rows of this call only. A call that fails
    may leave its documents in the state.
    """
    spark = docs.sparkSession
    contents = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    if folder is None:
        folder, is_new = new_folder(spark, "exact-dedup"), F.lit(True)
        contents = located(contents)
    else:
        arrival = f"a{uuid.uuid4().hex}"
        is_new = F.col("_file").contains(arrival)
        contents.write.parquet(f"{folder}/texts/arrival={arrival}")
        contents = located(spark.read.parquet(f"{folder}/texts")).drop("arrival")
    contents = contents.withColumn("_digest", digest(F.col("_text")))
    index = contents.filter(is_new).select("_digest", "_id", "_file", "_row")
    state = remember(index, folder)
    index = spark.read.schema(index.schema).parquet(f"{folder}/arrivals").filter(is_new)
    known = stored(state.join(index.select("_digest").distinct(), "_digest", "left_semi"), "known-texts")

    many = F.col("_size") > COPIES
    result = _decide(index.join(known.filter(~many), "_digest")).unionByName(
        _decide(join_narrow(index, known.filter(many), "_digest"))
    )
    collided = _collisions(contents, known.filter("_size > 1"))
    if collided.isEmpty():
        return result
    apart = contents.join(collided, "_digest", "left_semi")
    exact = apart.groupBy("_text").agg(
        F.max(F.struct("_id", "_file", "_row")).alias("_kept"), F.count(F.lit(1)).alias("_size")
    )
    return result.join(collided, "_digest", "left_anti").unionByName(
        _decide(apart.filter(is_new).join(exact, "_text"))
    )


def _decide(rows: DataFrame) -> DataFrame:
    return rows.select(
        "_id",
        "_file",
        "_row",
        "_digest",
        F.col("_kept._id").alias("keep_id"),
        F.col("_size").alias("group_size"),
        ((F.col("_file") == F.col("_kept._file")) & (F.col("_row") == F.col("_kept._row"))).alias("kept"),
    )


def _collisions(contents: DataFrame, repeated: DataFrame) -> DataFrame:
    """Digests shared by different texts, found by comparing every hit with the kept text byte by byte.

    The kept text is repeated for every ``COPIES`` copies, so that they are compared in several tasks.
    """
    parts = F.ceil(F.col("_size") / COPIES).cast("int")
    hits = join_narrow(contents, repeated, "_digest")
    is_kept = (F.col("_file") == F.col("_kept._file")) & (F.col("_row") == F.col("_kept._row"))
    originals = hits.filter(is_kept).select(
        "_digest", F.col("_text").alias("_original"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("_part")
    )
    others = hits.filter(~is_kept).withColumn("_part", F.pmod(F.xxhash64("_file", "_row"), parts).cast("int"))
    differing = others.join(originals, ["_digest", "_part"]).filter(F.col("_text") != F.col("_original"))
    return stored(differing.select("_digest").distinct(), "collisions")


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without copies: one row per distinct text, with all its columns."""
    docs = filed(docs)
    dropped = stored(copies(docs, id_col, text_col).filter(~F.col("kept")).select("_file", "_row"), "dropped")
    return without_rows(docs, dropped)
