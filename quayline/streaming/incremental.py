"""Exactly-once, keyed recomputation of cleaned tables from a stream of raw rows.

For rules that need every row of a key group, such as all months of a waterway. A
micro-batch changes only the key groups it touches. Each micro-batch:

1. lands its raw rows as ``landing/batch=<id>/bucket=<b>`` (bucket = hash of the group key);
2. reads back every landed row of the touched buckets (partition pruning) and cleans them;
3. publishes the cleaned buckets as ``result/data/bucket=<b>/batch=<id>`` and lists
   them in ``result/versions/batch=<id>``.

Every write goes to a staging folder renamed into place, and is skipped when already
there, so a micro-batch replayed after a stop rewrites nothing; the stream checkpoint
resumes from the last committed input. Readers take the newest published version of
each bucket. Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayline.sources.storage import SUCCESS, _jvm_path, exists

BUCKET = "bucket"
BATCH = "batch"


def publish(spark: SparkSession, df: DataFrame, final: str, partition_by: Sequence[str] = ()) -> bool:
    """Write ``df`` to ``final`` through a unique staging folder and one rename; skip if present."""
    if exists(spark, f"{final}/{SUCCESS}"):
        return False
    parent = final.rstrip("/").rsplit("/", 1)[0]
    staging = f"{parent}/_staging-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    fs, src = _jvm_path(spark, staging)
    _, dst = _jvm_path(spark, final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst) and not exists(spark, f"{final}/{SUCCESS}"):
        raise RuntimeError(f"could not publish {final}")
    return True


def read_latest(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """Rows of the newest published version of every bucket of the table at ``root``.

    Versions are listed in ``root/versions``; a bucket whose newest version is empty
    contributes no rows. The versions, one a bucket, become a filter on the folders, so no
    superseded file is opened. A table that has no rows yet is empty and has ``schema``.
    """
    if not exists(spark, f"{root}/data"):
        return spark.createDataFrame([], schema or StructType())
    versions = spark.read.option("basePath", f"{root}/versions").parquet(f"{root}/versions/{BATCH}=*")
    latest = versions.groupBy(BUCKET).agg(F.max(BATCH).alias(BATCH))
    by_batch = latest.groupBy(BATCH).agg(F.collect_list(BUCKET).alias(BUCKET)).collect()
    current = reduce(or_, [(F.col(BATCH) == v[BATCH]) & F.col(BUCKET).isin(v[BUCKET]) for v in by_batch])
    data = spark.read.option("basePath", f"{root}/data").parquet(f"{root}/data/{BUCKET}=*/{BATCH}=*")
    return data.filter(current).drop(BUCKET, BATCH)


@dataclass
class KeyedCleaner:
    """Configuration of one keyed streaming cleaner.

    ``clean`` cleans the landed rows of some buckets; ``side_outputs`` computes further
    tables (quarantines) from the same rows.

    ``buckets`` defaults to the session's ``spark.sql.shuffle.partitions``, so each
    publish writes one file per task and the share of the table a micro-batch recomputes
    shrinks as the cluster is configured for more data. The count is recorded under
    ``root/layout`` on first use and kept for the life of the state: a key must stay in
    the bucket where its earlier rows landed.
    """

    root: str
    keys: Sequence[str]
    clean: Callable[[DataFrame], DataFrame]
    side_outputs: dict[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)
    buckets: int | None = None
    _resolved: int | None = field(default=None, init=False, repr=False)

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    def output(self, name: str = "result") -> str:
        return f"{self.root}/{name}"

    def bucket_count(self, spark: SparkSession) -> int:
        """The state's bucket count: recorded under ``root/layout``, else chosen and recorded now."""
        if self._resolved is not None:
            return self._resolved
        fs, layout = _jvm_path(spark, f"{self.root}/layout")
        recorded = []
        if fs.exists(layout):
            for st in fs.listStatus(layout):
                name = st.getPath().getName()
                if st.isDirectory() and name.startswith("buckets="):
                    recorded.append(int(name.split("=", 1)[1]))
        if recorded:
            n = recorded[0]
            if self.buckets is not None and self.buckets != n:
                raise ValueError(f"state at {self.root} uses {n} buckets, not {self.buckets}")
        else:
            n = self.buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
            _, marker = _jvm_path(spark, f"{self.root}/layout/buckets={n}")
            fs.mkdirs(marker)
        self._resolved = n
        return n

    def bucket_of(self, spark: SparkSession) -> Column:
        n = self.bucket_count(spark)
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(n)).cast("int")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        landed = batch.withColumn(BUCKET, self.bucket_of(spark)).repartition(BUCKET)
        publish(spark, landed, f"{self.landing}/{BATCH}={batch_id}", partition_by=[BUCKET])
        touched = self._landed_buckets(spark, batch_id)
        if not touched:
            return
        rows = (
            spark.read.option("basePath", self.landing)
            .parquet(f"{self.landing}/{BATCH}=*")
            .filter((F.col(BATCH) <= batch_id) & F.col(BUCKET).isin(touched))
            .drop(BATCH)
        )
        # The result and every side output read the same landed rows: keep them for this
        # batch only (a lost block is read again from the landed files).
        shared = bool(self.side_outputs)
        if shared:
            rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            outputs = {"result": self.clean(rows)}
            for name, fn in self.side_outputs.items():
                outputs[name] = fn(rows)
            for name, df in outputs.items():
                self._publish_buckets(spark, df, self.output(name), batch_id, touched)
        finally:
            if shared:
                rows.unpersist()

    def _landed_buckets(self, spark: SparkSession, batch_id: int) -> list[int]:
        """Buckets present in a landed batch, read from its folder names (no Spark job)."""
        fs, p = _jvm_path(spark, f"{self.landing}/{BATCH}={batch_id}")
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(f"{BUCKET}="):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def _publish_buckets(self, spark: SparkSession, df: DataFrame, root: str, batch_id: int, touched) -> None:
        """Publish the touched buckets of ``df`` as ``data/bucket=<b>/batch=<id>``, then list them
        as versions of this batch (so a bucket that became empty is empty for readers too)."""
        versions_final = f"{root}/versions/{BATCH}={batch_id}"
        if exists(spark, f"{versions_final}/{SUCCESS}"):
            return
        staging = f"{root}/_staging-{BATCH}{batch_id}-{uuid.uuid4().hex}"
        df.repartition(BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(staging)
        fs, _ = _jvm_path(spark, staging)
        jvm = spark.sparkContext._jvm
        for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging)):
            name = st.getPath().getName()
            if not st.isDirectory() or not name.startswith(f"{BUCKET}="):
                continue
            final = f"{root}/data/{name}/{BATCH}={batch_id}"
            if exists(spark, final):
                continue
            _, dst = _jvm_path(spark, final)
            fs.mkdirs(dst.getParent())
            fs.rename(st.getPath(), dst)
        fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
        versions = spark.createDataFrame([(int(b),) for b in touched], f"{BUCKET} INT")
        publish(spark, versions.coalesce(1), versions_final)


def run_stream(
    source: DataFrame,
    cleaner: KeyedCleaner,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the keyed cleaner on a streaming DataFrame, with its own checkpoint folder."""
    writer = source.writeStream.foreachBatch(cleaner.process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
