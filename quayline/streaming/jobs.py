"""Streaming jobs: cleaned tables kept current as raw rows arrive, and running statistics.

Sources are folders that receive Parquet files of raw rows (any number per micro-batch).
Each job keeps its state under ``root``: results, quarantines and the stream checkpoint,
so it resumes after a stop from the last committed input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.plans.cleaning.canal import clean_canal
from quayline.plans.cleaning.routes import KEYS as ROUTE_KEY
from quayline.plans.cleaning.routes import clean_routes
from quayline.plans.cleaning.trade import FLOW_KEY, clean_trade, in_years, is_self_trade, trade_rule_quarantine
from quayline.functions import parse_date
from quayline.schemas import ROUTE_LEGS, TRADE_FLOWS, WATERWAY_TRANSITS
from quayline.streaming.incremental import BATCH, BUCKET, KeyedCleaner, publish, read_latest, run_stream
from quayline.streaming.first_rows import first_rows, keep_first_rows
from quayline.sources.storage import exists


def _source(spark: SparkSession, folder: str, schema, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def canal_cleaner(root: str, buckets: int | None = None) -> KeyedCleaner:
    """Per-waterway cleaning; rows with an unparsable date go to ``quarantine``."""
    return KeyedCleaner(
        root=root,
        keys=["waterway"],
        clean=clean_canal,
        side_outputs={"quarantine": lambda rows: rows.filter(parse_date("date").isNull())},
        buckets=buckets,
    )


def canal_transits_stream(spark: SparkSession, source: str, root: str, files_per_batch: int = 1) -> DataFrame:
    cleaner = canal_cleaner(root)
    months = _source(spark, source, WATERWAY_TRANSITS, files_per_batch)
    run_stream(months, cleaner, f"{root}/checkpoint").awaitTermination()
    nothing = clean_canal(spark.createDataFrame([], WATERWAY_TRANSITS))
    return read_latest(spark, cleaner.output(), nothing.schema).drop(BUCKET)


def trade_flows_stream_upsert(spark: SparkSession, source: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Upsert by flow key: the first submission per flow wins; balances follow their pair.

    ``trade_quarantine`` gives the rows that a rule dropped.
    """
    flows = _source(spark, source, TRADE_FLOWS, files_per_batch)
    keep_first_rows(flows, FLOW_KEY, "trade_value_usd", root, usable=in_years() & ~is_self_trade())
    suspect = ~F.coalesce(F.col("trade_value_usd") > 0, F.lit(False)) | ~in_years() | is_self_trade()
    suspects = (
        flows.filter(suspect)
        .writeStream.format("parquet")
        .option("path", f"{root}/suspects")
        .option("checkpointLocation", f"{root}/suspects_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    suspects.awaitTermination()
    kept = first_rows(spark, root, TRADE_FLOWS)
    return clean_trade(kept.rows, value_guard=kept.guard)


def trade_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows (``_ord``) dropped by the value, year and self-trade rules, with the first rule that drops them."""
    path = f"{root}/suspects"
    if not exists(spark, path):
        return spark.createDataFrame([], "_ord BIGINT, rule STRING")
    suspects = spark.read.schema(TRADE_FLOWS).parquet(path)
    guard = first_rows(spark, root, TRADE_FLOWS).guard
    return trade_rule_quarantine(suspects, value_guard=guard).filter(F.col("rule") != "duplicate")


def route_legs_stream_clean(spark: SparkSession, source: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Upsert by (start_port, destination_city): the first record per pair wins."""
    keep_first_rows(_source(spark, source, ROUTE_LEGS, files_per_batch), ROUTE_KEY, "distance_km", root)
    kept = first_rows(spark, root, ROUTE_LEGS)
    return clean_routes(kept.rows, distance_guard=kept.guard)


def event_traffic_stream(spark: SparkSession, source: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Running mean, minimum and maximum of transits per waterway and event flag.

    A stateful streaming aggregation (state in the checkpoint); every micro-batch
    publishes the complete current table as one snapshot, and readers take the newest.
    """
    t = F.col("total_transits")
    stats = (
        _source(spark, source, WATERWAY_TRANSITS, files_per_batch)
        .filter(F.col("event_flag").isNotNull())
        .groupBy("waterway", "event_flag")
        .agg(F.avg(t).alias("mean_transits"), F.min(t).alias("min_transits"), F.max(t).alias("max_transits"))
    )
    snapshots = f"{root}/snapshots"

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumns(
            {
                "below": F.col("mean_transits") - F.col("min_transits"),
                "above": F.col("max_transits") - F.col("mean_transits"),
            }
        )
        # Few files, but every part of the state in a task of its own.
        if not publish(batch.sparkSession, out.hint("rebalance"), f"{snapshots}/{BATCH}={batch_id}"):
            # Run again after a stop: the state of this micro-batch is still to be committed.
            out.write.format("noop").mode("overwrite").save()

    query = (
        stats.writeStream.outputMode("complete")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not exists(spark, snapshots):
        return spark.createDataFrame([], "waterway STRING, event_flag STRING, mean_transits DOUBLE, min_transits BIGINT, max_transits BIGINT, below DOUBLE, above DOUBLE")
    all_snaps = spark.read.option("basePath", snapshots).parquet(f"{snapshots}/{BATCH}=*")
    newest = all_snaps.agg(F.max(BATCH)).scalar()
    return all_snaps.filter(F.col(BATCH) == newest).drop(BATCH)

