"""The cleaning run: five cleaned tables, their profiles, a quality report and an audit log.

Every output is committed atomically under ``<out_root>/<name>/<fingerprint>``, where the
fingerprint identifies the input files and settings (see ``quayline.sources.storage``).
A run stopped anywhere and started again finishes the missing outputs only; a rerun
after success writes nothing; changed inputs give new versions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayline import __version__
from quayline.operators.profile import quality_profile
from quayline.plans.audit import number_steps
from quayline.plans.cleaning.canal import canal_actions, clean_canal
from quayline.plans.cleaning.lpi import clean_lpi, lpi_actions
from quayline.plans.cleaning.ports import clean_ports, ports_actions
from quayline.plans.cleaning.routes import clean_routes, routes_actions
from quayline.plans.cleaning.trade import clean_trade, trade_actions
from quayline.sources.csv import CSV_OPTIONS, read_csv_table
from quayline.sources.storage import commit_table, input_fingerprint, publish, read_committed
from quayline.sources.tables import read_table, table_path


@dataclass(frozen=True)
class Dataset:
    label: str
    table: str
    output: str
    clean: Callable[[DataFrame], DataFrame]
    actions: Callable[..., DataFrame]


DATASETS = [
    Dataset("LPI", "country_scores", "lpi_clean", clean_lpi, lpi_actions),
    Dataset("WPI", "port_index", "ports_clean", clean_ports, ports_actions),
    Dataset("Trade", "trade_flows", "trade_clean", clean_trade, trade_actions),
    Dataset("Suez", "waterway_transits", "suez_clean", clean_canal, canal_actions),
    Dataset("Routes", "route_legs", "routes_clean", clean_routes, routes_actions),
]
BY_TABLE = {d.table: d for d in DATASETS}


def _options(fmt: str):
    return {**CSV_OPTIONS, "header": "true"} if fmt == "csv" else None


def _read_back(spark: SparkSession, path: str, schema: StructType, out_root: str, name: str, fingerprint: str) -> DataFrame:
    """A table as its CSV files hold it, by ``schema``. They are parsed once; the result is committed beside them."""
    back = read_csv_table(spark, path, schema).select(*schema.fieldNames())
    return read_committed(spark, commit_table(spark, back, out_root, f"{name}_read_back", fingerprint))


def _fingerprint(spark: SparkSession, folder: str, tables, fmt: str) -> str:
    return input_fingerprint(spark, [table_path(spark, folder, t) for t in tables], {"fmt": fmt, "v": __version__})


def _raw(spark: SparkSession, folder: str, table: str, out_root: str) -> DataFrame:
    """A raw table. CSV exports are parsed once and committed, as cleaning passes over its input several times."""
    raw = read_table(spark, folder, table)
    if not table_path(spark, folder, table).endswith(".csv"):
        return raw
    return read_committed(spark, commit_table(spark, raw, out_root, f"{table}_raw", _fingerprint(spark, folder, [table], "parquet")))


def commit_cleaned(spark: SparkSession, folder: str, table: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Clean one raw table, commit it, and return it as stored."""
    ds = BY_TABLE[table]

    def cleaned() -> DataFrame:
        return ds.clean(_raw(spark, folder, table, out_root))

    fp = _fingerprint(spark, folder, [table], fmt)
    path = commit_table(spark, cleaned, out_root, ds.output, fp, fmt, options=_options(fmt))
    if fmt == "csv":
        return _read_back(spark, path, cleaned().schema, out_root, ds.output, fp)
    return read_committed(spark, path, fmt)


def publish_cleaned(spark: SparkSession, folder: str, table: str, out_root: str, fmt: str = "parquet") -> None:
    """Give readers of the cleaned table's fixed place the version for these inputs, which must be committed."""
    publish(spark, out_root, BY_TABLE[table].output, _fingerprint(spark, folder, [table], fmt))


def commit_profile(spark: SparkSession, folder: str, table: str, out_root: str, fmt: str = "parquet") -> str:
    """Commit the profiles of one dataset before and after cleaning; returns their folder."""
    ds = BY_TABLE[table]

    def profile() -> DataFrame:
        after = quality_profile(commit_cleaned(spark, folder, table, out_root, fmt), f"{ds.output}:after", "file")
        return quality_profile(_raw(spark, folder, table, out_root), f"{ds.output}:before", "file").unionByName(after)

    return commit_table(spark, profile, out_root, f"{ds.output}_profile", _fingerprint(spark, folder, [table], fmt))


def commit_log(spark: SparkSession, folder: str, table: str, out_root: str, fmt: str = "parquet") -> str:
    """Commit the log of one dataset's cleaning actions; returns its folder."""
    ds = BY_TABLE[table]

    def log() -> DataFrame:
        stored = commit_cleaned(spark, folder, table, out_root, fmt)
        return number_steps([ds.actions(spark, _raw(spark, folder, table, out_root), stored)])

    return commit_table(spark, log, out_root, f"{ds.output}_log", _fingerprint(spark, folder, [table], fmt))


def clean_dataset(spark: SparkSession, folder: str, table: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Run one cleaning job and return the cleaned table.

    The table, its profiles and its log are committed; then the table takes the place of the
    one that readers of ``<out_root>/<output>`` had until now.
    """
    stored = commit_cleaned(spark, folder, table, out_root, fmt)
    commit_profile(spark, folder, table, out_root, fmt)
    commit_log(spark, folder, table, out_root, fmt)
    publish_cleaned(spark, folder, table, out_root, fmt)
    return stored


def commit_quality_report(spark: SparkSession, folder: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Clean what is not cleaned yet, and commit one profile row per stored table."""
    fp = _fingerprint(spark, folder, [d.table for d in DATASETS], fmt)

    def report() -> DataFrame:
        profiles = {d.output: commit_profile(spark, folder, d.table, out_root, fmt) for d in DATASETS}
        return report_from_profiles(spark, profiles)

    return read_committed(spark, commit_table(spark, report, out_root, "quality_report", fp))


def report_from_profiles(spark: SparkSession, profile_paths: dict[str, str]) -> DataFrame:
    """The quality report assembled from the committed after-cleaning profiles.

    Those profiles were computed from the stored tables as read back, so the report
    needs no second pass over them.
    """
    parts = []
    for name, path in profile_paths.items():
        prof = read_committed(spark, path).filter(F.col("file") == f"{name}:after")
        parts.append(prof.withColumn("file", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.coalesce(1)


@dataclass
class CleaningRun:
    summary: DataFrame
    cleaned: dict[str, DataFrame]
    quality_report: DataFrame
    audit_log: DataFrame


def clean_all_datasets(spark: SparkSession, folder: str, out_root: str, fmt: str = "parquet") -> CleaningRun:
    """Run the five cleaning jobs, then the quality report and the audit log, restartably."""
    raw = {d.table: _raw(spark, folder, d.table, out_root) for d in DATASETS}
    stored = {d.output: clean_dataset(spark, folder, d.table, out_root, fmt) for d in DATASETS}
    fp = _fingerprint(spark, folder, [d.table for d in DATASETS], fmt)

    def log() -> DataFrame:
        logs = [read_committed(spark, commit_log(spark, folder, d.table, out_root, fmt)) for d in DATASETS]
        return number_steps(
            [one.select("*", F.lit(i).alias("__dataset_order"), F.col("step").alias("__seq")) for i, one in enumerate(logs)]
        )

    log_path = commit_table(spark, log, out_root, "etl_log", fp, fmt, options=_options(fmt))
    publish(spark, out_root, "etl_log", fp)

    def summary() -> DataFrame:
        rows = [
            spark.range(1).select(
                F.lit(d.label).alias("dataset"),
                raw[d.table].select(F.count(F.lit(1))).scalar().cast("bigint").alias("rows_in"),
                stored[d.output].select(F.count(F.lit(1))).scalar().cast("bigint").alias("rows_out"),
            )
            for d in DATASETS
        ]
        out = rows[0]
        for r in rows[1:]:
            out = out.unionByName(r)
        return out.coalesce(1)

    summary_path = commit_table(spark, summary, out_root, "run_summary", fp)
    return CleaningRun(
        summary=read_committed(spark, summary_path),
        cleaned=stored,
        quality_report=commit_quality_report(spark, folder, out_root, fmt),
        audit_log=_read_back(spark, log_path, log().schema, out_root, "etl_log", fp) if fmt == "csv" else read_committed(spark, log_path),
    )
