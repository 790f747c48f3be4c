"""Reading the raw datasets from a folder of Parquet tables or CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from quayline.functions import nan_to_null
from quayline.schemas import RAW_SCHEMAS
from quayline.sources.csv import normalize_headers, read_raw_csv
from quayline.sources.storage import exists


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where ``folder`` has dataset ``name``: ``<name>.parquet`` or else, if there is one, ``<name>.csv``."""
    base = f"{folder.rstrip('/')}/{name}"
    if not exists(spark, f"{base}.parquet") and exists(spark, f"{base}.csv"):
        return f"{base}.csv"
    return f"{base}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of dataset ``name`` in order, cast by name, NaN turned into NULL.

    Headers are normalised first, so padded or upper-case ones are found too.

    Columns the dataset does not declare are passed through after the declared ones.
    """
    schema = RAW_SCHEMAS[name]
    df = normalize_headers(df)
    declared = [f.name for f in schema.fields]
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = nan_to_null(c)
        cols.append(c.alias(field.name))
    extra = [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols, *extra)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw dataset ``name`` (e.g. ``"port_index"``), stored in ``folder`` as Parquet or CSV, a file or a folder of files."""
    path = table_path(spark, folder, name)
    if path.endswith(".csv"):
        return conform(read_raw_csv(spark, path, name), name)
    return conform(spark.read.parquet(path), name)


def read_tables(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in (names or RAW_SCHEMAS)}
