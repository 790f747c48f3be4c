"""Raw CSV exports in, typed tables with file order out; CSV tables out.

A raw export is read entirely as text, its headers are normalised, missing-value tokens
become NULL and each declared column is cast by name. File order is kept in ``_ord``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from quayline.functions import NUMBER_PATTERN
from quayline.schemas import ORD, RAW_SCHEMAS
from quayline.sources.csv_records import csv_records

# Field values read as missing, as pandas and common exports write them.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_INTEGER = r"^[+-]?[0-9]+$"


def normalize_header(name: str) -> str:
    """Trimmed, lower-cased, each space turned into ``_``."""
    return name.strip().lower().replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised header; two equal results are an error."""
    names = [normalize_header(c) for c in df.columns]
    seen = {}
    for raw, norm in zip(df.columns, names):
        if norm in seen:
            raise ValueError(f"columns {seen[norm]!r} and {raw!r} both normalise to {norm!r}")
        seen[norm] = raw
    return df.toDF(*names)


def null_tokens(c: Column, tokens=NULL_TOKENS) -> Column:
    return F.when(~c.isin(list(tokens)), c)


def typed(c: Column, kind) -> Column:
    """Cast text by declared type; text that is not a number gives NULL in numeric columns."""
    if isinstance(kind, StringType):
        return c
    if isinstance(kind, DoubleType):
        return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    if isinstance(kind, LongType):
        d = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
        return F.when(c.rlike(_INTEGER), c.try_cast("bigint")).when(d == F.floor(d), d.try_cast("bigint"))
    return c.try_cast(kind)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Normalised column names of the CSV files under ``path``; repeated names are an error."""
    first = spark.read.options(**CSV_OPTIONS, multiLine=True, header=False).csv(path).first()
    names = [normalize_header((name or "").lstrip("\ufeff")) for name in first or []]
    repeated = {name for name in names if names.count(name) > 1}
    if repeated:
        raise ValueError(f"more than one column of {path} is named {', '.join(sorted(repeated))}")
    return names


def read_csv_table(spark: SparkSession, path: str, schema: StructType, tokens=NULL_TOKENS) -> DataFrame:
    """Read CSV files under ``path`` into ``schema`` (matched by normalised header) plus ``_ord``.

    ``_ord`` is the row's place in file order, from 0, unless the files have such a column.
    Quoted fields may hold line breaks. Columns of the schema missing from the files come out
    NULL; extra file columns are kept as text after the declared ones. All files must have the
    same header.
    """
    names = csv_header(spark, path)
    fields = [f"f{i}" for i in range(len(names))]
    parsed = F.from_csv("text", ", ".join(f"{f} string" for f in fields), {**CSV_OPTIONS, "multiLine": "true"})
    rows = csv_records(spark, path).withColumn("fields", parsed)
    header = [F.replace(F.lower(F.trim(F.col(f"fields.{f}"))), F.lit(" "), F.lit("_")) for f in fields]
    same = F.array(*[F.coalesce(h, F.lit("")) for h in header]) == F.array(*map(F.lit, names))
    other = F.raise_error(F.concat(F.lit("another header than in the other files: "), "file")).cast("boolean")
    rows = rows.filter(F.when(F.col("record").isNotNull(), True).when(same, False).otherwise(other))
    text = rows.select("record", *[null_tokens(F.col(f"fields.{f}"), tokens).alias(n) for f, n in zip(fields, names)])
    cols = [F.col("record").alias(ORD) if ORD not in names else typed(F.col(ORD), LongType()).alias(ORD)]
    declared = [f for f in schema.fields if f.name != ORD]
    for f in declared:
        c = typed(F.col(f.name), f.dataType) if f.name in names else F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    extra = [F.col(c) for c in names if c not in schema.fieldNames() and c != ORD]
    return text.select(*cols, *extra)


def read_raw_csv(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read the raw CSV export of ``dataset`` (e.g. ``"port_index"``) with its declared schema."""
    return read_csv_table(spark, path, RAW_SCHEMAS[dataset])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", drop_order: bool = True) -> None:
    """Write a table as CSV with a header; the row-position column is left out by default."""
    out = df.drop(ORD) if drop_order else df
    out.write.mode(mode).options(**CSV_OPTIONS, header=True).csv(path)
