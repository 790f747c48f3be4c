"""Records of CSV files whose quoted fields may hold line breaks, read in parallel splits.

A line starts a record unless a quoted field is open, that is, unless the file has an odd
number of quotes before it. A split that starts in the middle of a file can't know that by
itself. So every split counts its quotes and, for both cases, the records that start in it;
these few counts, summed over the splits in file order, tell which case holds and how many
records come before. Only records that are broken over lines are then put together by a
shuffle, wherever their lines lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LINES = (
    "text string, file string, split long, line long, open boolean, odd boolean, closed_starts long, open_starts long"
)


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to every line its number and, as seen from the start of its split, whether a quoted field is open.

    ``closed_starts`` counts the records that start up to the line if no field was open where
    the split starts, ``open_starts`` if one was. Empty lines between records start none.
    """
    split, lines, quotes, starts = None, 0, 0, [0, 0]
    for batch in batches:
        text = batch.column("text")
        where = list(zip(batch.column("file").to_pylist(), batch.column("split").to_pylist()))
        odd = pc.count_substring(text, '"').to_numpy(zero_copy_only=False) % 2
        filled = pc.greater(pc.utf8_length(pc.utf8_rtrim(text, "\r")), 0).to_numpy(zero_copy_only=False)
        at = 0
        while at < len(where):
            end = at + 1
            if where[at] == where[-1]:
                end = len(where)
            while end < len(where) and where[end] == where[at]:
                end += 1
            if where[at] != split:
                split, lines, quotes, starts = where[at], 0, 0, [0, 0]
            own = odd[at:end]
            is_open = (quotes + np.cumsum(own) - own) % 2
            counted = [starts[k] + np.cumsum((is_open == k) & filled[at:end]) for k in (0, 1)]
            columns = [
                *batch.slice(at, end - at).columns,
                pa.array(lines + np.arange(end - at)),
                pa.array(is_open == 1),
                pa.array(own == 1),
                *map(pa.array, counted),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in _LINES.split(", ")])
            lines, quotes, starts = lines + end - at, int(is_open[-1] + own[-1]), [int(c[-1]) for c in counted]
            at = end


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Columns file, record and text: every record of the files under ``path``, numbered in file order.

    Files are ordered by path; ``record`` is null for a file's header, its first record, and
    counts all others from 0. Lines end in ``\\n`` or ``\\r\\n``; line breaks inside quoted
    fields are kept as they are. A quote inside a quoted field is doubled. A file that ends
    inside a quoted field is an error.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
    )
    lines = lines.mapInArrow(_count_lines, _LINES)

    splits = lines.groupBy("file", "split").agg(
        F.sum(F.col("odd").cast("int")).alias("quotes"),
        *[F.max(c).alias(c) for c in ("closed_starts", "open_starts")],
    )
    # One row per split, so these windows are small whatever the size of the files.
    in_file = Window.partitionBy("file").orderBy("split")
    in_order = Window.orderBy("file", "split")
    earlier = (Window.unboundedPreceding, -1)
    whole_file = Window.partitionBy("file")
    is_open = F.coalesce(F.sum("quotes").over(in_file.rowsBetween(*earlier)), F.lit(0)) % 2 == 1
    unclosed = F.raise_error(F.concat(F.lit("a quoted field never ends in "), "file")).cast("boolean")
    splits = splits.withColumn("was_open", F.when(F.sum("quotes").over(whole_file) % 2 == 0, is_open).otherwise(unclosed))
    starts = F.when(F.col("was_open"), F.col("open_starts")).otherwise(F.col("closed_starts"))
    splits = splits.withColumn("before", F.coalesce(F.sum(starts).over(in_order.rowsBetween(*earlier)), F.lit(0)))
    splits = splits.select(
        "file",
        "split",
        "was_open",
        "before",
        F.min("before").over(whole_file).alias("header"),
        F.dense_rank().over(Window.orderBy("file")).alias("headers"),
    )

    # Some hundred bytes stand for a whole split here, so the lines stay where they are.
    known = lines.join(F.broadcast(splits), ["file", "split"])
    started = F.when(F.col("was_open"), F.col("open_starts")).otherwise(F.col("closed_starts"))
    known = known.select(
        "file",
        "split",
        "line",
        "text",
        "header",
        "headers",
        (F.col("before") + started - 1).alias("start"),
        (F.col("open") != F.col("was_open")).alias("goes_on"),
        "odd",
    )
    single = known.filter(~F.col("goes_on") & ~F.col("odd") & (F.rtrim("text", F.lit("\r")) != ""))
    broken = known.filter(F.col("goes_on") | F.col("odd")).groupBy("file", "start", "header", "headers")
    ordered = F.array_sort(F.collect_list(F.struct("split", "line", "text")))
    broken = broken.agg(F.array_join(ordered["text"], "\n").alias("text"))
    columns = ["file", "start", "header", "headers", "text"]
    records = single.select(columns).union(broken.select(columns))
    number = F.when(F.col("start") != F.col("header"), F.col("start") - F.col("headers"))
    return records.select("file", number.alias("record"), _unmarked(F.col("text"), number).alias("text"))


def _unmarked(text: Column, number: Column) -> Column:
    """``text`` without the carriage return that ends its line and, in a header, without a byte order mark."""
    text = F.regexp_replace(text, "\r$", "")
    return F.when(number.isNull(), F.ltrim(text, F.lit("﻿"))).otherwise(text)
