"""How the words of each source differ from the other sources of its language.

A group is the documents of one language and source. Each language keeps the terms that
enough of its documents hold, and every group and every language gives each kept term a
smoothed share of its text, as a whole number of billionths.

Terms of a group that occur equally often there and equally often in the language have the
same shares. They are counted as one cell, so differences are computed and ranked for cells;
only cells that reach the report are expanded into their terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.llm.common import join_narrow, stored

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
TERMS_AT_ONCE = 400_000
"""Terms counted before a task passes their counts on."""
SLICE = 1 << 22
"""Bytes of a text that are split into terms at once."""
SEPARATORS = bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
TO_TERMS = bytes(b" "[0] if b in SEPARATORS else b for b in bytes(range(256)).lower())
"""Translates UTF-8 text so that its terms, in lower case for A-Z, stand between spaces."""


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, some at a time: runs of ASCII letters and other characters beyond ASCII."""
    start = 0
    while start < len(text):
        end = start + SLICE
        while end < len(text) and text[end] not in SEPARATORS:
            end += 1
        yield text[start:end].translate(TO_TERMS).split()
        start = end


def count_terms(docs: DataFrame) -> DataFrame:
    """Columns lang, source, term, n and documents from text, lang and source, counted before anything is shuffled.

    The empty term stands for the group itself, which may have no terms.
    """

    def rows(counts: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, documents) in counts.items():
            found = [b"", *times]
            for at in range(0, len(found), 50_000):
                part = found[at : at + 50_000]
                columns = [
                    pa.array([lang] * len(part), pa.string()),
                    pa.array([source] * len(part), pa.string()),
                    pa.array(part, pa.binary()).cast(pa.string()),
                    pa.array([times[t] for t in part], pa.int64()),
                    pa.array([documents[t] for t in part], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "documents"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for text, lang, source in zip(texts, batch.column("lang").to_pylist(), batch.column("source").to_pylist()):
                times, documents = counts.setdefault((lang, source), (Counter(), Counter()))
                distinct = set()
                for found in terms(text.as_py()):
                    times.update(found)
                    distinct.update(found)
                documents.update(distinct)
            if sum(len(times) for times, _ in counts.values()) > TERMS_AT_ONCE:
                yield from rows(counts)
                counts = {}
        yield from rows(counts)

    counted = docs.mapInArrow(run, "lang string, source string, term string, n long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(n: str, size: str) -> Column:
    """Smoothed share, in billionths, of a term that occurs ``n`` times among ``size`` occurrences of ``kinds`` terms."""
    return F.expr(f"1 + (1000000000 * cast({n} + 5 as decimal(20, 0))) div greatest({size} + 5 * kinds, 1)")


def audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Columns lang, source, part, item, value and rank, from 1 for each group and part, largest value first.

    ``pair``: every other source of the language, with the sum over all kept terms of the
    absolute difference between the two shares. ``term``: the terms whose share in the group
    exceeds the language's by most, with the excess. Ties go to the first item in UTF-8 order.

    ``docs`` has columns text, lang and source; nulls count as empty, others are ignored, and
    repeated rows count each. No documents give no rows; a language without kept terms only
    gives pairs, with value 0.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    by_term = count_terms(texts).groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"),
        F.sum("documents").alias("documents"),
        F.collect_list(F.struct("source", "n")).alias("sources"),
    )
    by_term = stored(by_term.filter((F.col("term") == "") | (F.col("documents") >= least_documents)), "term-counts")
    counts = by_term.select("lang", "term", "lang_n", F.inline("sources"))
    kept = counts.filter("term <> ''")

    langs = by_term.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("kinds"), F.sum("lang_n").alias("lang_size"))
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = stored(groups.join(langs, "lang"), "term-groups")
    cells = stored(kept.groupBy("lang", "source", "n", "lang_n").agg(F.count(F.lit(1)).alias("terms")), "term-cells")
    found = _pairs(by_term, groups, cells).union(_terms(kept, groups, cells, top_terms))
    return found.select("lang", "source", "part", "item", F.col("value").cast("long").alias("value"), "rank")


def _join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Join counts with the narrow table ``right``, and never send the counts to every executor.

    Stored counts pack so well that Spark would take millions of them for a small table,
    which it gathers in the driver. The hint on ``left`` rules that out.
    """
    return join_narrow(left.hint("merge"), right, on)


def _ranked(found: DataFrame, part: str) -> DataFrame:
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best).alias("rank"))


def _terms(kept: DataFrame, groups: DataFrame, cells: DataFrame, top: int) -> DataFrame:
    excess = share("n", "size") - share("lang_n", "lang_size")
    valued = _join(cells, groups, ["lang", "source"]).withColumn("value", excess).filter("value > 0")
    # A value holds one term at least, so the terms wanted are among the best ``top`` values.
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = valued.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
    values = values.withColumn("place", F.row_number().over(by_value)).filter(F.col("place") <= top)
    before = F.coalesce(F.sum("terms").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = values.withColumn("before", before).filter(F.col("before") < top).select("lang", "source", "value")
    chosen = _join(valued, stored(values, "term-values"), ["lang", "source", "value"])
    chosen = stored(chosen.select("lang", "source", "n", "lang_n", "value"), "term-choice")
    terms = _join(kept, chosen, ["lang", "source", "n", "lang_n"]).withColumnRenamed("term", "item")
    return _ranked(terms, "term").filter(F.col("rank") <= top)


def _pairs(by_term: DataFrame, groups: DataFrame, cells: DataFrame) -> DataFrame:
    """Every ordered pair of sources of a language, with the distance between their shares.

    Most terms are missing from most sources, so a pair starts as if both missed every term.
    Terms of one of them then change the distance by cells of equal count, and terms that
    both hold by cells of two counts.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("size").alias("item_size"))
    pairs = groups.join(other, "lang").filter("source < item").select("lang", "source", "item", "size", "item_size", "kinds")
    pairs = stored(pairs, "source-pairs")

    def gap(n: str, item_n: str) -> Column:
        return F.abs(share(n, "size") - share(item_n, "item_size"))

    single = cells.groupBy("lang", "source", "n").agg(F.sum("terms").alias("terms"))
    first = _join(single, pairs, ["lang", "source"]).withColumn("value", F.col("terms") * (gap("n", "0") - gap("0", "0")))
    second = _join(single.withColumnRenamed("source", "item"), pairs, ["lang", "item"])
    second = second.withColumn("value", F.col("terms") * (gap("0", "n") - gap("0", "0")))
    both = (
        by_term.filter("term <> ''")
        .select("lang", "sources", F.inline("sources"))
        .select("lang", "source", "n", F.explode(F.filter("sources", lambda s: s["source"] > F.col("source"))).alias("other"))
        .groupBy("lang", "source", F.col("other.source").alias("item"), "n", F.col("other.n").alias("item_n"))
        .agg(F.count(F.lit(1)).alias("terms"))
    )
    both = _join(both, pairs, ["lang", "source", "item"])
    both = both.withColumn("value", F.col("terms") * (gap("n", "item_n") - gap("n", "0") - gap("0", "item_n") + gap("0", "0")))
    start = pairs.withColumn("value", F.col("kinds") * gap("0", "0"))
    parts = [p.select("lang", "source", "item", "value") for p in (start, first, second, both)]
    summed = parts[0].union(parts[1]).union(parts[2]).union(parts[3]).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    summed = stored(summed, "source-distances")
    mirrored = summed.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    return _ranked(summed.union(mirrored), "pair")
