"""Toxicity scores from two class-conditional Kneser-Ney language models.

Both models predict each byte from the bytes before it: one from toxic, one from ordinary
documents. Contexts a class has rarely or never seen fall back on continuation counts that
both classes share, so rare expressions are smoothed alike and say little by themselves.
All counted sequences make up the models; they are held in as many parts as their number
takes, split by context, and texts are scored against one part after another.
A text is judged by the difference of the two log-likelihoods: of its most toxic word and
pair of words, and of the whole text, normalised by length, turned into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quayline.llm.common import join_narrow, shared, stored, with_column
from quayline.llm.learning import bounded_sample, fit_logistic, probability

ORDER = 5
DISCOUNT = 0.75
PART_GRAMS = 3_000_000
"""Byte sequences in one part of the models, about, which bounds what a task holds at once."""
CALIBRATION_ROWS = 4000
SLICE = 1 << 20
GRAMS_AT_ONCE = 4_000_000


def normal(text: str | None) -> np.ndarray:
    """Lower-cased bytes with white space around them, so that word starts look alike everywhere."""
    return np.frombuffer(b" " * (ORDER - 1) + " ".join((text or "").lower().split()).encode() + b" ", np.uint8)


def grams(data: np.ndarray) -> np.ndarray:
    """Every run of ORDER bytes as one number, first byte highest."""
    out = np.zeros(max(len(data) - ORDER + 1, 0), np.int64)
    for k in range(ORDER):
        out = out << 8 | data[k : k + len(out)]
    return out


def tally(keys: np.ndarray, *weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, with the sum of each weight."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[starts], *(np.add.reduceat(w[order], starts) if len(starts) else w for w in weights)


def shared_backoff(counts: DataFrame) -> DataFrame:
    """Columns tail and shared: probability of a tail's last byte by the continuation counts of both classes.

    A tail is the last ORDER - 1 bytes of a counted sequence. Its count is the number of
    different bytes seen before it; shorter tails smooth longer ones.
    """
    tails = None
    for length in range(1, ORDER):
        tail = F.col("gram").bitwiseAND((1 << 8 * length) - 1).alias("tail")
        longer = counts.select(F.col("gram").bitwiseAND((1 << 8 * (length + 1)) - 1).alias("gram")).distinct()
        found = longer.groupBy(tail).agg(F.count(F.lit(1)).alias("n"))
        head = Window.partitionBy(F.shiftright("tail", 8))  # at most 256 tails share a head
        total, kinds = F.sum("n").over(head), F.count(F.lit(1)).over(head)
        found = found.select("tail", (F.greatest(F.col("n") - DISCOUNT, F.lit(0)) / total).alias("own"), (DISCOUNT * kinds / total).alias("rest"))
        if tails is None:
            smoother = found.withColumn("shared", F.lit(1 / 256))
        else:
            shorter = F.col("tail").bitwiseAND((1 << 8 * (length - 1)) - 1).alias("shorter")
            smoother = found.select("*", shorter).join(tails.withColumnRenamed("tail", "shorter"), "shorter")
        tails = smoother.select("tail", (F.col("own") + F.col("rest") * F.col("shared")).alias("shared"))
    return tails


def log_ratios(counts: DataFrame) -> DataFrame:
    """Columns gram, ratio, other: log-likelihood ratio of every counted sequence, and of any other in its context."""
    last = F.col("gram").bitwiseAND((1 << 8 * (ORDER - 1)) - 1).alias("tail")
    known = counts.select("*", last).join(shared_backoff(counts), "tail")
    context = Window.partitionBy(F.shiftright("gram", 8))  # at most 256 sequences share a context

    def logs(n: str) -> tuple[Column, Column]:
        total = F.sum(n).over(context)
        backoff = F.when(total > 0, DISCOUNT * F.sum((F.col(n) > 0).cast("int")).over(context) / F.greatest(total, F.lit(1)))
        backoff = F.coalesce(backoff, F.lit(1.0))
        own = F.greatest(F.col(n) - DISCOUNT, F.lit(0.0)) / F.greatest(total, F.lit(1))
        return F.log(own + backoff * F.col("shared")), F.log(backoff)

    (toxic, toxic_other), (ordinary, ordinary_other) = logs("toxic"), logs("ordinary")
    return known.select("gram", (toxic - ordinary).alias("ratio"), (toxic_other - ordinary_other).alias("other"))


class Part:
    """The ratios of sequences whose contexts belong to one part of the models."""

    def __init__(self, keys: np.ndarray, ratio: np.ndarray, other: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.ratio = keys[order], ratio[order].astype(np.float32)
        self.contexts, first = np.unique(self.keys >> 8, return_index=True)
        self.other = other[order][first].astype(np.float32)

    def ratios(self, keys: np.ndarray) -> np.ndarray:
        """Ratio of every sequence; 0 for contexts that no text has, or that belong to other parts."""
        if not len(self.keys):
            return np.zeros(len(keys), np.float32)
        distinct, at = np.unique(keys, return_inverse=True)
        i = np.minimum(np.searchsorted(self.keys, distinct), len(self.keys) - 1)
        c = np.minimum(np.searchsorted(self.contexts, distinct >> 8), len(self.contexts) - 1)
        unseen = np.where(self.contexts[c] == distinct >> 8, self.other[c], 0)
        return np.where(self.keys[i] == distinct, self.ratio[i], unseen)[at]

    def text_ratios(self, text: str | None) -> np.ndarray:
        """Ratio at every byte of a text."""
        data = normal(text)
        n = len(data) - ORDER + 1
        return np.concatenate([self.ratios(grams(data[at : min(at + SLICE, n) + ORDER - 1])) for at in range(0, n, SLICE)])


def features(text: str | None, ratios: np.ndarray) -> list[float]:
    """Log-likelihood ratio of the most toxic word and of the most toxic two words in a row, mean ratio a byte, log length."""
    sums = np.cumsum(np.append(0.0, ratios))
    ends = np.flatnonzero(normal(text)[ORDER - 1 :] == ord(" ")) + 1
    at_ends = np.append(0.0, sums[ends])
    word = at_ends[1:] - at_ends[:-1]
    two = at_ends[2:] - at_ends[:-2] if len(word) > 1 else word
    return [float(word.max()), float(two.max()), float(sums[-1] / len(ratios)), float(np.log(len(ratios)))]


@dataclass
class Models:
    """The ratios of all counted sequences, with the part each belongs to, and the weights of the features."""

    ratios: DataFrame
    parts: int
    weights: np.ndarray | None = None

    def part(self, number: int) -> Part:
        table = self.ratios.filter(F.col("part") == number).toArrow()
        return Part(*(table.column(c).to_numpy() for c in ("gram", "ratio", "other")))


def _with_features(texts: DataFrame, models: Models, finish: Callable[[list[float]], float | list[float]], kind: T.DataType) -> DataFrame:
    """``texts`` (with column text) with _found, what ``finish`` makes of the features of each text.

    All parts but the last leave the ratios they know in a stored column.
    """
    for number in range(models.parts):
        part, first, last = shared(texts.sparkSession, models.part(number)), number == 0, number == models.parts - 1

        def found(batch: pa.RecordBatch, part=part, first=first, last=last) -> pa.Array:
            values = []
            earlier = [None] * batch.num_rows if first else batch.column("_ratios")
            for text, known in zip(batch.column("text"), earlier):
                ratios = part().text_ratios(text.as_py())
                if not first:
                    ratios = ratios + np.frombuffer(known.as_py(), np.float32)
                values.append(finish(features(text.as_py(), ratios)) if last else ratios.tobytes())
            return pa.array(values, to_arrow_type(kind) if last else pa.binary())

        texts = with_column(texts, "_found" if last else "_new", kind if last else T.BinaryType(), found).drop("_ratios")
        if not last:
            texts = stored(texts.withColumnRenamed("_new", "_ratios"), "text-ratios")
    return texts


def count_grams(texts: DataFrame) -> DataFrame:
    """Columns gram, toxic and ordinary: how often each class's texts (columns text, label) hold each sequence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                keys = grams(normal(text.as_py()))
                held.append((keys, np.full(len(keys), label), np.full(len(keys), 1 - label)))
                size += len(keys)
                if size > GRAMS_AT_ONCE:
                    held, size = [tally(*map(np.concatenate, zip(*held)))], 0
        if held:
            counted = tally(*map(np.concatenate, zip(*held)))
            for at in range(0, len(counted[0]), 100_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c[at : at + 100_000].astype(np.int64)) for c in counted], names=["gram", "toxic", "ordinary"]
                )

    rows = texts.mapInArrow(run, "gram long, toxic long, ordinary long")
    return rows.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Models:
    """Both language models and the weights that turn their ratios into a probability.

    ``labels`` has columns _id and label (1: toxic). At most ``CALIBRATION_ROWS`` documents of
    each class, a third of the labels at most, set the weights; all others are counted.
    """
    apart = F.pmod(F.xxhash64("_id", F.lit("calibration")), F.lit(3)) == 0
    sample = stored(bounded_sample(labels.filter(apart), CALIBRATION_ROWS), "calibration")
    counted = stored(labels.join(F.broadcast(sample.select("_id")), "_id", "left_anti"), "counted-labels")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    counts = stored(count_grams(join_narrow(texts, counted, "_id").select("text", "label")), "gram-counts")
    parts = max(-(-counts.count() // PART_GRAMS), 1)
    part = F.pmod(F.xxhash64(F.shiftright("gram", 8)), F.lit(parts)).alias("part")
    models = Models(stored(log_ratios(counts).select("*", part), "gram-ratios"), parts)

    known = texts.join(F.broadcast(sample), "_id").select("text", F.col("label").cast("int").alias("label"))
    found = _with_features(known, models, lambda found: found, T.ArrayType(T.DoubleType()))
    rows = np.array([(*r._found, r.label) for r in found.select("_found", "label").collect()]).reshape(-1, 5)
    rows = rows[np.lexsort(rows.T)]
    models.weights = fit_logistic(rows[:, :4], rows[:, 4])
    return models


def score(docs: DataFrame, models: Models, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, the probability that the whole text is toxic; null counts as empty.

    A column named ``score_col`` is replaced.
    """
    weights = models.weights
    names = [f"c{i}" for i in range(len(docs.columns))]
    texts = docs.toDF(*names).withColumn("text", F.col(names[docs.columns.index(text_col)]))

    def finish(found: list[float]) -> float:
        return float(probability(np.array([*found, 1.0]) @ weights))

    scored = _with_features(texts, models, finish, T.DoubleType())
    kept = [F.col(n).alias(c) for n, c in zip(names, docs.columns) if c != score_col]
    return scored.select(*kept, F.col("_found").alias(score_col))
