"""Labelled samples and logistic regression for the text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, intercept last, by Newton's method; both classes count the same."""
    x = np.column_stack([x, np.ones(len(x))])
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6) if len(y) else 0.5
    weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = probability(x @ w)
        gradient = x.T @ (weight * (p - y)) + penalty * w
        curvature = (x * (weight * p * (1 - p))[:, None]).T @ x + (penalty + 1e-9) * np.eye(len(w))
        step = np.linalg.solve(curvature, gradient)
        w -= step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def probability(z):
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def bounded_sample(labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` labels of each class (columns _id, label), spread evenly by a hash of the id."""
    picked = [
        labels.filter(F.col("label") == c).orderBy(F.xxhash64("_id"), "_id").limit(rows) for c in (0, 1)
    ]
    return picked[0].union(picked[1])


def with_scores(docs: DataFrame, scorer: Callable[[], Callable], text_col: str, score_col: str) -> DataFrame:
    """``docs`` with the score of every text; a column named ``score_col`` is replaced.

    ``scorer`` gives the function from a text to its score, once for each task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for batch in batches:
            scores = pa.array([score(text.as_py()) for text in batch.column(text_col)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "_new_score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("_new_score", T.DoubleType())])
    scored = docs.mapInArrow(run, schema)
    return scored.drop(score_col).withColumnRenamed("_new_score", score_col)
