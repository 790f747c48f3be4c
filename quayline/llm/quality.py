"""Text quality by a small convolutional network over bytes.

Learned filters respond to short runs of bytes. A text is covered by overlapping chunks;
a filter's mean response over a chunk is its chunk value, and its largest chunk value over
the whole text enters a logistic output. So a filter that learned one kind of junk finds
it anywhere in a text of any length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayline.llm.common import shared, stored
from quayline.llm.learning import bounded_sample, probability, with_scores

WIDTH = 4
FILTERS = 8
CHUNK = 256
STRIDE = 128
TRAINING_ROWS = 1500
"""Most labelled documents of each class that the network is fitted on."""
TRAINING_BYTES = 16_000_000
"""Once the documents of a class fill this, no further ones are fitted on; each counts with its whole text."""
SLICE = 512 * STRIDE


def padded(text: str | None) -> np.ndarray:
    """Bytes of a text, with spaces up to the length of one chunk."""
    return np.frombuffer((text or "").encode().ljust(CHUNK + WIDTH - 1), np.uint8)


class Network:
    """``tables[k, byte, f]`` is what a byte at place k of a run adds to filter f."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.tables = rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.out = rng.normal(0, 1, FILTERS).astype(np.float32)
        self.shift = np.zeros(1, np.float32)

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Responses of all filters to every run of bytes along the last axis."""
        n = data.shape[-1] - WIDTH + 1
        total = self.tables[0][data[..., :n]] + self.bias
        for k in range(1, WIDTH):
            total += self.tables[k][data[..., k : k + n]]
        return np.maximum(total, 0, out=total)

    def pooled(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest chunk value over the whole text, and where that chunk starts."""
        runs = len(data) - WIDTH + 1
        best, first, filters = np.zeros(FILTERS), np.zeros(FILTERS, np.int64), np.arange(FILTERS)
        for at in range(0, max(runs - CHUNK, 0) + 1, SLICE):
            part = self.responses(data[at : at + SLICE + CHUNK + WIDTH - 1])
            sums = np.cumsum(np.vstack([np.zeros((1, FILTERS)), part]), axis=0, dtype=np.float64)
            starts = np.append(np.arange(0, len(part) - CHUNK, STRIDE), len(part) - CHUNK)
            means = (sums[starts + CHUNK] - sums[starts]) / CHUNK
            top = means.argmax(axis=0)
            first = np.where(means[top, filters] > best, at + starts[top], first)
            best = np.maximum(best, means[top, filters])
        return best, first

    def score(self, text: str | None) -> float:
        """Probability of good quality, from chunks that cover the whole text; short texts are padded."""
        return float(probability(self.pooled(padded(text))[0] @ self.out + self.shift[0]))

    def fit(self, texts: list[np.ndarray], good: np.ndarray, epochs: int = 5, batch: int = 64, rate: float = 0.03):
        """Fit to whole padded texts by Adam; both classes count the same."""
        rng = np.random.default_rng(2)
        params = [self.tables, self.bias, self.out, self.shift]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        weight = np.where(good == 1, 0.5 / max(good.mean(), 1e-6), 0.5 / max(1 - good.mean(), 1e-6))
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(good)), max(len(good) // batch, 1)):
                step += 1
                for p, g, (m, v) in zip(params, self._gradients([texts[i] for i in rows], good[rows], weight[rows]), moments):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self

    def _gradients(self, texts: list[np.ndarray], good: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        found = [self.pooled(data) for data in texts]
        pooled = np.array([best for best, _ in found], np.float32)
        error = (weight * (probability(pooled @ self.out + self.shift[0]) - good) / len(good)).astype(np.float32)
        tables, bias = np.zeros_like(self.tables), np.zeros_like(self.bias)
        for f in range(FILTERS):
            # Only the chunk that won the pooling passes the error on, at runs the filter responds to.
            won = np.stack([data[first[f] : first[f] + CHUNK + WIDTH - 1] for data, (_, first) in zip(texts, found)])
            response = self.bias[f] + sum(self.tables[k, :, f][won[:, k : k + CHUNK]] for k in range(WIDTH))
            active = (response > 0) * (error * self.out[f] / CHUNK)[:, None]
            bias[f] = active.sum()
            for k in range(WIDTH):
                tables[k, :, f] = np.bincount(won[:, k : k + CHUNK].ravel(), active.ravel(), 256)
        return [tables, bias, pooled.T @ error, error.sum(keepdims=True)]


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Network:
    """Fit the network on a bounded sample of the labelled documents.

    ``labels`` has columns _id and label (1: good). At most ``TRAINING_ROWS`` documents of each
    class take part, fewer if they are long. Without any label, every text scores near one half.
    """
    sample = stored(bounded_sample(labels, TRAINING_ROWS), "quality-sample")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "_id")
    texts = stored(texts.select("_id", "text", F.col("label").cast("int").alias("label")), "quality-texts")
    before = Window.partitionBy("label").orderBy(F.xxhash64("_id"), "_id", "text").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.coalesce(F.sum(F.octet_length("text")).over(before), F.lit(0))
    rows = texts.withColumn("filled", filled).filter(F.col("filled") < TRAINING_BYTES).orderBy("_id", "text").collect()
    network = Network()
    if rows:
        network.fit([padded(r.text) for r in rows], np.array([r.label for r in rows]))
    return network


def score(docs: DataFrame, network: Network, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, the probability that the whole text is of good quality; null counts as empty."""
    model = shared(docs.sparkSession, network)
    return with_scores(docs, lambda: model().score, text_col, score_col)
