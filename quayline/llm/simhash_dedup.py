"""Near-duplicate detection by SimHash and a generalised pigeonhole search.

Fingerprints within t bits of each other must, for any split of the 64 bits into parts
with thresholds whose sum of (threshold + 1) is t + 1, agree within the threshold in at
least one part. Bits that vary together are put into the same part. A dynamic program
gives every part the threshold that keeps the estimated number of candidates low, so
telling parts do more of the work. Fingerprints that share a part's value, within its
threshold, are candidates, and their full distance decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.common import filed, join_narrow, located, stored, without_rows
from quayline.llm.components import components

SEED = 42
WORDS_AT_ONCE = 200_000
BUCKET = 8192
"""Fingerprints compared in one go; larger buckets are split into blocks, and each pair of blocks is compared."""
CLOSE_ROWS = 16
COST_OF_KEY = 400.0
"""Cost of sending one search key, in comparisons of two fingerprints."""


def fingerprint(text: str, shingle: int = 4) -> int:
    """SimHash over word shingles: a bit is set if more than half of the shingles' hashes have it.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    words = words if len(words) >= shingle else [b" ".join(words)]
    width = min(shingle, len(words))
    ones, total = np.zeros(64, np.int64), len(words) - width + 1
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, WORDS_AT_ONCE):
        part = words[at : at + WORDS_AT_ONCE + width - 1]
        runs = zip(*(part[i:] for i in range(width)))
        hashes = np.array([digest(b" ".join(run), SEED) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return sum(1 << int(b) for b in np.flatnonzero(2 * ones > total))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """Columns _id and fp, the fingerprint's bits as a signed long. Null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py() or "", shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], names=["_id", "fp"])

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"_id {id_type}, fp long")


def _bits(fps: np.ndarray) -> np.ndarray:
    return np.unpackbits(fps.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and for every two bits how often both are set."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, both = 0, np.zeros((64, 64))
        for frame in frames:
            bits = _bits(frame["fp"].to_numpy()).astype(np.float32)
            n, both = n + len(bits), both + bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(4097), "n": np.append(both.ravel(), n)})

    sums = distinct.select("fp").mapInPandas(run, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    values = np.zeros(4097)
    for cell, n in sums.collect():  # always 4097 rows
        values[cell] = n
    return int(values[-1]), values[:-1].reshape(64, 64)


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of nearly equal size, each grown from its most correlated bits."""
    p = both.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    correlation = np.abs((both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread))
    left, out = list(range(64)), []
    for k in range(parts):
        part = [left.pop(0)]
        while len(part) < (64 - sum(map(len, out))) // (parts - k):
            best = max(left, key=lambda b: correlation[b, part].mean())
            left.remove(best)
            part.append(best)
        out.append(sorted(part))
    return out


def plan(n: int, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts and their thresholds with the lowest estimated cost; parts left out of the search are omitted."""
    p = both.diagonal() / max(n, 1)
    differ = np.clip(2 * p * (1 - p), 0.02, 0.5)
    best = (math.inf, [])
    for count in range(2, max_bits + 2):
        parts = correlated_parts(n, both, count)
        costs = []
        for part in parts:
            within = np.array([1.0])  # probability that two fingerprints differ in 0, 1, ... bits of the part
            for q in differ[part]:
                within = np.convolve(within, [1 - q, q])
            keys = np.cumsum([math.comb(len(part), t) for t in range(max_bits + 1)])
            costs.append([0.0, *(n * n * np.cumsum(within)[: max_bits + 1] / 2 + COST_OF_KEY * n * keys)])
        # cheapest[s]: cost and thresholds of the parts so far whose sum of (threshold + 1) is s
        cheapest = {0: (0.0, [])}
        for cost in costs:
            cheapest = {
                s: min(
                    (cheapest[s - t][0] + cost[t], [*cheapest[s - t][1], t - 1])
                    for t in range(max_bits + 2)
                    if s - t in cheapest
                )
                for s in range(max_bits + 2)
            }
        total, thresholds = cheapest[max_bits + 1]
        best = min(best, (total, [(part, t) for part, t in zip(parts, thresholds) if t >= 0]), key=lambda x: x[0])
    return best[1]


def search_keys(distinct: DataFrame, parts: list[tuple[list[int], int]]) -> DataFrame:
    """Columns part, key, fp, own: every value within the part's threshold; ``own`` marks the exact one."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            fps = frame["fp"].to_numpy()
            for k, (part, threshold) in enumerate(parts):
                mask = np.array([sum(1 << b for b in part)], np.uint64).view(np.int64)[0]
                for flips in range(threshold + 1):
                    for bits in combinations(part, flips):
                        flip = np.array([sum(1 << b for b in bits)], np.uint64).view(np.int64)[0]
                        yield pd.DataFrame({"part": k, "key": (fps & mask) ^ flip, "fp": fps, "own": flips == 0})

    return distinct.select("fp").mapInPandas(run, "part int, key long, fp long, own boolean")


def _block_pairs(keys: DataFrame) -> DataFrame:
    """``keys`` with x and y, the pair of blocks that a row takes part in; small buckets are one block."""
    large = (
        keys.groupBy("part", "key")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > BUCKET)
        .select("part", "key", F.ceil(F.col("n") / BUCKET).cast("int").alias("blocks"))
    )
    rows = join_narrow(keys, stored(large, "large-buckets"), ["part", "key"], "left")
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    return (
        rows.withColumns({"_own": own, "_other": F.explode(F.sequence(F.lit(0), blocks - 1))})
        .withColumns({"x": F.least("_own", "_other"), "y": F.greatest("_own", "_other")})
        .select("part", "key", "x", "y", "fp", "own")
    )


def link_bucket(fps: np.ndarray, own: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect what the close pairs of a bucket connect: a fingerprint and those it reaches first.

    Searches in breadth and compares only with fingerprints not reached yet, so a large group of
    close fingerprints costs few comparisons and one link each.
    """
    left, left_own, queue = fps, own, []
    while len(left):
        if queue:
            fp, exact = queue.pop()
        else:
            fp, exact = left[0], left_own[0]
            left, left_own = left[1:], left_own[1:]
        near = _distance(left, fp) <= max_bits
        if not exact:
            near &= left_own
        if near.any():
            yield fp, left[near]
            queue += zip(left[near], left_own[near])
            left, left_own = left[~near], left_own[~near]


def close_pairs(keys: DataFrame, max_bits: int) -> DataFrame:
    """Links a, b between fingerprints at most ``max_bits`` apart, enough to connect all that are."""
    names = ["part", "key", "x", "y"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            groups = frame[names].to_numpy()
            starts = np.flatnonzero(np.append(True, (groups[1:] != groups[:-1]).any(axis=1)))
            rest = frame.iloc[starts[-1] :]  # the last bucket may go on in the next batch
            yield links(frame, starts)
        if rest is not None:
            yield links(rest, np.array([0, len(rest)]))

    def links(frame: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        fps, own = frame["fp"].to_numpy(), frame["own"].to_numpy()
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        sizes = np.diff(starts)
        bucket = np.repeat(np.arange(len(sizes)), sizes)
        small = sizes[bucket] <= CLOSE_ROWS
        for shift in range(1, CLOSE_ROWS):
            i = np.flatnonzero(small[:-shift] & (bucket[shift:] == bucket[:-shift])) if shift < len(bucket) else []
            if not len(i):
                break
            near = _distance(fps[i], fps[i + shift]) <= max_bits
            near &= own[i] | own[i + shift]
            a.append(fps[i[near]])
            b.append(fps[i[near] + shift])
        for k in np.flatnonzero(sizes > CLOSE_ROWS):
            part = slice(starts[k], starts[k + 1])
            for fp, reached in link_bucket(fps[part], own[part], max_bits):
                a.append(np.full(len(reached), fp))
                b.append(reached)
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    dealt = _block_pairs(keys).repartition(*names).sortWithinPartitions(*names)
    return dealt.mapInPandas(run, "a long, b long").filter("a != b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """Every document with its fingerprint and its group: columns _id, fp, component_id.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; a group is
    all that links connect, named by its smallest id. Rows that share an id or a text each get a row.
    """
    fps = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = stored(fps.groupBy("fp").agg(F.min("_id").alias("first")), "distinct-fingerprints")
    n, both = bit_statistics(distinct)
    keys = stored(search_keys(distinct, plan(n, both, max_bits)), "search-keys")
    found = components(close_pairs(keys, max_bits))
    rooted = distinct.join(found, distinct.fp == found.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(rooted.join(named, "root").select("fp", "component_id"), "groups")
    return fps.join(groups, "fp").select("_id", "fp", "component_id")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without near-duplicates: of every group the document with the smallest id stays.

    Exactly one row of each group stays. Rows that share an id are told apart by where they are
    stored, and a null id loses to any other.
    """
    docs = filed(docs)
    rows = located(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")))
    row = F.struct(F.col("_id").isNull().alias("unnamed"), F.col("_id").alias("id"), "_file", "_row")
    groups = near_duplicates(rows.select(row.alias("_place"), "_text"), "_place", "_text", **options)
    dropped = groups.filter("_id != component_id").select("_id._file", "_id._row")
    return without_rows(docs, stored(dropped, "dropped"))
