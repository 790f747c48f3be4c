"""Removing long byte strings that occur more than once in a corpus.

Comparing every suffix of a corpus with every other is not needed to find repeats of at
least ``LENGTH`` bytes. Each window of that length has an anchor, the run of bytes in it
with the lowest hash, and equal windows have equal anchors. Neighbouring windows with one
anchor form a block. Most anchors of a corpus occur once; a first pass over the texts finds the
others, and only their blocks are stored and compared. Blocks that occur twice, by a 128-bit
digest of their bytes, are repeated as a whole; those that share only their anchor with others
are compared as suffixes: sorted by mergesort, where prefix polynomial hashes and a binary search
find how far two suffixes agree, which is verified on the bytes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import cmp_to_key
from hashlib import blake2b
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.common import Sieve, join_narrow, join_texts, located, shared, sieve, stored

LENGTH = 400
"""Shortest repeat that is removed, in bytes."""
ANCHOR = 100
SLICE = 1 << 17
"""Windows hashed at once, so that very long texts need little memory."""
GROUP = 10_000
"""Blocks compared in one go; larger groups are split, and each pair of parts is compared."""

_STARTS = LENGTH - ANCHOR + 1
_POSITION_BITS = 18
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


class Powers:
    """Powers of the hash base modulo 2^64, their inverses, and a random number for each byte."""

    def __init__(self, size: int):
        inverse = pow(_BASE, -1, 1 << 64)
        self.up = np.cumprod(np.full(size, _BASE, _U))
        self.down = np.cumprod(np.full(size, inverse, _U))
        self.of_byte = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=_U) * _U(2) + _U(1)

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        """Polynomial hash of every prefix, the empty one first."""
        out = np.zeros(len(data) + 1, _U)
        np.cumsum(self.of_byte[data] * self.up[: len(data)], out=out[1:])
        return out


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, from minima that restart at every multiple of it."""
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(_U).max, _U)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def anchored(data: np.ndarray, powers: Powers) -> Iterator[tuple]:
    """For each slice of a text its place and bytes, and arrays anchor, start, width, lead for its blocks."""
    for at in range(0, len(data) - LENGTH + 1, SLICE):
        part = data[at : at + SLICE + LENGTH - 1]
        sums = powers.prefixes(part)
        runs = _mix((sums[ANCHOR:] - sums[:-ANCHOR]) * powers.down[: len(part) - ANCHOR + 1])
        position = np.arange(len(runs), dtype=_U)
        # The position in the low bits makes the leftmost of equal runs the anchor.
        ranked = (runs >> _U(_POSITION_BITS) << _U(_POSITION_BITS)) | position
        anchor = (_lowest(ranked, _STARTS) & _U((1 << _POSITION_BITS) - 1)).astype(np.int64)
        start = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        width = np.diff(np.append(start, len(anchor)))
        yield at, part, runs[anchor[start]].view(np.int64), start, width, anchor[start] - start


def blocks(data: np.ndarray, powers: Powers, wanted: Sieve) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays anchor, block, check, start, width, lead, times for the blocks of a text whose anchor is wanted.

    ``block`` and ``check`` are the halves of a cryptographic digest of the block's bytes.
    A block has ``width`` windows from ``start`` on, and its anchor ``lead`` bytes after that.
    Equal blocks in a row, as in one character repeated, are one row with ``times`` above 1.
    """
    for at, part, *found in anchored(data, powers):
        kept = wanted.holds(found[0])
        if not kept.any():
            continue
        anchor, start, width, lead = (column[kept] for column in found)
        view = memoryview(np.ascontiguousarray(part))
        ends = (start + width + LENGTH - 1).tolist()
        digests = b"".join(blake2b(view[a:b], digest_size=16).digest() for a, b in zip(start.tolist(), ends))
        block, check = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        other = (block[1:] != block[:-1]) | (check[1:] != check[:-1]) | (start[1:] != start[:-1] + width[:-1])
        first = np.flatnonzero(np.append(True, other))
        times = np.diff(np.append(first, len(block)))
        yield anchor[first], block[first], check[first], at + start[first], width[first], lead[first], times


def repeated_anchors(texts: DataFrame) -> DataFrame:
    """Anchors (column anchor) of more than one block of all texts (column _text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers(SLICE + LENGTH)
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for text in batch.column("_text"):
                found += [part[2] for part in anchored(np.frombuffer(text.as_py().encode(), np.uint8), powers)]
            anchor, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(n.astype(np.int64))], names=["anchor", "n"])

    counts = texts.select("_text").mapInArrow(run, "anchor long, n long")
    return counts.groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1").select("anchor")


def find_blocks(texts: DataFrame) -> DataFrame:
    """Blocks of all texts (columns _file, _row, _text) that may share their anchor, with the place of their text."""
    wanted = shared(texts.sparkSession, sieve(repeated_anchors(texts)))
    names = ["_file", "_row", "anchor", "block", "check", "start", "width", "lead", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers(SLICE + LENGTH)
        for batch in batches:
            found, owner = [], []
            for i, text in enumerate(batch.column("_text")):
                for columns in blocks(np.frombuffer(text.as_py().encode(), np.uint8), powers, wanted()):
                    found.append(columns)
                    owner.append(np.full(len(columns[0]), i))
            if found:
                rows = pa.array(np.concatenate(owner))
                place = [batch.column(c).take(rows) for c in ("_file", "_row")]
                columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([*place, *columns], names=names)

    return texts.mapInArrow(run, ", ".join(f"{name} long" for name in names))


class Context:
    """The bytes around one anchor, with prefix hashes of what follows it and of what precedes it, backwards."""

    def __init__(self, snippet: bytes, lead: int, powers: Powers):
        self.after, self.before = snippet[lead:], snippet[:lead][::-1]
        self.hashes = {
            side: powers.prefixes(np.frombuffer(side, np.uint8)).tolist() for side in (self.after, self.before)
        }

    def agree(self, other: Context, side: str) -> int:
        """How many bytes of ``side`` (after or before) both share, from the anchor on."""
        a, b = getattr(self, side), getattr(other, side)
        p, q = self.hashes[a], other.hashes[b]
        low, high = 0, min(len(a), len(b))
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if p[middle] == q[middle] else (low, middle - 1)
        if a[:low] != b[:low] or a[low : low + 1] == b[low : low + 1] != b"":  # equal hashes of different bytes
            return len(commonprefix([a, b]))
        return low


def sort_suffixes(contexts: list[Context], side: str) -> list[int]:
    def compare(i: int, j: int) -> int:
        n = contexts[i].agree(contexts[j], side)
        a, b = getattr(contexts[i], side)[n : n + 1], getattr(contexts[j], side)[n : n + 1]
        return (a > b) - (a < b)

    return sorted(range(len(contexts)), key=cmp_to_key(compare))


def repeated_leads(contexts: list[Context]) -> Iterator[tuple[int, int, int]]:
    """For each context the ranges of leads whose windows another context has too: index, least, most.

    A window with lead j needs j equal bytes before the anchor and the rest after it. Contexts
    are merged into clusters by how far they agree before the anchor, longest first. When two
    clusters merge, each context of the smaller one meets its two neighbours in the suffix
    order of the larger one, which agree with it the furthest after the anchor.
    """
    rank = {i: r for r, i in enumerate(sort_suffixes(contexts, "after"))}
    by_rank = sorted(rank, key=rank.get)
    backwards = sort_suffixes(contexts, "before")
    joints = [(contexts[i].agree(contexts[j], "before"), i, j) for i, j in zip(backwards, backwards[1:])]
    cluster = {i: [rank[i]] for i in rank}
    for lead, i, j in sorted(joints, key=lambda x: -x[0]):
        small, large = sorted((cluster[i], cluster[j]), key=len)
        for r in small:
            k = bisect_left(large, r)
            for other in large[max(k - 1, 0) : k + 1]:
                x, y = by_rank[r], by_rank[other]
                least = max(LENGTH - contexts[x].agree(contexts[y], "after"), 0)
                if least <= lead:
                    yield x, least, lead
                    yield y, least, lead
        large += small
        large.sort()
        for r in small:
            cluster[by_rank[r]] = large


def compare_blocks(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Repeated windows (columns _file, _row, first, last) of blocks that share only their anchor with others."""
    wanted = stored(
        members.groupBy("_file", "_row").agg(
            F.collect_list(F.struct("anchor", "start", "width", "lead", "single", "parts")).alias("_blocks")
        ),
        "compared-blocks",
    )
    texts = join_texts(docs, wanted, ["_file", "_row"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for file, row, text, found in zip(*(batch.column(c) for c in ("_file", "_row", "_text", "_blocks"))):
                file, row, data = file.as_py(), row.as_py(), text.as_py().encode()
                for b in found.as_py():
                    snippet = data[b["start"] : b["start"] + b["width"] + LENGTH - 1]
                    own = hash((file, row, b["start"])) % b["parts"]
                    for other in range(b["parts"]):
                        pair = (min(own, other), max(own, other))
                        rows.append((b["anchor"], *pair, file, row, b["start"], b["lead"], b["single"], snippet))
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=arrow)

    names = ["anchor", "x", "y", "_file", "_row", "start", "lead", "single", "snippet"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
    arrow = pa.schema(list(zip(names, types)))
    snippets = texts.select("_file", "_row", "_text", "_blocks").mapInArrow(
        cut,
        "anchor long, x long, y long, _file long, _row long, start long, lead long, single boolean, snippet binary",
    )

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = Powers(2 * LENGTH)
        rest: list[tuple] = []
        for frame in frames:
            found: list[tuple] = []
            for r in frame.itertuples(index=False, name=None):
                if rest and rest[0][:3] != r[:3]:
                    found += repeats(rest, powers)
                    rest = []
                rest.append(r)
            yield pd.DataFrame(found, columns=["_file", "_row", "first", "last"])
        yield pd.DataFrame(repeats(rest, powers) if rest else [], columns=["_file", "_row", "first", "last"])

    def repeats(group: list[tuple], powers: Powers) -> list[tuple]:
        contexts = [Context(r[8], r[6], powers) for r in group]
        out = []
        for i, least, most in repeated_leads(contexts):
            _, _, _, file, row, start, lead, single, snippet = group[i]
            first, last = max(lead - most, 0), min(lead - least, len(snippet) - LENGTH)
            if single and first <= last:
                out.append((file, row, start + first, start + last))
        return out

    dealt = snippets.repartition("anchor", "x", "y").sortWithinPartitions("anchor", "x", "y")
    return dealt.mapInPandas(compare, "_file long, _row long, first long, last long")


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Ranges of window starts (columns _file, _row, first, last) whose bytes also start elsewhere."""
    found = stored(find_blocks(texts), "blocks")
    block = ["anchor", "block", "check"]
    kinds = found.groupBy(*block).agg(
        F.sum("times").alias("n"), F.min(F.struct("_file", "_row", "start", "width", "lead")).alias("one")
    )
    kinds = stored(kinds.withColumn("single", F.col("n") == 1), "block-kinds")
    whole = stored(kinds.filter("n > 1").select(*block), "repeated-blocks")
    covered = join_narrow(found, whole, block).select(
        "_file", "_row", F.col("start").alias("first"), (F.col("start") + F.col("width") * F.col("times") - 1).alias("last")
    )
    shared = (
        kinds.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("kinds"), F.max("single").alias("open"))
        .filter("kinds > 1 and open")
        .select("anchor", F.ceil(F.col("kinds") / GROUP).alias("parts"))
    )
    members = join_narrow(kinds, stored(shared, "shared-anchors"), "anchor").select(
        "anchor", "single", "parts", "one.*"
    )
    return covered.union(compare_blocks(texts, members))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes of strings of ``LENGTH`` bytes that also start anywhere else.

    Columns _id, n_bytes, n_removed, n_spans (runs removed) and kept, the remaining bytes joined.
    Null texts count as empty. Rows that share an id are separate documents.
    """
    place = [F.xxhash64("_file").alias("_file"), "_row"]
    texts = located(docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text")))
    texts = texts.select("_id", "_text", *place)
    ranges = stored(
        repeated_windows(texts.drop("_id")).groupBy("_file", "_row").agg(
            F.collect_list(F.struct("first", "last")).alias("_ranges")
        ),
        "repeated-ranges",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (*cut(text.as_py().encode(), found.as_py() or ()),)
                for text, found in zip(batch.column("_text"), batch.column("_ranges"))
            ]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])]
            if rows:
                names = ["_id", "n_bytes", "n_removed", "n_spans", "kept"]
                yield pa.RecordBatch.from_arrays([batch.column("_id"), *columns], names=names)

    def cut(data: bytes, found) -> tuple[int, int, int, bytes]:
        kept, at, removed, spans = [], 0, 0, 0
        for first, last in sorted((r["first"], r["last"]) for r in found):
            if first > at or not spans:
                kept.append(data[at:first])
                at, spans = first, spans + 1
            if last + LENGTH > at:
                removed += last + LENGTH - at
                at = last + LENGTH
        return len(data), removed, spans, b"".join(kept) + data[at:]

    id_type = texts.schema["_id"].dataType.simpleString()
    joined = join_texts(texts, ranges, ["_file", "_row"], "left").select("_id", "_text", "_ranges")
    return joined.mapInArrow(run, f"_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
