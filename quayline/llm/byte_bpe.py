"""Byte-level BPE encoding and decoding from a rank file.

Texts are split by the vocabulary's pattern. A minimal perfect hash over the vocabulary
resolves every piece that is a token itself with one probe. The other pieces are merged:
their bytes form a linked list, a heap yields the adjacent pair of lowest rank, leftmost
first, until no pair is left that the vocabulary knows.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quayline.llm.common import shared

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 200_000
"""Words, and pieces of words, in one generation of what a worker remembers."""
LONGEST_REMEMBERED = 256
ROWS_AT_ONCE = 512

_MASK = (1 << 64) - 1


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file, by id."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[i] for i in range(len(ranked))]


class PerfectHash:
    """Minimal perfect hash from the tokens to their ids: n tokens fill n slots without gaps.

    Tokens are first hashed to buckets. Large buckets choose first, each taking the lowest
    seed that sends all its tokens to free slots; buckets of one token take what is left.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens, n = tokens, len(tokens)
        self.seeds = [0] * (n // 2 + 1)
        self.ids = [-1] * n
        buckets: dict[int, list[tuple[int, int]]] = {}
        for i, token in enumerate(tokens):
            x = xxhash.xxh3_64_intdigest(token)
            buckets.setdefault(x % len(self.seeds), []).append((x, i))
        alone = []
        for b, members in sorted(buckets.items(), key=lambda kv: -len(kv[1])):
            if len(members) == 1:
                alone.append((b, members[0][1]))
                continue
            seed = 1
            while True:
                slots = {self._slot(x, seed) for x, _ in members}
                if len(slots) == len(members) and all(self.ids[s] < 0 for s in slots):
                    break
                seed += 1
            self.seeds[b] = seed
            for x, i in members:
                self.ids[self._slot(x, seed)] = i
        free = (s for s, i in enumerate(self.ids) if i < 0)
        for (b, i), slot in zip(alone, list(free)):
            self.seeds[b] = -slot - 1
            self.ids[slot] = i

    def _slot(self, x: int, seed: int) -> int:
        return (((x ^ (seed * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93 & _MASK) >> 32) * len(self.ids) >> 32

    def get(self, piece: bytes) -> int:
        """Id of ``piece``, or -1 if it is no token."""
        x = xxhash.xxh3_64_intdigest(piece)
        seed = self.seeds[x % len(self.seeds)]
        i = self.ids[-seed - 1 if seed < 0 else self._slot(x, seed)]
        return i if self.tokens[i] == piece else -1


class Remembered(dict):
    """Packed ids by text, found on first use.

    Two generations are kept: a full one replaces its predecessor, and what is used again
    moves to the new one, so memory stays bounded and common texts are never forgotten.
    """

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find, self.older = find, {}

    def __missing__(self, text: str) -> bytes:
        ids = self.older.get(text)
        if ids is None:
            ids = self.find(text)
        if len(text) < LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.older = self.copy()
                self.clear()
            self[text] = ids
        return ids


class WordCache(Remembered):
    """Packed ids of the words met so far, so that a text costs one look-up a word.

    No piece of the split pattern goes on past a space between two words, so the words can
    be encoded one by one, each with the space before it. Texts with other white space
    beside a space are encoded as a whole.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__(self._spaced)
        self.encode = encode

    def _spaced(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _WhiteSpaceRun
        return self.encode(" " + word)

    def ids_of(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if words and (not first or first[-1].isspace()):
            return self.encode(text)
        try:
            return b"".join([self.encode(first), *[self[word] for word in words]])
        except _WhiteSpaceRun:
            return self.encode(text)


class _WhiteSpaceRun(Exception):
    pass


class Encoder:
    """Encodes text by a vocabulary; results are unsigned 32-bit ids, packed."""

    def __init__(self, tokens: list[bytes]):
        self.hash = PerfectHash(tokens)
        self.bytes = [self.hash.get(bytes([b])) for b in range(256)]
        ids = {token: i for i, token in enumerate(tokens)}
        no_pair: dict[int, int] = {}
        self.pairs = [no_pair] * len(tokens)  # by the left token: what it and a right token merge to
        for i, token in enumerate(tokens):
            for cut in range(1, len(token)):
                left, right = ids.get(token[:cut]), ids.get(token[cut:])
                if left is not None and right is not None:
                    if self.pairs[left] is no_pair:
                        self.pairs[left] = {}
                    self.pairs[left][right] = i
        self.split = regex.compile(PATTERN.replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}"))
        self.pieces = Remembered(self._piece)
        self.words = WordCache(self.encode)

    def encode(self, text: str) -> bytes:
        known = self.pieces
        return b"".join([known[piece] for piece in self.split.findall(text)])

    def _piece(self, piece: str) -> bytes:
        raw = piece.encode()
        whole = self.hash.get(raw)
        return array("I", [whole] if whole >= 0 else self.merge(raw)).tobytes()

    def merge(self, raw: bytes) -> list[int]:
        ids, pairs = [self.bytes[b] for b in raw], self.pairs
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # Entries order by the merged token, which is the pair's rank, then by position.
        found = [pairs[left].get(right, -1) for left, right in zip(ids, ids[1:])]
        valid = [merged * n + i if merged >= 0 else -1 for i, merged in enumerate(found)]
        valid.append(-1)
        heap = [entry for entry in valid if entry >= 0]
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            i = entry % n
            if valid[i] != entry:
                continue  # one of the two has been merged since
            ids[i] = merged = entry // n
            j = after[i]
            after[i] = k = after[j]
            ids[j] = valid[j] = valid[i] = -1
            if k < n:
                before[k] = i
                if (wider := pairs[merged].get(ids[k])) is not None:
                    valid[i] = wider * n + i
                    heapq.heappush(heap, valid[i])
            if (h := before[i]) >= 0:
                valid[h] = -1
                if (wider := pairs[ids[h]].get(merged)) is not None:
                    valid[h] = wider * n + h
                    heapq.heappush(heap, valid[h])
        return [i for i in ids if i >= 0]


def _append(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _extended(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*df.schema.fields, T.StructField(name, kind)])


def encode(df: DataFrame, text_col: str = "text", ids_col: str = "ids", ranks: str | None = None) -> DataFrame:
    """``df`` with ``ids_col``, the token ids of the whole text; none for null and empty texts.

    ``ranks`` is a rank file readable by the driver. ``df`` must not have a column ``ids_col``.
    """
    encoder = shared(df.sparkSession, Encoder(read_ranks(ranks or default_ranks())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder().words
        for batch in _slices(batches):
            packed = [words.ids_of(text or "") for text in batch.column(text_col).to_pylist()]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
            yield _append(batch, ids_col, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids))

    return df.mapInArrow(run, _extended(df, ids_col, T.ArrayType(T.IntegerType())))


def decode(df: DataFrame, ids_col: str = "ids", bytes_col: str = "decoded", ranks: str | None = None) -> DataFrame:
    """``df`` with ``bytes_col``, the bytes that the token ids stand for; empty for null."""
    tokens = df.sparkSession.sparkContext.broadcast(read_ranks(ranks or default_ranks()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = pa.array(tokens.value, pa.binary())
        for batch in _slices(batches):
            ids = pc.fill_null(batch.column(ids_col), pa.scalar([], batch.schema.field(ids_col).type))
            ends = np.append(0, np.cumsum(pc.list_value_length(ids)))
            parts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), token.take(ids.flatten()))
            yield _append(batch, bytes_col, pc.binary_join(parts, b""))

    return df.mapInArrow(run, _extended(df, bytes_col, T.BinaryType()))
