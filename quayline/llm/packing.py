"""Packing documents into training sequences, related documents side by side.

Documents are sorted by their most telling tokens, so that related ones meet in a shard
however large the corpus is; ties are ordered by position, so that many equal documents
can be divided. Each shard has an inverted index over its documents' tokens with BM25
weights. A window starts with a seed document; the index returns the unused documents most
related to it, which fill the window in that order. A document that does not fit goes on in
the next window and becomes its seed, so windows have no padding.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quayline.llm.byte_bpe import PATTERN, ROWS_AT_ONCE, WordCache, read_ranks
from quayline.llm.common import stored

SEQUENCE = 1024
END = 0
"""Token id that closes every document."""
SHARD_DOCUMENTS = 4096
SHARD_TOKENS = 8_000_000
"""A shard is full at either size; further documents go to further shards."""
NEIGHBOURS = 8
"""Related documents the index returns at a time."""
COMMON = 1 / 16
"""Tokens in more than this share of a shard's documents are scored for all seeds at once."""
TERMS_AT_ONCE = 512
K1, B = 1.2, 0.75

SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)
TELLING = 3
"""Tokens that decide a document's place among all documents."""
ARROW_SCHEMA = pa.schema(
    [(n, pa.binary() if n == "ids" else pa.int64()) for n in [f.split()[0] for f in SCHEMA.split(", ")]]
)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_ids(ranks: list[bytes]) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids and the end token."""
    import tiktoken

    vocabulary = tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={}
    )
    words = WordCache(lambda text: array("I", vocabulary.encode_ordinary(text)).tobytes())
    return lambda text: np.frombuffer(words.ids_of(text) + END.to_bytes(4, "little"), "<u4")


def telling_tokens(ids: np.ndarray) -> list[int]:
    """The tokens that say most about a document, best first: frequent in it and late in the vocabulary.

    A byte-pair vocabulary lists frequent tokens first, so an id's logarithm grows with the token's rarity.
    """
    tokens, tf = np.unique(ids, return_counts=True)
    best = np.lexsort((tokens, -np.log1p(tokens) * tf / (tf + K1)))[:TELLING]
    return tokens[best].tolist() + [END] * (TELLING - len(best))


def common_scores(n: int, doc: np.ndarray, term: np.ndarray, weight: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For each seed and document, the summed weights of the ``common`` terms that both hold."""
    scores = np.zeros((n, n), np.float32)
    for at in range(0, len(common), TERMS_AT_ONCE):
        part = common[at : at + TERMS_AT_ONCE]
        place = np.full(term.max() + 1, -1)
        place[part] = np.arange(len(part))
        held = place[term] >= 0
        weights = np.zeros((n, len(part)), np.float32)
        weights[doc[held], place[term[held]]] = weight[held]
        scores += (weights > 0).astype(np.float32) @ weights.T
    return scores


class Index:
    """Inverted index of one shard: for each token the documents that hold it, with BM25 weights."""

    def __init__(self, docs: list[np.ndarray]):
        n = len(docs)
        counted = [np.unique(ids, return_counts=True) for ids in docs]
        self.ends = np.cumsum([0, *(len(t) for t, _ in counted)])
        terms = np.concatenate([t for t, _ in counted])
        tf = np.concatenate([c for _, c in counted]).astype(np.float64)
        doc = np.repeat(np.arange(n), np.diff(self.ends))
        _, self.terms, df = np.unique(terms, return_inverse=True, return_counts=True)
        self.idf = np.log1p((n - df + 0.5) / (df + 0.5))
        self.idf[df < 2] = 0  # no other document holds the token
        size = np.array([len(d) for d in docs], np.float64)
        weight = self.idf[self.terms] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * size[doc] / size.mean()))
        common = df > n * COMMON
        self.scores = common_scores(n, doc, self.terms, weight, np.flatnonzero(common))
        order = np.argsort(self.terms, kind="stable")
        self.docs, self.weights = doc[order], weight[order]
        self.starts = np.cumsum([0, *df])
        self.listed = np.where(common | (df < 2), 0, df)
        self.unused = np.ones(n, bool)
        self.next = 0

    def take(self, i: int) -> int:
        self.unused[i] = False
        return i

    def relatedness(self, seed: int) -> np.ndarray:
        """BM25 scores of all documents for all tokens of ``seed``."""
        own = self.terms[self.ends[seed] : self.ends[seed + 1]]
        sizes = self.listed[own]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[own] - ends + sizes, sizes)
        return self.scores[seed] + np.bincount(self.docs[at], self.weights[at], len(self.unused))

    def neighbours(self, seed: int) -> Iterator[int]:
        """Documents related to ``seed``, best first, as long as an unused one is left."""
        scores = self.relatedness(seed)
        while True:
            scores[~self.unused] = 0
            best = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS] if len(scores) > NEIGHBOURS else np.arange(len(scores))
            best = best[scores[best] > 0]
            if not len(best):
                return
            yield from best[np.lexsort((best, -scores[best]))].tolist()

    def any_unused(self) -> int | None:
        while self.next < len(self.unused) and not self.unused[self.next]:
            self.next += 1
        return self.next if self.next < len(self.unused) else None

    def order(self) -> Iterator[tuple[int, bool]]:
        """Every document once, related ones in a row; the consumer sends True when a window is full."""
        seed = self.any_unused()
        while seed is not None:
            full = yield self.take(seed)
            last = seed
            for i in self.neighbours(seed):
                if full:
                    break
                full = yield self.take(i)
                last = i
            seed = next(self.neighbours(last), None) if full else None
            if seed is None:
                seed = self.any_unused()


class Windows:
    """Cuts a run of documents into sequences and keeps the open one until it is full."""

    def __init__(self, first: int):
        self.sequence, self.open, self.room, self.rows = first, [], SEQUENCE, []

    def add(self, doc_id, ids: np.ndarray) -> bool:
        """Place all of a document; true if that filled a sequence."""
        at, filled = 0, False
        while at < len(ids):
            length = min(self.room, len(ids) - at)
            self.open.append((doc_id, ids, at, length))
            at, self.room = at + length, self.room - length
            if not self.room:
                self._write(self.open)
                self.open, self.room, filled = [], SEQUENCE, True
        return filled

    def _write(self, pieces) -> None:
        offset = 0
        for doc_id, ids, at, length in pieces:
            self.rows.append((doc_id, at, length, ids[at : at + length].tobytes(), len(ids), self.sequence, offset))
            offset += length
        self.sequence += 1

    def close(self) -> None:
        """Cut what is left into sequences whose lengths are powers of two, which need no padding."""
        left = self.open[::-1]
        used = SEQUENCE - self.room
        for size in (1 << k for k in range(used.bit_length() - 1, -1, -1)):
            if used & size:
                pieces, missing = [], size
                while missing:
                    doc_id, ids, at, length = left.pop()
                    taken = min(length, missing)
                    pieces.append((doc_id, ids, at, taken))
                    missing -= taken
                    if length > taken:
                        left.append((doc_id, ids, at + taken, length - taken))
                self._write(pieces)
        self.open, self.room = [], SEQUENCE

    def batches(self, least: int = 1) -> Iterator[pa.RecordBatch]:
        if len(self.rows) >= least:
            columns = zip(*self.rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, ARROW_SCHEMA)], schema=ARROW_SCHEMA
            )
            self.rows = []


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None) -> DataFrame:
    """Every document's tokens as pieces of sequences of at most 1024 tokens.

    One row per piece: doc_id, start (the document's tokens before it), length, ids (unsigned
    32-bit little-endian), doc_tokens, sequence_id, and offset in the sequence. Every token
    lies in exactly one piece. Null texts count as empty; an empty document is its end token.
    ``ranks`` is a vocabulary's rank file, readable by the driver.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks or default_ranks()))
    places = [f"place_{k}" for k in range(TELLING)]

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = token_ids(vocabulary.value)
        position = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = [ids_of(text or "") for text in part.column(1).to_pylist()]
                telling = zip(*map(telling_tokens, ids))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).cast(pa.int64()),
                        pa.array([i.tobytes() for i in ids], pa.binary()),
                        *[pa.array(t, pa.int64()) for t in telling],
                        pa.array(range(position, position + len(ids)), pa.int64()),
                    ],
                    names=["doc_id", "ids", *places, "position"],
                )
                position += len(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(TaskContext.get().partitionId() << 33)
        shard: list[tuple] = []

        def packed() -> Iterator[pa.RecordBatch]:
            order = Index([ids for _, ids in shard]).order()
            i = next(order, None)
            while i is not None:
                full = windows.add(*shard[i])
                yield from windows.batches(ROWS_AT_ONCE)
                try:
                    i = order.send(full)
                except StopIteration:
                    i = None
            shard.clear()

        tokens = 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                for doc_id, ids in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    shard.append((doc_id, np.frombuffer(ids, "<u4")))
                    tokens += len(shard[-1][1])
                    if len(shard) >= SHARD_DOCUMENTS or tokens >= SHARD_TOKENS:
                        yield from packed()
                        tokens = 0
        if shard:
            yield from packed()
        windows.close()
        yield from windows.batches()

    schema = ", ".join(["doc_id long, ids binary", *[f"{p} long" for p in places], "position long"])
    tokens = stored(docs.select(id_col, text_col).mapInArrow(tokenize, schema), "token-ids")
    return tokens.orderBy(*places, "position").select("doc_id", "ids").mapInArrow(run, SCHEMA)
