"""SentencePiece encoding and decoding of texts by a BPE model with byte fallback.

Merging by priority is found without merging the text: a sequence of pieces is the encoding
if and only if every two adjacent ones are what their joined text merges to. So an
Aho-Corasick automaton lists the longest piece at every position, pieces are taken from
left to right as long as they go with their predecessor, and shorter ones are tried where
none does. A position from which nothing led on is marked in a bitfield and never tried again.
"""

from __future__ import annotations

import os
import re
from array import array
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from quayline.llm.byte_bpe import Remembered
from quayline.llm.common import shared, with_column

SPACE = "▁"
"""Stands for a space inside pieces."""
PAIRS_REMEMBERED = 1_000_000
NOTHING = -1
"""In place of a piece: no predecessor, or a character that no piece holds."""


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a model by id, their merge scores, and the ids of the 256 single bytes."""

    pieces: list[str]
    scores: list[float]
    ordinary: list[bool]
    bytes: list[int]
    controls: list[bool]


def read_model(path: str) -> Vocabulary:
    """Read a BPE model. It must have all byte pieces, and change texts only by marking spaces."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    single = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if not all(map(model.is_byte, single)):
        raise ValueError(f"{path} has no byte fallback")
    if model.normalize(" ﬁ  A ") != f"{SPACE * 2}ﬁ{SPACE * 2}A{SPACE}":
        raise ValueError(f"{path} rewrites texts before it encodes them")
    special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in ids]
    return Vocabulary(
        [model.id_to_piece(i) for i in ids],
        [model.get_score(i) for i in ids],
        [not s for s in special],
        single,
        [model.is_control(i) for i in ids],
    )


class Compatible(dict):
    """Whether two pieces may follow one another, by ``left * size + right``; found on first use."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, pair: int) -> bool:
        pieces = self.encoder.pieces
        left, right = divmod(pair, len(pieces))
        parts = [pieces[right]] if left == NOTHING else [pieces[left], pieces[right]]
        if len(self) >= PAIRS_REMEMBERED:
            self.clear()
        self[pair] = fits = self.encoder.merge("".join(parts)) == parts
        return fits


class Encoder:
    """Encodes text by a vocabulary; results are 32-bit ids, packed."""

    def __init__(self, vocabulary: Vocabulary):
        v = vocabulary
        ids = {p: i for i, p in enumerate(v.pieces) if v.ordinary[i]}
        order = {score: k for k, score in enumerate(sorted({v.scores[i] for i in ids.values()}, reverse=True))}
        self.ranks = {p: order[v.scores[i]] for p, i in ids.items()}
        self.bytes = v.bytes
        self.pieces = list(ids)
        self.packed = [array("i", [i]).tobytes() for i in ids.values()]
        for c in set("".join(ids)) - ids.keys():  # these may only occur inside longer pieces
            self.pieces.append(c)
            self.packed.append(self._as_bytes(c))
        self.lengths = [*map(len, self.pieces), 1]  # NOTHING, the last, stands for one character
        places = {p: k for k, p in enumerate(self.pieces)}
        self.shorter = [next((places[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in places), NOTHING) for p in self.pieces]
        self.shorter.append(NOTHING)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for p, k in places.items():
            self.automaton.add_word(p, k)
        self.automaton.make_automaton()
        self.compatible = Compatible(self)
        self.words = self._splitter()
        self.known = Remembered(self._word)

    def _splitter(self) -> re.Pattern:
        """Splits texts where no piece goes on: before the spaces of a word, and around characters that never merge."""
        merged = [p for p in self.pieces if len(p) > 1]
        if any(SPACE in p.lstrip(SPACE) for p in merged):
            return re.compile("(?s).+")
        alone = re.escape("".join({chr(c) for c in range(128)} - set("".join(merged))))
        return re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone}]+" if alone else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        known = self.known
        return b"".join([known[word] for word in self.words.findall(SPACE + text.replace(" ", SPACE))])

    def merge(self, text: str) -> list[str]:
        """What ``text`` merges to: always the adjacent pair of best score next, of equal ones the leftmost."""
        parts, ranks = list(text), self.ranks
        worst = len(ranks)
        while len(parts) > 1:
            found = [ranks.get(a + b, worst) for a, b in zip(parts, parts[1:])]
            best = min(found)
            if best == worst:
                break
            i = found.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _as_bytes(self, character: str) -> bytes:
        return array("i", [self.bytes[b] for b in character.encode()]).tobytes()

    def _word(self, text: str) -> bytes:
        n, size, lengths, compatible = len(text), len(self.pieces), self.lengths, self.compatible
        longest = array("i", [NOTHING]) * (n + 1)
        for end, piece in self.automaton.iter(text):
            longest[end + 1 - lengths[piece]] = piece  # of matches with one start the longest comes last
        failed, any_failed = bytearray(n // 8 + 1), False
        found, last, at, piece = [], NOTHING, 0, longest[0]
        while at < n:
            end = at + lengths[piece]
            if not (any_failed and failed[end >> 3] >> (end & 7) & 1) and (
                piece == NOTHING or compatible[last * size + piece]
            ):
                found.append(piece)
                at, last, piece = end, piece, longest[end]
            elif self.shorter[piece] != NOTHING:
                piece = self.shorter[piece]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                any_failed = True
                piece = found.pop()
                at -= lengths[piece]
                last = found[-1] if found else NOTHING
        if NOTHING not in found:
            return b"".join([self.packed[piece] for piece in found])
        parts, at = [], 0
        for piece in found:
            parts.append(self._as_bytes(text[at]) if piece == NOTHING else self.packed[piece])
            at += lengths[piece]
        return b"".join(parts)


def encode(df: DataFrame, text_col: str = "text", ids_col: str = "ids", model: str | None = None) -> DataFrame:
    """``df`` with ``ids_col``, the ids of the whole text; none for null and empty texts.

    ``model`` is a model file readable by the driver. No begin or end ids are added. Rows
    are independent, so repeated ones get equal ids; ``df`` must not have a column ``ids_col``.
    """
    encoder = shared(df.sparkSession, Encoder(read_model(model or default_model())))

    def ids(batch: pa.RecordBatch) -> pa.Array:
        packed = [encoder().encode(text or "") for text in batch.column(text_col).to_pylist()]
        ends = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return with_column(df, ids_col, T.ArrayType(T.IntegerType()), ids)


def decode(df: DataFrame, ids_col: str = "ids", text_col: str = "decoded", model: str | None = None) -> DataFrame:
    """``df`` with ``text_col``, the text that the ids stand for; empty for null.

    Bytes that are no UTF-8 become U+FFFD, one each. ``df`` must not have a column ``text_col``.
    """
    v = read_model(model or default_model())
    surface = [b"" if c else p.replace(SPACE, " ").encode() for p, c in zip(v.pieces, v.controls)]
    for b, i in enumerate(v.bytes):
        surface[i] = bytes([b])
    unknown = next(i for i, p in enumerate(v.pieces) if not (v.ordinary[i] or v.controls[i] or i in v.bytes))
    surface[unknown] = " ⁇ ".encode()
    # As first word, a piece goes without the space that encoding put there.
    first = [s[1:] if o and p.startswith(SPACE) else s for s, o, p in zip(surface, v.ordinary, v.pieces)]
    tables = df.sparkSession.sparkContext.broadcast([*surface, *first])

    def texts(batch: pa.RecordBatch) -> pa.Array:
        ids = pc.fill_null(batch.column(ids_col), pa.scalar([], batch.schema.field(ids_col).type))
        ends = np.append(0, np.cumsum(pc.list_value_length(ids)))
        places = ids.flatten().to_numpy(zero_copy_only=False).copy()
        places[ends[:-1][ends[1:] > ends[:-1]]] += len(first)
        parts = pa.array(tables.value, pa.binary()).take(pa.array(places))
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts), b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([readable(text) for text in joined.to_pylist()], pa.string())

    return with_column(df, text_col, T.StringType(), texts)


def readable(data: bytes) -> str:
    """``data`` as text, with U+FFFD for every byte that is no UTF-8."""
    parts = []
    while True:
        try:
            return "".join([*parts, data.decode()])
        except UnicodeDecodeError as error:
            parts += [data[: error.start].decode(), "�"]
            data = data[error.start + 1 :]
