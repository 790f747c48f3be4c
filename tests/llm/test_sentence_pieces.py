"""SentencePiece ids and decoded texts against the sentencepiece library."""

import random

import numpy as np
import pytest
import sentencepiece

from quayline.llm import sentence_pieces

ALPHABETS = ["a b▁\n", "aeinrst ", "\x00\x01 é名前ﬁ😀", "=-_ ", "ab", "  a", "0123456789. ", "thein gor"]
TEXTS = [None, "", " ", "\n", "Two  spaces\n\nand 'lines' l'été ½ 名前 \x1c end ", "a" * 5000, "=-" * 3000, "the quay " * 500, "the quay " * 500]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=sentence_pieces.default_model())


def test_random_texts(library):
    encoder = sentence_pieces.Encoder(sentence_pieces.read_model(sentence_pieces.default_model()))
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(0, 60)))
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode(text)


def test_round_trip_of_a_table(spark, library):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, pieces string")
    for row in sentence_pieces.decode(sentence_pieces.encode(docs)).collect():
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == library.decode(row.ids) == (row.text or "")
    assert sentence_pieces.decode(sentence_pieces.encode(docs.limit(0))).count() == 0


def test_any_ids_decode_as_the_library_decodes_them(spark, library):
    rng = random.Random(3)
    rows = [([rng.choice([rng.randrange(3, 259), rng.randrange(259, 32000), 28705, 259]) for _ in range(rng.randint(0, 8))],) for _ in range(2000)]
    table = spark.createDataFrame([*rows, (None,)], "ids array<int>")
    for row in sentence_pieces.decode(table).collect():
        assert row.decoded == library.decode(row.ids or [])
