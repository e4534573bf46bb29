"""Piece encoding against the model's own library, and exact round trips, on made-up texts."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from fleetgrid.llm.pieces import decode, encode


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts():
    rng = random.Random(5)
    syllables = ["th", "er", "ing", "the", "on", "é", "ß", "ción", " ", "  ", "a", "ab", "aaa", "\n", ".", "日本", "🙂", "0", "12", "!!", "\t",
                 "private", "String", "=", "==", "——", "______", "    ", "function"]
    made = ["".join(rng.choice(syllables) for _ in range(rng.randrange(40))) for _ in range(1500)]
    return made + [None, "", " ", "a", "<s> </s>", "▁x", "x" * 3000, "word " * 4000, "日" * 50, "\0nul", "ends  "]


def test_same_ids_as_the_library_and_back(spark, model_file):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, ids string").repartition(3)
    encoded = encode(docs, model_file)
    library = SentencePieceProcessor(model_file=model_file)
    got = {r.doc_id: r.ids for r in encoded.collect()}
    for i, t in rows:
        assert got[i] == library.encode(t or ""), t
    back = {r.doc_id: r.text for r in decode(encoded, model_file).collect()}
    assert back == {i: (t or "").replace("▁", " ") for i, t in rows}


def test_empty_table(spark, model_file):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(empty, model_file), model_file).count() == 0
