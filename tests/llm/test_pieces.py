"""Piece ids and texts against the library that defines the models.  All texts are made up for the test."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from statgrid.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["a", "t", "h", "the", "ing", " ", " ", "  ", " " * 17, "▁", "\n", "\t", "\x00", "1", "0", ".", "=", "==", "-", "é", "ß", "ﬁ", "语", "😀", "<0x0A>", "<s>", "</s>"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def _texts():
    rng = random.Random(6)
    mixed = ["".join(rng.choices(PARTS, k=rng.randrange(50))) for _ in range(3000)]
    runs = [c * n for c in " -=a\n" for n in range(1, 70)]
    return [None, "", " ", "x" * 50_000, "".join(rng.choices("abcdefgh", k=50_000)), " ".join(rng.choices(PARTS, k=50_000)), *runs, *mixed]


def test_ids_and_texts_are_those_of_the_library(spark, library):
    texts = _texts()
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)] + [(3, texts[3], 1, "x"), (None, "no id", 1, "x")], "doc_id long, text string, ids int, piece string")
    got = pieces.decoded(pieces.encoded(docs.repartition(6), MODEL), MODEL).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        want = library.encode("no id" if r.doc_id is None else texts[r.doc_id] or "")
        assert r.ids == want and r.text == library.decode(want)


def test_any_ids_decode_as_in_the_library(library):
    rng = random.Random(7)
    coder = pieces.encoder(MODEL)
    for _ in range(5000):
        ids = [rng.randrange(320 if rng.random() < 0.7 else 32_000) for _ in range(rng.randrange(9))]
        assert coder.decode(np.array(ids, dtype=np.int64)) == library.decode(ids)
    with pytest.raises(ValueError):
        coder.decode(np.array([32_000]))


def test_a_full_memory_starts_anew(library, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_PAIRS", 5)
    monkeypatch.setattr("statgrid.llm.subwords.REMEMBERED", 5)
    coder = pieces.PieceEncoder(MODEL)
    texts = [t or "" for t in _texts()[-40:]]
    for text in texts:
        assert coder.encode(pa.array([text]))[0].tolist() == library.encode(text)


def test_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.decoded(pieces.encoded(none, MODEL), MODEL).columns == ["doc_id", "ids", "text"]
    assert pieces.decoded(pieces.encoded(none, MODEL), MODEL).count() == 0
    missing = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert [r.text for r in pieces.decoded(missing, MODEL).collect()] == ["", ""]
