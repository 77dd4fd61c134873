"""Piece ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from wattlane.llm.piece_tokens import PieceEncoder, decode, decode_texts, encode_texts, model_of
from wattlane.llm.queries import tokenizer_path

ODD = ["", " ", "   ", "a" * 4001, "ab" * 900, "▁x ▁▁ y", "\x00a\x00", "é½ﬁ😀漢字仮名" * 30, " " * 777 + "x" + " " * 33, "\n\n\t \r\n",
       "<s></s><unk><0x0A>", "aaaaaaa bbbb " * 9, "\U0010ffff", "3.14159" * 50]


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path("piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(path):
    pick = random.Random(1)
    texts = list(ODD)
    for letters in ("theinrasoug ", "aab  ", "abcdefghijklmnopqrstuvwxyzABCDE     \n▁019éüßñ漢の", "ABCabcdefxyz0189+/"):
        texts += ["".join(pick.choices(letters, k=pick.randrange(120))) for _ in range(800)]
        texts.append("".join(pick.choices(letters, k=20_000)))
    library, encoder = SentencePieceProcessor(model_file=path), PieceEncoder(path)
    for low in range(0, len(texts), 700):
        some = texts[low:low + 700]
        ids, first = encoder.encode(some)
        for text, a, b in zip(some, first, first[1:]):
            assert ids[a:b].tolist() == library.encode(text)
            assert decode(model_of(path), ids[a:b]) == library.decode(ids[a:b].tolist())


def test_known_words_are_forgotten_without_harm(path, monkeypatch):
    monkeypatch.setattr("wattlane.llm.piece_tokens.KEPT_WORDS", 5)
    library, encoder = SentencePieceProcessor(model_file=path), PieceEncoder(path)
    for text in ["one two three four five six seven", "six seven eight", "one nine"]:
        assert encoder.encode([text])[0].tolist() == library.encode(text)


def test_tables(spark, path):
    rows = [(i, t, [1]) for i, t in enumerate(ODD)] + [(None, "no id", [2]), (90, None, None), (1, ODD[1], [3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>").repartition(3)
    found = decode_texts(encode_texts(docs, path), path).collect()
    assert sorted((r.doc_id or -1, r.text) for r in found) == sorted((i or -1, (t or "").replace("▁", " ")) for i, t, _ in rows)
    library = SentencePieceProcessor(model_file=path)
    assert all(r.ids == library.encode(dict((i, t) for i, t, _ in rows)[r.doc_id] or "") for r in found)
    assert encode_texts(docs.limit(0), path).count() == 0
    none = spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
    assert decode_texts(none, path).first().text == ""


def test_byte_ids_that_are_no_text(path):
    model = model_of(path)
    assert decode(model, np.array([model.byte[0xC3]])) == "�"
