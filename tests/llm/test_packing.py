"""Packing: token ids against direct encoding, and placement against a plain search."""

import os
import random
import zlib
from array import array

import pytest

from basketlens.llm.packing import WordEncoder, best_fit, pack_documents


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Made up for the test: blanks of all kinds, punctuation, special tokens and accents.
TEXTS = ["", "Hello, World. it's 3.14... ok!!. ", "a\tb\r\nc d\x85e", "<|ENDOFTEXT|> <|endoftext|>. X", "É é ÉCOLE.\nÇa, va", "x" * 500, "a . , b", "word*** é!! ß.. ×.. …. it's' x'' \u0301. ok--\n"]


def test_ids_equal_direct_encoding(tokenizer_file):
    from tokenizers import Tokenizer

    direct = Tokenizer.from_file(tokenizer_file)
    encoder = WordEncoder(tokenizer_file)
    for _ in range(2):
        assert list(encoder.encode(TEXTS)) == [array("I", direct.encode(t, add_special_tokens=False).ids).tobytes() for t in TEXTS]


def test_best_fit_equals_plain_search():
    lengths = sorted(random.Random(1).choices(range(1, 65), k=400), reverse=True)
    fill: list[int] = []
    for (chosen, offset), length in zip(best_fit(lengths, 64), lengths):
        rooms = [64 - f for f in fill if 64 - f >= length]
        if rooms:
            assert 64 - fill[chosen] == min(rooms) and fill[chosen] == offset
            fill[chosen] += length
        else:
            assert chosen == len(fill) and offset == 0
            fill.append(length)


def test_pieces_cover_documents_and_fill_sequences(spark, tokenizer_file):
    docs = spark.createDataFrame([(1, "one two three " * 20), (2, None), (2, None), (None, "four"), (3, "")], "doc_id long, text string").selectExpr("*", "1 AS length")
    rows = pack_documents(docs, tokenizer_file, max_tokens=16).collect()
    assert sorted((r.doc_id or 0, r.piece, r.start, r.length) for r in rows) == [(0, 0, 0, 2), (1, 0, 0, 16), (1, 1, 16, 16), (1, 2, 32, 16), (1, 3, 48, 13), (2, 0, 0, 1), (2, 0, 0, 1), (3, 0, 0, 1)]
    assert {r.ids_crc32 for r in rows if r.doc_id == 3} == {zlib.crc32(b"\1\0\0\0")}
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (s, o, n), (t, p, _) in zip(places, places[1:]):
        assert p == (o + n if s == t else 0)
    assert pack_documents(docs.limit(0), tokenizer_file).count() == 0
