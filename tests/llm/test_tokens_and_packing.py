import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from touchcredit.llm import bpe, packing, queries

from .helpers import by_id, corpus

# Made up for the test: text with marks, signs and white space that tokenizers treat specially.
PIECES = [
    *"aabcdeeehilnorstuABCΣσςİıß'éÉüǅ１²½٣中文字あ한́̈  \x1c\x85\x0b\x00🙂\t\n\r.,!?-_<>|/'0123456789",
    "<|endoftext|>", "<|startoftext|>", "'s", "'ll", "</w>", "ﬁ", "👩‍👩", " ", "　", "the ", "ation",
]


def odd_texts(count, longest=16):
    draw = random.Random(5)
    return ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, longest))) for _ in range(count)]


def library(name):
    loaded = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def test_word_ids_and_texts_equal_the_library():
    vocabulary, known = queries.tokenizer("word_bpe_49k.json"), library("word_bpe_49k.json")
    encoder, table = bpe.WordEncoder(vocabulary), bpe.OffsetTable(vocabulary)
    for text in odd_texts(4000):
        ids = known.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == ids
        decoded = table.decode(np.array(ids, np.int64), np.array([0, len(ids)])).to_pylist()
        assert decoded == [known.decode(ids, skip_special_tokens=False)]


def test_byte_ids_equal_the_library():
    encoder, known = packing.ByteEncoder(queries.tokenizer("byte_bpe_50k.json")), library("byte_bpe_50k.json")
    for text in odd_texts(4000):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == known.encode(text, add_special_tokens=False).ids


def test_a_text_of_rare_words_is_encoded_in_one_call(monkeypatch):
    calls = []
    for name in ("encode", "encode_ordinary", "encode_to_numpy"):
        whole = getattr(tiktoken.Encoding, name)
        monkeypatch.setattr(tiktoken.Encoding, name, lambda *a, _whole=whole, **k: calls.append(1) or _whole(*a, **k))
    text = " ".join(f"word{k}" for k in range(1000))
    ids = packing.ByteEncoder(queries.tokenizer("byte_bpe_50k.json")).encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == library("byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert len(calls) == 1


def test_encode_and_decode_tables(spark):
    vocabulary, known = queries.tokenizer("word_bpe_49k.json"), library("word_bpe_49k.json")
    texts = [None, "", " \n", "Hello there", "the cat " * 30_000, "Hello there"]
    rows = by_id(bpe.decode(bpe.encode(corpus(spark, texts), vocabulary).selectExpr("*", "ids as again"), vocabulary))
    for k, text in enumerate(texts):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert rows[k].again == ids
        assert rows[k].decoded == known.decode(ids, skip_special_tokens=False)
    assert bpe.encode(corpus(spark, []), vocabulary).count() == 0


@pytest.mark.parametrize("lengths", [[], [1], [1024], [1023, 1], [5000, 3, 3, 3], [700] * 40, [400, 624] * 50, list(range(1, 1500, 7))])
def test_pieces_tile_documents_and_windows(lengths):
    pieces = packing.pack_lengths(np.array(lengths, np.int64))
    for doc, length in enumerate(lengths):
        at = 0
        for start, n in sorted(pieces[pieces[:, 0] == doc][:, 1:3].tolist()):
            assert start == at and n > 0
            at += n
        assert at == length
    for sequence in np.unique(pieces[:, 3]):
        at = 0
        for offset, n in sorted(pieces[pieces[:, 3] == sequence][:, [4, 2]].tolist()):
            assert offset == at
            at += n
        assert at <= 1024 and at & (at - 1) == 0


def test_matching_lengths_are_combined_without_cuts():
    pieces = packing.pack_lengths(np.array([400, 624] * 200))
    assert len(pieces) < 480


def test_least_squares_stays_non_negative():
    draw = np.random.default_rng(3)
    a = np.abs(draw.normal(size=(12, 30)))
    x = packing.non_negative_least_squares(a, a @ np.maximum(draw.normal(size=30), 0))
    b = draw.normal(size=12)
    y = packing.non_negative_least_squares(a, b)
    assert (x >= 0).all() and (y >= 0).all()
    slope = a.T @ (b - a @ y)
    assert slope.max() < 1e-6 and abs(slope[y > 0]).max(initial=0) < 1e-6


def test_packed_ids_restore_the_texts(spark):
    vocabulary, known = queries.tokenizer("byte_bpe_50k.json"), library("byte_bpe_50k.json")
    texts = [None, "", "short", "a longer text " * 3000, "short", *odd_texts(50, 200)]
    rows = packing.pack(corpus(spark, texts), vocabulary).collect()
    for k, text in enumerate(texts):
        mine = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == k)
        ids = np.frombuffer(b"".join(ids for _, ids in mine), "<u4").tolist()
        assert ids == known.encode(text or "", add_special_tokens=False).ids + [0]
    assert packing.pack(corpus(spark, []), vocabulary).count() == 0
