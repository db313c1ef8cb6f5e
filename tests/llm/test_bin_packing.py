import os
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from touchcredit.llm import bin_packing, queries

from .helpers import corpus


def best_fit(lengths, window):
    """Windows that packing the longest first into the fullest fitting window needs."""
    free = []
    for length in sorted(lengths, reverse=True):
        room = min((r for r in free if r >= length), default=None)
        if room is None:
            room = window
        else:
            free.remove(room)
        free.append(room - length)
    return len(free)


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 12), st.integers(1, 3), max_size=4), st.integers(0, 20))
def test_fullest_combination_equals_trying_all(counts, room):
    taken = bin_packing.fullest(counts, room)
    assert all(n <= counts[length] for length, n in taken.items())
    sums = (sum(a * b for a, b in zip(counts, n)) for n in product(*(range(c + 1) for c in counts.values())))
    assert sum(length * n for length, n in taken.items()) == max(s for s in sums if s <= room)


@pytest.mark.parametrize("seed", range(6))
def test_plan_uses_every_piece_and_few_windows(seed):
    draw = np.random.default_rng(seed)
    lengths = np.clip(draw.lognormal(5.5, 1 + seed / 5, 2000).astype(int), 1, 1023).tolist()
    combinations = bin_packing.plan(Counter(lengths), 1024)
    used = Counter()
    for taken, times in combinations:
        assert sum(length * n for length, n in taken.items()) <= 1024
        used.update({length: n * times for length, n in taken.items()})
    assert used == Counter(lengths)
    assert sum(times for _, times in combinations) <= best_fit(lengths, 1024)


def assert_packed(rows, texts, window, end_id):
    """Every token lies once, windows have no gaps, and only long documents are cut."""
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    assert pieces.keys() == texts.keys()
    for doc, text in texts.items():
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [end_id]
        at = 0
        for k, row in enumerate(sorted(pieces[doc], key=lambda r: r.piece)):
            part = np.array(ids[at : at + row.length], "<u4").tobytes()
            assert (row.piece, row.start, row.ids_crc32) == (k, at, zlib.crc32(part))
            assert row.length == window or k == 0
            at += row.length
        assert at == len(ids) and len(pieces[doc]) == -(-len(ids) // window)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= window
    return len(sequences)


def test_documents_with_odd_rows(spark):
    from pyspark.sql import functions as F

    texts = [None, "", "word " * 31, "word " * 32, "a b c " * 500, "x"] + ["the same text"] * 300 + ["longer " * n for n in range(60)]
    docs = corpus(spark, texts)
    packed = bin_packing.pack_whole(docs, queries.tokenizer("byte_bpe_50k.json"), window=32, end_id=7)
    rows = packed.withColumn("ids_crc32", F.crc32("ids")).collect()
    count = assert_packed(rows, dict(enumerate(texts)), 32, 7)
    assert count <= best_fit([r.length for r in rows], 32)
    assert bin_packing.pack_whole(docs.limit(0), queries.tokenizer("byte_bpe_50k.json")).count() == 0
    repeated = bin_packing.pack_whole(docs.where("doc_id = 5").union(docs.where("doc_id = 5")), queries.tokenizer("byte_bpe_50k.json"))
    assert sorted((r.length, r.offset) for r in repeated.collect()) == [(2, 0), (2, 2)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_query_packs_every_document(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    rows = queries.best_fit_packed_documents(spark, path).collect()
    count = assert_packed(rows, texts, 1024, 2)
    assert count <= best_fit([r.length for r in rows], 1024)
