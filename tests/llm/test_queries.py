"""The ready corpus queries over a small folder of made-up tables, against plain Python."""

import os
import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from touchcredit.llm import queries

from .helpers import WORD, sentence

SHARED = sentence(5000, 40)
ENGLISH = "the old house stands near the river and the children play there when the weather is warm".split()
GERMAN = "das alte haus steht nahe am fluss und die kinder spielen dort wenn das wetter warm ist".split()


def words(seed, vocabulary, count):
    draw = random.Random(seed)
    return " ".join(draw.choice(vocabulary) for _ in range(count))


TEXTS = [
    *((words(k, ENGLISH, 60 + k), "en") for k in range(30)),
    *((words(k, GERMAN, 60 + k).upper() + " !!", "de") for k in range(30, 60)),
    (f"{sentence(0, 30)} {SHARED} end", "en"), (f"{SHARED} {sentence(100, 30)}", "en"), (f"{SHARED[:-6]} other", None),
    (sentence(7000, 300), "en"), (sentence(7000, 298) + " two more", "en"), (sentence(7000, 150), "en"), (sentence(7000, 300), "en"),
    (None, "en"), ("", None), ("", "de"), ("€ 12 \n", "en"), ("one two", "en"), ("One  two", "de"), ("rose " * 90, "en"),
]


def digest(text):
    return sha256(text.encode()).hexdigest()


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def save(spark, folder, langs=lambda k, lang: lang, quality=lambda k, mark: mark):
    docs = [(k, t, langs(k, lang), "made up", len(t or "")) for k, (t, lang) in enumerate(TEXTS)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    marks = [(k, quality(k, int(k < 30)), 0) for k in range(60)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return save(spark, str(tmp_path_factory.mktemp("corpus")))


def rows(df):
    found = {row.doc_id: row for row in df.collect()}
    assert sorted(found) == list(range(len(TEXTS)))
    return found


def library(name):
    loaded = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def test_encoded_documents(spark, folder):
    found, known = rows(queries.encoded_documents(spark, folder)), library("word_bpe_49k.json")
    for k, (text, _) in enumerate(TEXTS):
        ids = known.encode(text or "", add_special_tokens=False).ids
        want = (k, len(ids), digest(" ".join(map(str, ids))), digest(known.decode(ids, skip_special_tokens=False)))
        assert tuple(found[k]) == want


def test_packed_documents(spark, folder):
    known, pieces, places = library("byte_bpe_50k.json"), defaultdict(list), defaultdict(list)
    for p in queries.packed_documents(spark, folder).collect():
        pieces[p.doc_id].append(p)
        places[p.sequence_id].append((p.offset, p.length))
    for k, (text, _) in enumerate(TEXTS):
        ids, at = [*known.encode(text or "", add_special_tokens=False).ids, 0], 0
        for p in sorted(pieces[k], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for held in places.values():
        ends = np.cumsum([length for _, length in sorted(held)])
        assert [offset for offset, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_sharded_documents(spark, folder):
    found, slots = rows(queries.sharded_documents(spark, folder)), defaultdict(list)
    for k, (text, _) in enumerate(TEXTS):
        raw, row = (text or "").encode(), found[k]
        assert (row["size"], row.text_crc32, row.law) == (len(raw) + 8, zlib.crc32(raw), "key")
        assert 0 <= row.shard < 24 and row.grown_shard in (row.shard, 24)
        slots[row.shard].append(row.slot)
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())


def linked(sets, k, other):
    both = len(sets[k] & sets[other])
    return both > 0 and 100 * both >= 85 * len(sets[k] | sets[other])


def test_near_duplicate_documents(spark, folder):
    sets = []
    for text, _ in TEXTS:
        held = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(held[i : i + 3]) for i in range(max(len(held) - 2, 1))} if held else set())
    group = list(range(len(TEXTS)))
    for k in group[:]:
        for other in range(k):
            if linked(sets, k, other):
                low, high = sorted((group[k], group[other]))
                group = [low if g == high else g for g in group]
    found = rows(queries.near_duplicate_documents(spark, folder))
    for k in range(len(TEXTS)):
        assert (found[k].n_shingles, found[k].component_id, found[k].kept) == (len(sets[k]), group[k], group[k] == k)
    assert len(set(group)) == len(group) - 3


def test_repeated_passages(spark, folder):
    texts = [WORD.findall(text or "") for text, _ in TEXTS]
    seen = Counter(tuple(t[i : i + 35]) for t in texts for i in range(len(t) - 34))
    found = rows(queries.repeated_passages(spark, folder))
    for k, t in enumerate(texts):
        gone = {i + j for i in range(len(t) - 34) if seen[tuple(t[i : i + 35])] > 1 for j in range(35)}
        kept = " ".join(w for i, w in enumerate(t) if i not in gone)
        assert (found[k].n_words, found[k].n_removed, found[k].kept_sha256) == (len(t), len(gone), digest(kept))
    assert sum(row.n_removed > 0 for row in found.values()) >= 6


def test_held_out_labels_and_languages_are_not_learned(spark, folder, tmp_path_factory):
    other = save(
        spark, str(tmp_path_factory.mktemp("changed")),
        langs=lambda k, lang: "xx" if fold(k, 3) == 1 else lang, quality=lambda k, mark: 1 - mark if fold(k, 5) == 0 else mark,
    )
    found = rows(queries.document_quality(spark, folder))
    assert {k: tuple(r) for k, r in rows(queries.document_quality(spark, other)).items()} == {k: tuple(r) for k, r in found.items()}
    for k, row in found.items():
        assert (row.held_out, row.predicted) == (fold(k, 5) == 0, int(row.score >= 0.3)) and 0 <= row.score <= 1
    assert sum(found[k].predicted == int(k < 30) for k in range(60) if found[k].held_out) >= 0.9 * sum(found[k].held_out for k in range(60))
    found = rows(queries.document_languages(spark, folder))
    assert {k: r.lang_pred for k, r in rows(queries.document_languages(spark, other)).items()} == {k: r.lang_pred for k, r in found.items()}
    for k, row in found.items():
        text = TEXTS[k][0]
        assert row.held_out == (fold(k, 3) == 1) and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (text is None or not any(c.isalpha() for c in text))
    assert all(found[k].lang_pred == TEXTS[k][1] for k in range(60))


def test_nearest_vectors(spark, tmp_path):
    draw = np.random.default_rng(3).normal(size=(400, 16)).astype("float32")
    vectors = [(k, v.tolist()) for k, v in enumerate(draw)] + [(400, None), (401, [0.0] * 16), (450, [float("nan")] * 16)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    unit = draw.astype(float) / np.linalg.norm(draw.astype(float), axis=1)[:, None]
    found, hits = defaultdict(list), 0
    for row in queries.nearest_vectors(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
        assert row.score == pytest.approx(unit[row.query_id] @ unit[row.vec_id], abs=1e-12)
        found[row.query_id].append((row["rank"], -row.score, row.vec_id))
    assert sorted(found) == list(range(0, 400, 50))
    for k, held in found.items():
        assert [r for r, _, _ in held] == [1, 2, 3, 4, 5] and [x[1:] for x in held] == sorted(x[1:] for x in held)
        near = [v for v in np.argsort(-(unit @ unit[k])) if v != k][:5]
        hits += len({v for _, _, v in held} & set(near))
    assert hits >= 0.9 * 5 * len(found)


def test_pipeline_packs_good_documents_once(spark, folder):
    known, pieces = library("byte_bpe_50k.json"), defaultdict(list)
    for p in corpus_pipeline.run(spark, folder).collect():
        pieces[p.doc_id].append((p.start, bytes(p.ids)))
    assert not set(pieces) & set(range(30, 60)), "documents like those marked as poor go"
    assert 64 not in pieces, "of near duplicates the first stays"
    for k in range(30):
        ids = np.frombuffer(b"".join(ids for _, ids in sorted(pieces[k])), "<u4").tolist()
        assert ids[-1] == 0 and known.decode(ids[:-1], skip_special_tokens=False) == TEXTS[k][0]
