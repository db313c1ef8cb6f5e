import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from touchcredit.llm import language, nearest, quality

from .helpers import by_id, corpus

# Made up for the test: a few everyday words of three languages.
WORDS = {
    "en": "the and with that house which water through light where night there".split(),
    "de": "der und nicht haus welche wasser durch licht wo nacht dort zwischen".split(),
    "fr": "les et avec maison quelle eau lumiere nuit pourquoi toujours entre vous".split(),
}


def written(lang, count, draw):
    return " ".join(draw.choice(WORDS[lang]) for _ in range(count))


def test_languages_and_mixtures(spark):
    draw = random.Random(1)
    langs = [lang for lang in WORDS for _ in range(20)]
    docs = corpus(spark, [written(lang, 60, draw) for lang in langs])
    named = docs.withColumn("lang", F.element_at(F.array(*map(F.lit, langs)), (F.col("doc_id") + 1).cast("int")))
    model = language.fit(named.union(corpus(spark, [None, "x"]).withColumn("lang", F.lit(None))))
    texts = [written("de", 30, draw), written("fr", 5000, draw), written("en", 200, draw) + " " + written("fr", 100, draw), None, "", "12 + 3 — ...", "Licht"]
    rows = by_id(language.detect(corpus(spark, texts), model))
    assert [rows[k].languages for k in range(7)] == [["de"], ["fr"], ["en", "fr"], ["und"], ["und"], ["und"], ["de"]]
    assert abs(rows[2].shares[0] - 2 / 3) < 0.1 and rows[3].shares == [0.0]
    untaught = language.fit(named.limit(0))
    assert by_id(language.detect(corpus(spark, ["word"]), untaught))[0].languages == ["und"]


def test_trigrams_stop_at_the_ends_of_a_text():
    texts = ["", "ab", "c", None, "", "\u00dfd e", "f", ""]
    together = language.trigrams(pa.array(texts))
    assert [t.tolist() for t in together] == [language.trigrams(pa.array([t], pa.string()))[0].tolist() for t in texts]


def test_texts_of_symbols_have_no_language(spark):
    draw = random.Random(1)
    named = corpus(spark, [written("de", 60, draw)]).withColumn("lang", F.lit("de"))
    texts = ["12,50 \u20ac\n" * 40, "\u2500" * 5000, "\U0001f600 " * 30, "\u2500" * 5000 + " Licht"]
    rows = by_id(language.detect(corpus(spark, texts), language.fit(named)))
    assert [rows[k].languages for k in range(4)] == [["und"], ["und"], ["und"], ["de"]]


def test_quality_separates_unseen_documents(spark):
    draw = random.Random(1)
    good = [written("en", draw.randrange(20, 90), draw) + "." for _ in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in text.split()) for text in good[:75]] + [(text.split()[0] + " ") * 40 for text in good[75:]]
    docs = corpus(spark, [*good, *bad])
    labels = spark.createDataFrame([(k, int(k < 150)) for k in range(300) if k % 5], "doc_id long, quality int")
    model = quality.fit(docs, labels.union(spark.createDataFrame([(0, None), (5, 7)], labels.schema)))
    rows = by_id(quality.with_score(docs, model))
    unseen = [k for k in range(300) if k % 5 == 0]
    assert np.mean([(rows[k].score >= 0.5) == (k < 150) for k in unseen]) > 0.95
    assert quality.with_score(docs, model, at_least=0.5).count() == sum(r.score >= 0.5 for r in rows.values())
    odd = by_id(quality.with_score(corpus(spark, [None, "", "x" * 200_000, "\n"]), model, score_col="rest"))
    assert all(0 <= row.rest <= 1 and row.score == "s" for row in odd.values())
    assert odd[0].rest == odd[1].rest


def test_quality_with_one_class_or_none(spark):
    docs = corpus(spark, ["a b c", "d e"])
    for marks, score in (([], 0.5), ([(0, 1)], 1.0), ([(1, 0)], 0.0)):
        model = quality.fit(docs, spark.createDataFrame(marks, "doc_id long, quality int"))
        assert {r.score for r in quality.with_score(docs, model).collect()} == {score}
    assert quality.with_score(corpus(spark, []), model).count() == 0


def neighbours_of(rows, asks, count):
    valid = {k: np.array(v, float) for k, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    for k, v in valid.items():
        if asks(k):
            near = [(-(v @ w) / np.sqrt((v @ v) * (w @ w)), n) for n, w in valid.items() if n != k and len(w) == len(v)]
            yield k, [n for _, n in sorted((round(s, 12), n) for s, n in near)[:count]]


def test_nearest_neighbours(spark):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(12, 20))
    rows = [(k, (centres[k % 12] + 0.2 * draw.normal(size=20)).tolist()) for k in range(600)]
    rows += [(k, centres[0].tolist()) for k in range(600, 640)]
    rows += [(640, None), (650, [0.0] * 20), (660, [float("nan")] * 20), (670, [None] * 20), (680, []), (690, [1.0, 2.0]), (700, [2.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("s"))
    found = {}
    for row in nearest.nearest_neighbours(vectors, F.col("vec_id") % 10 == 0).orderBy("rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    want = dict(neighbours_of(rows, lambda k: k % 10 == 0, 5))
    assert set(found) == {k for k, near in want.items() if near}
    assert found[600] == [601, 602, 603, 604, 605] and found[690] == [700]
    assert np.mean([len(set(found[k]) & set(near)) / len(near) for k, near in want.items() if near]) > 0.9


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert nearest.nearest_neighbours(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    two = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.5])], schema)
    assert {(r.query_id, r.vec_id) for r in nearest.nearest_neighbours(two, F.lit(True)).collect()} == {(1, 2), (2, 1)}


def test_queries_with_few_vectors_in_their_buckets(spark):
    draw = np.random.default_rng(3)
    six = draw.normal(size=(6, 64))
    tight = draw.normal(size=64) + 0.01 * draw.normal(size=(400, 64))
    for vectors, asks in ((six, lambda k: k >= 0), (np.concatenate([tight, draw.normal(size=(3, 64))]), lambda k: k >= 400)):
        rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
        found = {}
        df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        for row in nearest.nearest_neighbours(df, asks(F.col("vec_id"))).orderBy("rank").collect():
            found.setdefault(row.query_id, []).append(row.vec_id)
        want = dict(neighbours_of(rows, asks, 5))
        assert {k: len(near) for k, near in found.items()} == dict.fromkeys(want, 5)
        if len(rows) == 6:
            assert found == want


def test_rotation_keeps_lengths():
    vectors = np.random.default_rng(1).normal(size=(5, 24))
    turned = nearest.pseudo_rotate(vectors, 3)
    assert np.allclose(np.linalg.norm(turned, axis=1), np.linalg.norm(vectors, axis=1))
