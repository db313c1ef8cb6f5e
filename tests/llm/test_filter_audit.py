import os
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from touchcredit.llm import filter_audit, queries

from .helpers import WORD

LABELS = "doc_id long, quality int, toxic int"
LOSSES = {"good_lost": "good", "toxic_lost": "toxic"}


def plain_audit(docs, labels):
    """The report by removing documents filter by filter, for every order."""
    marks = {d: (q, t) for d, q, t in labels}
    seen, rows = {}, []
    for doc, text, lang in sorted(docs, key=lambda r: r[0]):
        text = text or ""
        words = WORD.findall(text)
        failed = set()
        if len(words) < 200:
            failed.add("A")
        if 100 * len(set(words)) < 50 * len(words):
            failed.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text):
            failed.add("C")
        if re.search("[#$%&*|]", text):
            failed.add("D")
        if text in seen:
            failed.add("E")
        seen[text] = doc
        rows.append((lang or "", failed, *marks.get(doc, (None, None))))
    out, totals = [], Counter()
    for part in {r[0] for r in rows}:
        inside = [r for r in rows if r[0] == part]
        for order in permutations("ABCDE"):
            left = inside
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                redundant = sum(name in r[1] for r in inside) - len(gone)
                unique = sum(r[1] == {name} for r in inside)
                totals[part, name] += len(gone)
                out.append((part, "".join(order), step, len(left), len(gone), redundant, unique,
                            sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone)))
    return sorted((*r, totals[r[0], r[1][r[2] - 1]]) for r in out)


def test_steps_equal_filtering_in_every_order(spark):
    long_text = " ".join(f"w{k}" for k in range(250))
    texts = [
        (long_text, "en"), (long_text, "de"), (long_text, None), (None, "en"), ("", ""), ("Ä" * 90 + "ABC", "en"),
        ("A#" * 300, "en"), ("a b " * 120, "de"), (long_text + " | x", "de"), ("same words here", "en"), ("same words here", "en"),
        ("\t x\n" * 100_000, "de"), (long_text + " ", "en"),
    ]
    docs = [(k * 7 % 13, text, lang) for k, (text, lang) in enumerate(texts)]
    labels = [(k, k % 2, int(k % 3 == 0)) for k in range(10)] + [(11, None, None), (99, 1, 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("part", F.lit("x"))
    failures = filter_audit.text_failures(table, spark.createDataFrame(labels, LABELS))
    found = filter_audit.interactions(failures, "ABCDE", losses=LOSSES).collect()
    assert sorted(map(tuple, found)) == plain_audit(docs, labels)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "x", "en"), (1, "x", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], LABELS)
    counts = filter_audit.text_failures(docs, labels)
    assert sorted((r.E, r.documents, r.good, r.toxic) for r in counts.collect()) == [(False, 1, 1, 1), (True, 1, 1, 1)]
    nothing = filter_audit.text_failures(docs.limit(0), labels)
    assert filter_audit.interactions(nothing, "ABCDE", losses=LOSSES).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_query_equals_filtering(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{path}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    assert sorted(map(tuple, queries.filter_interactions(spark, path).collect())) == plain_audit(docs, labels)
