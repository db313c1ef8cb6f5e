"""Small corpora for the tests, with the odd rows every operator must take."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, rest string, id string, score string, n_removed string"


def corpus(spark, texts, first_id=0):
    """Documents numbered from first_id, with further columns whose names operators might use themselves."""
    rows = [(first_id + k, text, "r", "i", "s", "n") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def sentence(start, count):
    """Distinct words, different for different starts."""
    return " ".join(f"w{start + k}" for k in range(count))
