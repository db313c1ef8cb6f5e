import os
import re
from hashlib import sha256

import pytest

from touchcredit.llm import infilling, queries

from .helpers import by_id, corpus

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.S)


def plain_infilling(doc_id, text, seed=1):
    """n_units, form, prefix_chars, middle_chars and output, cut and joined as strings."""
    text = text or ""
    units = UNIT.findall(text)
    digest = sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    first, second = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_and_their_return(spark):
    texts = [None, "", "x", "é", "a<P>b", "<S", "P>", "<", "ab cd\n€ 😀 ef" * 3, "word " * 100_000, "́é1a2b"] * 12
    docs = corpus(spark, texts)
    cut = infilling.for_infilling(docs)
    rows = by_id(infilling.restored(cut, output="back"))
    assert cut.columns == [*docs.columns, "n_units", "form", "prefix_chars", "middle_chars"]
    for k, text in enumerate(texts):
        row = rows[k]
        assert (row.n_units, row.form, row.prefix_chars, row.middle_chars, row.text) == plain_infilling(k, text)
        assert (row.back, row.rest, row.id) == (text or "", "r", "i")
    assert {row.form for row in rows.values()} == {"plain", "psm", "spm"}


def test_shares_of_the_forms_and_odd_ids(spark):
    docs = corpus(spark, ["some text"] * 50)
    assert {r.form for r in infilling.for_infilling(docs, plain_percent=0, spm_percent=100).collect()} == {"spm"}
    assert {r.form for r in infilling.for_infilling(docs, plain_percent=100).collect()} == {"plain"}
    odd = docs.selectExpr("if(doc_id < 5, null, 'k') as doc_id", "text").union(docs.selectExpr("'k'", "text"))
    assert infilling.restored(infilling.for_infilling(odd)).where("restored = 'some text'").count() == 100
    assert infilling.for_infilling(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_query_equals_plain_cuts(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = []
    for doc_id, text in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect():
        *counts, output = plain_infilling(doc_id, text)
        want.append((doc_id, *counts, sha256(output.encode()).hexdigest(), sha256((text or "").encode()).hexdigest()))
    found = map(tuple, queries.infilling_documents(spark, path).collect())
    assert sorted(found, key=repr) == sorted(want, key=repr)
