import pytest

from touchcredit.llm import stages

from .helpers import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rest string, kept string"
LONG = sentence(0, 60)
TEXTS = [
    *(f"{sentence(100 * k, 30)}.\n{sentence(100 * k + 50, 25)}." for k in range(1, 30)),
    *(" ".join(w.upper() + "!!" for w in sentence(100 * k, 40).split()) for k in range(40, 60)),
    f"First {LONG} and more {sentence(9000, 20)}", f"Second {sentence(9100, 20)} then {LONG}",
    sentence(7000, 80), sentence(7000, 79) + " other", "a line that stands twice\nown text here", "a line that stands twice", None, "", "\n",
]


def table(spark, texts):
    return spark.createDataFrame([(k, t, "en", None, len(t or ""), "r", None) for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture()
def folder(spark, scratch_dir):
    marks = [(k, int(not (t or "!!").endswith("!!"))) for k, t in enumerate(TEXTS) if k % 3]
    spark.createDataFrame(marks, "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir


def run(spark, stage, texts, folder):
    docs = table(spark, texts)
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    rows = {row.doc_id: row for row in out.collect()}
    assert all(row.text is None or row.n_chars == len(row.text) for row in rows.values())
    return rows


def test_poor_documents_go_and_good_ones_stay(spark, folder):
    rows = run(spark, stages.keep_good_documents, TEXTS, folder)
    assert all((k in rows) != t.endswith("!!") for k, t in enumerate(TEXTS[:49]))


def test_repeated_lines_go(spark, folder):
    rows = run(spark, stages.drop_repeated_lines, TEXTS, folder)
    assert len(rows) == len(TEXTS)
    first = TEXTS.index("a line that stands twice\nown text here")
    assert rows[first].text == TEXTS[first] and rows[first + 1].text == "" and rows[first + 2].text is None


def test_one_near_duplicate_stays(spark, folder):
    rows = run(spark, stages.keep_one_near_duplicate, TEXTS, folder)
    assert set(range(len(TEXTS))) - set(rows) == {TEXTS.index(sentence(7000, 80)) + 1}


def test_shared_passages_go(spark, folder):
    rows = run(spark, stages.drop_repeated_passages, TEXTS, folder)
    assert len(rows) == len(TEXTS)
    k = next(k for k, t in enumerate(TEXTS) if t and t.startswith("First"))
    assert rows[k].text == f"First and more {sentence(9000, 20)}" and rows[k + 1].text.endswith("then ")
    assert rows[0].text == TEXTS[0]


@pytest.mark.parametrize(
    "stage",
    [stages.keep_good_documents, stages.drop_repeated_lines, stages.keep_one_near_duplicate, stages.drop_repeated_passages, stages.pack_windows],
)
def test_no_documents(spark, folder, stage):
    assert stage(spark, table(spark, []), folder).count() == 0
