import random

import numpy as np
import pytest

from touchcredit.llm import line_dedup, near_dedup, passages
from touchcredit.llm.text import mix

from .helpers import WORD, by_id, corpus, sentence


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def shingles(text, size):
    found = WORD.findall(fold(text))
    if len(found) < size:
        return {tuple(found)} if found else set()
    return {tuple(found[k : k + size]) for k in range(len(found) - size + 1)}


def components(texts, size, percent):
    sets = [shingles(t, size) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return sets, label


def edited(base, edits, draw):
    out = base.split(" ")
    for _ in range(edits):
        out[draw.randrange(len(out))] = f"edit{draw.randrange(10**9)}"
    return " ".join(out)


@pytest.mark.parametrize("block", [1 << 20, 2000])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    draw = random.Random(2)
    base, other = sentence(0, 150), sentence(5000, 40)
    texts = [edited(base, draw.randrange(9), draw) for _ in range(60)] + [edited(other, draw.randrange(3), draw) for _ in range(15)]
    texts += [base.upper(), base, base, None, "", " \t", "one", "One", "one two", "one two three", sentence(9000, 30_000)]
    sets, label = components(texts, 3, 85)
    rows = by_id(near_dedup.near_duplicates(corpus(spark, texts), shingle_words=3, percent=85))
    assert len(rows) == len(texts)
    for k in rows:
        assert (rows[k].n_shingles, rows[k].component_id, rows[k].kept) == (len(sets[k]), label[k], label[k] == k)


def test_no_documents_no_groups(spark):
    assert near_dedup.near_duplicates(corpus(spark, [])).count() == 0


def test_signatures_estimate_similarity():
    pool = mix(np.arange(1, 3001, dtype=np.uint64))
    for size in (3, 60, 1000):
        left, right = pool[: 3 * size], pool[size : 4 * size] if size < 1000 else pool[size:]
        owners = np.repeat([0, 1], [len(left), len(right)])
        signed = near_dedup.super_min_hash(np.concatenate([left, right]), owners, 2, 252)
        alone = near_dedup.super_min_hash(left, np.zeros(len(left), int), 1, 252)
        truth = len(np.intersect1d(left, right)) / len(np.union1d(left, right))
        assert (signed[0] == alone[0]).all()
        assert abs((signed[0] == signed[1]).mean() - truth) < 0.12


def removed_words(texts, window):
    split = [WORD.findall(t or "") for t in texts]
    seen = {}
    for found in split:
        for k in range(len(found) - window + 1):
            key = tuple(found[k : k + window])
            seen[key] = seen.get(key, 0) + 1
    for found in split:
        gone = [False] * len(found)
        for k in range(len(found) - window + 1):
            if seen[tuple(found[k : k + window])] > 1:
                gone[k : k + window] = [True] * window
        yield [w for w, g in zip(found, gone) if not g], sum(gone), len(found)


@pytest.mark.parametrize("window, code_bits", [(5, 64), (12, 10), (35, 64)])
def test_repeated_passages_match_all_windows(spark, window, code_bits):
    common = sentence(0, 40)
    texts = [
        f"start  one {common}\n\nend one", f"{common} tail", sentence(100, 60), sentence(100, 60), "again " * 80, "a b " * 30,
        f"{sentence(300, 20)} {sentence(400, 12)} mid {sentence(400, 12)}", None, "", " ", "short", sentence(900, 34), sentence(2000, 20_000),
    ]
    docs = corpus(spark, texts)
    repeats = passages.repeated_windows(docs, window, code_bits=code_bits)
    rows = by_id(passages.without_passages(docs, repeats, window, one_space=True))
    loose = by_id(passages.without_passages(docs, repeats, window))
    for k, (kept, gone, total) in enumerate(removed_words(texts, window)):
        assert (rows[k].text, rows[k].n_removed, rows[k].n_words) == (" ".join(kept), gone, total)
        assert WORD.findall(loose[k].text or "") == kept
        if not gone:
            assert loose[k].text == texts[k]
        assert (rows[k].rest, rows[k].id) == ("r", "i")


def test_a_line_and_a_passage_in_every_document(spark):
    line = sentence(0, 60)
    docs = corpus(spark, [f"own{k}\n{line}" for k in range(300)])
    assert {(r.id, r.at) for r in line_dedup.repeated_lines(docs).withColumnRenamed("doc_id", "id").collect()} == {(k, 1) for k in range(1, 300)}
    assert {r.n_removed for r in passages.without_passages(docs, passages.repeated_windows(docs)).collect()} == {60}


def test_no_documents_no_passages(spark):
    docs = corpus(spark, [])
    assert passages.without_passages(docs, passages.repeated_windows(docs)).count() == 0


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


@pytest.mark.parametrize("edited_chars", [0, line_dedup.EDITED_CHARS])
def test_repeated_lines_match_all_pairs(spark, edited_chars):
    draw = random.Random(4)
    bases = ["".join(draw.choice("ab é") for _ in range(n)) + "#" for n in (0, 1, 2, 3, 7, 8, 18, 19, 20, 30, 31, 32, 33, 62, 63, 64, 65, 127)]

    def changed(line):
        k, kind = draw.randrange(len(line) + 1), draw.randrange(4)
        return [line, line[:k] + line[k + 1 :], line[:k] + "x" + line[k:], line[:k] + "y" + line[k + 1 :]][kind]

    texts = ["\n".join(changed(changed(draw.choice(bases))) for _ in range(draw.randrange(12))) for _ in range(60)]
    texts += [None, "", "\n\n", " padded \r\npadded\n\npadded", "z" * 70_000, "z" * 70_001]
    docs = corpus(spark, texts)
    rows = by_id(line_dedup.without_lines(docs, line_dedup.repeated_lines(docs, edited_chars=edited_chars)))
    earlier = []
    for k, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            bare = line.strip("\t\r ")
            long = len(bare) >= edited_chars
            near = any(bare == e or long and len(e) >= edited_chars and one_edit(bare, e) for e in earlier)
            if not bare or not near:
                kept.append(line)
            earlier += [bare] if bare else []
        assert rows[k].text == (None if text is None else "\n".join(kept))
        assert rows[k].id == "i"


def test_keys_of_lines_come_from_generated_code_and_are_made_once(spark, monkeypatch):
    plans, store = {}, line_dedup.cut_lineage

    def noting(df):
        plans[tuple(df.columns)] = df._jdf.queryExecution().optimizedPlan().toString()
        return store(df)

    monkeypatch.setattr(line_dedup, "cut_lineage", noting)
    docs = corpus(spark, ["a line of many words to compare", "a line of many word to compare"])
    assert [tuple(r) for r in line_dedup.repeated_lines(docs).collect()] == [(1, 0)]
    assert "lambda" not in plans["a", "b", "end"]
    assert ("place", "gone", "variant") in plans


def test_no_documents_no_lines(spark):
    docs = corpus(spark, [])
    assert line_dedup.without_lines(docs, line_dedup.repeated_lines(docs)).count() == 0


def test_large_groups_need_few_links(spark, monkeypatch):
    seen, search = [], near_dedup.connected_components

    def counting(links):
        seen.append(links.distinct().count())
        return search(links)

    monkeypatch.setattr(near_dedup, "connected_components", counting)
    draw = random.Random(3)
    texts = [edited(sentence(0, 300), 4, draw) for _ in range(300)]
    rows = by_id(near_dedup.near_duplicates(corpus(spark, texts), shingle_words=3, percent=85))
    assert len({row.component_id for row in rows.values()}) == 1
    assert seen[0] < 4 * len(texts)
