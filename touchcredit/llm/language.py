"""Language shares of a document by expectation-maximisation over letter trigrams.

Training counts letter trigrams per language over all labelled documents. A
document is then seen as drawn from a mixture of languages: shares are fitted by
expectation-maximisation, and a language joins the document's set only if the
likelihood it adds outweighs a penalty that grows with the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import LOWER, blocks, column_bytes

UNKNOWN = "und"
TRIGRAMS = 32749
SMOOTHING = 0.5
PENALTY = 0.02
LANGUAGES_HELD = 32

_LETTERS = np.zeros(256, dtype=np.int64)
_LETTERS[ord("a") : ord("z") + 1] = np.arange(1, 27)
_LETTERS[0x80:] = 27 + np.arange(128)
_LETTERS = _LETTERS[LOWER]


def trigrams(texts: pa.Array) -> list[np.ndarray]:
    """Per text, the codes of its byte trigrams around a letter; case and other characters are levelled.

    Beyond either end of a text there is no letter, whatever its neighbours are.
    """
    data, offsets = column_bytes(texts)
    # The spare place at the end takes the bounds of empty texts.
    letters = np.append(_LETTERS[data], 0)
    before, after = np.roll(letters, 1), np.roll(letters, -1)
    before[offsets[:-1]] = 0
    after[offsets[1:] - 1] = 0
    codes = ((before * 155 + letters) * 155 + after) % TRIGRAMS
    codes[letters == 0] = -1
    parts = (codes[start:end] for start, end in zip(offsets[:-1], offsets[1:]))
    return [part[part >= 0] for part in parts]


def _has_letter(text: pa.Scalar) -> bool:
    """Whether a text has a letter of any script; bytes that are no valid text are none."""
    return any(map(str.isalpha, str(text.as_buffer(), "utf-8", "replace")))


def _counted(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if len(codes) < 512:
        return codes, np.ones(len(codes))
    counts = np.bincount(codes, minlength=TRIGRAMS)
    present = np.flatnonzero(counts)
    return present, counts[present].astype(float)


@dataclass
class LanguageModel:
    languages: list[str]
    chances: np.ndarray  # a row per trigram, a column per language

    def shares(self, codes: np.ndarray) -> list[tuple[str, float]]:
        """The document's languages and their shares, largest first."""
        present, counts = _counted(codes)
        chances, total = self.chances[present], counts.sum()
        alone = counts @ np.log(chances)
        chosen, shares = [int(alone.argmax())], np.ones(1)
        fit, penalty = alone.max(), PENALTY * total + 0.5 * np.log(total + 1)
        while len(chosen) < len(self.languages):
            # By concavity no mixture can gain more than this slope promises.
            slope = (counts / (chances[:, chosen] @ shares)) @ chances - total
            slope[chosen] = -np.inf
            if slope.max() <= penalty:
                break
            wider = [*chosen, int(slope.argmax())]
            mixed, likelihood = self._maximise(chances[:, wider], counts, np.append(shares * 0.9, 0.1))
            if likelihood - fit <= penalty:
                break
            chosen, shares, fit = wider, mixed, likelihood
        order = np.argsort(-shares, kind="stable")
        return [(self.languages[chosen[k]], float(shares[k])) for k in order]

    @staticmethod
    def _maximise(chances: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, float]:
        for _ in range(100):
            weights = chances * shares
            weights *= (counts / weights.sum(axis=1))[:, None]
            before, shares = shares, weights.sum(axis=0) / counts.sum()
            if np.abs(shares - before).max() < 1e-4:
                break
        return shares, float(counts @ np.log(chances @ shares))


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the trigrams of every document that names its language.

    The driver gets at most TRIGRAMS counts per language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                seen = np.flatnonzero(counts)
                columns = [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "trigram", "n"])
            held.clear()

        for batch in blocks(batches, "text"):
            for lang, codes in zip(batch.column("lang").to_pylist(), trigrams(batch.column("text"))):
                if lang not in held:
                    if len(held) >= LANGUAGES_HELD:
                        yield from flush()
                    held[lang] = np.zeros(TRIGRAMS, np.int64)
                held[lang] += np.bincount(codes, minlength=TRIGRAMS)
        yield from flush()

    texts = docs.selectExpr(f"`{text_col}` as text", f"`{lang_col}` as lang").where("lang is not null")
    counts = texts.mapInArrow(run, "lang string, trigram long, n long").groupBy("lang", "trigram").agg(F.sum("n").alias("n"))
    rows = counts.toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.full((TRIGRAMS, len(languages)), SMOOTHING)
    table[rows["trigram"], np.searchsorted(languages, rows["lang"])] += rows["n"]
    return LanguageModel(languages, table / table.sum(axis=0))


def detect(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Languages of every text: the id, `languages` and their `shares`, largest first.

    A text that is null or has no letter, or any text if no language was
    learned, has the single language "und" with share 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found = []
            for k, codes in enumerate(trigrams(batch.column("text"))):
                known = len(codes) and model.languages and _has_letter(batch.column("text")[k])
                found.append(model.shares(codes) if known else [(UNKNOWN, 0.0)])
            names = pa.array([[lang for lang, _ in doc] for doc in found], pa.list_(pa.string()))
            shares = pa.array([[share for _, share in doc] for doc in found], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), names, shares], ["id", "languages", "shares"])

    texts = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, languages array<string>, shares array<double>").withColumnRenamed("id", id_col)
