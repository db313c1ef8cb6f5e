"""Document quality by regularised quadratic discriminant analysis.

Each document becomes a short vector of transformed statistics of its whole
text. Per class, labelled documents give a mean and a covariance, shrunk towards
a sphere so that it stays invertible; a score is the logistic of the difference
of the two Gaussian log-densities, computed from Cholesky factors kept in the
model. Sums over labelled rows are all that reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import column_types, map_batches, put_back, set_apart
from .text import blocks, words

STATISTICS = (
    "log_words",
    "log_word_bytes",
    "upper_case",
    "digits",
    "line_ends",
    "stops",
    "symbols",
    "bare_words",
    "repeated_neighbours",
    "distinct_words",
)
SHRINKAGE = 0.05

_LETTER, _UPPER, _DIGIT, _LINE, _STOP, _SYMBOL, _BLANK = range(7)
_KINDS = np.full(256, _LETTER, dtype=np.int64)
_KINDS[:128] = _SYMBOL
_KINDS[ord("a") : ord("z") + 1] = _LETTER
_KINDS[ord("A") : ord("Z") + 1] = _UPPER
_KINDS[ord("0") : ord("9") + 1] = _DIGIT
_KINDS[[ord(c) for c in ".,;:'\"-()?"]] = _STOP
_KINDS[[ord(c) for c in " \t\v\f\r"]] = _BLANK
_KINDS[ord("\n")] = _LINE


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Arcsine transform of a proportion, whose spread hardly depends on its mean; 0 for an empty whole."""
    return np.arcsin(np.sqrt(part / np.maximum(whole, 1)))


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text; null and empty texts give zeros."""
    found = words(texts)
    n_words = found.counts()
    lengths = np.asarray(pc.binary_length(texts).fill_null(0), np.int64)
    docs = np.arange(len(texts))
    kinds = np.bincount(np.repeat(docs * 7, lengths) + _KINDS[found.data], minlength=7 * len(texts)).reshape(-1, 7)
    letters = np.concatenate([[0], np.cumsum(_KINDS[found.data] <= _DIGIT)])
    of_doc = np.repeat(docs, n_words)
    bare = np.bincount(of_doc, letters[found.ends] == letters[found.starts], minlength=len(texts))
    again = (found.codes[1:] == found.codes[:-1]) & (of_doc[1:] == of_doc[:-1])
    repeated = np.bincount(of_doc[1:], again, minlength=len(texts))
    keys = np.sort((of_doc.astype(np.uint64) << np.uint64(44)) | (found.codes >> np.uint64(20)))
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[fresh] >> np.uint64(44)).astype(np.int64), minlength=len(texts))
    printed = lengths - kinds[:, _BLANK]
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(printed / np.maximum(n_words, 1)),
            _share(kinds[:, _UPPER], kinds[:, _UPPER] + kinds[:, _LETTER]),
            *(_share(kinds[:, kind], printed) for kind in (_DIGIT, _LINE, _STOP, _SYMBOL)),
            _share(bare, n_words),
            _share(repeated, n_words),
            np.log1p(distinct) / np.log1p(np.maximum(n_words, 1)),
        ]
    )


@dataclass
class QualityModel:
    """Per class: log prior less half the log determinant, mean, and inverse Cholesky factor; None without rows."""

    classes: list[tuple[float, np.ndarray, np.ndarray] | None]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1. With labels of one class only it is 0 or 1, without labels one half."""
        low, high = self.classes
        if low is None or high is None:
            return np.full(len(rows), 0.5 if low is high else float(low is None))
        densities = [base - 0.5 * np.square((rows - mean) @ factor.T).sum(axis=1) for base, mean, factor in self.classes]
        return 1 / (1 + np.exp(np.clip(densities[0] - densities[1], -500, 500)))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on every document that `labels` marks 0 or 1; other labels are passed over."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            rows = pa.FixedSizeListArray.from_arrays(pa.array(statistics(batch.column("text")).ravel()), len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("id"), rows.cast(pa.list_(pa.float64()))], ["id", "x"])

    texts = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
    marks = labels.selectExpr(f"`{id_col}` as id", f"cast(`{label_col}` as int) as label").where("label in (0, 1)")
    marked = map_batches(texts, run, f"id {texts.schema['id'].dataType.simpleString()}, x array<double>").join(marks, "id")
    n = len(STATISTICS)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    x = [F.col("x")[i] for i in range(n)]
    sums = marked.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array(*(F.sum(x[i]) for i in range(n))).alias("sums"),
        F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("products"),
    )
    found = {row["label"]: row for row in sums.collect()}
    total = sum(row["rows"] for row in found.values())
    classes: list[tuple[float, np.ndarray, np.ndarray] | None] = []
    for label in (0, 1):
        if label not in found:
            classes.append(None)
            continue
        row = found[label]
        mean, spread = np.array(row["sums"]) / row["rows"], np.zeros((n, n))
        for (i, j), product in zip(pairs, row["products"]):
            spread[i, j] = spread[j, i] = product / row["rows"] - mean[i] * mean[j]
        spread = (1 - SHRINKAGE) * spread + SHRINKAGE * max(np.trace(spread) / n, 1e-6) * np.eye(n)
        cholesky = np.linalg.cholesky(spread)
        base = np.log(row["rows"] / total) - np.log(np.diag(cholesky)).sum()
        classes.append((float(base), mean, np.linalg.inv(cholesky)))
    return QualityModel(classes)


def with_score(
    docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score", at_least: float | None = None
) -> DataFrame:
    """Add each document's score; with `at_least`, documents that score less are left out."""
    rows = set_apart(docs, text=text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            scores = model.score(statistics(batch.column("text")))
            out = pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], ["text", "rest", "score"])
            yield out if at_least is None else out.filter(pa.array(scores >= at_least))

    scored = map_batches(rows, run, f"{column_types(rows)}, score double")
    return put_back(scored, docs, {"score": score_col}, text=text_col)
