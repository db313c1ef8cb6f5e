"""What each document filter removes by itself and beside the others, in every order of application.

For a set S of filters, v(S) is the number of documents that fail one of them.
The set's potential P(S) follows from those of the sets with one filter less:
P(S) = (v(S) + sum of P(S without i)) / |S|. A filter's Shapley value, its mean
removal over all orders, is the potential of all filters minus the potential
without it (Hart and Mas-Colell). A step of an order is the difference between
the counts of two sets.

A corpus enters only as counts per part and set of failed filters, so all orders
together cost one pass over it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


def too_few_words(words: Column, least: int = 200) -> Column:
    return F.size(words) < least


def repetitive_words(words: Column, percent: int = 50) -> Column:
    """Less than `percent` of the words are different ones; false without words."""
    return F.size(F.array_distinct(words)) * 100 < F.size(words) * percent


def many_capitals(text: Column, percent: int = 3) -> Column:
    """More than `percent` of the characters are A to Z."""
    return F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.char_length(text) * percent


def has_markup(text: Column) -> Column:
    return text.rlike("[#$%&*|]")


def text_failures(
    docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents counted by part, failed filters and labels, for :func:`interactions`.

    Filters: A too few words, B repetitive words, C many capitals, D markup, E a
    copy of a text with a smaller id anywhere in the table. Counts: `documents`,
    `good` (quality 1) and `toxic` (toxic 1). Null texts and parts count as
    empty; a document without labels is neither good nor toxic. Of labels that
    repeat an id the largest counts, and a row that repeats an id and its text
    is a copy.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), text.alias("text"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
    )
    judged = read.select(
        "id", "part", F.sha2("text", 256).alias("content"),
        too_few_words(F.col("words")).alias("A"), repetitive_words(F.col("words")).alias("B"),
        many_capitals(F.col("text")).alias("C"), has_markup(F.col("text")).alias("D"),
    )
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("is_good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("is_toxic"),
    )
    alike = ["part", "A", "B", "C", "D", "is_good", "is_toxic"]
    groups = judged.join(marks, "id", "left").groupBy("content", *alike).agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    # A text's rows are combined before they meet, so however many copies it has, only a few rows do.
    original = F.col("first").eqNullSafe(F.min("first").over(Window.partitionBy("content"))).cast("long")
    split = groups.withColumn("original", original).select(
        *alike,
        F.inline(
            F.array(
                F.struct(F.lit(False).alias("E"), F.col("original").alias("documents")),
                F.struct(F.lit(True).alias("E"), (F.col("n") - F.col("original")).alias("documents")),
            )
        ),
    )
    good, toxic = (F.when(F.col(c), F.col("documents")).otherwise(0) for c in ("is_good", "is_toxic"))
    return (
        split.where("documents > 0")
        .groupBy("part", "A", "B", "C", "D", "E")
        .agg(F.sum("documents").alias("documents"), F.sum(good).alias("good"), F.sum(toxic).alias("toxic"))
    )


def removals(failing: np.ndarray) -> np.ndarray:
    """Per set of filters, what fails one of them at least, from what fails exactly each set."""
    sets = np.arange(len(failing))
    return np.array([failing[(sets & chosen) != 0].sum() for chosen in sets])


def shapley_totals(removed: np.ndarray) -> list[int]:
    """Per filter, what it removes summed over all orders, from the removals of every set.

    Potentials are kept as whole numbers, |S|! P(S), so the sums are exact.
    """
    filters = (len(removed) - 1).bit_length()
    potential = [0] * len(removed)
    for chosen in range(1, len(removed)):
        size = chosen.bit_count()
        smaller = sum(potential[chosen ^ 1 << i] for i in range(filters) if chosen >> i & 1)
        potential[chosen] = factorial(size - 1) * int(removed[chosen]) + smaller
    everything = len(removed) - 1
    return [potential[everything] - filters * potential[everything ^ 1 << i] for i in range(filters)]


def interactions(
    counts: DataFrame, filters: Sequence[str], part: str = "part", total: str = "documents", losses: Mapping[str, str] | None = None
) -> DataFrame:
    """One row per part, order of the filters and step.

    `counts` has a column `total` of documents, and a boolean column per filter that
    says whether they fail it. Columns: the part, filter_order, step (from 1), kept
    and removed (documents after and in this step), redundant (fail its filter but
    were removed earlier), unique_fails (fail its filter only), one column per entry
    of `losses` (the step's share of the counts in the column it names), and shapley
    (removed by its filter, summed over all orders). Names of filters are joined to
    filter_order. No counts give no rows; null counts as not failed.
    """
    names, losses = list(filters), dict(losses or {})
    failed = sum((F.coalesce(F.col(name), F.lit(False)).cast("int") * (1 << i) for i, name in enumerate(names)), F.lit(0))
    sums = {"_total": total, **losses}
    held = counts.groupBy(F.col(part).alias("_part"), failed.alias("_failed")).agg(*(F.sum(c).cast("long").alias(k) for k, c in sums.items()))

    def orders(rows: pd.DataFrame) -> pd.DataFrame:
        removed = {}
        for key in sums:
            failing = np.zeros(1 << len(names), np.int64)
            failing[rows["_failed"]] = rows[key].fillna(0)
            removed[key] = removals(failing)
        documents, everything = removed["_total"], (1 << len(names)) - 1
        shapley, present = shapley_totals(documents), int(rows["_total"].sum())
        out = []
        for order in permutations(range(len(names))):
            before = 0
            for step, i in enumerate(order, 1):
                after = before | 1 << i
                gone = documents[after] - documents[before]
                lost = [removed[key][after] - removed[key][before] for key in losses]
                unique = documents[everything] - documents[everything ^ 1 << i]
                text = "".join(names[k] for k in order)
                out.append((rows["_part"].iloc[0], text, step, present - documents[after], gone, documents[1 << i] - gone, unique, *lost, shapley[i]))
                before = after
        return pd.DataFrame(out, columns=columns)

    columns = [part, "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *losses, "shapley"]
    kinds = [held.schema["_part"].dataType.simpleString(), "string", "int", *["long"] * (len(columns) - 3)]
    return held.groupBy("_part").applyInPandas(orders, ", ".join(f"`{c}` {k}" for c, k in zip(columns, kinds)))
