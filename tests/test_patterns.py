"""Frequent journey patterns against enumerating every sub-sequence."""

from collections import Counter
from itertools import combinations

import pytest

from conftest import data_dir
from touchcredit.operators import patterns
from touchcredit.plans import insights as I
from touchcredit.sources.readers import Inputs


def plain_patterns(journeys, percent):
    """Buyers and others per sub-sequence, from (journey, buyer, browsers)."""
    counts, total = {True: Counter(), False: Counter()}, Counter()
    for journey, buyer, n in journeys:
        total[buyer] += n
        for sub in {s for size in range(2, len(journey) + 1) for s in combinations(journey, size)}:
            counts[buyer][sub] += n
    both = counts[True] + counts[False]
    return {
        " > ".join(s): (len(s), counts[True][s], counts[False][s], *(counts[b][s] / total[b] if total[b] else None for b in (True, False)))
        for s, n in both.items() if 100 * n >= percent * sum(total.values())
    }


def found(rows):
    return {r.pattern: tuple(r)[1:] for r in rows.collect()}


def test_patterns_equal_all_subsequences(spark):
    journeys = [(list("abab"), True, 3), (list("ba"), False, 2), (["a"], False, 90), (list("cabba"), False, 1), (list("cc"), True, 4)]
    table = spark.createDataFrame(journeys, "journey array<string>, buyer boolean, browsers long")
    for percent in (1, 3, 5):
        assert found(patterns.frequent_patterns(table, percent)) == plain_patterns(journeys, percent)
    assert patterns.frequent_patterns(table.limit(0)).count() == 0
    assert all(r.buyer_share is None for r in patterns.frequent_patterns(table.where("not buyer")).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_query_equals_all_subsequences(spark, folder):
    journeys = [tuple(r) for r in patterns.browser_journeys(Inputs(spark, data_dir(folder)).web_events).collect()]
    rows = found(I.frequent_journey_patterns(spark, data_dir(folder)))
    short = [(j if len(j) < 14 else [], b, n) for j, b, n in journeys]
    long = sum(n for j, _, n in journeys if len(j) >= 14)
    want = plain_patterns(short, 1)
    # Journeys too long to enumerate may add to a count, by as many browsers at most.
    assert set(want) <= set(rows)
    for name, (length, buyers, others, *_) in rows.items():
        known = want.get(name, (length, 0, 0))
        assert 0 <= buyers + others - known[1] - known[2] <= long or name not in want
