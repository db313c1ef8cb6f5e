"""Channel lift: against a plain calculation, and on made-up browsers with a known effect."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duck
from conftest import data_dir
from touchcredit.operators import lift
from touchcredit.plans import insights as I

EVENTS = "select user_pseudo_id, event_timestamp, source, medium, event_name from web_events where event_timestamp is not null"


def plain_units(folder):
    """Channel, facts and buyer of every browser that came back, event by event."""
    browsers = defaultdict(list)
    for browser, *event in duck(data_dir(folder)).execute(EVENTS).fetchall():
        browsers[browser].append(event)
    units = []
    for events in browsers.values():
        events.sort(key=lambda e: (e[0], e[1] is None, e[1] or "", e[2] is None, e[2] or ""))
        sessions = [[events[0]]]
        for event in events[1:]:
            if (event[0] - sessions[-1][-1][0]).total_seconds() > 1800:
                sessions.append([])
            sessions[-1].append(event)
        first = sessions[0]
        if len(sessions) < 2 or any(e[3] == "purchase" for e in first):
            continue
        days = (sessions[1][0][0] - first[0][0]).total_seconds() / 86400
        facts = (math.log(len(first)), days, float(any(e[3] == "generate_lead" for e in first)))
        units.append((sessions[1][0][1:3], facts, any(e[3] == "purchase" for s in sessions[1:] for e in s)))
    return units


def plain_lift(units, strata=5):
    x = np.array([[1.0, *facts] for _, facts, _ in units])
    bought, found = np.array([b for *_, b in units]), {}
    for channel in {tuple(c) for c, *_ in units}:
        own = np.array([tuple(c) == channel for c, *_ in units])
        w, ridge = np.zeros(4), np.diag([0.0, 1, 1, 1])
        w[0] = math.log(own.mean() / (1 - own.mean()))
        for _ in range(200):
            p = 1 / (1 + np.exp(-x @ w))
            w = w + 0.5 * np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (own - p) - ridge @ w)
        p = np.round(1 / (1 + np.exp(-x @ w)), 12)
        stratum = strata * np.searchsorted(np.sort(p), p) // len(p)
        parts = [(own & (stratum == s), ~own & (stratum == s)) for s in range(strata)]
        parts = [(a, b) for a, b in parts if a.any() and b.any()]
        whole = sum(a.sum() for a, _ in parts)
        effect = sum(a.sum() / whole * (bought[a].mean() - bought[b].mean()) for a, b in parts)
        error = sum((a.sum() / whole) ** 2 * (bought[a].var() / a.sum() + bought[b].var() / b.sum()) for a, b in parts)
        found[channel] = (own.sum(), bought[own].sum(), bought[own].mean() - bought[~own].mean(), effect, math.sqrt(error))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_lift_equals_a_plain_calculation(spark, folder):
    want = plain_lift(plain_units(folder))
    rows = I.return_visit_lift(spark, data_dir(folder)).collect()
    assert {(r.source, r.medium) for r in rows} == set(want) and len(rows) == len(want)
    for r in rows:
        assert tuple(r)[2:] == pytest.approx(want[r.source, r.medium], abs=1e-7)


def test_known_effect_is_found_where_the_raw_difference_is_wrong(spark):
    # Made up: keen browsers buy 40 points more often and mostly return by email; email itself adds 10 points.
    keen, draw = F.col("id") % 2, F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000
    email = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(10)) < F.when(keen == 1, 8).otherwise(2)
    units = spark.range(60_000).select(
        F.when(email, "email").otherwise("search").alias("source"), F.lit(None).cast("string").alias("medium"),
        keen.cast("double").alias("keen"), (draw < 0.1 + 0.4 * keen + F.when(email, 0.1).otherwise(0)).alias("buyer"),
    )
    row = {r.source: r for r in lift.channel_lift(units, ["keen"]).collect()}["email"]
    assert row.raw_difference > 0.3
    assert abs(row.lift - 0.1) < 4 * row.std_error < 0.03


def test_no_comparison(spark):
    units = spark.createDataFrame([("a", "b", 1.0, True)] * 3, "source string, medium string, fact double, buyer boolean")
    assert [tuple(r) for r in lift.channel_lift(units, ["fact"]).collect()] == [("a", "b", 3, 3, None, None, None)]
    assert lift.channel_lift(units.limit(0), ["fact"]).count() == 0
