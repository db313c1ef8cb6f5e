"""Purchases that a channel adds, from comparing similar browsers (propensity stratification).

Browsers that a channel brought back differ from the others in more than the
channel: keen visitors buy more and also come back in other ways. So the chance
of each channel is modelled from what a browser did before, browsers are put into
strata of about equal chance, and buyer rates are compared within strata only.

Everything about the browsers is summed up inside the tasks that hold them. What
reaches the driver has a few numbers per channel, whatever the number of browsers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import micros_between
from ..sources.store import cut_lineage
from .web import session_assignments, sessions_from

FACTS = ["log_events", "days_between", "led"]
STRATA = 5
NEWTON_STEPS = 50
DIGIT_BITS = 8


def return_visits(events: DataFrame) -> DataFrame:
    """Browsers that came back before buying: the channel of their second session, FACTS of the first, and `buyer`."""
    timed = events.where(F.col("event_timestamp").isNotNull())

    def times(name: str, pick) -> F.Column:
        return pick(F.when(F.col("event_name") == name, F.col("event_timestamp")))

    actions = timed.groupBy("user_pseudo_id").agg(
        times("purchase", F.min).alias("first_purchase"),
        times("purchase", F.max).alias("last_purchase"),
        times("generate_lead", F.min).alias("first_lead"),
    )
    session = F.struct("session_start", "session_end", "events", "landing_source", "landing_medium")
    visits = sessions_from(session_assignments(events)).where("session_no <= 2").groupBy("user_pseudo_id").agg(
        F.max(F.when(F.col("session_no") == 1, session)).alias("first"), F.max(F.when(F.col("session_no") == 2, session)).alias("second")
    )
    came_back = visits.where("second is not null").join(actions, "user_pseudo_id")
    return came_back.where("first_purchase is null or first_purchase > first.session_end").select(
        F.col("second.landing_source").alias("source"),
        F.col("second.landing_medium").alias("medium"),
        F.ln(F.col("first.events").cast("double")).alias("log_events"),
        (micros_between(F.col("first.session_start"), F.col("second.session_start")) / F.lit(8.64e10)).alias("days_between"),
        F.coalesce(F.col("first_lead") <= F.col("first.session_end"), F.lit(False)).cast("double").alias("led"),
        F.col("last_purchase").isNotNull().alias("buyer"),
    )


def _summed(units: DataFrame, facts: list[str], measure: Callable) -> np.ndarray:
    """Sum over all units the flat array that `measure(facts, channel numbers, buyers)` gives for a batch of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = np.stack([np.ones(batch.num_rows), *(batch.column(f).to_numpy() for f in facts)])
            total = total + measure(x, batch.column("channel").to_numpy(), batch.column("buyer").to_numpy(zero_copy_only=False))
        if not np.isscalar(total):
            places = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places].astype(float))], ["place", "value"])

    found = units.select(*facts, "channel", "buyer").mapInArrow(run, "place long, value double")
    rows = found.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    size = measure(np.ones((len(facts) + 1, 0)), np.zeros(0, np.int64), np.zeros(0, bool)).size
    total = np.zeros(size)
    total[rows.column("place").to_numpy()] = rows.column("value").to_numpy()
    return total


def _chances(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per unit and channel, the modelled chance; equal facts give exactly equal chances."""
    score = sum(x[k][:, None] * weights[None, :, k] for k in range(len(x)))
    return 1 / (1 + np.exp(-score))


def fit_chances(units: DataFrame, facts: list[str], sizes: np.ndarray) -> np.ndarray:
    """Intercept and slopes of a logistic regression per channel, all fitted in the same passes by Newton's method.

    Maximises the log-likelihood less half the sum of squared slopes.
    """
    channels, n = len(sizes), len(facts) + 1
    penalty = np.diag([0.0] + [1.0] * (n - 1))
    share = np.clip(sizes / sizes.sum(), 1e-12, 1 - 1e-12)
    weights = np.zeros((channels, n))
    weights[:, 0] = np.log(share / (1 - share))

    def likelihood_and_slopes(weights: np.ndarray) -> Callable:
        def measure(x: np.ndarray, channel: np.ndarray, _: np.ndarray) -> np.ndarray:
            score = sum(x[k][:, None] * weights[None, :, k] for k in range(n))
            p, own = 1 / (1 + np.exp(-score)), channel[:, None] == np.arange(channels)
            likelihood = -np.logaddexp(0, np.where(own, -score, score)).sum(axis=0)
            gradient = (own - p).T @ x.T
            curvature = np.einsum("uc,ku,lu->ckl", p * (1 - p), x, x)
            return np.concatenate([likelihood, gradient.ravel(), curvature.ravel()])

        return measure

    step, best = np.zeros_like(weights), np.full(channels, -np.inf)
    for _ in range(NEWTON_STEPS):
        tried = weights + step
        likelihood, gradient, curvature = np.split(_summed(units, facts, likelihood_and_slopes(tried)), [channels, channels * (1 + n)])
        value = likelihood - (tried[:, 1:] ** 2).sum(axis=1) / 2
        worse = value < best - 1e-9 * np.abs(best)
        # A step that went too far is halved; the others go on from where they are.
        weights = np.where(worse[:, None], weights, tried)
        best = np.where(worse, best, value)
        slope = gradient.reshape(channels, n) - tried @ penalty
        bend = curvature.reshape(channels, n, n) + penalty + 1e-12 * np.eye(n)
        step = np.where(worse[:, None], step / 2, np.linalg.solve(bend, slope[:, :, None])[:, :, 0])
        if np.abs(step).max() < 1e-10:
            break
    return weights


def _borders(units: DataFrame, facts: list[str], weights: np.ndarray, strata: int) -> np.ndarray:
    """Per channel, the chances that end each stratum but the last, exactly.

    They are order statistics, found digit by digit: each pass counts the units
    that agree with a border so far by the next few bits of their chance.
    """
    channels, total = len(weights), int(units.count())
    ranks = np.array([-(-k * total // strata) - 1 for k in range(1, strata)])
    left = np.tile(ranks, (channels, 1))
    found = np.zeros((channels, strata - 1), np.int64)
    digits = 1 << DIGIT_BITS
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):

        def by_digit(x: np.ndarray, *_: np.ndarray, found: np.ndarray = found, shift: int = shift) -> np.ndarray:
            bits = np.ascontiguousarray(_chances(x, weights)).view(np.int64).reshape(-1, channels)
            counts = np.zeros((channels, strata - 1, digits))
            for c in range(channels):
                for k in range(strata - 1):
                    above = shift + DIGIT_BITS
                    same = bits[:, c] if above == 64 else bits[bits[:, c] >> above == found[c, k] >> above, c]
                    counts[c, k] = np.bincount((same >> shift) & (digits - 1), minlength=digits)
            return counts.ravel()

        upto = np.cumsum(_summed(units, facts, by_digit).reshape(channels, strata - 1, digits), axis=2)
        digit = (upto <= left[:, :, None]).sum(axis=2)
        before = np.take_along_axis(upto, np.maximum(digit - 1, 0)[:, :, None], axis=2)[:, :, 0]
        left = left - np.where(digit > 0, before, 0).astype(np.int64)
        found = found | digit.astype(np.int64) << shift
    return found.view(np.float64)


def channel_lift(units: DataFrame, facts: list[str], strata: int = STRATA) -> DataFrame:
    """How much more often browsers of a channel buy than similar browsers of the others.

    `units` has source, medium, the numeric `facts` and the boolean buyer. One row per
    channel, NULL being a value: browsers, buyers, raw_difference of buyer rates, lift
    (the difference within strata, weighted by the channel's browsers) and its
    std_error. Strata in which one side is missing don't count; without any comparison
    the figures are NULL. No units give no rows.
    """
    spark = units.sparkSession
    rows = units.groupBy("source", "medium").agg(F.count(F.lit(1)).alias("n")).orderBy("source", "medium").collect()
    names = spark.createDataFrame([(r.source, r.medium, k) for k, r in enumerate(rows)], "_source string, _medium string, channel long")
    schema = "source string, medium string, browsers long, buyers long, raw_difference double, lift double, std_error double"
    if not rows:
        return spark.createDataFrame([], schema)
    same = F.col("source").eqNullSafe(F.col("_source")) & F.col("medium").eqNullSafe(F.col("_medium"))
    held = cut_lineage(units.join(F.broadcast(names), same).select(*facts, "channel", "buyer"))
    weights = fit_chances(held, facts, np.array([r.n for r in rows], float))
    borders = _borders(held, facts, weights, strata)
    channels = len(rows)

    def by_stratum(x: np.ndarray, channel: np.ndarray, buyer: np.ndarray) -> np.ndarray:
        chances = _chances(x, weights)
        counts = np.zeros((channels, strata, 2, 2))
        for c in range(channels):
            stratum = np.searchsorted(borders[c], chances[:, c], side="left")
            np.add.at(counts[c], (stratum, (channel == c).astype(int), buyer.astype(int)), 1)
        return counts.ravel()

    counts = _summed(held, facts, by_stratum).reshape(channels, strata, 2, 2)
    return spark.createDataFrame([(r.source, r.medium, *_differences(c)) for r, c in zip(rows, counts)], schema)


def _differences(counts: np.ndarray) -> tuple[int, int, float | None, float | None, float | None]:
    """Browsers, buyers, raw difference, lift and its error from counts by stratum, side (own last) and buyer."""
    size, bought = counts.sum(axis=2), counts[:, :, 1]
    (others, own), (other_buyers, own_buyers) = size.sum(axis=0), bought.sum(axis=0)
    raw = own_buyers / own - other_buyers / others if others else None
    both = (size > 0).all(axis=1)
    if not both.any():
        return int(own), int(own_buyers), raw and float(raw), None, None
    rate, weight = bought[both] / size[both], size[both, 1] / size[both, 1].sum()
    spread = (rate * (1 - rate) / size[both]).sum(axis=1)
    lift = (weight * (rate[:, 1] - rate[:, 0])).sum()
    return int(own), int(own_buyers), float(raw), float(lift), float(np.sqrt((weight**2 * spread).sum()))
