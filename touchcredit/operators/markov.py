"""Channel removal effects from a first-order Markov chain over browser journeys.

Transition counts between channel states (with ``(start)``, ``(conversion)``
and ``(exit)``) are aggregated in Spark over every browser's event sequence.
What is left is one row per pair of channels that follow each other. These rows
go to the tasks, and each task finds the chain's chance of a conversion with
some of the channels taken out, by iterating over the pairs until nothing
changes. There is no matrix of all channels against all, and no limit to their
number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.frames import attach_totals
from ..functions.money import sum_units, units_to_double
from .web import channel_transitions

START, CONVERSION, EXIT = "(start)", "(conversion)", "(exit)"
TOLERANCE = 1e-14


def conversion_chance(source: np.ndarray, target: np.ndarray, chance: np.ndarray, at_once: np.ndarray, removed: int = -1) -> float:
    """Chance that a journey from state 0 converts if every path through ``removed`` fails.

    ``chance`` has the probability of each step from ``source`` to ``target``,
    ``at_once`` each state's probability to convert next.
    """
    reached = np.zeros(len(at_once))
    while True:
        new = at_once + np.bincount(source, chance * reached[target], minlength=len(at_once))
        if removed >= 0:
            new[removed] = 0.0
        if np.abs(new - reached).max() <= TOLERANCE:
            return float(new[0])
        reached = new


def removal_effects(transitions: DataFrame) -> DataFrame:
    """``(channel, removal_effect)``: the share of conversions lost without the channel."""
    rows = transitions.select("from_state", "to_state", F.col("transitions").cast("double")).toArrow()
    before, after, counts = (np.asarray(column) for column in rows.columns)
    names = [START, *sorted((set(before) | set(after)) - {START, CONVERSION, EXIT})]
    place = {name: k for k, name in enumerate(names)}
    source = np.array([place[name] for name in before], np.int64)
    chance = counts / np.bincount(source, counts, minlength=len(names))[source]
    converts, inner = after == CONVERSION, np.array([name in place for name in after], bool)
    at_once = np.bincount(source[converts], chance[converts], minlength=len(names))
    target = np.array([place[name] for name in after[inner]], np.int64)
    chain = (source[inner], target, chance[inner], at_once)
    base = conversion_chance(*chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = [conversion_chance(*chain, removed=k) for k in batch.column("place").to_pylist()]
            effects = [max(0.0, 1.0 - chance / base) if base > 0 else 0.0 for chance in left]
            yield pa.RecordBatch.from_arrays([batch.column("channel"), pa.array(effects, pa.float64())], ["channel", "removal_effect"])

    spark = transitions.sparkSession
    channels = spark.createDataFrame(list(enumerate(names))[1:], "place long, channel string")
    return channels.mapInArrow(run, "channel string, removal_effect double")


def markov_removal_effects(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Removal effect, credit share and revenue per channel state."""
    effects = removal_effects(channel_transitions(events))
    revenue = conversions.agg(F.coalesce(units_to_double(sum_units("revenue")), F.lit(0.0)).alias("revenue"))
    total = effects.agg(F.sum("removal_effect").alias("total"))
    share = F.when(F.col("total") > 0, F.col("removal_effect") / F.col("total")).otherwise(0.0)
    shared = attach_totals(attach_totals(effects, total), revenue).withColumn("share", share)
    credit = (F.round(F.col("share") * F.col("revenue") * 100) / 100).alias("markov_revenue")
    return shared.select("channel", "removal_effect", "share", credit)
