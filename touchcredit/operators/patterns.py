"""Channel sequences that many journeys share, found by pattern growth (PrefixSpan)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import channel_state
from ..functions.money import safe_ratio
from ..sources.store import cut_lineage
from .web import sessionize

ANY_LENGTH = 2**31 - 1


def browser_journeys(events: DataFrame) -> DataFrame:
    """How many browsers have each `journey`, the channels that began their sessions in order, and whether they bought.

    A buyer's journey ends with the session of its first purchase. A session needs half
    an hour of silence before it, so even a robot's journey stays short.
    """
    bought = events.where("event_name = 'purchase' and event_timestamp is not null")
    first = bought.groupBy("user_pseudo_id").agg(F.min("event_timestamp").alias("bought_at"))
    visits = sessionize(events).join(first, "user_pseudo_id", "left").where("bought_at is null or session_start <= bought_at")
    step = F.struct("session_start", channel_state("landing_source", "landing_medium").alias("channel"))
    journeys = visits.groupBy("user_pseudo_id").agg(
        F.transform(F.array_sort(F.collect_list(step)), lambda s: s["channel"]).alias("journey"), F.max("bought_at").isNotNull().alias("buyer")
    )
    return journeys.groupBy("journey", "buyer").agg(F.count(F.lit(1)).alias("browsers"))


def frequent_patterns(journeys: DataFrame, percent: int = 1) -> DataFrame:
    """Lists of two or more channels that at least `percent` of all browsers passed in that order, adjacent or not.

    Columns: pattern, length, buyers and others whose journey contains it, and these as
    shares of all buyers and all others, NULL if there are none. No journeys give no rows.
    """
    spark = journeys.sparkSession
    held = cut_lineage(journeys)
    size = held.agg(F.sum("browsers").alias("all"), F.sum(F.when(F.col("buyer"), F.col("browsers")).otherwise(0)).alias("buyers")).first()
    schema = "pattern string, length long, buyers long, others long, buyer_share double, other_share double"
    if not size["all"]:
        return spark.createDataFrame([], schema)
    each = held.select(F.transform("journey", lambda c: F.array(c)).alias("sequence"), F.explode(F.expr("sequence(1, browsers)")).alias("n"))
    # Just below the limit, so that rounding loses no pattern; the exact limit follows.
    miner = PrefixSpan(minSupport=percent / 100 * (1 - 1e-9), maxPatternLength=ANY_LENGTH)
    found = miner.findFrequentSequentialPatterns(each).where(F.size("sequence") > 1).where(F.col("freq") * 100 >= size["all"] * percent)
    # Each is shared by a fixed part of all browsers, so their number doesn't grow with the data.
    patterns = sorted(tuple(item[0] for item in row.sequence) for row in found.select("sequence").collect())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(patterns), 2), np.int64)
        for batch in batches:
            for journey, buyer, browsers in zip(*(column.to_pylist() for column in batch.columns)):
                for k, pattern in enumerate(patterns):
                    rest = iter(journey)
                    if all(channel in rest for channel in pattern):
                        counts[k, int(not buyer)] += browsers
        yield pa.RecordBatch.from_arrays([pa.array(range(len(patterns)), pa.int64()), *map(pa.array, counts.T)], ["k", "buyers", "others"])

    counts = held.select("journey", "buyer", "browsers").mapInArrow(count, "k long, buyers long, others long")
    names = spark.createDataFrame([(k, " > ".join(p), len(p)) for k, p in enumerate(patterns)], "k long, pattern string, length long")
    summed = counts.groupBy("k").agg(F.sum("buyers").alias("buyers"), F.sum("others").alias("others")).join(F.broadcast(names), "k")
    return summed.select(
        "pattern", "length", "buyers", "others",
        safe_ratio("buyers", F.lit(size["buyers"])).alias("buyer_share"), safe_ratio("others", F.lit(size["all"] - size["buyers"])).alias("other_share"),
    )
