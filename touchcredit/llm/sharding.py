"""Rendezvous sharding: each record goes to the shard that scores highest for its key.

A shard's score is `-weight / ln(u)`, where `u` in (0, 1) is a hash of the key
and the shard number. A key's place depends on nothing else, so adding a shard
moves records only into it, and a shard's share follows its weight.

Null keys all hash alike and share one shard; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .rows import put_back, set_apart

SLOT_BUCKETS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard number, from 0, of a record key over shards with the given positive weights."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    scores = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        score = F.lit(-float(weight)) / F.ln((bits + 0.5) / float(1 << 53))
        scores.append(F.struct(score.alias("score"), F.lit(-shard).alias("shard")))
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return -best["shard"]


def number_slots(df: DataFrame, shard: str, key: str, slot: str = "slot", buckets: int = SLOT_BUCKETS) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard is cut into hash buckets of its keys. Rows are numbered within a
    bucket and shifted by the rows of the buckets before it, so no task holds a
    whole shard. The table of shifts has one row per shard and bucket, whatever
    the number of records, and is broadcast. Rows of equal key get neighbouring
    slots in an unspecified order.
    """
    rows = set_apart(df, shard=shard, key=key).withColumn("bucket", F.pmod(F.xxhash64("key", F.lit("slot")), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    shifts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    number = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("key")) - 1
    placed = rows.withColumn("number", number).join(F.broadcast(shifts), ["shard", "bucket"])
    return put_back(placed.withColumn("slot", F.col("shift") + F.col("number")), df, {"slot": slot}, shard=shard, key=key)
