"""Reach and overlap of channels over any days, from small daily summaries.

Each day and channel keeps a theta sketch of its users: a sample chosen by hash that
can be united and intersected with others. A question about a date range unites the
days' sketches and never goes back to the events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import user_key

#: Sketches hold 2^14 users and are exact below that; above, the standard error is 0.8 percent.
LG_USERS = 14


def daily_users(events: DataFrame) -> DataFrame:
    """Per event_date and channel: the number of `events` and a sketch of the `users`.

    Events without a source or medium count under NULL, so that a day's events add up.
    """
    return events.groupBy("event_date", "source", "medium").agg(
        F.count(F.lit(1)).alias("events"), F.theta_sketch_agg(F.xxhash64(user_key()), LG_USERS).alias("users")
    )


def months_between(first: dt.date, last: dt.date) -> dict[str, tuple[dt.date, dt.date]]:
    """First and last day of every calendar month from `first` to `last`, by name such as 2025-11."""
    found, day = {}, first.replace(day=1)
    while day <= last:
        after = (day + dt.timedelta(days=31)).replace(day=1)
        found[f"{day:%Y-%m}"] = (day, after - dt.timedelta(days=1))
        day = after
    return found


def channel_reach(daily: DataFrame, periods: Mapping[str, tuple[dt.date, dt.date]]) -> DataFrame:
    """Users that each pair of channels reached in each period, from `daily_users`.

    `periods` gives a first and last day by name. One row per period and unordered pair
    of channels with events in it, a channel with itself included: approx_either and
    approx_both. Channels without source or medium are left out.
    """
    inside = [F.when(F.col("event_date").between(F.lit(first), F.lit(last)), F.lit(name)) for name, (first, last) in periods.items()]
    known = daily.where("source is not null and medium is not null")
    named = known.select("source", "medium", "users", F.explode(F.array_compact(F.array(F.lit(None).cast("string"), *inside))).alias("period"))
    whole = named.groupBy("period", F.struct("source", "medium").alias("channel")).agg(F.theta_union_agg("users", LG_USERS).alias("users"))
    other = whole.select("period", F.col("channel").alias("channel_b"), F.col("users").alias("users_b"))
    pairs = whole.join(other, "period").where(F.col("channel") <= F.col("channel_b"))
    return pairs.select(
        "period",
        F.col("channel.source").alias("source_a"),
        F.col("channel.medium").alias("medium_a"),
        F.col("channel_b.source").alias("source_b"),
        F.col("channel_b.medium").alias("medium_b"),
        F.theta_sketch_estimate(F.theta_union("users", "users_b", LG_USERS)).alias("approx_either"),
        F.theta_sketch_estimate(F.theta_intersection("users", "users_b")).alias("approx_both"),
    )
