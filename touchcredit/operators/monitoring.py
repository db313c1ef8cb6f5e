"""Alerts for channels whose tracking broke.

A channel's daily event count is compared with what its own last weeks and the
weekday suggest. Each day adds evidence for an outage if the count is below
about half of that, and takes some away if it is above; an alert is a run of
days whose evidence is overwhelming. So one quiet day in a small channel says
little, and one better day within an outage does not end it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.frames import attach_totals
from ..functions.money import safe_ratio

CHANNEL = ["source", "medium"]
#: Days whose median makes a channel's level, and the least number of them.
HISTORY_DAYS, LEAST_DAYS = 28, 7
#: In an outage this share of events still arrives.
OUTAGE_SHARE = 0.2
#: Log-likelihood ratio from which a run of days is an alert.
EVIDENCE = 15.0


def daily_counts(events: DataFrame) -> DataFrame:
    """Events per channel and day, 0 on days without any between the table's first and last day."""
    counts = events.where(F.col("event_date").isNotNull()).groupBy(*CHANNEL, "event_date").agg(F.count(F.lit(1)).alias("events"))
    span = counts.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    channels = attach_totals(counts.select(*CHANNEL).distinct(), span)
    days = channels.select(*CHANNEL, F.explode(F.sequence("first", "last")).alias("event_date"), F.lit(0).cast("long").alias("events"))
    return counts.unionByName(days).groupBy(*CHANNEL, "event_date").agg(F.sum("events").alias("events"))


def expected_counts(daily: DataFrame) -> DataFrame:
    """Daily counts with ``expected``: the channel's recent level times the weekday's usual share of it.

    The level is the median of the days before, each freed of its weekday's
    share, so an outage shorter than two weeks hardly moves it. NULL while there
    is too little history.
    """
    weekday = Window.partitionBy(*CHANNEL, F.dayofweek("event_date"))
    channel = Window.partitionBy(*CHANNEL)
    before = channel.orderBy("event_date").rowsBetween(-HISTORY_DAYS, -1)
    usual = daily.withColumn("__usual", F.percentile("events", F.lit(0.5)).over(weekday))
    shares = usual.withColumn("__share", safe_ratio("__usual", F.avg("__usual").over(channel)))
    level = F.percentile(safe_ratio("events", "__share"), F.lit(0.5)).over(before)
    enough = F.count(F.lit(1)).over(before) >= LEAST_DAYS
    return shares.withColumn("expected", F.when(enough, level * F.col("__share"))).drop("__usual", "__share")


def outage_alerts(events: DataFrame) -> DataFrame:
    """One row per run of days on which a channel stayed far below its expected count.

    Evidence is the log-likelihood ratio of counts that fell to OUTAGE_SHARE
    against counts as expected. It is summed from the last day on which there was
    none, and an alert ends where the sum is highest. Two outages with fewer
    normal days between them than the first one lasted count as one.
    """
    by_day = Window.partitionBy(*CHANNEL).orderBy("event_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gain = F.col("events") * F.log(F.lit(OUTAGE_SHARE)) + F.col("expected") * (1 - OUTAGE_SHARE)
    total = expected_counts(daily_counts(events)).withColumn("__total", F.sum(F.coalesce(gain, F.lit(0.0))).over(so_far))
    low = F.least(F.min("__total").over(so_far), F.lit(0.0))
    days = total.withColumn("__evidence", F.col("__total") - low)
    days = days.withColumn("__run", F.count_if(F.col("__evidence") <= 0).over(so_far))

    run = Window.partitionBy(*CHANNEL, "__run")
    peak = F.max(F.when(F.col("__evidence") > 0, F.struct("__evidence", "event_date"))).over(run)
    alert = days.withColumn("__peak", peak).where(
        (F.col("__peak.__evidence") >= EVIDENCE) & (F.col("__evidence") > 0) & (F.col("event_date") <= F.col("__peak.event_date"))
    )
    return alert.groupBy(*CHANNEL, "__run").agg(
        F.min("event_date").alias("first_day"),
        F.max("event_date").alias("last_day"),
        F.sum("expected").alias("expected_events"),
        F.sum("events").alias("actual_events"),
    ).drop("__run")
