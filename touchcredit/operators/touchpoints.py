"""Numbered touchpoints: the shared input of every attribution model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import WEB_EVENT_COLUMNS
from .conversions import CONVERSION_KEYS, CONVERSION_LABELS, conversion_matches, won_conversions
from .matching import join_any_key
from .sequencing import bucket_of, number_in_order

# A touchpoint's place in its journey: time, then the conversion row's lead
# id, then the event's own columns in table order (all ascending, NULLs
# last). Rows equal in all of these are exact repeats and interchangeable.
TOUCH_ORDER = ["event_timestamp", "lead_id"] + [c for c in WEB_EVENT_COLUMNS if c != "event_timestamp"]


def touches_per_bucket(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Touchpoints of each conversion key and time bucket.

    Events are counted by their keys and bucket before they are matched, so the
    second match that numbering needs joins these few narrow rows.
    """
    keys = [event_key for _, event_key in CONVERSION_KEYS]
    timed = events.where(F.col("event_timestamp").isNotNull() & F.coalesce(*keys).isNotNull())
    counted = timed.groupBy(*keys, bucket_of("event_timestamp").alias("__bucket")).agg(F.count(F.lit(1)).alias("__n"))
    conversions = won_conversions(outcomes).select("conversion_key", *(key for key, _ in CONVERSION_KEYS))
    matched = join_any_key(conversions, counted, CONVERSION_KEYS, CONVERSION_LABELS)
    return matched.groupBy("conversion_key", "__bucket").agg(F.sum("__n").alias("__bucket_rows"))


def touchpoints(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every conversion's timed events, numbered 1..n per conversion key.

    Adds ``touchpoint_position`` and ``total_touchpoints`` (bigint).
    """
    timed = conversion_matches(events.where(F.col("event_timestamp").isNotNull()), outcomes, how="inner")
    counts = touches_per_bucket(events, outcomes)
    return number_in_order(timed, ["conversion_key"], "event_timestamp", TOUCH_ORDER, counts=counts)
