"""Audiences for ad platforms, named by the platform's own browser cookie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.frames import attach_totals
from ..functions.keys import micros_between, trimmed

QUOTE_EVENT = "generate_lead"
DAY_MICROS = 86_400_000_000


def abandoned_quotes(events: DataFrame, outcomes: DataFrame, days: int = 14) -> tuple[DataFrame, DataFrame]:
    """Cookies whose browsers asked for a quote in the last ``days`` days and never bought, and a count of the unreachable.

    The days end at the latest event. A cookie is left out once any of its
    browsers shows a quote that the CRM has sold, however long ago. The second
    table has one row: browsers with a recent quote, and those of them without
    a cookie. Events without a browser id belong to no browser.
    """
    known = events.where(F.col("user_pseudo_id").isNotNull())
    cookies = known.where(trimmed("fbp") != "").select("user_pseudo_id", "fbp").distinct()

    quoted = known.where((F.col("event_name") == QUOTE_EVENT) & F.col("quote_number_after_generated").isNotNull())
    dated = attach_totals(quoted, events.agg(F.max("event_timestamp").alias("__now")))
    recent = dated.where(micros_between("event_timestamp", "__now") <= days * DAY_MICROS)
    latest = recent.groupBy("user_pseudo_id").agg(
        F.max(F.struct("event_timestamp", "quote_number_after_generated")).alias("quote")
    )

    sold = outcomes.where("quote_id is not null and order_id is not null").select("quote_id").distinct()
    shown = known.select("user_pseudo_id", F.col("quote_number_after_generated").alias("quote_id")).where("quote_id is not null").distinct()
    buyers = shown.join(sold, "quote_id", "left_semi").select("user_pseudo_id").distinct()
    bought = cookies.join(buyers, "user_pseudo_id", "left_semi").select("fbp").distinct()

    audience = (
        cookies.join(latest, "user_pseudo_id")
        .groupBy("fbp")
        .agg(F.max("quote").alias("quote"))
        .join(bought, "fbp", "left_anti")
        .select("fbp", F.col("quote.quote_number_after_generated").alias("quote_id"), F.col("quote.event_timestamp").alias("quoted_at"))
    )
    reachable = cookies.select("user_pseudo_id").distinct().withColumn("reachable", F.lit(True))
    coverage = latest.join(reachable, "user_pseudo_id", "left").agg(
        F.count(F.lit(1)).alias("browsers_with_quote"), F.count_if(F.col("reachable").isNull()).alias("browsers_without_cookie")
    )
    return audience, coverage
