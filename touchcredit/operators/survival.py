"""How the share of leads that became sales grows with their age (Kaplan-Meier).

A young open lead may still be sold, so it counts only for the ages it has reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.frames import attach_totals
from ..functions.keys import micros_between, order_key
from .conversions import is_conversion

DAY_MICROS = 86_400_000_000
TWO_SIDED_95 = 1.96


def lead_ages(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each lead once: the channel of its form event, whether it was sold, and its age in days then or at the end of the data."""
    latest = outcomes.agg(F.greatest(F.max("created_at"), F.max("sale_at")).alias("latest"))
    forms = events.where((F.col("event_name") == "generate_lead") & F.col("quote_number_after_generated").isNotNull())
    channel = F.min_by(F.struct("source", "medium"), order_key(["event_timestamp", "source", "medium"]))
    origin = forms.groupBy(F.col("quote_number_after_generated").alias("quote_id")).agg(channel.alias("channel"))
    sold = F.coalesce(is_conversion() & F.col("sale_at").isNotNull(), F.lit(False))
    leads = attach_totals(outcomes.dropDuplicates(["lead_id"]).withColumn("is_sold", sold), latest).join(origin, "quote_id", "left")
    until = F.when(F.col("is_sold"), F.col("sale_at")).otherwise(F.col("latest"))
    age = F.greatest(F.floor(micros_between(F.col("created_at"), until) / F.lit(DAY_MICROS)), F.lit(0)).cast("long")
    return leads.select(F.col("channel.source").alias("source"), F.col("channel.medium").alias("medium"), "is_sold", age.alias("age_days"))


def sold_by_age(ages: DataFrame) -> DataFrame:
    """Per channel and age with sales: leads at risk, sales, and the share sold by then with its 95 percent range.

    Leads are counted per day of age first, so the windows see a row per channel and day however many leads there are.
    """
    channel = Window.partitionBy("source", "medium")
    counts = ages.groupBy("source", "medium", "age_days").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_sold").alias("sold"))
    at_risk = F.sum("n").over(channel.orderBy(F.col("age_days").desc()))
    so_far, left = channel.orderBy("age_days"), F.col("at_risk") - F.col("sold")
    known = counts.withColumn("at_risk", at_risk).select(
        "source", "medium", "age_days", "at_risk", "sold",
        F.product(left / F.col("at_risk")).over(so_far).alias("open"),
        F.sum(F.when(left > 0, F.col("sold") / (F.col("at_risk") * left))).over(so_far).alias("spread"),
    )
    share, error = 1 - F.col("open"), F.coalesce(TWO_SIDED_95 * F.col("open") * F.sqrt("spread"), F.lit(0.0))
    return known.where("sold > 0").select(
        "source", "medium", "age_days", "at_risk", "sold", share.alias("share_sold"),
        F.greatest(share - error, F.lit(0.0)).alias("lower"), F.least(share + error, F.lit(1.0)).alias("upper"),
    )
