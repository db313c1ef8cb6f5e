"""Per-channel comparison of the five models, channel roles and report rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import money_text, money_total, round2, sum_units, units_round, units_to_double
from .models import CREDIT_COLUMNS, MODELS

CHANNEL = ["source", "medium"]

ROLE_DISCOVERY = "Discovery / demand generation"
ROLE_CLOSER = "Conversion capture / late-stage intent"
ROLE_ASSIST = "Consistent journey participant / assist channel"
ROLE_MIXED = "Mixed or unclear role"

DIRECTION_LATER = "stronger later in journey"
DIRECTION_EARLIER = "stronger earlier in journey"
DIRECTION_BALANCED = "balanced between first and last touch"

COMPARISON_COLUMNS = [
    "source",
    "medium",
    "first_touch_revenue",
    "last_touch_revenue",
    "linear_revenue",
    "position_based_revenue",
    "time_decay_revenue",
    "max_model_revenue",
    "min_model_revenue",
    "model_spread",
    "likely_channel_role",
]


def channel_role(first: Column, last: Column, lin: Column, decay: Column, assist_ratio: float = 0.8) -> Column:
    """The first rule that holds, over unrounded channel sums."""
    r = F.lit(float(assist_ratio))
    return (
        F.when((first > last) & (first > decay), F.lit(ROLE_DISCOVERY))
        .when((last > first) & (decay >= lin), F.lit(ROLE_CLOSER))
        .when((lin >= first * r) & (lin >= last * r), F.lit(ROLE_ASSIST))
        .otherwise(F.lit(ROLE_MIXED))
    )


def journey_direction(first: Column, last: Column) -> Column:
    return (
        F.when(last > first, F.lit(DIRECTION_LATER))
        .when(first > last, F.lit(DIRECTION_EARLIER))
        .otherwise(F.lit(DIRECTION_BALANCED))
    )


def compare_models(credits: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Five exact credit sums per channel, rounded, with spread and role.

    One aggregation replaces one table per model joined back together; a NULL
    source or medium stays one group. Role, max, min and spread use the
    unrounded sums; each output figure is then rounded to cents.
    """
    group_cols = group_cols or CHANNEL
    # Each sum is exact, then taken as its nearest double: comparisons and
    # the spread then see the same values a correctly rounded sum gives.
    sums = credits.groupBy(*group_cols).agg(
        *[units_to_double(sum_units(CREDIT_COLUMNS[m])).alias(f"__{m}") for m in MODELS]
    )
    raw = [F.col(f"__{m}") for m in MODELS]
    hi, lo = F.greatest(*raw), F.least(*raw)
    return sums.select(
        *group_cols,
        *[round2(F.col(f"__{m}")).alias(CREDIT_COLUMNS[m]) for m in MODELS],
        round2(hi).alias("max_model_revenue"),
        round2(lo).alias("min_model_revenue"),
        round2(hi - lo).alias("model_spread"),
        channel_role(F.col("__first_touch"), F.col("__last_touch"), F.col("__linear"), F.col("__time_decay")).alias(
            "likely_channel_role"
        ),
    )


def credit_totals(credits: DataFrame, credit_cols: list[str]) -> DataFrame:
    """Total credit over all touchpoints, exact and rounded to cents."""
    return credits.agg(*(money_total(name).alias(name) for name in credit_cols))


def channel_revenue(credits: DataFrame, credit_cols: list[str]) -> DataFrame:
    """Credit per channel, rounded to cents."""
    return credits.groupBy(*CHANNEL).agg(*(money_total(name).alias(name) for name in credit_cols))


def channel_revenue_by_model(credits: DataFrame) -> DataFrame:
    """One row per (model, channel) with a touchpoint; zero rows kept."""
    sums = credits.groupBy(*CHANNEL).agg(*[sum_units(CREDIT_COLUMNS[m]).alias(m) for m in MODELS])
    stacked = F.stack(F.lit(len(MODELS)), *[x for m in MODELS for x in (F.lit(m), F.col(m))])
    return sums.select(*CHANNEL, stacked.alias("model", "__sum")).select(
        "model", *CHANNEL, units_round(F.col("__sum")).alias("revenue")
    )


def model_totals(comparison: DataFrame) -> DataFrame:
    """Each model's total over the already rounded channel figures."""
    sums = comparison.agg(*[sum_units(CREDIT_COLUMNS[m]).alias(m) for m in MODELS])
    stacked = F.stack(F.lit(len(MODELS)), *[x for m in MODELS for x in (F.lit(m), F.col(m))])
    return sums.select(stacked.alias("model", "__sum")).select("model", units_round(F.col("__sum")).alias("total_revenue"))


def with_direction(comparison: DataFrame) -> DataFrame:
    first, last = F.col("first_touch_revenue"), F.col("last_touch_revenue")
    return comparison.withColumn("first_to_last_delta", round2(last - first)).withColumn(
        "journey_direction", journey_direction(first, last)
    )


def channel_report(comparison: DataFrame, sensitivity_threshold: float = 5000.0) -> DataFrame:
    """Report rows: label, role, money text, direction and a sensitivity flag."""
    c = with_direction(comparison)
    return c.select(
        "source",
        "medium",
        F.concat(F.col("source"), F.lit(" / "), F.col("medium")).alias("channel_label"),
        "likely_channel_role",
        money_text("first_touch_revenue").alias("first_text"),
        money_text("last_touch_revenue").alias("last_text"),
        money_text("linear_revenue").alias("linear_text"),
        money_text("position_based_revenue").alias("position_text"),
        money_text("time_decay_revenue").alias("decay_text"),
        money_text("model_spread").alias("spread_text"),
        "first_to_last_delta",
        "journey_direction",
        (F.col("model_spread") > F.lit(sensitivity_threshold)).alias("model_sensitive"),
    )


def _extreme_struct(c: DataFrame, largest: bool) -> Column:
    spread = F.col("model_spread")
    key = F.struct(
        (-spread if largest else spread).alias("s"),
        F.col("source").isNull().alias("sn"),
        F.col("source").alias("sv"),
        F.col("medium").isNull().alias("mn"),
        F.col("medium").alias("mv"),
    )
    return F.min_by(F.struct(*[F.col(x) for x in c.columns]), key)


def sensitivity_extremes_record(comparison: DataFrame) -> DataFrame:
    """One row with ``most`` and ``least`` structs: largest and smallest spread.

    Ties go to the smaller source, then medium (NULLs last). Both are NULL when
    there is no channel. Computed as one global partial aggregate.
    """
    c = with_direction(comparison)
    return c.agg(_extreme_struct(c, True).alias("most"), _extreme_struct(c, False).alias("least"))


def sensitivity_extremes(comparison: DataFrame) -> DataFrame:
    rec = sensitivity_extremes_record(comparison)
    rows = F.stack(
        F.lit(2),
        F.lit("most_sensitive"), F.col("most"),
        F.lit("most_stable"), F.col("least"),
    )
    return rec.select(rows.alias("extreme", "ch")).select(
        "extreme",
        F.col("ch.source").alias("source"),
        F.col("ch.medium").alias("medium"),
        F.col("ch.model_spread").alias("model_spread"),
    )
