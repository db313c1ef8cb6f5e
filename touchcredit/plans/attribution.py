"""Attribution queries: stitching, audits, journeys, models and comparison.

Every function takes a session and the folder holding the input tables and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import money_total, sum_units, units_round
from ..operators import audits, channels, journeys
from ..operators.conversions import STITCHED_COLUMNS, conversion_matches, stitch_events, won_conversions
from ..operators.models import CREDIT_COLUMNS, MODELS, with_all_credits
from ..operators.touchpoints import touchpoints
from ..sources.readers import Inputs
from ..functions.frames import attach_totals

TOUCH_COLUMNS = ["conversion_key", "order_id", "revenue", "event_timestamp", "source", "medium", "event_name"]


# ---------------------------------------------------------------- building blocks
def stitched(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return stitch_events(inp.web_events, inp.crm_outcomes)


def credits_from(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Numbered touchpoints with all five credits; one row per touchpoint."""
    return with_all_credits(touchpoints(events, outcomes))


def credits(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return credits_from(inp.web_events, inp.crm_outcomes)


def journeys_from(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    return journeys.conversion_journeys(conversion_matches(events, outcomes, how="left"))


def comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.compare_models(credits(spark, data_dir)).select(*channels.COMPARISON_COLUMNS)


# ---------------------------------------------------------------- stitching and audits
def stitch_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitched table: every event linked to every CRM outcome sharing a key."""
    return stitched(spark, data_dir).select(*STITCHED_COLUMNS)


def match_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.match_counts(stitched(spark, data_dir))


def describe_stitched_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.describe_schema(stitched(spark, data_dir).select(*STITCHED_COLUMNS))


def stitched_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` stitched rows for a human check."""
    return stitched(spark, data_dir).select(*STITCHED_COLUMNS).limit(n)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    ev, oc = inp.web_events, inp.crm_outcomes
    return audits.row_counts({"web_events": ev, "crm_outcomes": oc, "stitched_events": stitch_events(ev, oc)})


def outcome_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.outcome_summary(Inputs(spark, data_dir).crm_outcomes)


def conversion_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.conversion_totals(Inputs(spark, data_dir).crm_outcomes)


def stitched_won_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.stitched_won_totals(stitched(spark, data_dir))


def match_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.match_summary(stitched(spark, data_dir))


def duplicated_stitched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicated_orders(stitched(spark, data_dir), 20)


def stitched_identity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.identity_counts(stitched(spark, data_dir))


def validation_report(stitched_events: DataFrame) -> dict[str, DataFrame]:
    return {
        "schema": audits.describe_schema(stitched_events),
        "sample": stitched_events.limit(10),
        "by_event": audits.match_by_event(stitched_events),
    }


def backend_truth_report(inp: Inputs, s: DataFrame) -> dict[str, DataFrame]:
    return {
        "totals": audits.backend_truth(inp.crm_outcomes, s),
        "row_counts": audits.row_counts({"web_events": inp.web_events, "crm_outcomes": inp.crm_outcomes, "stitched_events": s}),
        "status_summary": audits.outcome_summary(inp.crm_outcomes),
        "match_summary": audits.match_summary(s),
        "duplicated_orders": audits.duplicated_orders(s, 20),
    }


def join_quality_report(inp: Inputs, s: DataFrame) -> dict[str, DataFrame]:
    return {
        "duplicated_outcomes": audits.duplicated_outcomes(s, 25),
        "row_counts": audits.row_counts({"web_events": inp.web_events, "crm_outcomes": inp.crm_outcomes, "stitched_events": s}),
        "identity_counts": audits.identity_counts(s),
        "match_summary": audits.match_summary(s),
    }


def join_fanout_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return audits.fanout_keys(inp.web_events, stitch_events(inp.web_events, inp.crm_outcomes), 20)


# ---------------------------------------------------------------- conversions and journeys
def won_conversions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    conv = won_conversions(Inputs(spark, data_dir).crm_outcomes)
    return conv.select("conversion_key", "backend_user_id", "quote_id", "order_id", "status", "revenue")


def conversion_touch_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    m = conversion_matches(inp.web_events, inp.crm_outcomes, how="left")
    return m.select(
        "conversion_key", "backend_user_id", "quote_id", "order_id", "revenue",
        "event_timestamp", "source", "medium", "event_name", "gclid", "fbclid", "match_quality",
    )


def sequenced_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    t = touchpoints(inp.web_events, inp.crm_outcomes)
    return t.select(
        "conversion_key", "lead_id", "revenue", "event_timestamp", "source", "medium", "event_name",
        "touchpoint_position", "total_touchpoints",
    )


def conversion_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return journeys_from(inp.web_events, inp.crm_outcomes)


def journey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.journey_summary(conversion_journeys(spark, data_dir))


def top_revenue_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten journeys of highest revenue.

    A journey's revenue comes from the CRM alone, so the ten keys are picked
    first and only their events are matched and put into paths.
    """
    inp = Inputs(spark, data_dir)
    revenue = won_conversions(inp.crm_outcomes).groupBy("conversion_key").agg(F.max("revenue").alias("conversion_revenue"))
    keys = journeys.top_journeys(revenue, 10).select(F.col("conversion_key").alias("order_id"))
    sales = inp.crm_outcomes.join(F.broadcast(keys), "order_id", "left_semi")
    return journeys.top_journeys(journeys_from(inp.web_events, sales), 10).select(
        "conversion_key", "conversion_revenue", "touchpoint_count", "first_touch_time", "last_touch_time", "journey_path"
    )


def untouched_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.untouched_conversions(conversion_journeys(spark, data_dir))


_STITCH_TIE_ORDER = [c for c in STITCHED_COLUMNS if c != "event_timestamp"]


def journeys_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived variant: one journey per stitched user; merges repeat purchases."""
    won = audits.stitched_won(stitched(spark, data_dir).select(*STITCHED_COLUMNS))
    j = journeys.stitched_journeys(won, "stitched_user_key", ["event_timestamp"] + _STITCH_TIE_ORDER)
    return j.select(
        "stitched_user_key", "conversion_revenue", "order_id", "first_touch_time", "last_touch_time",
        "touchpoint_count", "journey_path",
    )


def journeys_by_fallback_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived variant keyed by order, else quote, else user: one sale can split over keys."""
    won = audits.stitched_won(stitched(spark, data_dir).select(*STITCHED_COLUMNS)).withColumn(
        "conversion_key", F.coalesce("order_id", "quote_id", "stitched_user_key")
    )
    j = journeys.stitched_journeys(won, "conversion_key", ["event_timestamp"] + _STITCH_TIE_ORDER)
    return j.select(
        "conversion_key", "stitched_user_key", "conversion_revenue", "order_id", "quote_id",
        "first_touch_time", "last_touch_time", "touchpoint_count", "journey_path",
    )


# ---------------------------------------------------------------- per-touch credit tables
def credit_tables(all_credits: DataFrame) -> dict[str, DataFrame]:
    """The four stored per-touch credit tables, cut from one credit pass."""
    return {
        "touchpoint_attribution": all_credits.select(*TOUCH_COLUMNS, "first_touch_revenue", "last_touch_revenue"),
        "linear_attribution": all_credits.select(
            *TOUCH_COLUMNS, F.col("total_touchpoints").alias("touchpoint_count"),
            F.col("linear_revenue").alias("linear_attribution_revenue"),
        ),
        "position_based_attribution": all_credits.select(
            *TOUCH_COLUMNS, "touchpoint_position", "total_touchpoints", "position_based_revenue"
        ),
        "time_decay_attribution": all_credits.select(
            *TOUCH_COLUMNS, "touchpoint_position", "total_touchpoints", "decay_weight", "time_decay_revenue"
        ),
    }


def credit_coverage_of(all_credits: DataFrame) -> DataFrame:
    """Credited touchpoint rows and distinct conversions per model."""
    agg = all_credits.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("conversion_key").alias("conv"))
    stacked = F.stack(F.lit(len(MODELS)), *[x for m in MODELS for x in (F.lit(m), F.lit(m))])
    return agg.select(stacked.alias("model", "__m"), "rows", "conv").select(
        "model", F.col("rows").alias("touchpoint_rows"), F.col("conv").alias("conversions")
    )


def credit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit_coverage_of(credits(spark, data_dir))


# ---------------------------------------------------------------- channel comparison
def channel_revenue_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.channel_revenue_by_model(credits(spark, data_dir))


def model_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.model_totals(comparison(spark, data_dir))


def channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.channel_report(comparison(spark, data_dir))


def sensitivity_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.sensitivity_extremes(comparison(spark, data_dir))


def attribution_insight_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM sales and revenue plus the most and least model-sensitive channels, as one row."""
    inp = Inputs(spark, data_dir)
    conv = inp.crm_outcomes.where(
        (F.col("status") == "won") & (F.col("revenue") > 0) & F.col("order_id").isNotNull()
    )
    totals = conv.agg(
        F.count(F.lit(1)).alias("backend_conversions"),
        F.coalesce(money_total("revenue"), F.lit(0.0)).alias("backend_revenue"),
    )
    ext = channels.sensitivity_extremes_record(channels.compare_models(credits_from(inp.web_events, inp.crm_outcomes)))
    fields = [
        ("source", "source"),
        ("medium", "medium"),
        ("spread", "model_spread"),
        ("first_touch_revenue", "first_touch_revenue"),
        ("last_touch_revenue", "last_touch_revenue"),
        ("first_to_last_delta", "first_to_last_delta"),
        ("journey_direction", "journey_direction"),
    ]
    ext_cols = [F.col(f"{src}.{col}").alias(f"{prefix}_{name}") for prefix, src in (("sensitive", "most"), ("stable", "least")) for name, col in fields]
    return attach_totals(totals, ext.select(*ext_cols))


def model_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: credited + unattributed - backend revenue, exposing rounding and duplicate-order gaps."""
    inp = Inputs(spark, data_dir)
    return reconcile(credits_from(inp.web_events, inp.crm_outcomes), inp.crm_outcomes)


def reconcile(cr: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Credited plus unattributed revenue against CRM revenue, from one credit pass."""
    conv = won_conversions(outcomes)
    touched = cr.select("conversion_key").distinct()
    untouched = conv.join(touched, "conversion_key", "left_anti")
    zero = F.lit(0).cast("decimal(38,0)")
    credited = cr.agg(*[sum_units(CREDIT_COLUMNS[m]).alias(m) for m in MODELS])
    crm = conv.agg(sum_units("revenue").alias("backend"))
    un = untouched.agg(sum_units("revenue").alias("unattributed"))
    stacked = F.stack(F.lit(len(MODELS)), *[x for m in MODELS for x in (F.lit(m), F.coalesce(F.col(m), zero))])
    joined = attach_totals(attach_totals(credited, un), crm).select(
        stacked.alias("model", "c"),
        F.coalesce("unattributed", zero).alias("u"),
        F.coalesce("backend", zero).alias("b"),
    )
    return joined.select(
        "model",
        units_round(F.col("c")).alias("credited"),
        units_round(F.col("u")).alias("unattributed"),
        units_round(F.col("b")).alias("backend"),
        units_round((F.col("c") + F.col("u") - F.col("b")).cast("decimal(38,0)")).alias("gap"),
    )


def daily_model_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    cr = credits(spark, data_dir).withColumn("sale_date", F.to_date("sale_at"))
    return cr.groupBy("sale_date", "source", "medium").agg(
        F.count(F.lit(1)).alias("touchpoints"),
        *[money_total(CREDIT_COLUMNS[m]).alias(m) for m in MODELS],
    ).select("sale_date", "source", "medium", "touchpoints", *MODELS)
