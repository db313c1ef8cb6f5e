"""Checks of the stitched table against CRM truth.

The stitched link is many-to-many: an event joins every outcome it shares a
key with, and each matched row carries the outcome's full revenue. These
aggregates expose the resulting fan-out and revenue inflation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import money_total, sum_units, units_round
from .conversions import is_conversion


def stitched_won(stitched: DataFrame) -> DataFrame:
    """Stitched rows whose outcome is won with positive revenue (order id optional)."""
    return stitched.where((F.col("backend_status") == "won") & (F.col("revenue") > 0))


def match_counts(stitched: DataFrame) -> DataFrame:
    return stitched.groupBy("match_quality").agg(F.count(F.lit(1)).alias("row_count"))


def match_by_event(stitched: DataFrame) -> DataFrame:
    return stitched.groupBy("event_name", "match_quality").agg(F.count(F.lit(1)).alias("row_count"))


def describe_schema(df: DataFrame) -> DataFrame:
    """Column position, name, type and nullability of ``df``, in order."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position long, column_name string, data_type string, nullable boolean")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("status").agg(
        F.count(F.lit(1)).alias("outcome_rows"),
        F.countDistinct("order_id").alias("distinct_orders"),
        F.countDistinct("quote_id").alias("distinct_quotes"),
        F.countDistinct("backend_user_id").alias("distinct_users"),
        money_total("revenue").alias("revenue"),
    )


def conversion_totals(outcomes: DataFrame) -> DataFrame:
    conv = outcomes.where(is_conversion())
    return conv.agg(
        F.count(F.lit(1)).alias("conversion_rows"),
        F.countDistinct("order_id").alias("distinct_orders"),
        F.coalesce(money_total("revenue"), F.lit(0.0)).alias("conversion_revenue"),
    )


def stitched_won_totals(stitched: DataFrame) -> DataFrame:
    won = stitched_won(stitched)
    return won.agg(
        F.count(F.lit(1)).alias("won_rows"),
        F.countDistinct("order_id").alias("distinct_orders"),
        F.countDistinct("quote_id").alias("distinct_quotes"),
        F.countDistinct("stitched_user_key").alias("distinct_users"),
        F.coalesce(money_total("revenue"), F.lit(0.0)).alias("won_revenue"),
    )


def match_summary(stitched: DataFrame) -> DataFrame:
    return stitched.groupBy("match_quality").agg(
        F.count(F.lit(1)).alias("stitched_rows"),
        F.countDistinct("stitched_user_key").alias("distinct_users"),
        F.countDistinct("order_id").alias("distinct_orders"),
        F.when(F.col("match_quality") != "no_backend_match", money_total("revenue")).alias("revenue"),
    )


def duplicated_orders(stitched: DataFrame, n: int = 20) -> DataFrame:
    won = stitched_won(stitched).where(F.col("order_id").isNotNull())
    groups = (
        won.groupBy("order_id", "backend_status")
        .agg(
            F.max("revenue").alias("true_revenue"),
            F.count(F.lit(1)).alias("row_count"),
            money_total("revenue").alias("inflated_revenue"),
        )
        .where(F.col("row_count") > 1)
    )
    return groups.orderBy(
        F.col("row_count").desc(), F.col("order_id").asc_nulls_last(), F.col("backend_status").asc_nulls_last()
    ).limit(n)


def identity_counts(stitched: DataFrame) -> DataFrame:
    return stitched.agg(
        F.countDistinct("stitched_user_key").alias("distinct_users"),
        F.countDistinct("quote_id").alias("distinct_quotes"),
        F.countDistinct("order_id").alias("distinct_orders"),
        F.countDistinct(F.when(F.col("backend_status") == "won", F.col("order_id"))).alias("won_orders"),
        F.coalesce(money_total("revenue"), F.lit(0.0)).alias("total_revenue"),
    )


def duplicated_outcomes(stitched: DataFrame, n: int = 25) -> DataFrame:
    """Matched outcomes repeated by the link, keyed by order, else quote, else user."""
    matched = stitched.where(F.col("match_quality") != "no_backend_match")
    groups = (
        matched.groupBy(
            F.coalesce("order_id", "quote_id", "stitched_user_key").alias("outcome_key"),
            "backend_status",
            "revenue",
        )
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )
    return groups.orderBy(
        F.col("row_count").desc(),
        F.col("outcome_key").asc_nulls_last(),
        F.col("backend_status").asc_nulls_last(),
        F.col("revenue").asc_nulls_last(),
    ).limit(n)


def backend_truth(outcomes: DataFrame, stitched: DataFrame) -> DataFrame:
    """CRM conversion totals beside stitched-won totals, in one aggregation.

    Both inputs are tagged and unioned. Spark repeats its input for every distinct
    count, so rows with the same ids are summed up first.
    """
    conv = outcomes.where(is_conversion()).select(
        F.lit(True).alias("__crm"),
        "order_id",
        F.lit(None).cast("string").alias("quote_id"),
        F.lit(None).cast("string").alias("stitched_user_key"),
        "revenue",
    )
    won = stitched_won(stitched).select(F.lit(False).alias("__crm"), "order_id", "quote_id", "stitched_user_key", "revenue")
    both = conv.unionByName(won)
    ids = both.groupBy("__crm", "order_id", "quote_id", "stitched_user_key").agg(
        F.count(F.lit(1)).alias("rows"), sum_units("revenue").alias("units")
    )
    crm, st = F.col("__crm"), ~F.col("__crm")

    def rows(side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col("rows"))), F.lit(0))

    def revenue(side: Column) -> Column:
        return F.coalesce(units_round(F.sum(F.when(side, F.col("units"))).cast("decimal(38,0)")), F.lit(0.0))

    return ids.agg(
        rows(crm).alias("conversion_rows"),
        F.countDistinct(F.when(crm, F.col("order_id"))).alias("conversion_orders"),
        revenue(crm).alias("conversion_revenue"),
        rows(st).alias("stitched_won_rows"),
        F.countDistinct(F.when(st, F.col("order_id"))).alias("stitched_won_orders"),
        F.countDistinct(F.when(st, F.col("quote_id"))).alias("stitched_won_quotes"),
        F.countDistinct(F.when(st, F.col("stitched_user_key"))).alias("stitched_won_users"),
        revenue(st).alias("stitched_won_revenue"),
    )


def fanout_keys(events: DataFrame, stitched: DataFrame, n: int = 20) -> DataFrame:
    """Stitched user keys with the most stitched rows, and the extra rows the link made."""
    from ..functions.keys import user_key

    ev = events.groupBy(user_key().alias("stitched_user_key")).agg(F.count(F.lit(1)).alias("events"))
    st = stitched.groupBy("stitched_user_key").agg(F.count(F.lit(1)).alias("stitched_rows"))
    top = st.orderBy(F.col("stitched_rows").desc(), F.col("stitched_user_key").asc_nulls_last()).limit(n)
    return (
        top.join(ev, "stitched_user_key", "left")
        .select(
            "stitched_user_key",
            F.coalesce("events", F.lit(0)).cast("long").alias("events"),
            "stitched_rows",
            (F.col("stitched_rows") - F.coalesce("events", F.lit(0))).cast("long").alias("fanout"),
        )
        .orderBy(F.col("stitched_rows").desc(), F.col("stitched_user_key").asc_nulls_last())
    )


__all__ = [
    "backend_truth",
    "conversion_totals",
    "describe_schema",
    "duplicated_orders",
    "duplicated_outcomes",
    "fanout_keys",
    "identity_counts",
    "match_by_event",
    "match_counts",
    "match_summary",
    "outcome_summary",
    "row_counts",
    "stitched_won",
    "stitched_won_totals",
]
