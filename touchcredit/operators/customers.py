"""What customers and sales are worth to the channels that brought them, beyond the five credit models."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import micros_between, order_key, trimmed
from ..functions.money import cents_sum, money_total, round2
from ..sources.store import cut_lineage
from .conversions import conversion_matches, is_conversion
from .models import CREDIT_COLUMNS, MODELS

WEEK_MICROS = 7 * 86_400_000_000
RESAMPLES = 1000


def acquisition_cohorts(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Purchases by week and channel of each customer's first touch, and by weeks since then."""
    sold = outcomes.where(F.col("sale_at").isNotNull())
    touches = conversion_matches(events.where(F.col("event_timestamp").isNotNull()), sold, how="inner")
    first = F.min_by(F.struct("event_timestamp", "source", "medium"), order_key(["event_timestamp", "source", "medium"]))
    customers = touches.groupBy("backend_user_id").agg(first.alias("first")).select("backend_user_id", "first.*")
    channel = ["cohort_week", "source", "medium"]
    customers = customers.withColumn("cohort_week", F.to_date(F.date_trunc("week", F.to_date("event_timestamp"))))
    sizes = customers.groupBy(*channel).agg(F.count(F.lit(1)).alias("cohort_customers"))
    orders = (
        sold.where(is_conversion())
        .groupBy("backend_user_id", "order_id")
        .agg(*(F.max(name).alias(name) for name in ("revenue", "margin", "sale_at")))
    )
    weeks = F.floor(micros_between("event_timestamp", "sale_at") / F.lit(WEEK_MICROS)).alias("weeks_since")
    bought = orders.join(customers, "backend_user_id").select("*", weeks)
    values = bought.groupBy(*channel, "weeks_since").agg(
        F.countDistinct("backend_user_id").alias("buyers"),
        F.count(F.lit(1)).alias("orders"),
        money_total("revenue").alias("revenue"),
        money_total("margin").alias("margin"),
    )
    same = [values[name].eqNullSafe(sizes[name]) for name in channel]
    return values.join(sizes, same).select(
        *(values[name] for name in channel), "weeks_since", "cohort_customers", "buyers", "orders", "revenue", "margin"
    )


def event_weights(events: DataFrame) -> DataFrame:
    """Per kind of event, the share of its browsers that also purchased."""
    seen = events.select("user_pseudo_id", event_kind().alias("kind")).distinct()
    buyers = seen.where("kind = 'purchase'").select("user_pseudo_id", F.lit(1).alias("bought"))
    marked = seen.join(buyers, "user_pseudo_id", "left")
    return marked.groupBy("kind").agg((F.count("bought") / F.count(F.lit(1))).alias("weight"))


def event_kind() -> F.Column:
    return F.lower(trimmed("event_name"))


def event_weighted_credit(touchpoints: DataFrame, weights: DataFrame) -> DataFrame:
    """Split each sale over its touches by the weight of what the visitor did."""
    narrow = touchpoints.select("conversion_key", "revenue", "source", "medium", "total_touchpoints", event_kind().alias("kind"))
    weighed = cut_lineage(narrow.join(weights, "kind", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0))))
    totals = weighed.groupBy("conversion_key").agg(F.sum("weight").alias("total"))
    share = F.when(F.col("total") > 0, F.col("weight") / F.col("total")).otherwise(1 / F.col("total_touchpoints"))
    credited = weighed.join(totals, "conversion_key").withColumn("credit", F.col("revenue") * share)
    return credited.groupBy("source", "medium").agg(
        F.count(F.lit(1)).alias("touchpoints"), money_total("credit").alias("event_weighted_revenue")
    )


def credit_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Change of each channel's credit between two credit passes, by what became of the sale."""
    columns = ["conversion_key", "source", "medium"]

    def signed(credits: DataFrame, sign: int) -> DataFrame:
        return credits.select(*columns, F.lit(sign).alias("sign"), *((F.col(CREDIT_COLUMNS[m]) * sign).alias(m) for m in MODELS))

    both = cut_lineage(signed(before, -1).unionByName(signed(after, 1)))
    change = F.when(F.min("sign") == 1, "added").when(F.max("sign") == -1, "removed").otherwise("kept")
    sales = both.groupBy("conversion_key").agg(change.alias("sale_change"))
    return both.join(sales, "conversion_key").groupBy("source", "medium", "sale_change").agg(
        F.countDistinct("conversion_key").alias("sales"), *(money_total(m).alias(f"{m}_delta") for m in MODELS)
    )


def credit_intervals(credits: DataFrame) -> DataFrame:
    """Each channel's linear revenue with its 95 percent range over RESAMPLES resamples of the sales.

    A resample counts a sale as often as a Poisson draw with mean 1 says, seeded
    by the sale's key. Credits are whole cents, so sums do not depend on order.
    Tasks pass on one row of sums per channel, not the draws.
    """
    cents = F.round(F.col("linear_revenue") * 100).cast("long")
    per_sale = credits.groupBy("source", "medium", "conversion_key").agg(F.sum(cents).alias("cents"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = defaultdict(lambda: np.zeros(RESAMPLES, np.int64))
        for batch in batches:
            for source, medium, seed, amount in zip(*(column.to_pylist() for column in batch.columns)):
                sums[source, medium] += amount * np.random.default_rng(seed % 2**64).poisson(1.0, RESAMPLES)
        sources, media = ([key[k] for key in sums] for k in (0, 1))
        columns = [pa.array(sources, pa.string()), pa.array(media, pa.string()), pa.array([list(v) for v in sums.values()], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["source", "medium", "sums"])

    drawn = per_sale.select("source", "medium", F.xxhash64("conversion_key").alias("seed"), "cents").mapInArrow(
        run, "source string, medium string, sums array<long>"
    )
    each = drawn.select("source", "medium", F.posexplode("sums").alias("resample", "cents"))
    totals = each.groupBy("source", "medium", "resample").agg(F.sum("cents").alias("cents"))
    ranges = totals.groupBy("source", "medium").agg(F.percentile("cents", F.array(F.lit(0.025), F.lit(0.975))).alias("range"))
    exact = credits.groupBy("source", "medium").agg(
        F.countDistinct("conversion_key").alias("sales"), round2(cents_sum("linear_revenue")).alias("linear_revenue")
    )
    same = exact["source"].eqNullSafe(ranges["source"]) & exact["medium"].eqNullSafe(ranges["medium"])
    lower, upper = (F.round(F.col("range")[k]) / 100 for k in (0, 1))
    return exact.join(ranges, same).select(
        exact["source"], exact["medium"], "sales", "linear_revenue", lower.alias("lower_revenue"), upper.alias("upper_revenue")
    )
