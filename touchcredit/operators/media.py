"""Ad-platform figures beside CRM-backed attribution.

Platform exports are re-pulled and repeat exact rows, so every ad table is
de-duplicated on all columns before it is summed.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import micros_between
from ..functions.money import cents_sum, exact_sum, money_total, round2, round4, safe_ratio, sum_units, units_round, units_to_double
from .conversions import conversion_matches, is_conversion, won_conversions
from .models import CREDIT_COLUMNS, MODELS

SOCIAL = ("meta", "paid_social")
SEARCH = ("google", "cpc")


def meta_ad_efficiency(insights: DataFrame) -> DataFrame:
    """Delivery and cost efficiency per campaign and day.

    Reach is not additive across ads, so it is not summed; rates are rebuilt
    from the summed counts, each NULL when its divisor is 0.
    """
    rows = insights.dropDuplicates()
    agg = rows.groupBy("campaign_id", "date_start").agg(
        exact_sum("spend").alias("spend"),
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("reported_leads").cast("long").alias("reported_leads"),
        F.sum("reported_sales").cast("long").alias("reported_sales"),
    )
    return agg.select(
        "campaign_id",
        "date_start",
        "spend",
        "impressions",
        "clicks",
        round4(safe_ratio("clicks", "impressions")).alias("ctr"),
        round2(safe_ratio("spend", "clicks")).alias("cpc"),
        round2(safe_ratio(F.col("spend") * F.lit(1000.0), "impressions")).alias("cpm"),
        "reported_leads",
        "reported_sales",
    )


def search_click_landing(clicks: DataFrame, events: DataFrame) -> DataFrame:
    """Per campaign: clicks, cost and how many clicks landed as tracked visits."""
    c = clicks.dropDuplicates()
    landed_ids = events.where(F.col("gclid").isNotNull()).select(F.col("gclid").alias("__g")).distinct()
    flagged = c.join(landed_ids, c["gclid"] == landed_ids["__g"], "left").withColumn("__landed", F.col("__g").isNotNull())
    agg = flagged.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        money_total("cost").alias("cost"),
        F.count_if("__landed").alias("landed_clicks"),
    )
    return agg.select("campaign_id", "clicks", "cost", "landed_clicks", safe_ratio("landed_clicks", "clicks").alias("land_rate"))


def search_daily_efficiency(clicks: DataFrame, events: DataFrame) -> DataFrame:
    """Per campaign and day: clicks, cost, cost per click, landed clicks and claimed conversions."""
    c = clicks.dropDuplicates()
    landed_ids = events.where(F.col("gclid").isNotNull()).select(F.col("gclid").alias("__g")).distinct()
    flagged = c.join(landed_ids, c["gclid"] == landed_ids["__g"], "left").withColumn("__landed", F.col("__g").isNotNull())
    agg = flagged.groupBy("campaign_id", "date").agg(
        F.count(F.lit(1)).alias("clicks"),
        sum_units("cost").alias("__cost"),
        F.count_if("__landed").alias("landed_clicks"),
        F.count_if(F.col("reported_conversion")).alias("reported_conversions"),
    )
    cost = units_to_double(F.col("__cost"))
    return agg.select(
        "campaign_id",
        "date",
        "clicks",
        units_round(F.col("__cost")).alias("cost"),
        round2(safe_ratio(cost, "clicks")).alias("cpc"),
        "landed_clicks",
        safe_ratio("landed_clicks", "clicks").alias("land_rate"),
        "reported_conversions",
    )


def search_term_revenue(clicks: DataFrame, linear_credits: DataFrame) -> DataFrame:
    """Linear credit per keyword through click ids, beside keyword cost.

    A touchpoint adds its credit once per matching click row.
    """
    c = clicks.dropDuplicates()
    per_kw = c.groupBy("keyword_text").agg(F.count(F.lit(1)).alias("clicks"), sum_units("cost").alias("__cost"))
    per_gclid = linear_credits.where(F.col("gclid").isNotNull()).groupBy("gclid").agg(
        cents_sum("linear_revenue").alias("__rev")
    )
    credited = (
        c.where(F.col("gclid").isNotNull())
        .select("keyword_text", "gclid")
        .join(per_gclid, "gclid")
        .groupBy("keyword_text")
        .agg(cents_sum("__rev").alias("__revenue"))
    )
    out = per_kw.join(credited, per_kw["keyword_text"].eqNullSafe(credited["keyword_text"]), "left").select(
        per_kw["keyword_text"], "clicks", "__cost", F.coalesce("__revenue", F.lit(0.0)).alias("__revenue")
    )
    return out.select(
        "keyword_text",
        "clicks",
        units_round(F.col("__cost")).alias("cost"),
        round2("__revenue").alias("revenue"),
        safe_ratio("__revenue", units_to_double(F.col("__cost"))).alias("roas"),
    )


PHRASE_WORDS = 3


def _phrases() -> Column:
    """Each run of up to PHRASE_WORDS neighbouring words of ``words``, once, with its length."""
    runs = [
        F.transform(
            F.filter(F.sequence(F.lit(1), F.size("words")), lambda i: i + (n - 1) <= F.size("words")),
            lambda i: F.struct(F.array_join(F.slice("words", i, n), " ").alias("phrase"), F.lit(n).cast("long").alias("words")),
        )
        for n in range(1, PHRASE_WORDS + 1)
    ]
    return F.array_distinct(F.concat(*runs))


def search_word_costs(clicks: DataFrame, linear_credits: DataFrame) -> DataFrame:
    """Clicks, cost and linear revenue of every phrase of one to three words in the search terms.

    Case and white space don't matter, and a click counts once for a phrase that
    its term repeats. Clicks are summed per term before terms are cut into
    phrases, so the long table has a row per distinct term and phrase.
    """
    cut = F.filter(F.split(F.lower("search_term"), r"[ \t\r\n]+"), lambda word: word != "")
    by_click_id = clicks.dropDuplicates().select(cut.alias("words"), "gclid", "cost").where(F.size("words") > 0).groupBy("words", "gclid").agg(
        F.count(F.lit(1)).alias("clicks"), sum_units("cost").alias("cost")
    )
    earned = linear_credits.where(F.col("gclid").isNotNull()).groupBy("gclid").agg(
        F.sum(F.round(F.col("linear_revenue") * 100).cast("long")).alias("cents")
    )
    terms = by_click_id.join(earned, "gclid", "left").groupBy("words").agg(
        F.sum("clicks").alias("clicks"), F.sum("cost").alias("cost"), F.sum(F.col("clicks") * F.col("cents")).alias("cents")
    )
    return terms.select(F.explode(_phrases()).alias("p"), "clicks", "cost", "cents").groupBy("p.phrase", "p.words").agg(
        F.sum("clicks").alias("clicks"),
        F.coalesce(units_round(F.sum("cost").cast("decimal(38,0)")), F.lit(0.0)).alias("cost"),
        F.coalesce(F.sum("cents") / F.lit(100.0), F.lit(0.0)).alias("revenue"),
    )


def channel_spend(insights: DataFrame, clicks: DataFrame) -> DataFrame:
    """Spend of the two paid channels: social insights and search clicks."""
    social = insights.dropDuplicates().agg(sum_units("spend").alias("spend")).select(
        F.lit(SOCIAL[0]).alias("source"), F.lit(SOCIAL[1]).alias("medium"), "spend"
    )
    search = clicks.dropDuplicates().agg(sum_units("cost").alias("spend")).select(
        F.lit(SEARCH[0]).alias("source"), F.lit(SEARCH[1]).alias("medium"), "spend"
    )
    return social.unionByName(search)


def channel_roas_by_model(spend: DataFrame, credits: DataFrame) -> DataFrame:
    """Revenue and return on spend for each paid channel under each model."""
    paid = credits.where(
        ((F.col("source") == SOCIAL[0]) & (F.col("medium") == SOCIAL[1]))
        | ((F.col("source") == SEARCH[0]) & (F.col("medium") == SEARCH[1]))
    )
    sums = paid.groupBy("source", "medium").agg(*[sum_units(CREDIT_COLUMNS[m]).alias(m) for m in MODELS])
    joined = spend.join(sums, ["source", "medium"], "left")
    zero = F.lit(0).cast("decimal(38,0)")
    stacked = F.stack(F.lit(len(MODELS)), *[x for m in MODELS for x in (F.lit(m), F.coalesce(F.col(m), zero))])
    long = joined.select("source", "medium", F.coalesce("spend", zero).alias("spend"), stacked.alias("model", "__rev"))
    return long.select(
        "source",
        "medium",
        "model",
        units_round(F.col("spend")).alias("spend"),
        units_round(F.col("__rev")).alias("revenue"),
        safe_ratio(units_to_double(F.col("__rev")), units_to_double(F.col("spend"))).alias("roas"),
    )


def platform_overclaim(insights: DataFrame, clicks: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Conversions the platforms claim against CRM sales their channel touched."""
    social_claim = insights.dropDuplicates().agg(F.coalesce(F.sum("reported_sales"), F.lit(0)).cast("long").alias("reported"))
    search_claim = clicks.dropDuplicates().agg(F.count_if(F.col("reported_conversion")).cast("long").alias("reported"))
    touched = touchpoints.where(
        ((F.col("source") == SOCIAL[0]) & (F.col("medium") == SOCIAL[1]))
        | ((F.col("source") == SEARCH[0]) & (F.col("medium") == SEARCH[1]))
    ).select(
        F.when(F.col("source") == SOCIAL[0], F.lit("social")).otherwise(F.lit("search")).alias("platform"), "conversion_key"
    )
    platforms = touched.groupBy("platform").agg(F.countDistinct("conversion_key").alias("backend"))
    claims = social_claim.select(F.lit("social").alias("platform"), "reported").unionByName(
        search_claim.select(F.lit("search").alias("platform"), "reported")
    )
    j = claims.join(platforms, "platform", "left").select(
        "platform", "reported", F.coalesce("backend", F.lit(0)).cast("long").alias("backend")
    )
    return j.select("platform", "reported", "backend", safe_ratio("reported", "backend").alias("overclaim_ratio"))


CLICK_DAYS = 90


def offline_conversions(events: DataFrame, outcomes: DataFrame, clicks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sales with the latest search-ad click of their browsers, and sales whose only click ids the platform lacks."""
    sold = outcomes.where(F.col("sale_at").isNotNull())
    browsers = conversion_matches(events, sold, how="inner").select("order_id", "sale_at", "user_pseudo_id").distinct()
    known = clicks.select(F.col("gclid").alias("known")).where("known <> ''").distinct()
    clicked = events.where("gclid <> '' and event_timestamp is not null").select("user_pseudo_id", "gclid", "event_timestamp").distinct()
    clicked = clicked.join(known, F.col("gclid") == F.col("known"), "left")
    age = micros_between("event_timestamp", "sale_at")
    led = browsers.join(clicked, "user_pseudo_id").where((age >= 0) & (age <= F.lit(CLICK_DAYS * 86_400_000_000)))
    at_once = led.groupBy("order_id", "event_timestamp").agg(F.min("known").alias("gclid"))
    latest = at_once.groupBy("order_id").agg(
        F.max(F.when(F.col("gclid").isNotNull(), F.struct("event_timestamp", "gclid"))).alias("click")
    )
    orders = won_conversions(sold).groupBy("order_id").agg(
        F.max("sale_at").alias("conversion_time"), F.max("revenue").alias("conversion_value")
    )
    joined = orders.join(latest, "order_id")
    sent = joined.where("click is not null").select(
        "order_id", F.col("click.gclid").alias("gclid"), F.col("click.event_timestamp").alias("click_time"), "conversion_time", "conversion_value"
    )
    return sent, joined.where("click is null").drop("click")


def media_mix(insights: DataFrame, clicks: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Least-squares fit of daily revenue on trend, social and search spend, half of which carries over to the next day.

    The driver gets one row per calendar day.
    """
    sale_day = F.to_date(F.col("sale_at") + F.expr("INTERVAL 11 HOURS")).alias("day")
    won = outcomes.where(is_conversion() & F.col("sale_at").isNotNull())
    parts = [
        insights.distinct().select(F.col("date_start").alias("day"), F.lit(0).alias("series"), F.col("spend").alias("amount")),
        clicks.distinct().select(F.col("date").alias("day"), F.lit(1).alias("series"), F.col("cost").alias("amount")),
        won.select(sale_day, F.lit(2).alias("series"), F.col("revenue").alias("amount")),
    ]
    rows = reduce(DataFrame.unionByName, parts).groupBy("day", "series").agg(F.coalesce(exact_sum("amount"), F.lit(0.0)).alias("amount")).collect()
    spent = [row["day"] for row in rows if row["series"] < 2 and row["day"] is not None]
    names, spark = ["baseline", "trend", "social", "search"], outcomes.sparkSession
    schema = "term string, coefficient double, contribution double"
    if not spent:
        return spark.createDataFrame([(name, None, None) for name in names], schema)
    first, days = min(spent), (max(spent) - min(spent)).days + 1
    table = np.zeros((days, 3))
    for row in rows:
        if row["day"] is not None and 0 <= (row["day"] - first).days < days:
            table[(row["day"] - first).days, row["series"]] = row["amount"]
    for day in range(1, days):
        table[day, :2] += 0.5 * table[day - 1, :2]
    regressors = np.column_stack([np.ones(days), np.arange(days), table[:, :2]])
    scale = np.maximum(np.abs(regressors).max(axis=0), 1e-300)
    fit, _, rank, _ = np.linalg.lstsq(regressors / scale, table[:, 2], rcond=None)
    unique = rank == len(names)
    found = [(float(c), float(c * x)) if unique else (None, None) for c, x in zip(fit / scale, regressors.sum(axis=0))]
    return spark.createDataFrame([(name, *values) for name, values in zip(names, found)], schema)
