"""Alternative credit rules and journey views built on the shared touchpoints.

These answer questions the five position models cannot: what changes with a
lookback window or real elapsed-time decay, when repeated same-channel touches
collapse, how a Shapley split compares, and which paths and channels convert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import channel_state, micros_between, trimmed
from ..functions.money import cents_sum, money_total, round2, safe_ratio
from ..sources.store import cut_lineage
from .models import CREDIT_COLUMNS, MODELS, first_touch, last_touch, linear
from .sequencing import number_in_order, ordered_string_agg
from .touchpoints import TOUCH_ORDER

DAY_MICROS = 86_400_000_000


def lookback_credits(matches: DataFrame, days: int = 30) -> DataFrame:
    """First, last and linear credit counting only touches within ``days`` before each sale."""
    age = micros_between("event_timestamp", "sale_at")
    windowed = matches.where(
        F.col("sale_at").isNotNull() & F.col("event_timestamp").isNotNull() & (age >= 0) & (age <= F.lit(days * DAY_MICROS))
    )
    t = number_in_order(windowed, ["conversion_key"], "event_timestamp", TOUCH_ORDER)
    cr = t.select("source", "medium", first_touch().alias("f"), last_touch().alias("l"), linear().alias("li"))
    return cr.groupBy("source", "medium").agg(
        money_total("f").alias("first_touch_revenue"),
        money_total("l").alias("last_touch_revenue"),
        round2(cents_sum("li")).alias("linear_revenue"),
    )


def lookback_comparison(matches: DataFrame, windows: tuple[int, ...] = (7, 14, 30, 60)) -> DataFrame:
    """First, last and linear credit per channel under several lookback windows at once.

    Each timed touch is tagged with every window it falls in (at most
    ``len(windows)`` copies) and numbered per (sale, window), so the
    comparison takes one numbering pass instead of one job per window.
    """
    age = micros_between("event_timestamp", "sale_at")
    timed = matches.where(F.col("sale_at").isNotNull() & F.col("event_timestamp").isNotNull() & (age >= 0))
    days = F.explode(F.array(*[F.lit(d) for d in windows])).alias("lookback_days")
    tagged = timed.select("*", days).where(age <= F.col("lookback_days").cast("long") * F.lit(DAY_MICROS))
    t = number_in_order(tagged, ["conversion_key", "lookback_days"], "event_timestamp", TOUCH_ORDER)
    cr = t.select("lookback_days", "source", "medium", first_touch().alias("f"), last_touch().alias("l"), linear().alias("li"))
    return cr.groupBy("lookback_days", "source", "medium").agg(
        F.count(F.lit(1)).alias("touchpoints"),
        money_total("f").alias("first_touch_revenue"),
        money_total("l").alias("last_touch_revenue"),
        round2(cents_sum("li")).alias("linear_revenue"),
    )


def session_landing_credits(touchpoints: DataFrame, conversions: DataFrame, events: DataFrame) -> DataFrame:
    """Credit per session landing channel: each sale's touches grouped into their sessions.

    A touch belongs to the session its event falls in (all events of a
    browser at one instant share a session). Each sale's revenue is split
    equally over its distinct sessions (rounded to cents per session), and
    its last touch's session takes the last-touch credit.
    """
    from .web import session_assignments, sessions_from

    # Read for the sessions and for the touches: stored once.
    assigned = cut_lineage(session_assignments(events))
    sess = sessions_from(assigned).select("user_pseudo_id", "session_no", "landing_source", "landing_medium")
    at_instant = assigned.select("user_pseudo_id", "event_timestamp", "session_no").distinct()
    tp = touchpoints.select("conversion_key", "user_pseudo_id", "event_timestamp", "touchpoint_position", "total_touchpoints")
    tagged = tp.join(at_instant, ["user_pseudo_id", "event_timestamp"])
    is_last = (F.col("touchpoint_position") == F.col("total_touchpoints")).cast("int")
    per_session = cut_lineage(
        tagged.groupBy("conversion_key", "user_pseudo_id", "session_no").agg(F.max(is_last).alias("__last"))
    )
    k = per_session.groupBy("conversion_key").agg(F.count(F.lit(1)).alias("__k"))
    credited = (
        per_session.join(k, "conversion_key")
        .join(key_revenue(conversions), "conversion_key")
        .join(sess, ["user_pseudo_id", "session_no"])
        .select(
            "landing_source",
            "landing_medium",
            (F.round(F.col("__r") / F.col("__k") * F.lit(100.0)) / F.lit(100.0)).alias("lin"),
            F.when(F.col("__last") == 1, F.col("__r")).otherwise(F.lit(0.0)).alias("last"),
        )
    )
    return credited.groupBy("landing_source", "landing_medium").agg(
        F.count(F.lit(1)).alias("sessions"),
        round2(cents_sum("lin")).alias("linear_revenue"),
        money_total("last").alias("last_touch_revenue"),
    )


def half_life_credits(matches: DataFrame, conversions: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Credit by elapsed time: a touch's weight halves every ``half_life_days`` before the sale.

    Touches of a conversion row are its events at or before its sale time;
    each row's credits sum to its revenue. CRM rows are identified by lead id
    (repeated export rows are identical copies, and each copy is a conversion
    row of its own), so weights are normalised per lead and scaled by the
    number of copies.
    """
    t = matches.where(
        F.col("sale_at").isNotNull() & F.col("event_timestamp").isNotNull() & (F.col("event_timestamp") <= F.col("sale_at"))
    ).withColumn(
        "__w", F.pow(F.lit(0.5), micros_between("event_timestamp", "sale_at") / F.lit(half_life_days * DAY_MICROS))
    )
    copies = conversions.groupBy("lead_id").agg(F.count(F.lit(1)).alias("__copies"))
    norm = t.groupBy("lead_id").agg(F.sum("__w").alias("__wsum")).join(copies, "lead_id")
    cr = t.join(norm, "lead_id").select(
        "source", "medium", (F.col("revenue") * F.col("__w") * F.col("__copies") / F.col("__wsum")).alias("credit")
    )
    return cr.groupBy("source", "medium").agg(
        F.count(F.lit(1)).alias("touches"), money_total("credit").alias("half_life_revenue")
    )


def dedup_touch_linear(touchpoints: DataFrame) -> DataFrame:
    """Linear credit after dropping a touch whose channel repeats the previous touch's.

    The numbered touches are stored once, without the columns not needed here,
    and read for each of the joins.
    """
    touchpoints = cut_lineage(touchpoints.select("conversion_key", "touchpoint_position", "source", "medium", "revenue"))
    # The previous touch is found by position through a join on
    # (key, position - 1), which partitions by key and position rather than
    # gathering a whole journey in one task.
    prev = touchpoints.select(
        "conversion_key",
        (F.col("touchpoint_position") + 1).alias("touchpoint_position"),
        F.col("source").alias("__ps"),
        F.col("medium").alias("__pm"),
        F.lit(True).alias("__has_prev"),
    )
    flagged = touchpoints.join(prev, ["conversion_key", "touchpoint_position"], "left")
    same = F.col("__has_prev") & F.col("source").eqNullSafe(F.col("__ps")) & F.col("medium").eqNullSafe(F.col("__pm"))
    kept = flagged.where(~F.coalesce(same, F.lit(False)))
    per_key = kept.groupBy("conversion_key").agg(F.count(F.lit(1)).alias("m"))
    share = F.round(F.lit(100.0) * F.col("revenue") / F.col("m")) / F.lit(100.0)
    cr = kept.join(per_key, "conversion_key").select("source", "medium", share.alias("c"))
    return cr.groupBy("source", "medium").agg(
        F.count(F.lit(1)).alias("kept_touches"), round2(cents_sum("c")).alias("dedup_linear_revenue")
    )


def with_channel_group(credits: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Add ``channel_group`` from the channel map ('Unmapped' if none), whatever the case and outer white space."""
    known = channel_map.select(
        F.lower(trimmed("source")).alias("__s"), F.lower(trimmed("medium")).alias("__m"), "channel_group"
    ).dropDuplicates(["__s", "__m"])
    # The channel map is a fixed rule table (one row per known channel pair),
    # so it is broadcast to every task.
    keyed = credits.withColumn("__s", F.lower(trimmed("source"))).withColumn("__m", F.lower(trimmed("medium")))
    grouped = keyed.join(F.broadcast(known), ["__s", "__m"], "left").drop("__s", "__m")
    return grouped.withColumn("channel_group", F.coalesce("channel_group", F.lit("Unmapped")))


def channel_group_comparison(credits: DataFrame, channel_map: DataFrame) -> DataFrame:
    """The five model sums per channel group from the channel map."""
    grouped = with_channel_group(credits, channel_map)
    return grouped.groupBy("channel_group").agg(*[money_total(CREDIT_COLUMNS[m]).alias(m) for m in MODELS])


#: Levels of the revenue report and the columns that each is finer by than the one before.
REPORT_LEVELS = {
    "total": [], "day": ["sale_date"], "group": ["channel_group"], "channel": ["source", "medium"], "campaign": ["utm_campaign"]
}


def revenue_with_subtotals(credits: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Linear revenue at every level of REPORT_LEVELS, from one pass over the touchpoints.

    ``level`` tells a subtotal, whose finer columns are NULL, from a row whose values are NULL.
    """
    columns = [c for finer in REPORT_LEVELS.values() for c in finer]
    rows = with_channel_group(credits, channel_map).select(
        F.to_date("sale_at").alias("sale_date"), "channel_group", "source", "medium", utm_campaign().alias("utm_campaign"),
        "conversion_key", "linear_revenue",
    )
    sets, level, used = [], F.lit(None).cast("string"), []
    for name, finer in REPORT_LEVELS.items():
        used = used + finer
        sets.append([F.col(c) for c in used])
        # grouping_id has a bit for each column, from the first on, that a subtotal leaves out.
        level = F.when(F.col("__id") == 2 ** (len(columns) - len(used)) - 1, F.lit(name)).otherwise(level)
    report = rows.groupingSets(sets, *columns).agg(
        F.grouping_id().alias("__id"),
        F.countDistinct("conversion_key").alias("sales"),
        F.count(F.lit(1)).alias("touchpoints"),
        round2(cents_sum("linear_revenue")).alias("linear_revenue"),
    )
    return report.where("touchpoints > 0").select(level.alias("level"), *columns, "sales", "touchpoints", "linear_revenue")


def key_revenue(conversions: DataFrame) -> DataFrame:
    """Each conversion key's revenue: the largest of its rows."""
    return conversions.groupBy("conversion_key").agg(F.max("revenue").alias("__r"), F.max("sale_at").alias("__sale"))


def path_frequency(touchpoints: DataFrame, conversions: DataFrame) -> DataFrame:
    """Converting journeys and their revenue per distinct channel path."""
    steps = touchpoints.withColumn("__state", channel_state())
    paths = ordered_string_agg(
        steps, ["conversion_key"], "__state", "event_timestamp", ["touchpoint_position"], "path"
    )
    return paths.join(key_revenue(conversions), "conversion_key").groupBy("path").agg(
        F.count(F.lit(1)).alias("conversions"), money_total("__r").alias("revenue")
    )


def shapley_channel_credit(touchpoints: DataFrame, conversions: DataFrame) -> DataFrame:
    """Shapley split of each sale over the distinct channels that touched it.

    With a sale's value earned only by coalitions holding all its channels,
    every one of its ``|C|`` channels is symmetric and gets ``R / |C|``.
    """
    key_ch = touchpoints.select("conversion_key", "source", "medium").distinct()
    size = key_ch.groupBy("conversion_key").agg(F.count(F.lit(1)).alias("__c"))
    shares = key_ch.join(key_revenue(conversions), "conversion_key").join(size, "conversion_key").select(
        "source", "medium", (F.col("__r") / F.col("__c")).alias("share")
    )
    return shares.groupBy("source", "medium").agg(
        F.count(F.lit(1)).alias("conversions"), money_total("share").alias("shapley_revenue")
    )


def time_to_conversion(touchpoints: DataFrame, conversions: DataFrame) -> DataFrame:
    """Days from first touch to (latest) sale per first-touch channel."""
    firsts = touchpoints.where(F.col("touchpoint_position") == 1).select(
        "conversion_key", "source", "medium", "event_timestamp"
    )
    j = firsts.join(key_revenue(conversions), "conversion_key").where(F.col("__sale").isNotNull())
    days = micros_between("event_timestamp", "__sale") / F.lit(float(DAY_MICROS))
    return j.groupBy("source", "medium").agg(
        F.count(F.lit(1)).alias("conversions"), F.avg(days).alias("avg_days"), F.max(days).alias("max_days")
    )


def journey_length_quantiles(journeys: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of touches per journey (Greenwald-Khanna sketch, merged map-side)."""
    agg = journeys.agg(
        F.percentile_approx(F.col("touchpoint_count"), list(probs), accuracy).alias("__q"),
        F.count(F.lit(1)).alias("journeys"),
    )
    rows = F.posexplode("__q").alias("__i", "value")
    exploded = agg.select(rows, "journeys")
    qs = F.array(*[F.lit(float(p)) for p in probs])
    return exploded.select(
        F.element_at(qs, F.col("__i") + 1).alias("quantile"), F.col("value").cast("long").alias("value"), "journeys"
    )


def repeat_purchase_customers(conversions: DataFrame) -> DataFrame:
    """CRM customers with two or more distinct orders."""
    per_order = conversions.groupBy("backend_user_id", "order_id").agg(
        F.max("revenue").alias("__r"), F.min("sale_at").alias("__first"), F.max("sale_at").alias("__last")
    )
    agg = per_order.groupBy("backend_user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        money_total("__r").alias("revenue"),
        F.min("__first").alias("first_sale_at"),
        F.max("__last").alias("last_sale_at"),
    )
    return agg.where(F.col("orders") >= 2)


def orders_missing_on_web(conversions: DataFrame, events: DataFrame) -> DataFrame:
    """Sales whose order id no event carries, and whether quote or login still match."""
    web_orders = events.where(F.col("order_id_after_generated").isNotNull()).select(
        F.col("order_id_after_generated").alias("__o")
    ).distinct()
    missing = conversions.join(web_orders, conversions["order_id"] == web_orders["__o"], "left_anti")
    quotes = events.where(F.col("quote_number_after_generated").isNotNull()).select(
        F.col("quote_number_after_generated").alias("__q")
    ).distinct()
    logins = events.where(F.col("user_id_ui").isNotNull()).select(F.col("user_id_ui").alias("__u")).distinct()
    flagged = (
        missing.join(quotes, missing["quote_id"] == quotes["__q"], "left")
        .join(logins, missing["backend_user_id"] == logins["__u"], "left")
        .withColumn("__other", F.col("__q").isNotNull() | F.col("__u").isNotNull())
    )
    return flagged.groupBy("conversion_key").agg(
        F.max("backend_user_id").alias("backend_user_id"),
        F.max("revenue").alias("revenue"),
        F.bool_or("__other").alias("other_match"),
    )


def lead_source_conversion(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per lead-form channel: quotes generated, quotes won and revenue won."""
    leads = (
        events.where((F.col("event_name") == "generate_lead") & F.col("quote_number_after_generated").isNotNull())
        .select("source", "medium", F.col("quote_number_after_generated").alias("quote_id"))
        .distinct()
    )
    won = conversions.groupBy("quote_id").agg(F.max("revenue").alias("__r"))
    j = leads.join(won, "quote_id", "left")
    return j.groupBy("source", "medium").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count("__r").alias("won_leads"),
        F.coalesce(money_total("__r"), F.lit(0.0)).alias("won_revenue"),
    )


def utm_campaign(url_col: str = "full_page_url") -> F.Column:
    """Value of the first ``utm_campaign`` query parameter, undecoded; NULL if absent.

    Parameters start after the first ``?``; a later one belongs to a parameter's value.
    """
    name, start = "utm_campaign=", F.instr(url_col, "?")
    parameters = F.split(F.substring(F.col(url_col), start + 1, F.char_length(url_col)), "&")
    found = F.get(F.filter(parameters, lambda p: p.startswith(name)), 0)
    return F.when(start > 0, F.substring(found, len(name) + 1, F.char_length(found)))


def utm_campaign_linear(linear_credits: DataFrame) -> DataFrame:
    tagged = linear_credits.withColumn("utm_campaign", utm_campaign())
    return tagged.groupBy("utm_campaign").agg(
        F.count(F.lit(1)).alias("touchpoints"), round2(cents_sum("linear_revenue")).alias("linear_revenue")
    )


def transitive_credits(matches: DataFrame) -> DataFrame:
    """Last-touch and linear credit per channel over already matched (conversion, event) pairs."""
    t = number_in_order(matches.where(F.col("event_timestamp").isNotNull()), ["conversion_key"], "event_timestamp", TOUCH_ORDER)
    share = F.round(F.lit(100.0) * F.col("revenue") / F.col("total_touchpoints")) / F.lit(100.0)
    cr = t.select("source", "medium", last_touch().alias("l"), share.alias("li"))
    return cr.groupBy("source", "medium").agg(
        F.count(F.lit(1)).alias("touchpoints"),
        money_total("l").alias("last_touch_revenue"),
        round2(cents_sum("li")).alias("linear_revenue"),
    )


def clean_stitch_rate(conversions: DataFrame, events: DataFrame) -> DataFrame:
    logins = events.where(F.col("user_id_ui").isNotNull()).select(F.col("user_id_ui").alias("__u")).distinct()
    flagged = conversions.join(logins, conversions["backend_user_id"] == logins["__u"], "left")
    agg = flagged.agg(F.count(F.lit(1)).alias("conversions"), F.count("__u").alias("clean_conversions"))
    return agg.select("conversions", "clean_conversions", safe_ratio("clean_conversions", "conversions").alias("clean_share"))


__all__ = [
    "channel_group_comparison",
    "clean_stitch_rate",
    "dedup_touch_linear",
    "half_life_credits",
    "journey_length_quantiles",
    "lead_source_conversion",
    "lookback_credits",
    "orders_missing_on_web",
    "path_frequency",
    "repeat_purchase_customers",
    "shapley_channel_credit",
    "time_to_conversion",
    "utm_campaign_linear",
]
