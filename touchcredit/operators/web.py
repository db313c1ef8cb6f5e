"""Browser-level analytics over raw web events.

Per-browser sequences (sessions, channel transitions) are the place where a
single monitoring robot, one browser id with a large share of all rows, would
otherwise land in one task. Both are computed per (browser, minute bucket) with
ordinary windows, and stitched across buckets through a small table holding
one row per (browser, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import (
    DEFAULT_BUCKET_MINUTES,
    asc_nulls_last,
    channel_state,
    micros_between,
    order_key,
    time_bucket,
    trimmed,
    user_key,
)
from ..functions.frames import attach_totals
from ..functions.money import safe_ratio
from ..sources.schemas import WEB_EVENT_COLUMNS

SESSION_GAP_MICROS = 30 * 60 * 1_000_000
CHANNEL = ["source", "medium"]


def session_assignments(
    events: DataFrame, gap_micros: int = SESSION_GAP_MICROS, bucket_minutes: int = DEFAULT_BUCKET_MINUTES
) -> DataFrame:
    """Timed events with ``session_no``: the browser's session counter, from 1.

    A new session starts at a browser's first event and at every event more
    than ``gap`` after the previous one (exactly ``gap`` continues it). Gaps
    are found per (browser, time bucket); a small per-bucket table carries
    the session count across buckets.
    """
    ev = events.where(F.col("event_timestamp").isNotNull()).select(
        "user_pseudo_id", "event_timestamp", "source", "medium", time_bucket("event_timestamp", bucket_minutes).alias("b")
    )
    in_bucket = Window.partitionBy("user_pseudo_id", "b").orderBy("event_timestamp")
    gap = micros_between(F.lag("event_timestamp").over(in_bucket), F.col("event_timestamp"))
    rows = ev.withColumn("__gap", gap)

    buckets = rows.groupBy("user_pseudo_id", "b").agg(
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        F.count_if(F.col("__gap") > gap_micros).alias("inner_starts"),
    )
    by_bucket = Window.partitionBy("user_pseudo_id").orderBy("b")
    prev_last = F.lag("last_ts").over(by_bucket)
    buckets = buckets.withColumn(
        "opens", prev_last.isNull() | (micros_between(prev_last, F.col("first_ts")) > gap_micros)
    ).withColumn("starts", F.col("inner_starts") + F.col("opens").cast("long"))
    buckets = buckets.withColumn(
        "offset",
        F.coalesce(F.sum("starts").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("user_pseudo_id", "b", "opens", "offset")

    is_start = F.when(F.col("__gap").isNull(), F.col("opens")).otherwise(F.col("__gap") > gap_micros)
    upto = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.join(buckets, ["user_pseudo_id", "b"])
        .withColumn("__start", is_start.cast("long"))
        .withColumn("session_no", F.col("offset") + F.sum("__start").over(upto))
        .select("user_pseudo_id", "event_timestamp", "source", "medium", "session_no")
    )


def sessions_from(assigned: DataFrame) -> DataFrame:
    """One row per (browser, session_no): start, end, size and landing channel."""
    landing = F.min_by(F.struct("source", "medium"), order_key(["event_timestamp", "source", "medium"]))
    return assigned.groupBy("user_pseudo_id", "session_no").agg(
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        landing.alias("__landing"),
    ).select(
        "user_pseudo_id",
        "session_no",
        "session_start",
        "session_end",
        "events",
        F.col("__landing.source").alias("landing_source"),
        F.col("__landing.medium").alias("landing_medium"),
    )


def sessionize(events: DataFrame, gap_micros: int = SESSION_GAP_MICROS, bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """One row per browser session: a new session starts after more than ``gap`` of silence.

    Exactly ``gap`` apart continues the session. Rows with NULL time are
    ignored; repeated rows count.
    """
    return sessions_from(session_assignments(events, gap_micros, bucket_minutes)).drop("session_no")


def channel_transitions(events: DataFrame, bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Counts of consecutive channel states per browser, with start and end states.

    Each browser's sequence is ``(start)``, its states in time order (ties by
    the remaining columns, NULLs last), then ``(conversion)`` if it ever
    purchased, else ``(exit)``.
    """
    order_cols = ["event_timestamp"] + [c for c in WEB_EVENT_COLUMNS if c != "event_timestamp"]
    ev = events.where(F.col("event_timestamp").isNotNull()).select(
        *WEB_EVENT_COLUMNS, channel_state().alias("state"), time_bucket("event_timestamp", bucket_minutes).alias("b")
    )
    in_bucket = Window.partitionBy("user_pseudo_id", "b").orderBy(*asc_nulls_last(order_cols))
    # One sort per (browser, bucket) gives each row its neighbours; a row
    # without a previous (next) row is the bucket's first (last).
    seq = ev.select(
        "user_pseudo_id",
        "b",
        "state",
        (F.col("event_name") == "purchase").alias("is_purchase"),
        F.lag("state").over(in_bucket).alias("prev"),
        F.lead(F.lit(1)).over(in_bucket).isNull().alias("is_bucket_last"),
    )
    inner = seq.where(F.col("prev").isNotNull()).select(F.col("prev").alias("from_state"), F.col("state").alias("to_state"))
    buckets = seq.groupBy("user_pseudo_id", "b").agg(
        F.max(F.when(F.col("prev").isNull(), F.col("state"))).alias("first_state"),
        F.max(F.when(F.col("is_bucket_last"), F.col("state"))).alias("last_state"),
        F.bool_or("is_purchase").alias("bought"),
    )
    by_bucket = Window.partitionBy("user_pseudo_id").orderBy("b")
    whole = Window.partitionBy("user_pseudo_id")
    marked = buckets.select(
        "first_state",
        "last_state",
        F.lag("last_state").over(by_bucket).alias("prev_last"),
        (F.row_number().over(by_bucket) == 1).alias("is_first"),
        (F.row_number().over(by_bucket.orderBy(F.col("b").desc())) == 1).alias("is_last"),
        F.bool_or("bought").over(whole).alias("bought_any"),
    )
    across = marked.where(F.col("prev_last").isNotNull()).select(
        F.col("prev_last").alias("from_state"), F.col("first_state").alias("to_state")
    )
    starts = marked.where("is_first").select(F.lit("(start)").alias("from_state"), F.col("first_state").alias("to_state"))
    ends = marked.where("is_last").select(
        F.col("last_state").alias("from_state"),
        F.when(F.col("bought_any"), F.lit("(conversion)")).otherwise(F.lit("(exit)")).alias("to_state"),
    )
    pairs = inner.unionByName(across).unionByName(starts).unionByName(ends)
    return pairs.groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("transitions"))


def funnel_by_first_channel(events: DataFrame) -> DataFrame:
    """Per acquiring channel: browsers, and those that led or purchased.

    Events at the same time are ordered by their columns. Those after the channel
    cannot change which channel is first, so the long texts there are not sorted.
    """
    order_cols = WEB_EVENT_COLUMNS[: WEB_EVENT_COLUMNS.index("medium") + 1]
    ev = events.where(F.col("event_timestamp").isNotNull())
    per_browser = ev.groupBy("user_pseudo_id").agg(
        F.min_by(F.struct("source", "medium"), order_key(order_cols)).alias("ch"),
        F.bool_or(F.col("event_name") == "generate_lead").alias("led"),
        F.bool_or(F.col("event_name") == "purchase").alias("bought"),
    )
    agg = per_browser.groupBy(F.col("ch.source").alias("source"), F.col("ch.medium").alias("medium")).agg(
        F.count(F.lit(1)).alias("browsers"),
        F.count_if("led").alias("lead_browsers"),
        F.count_if("bought").alias("purchase_browsers"),
    )
    return agg.select(
        "source",
        "medium",
        "browsers",
        "lead_browsers",
        "purchase_browsers",
        safe_ratio("lead_browsers", "browsers").alias("lead_rate"),
        safe_ratio("purchase_browsers", "browsers").alias("purchase_rate"),
    )


def heavy_browsers(events: DataFrame, n: int = 10) -> DataFrame:
    """The browsers with the most events and their share of all rows."""
    per = events.groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("session_id").alias("sessions"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )
    top = per.orderBy(F.col("events").desc(), F.col("user_pseudo_id").asc_nulls_last()).limit(n)
    total = events.agg(F.count(F.lit(1)).alias("__all"))
    return (
        attach_totals(top, total)
        .select(
            "user_pseudo_id", "events", "sessions", "first_seen", "last_seen",
            (F.col("events") / F.col("__all")).alias("event_share"),
        )
    )


def approx_daily_channel_users(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact event counts and HLL sketch browser estimates per day and channel.

    DataSketches HLL sketches keep exact coupon lists while a group is small
    and switch to HLL registers as it grows (about 0.8 % error at
    ``lg_config_k`` 14), so small groups come out exact and large ones stay
    cheap. The sketches merge map-side; no set of browser ids is gathered.
    """
    return events.groupBy("event_date", "source", "medium").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_pseudo_id", lg_config_k)).alias("approx_browsers"),
    )


def dedupe_events(events: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs compare equal, case and spaces matter."""
    return events.dropDuplicates()


def audience_funnel(events: DataFrame) -> DataFrame:
    """Users reached per channel, their share of all users, and how many led or bought."""
    ev = events.select(user_key().alias("uk"), "source", "medium", "event_name")
    users = ev.groupBy("uk").agg(
        F.bool_or(F.col("event_name") == "generate_lead").alias("led"),
        F.bool_or(F.col("event_name") == "purchase").alias("bought"),
    )
    total = users.agg(F.count(F.lit(1)).alias("__all"))
    reach = ev.select("uk", "source", "medium").distinct().join(users, "uk")
    per = reach.groupBy("source", "medium").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if("led").alias("lead_users"),
        F.count_if("bought").alias("sale_users"),
    )
    return attach_totals(per, total).select(
        "source", "medium", "users", (F.col("users") / F.col("__all")).alias("user_share"), "lead_users", "sale_users"
    )


def channel_overlap(events: DataFrame) -> DataFrame:
    """Users shared by every pair of channels.

    Users are first grouped by their set of channels, so channel pairs are
    formed once per distinct channel set (weighted by its user count) rather
    than once per user: the pair expansion grows with the variety of channel
    sets, not with the number of users or events.
    """
    uc = events.where(F.col("source").isNotNull() & F.col("medium").isNotNull()).select(
        user_key().alias("uk"), F.struct("source", "medium").alias("ch")
    )
    sets = uc.groupBy("uk").agg(F.array_sort(F.collect_set("ch")).alias("chs"))
    weighted = sets.groupBy("chs").agg(F.count(F.lit(1)).alias("users"))
    left = weighted.select("chs", "users", F.posexplode("chs").alias("i", "a"))
    pairs = left.select("users", "i", "a", F.posexplode("chs").alias("j", "b")).where(F.col("j") > F.col("i"))
    return pairs.groupBy(
        F.col("a.source").alias("source_a"),
        F.col("a.medium").alias("medium_a"),
        F.col("b.source").alias("source_b"),
        F.col("b.medium").alias("medium_b"),
    ).agg(F.sum("users").cast("long").alias("shared_users"))


def quality_rules(events: DataFrame) -> DataFrame:
    """Rows failing each web data-quality rule (always six rows)."""
    ev = events
    login = F.col("user_id_ui")
    flags = ev.agg(
        F.count_if(F.col("event_timestamp").isNull()).alias("missing_timestamp"),
        F.count_if(login == "").alias("blank_login"),
        F.count_if(login != trimmed("user_id_ui")).alias("untrimmed_login"),
        F.count_if((F.col("event_name") == "generate_lead") & F.col("quote_number_after_generated").isNull()).alias(
            "lead_without_quote"
        ),
        F.count_if((F.col("event_name") == "purchase") & F.col("order_id_after_generated").isNull()).alias(
            "purchase_without_order"
        ),
    )
    repeats = (
        ev.groupBy(*ev.columns)
        .agg(F.count(F.lit(1)).alias("__k"))
        .agg(F.coalesce(F.sum(F.col("__k") - 1), F.lit(0)).cast("long").alias("repeated_row"))
    )
    rules = ["missing_timestamp", "blank_login", "untrimmed_login", "lead_without_quote", "purchase_without_order"]
    stacked = F.stack(F.lit(len(rules)), *[x for r in rules for x in (F.lit(r), F.col(r))])
    a = flags.select(stacked.alias("rule", "failing_rows"))
    b = repeats.select(F.lit("repeated_row").alias("rule"), F.col("repeated_row").alias("failing_rows"))
    return a.unionByName(b).select("rule", F.col("failing_rows").cast("long").alias("failing_rows"))


UNKNOWN_SOURCES = ["(direct)", "(not set)"]


def resolve_direct(sessions: DataFrame) -> DataFrame:
    """Give sessions of unknown origin the channel of the browser's latest earlier session that has one.

    Sessions are compared within a browser's day; what a day ends with is carried
    to later days in a table of one row per browser and day, so a robot's
    sessions are spread over many tasks.
    """
    known = F.col("landing_source").isNotNull() & ~F.col("landing_source").isin(UNKNOWN_SOURCES)
    channel = F.when(known, F.struct("landing_source", "landing_medium"))
    rows = sessions.select(
        "user_pseudo_id", "session_start", "landing_source", "landing_medium", channel.alias("own"), F.to_date("session_start").alias("day")
    )
    days = rows.groupBy("user_pseudo_id", "day").agg(F.max_by("own", F.when(F.col("own").isNotNull(), F.col("session_start"))).alias("end"))
    earlier = Window.partitionBy("user_pseudo_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("user_pseudo_id", "day", F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    before = Window.partitionBy("user_pseudo_id", "day").orderBy("session_start").rowsBetween(Window.unboundedPreceding, -1)
    found = F.when(F.col("own").isNull(), F.coalesce(F.last("own", ignorenulls=True).over(before), F.col("carried")))
    resolved = rows.join(carried, ["user_pseudo_id", "day"]).withColumn("found", found)
    inherited = F.col("found").isNotNull()
    return resolved.select(
        "user_pseudo_id",
        "session_start",
        "landing_source",
        "landing_medium",
        F.when(inherited, F.col("found.landing_source")).otherwise(F.col("landing_source")).alias("resolved_source"),
        F.when(inherited, F.col("found.landing_medium")).otherwise(F.col("landing_medium")).alias("resolved_medium"),
        inherited.alias("inherited"),
    )
