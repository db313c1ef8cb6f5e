"""CRM snapshot quality and the CRM change feed.

The change feed carries each changed lead's full new image; replaying it in
``changed_at`` order gives the current CRM. Only a lead's latest change
matters, so the replay is an aggregation (``max_by`` per lead), not a
sequential loop, and redelivered or late rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.schemas import CRM_COLUMNS
from .asof import as_of, key_minutes, timelines
from .conversions import STITCH_KEYS

IMAGE_COLUMNS = [c for c in CRM_COLUMNS if c != "lead_id"]
KNOWN_STATUSES = ["won", "lost", "nurture", "open"]


def crm_quality_rules(outcomes: DataFrame) -> DataFrame:
    """Rows breaking each CRM rule that would distort revenue (always six rows)."""
    st = F.col("status")
    flags = outcomes.agg(
        F.count_if((st == "won") & F.col("order_id").isNull()).alias("won_without_order"),
        F.count_if((st == "won") & (F.col("revenue").isNull() | (F.col("revenue") <= 0))).alias("won_without_revenue"),
        F.count_if(F.col("order_id").isNotNull() & (st.isNull() | (st != "won"))).alias("order_not_won"),
        F.count_if(st.isNull() | ~st.isin(*KNOWN_STATUSES)).alias("unknown_status"),
    )
    repeats = (
        outcomes.groupBy(*outcomes.columns)
        .agg(F.count(F.lit(1)).alias("__k"))
        .agg(F.coalesce(F.sum(F.col("__k") - 1), F.lit(0)).cast("long").alias("repeated_row"))
    )
    # A row's order is shared when another lead id carries the same order id.
    per_order = (
        outcomes.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("__rows"), F.countDistinct("lead_id").alias("__leads"),
             F.count_if(F.col("lead_id").isNull()).alias("__null_leads"))
    )
    shared = per_order.agg(
        F.coalesce(
            F.sum(F.when((F.col("__leads") + F.when(F.col("__null_leads") > 0, 1).otherwise(0)) > 1, F.col("__rows"))),
            F.lit(0),
        ).cast("long").alias("shared_order")
    )
    rules = ["won_without_order", "won_without_revenue", "order_not_won", "unknown_status"]
    stacked = F.stack(F.lit(len(rules)), *[x for r in rules for x in (F.lit(r), F.col(r))])
    return (
        repeats.select(F.lit("repeated_row").alias("rule"), F.col("repeated_row").alias("failing_rows"))
        .unionByName(flags.select(stacked.alias("rule", "failing_rows")))
        .unionByName(shared.select(F.lit("shared_order").alias("rule"), F.col("shared_order").alias("failing_rows")))
        .select("rule", F.col("failing_rows").cast("long").alias("failing_rows"))
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Each changed lead's latest change: ``lead_id, changed_at, deleted`` and the image."""
    image = F.struct(F.col("changed_at"), (F.col("change_type") == "delete").alias("deleted"), *[F.col(c) for c in IMAGE_COLUMNS])
    latest = changes.groupBy("lead_id").agg(F.max_by(image, F.col("changed_at")).alias("__c"))
    return latest.select("lead_id", "__c.*")


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The current CRM: snapshot leads without changes plus each changed lead's latest live image."""
    base = snapshot.dropDuplicates(["lead_id"])
    latest = latest_changes(changes)
    unchanged = base.join(latest.select("lead_id"), "lead_id", "left_anti")
    live = latest.where(~F.col("deleted"))
    return unchanged.select(*CRM_COLUMNS).unionByName(live.select(*CRM_COLUMNS))


def merge_state(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into a keyed state of ``lead_id, changed_at, deleted`` + image.

    A change older than the state's version of the lead is ignored; deleted
    leads stay as tombstones so a late, older change cannot bring them back.
    Snapshot rows carry a NULL ``changed_at`` and lose to any change.
    """
    incoming = latest_changes(changes)
    both = state.unionByName(incoming.select(*state.columns))
    order = F.struct(F.col("changed_at").isNotNull().alias("has_time"), F.col("changed_at"))
    row = F.struct(*[F.col(c) for c in state.columns if c != "lead_id"])
    return both.groupBy("lead_id").agg(F.max_by(row, order).alias("__r")).select("lead_id", "__r.*")


def state_from_snapshot(snapshot: DataFrame) -> DataFrame:
    base = snapshot.dropDuplicates(["lead_id"])
    return base.select(
        "lead_id", F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(False).alias("deleted"), *IMAGE_COLUMNS
    )


def rebase_state(state: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Put the present snapshot under a stored state: changes stay, older snapshot rows go."""
    changed = state.where(F.col("changed_at").isNotNull())
    base = state_from_snapshot(snapshot).join(changed.select("lead_id"), "lead_id", "left_anti")
    return changed.unionByName(base.select(*state.columns))


def live_outcomes(state: DataFrame) -> DataFrame:
    return state.where(~F.col("deleted")).select(*CRM_COLUMNS)


def affected_conversion_keys(before: DataFrame, after: DataFrame, changed_leads: DataFrame) -> DataFrame:
    """Order ids whose conversion rows may differ between two CRM states."""
    keys = changed_leads.select("lead_id").distinct()
    old = before.join(keys, "lead_id").select(F.col("order_id").alias("conversion_key"))
    new = after.join(keys, "lead_id").select(F.col("order_id").alias("conversion_key"))
    return old.unionByName(new).where(F.col("conversion_key").isNotNull()).distinct()


def outcome_versions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every lead with the time it became valid and the time the next change ended it."""
    first = snapshot.dropDuplicates(["lead_id"]).select(
        "lead_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit("snapshot").alias("change_type"), *IMAGE_COLUMNS
    )
    later = changes.dropDuplicates(["lead_id", "changed_at"]).select(
        "lead_id", F.col("changed_at").alias("valid_from"), "change_type", *IMAGE_COLUMNS
    )
    by_time = Window.partitionBy("lead_id").orderBy(F.col("valid_from").asc_nulls_first())
    versions = first.unionByName(later).withColumn("valid_to", F.lead("valid_from").over(by_time))
    return versions.where("change_type <> 'delete'").select("lead_id", "valid_from", "valid_to", *IMAGE_COLUMNS)


def state_at_events(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Each event with what the CRM knew of its visitor at that moment.

    Of the leads that share the event's login, order or quote id, the one created last
    counts, ties by lead id. A version from the snapshot counts from its latest known
    date on, because earlier states are unknown. Without a lead, or for events without
    a time, the lead's columns are NULL. Every event row stays once.
    """
    known = F.struct("created_at", "lead_id", "valid_from", "status", "sales_stage", "revenue")
    since = F.coalesce("valid_from", F.greatest("sale_at", "created_at"), F.lit("0001-01-01").cast("timestamp_ntz"))
    leads = versions.select("backend_user_id", "order_id", "quote_id", known.alias("lead"), since.alias("start"), F.col("valid_to").alias("end"))
    shown = ["event_timestamp", "user_pseudo_id", "event_name", "source", "medium"]
    found = events.select(*shown, *(key for key, _ in STITCH_KEYS))
    for n, (event_key, lead_key) in enumerate(STITCH_KEYS):
        lines = timelines(leads.withColumnRenamed(lead_key, event_key), [event_key], "lead")
        found = as_of(found, lines, event_key, "event_timestamp", "lead", f"lead_{n}", key_minutes(events, event_key, "event_timestamp"))
    lead = F.greatest(*(f"lead_{n}" for n in range(len(STITCH_KEYS))))
    return found.withColumn("lead", lead).select(*shown, *(F.col(f"lead.{c}") for c in ["lead_id", "valid_from", "status", "sales_stage", "revenue"]))
