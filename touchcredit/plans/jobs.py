"""Jobs that write derived tables: ingestion, CRM changes, backfills, the full run.

Every job writes through a :class:`TableStore` (atomic replace: readers see
the previous version until the new one is committed) and is safe to run
again: a rerun or a restart after a stop commits the same rows.

The ``(spark, data_dir)`` functions at the bottom run a job into the store
under the session's warehouse folder and return the stored result.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import changes as crm
from ..operators import audiences, audits, channels, journeys, media, reach, web
from ..operators.conversions import conversion_matches, stitched_pairs
from ..operators.conversions import stitch_events as stitch_events_table
from ..operators.models import with_all_credits
from ..operators.touchpoints import touchpoints
from ..sources.readers import Inputs, fingerprint, split_csv, table_path
from ..sources.schemas import SCHEMAS, WEB_EVENT_COLUMNS
from ..functions.frames import attach_totals
from ..sources.store import TableStore
from . import attribution as A
from .attribution import credit_tables, reconcile

REFRESH_COLUMNS = [
    "conversion_key",
    "lead_id",
    "event_timestamp",
    "source",
    "medium",
    "event_name",
    "touchpoint_position",
    "total_touchpoints",
    "first_touch_revenue",
    "last_touch_revenue",
    "linear_revenue",
    "position_based_revenue",
    "time_decay_revenue",
]


@dataclass
class JobResult:
    table: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)


def store_reports(store: TableStore, name: str, reports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Evaluate a table's reports and store them beside it, as ``<name>_<report>``.

    One task writes a report, so reports must not grow with the input.
    """
    for report, rows in reports.items():
        store.write(rows.coalesce(1), f"{name}_{report}")
    return {report: store.read(f"{name}_{report}") for report in reports}


# ---------------------------------------------------------------- ingestion
def ingest_web_events_job(inp: Inputs, store: TableStore) -> JobResult:
    """Store every event row partitioned by reporting day and report rule failures."""
    events = inp.web_events
    store.write(events, "web_events", partition_by=["event_date"])
    stored = store.read("web_events")
    counts = attach_totals(
        events.agg(F.count(F.lit(1)).alias("input_rows")), stored.agg(F.count(F.lit(1)).alias("stored_rows"))
    )
    reports = store_reports(store, "web_events", {"row_counts": counts, "rules": web.quality_rules(stored)})
    read, written = reports["row_counts"].first()
    if read != written:
        raise RuntimeError(f"{read} events read but {written} stored")
    return JobResult(reports["rules"], reports)


def ingest_crm_outcomes_job(inp: Inputs, store: TableStore) -> JobResult:
    """Store the validated CRM snapshot and report rule violations."""
    outcomes = inp.crm_outcomes
    store.write(outcomes, "crm_outcomes")
    reports = store_reports(store, "crm_outcomes", {"rules": crm.crm_quality_rules(store.read("crm_outcomes"))})
    return JobResult(reports["rules"], reports)


def dedupe_web_events_job(inp: Inputs, store: TableStore) -> JobResult:
    """Store each distinct event row once and report rows removed."""
    events = inp.web_events
    store.write(web.dedupe_events(events), "web_events_deduplicated")
    clean = store.read("web_events_deduplicated")
    a = events.agg(F.count(F.lit(1)).alias("input_rows"))
    b = clean.agg(F.count(F.lit(1)).alias("output_rows"))
    report = attach_totals(a, b).select(
        "input_rows", "output_rows", (F.col("input_rows") - F.col("output_rows")).alias("rows_removed")
    )
    return JobResult(clean, store_reports(store, "web_events_deduplicated", {"counts": report}))


# ---------------------------------------------------------------- CRM changes
def apply_outcome_changes_job(inp: Inputs, store: TableStore) -> JobResult:
    """Merge the change feed into the stored outcome state keyed by lead id.

    The state keeps each lead's change time and tombstones for deleted leads,
    so replaying the same feed again leaves it unchanged. Leads without a change
    follow the present snapshot.
    """
    snapshot = inp.crm_outcomes
    if store.exists("crm_outcome_state"):
        state = crm.rebase_state(store.read("crm_outcome_state"), snapshot)
    else:
        state = crm.state_from_snapshot(snapshot)
    store.write(crm.merge_state(state, inp.crm_outcome_changes), "crm_outcome_state")
    return JobResult(crm.live_outcomes(store.read("crm_outcome_state")))


def _credits(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    cr = with_all_credits(touchpoints(events, outcomes))
    return cr.select(*REFRESH_COLUMNS)


def _match_prints(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per conversion key, a digest of everything its credits depend on."""
    matches = conversion_matches(events, outcomes, how="inner")
    each = F.xxhash64("lead_id", "revenue", *WEB_EVENT_COLUMNS).cast("decimal(20,0)")
    return matches.groupBy("conversion_key").agg(F.count(F.lit(1)).alias("matches"), F.sum(each).alias("digest"))


def refresh_credits_job(inp: Inputs, store: TableStore) -> JobResult:
    """Restate per-touch credits for the conversions whose CRM rows or events changed.

    A digest of each conversion's rows and events is stored with the credits.
    Only keys whose digest differs now are numbered and credited again; every
    other key's rows are carried over unchanged.
    """
    events = inp.web_events.select(*WEB_EVENT_COLUMNS)
    current = crm.apply_changes(inp.crm_outcomes, inp.crm_outcome_changes)
    store.write(_match_prints(events, current), "touch_credits_next_prints")
    prints = store.read("touch_credits_next_prints")
    if not store.exists("touch_credits_prints"):
        store.write(_credits(events, current), "touch_credits")
        keys = prints.select("conversion_key")
    else:
        old = store.read("touch_credits_prints")
        same = prints.join(old, prints.columns, "left_semi").select("conversion_key")
        every = prints.select("conversion_key").union(old.select("conversion_key")).distinct()
        store.write(every.join(same, "conversion_key", "left_anti"), "touch_credits_affected_keys")
        keys = store.read("touch_credits_affected_keys")
        kept = store.read("touch_credits").join(keys, "conversion_key", "left_anti")
        changed = current.join(keys.withColumnRenamed("conversion_key", "order_id"), "order_id", "left_semi")
        store.write(kept.unionByName(_credits(events, changed)), "touch_credits")
    # Last, so that a run that stops earlier restates the same keys again.
    store.write(prints, "touch_credits_prints")
    return JobResult(store.read("touch_credits"), {"affected_keys": keys})


def outcome_history_job(inp: Inputs, store: TableStore) -> JobResult:
    """Keep every change ever seen, and the versions of each lead that follow from them.

    A late change splits the version it falls in, because versions are cut anew
    from all changes; a change seen before adds nothing.
    """
    seen = inp.crm_outcome_changes
    if store.exists("outcome_changes_seen"):
        seen = store.read("outcome_changes_seen").unionByName(seen)
    store.write(seen.dropDuplicates(["lead_id", "changed_at"]), "outcome_changes_seen")
    store.write(crm.outcome_versions(inp.crm_outcomes, store.read("outcome_changes_seen")), "outcome_history")
    return JobResult(store.read("outcome_history"))


def offline_conversions_job(inp: Inputs, store: TableStore) -> JobResult:
    """Replace the upload of sales with their ad click; sales with only unknown click ids are set aside."""
    sent, unknown = media.offline_conversions(inp.web_events, inp.crm_outcomes, inp.search_ad_clicks)
    store.write(sent, "offline_conversions")
    store.write(unknown, "offline_conversions_unknown_clicks")
    return JobResult(store.read("offline_conversions"), {"unknown_clicks": store.read("offline_conversions_unknown_clicks")})


def quote_audience_job(inp: Inputs, store: TableStore) -> JobResult:
    """Replace the upload of browsers with an abandoned quote; how many have no cookie to name them by is stored beside it."""
    current = crm.apply_changes(inp.crm_outcomes, inp.crm_outcome_changes)
    audience, coverage = audiences.abandoned_quotes(inp.web_events, current)
    store.write(audience, "abandoned_quotes")
    return JobResult(store.read("abandoned_quotes"), store_reports(store, "abandoned_quotes", {"coverage": coverage}))


def load_exports_job(spark: SparkSession, folder: str, store: TableStore) -> JobResult:
    """Load the event and CRM exports of a folder from CSV; rows that do not fit the schema are set aside.

    Tables: each export under its name, and its unreadable rows, with the
    reason, under ``<name>_rejected``. Every row must end up in one of them.
    Rows are counted while the readable ones are written, so the text is read
    again only if there are unreadable ones.
    """
    for name in ("web_events", "crm_outcomes"):
        path = table_path(folder, name, "csv")
        seen = Observation()
        readable, rejected = split_csv(spark, path, SCHEMAS[name], seen)
        store.write(readable, name)
        exported = seen.get["rows"]
        store.write(rejected if seen.get["rejected"] else rejected.limit(0), f"{name}_rejected")
        stored = store.read(name).count() + store.read(f"{name}_rejected").count()
        if exported != stored:
            raise RuntimeError(f"{path} has {exported} rows but {stored} were stored")
    return JobResult(store.read("web_events"))


# ---------------------------------------------------------------- stored summaries
def _runs(days: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """First and last day of each run of consecutive days."""
    runs: list[tuple[dt.date, dt.date]] = []
    for day in sorted(days):
        if runs and day - runs[-1][1] == dt.timedelta(days=1):
            runs[-1] = (runs[-1][0], day)
        else:
            runs.append((day, day))
    return runs


def reach_summaries_job(inp: Inputs, store: TableStore) -> JobResult:
    """Store each day's users per channel as sketches; only days with a new number of events are summed up.

    Events replaced by as many others on the same day go unnoticed.
    """
    events = inp.web_events
    if not store.exists("daily_users"):
        store.write(reach.daily_users(events).repartitionByRange("event_date"), "daily_users")
        return JobResult(store.read("daily_users"))
    now = events.groupBy("event_date").agg(F.count(F.lit(1)).alias("present"))
    held = store.read("daily_users").groupBy("event_date").agg(F.sum("events").alias("stored"))
    changed = now.join(held, "event_date", "full").where("not present <=> stored").select("event_date").collect()
    for first, last in _runs([row[0] for row in changed]):
        days = reach.daily_users(events.where(F.col("event_date").between(F.lit(first), F.lit(last))))
        store.replace_range(days, "daily_users", "event_date", first, last)
    return JobResult(store.read("daily_users"))


# ---------------------------------------------------------------- stitched backfill
def stitched_by_day(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    pairs = stitched_pairs(
        events, outcomes, ["event_date", "event_timestamp", "source", "medium", "event_name", "gclid", "fbclid"]
    )
    return pairs.select(
        "event_date",
        "stitched_user_key",
        "event_timestamp",
        "source",
        "medium",
        "event_name",
        "gclid",
        "fbclid",
        F.col("quote_number_after_generated").alias("quote_id"),
        F.col("order_id_after_generated").alias("order_id"),
        "backend_status",
        "revenue",
        "match_quality",
    )


def stitch_backfill_job(inp: Inputs, store: TableStore, first_day: dt.date, last_day: dt.date) -> JobResult:
    """Re-stitch the events of ``first_day..last_day`` and replace exactly those days, emptied ones too."""
    if not store.exists("stitched_events_by_day"):
        store.write(stitched_by_day(inp.web_events, inp.crm_outcomes), "stitched_events_by_day", ["event_date"])
    in_range = F.col("event_date").between(F.lit(first_day), F.lit(last_day))
    days = stitched_by_day(inp.web_events.where(in_range), inp.crm_outcomes)
    store.replace_range(days, "stitched_events_by_day", "event_date", first_day, last_day)
    stored = store.read("stitched_events_by_day").where(in_range)
    return JobResult(stored.select(*days.columns))


# ---------------------------------------------------------------- full run
FULL_RUN_TABLES = [
    "stitched_events",
    "conversion_journeys",
    "touchpoint_attribution",
    "linear_attribution",
    "position_based_attribution",
    "time_decay_attribution",
    "attribution_model_comparison",
]


def attribution_full_run_job(spark: SparkSession, data_dir: str, store: TableStore) -> JobResult:
    """Raw inputs to the model comparison, writing every derived table.

    A run belongs to the present input files. If it stops, the next one over the
    same files skips the tables it finished; once it is through, or when a file
    has changed, every table is made anew. The per-touch credit pass is stored
    once, and the four credit tables and the comparison are cut from it.
    """
    inp = Inputs(spark, data_dir)
    ev, oc = inp.web_events, inp.crm_outcomes
    run_id = store.open_run(fingerprint(spark, data_dir, ["web_events", "crm_outcomes"]))
    store.write_once(stitch_events_table(ev, oc), "stitched_events", run_id)
    store.write_once(journeys.conversion_journeys(conversion_matches(ev, oc, how="left")), "conversion_journeys", run_id)
    store.write_once(
        with_all_credits(touchpoints(ev, oc)), "touch_credits_all", run_id
    )
    all_credits = store.read("touch_credits_all")
    for name, table in credit_tables(all_credits).items():
        store.write_once(table, name, run_id)
    store.write_once(
        channels.compare_models(all_credits).select(*channels.COMPARISON_COLUMNS), "attribution_model_comparison", run_id
    )
    reports = store_reports(store, "attribution", {"reconciliation": reconcile(all_credits, oc)})
    store.finish_run(run_id)
    return JobResult(store.read("attribution_model_comparison"), reports)


# ---------------------------------------------------------------- registered queries
def job_store(spark: SparkSession, job: str, data_dir: str) -> TableStore:
    """Store of one job over one input folder, under the session's warehouse.

    Keyed by the input folder, so reruns over the same inputs find (and
    replace) their own tables and never mix in another folder's state.
    """
    import hashlib

    from ..sources.store import default_root

    tag = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    return TableStore(spark, f"{default_root(spark)}/{job}/{tag}")


def _stored(spark: SparkSession, data_dir: str, job: str, table: str, rows: DataFrame, reports=None) -> DataFrame:
    """Replace a job's stored table, store its reports, made from the stored rows, and return the table."""
    store = job_store(spark, job, data_dir)
    store.write(rows, table)
    stored = store.read(table)
    if reports is not None:
        store_reports(store, table, reports(stored))
    return stored


def stitch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored stitched table and return it; rows per link type are stored beside it."""
    return _stored(
        spark, data_dir, "stitch_events", "stitched_events", A.stitch_events_query(spark, data_dir),
        lambda t: {"match_counts": audits.match_counts(t)},
    )


def conversion_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored journeys and return them, with a summary, the top ten and the untouched ones beside them."""
    return _stored(
        spark, data_dir, "conversion_journeys", "conversion_journeys", A.conversion_journeys(spark, data_dir),
        lambda t: {
            "summary": journeys.journey_summary(t),
            "top": journeys.top_journeys(t, 10),
            "untouched": journeys.untouched_conversions(t),
        },
    )


def _credit_table(spark: SparkSession, data_dir: str, table: str, credit_columns: list[str]) -> DataFrame:
    """Store one per-touch credit table with its coverage, credit per channel and total."""
    return _stored(
        spark, data_dir, table, table, credit_tables(A.credits(spark, data_dir))[table],
        lambda t: {
            "coverage": t.agg(F.count(F.lit(1)).alias("touchpoint_rows"), F.countDistinct("conversion_key").alias("conversions")),
            "by_channel": channels.channel_revenue(t, credit_columns),
            "total": channels.credit_totals(t, credit_columns),
        },
    )


def first_last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _credit_table(spark, data_dir, "touchpoint_attribution", ["first_touch_revenue", "last_touch_revenue"])


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _credit_table(spark, data_dir, "linear_attribution", ["linear_attribution_revenue"])


def position_based_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _credit_table(spark, data_dir, "position_based_attribution", ["position_based_revenue"])


def time_decay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _credit_table(spark, data_dir, "time_decay_attribution", ["time_decay_revenue"])


def attribution_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored five-model comparison and return it, with each model's total beside it."""
    name = "attribution_model_comparison"
    return _stored(spark, data_dir, name, name, A.comparison(spark, data_dir), lambda t: {"totals": channels.model_totals(t)})


def _audited(spark: SparkSession, data_dir: str, job: str, reports) -> dict[str, DataFrame]:
    """Stitch once, then store and return the reports made from the stored rows."""
    store, inp = job_store(spark, job, data_dir), Inputs(spark, data_dir)
    store.write(A.stitch_events_query(spark, data_dir), "stitched_events")
    return store_reports(store, job, reports(inp, store.read("stitched_events")))


def validate_stitched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link types per event name; the stitched table's schema and a sample are stored beside them."""
    return _audited(spark, data_dir, "validate_stitched_events", lambda _, s: A.validation_report(s))["by_event"]


def backend_truth_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM truth against the stitched table; row counts, summaries and duplicated orders are stored beside it."""
    return _audited(spark, data_dir, "backend_truth_check", A.backend_truth_report)["totals"]


def join_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes duplicated by the link; row, identity and link-type counts are stored beside them."""
    return _audited(spark, data_dir, "join_quality_audit", A.join_quality_report)["duplicated_outcomes"]


def dedupe_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_web_events_job(Inputs(spark, data_dir), job_store(spark, "dedupe_web_events", data_dir)).table


def ingest_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_web_events_job(Inputs(spark, data_dir), job_store(spark, "ingest_web_events", data_dir)).table


def ingest_crm_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_crm_outcomes_job(Inputs(spark, data_dir), job_store(spark, "ingest_crm_outcomes", data_dir)).table


def apply_outcome_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_outcome_changes_job(Inputs(spark, data_dir), job_store(spark, "apply_outcome_changes", data_dir)).table


def refresh_credits_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_credits_job(Inputs(spark, data_dir), job_store(spark, "refresh_credits_after_changes", data_dir)).table


def stitch_backfill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stitch_backfill_job(
        Inputs(spark, data_dir),
        job_store(spark, "stitch_backfill_dates", data_dir),
        dt.date(2025, 11, 1),
        dt.date(2025, 11, 7),
    ).table


def attribution_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution_full_run_job(spark, data_dir, job_store(spark, "attribution_full_run", data_dir)).table


def outcome_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every CRM lead, to report as of any past moment."""
    return outcome_history_job(Inputs(spark, data_dir), job_store(spark, "outcome_history", data_dir)).table


def offline_conversion_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM sales with the search-ad click that led to each, ready to upload."""
    return offline_conversions_job(Inputs(spark, data_dir), job_store(spark, "offline_conversion_export", data_dir)).table


def abandoned_quote_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browsers that asked for a quote lately but haven't bought, ready to upload as an audience."""
    return quote_audience_job(Inputs(spark, data_dir), job_store(spark, "abandoned_quote_audience", data_dir)).table


def crm_state_at_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web event with the lead version that the CRM held at that moment."""
    store = job_store(spark, "crm_state_at_visit", data_dir)
    versions = outcome_history_job(Inputs(spark, data_dir), store).table
    return crm.state_at_events(Inputs(spark, data_dir).web_events, versions)


def reach_for_any_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that any two channels reached, alone and together, per month and over all days."""
    daily = reach_summaries_job(Inputs(spark, data_dir), job_store(spark, "reach_for_any_dates", data_dir)).table
    first, last = daily.agg(F.min("event_date"), F.max("event_date")).first()
    periods = {**reach.months_between(first, last), "all": (first, last)} if first else {}
    return reach.channel_reach(daily, periods)
