"""Continuous versions of the stitching, sessions, hourly counts, CRM upserts and credits.

Each job reads its inputs as file streams (new Parquet files landing in a
folder, with declared schemas), processes micro-batches with
``foreachBatch`` and keeps its progress in a checkpoint folder, so it can be
stopped and restarted at any point. Late and out-of-order rows are never
dropped: results that they can change are restated per key (see
:mod:`.sinks`). ``run_*`` functions process everything available and stop
(``trigger(availableNow=True)``); scheduled again, they continue from the
checkpoint. A long-running deployment uses the same functions with a
processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import changes as crm
from ..operators.conversions import conversion_matches, stitch_events
from ..operators.models import with_all_credits
from ..operators.touchpoints import touchpoints
from ..operators.web import sessionize
from ..sources.readers import table_path
from ..sources.schemas import CRM_OUTCOME_CHANGES, WEB_EVENT_COLUMNS, WEB_EVENTS
from .sinks import BatchTable, RestatedTable, _join

STITCHED_SCHEMA = T.StructType(
    [
        T.StructField("stitched_user_key", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("gclid", T.StringType()),
        T.StructField("fbclid", T.StringType()),
        T.StructField("quote_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("backend_status", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("match_quality", T.StringType()),
    ]
)
SESSION_SCHEMA = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("session_start", T.TimestampNTZType()),
        T.StructField("session_end", T.TimestampNTZType()),
        T.StructField("events", T.LongType()),
        T.StructField("landing_source", T.StringType()),
        T.StructField("landing_medium", T.StringType()),
    ]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("browsers", T.LongType()),
    ]
)
HOURLY_KEY = T.StructType(HOURLY_SCHEMA.fields[:3])
CREDIT_SCHEMA = T.StructType(
    [
        T.StructField("conversion_key", T.StringType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("touchpoint_position", T.LongType()),
        T.StructField("total_touchpoints", T.LongType()),
        T.StructField("first_touch_revenue", T.DoubleType()),
        T.StructField("last_touch_revenue", T.DoubleType()),
        T.StructField("linear_revenue", T.DoubleType()),
        T.StructField("position_based_revenue", T.DoubleType()),
        T.StructField("time_decay_revenue", T.DoubleType()),
    ]
)
STATE_SCHEMA = T.StructType(
    [T.StructField("lead_id", T.StringType()), T.StructField("changed_at", T.TimestampNTZType()),
     T.StructField("deleted", T.BooleanType())]
    + [f for f in CRM_OUTCOME_CHANGES.fields if f.name not in ("lead_id", "changed_at", "change_type")]
)


BATCH_BYTES = 4 << 30
SLICES = 256


def file_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """New Parquet files at ``path``, oldest first, about BATCH_BYTES of them per micro-batch.

    The path is a single file, a folder of files or a pattern; what it names may
    change from one to the other between runs.
    """
    # A file source takes a plain path to be a folder, and a pattern for anything.
    pattern = path if any(c in path for c in "*?[{") else f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(pattern)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ---------------------------------------------------------------- stitching
def run_stream_stitch(spark: SparkSession, events_stream: DataFrame, outcomes: DataFrame, root: str) -> DataFrame:
    """Stitch each micro-batch of events against a fixed CRM snapshot; append exactly once."""
    sink = BatchTable(spark, _join(root, "stitched_events"), STITCHED_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.write(stitch_events(batch, outcomes), batch_id)

    _run(events_stream, handle, _join(root, "_checkpoint"))
    return sink.read().drop("batch_id")


# ---------------------------------------------------------------- sessions and hourly counts
def _raw_events(spark: SparkSession, root: str, sliced_by: str | None = None) -> BatchTable:
    return BatchTable(spark, _join(root, "events_seen"), WEB_EVENTS, sliced_by)


def run_stream_sessions(spark: SparkSession, events_stream: DataFrame, root: str) -> DataFrame:
    """Sessions restated for every browser that received events in a batch.

    Events seen are stored in slices of browsers, and a batch reads only the
    slices of its own browsers.
    """
    raw = _raw_events(spark, root, f"pmod(xxhash64(user_pseudo_id), {SLICES})")
    out = RestatedTable(spark, _join(root, "sessions"), T.StructType(SESSION_SCHEMA.fields[:1]), SESSION_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        raw.write(batch, batch_id)
        touched = batch.select("user_pseudo_id").distinct()
        seen = raw.read(raw.slices_of(touched)).where(F.col("batch_id") <= batch_id).select(*WEB_EVENT_COLUMNS)
        history = seen.join(touched, seen["user_pseudo_id"].eqNullSafe(touched["user_pseudo_id"]), "left_semi")
        out.restate(touched, sessionize(history), batch_id)

    _run(events_stream, handle, _join(root, "_checkpoint"))
    return out.read()


def hour_start(ts: str = "event_timestamp") -> F.Column:
    """The wall-clock hour a timestamp falls in (no time zone involved)."""
    t = F.col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def hourly_channel_counts(events: DataFrame) -> DataFrame:
    """Events and distinct browsers per (hour of event time, source, medium)."""
    timed = events.where(F.col("event_timestamp").isNotNull()).withColumn("window_start", hour_start())
    return timed.groupBy("window_start", "source", "medium").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_pseudo_id").alias("browsers")
    )


def run_stream_hourly(spark: SparkSession, events_stream: DataFrame, root: str) -> DataFrame:
    """Hourly counts restated for every (hour, channel) that received events in a batch.

    Events seen are stored by day, and a batch reads only the days it adds to.
    """
    raw = _raw_events(spark, root, "to_date(event_timestamp)")
    out = RestatedTable(spark, _join(root, "hourly"), HOURLY_KEY, HOURLY_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        raw.write(batch, batch_id)
        hour = hour_start()
        touched = (
            batch.where(F.col("event_timestamp").isNotNull())
            .select(hour.alias("window_start"), "source", "medium")
            .distinct()
        )
        days = raw.slices_of(batch.where(F.col("event_timestamp").isNotNull()))
        seen = raw.read(days).where(F.col("batch_id") <= batch_id).select(*WEB_EVENT_COLUMNS).withColumn("__w", hour)
        on = [seen["__w"] == touched["window_start"], seen["source"].eqNullSafe(touched["source"]),
              seen["medium"].eqNullSafe(touched["medium"])]
        history = seen.join(touched, on, "left_semi").drop("__w")
        out.restate(touched, hourly_channel_counts(history), batch_id)

    _run(events_stream, handle, _join(root, "_checkpoint"))
    return out.read()


# ---------------------------------------------------------------- CRM upsert
class OutcomeState:
    """CRM state keyed by lead id: each lead's change time, tombstone flag and image.

    Leads fall into slices. A micro-batch merges its changes into the slices of
    its leads and writes those; the newest batch that wrote a slice holds its
    state, and slices never written are as in the snapshot.
    """

    def __init__(self, spark: SparkSession, root: str, snapshot: DataFrame):
        self.spark = spark
        self.table = BatchTable(spark, _join(root, "outcome_state"), STATE_SCHEMA, f"pmod(xxhash64(lead_id), {SLICES})")
        self.snapshot = snapshot

    def current(self, before: int | None = None, slices: list[str | None] | None = None) -> DataFrame:
        """The state of all or some slices, after every stored batch or those before ``before``."""
        states = self.table.read(slices)
        if before is not None:
            states = states.where(F.col("batch_id") < before)
        latest = states.groupBy("slice").agg(F.max("batch_id").alias("batch_id"))
        stored = states.join(latest, ["slice", "batch_id"], "left_semi")
        base = crm.state_from_snapshot(self.snapshot).withColumn("slice", F.expr(self.table.sliced_by).cast("string"))
        if slices is not None:
            base = base.where(F.col("slice").isin([s for s in slices if s is not None]))
        untouched = base.join(latest, "slice", "left_anti")
        columns = STATE_SCHEMA.fieldNames()
        return stored.select(*columns).unionByName(untouched.select(*columns))

    def merge(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch's changes; returns the whole state after it."""
        touched = self.table.slices_of(changes)
        self.table.write(crm.merge_state(self.current(batch_id, touched), changes), batch_id)
        return self.current(batch_id + 1)


def run_stream_upsert(spark: SparkSession, changes_stream: DataFrame, snapshot: DataFrame, root: str) -> DataFrame:
    """Merge each micro-batch of CRM changes into the stored outcome state."""
    state = OutcomeState(spark, root, snapshot)

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.merge(batch, batch_id)

    _run(changes_stream, handle, _join(root, "_checkpoint"))
    return crm.live_outcomes(state.current())


# ---------------------------------------------------------------- credits
def tagged_union(events_stream: DataFrame, changes_stream: DataFrame) -> DataFrame:
    """One stream carrying both inputs, so each micro-batch handles both in order."""
    ev = events_stream.select(F.struct(*WEB_EVENT_COLUMNS).alias("event"), F.lit(None).cast(CRM_OUTCOME_CHANGES).alias("change"))
    ch = changes_stream.select(
        F.lit(None).cast(WEB_EVENTS).alias("event"), F.struct(*CRM_OUTCOME_CHANGES.fieldNames()).alias("change")
    )
    return ev.unionByName(ch)


def _credits(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    cr = with_all_credits(touchpoints(events, outcomes))
    return cr.select(*CREDIT_SCHEMA.fieldNames())


def run_stream_credits(
    spark: SparkSession, events_stream: DataFrame, changes_stream: DataFrame, snapshot: DataFrame, root: str
) -> DataFrame:
    """Per-touch credits restated for every sale touched by a new event or a CRM change.

    Each micro-batch first stores its events and CRM changes, then merges the
    changes, then recomputes, from all events seen so far and the current CRM,
    every conversion key whose rows changed or that a new event matches.
    """
    raw = _raw_events(spark, root)
    received = BatchTable(spark, _join(root, "changes_seen"), CRM_OUTCOME_CHANGES)
    affected = BatchTable(spark, _join(root, "affected_keys"), T.StructType(CREDIT_SCHEMA.fields[:1]))
    state = OutcomeState(spark, root, snapshot)
    out = RestatedTable(spark, _join(root, "credits"), T.StructType(CREDIT_SCHEMA.fields[:1]), CREDIT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Each use of a micro-batch reads its files anew with all columns; what is stored is read by column.
        new_events = raw.keep(batch.where(F.col("event").isNotNull()).select("event.*"), batch_id)
        new_changes = received.keep(batch.where(F.col("change").isNotNull()).select("change.*"), batch_id)
        before = crm.live_outcomes(state.current(batch_id))
        after = crm.live_outcomes(state.merge(new_changes, batch_id))
        changed = crm.affected_conversion_keys(before, after, new_changes)
        hit = conversion_matches(new_events, after, how="inner").select("conversion_key")
        keys = affected.keep(changed.unionByName(hit).distinct(), batch_id)
        conv = after.join(keys.withColumnRenamed("conversion_key", "order_id"), "order_id", "left_semi")
        seen = raw.read().where(F.col("batch_id") <= batch_id).drop("batch_id")
        out.restate(keys, _credits(seen, conv), batch_id)

    _run(tagged_union(events_stream, changes_stream), handle, _join(root, "_checkpoint"))
    return out.read()


# ---------------------------------------------------------------- registered queries
def _root(spark: SparkSession, job: str, data_dir: str) -> str:
    from ..plans.jobs import job_store

    return job_store(spark, job, data_dir).root


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_stream(spark, table_path(data_dir, "web_events"), WEB_EVENTS)


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_stream(spark, table_path(data_dir, "crm_outcome_changes"), CRM_OUTCOME_CHANGES)


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..sources.readers import Inputs

    return Inputs(spark, data_dir).crm_outcomes


def stream_stitch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_stream_stitch(spark, _events(spark, data_dir), _snapshot(spark, data_dir), _root(spark, "stream_stitch_events", data_dir))


def stream_sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_stream_sessions(spark, _events(spark, data_dir), _root(spark, "stream_sessionize_events", data_dir))


def stream_hourly_channel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_stream_hourly(spark, _events(spark, data_dir), _root(spark, "stream_hourly_channel_events", data_dir))


def stream_outcome_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_stream_upsert(spark, _changes(spark, data_dir), _snapshot(spark, data_dir), _root(spark, "stream_outcome_upsert", data_dir))


def stream_conversion_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_stream_credits(
        spark, _events(spark, data_dir), _changes(spark, data_dir), _snapshot(spark, data_dir),
        _root(spark, "stream_conversion_credits", data_dir),
    )


__all__ = [
    "file_stream",
    "hourly_channel_counts",
    "run_stream_credits",
    "run_stream_hourly",
    "run_stream_sessions",
    "run_stream_stitch",
    "run_stream_upsert",
    "stream_conversion_credits",
    "stream_hourly_channel_events",
    "stream_outcome_upsert",
    "stream_sessionize_events",
    "stream_stitch_events",
]
