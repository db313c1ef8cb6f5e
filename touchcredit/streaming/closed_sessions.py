"""Browser sessions written once, as soon as no event can change them any more.

*Now* is the latest event time read so far. Events may arrive up to LATENESS
behind it; a session is over when now is that far past the moment at which its
browser's silence ended it. Events further behind are set aside in a table of
their own, because their session may be out already.

Between micro-batches only open sessions are remembered, one row each. Each
batch joins its own sessions to them and stores the result, closed and open, as
one folder; the next batch reads the open rows of that folder alone. A batch that
is run again after a stop replaces its folders, so nothing is lost or repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import micros_between, order_key
from ..operators.web import SESSION_GAP_MICROS, sessionize
from ..sources.schemas import WEB_EVENTS
from .jobs import SESSION_SCHEMA, _events, _join, _root, _run
from .sinks import BatchTable

LATENESS = dt.timedelta(days=4)
GAP = dt.timedelta(microseconds=SESSION_GAP_MICROS)
STORED_SCHEMA = T.StructType([*SESSION_SCHEMA.fields, T.StructField("closed", T.BooleanType())])


def joined_sessions(parts: DataFrame) -> DataFrame:
    """Sessions of which each row holds a part; parts belong together unless more than the gap lies between them."""
    in_time = Window.partitionBy("user_pseudo_id").orderBy("session_start", "session_end")
    end_so_far = F.max("session_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(micros_between(end_so_far, F.col("session_start")) > SESSION_GAP_MICROS, F.lit(True))
    numbered = parts.withColumn("__starts", starts).withColumn(
        "__session", F.count_if("__starts").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    landing = F.min_by(F.struct("landing_source", "landing_medium"), order_key(["session_start", "landing_source", "landing_medium"]))
    return numbered.groupBy("user_pseudo_id", "__session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        landing.alias("__landing"),
    ).select("user_pseudo_id", "session_start", "session_end", "events", "__landing.*")


class ClosedSessions:
    """The tables of one closed-session stream: sessions with their state, and late events."""

    def __init__(self, spark: SparkSession, root: str):
        self.sessions = BatchTable(spark, _join(root, "sessions"), STORED_SCHEMA)
        self.late = BatchTable(spark, _join(root, "late_events"), WEB_EVENTS)

    def closed(self) -> DataFrame:
        return self.sessions.read().where("closed").select(*SESSION_SCHEMA.fieldNames())

    def open_after(self, batch_id: int) -> DataFrame:
        """Sessions still open after a batch; the latest event is always in one of them."""
        stored = self.sessions.read().where((F.col("batch_id") == batch_id) & ~F.col("closed"))
        return stored.select(*SESSION_SCHEMA.fieldNames())

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch. Events without a time or a browser id are ignored."""
        timed = batch.where("event_timestamp is not null and user_pseudo_id is not null")
        before = self.open_after(batch_id - 1)
        seen = before.agg(F.max("session_end")).first()[0]
        late = F.lit(False) if seen is None else F.col("event_timestamp") <= F.lit(seen - LATENESS)
        self.late.write(timed.where(late), batch_id)
        newest = timed.agg(F.max("event_timestamp")).first()[0]
        now = max((t for t in (seen, newest) if t is not None), default=None)
        over = F.lit(False) if now is None else F.col("session_end") <= F.lit(now - LATENESS - GAP)
        sessions = joined_sessions(before.unionByName(sessionize(timed.where(~late))))
        self.sessions.write(sessions.withColumn("closed", over), batch_id)


def run_closed_sessions(spark: SparkSession, events_stream: DataFrame, root: str) -> ClosedSessions:
    """Process the events available now; scheduled again, it goes on where it stopped."""
    tables = ClosedSessions(spark, root)
    _run(events_stream, tables.add, _join(root, "_checkpoint"))
    return tables


def stream_closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each browser session once, when it is surely over; open sessions are not in the result."""
    return run_closed_sessions(spark, _events(spark, data_dir), _root(spark, "stream_closed_sessions", data_dir)).closed()
