"""Sessions that a stream closes for good, against the batch sessions of the same events."""

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_dir
from touchcredit.operators.web import sessionize
from touchcredit.sources.readers import Inputs
from touchcredit.sources.schemas import WEB_EVENTS
from touchcredit.streaming import closed_sessions as C
from touchcredit.streaming import jobs as S

START = dt.datetime(2025, 3, 1)


def events_at(spark, rows):
    """Made-up events: (browser, minutes after START or None, source)."""
    times = [(b, None if m is None else START + dt.timedelta(minutes=m), s) for b, m, s in rows]
    made = spark.createDataFrame(times, "user_pseudo_id string, event_timestamp timestamp_ntz, source string")
    return made.select(*(F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in WEB_EVENTS))


def minutes(row):
    return (row.user_pseudo_id, *((t - START).total_seconds() / 60 for t in (row.session_start, row.session_end)), row.events, row.landing_source)


def test_sessions_close_once_and_late_events_are_set_aside(spark, scratch_dir):
    tables, days = C.ClosedSessions(spark, scratch_dir), 24 * 60
    tables.add(events_at(spark, [("a", 0, "x"), ("a", 60, "y"), ("b", 10, None), ("b", None, "x")]), 0)
    assert tables.closed().count() == 0
    # An event half an hour after one session and before another joins the two; an equal time takes the smaller source.
    second = events_at(spark, [("a", 30, "z"), ("a", 0, "w"), ("c", 4 * days + 40, "x")])
    tables.add(second, 1)
    assert sorted(map(minutes, tables.closed().collect())) == [("b", 10, 10, 1, None)]
    tables.add(second, 1)
    assert tables.closed().count() == 1 and tables.open_after(1).count() == 2
    # Four days behind is late, a minute less is not.
    tables.add(events_at(spark, [("b", 40, "late"), ("b", 41, "new"), ("c", 4 * days + 90, "x")]), 2)
    assert [r.source for r in tables.late.read().collect()] == ["late"]
    assert sorted(map(minutes, tables.closed().collect())) == [
        ("a", 0, 60, 4, "w"), ("b", 10, 10, 1, None), ("b", 41, 41, 1, "new"),
    ]
    tables.add(events_at(spark, []), 3)
    assert [r.user_pseudo_id for r in tables.open_after(3).collect()] == ["c", "c"]


def over(sessions):
    """Sessions of a whole table that are over by its latest event."""
    now = sessions.agg(F.max("session_end")).first()[0]
    return sessions.where(F.col("session_end") <= F.lit(now - C.LATENESS - C.GAP))


def test_stream_stopped_between_files_equals_batch(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(S, "BATCH_BYTES", "1")
    events = Inputs(spark, data_dir("sf0.001")).web_events
    landing, root = os.path.join(scratch_dir, "web_events.parquet"), os.path.join(scratch_dir, "out")
    for first, last in (("2025-01-01", "2025-10-25"), ("2025-10-26", "2025-11-20"), ("2025-11-21", "2026-12-31")):
        events.where(F.col("event_date").between(first, last)).coalesce(1).write.mode("append").parquet(landing)
        tables = C.run_closed_sessions(spark, S.file_stream(spark, landing, WEB_EVENTS), root)
    late = tables.late.read().select("user_pseudo_id").distinct()
    last_batch = tables.sessions.read().agg(F.max("batch_id")).first()[0]
    assert last_batch == 2
    counted = tables.closed().unionByName(tables.open_after(last_batch)).agg(F.sum("events")).first()[0]
    assert counted + tables.late.read().count() == events.where("event_timestamp is not null").count()
    punctual = over(sessionize(events)).join(late, "user_pseudo_id", "left_anti")
    assert spark_rows(tables.closed().join(late, "user_pseudo_id", "left_anti")) == spark_rows(punctual)
    assert punctual.count() > 50


def test_whole_table_in_one_batch(spark):
    folder = data_dir("odd")
    assert spark_rows(C.stream_closed_sessions(spark, folder)) == spark_rows(over(sessionize(Inputs(spark, folder).web_events)))
