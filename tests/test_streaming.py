"""Streaming jobs over tables that arrive as part files, stopped and restarted between them.

The rows are dealt over the files by a hash, so they arrive late and out of
order. After the first file is processed the job stops, the others land, and it
restarts from its checkpoint. The sink must equal the batch result over all rows.
"""

import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_dir
from touchcredit.operators import changes as crm
from touchcredit.operators.web import sessionize
from touchcredit.plans import jobs as J
from touchcredit.sources.readers import Inputs
from touchcredit.sources.schemas import WEB_EVENTS
from touchcredit.streaming import jobs as S


@pytest.fixture()
def arriving(spark, scratch_dir):
    """The inputs, a landing folder with the first part of each streamed table, and a function that lands the rest."""
    inp = Inputs(spark, data_dir("sf0.001"))
    folder = os.path.join(scratch_dir, "landing")
    tables = {"web_events": inp.web_events, "crm_outcome_changes": inp.crm_outcome_changes}

    def land(parts):
        for name, rows in tables.items():
            for part in parts:
                chosen = rows.where(F.pmod(F.hash(*rows.columns), F.lit(3)) == part).coalesce(1)
                chosen.write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))

    inp.crm_outcomes.write.parquet(os.path.join(folder, "crm_outcomes.parquet"))
    land([0])
    return inp, folder, lambda: land([1, 2])


QUERIES = {
    "stitch": (S.stream_stitch_events, lambda inp: J.stitch_events(inp.spark, inp.data_dir)),
    "sessions": (S.stream_sessionize_events, lambda inp: sessionize(inp.web_events)),
    "hourly": (S.stream_hourly_channel_events, lambda inp: S.hourly_channel_counts(inp.web_events)),
    "upsert": (S.stream_outcome_upsert, lambda inp: crm.apply_changes(inp.crm_outcomes, inp.crm_outcome_changes)),
    "credits": (S.stream_conversion_credits, lambda inp: J.refresh_credits_after_changes(inp.spark, inp.data_dir)),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_restarted_stream_equals_batch(spark, arriving, name, monkeypatch):
    inp, folder, land_rest = arriving
    monkeypatch.setattr(S, "BATCH_BYTES", "1")
    stream, batch = QUERIES[name]
    early = stream(spark, folder).count()
    land_rest()
    assert spark_rows(stream(spark, folder)) == spark_rows(batch(inp))
    assert early > 0


def test_single_file_is_streamed_whole(spark):
    folder = data_dir("sf0.001")
    assert S.stream_stitch_events(spark, folder).count() == J.stitch_events(spark, folder).count()


def test_a_batch_reads_only_its_slices(spark, scratch_dir):
    table = S.BatchTable(spark, scratch_dir, WEB_EVENTS, "to_date(event_timestamp)")
    events = Inputs(spark, data_dir("sf0.001")).web_events
    table.write(events, 0)
    day = events.where("to_date(event_timestamp) = '2025-11-05'")
    slices = table.slices_of(day)
    found = table.read(slices)
    assert slices == ["2025-11-05"] and found.count() == day.count()
    assert all("slice=2025-11-05" in path for (path,) in found.select("_metadata.file_path").distinct().collect())


def test_a_large_slice_is_written_by_several_tasks(spark, scratch_dir):
    Inputs(spark, data_dir("sf0.001")).web_events.repartition(8).write.parquet(f"{scratch_dir}/arrived")
    events = spark.read.parquet(f"{scratch_dir}/arrived")
    target = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(target)
    spark.conf.set(target, "8k")
    try:
        table = S.BatchTable(spark, f"{scratch_dir}/table", WEB_EVENTS, "event_name = ''")
        table.write(events, 0)
    finally:
        spark.conf.set(target, before)
    found = table.read(["false"])
    assert spark_rows(found.select(*events.columns)) == spark_rows(events)
    assert found.select("_metadata.file_path").distinct().count() > 1


def counted(rows, reads):
    """The same rows; ``reads`` grows by their number each time they are read."""
    return rows.sparkSession.createDataFrame(rows.rdd.map(lambda row: (reads.add(1), row)[1]), rows.schema)


def odd_rows(rows, keys):
    """Rows of which some come twice and some lack their keys or everything; these are made up for the test."""
    some = rows.limit(40)
    nothing = {c: F.lit(None).cast(rows.schema[c].dataType) for c in rows.columns}
    without_keys = some.withColumns({c: nothing[c] for c in keys})
    return rows.unionByName(some).unionByName(without_keys).unionByName(some.limit(2).withColumns(nothing))


def test_credits_read_a_batch_once(spark, scratch_dir, monkeypatch):
    inp = Inputs(spark, data_dir("sf0.001"))
    events = odd_rows(inp.web_events, ["user_id_ui", "order_id_after_generated", "quote_number_after_generated"])
    changes = odd_rows(inp.crm_outcome_changes, ["order_id", "quote_id", "backend_user_id"])
    # Of two changes of a lead at the same time either may win, so one is chosen for good.
    changes = changes.dropDuplicates(["lead_id", "changed_at"]).localCheckpoint()
    events_read, changes_read = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)
    monkeypatch.setattr(S, "_run", lambda batch, handle, _: handle(batch, 0))
    batch = counted(events, events_read), counted(changes, changes_read)
    found = S.run_stream_credits(spark, *batch, inp.crm_outcomes, scratch_dir)
    assert spark_rows(found) == spark_rows(S._credits(events, crm.apply_changes(inp.crm_outcomes, changes)))
    assert (events_read.value, changes_read.value) == (events.count(), changes.count())


def test_credits_of_an_empty_batch_change_nothing(spark, scratch_dir, monkeypatch):
    inp = Inputs(spark, data_dir("sf0.001"))
    batches = [(inp.web_events, inp.crm_outcome_changes), (inp.web_events.limit(0), inp.crm_outcome_changes.limit(0))]
    monkeypatch.setattr(S, "_run", lambda batch, handle, _: handle(batch, number))
    found = []
    for number, batch in enumerate(batches):
        found.append(spark_rows(S.run_stream_credits(spark, *batch, inp.crm_outcomes, scratch_dir)))
    assert found[0] and found[0] == found[1]
