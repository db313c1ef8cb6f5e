"""Jobs that write tables: results against DuckDB, reruns, restarts and partition replace."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, spark_rows
from conftest import data_dir
from touchcredit.plans import jobs as J
from touchcredit.plans import sql as oracle
from touchcredit.sources.readers import Inputs
from touchcredit.sources.store import TableStore

QUERIES = {
    "ingest_crm_outcomes": J.ingest_crm_outcomes,
    "apply_outcome_changes": J.apply_outcome_changes,
    "refresh_credits_after_changes": J.refresh_credits_after_changes,
    "stitch_backfill_dates": J.stitch_backfill_dates,
    "attribution_full_run": J.attribution_full_run,
    "ingest_web_events": J.ingest_web_events,
    "dedupe_web_events": J.dedupe_web_events,
    "stitch_events": J.stitch_events,
    "conversion_journeys": J.conversion_journeys,
    "attribution_model_comparison": J.attribution_model_comparison,
}


def test_store_keeps_old_version_until_commit(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write(spark.range(3), "t")
    v1 = store.current_version("t")
    store.write(spark.range(5), "t")
    assert store.current_version("t") != v1
    assert store.read("t").count() == 5


TABLES = ["web_events", "crm_outcomes", "crm_outcome_changes"]


@pytest.fixture()
def inputs(spark, scratch_dir):
    """A folder of input tables, and a function that changes one of them in place."""
    folder = os.path.join(scratch_dir, "inputs")

    def put(name, change=lambda df: df):
        now = os.path.join(folder, f"{name}.parquet")
        source = now if os.path.exists(now) else os.path.join(data_dir("sf0.001"), f"{name}.parquet")
        rows = change(spark.read.parquet(source)).toArrow()
        os.makedirs(folder, exist_ok=True)
        pq.write_table(rows, f"{now}.new")
        os.replace(f"{now}.new", now)

    for name in TABLES:
        put(name)
    return folder, put


def doubled(df):
    return df.withColumn("revenue", F.col("revenue") * 2)


def more_leads(df):
    """Copies of the won leads under new ids, and fewer of the others."""
    new = df.where("status = 'won'").withColumns({"lead_id": F.concat("lead_id", F.lit("_b")), "order_id": F.concat("order_id", F.lit("_b"))})
    return df.where("status = 'won' or crc32(lead_id) % 3 > 0").unionByName(new)


def fewer_events(df):
    return df.where("crc32(user_pseudo_id) % 4 > 0 and event_date <> '2025-11-03'")


JOBS = ["attribution_full_run", "apply_outcome_changes", "refresh_credits_after_changes", "stitch_backfill_dates"]


@pytest.mark.parametrize("name", JOBS)
def test_jobs_follow_changed_inputs(spark, inputs, name):
    folder, put = inputs
    before = spark_rows(QUERIES[name](spark, folder))
    for table, change in (("crm_outcomes", doubled), ("crm_outcomes", more_leads), ("web_events", fewer_events)):
        put(table, change)
        if name == "stitch_backfill_dates" and table == "web_events":
            assert spark.read.parquet(f"{folder}/web_events.parquet").where("event_date = '2025-11-03'").isEmpty()
        assert_same(QUERIES[name](spark, folder), duck(folder), oracle.statement(name))
    assert spark_rows(QUERIES[name](spark, folder)) != before


def test_refresh_touches_only_changed_sales(spark, inputs, scratch_dir):
    folder, put = inputs
    store = TableStore(spark, scratch_dir)
    J.refresh_credits_job(Inputs(spark, folder), store)
    order = store.read("touch_credits").agg(F.min("conversion_key")).first()[0]
    put("crm_outcomes", lambda df: df.withColumn("revenue", F.when(F.col("order_id") == order, 9999.0).otherwise(F.col("revenue"))))
    changed = J.refresh_credits_job(Inputs(spark, folder), store).reports["affected_keys"]
    assert [row[0] for row in changed.collect()] in ([order], [])
    assert J.refresh_credits_job(Inputs(spark, folder), store).reports["affected_keys"].isEmpty()


def test_stopped_full_run_resumes_and_finished_run_starts_anew(spark, inputs, scratch_dir, monkeypatch):
    folder, _ = inputs
    store = TableStore(spark, scratch_dir)
    write, written = TableStore.write, []

    def stopping(self, df, name, partition_by=None):
        if len(written) == 4:
            raise KeyboardInterrupt
        written.append(name)
        return write(self, df, name, partition_by)

    monkeypatch.setattr(TableStore, "write", stopping)
    with pytest.raises(KeyboardInterrupt):
        J.attribution_full_run_job(spark, folder, store)
    monkeypatch.setattr(TableStore, "write", write)
    early = {name: store.current_version(name) for name in written}
    out = J.attribution_full_run_job(spark, folder, store)
    assert {name: store.current_version(name) for name in written} == early
    assert_same(out.table, duck(folder), oracle.statement("attribution_full_run"))
    assert all(abs(row.gap) < 1000 for row in out.reports["reconciliation"].collect())
    J.attribution_full_run_job(spark, folder, store)
    assert all(store.current_version(name) != version for name, version in early.items())


def test_jobs_store_their_reports(spark, inputs):
    folder, _ = inputs
    J.linear_attribution(spark, folder)
    store = J.job_store(spark, "linear_attribution", folder)
    rows = store.read("linear_attribution")
    assert store.read("linear_attribution_coverage").first().touchpoint_rows == rows.count()
    total = store.read("linear_attribution_total").first()[0]
    assert abs(total - rows.agg(F.sum("linear_attribution_revenue")).first()[0]) < 0.01
    J.validate_stitched_events(spark, folder)
    audit = J.job_store(spark, "validate_stitched_events", folder)
    assert audit.read("validate_stitched_events_sample").count() == 10
    J.ingest_web_events(spark, folder)
    counts = J.job_store(spark, "ingest_web_events", folder).read("web_events_row_counts").first()
    assert counts.input_rows == counts.stored_rows > 0


def test_backfill_replaces_only_its_days(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    inp = Inputs(spark, data_dir("sf0.001"))
    J.stitch_backfill_job(inp, store, dt.date(2025, 11, 1), dt.date(2025, 11, 7))
    before = store.read("stitched_events_by_day").where(F.col("event_date") == dt.date(2025, 10, 15))
    outside = spark_rows(before)
    J.stitch_backfill_job(inp, store, dt.date(2025, 11, 1), dt.date(2025, 11, 7))
    after = store.read("stitched_events_by_day").where(F.col("event_date") == dt.date(2025, 10, 15))
    assert spark_rows(after) == outside
    total = store.read("stitched_events_by_day").count()
    assert total == J.stitched_by_day(inp.web_events, inp.crm_outcomes).count()


def test_sales_with_unknown_clicks_are_written_by_many_tasks(spark, inputs, scratch_dir):
    folder, put = inputs
    put("search_ad_clicks", lambda df: df.limit(0))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = J.offline_conversions_job(Inputs(spark, folder), TableStore(spark, scratch_dir))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    unknown = result.reports["unknown_clicks"]
    assert result.table.count() == 0 and unknown.count() > 1
    assert len(unknown.inputFiles()) > 1


def export(rows, folder, name):
    rows.select(*(F.col(c).cast("string") for c in rows.columns)).write.options(header=True, escape='"').csv(f"{folder}/{name}.csv")


def test_a_clean_export_is_read_once(spark, scratch_dir):
    class EmptyingStore(TableStore):
        """Empties an export as soon as its readable rows are stored."""

        def write(self, df, name, partition_by=None):
            version = super().write(df, name, partition_by)
            for part in glob.glob(f"{scratch_dir}/{name}.csv/part-*"):
                open(part, "w").close()
            return version

    inp = Inputs(spark, data_dir("sf0.001"))
    events = inp.web_events.where("event_timestamp IS NOT NULL")
    export(events, scratch_dir, "web_events")
    export(inp.crm_outcomes, scratch_dir, "crm_outcomes")
    store = EmptyingStore(spark, f"{scratch_dir}/store")
    assert J.load_exports_job(spark, scratch_dir, store).table.count() == events.count()
    assert store.read("crm_outcomes").count() == inp.crm_outcomes.count()
    assert store.read("web_events_rejected").columns == [*events.columns, "reason"]


def test_unreadable_repeated_and_missing_rows_of_exports(spark, scratch_dir):
    inp = Inputs(spark, data_dir("sf0.001"))
    events = inp.web_events.where("event_timestamp IS NOT NULL").limit(20)
    # Made up for the test: the same rows with a time that is none.
    broken = events.withColumn("event_timestamp", F.lit("n/a"))
    export(events.union(events).withColumn("event_timestamp", F.col("event_timestamp").cast("string")).union(broken), scratch_dir, "web_events")
    export(inp.crm_outcomes.limit(0), scratch_dir, "crm_outcomes")
    store = TableStore(spark, f"{scratch_dir}/store")
    assert J.load_exports_job(spark, scratch_dir, store).table.count() == 40
    rejected = store.read("web_events_rejected").groupBy("reason").count().collect()
    assert [tuple(row) for row in rejected] == [("event_timestamp is no timestamp_ntz", 20)]
    assert store.read("crm_outcomes").count() == store.read("crm_outcomes_rejected").count() == 0
