"""Reach from stored sketches against exact counts, and what a new day changes in the store."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import duck
from conftest import data_dir
from touchcredit.operators import reach
from touchcredit.plans import jobs as J
from touchcredit.sources.readers import Inputs
from touchcredit.sources.store import TableStore

EXACT = """
WITH users AS (
    SELECT DISTINCT coalesce(nullif(user_id_ui, ''), user_pseudo_id) AS u, source AS s, medium AS m, p AS period
    FROM (SELECT *, unnest([strftime(event_date, '%Y-%m'), 'all']) AS p FROM web_events)
    WHERE source IS NOT NULL AND medium IS NOT NULL),
sizes AS (SELECT period, s, m, count(*) AS n FROM users GROUP BY ALL),
shared AS (SELECT a.period, a.s AS s1, a.m AS m1, b.s AS s2, b.m AS m2, count(*) AS n FROM users a JOIN users b USING (period, u) GROUP BY ALL)
SELECT a.period, a.s, a.m, b.s, b.m, a.n + b.n - coalesce(c.n, 0), coalesce(c.n, 0)
FROM sizes a JOIN sizes b ON a.period = b.period AND (a.s, a.m) <= (b.s, b.m)
LEFT JOIN shared c ON c.period = a.period AND (c.s1, c.m1, c.s2, c.m2) = (a.s, a.m, b.s, b.m)
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_reach_is_close_to_exact_counts(spark, folder):
    want = {row[:5]: row[5:] for row in duck(data_dir(folder)).execute(EXACT).fetchall()}
    rows = [tuple(r) for r in J.reach_for_any_dates(spark, data_dir(folder)).collect()]
    assert {r[:5] for r in rows} == set(want) and len(rows) == len(want)
    for *key, either, both in rows:
        exact = want[tuple(key)]
        assert abs(either - exact[0]) <= 0.05 * exact[0] and abs(both - exact[1]) <= 0.05 * exact[0]
        assert key[1:3] != key[3:5] or either == both


def test_many_users_stay_within_the_error(spark):
    day = dt.date(2025, 10, 1)
    ids = F.col("id").cast("string")
    events = spark.range(200_000).select(
        F.lit(day).alias("event_date"), F.explode(F.array(F.lit("a"), F.when(F.col("id") % 4 == 0, "b"))).alias("source"),
        F.lit("m").alias("medium"), ids.alias("user_id_ui"), ids.alias("user_pseudo_id"),
    )
    rows = reach.channel_reach(reach.daily_users(events), {"day": (day, day)}).collect()
    found = {(r.source_a, r.source_b): (r.approx_either, r.approx_both) for r in rows}
    for pair, exact in {("a", "a"): (200_000, 200_000), ("a", "b"): (200_000, 50_000), ("b", "b"): (50_000, 50_000)}.items():
        assert all(abs(x - y) < 0.05 * exact[0] for x, y in zip(found[pair], exact))


def test_only_changed_days_are_summed_up_again(spark, scratch_dir):
    events = Inputs(spark, data_dir("sf0.001")).web_events.where("event_date between '2025-10-05' and '2025-10-20'")

    def summaries(until):
        folder = os.path.join(scratch_dir, until)
        events.where(F.col("event_date") <= until).write.parquet(f"{folder}/web_events.parquet")
        return J.reach_summaries_job(Inputs(spark, folder), store).table

    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    old = set(summaries("2025-10-12").inputFiles())
    table = summaries("2025-10-14")
    assert old < set(table.inputFiles())
    days = table.withColumn("file", F.input_file_name()).groupBy("event_date").agg(F.collect_set("file").alias("files")).collect()
    for row in days:
        assert (row.event_date <= dt.date(2025, 10, 12)) == all(any(f.endswith(o.split("/")[-1]) for o in old) for f in row.files)
    columns = ["event_date", "source", "medium", "events"]
    want = reach.daily_users(events.where("event_date <= '2025-10-14'")).select(*columns)
    assert sorted(map(tuple, table.select(*columns).collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
