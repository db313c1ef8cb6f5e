"""Operators on small rows the tests build: a hand-worked journey set, properties and plans.

All ids, times and amounts below are made up for the tests.
"""

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import data_dir
from touchcredit.functions.money import money_text, money_total, round2
from touchcredit.operators import channels
from touchcredit.operators.conversions import stitch_events
from touchcredit.operators.matching import join_any_key
from touchcredit.operators.models import with_all_credits
from touchcredit.operators.sequencing import number_in_order
from touchcredit.operators.touchpoints import touchpoints
from touchcredit.plans import attribution, insights
from touchcredit.sources.readers import Inputs, split_csv
from touchcredit.sources.schemas import CRM_OUTCOMES, WEB_EVENTS


def _t(day, hour):
    return None if day is None else dt.datetime(2024, 1, day, hour)


def _events(spark, rows):
    """Event rows: (id, day, hour, browser, login, name, source, quote, order)."""
    out = []
    for i, day, hour, browser, login, name, source, quote, order in rows:
        d = dict.fromkeys(WEB_EVENTS.fieldNames())
        d.update(
            event_timestamp=_t(day, hour), event_date=dt.date(2024, 1, day or 1), user_pseudo_id=browser,
            session_id=f"s{i}", user_id_ui=login, event_name=name, source=source, medium="web",
            quote_number_after_generated=quote, order_id_after_generated=order, custom_event=str(i),
        )
        out.append(Row(**d))
    return spark.createDataFrame(out, WEB_EVENTS)


def _outcomes(spark, rows):
    """CRM rows: (lead, user, quote, order, status, revenue)."""
    out = []
    for lead, user, quote, order, status, revenue in rows:
        d = dict.fromkeys(CRM_OUTCOMES.fieldNames())
        d.update(backend_user_id=user, lead_id=lead, quote_id=quote, order_id=order, created_at=_t(1, 0),
                 sale_at=_t(5, 23), status=status, revenue=float(revenue), source_system="CRM")
        out.append(Row(**d))
    return spark.createDataFrame(out, CRM_OUTCOMES)


# A hand-worked fixture: logins, empty logins, ties, an untimed event, a
# user with two orders, a sale with no events and rows that are not sales.
EVENTS = [
    (1, 1, 9, "p1", "u1", "page_view", "social", None, None),
    (2, 2, 9, "p1", "u1", "page_view", "organic", None, None),
    (3, 3, 9, "p1", "u1", "generate_lead", "direct", "q1", None),
    (4, 4, 9, "p1", "u1", "purchase", "search", "q1", "o1"),
    (5, 1, 10, "p2", None, "page_view", "social", None, None),
    (6, 2, 10, "p2", "", "generate_lead", "social", "q2", None),
    (7, 3, 10, "p2", None, "purchase", "search", "q2", "o2"),
    (8, 1, 11, "p3", "u3", "page_view", "direct", None, None),
    (9, 1, 11, "p3", "u3", "page_view", "organic", None, None),
    (10, 5, 11, "p3", "u3", "purchase", "direct", "q3", "o3"),
    (11, 9, 12, "p4", "u4", "page_view", "search", None, None),
    (12, None, 0, "p4", "u4", "page_view", "social", None, None),
    (13, 2, 13, "p7", "u7", "generate_lead", "social", "q7", None),
    (14, 2, 14, "p9", "u9", "page_view", "direct", None, None),
]
OUTCOMES = [
    ("L1", "u1", "q1", "o1", "won", 100),
    ("L2", "be2", "q2", "o2", "won", 60),
    ("L3", "u3", "q3", "o3", "won", 100),
    ("L4", "u4", "q4", "o4", "won", 40),
    ("L5", "u4", "q5", "o5", "won", 10),
    ("L6", "be6", "q6", "o6", "won", 25),
    ("L7", "u7", "q7", None, "lost", 0),
    ("L8", "u8", "q8", "o8", "won", 0),
    ("L9", "u9", "q9", None, "won", 30),
]


def test_hand_worked_comparison(spark):
    ev, oc = _events(spark, EVENTS), _outcomes(spark, OUTCOMES)
    comp = {r.source: r for r in channels.compare_models(with_all_credits(touchpoints(ev, oc))).collect()}
    want = {
        "search": (50, 210, 105, 120, 130, 160, channels.ROLE_CLOSER),
        "social": (160, 0, 55, 70, 30, 160, channels.ROLE_DISCOVERY),
        "direct": (100, 100, 91.66, 90, 96.67, 10, channels.ROLE_ASSIST),
        "organic": (0, 0, 58.33, 30, 53.33, 58.33, channels.ROLE_ASSIST),
    }
    for src, (f, la, li, p, d, spread, role) in want.items():
        r = comp[src]
        got = (r.first_touch_revenue, r.last_touch_revenue, r.linear_revenue, r.position_based_revenue,
               r.time_decay_revenue, r.model_spread, r.likely_channel_role)
        assert got == (f, la, li, p, d, spread, role), (src, got)
    totals = {r.model: r.total_revenue for r in channels.model_totals(
        channels.compare_models(with_all_credits(touchpoints(ev, oc)))).collect()}
    assert totals == {"first_touch": 310, "last_touch": 310, "linear": 309.99, "position_based": 310, "time_decay": 310}


def test_duplicate_order_pools_both_rows(spark):
    ev = _events(spark, EVENTS)
    oc = _outcomes(spark, OUTCOMES + [("L2b", "be2", "q2", "o2", "won", 60)])
    t = with_all_credits(touchpoints(ev, oc)).where("conversion_key = 'o2'")
    rows = t.collect()
    assert len(rows) == 4 and all(r.linear_revenue == 15 for r in rows)
    assert sorted(r.touchpoint_position for r in rows) == [1, 2, 3, 4]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "", None]), st.sampled_from(["x", "y", None]), st.sampled_from(["1", None])), max_size=12),
    st.lists(st.tuples(st.sampled_from(["a", "b", "", None]), st.sampled_from(["x", "y", None]), st.sampled_from(["1", "2", None])), max_size=8),
)
def test_any_key_join_equals_or_join(spark, left_rows, right_rows):
    left = spark.createDataFrame([(i, *r) for i, r in enumerate(left_rows)], "lid int, l1 string, l2 string, l3 string")
    right = spark.createDataFrame([(i, *r) for i, r in enumerate(right_rows)], "rid int, r1 string, r2 string, r3 string")
    pairs = [("l1", "r1"), ("l2", "r2"), ("l3", "r3")]

    def joined(busy_side):
        rows = join_any_key(left, right, pairs, ["k1", "k2", "k3"], how="left", unmatched_label="none", busy_side=busy_side)
        return sorted(((r.lid, r.rid, r.match_quality) for r in rows.collect()), key=lambda x: (x[0], -1 if x[1] is None else x[1], x[2]))

    want = []
    for i, (a1, a2, a3) in enumerate(left_rows):
        hit = False
        for j, (b1, b2, b3) in enumerate(right_rows):
            eq = [a1 is not None and a1 == b1, a2 is not None and a2 == b2, a3 is not None and a3 == b3]
            if any(eq):
                hit = True
                want.append((i, j, ["k1", "k2", "k3"][eq.index(True)]))
        if not hit:
            want.append((i, None, "none"))
    want.sort(key=lambda x: (x[0], -1 if x[1] is None else x[1], x[2]))
    assert joined("left") == want
    assert joined("right") == want


@pytest.mark.parametrize("busy_side", ["left", "right"])
def test_a_shared_login_is_split_over_tasks(spark, busy_side):
    busy = spark.range(60_000).select(F.when(F.col("id") % 2 == 0, "qa").otherwise(F.col("id").cast("string")).alias("a"), F.sha2(F.col("id").cast("string"), 256).alias("pad"))
    few = spark.range(400).select(F.when(F.col("id") == 0, "qa").otherwise(F.col("id").cast("string")).alias("b"))
    sides = (busy, few, [("a", "b")]) if busy_side == "left" else (few, busy, [("b", "a")])
    eager = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    for name, value in eager.items():
        spark.conf.set(name, value)
    try:
        joined = join_any_key(*sides, ["k"], how="left", busy_side=busy_side)
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in eager:
            spark.conf.unset(name)


def test_numbering_splits_hot_key_and_matches_one_window(spark):
    # One key with 3,000 rows over 17 hours, ties on time, plus small keys.
    rows = [("hot", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i // 3), f"t{i % 7}") for i in range(3000)]
    rows += [(f"k{i}", dt.datetime(2024, 1, 2, i % 24), "x") for i in range(200)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, tie string")
    got = number_in_order(df, ["k"], "ts", ["ts", "tie"], "pos", "n").select("k", "ts", "tie", "pos", "n")
    from pyspark.sql import Window

    w = Window.partitionBy("k").orderBy("ts", "tie")
    want = df.select("k", "ts", "tie", F.row_number().over(w).cast("long").alias("pos"),
                     F.count(F.lit(1)).over(Window.partitionBy("k")).cast("long").alias("n"))
    # Rows equal in every order column may swap positions, so compare per (k, ts, tie) the position sets.
    def grouped(d):
        out = {}
        for r in d.collect():
            out.setdefault((r.k, r.ts, r.tie), []).append((r.pos, r.n))
        return {k: sorted(v) for k, v in out.items()}

    assert grouped(got) == grouped(want)
    assert df.where("k = 'hot'").select(F.countDistinct(F.date_trunc("hour", "ts"))).first()[0] > 10


def test_repartitioning_changes_nothing(spark):
    ev, oc = _events(spark, EVENTS), _outcomes(spark, OUTCOMES)
    a = channels.compare_models(with_all_credits(touchpoints(ev, oc))).collect()
    b = channels.compare_models(with_all_credits(touchpoints(ev.repartition(7), oc.repartition(3)))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_rounding_rules(spark):
    df = spark.createDataFrame([(0.29 / 2,), (0.15 / 6,), (2040.07 * 0.5,), (-2.675,)], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [0.14, 0.03, 1020.04, -2.68]
    text = [r[0] for r in spark.createDataFrame([(1234.5,), (0.0,), (-12.0,), (2.675,)], "x double")
            .select(money_text("x")).collect()]
    assert text == ["$1,234.50", "$0.00", "-$12.00", "$2.68"]
    halves = spark.createDataFrame([(0.005,)] * 3, "x double").agg(money_total("x")).first()[0]
    assert halves == 0.02


def test_flagship_plan_has_no_nested_loop_or_python(spark):
    ev, oc = _events(spark, EVENTS), _outcomes(spark, OUTCOMES)
    df = channels.compare_models(with_all_credits(touchpoints(ev, oc)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Python" not in plan and "CartesianProduct" not in plan


def _event_scans(df):
    """Scans of the events in the plan that ran, exchanges that were reused counting once."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    return sum("FileScan" in line and "web_events" in line for line in plan.splitlines())


def test_events_are_scanned_a_bounded_number_of_times(spark):
    folder = data_dir("sf0.001")
    assert _event_scans(attribution.stitch_events_query(spark, folder)) <= 2
    assert _event_scans(attribution.comparison(spark, folder)) <= 2
    assert _event_scans(attribution.conversion_journeys(spark, folder)) <= 2
    assert _event_scans(insights.deduplicated_touch_linear(spark, folder)) == 0
    assert _event_scans(insights.session_landing_attribution(spark, folder)) == 0


def test_csv_columns_are_found_by_name(spark, scratch_dir):
    source = Inputs(spark, data_dir("sf0.001"))
    for name, rows in (("web_events", source.web_events), ("crm_outcomes", source.crm_outcomes)):
        kept = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        rows.select(*reversed(rows.columns)).write.options(header=True, escape='"', **kept).csv(f"{scratch_dir}/{name}.csv")
    blank = F.when(F.col("user_id_ui") != "", F.col("user_id_ui"))  # CSV has no empty strings
    parquet = f"{scratch_dir}/parquet"
    source.web_events.withColumn("user_id_ui", blank).write.parquet(f"{parquet}/web_events.parquet")
    source.crm_outcomes.write.parquet(f"{parquet}/crm_outcomes.parquet")
    want = sorted(map(tuple, attribution.comparison(spark, parquet).collect()), key=repr)
    assert sorted(map(tuple, attribution.comparison(spark, scratch_dir).collect()), key=repr) == want
    outcomes = source.crm_outcomes
    outcomes.drop("lead_id").write.option("header", True).csv(f"{scratch_dir}/less/crm_outcomes.csv")
    outcomes.withColumn("revenue", F.col("revenue").cast("string")).write.parquet(f"{scratch_dir}/other/crm_outcomes.parquet")
    for folder, fault in (("less", "missing columns"), ("other", "revenue is string")):
        with pytest.raises(ValueError, match=fault):
            Inputs(spark, f"{scratch_dir}/{folder}").crm_outcomes
    with pytest.raises(FileNotFoundError):
        Inputs(spark, scratch_dir).channel_map


def test_unreadable_csv_rows_are_set_aside(spark, scratch_dir):
    # Made up for the test: a row with a line break and quotes, and two with values of the wrong type.
    rows = [("a\n\"b\", c", "1.5", "x"), (None, "n/a", "y"), ("z", "2", "w"), ("q", "1e", "v")]
    spark.createDataFrame(rows, "name string, amount string, more string").write.options(header=True, escape='"').csv(f"{scratch_dir}/t.csv")
    schema = T.StructType([T.StructField("amount", T.DoubleType()), T.StructField("name", T.StringType())])
    good, bad = split_csv(spark, f"{scratch_dir}/t.csv", schema)
    assert sorted(map(tuple, good.collect())) == [(1.5, 'a\n"b", c'), (2.0, "z")]
    assert {(r.amount, r.reason) for r in bad.collect()} == {("n/a", "amount is no double"), ("1e", "amount is no double")}


def test_csv_and_parquet_round_trip(spark, scratch_dir):
    ev, oc = _events(spark, EVENTS), _outcomes(spark, OUTCOMES)
    for name, df in (("web_events", ev), ("crm_outcomes", oc)):
        df.write.mode("overwrite").option("header", True).csv(os.path.join(scratch_dir, f"{name}.csv"))
        df.write.mode("overwrite").parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    def blank_as_null(df):
        return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])

    for fmt in ("csv", "parquet"):
        back = Inputs(spark, scratch_dir, fmt)
        # CSV cannot tell an empty field from a missing one: blanks read as NULL.
        want_ev = blank_as_null(ev) if fmt == "csv" else ev
        assert sorted(map(repr, back.web_events.collect())) == sorted(map(repr, want_ev.collect()))
        assert sorted(map(repr, back.crm_outcomes.collect())) == sorted(map(repr, oc.collect()))
