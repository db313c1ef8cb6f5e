"""Abandoned quotes and phrase costs on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from touchcredit.operators.audiences import abandoned_quotes
from touchcredit.operators.media import search_word_costs
from touchcredit.sources.schemas import SEARCH_AD_CLICKS

NOW = dt.datetime(2025, 5, 20, 12)


def test_buyers_old_quotes_and_missing_cookies_are_left_out(spark):
    rows = [
        # browser, cookie, event, quote, days before the latest event
        ("a", "A", "generate_lead", "q1", 14), ("a", "A", "generate_lead", "q2", 2), ("a", " ", "page_view", None, 0),
        ("b", "B", "generate_lead", "q3", 15),
        ("c", "C", "generate_lead", "q4", 1), ("c2", "C", "page_view", "sold", 60),
        ("d", None, "generate_lead", "q5", 1), ("d", "\t", "page_view", None, 1),
        ("e", "E", "generate_lead", "q6", 3), ("e2", "E", "generate_lead", "q7", 3), ("f", "F", "form_start", "q8", 1),
        (None, "G", "generate_lead", "q9", 1),
    ]
    made = [(b, c, e, q, NOW - dt.timedelta(days=d)) for b, c, e, q, d in rows]
    events = spark.createDataFrame(
        made, "user_pseudo_id string, fbp string, event_name string, quote_number_after_generated string, event_timestamp timestamp_ntz"
    )
    outcomes = spark.createDataFrame([("sold", "o1"), ("q2", None), (None, "o2")], "quote_id string, order_id string")
    audience, coverage = abandoned_quotes(events, outcomes)
    assert sorted((r.fbp, r.quote_id, (NOW - r.quoted_at).days) for r in audience.collect()) == [("A", "q2", 2), ("E", "q7", 3)]
    assert coverage.first().asDict() == {"browsers_with_quote": 5, "browsers_without_cookie": 1}
    assert abandoned_quotes(events.limit(0), outcomes)[0].count() == 0


def test_phrases_count_a_click_once(spark):
    made = spark.createDataFrame(
        [("Red  bike\tred BIKE", "g1", 0.5), ("red bike", "g1", 0.25), ("bike", None, 1.0), (" ", "g2", 9.0), (None, "g1", 9.0), ("bike", "g3", None)],
        "search_term string, gclid string, cost double",
    )
    clicks = made.union(made.limit(1)).select(
        *(F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SEARCH_AD_CLICKS)
    )
    credits = spark.createDataFrame([("g1", 10.01), ("g1", 5.0), (None, 7.0), ("g3", 1.0)], "gclid string, linear_revenue double")
    found = {r.phrase: tuple(r)[1:] for r in search_word_costs(clicks, credits).collect()}
    assert found == {
        "red": (1, 2, 0.75, 30.02), "bike": (1, 4, 1.75, 31.02), "red bike": (2, 2, 0.75, 30.02),
        "bike red": (2, 1, 0.5, 15.01), "red bike red": (3, 1, 0.5, 15.01), "bike red bike": (3, 1, 0.5, 15.01),
    }
