"""Tracking alerts on made-up daily counts with known outages."""

import datetime as dt

from touchcredit.operators.monitoring import outage_alerts

START = dt.date(2025, 3, 3)


def events(spark, channels, days=70):
    """One row per event: channels maps (source, medium) to a function from day number to count."""
    rows = [(s, m, START + dt.timedelta(d)) for (s, m), count in channels.items() for d in range(days) for _ in range(count(d))]
    return spark.createDataFrame(rows, "source string, medium string, event_date date")


def weekly(day):
    return 16 if day % 7 >= 5 else 40


def found(alerts):
    return sorted(((r.source, (r.first_day - START).days, (r.last_day - START).days, r.actual_events) for r in alerts.collect()), key=repr)


def test_outages_are_found_and_weekends_are_not(spark):
    channels = {
        ("steady", "x"): weekly,
        ("silent", "x"): lambda d: 0 if 30 <= d < 34 else weekly(d),
        ("nearly", None): lambda d: (20 if d == 44 else 3) if 42 <= d < 47 else weekly(d),
        (None, None): lambda d: 0 if d >= 66 else weekly(d),
        ("twice", "x"): lambda d: 1 if d in (21, 22, 50, 51) else weekly(d),
        ("growing", "x"): lambda d: 20 + d,
        ("rare", "x"): lambda d: d % 3 == 0,
        ("weekdays", "x"): lambda d: 0 if d % 7 >= 5 else 30,
    }
    assert found(outage_alerts(events(spark, channels))) == [
        ("nearly", 42, 46, 32), ("silent", 30, 33, 0), ("twice", 21, 22, 2), ("twice", 50, 51, 2), (None, 66, 69, 0),
    ]


def test_expected_events_follow_history_and_weekday(spark):
    alert = outage_alerts(events(spark, {("a", "b"): lambda d: 4 if 35 <= d < 42 else weekly(d)})).first()
    assert (alert.expected_events, alert.actual_events) == (5 * 40 + 2 * 16, 28)


def test_short_history_and_no_events_give_no_alert(spark):
    assert found(outage_alerts(events(spark, {("a", "b"): lambda d: 0 if d == 3 else 50}, days=7))) == []
    assert found(outage_alerts(events(spark, {}))) == []
