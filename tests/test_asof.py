"""As-of joins against searching all versions for every moment."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from touchcredit.operators.asof import as_of, timelines

START = dt.datetime(2025, 1, 1)
moment = st.integers(0, 12).map(lambda k: START + dt.timedelta(seconds=20 * k))
name = st.sampled_from(["a", "b", None])
versions = st.lists(st.tuples(name, st.integers(0, 9), st.none() | moment, st.none() | moment), max_size=14)
events = st.lists(st.tuples(name, st.none() | moment), min_size=1, max_size=10)


@settings(deadline=None, max_examples=12, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(versions, events)
def test_every_row_finds_the_largest_valid_value(spark, versions, events):
    table = spark.createDataFrame(versions, "k string, v int, start timestamp_ntz, end timestamp_ntz")
    rows = spark.createDataFrame(events, "k string, at timestamp_ntz")
    found = as_of(rows, timelines(table, ["k"], "v"), "k", "at", "v", "v").collect()

    def valid(k, at):
        return max((v for key, v, s, e in versions if k == key and k and at and s and s <= at and (e is None or at < e)), default=None)

    assert sorted(map(tuple, found), key=repr) == sorted(((k, at, valid(k, at)) for k, at in events), key=repr)


def test_many_versions_of_one_key(spark):
    late = START + dt.timedelta(days=40)
    versions = [("k", n, START + dt.timedelta(hours=n), START + dt.timedelta(hours=900 - n) if n % 3 else None) for n in range(400)]
    table = spark.createDataFrame(versions, "k string, v int, start timestamp_ntz, end timestamp_ntz")
    times = [START + dt.timedelta(minutes=97 * n) for n in range(600)] + [late]
    rows = spark.createDataFrame([("k", t) for t in times], "k string, at timestamp_ntz")
    found = {r["at"]: r.v for r in as_of(rows, timelines(table, ["k"], "v"), "k", "at", "v", "v").collect()}
    for t in times:
        assert found[t] == max((v for _, v, s, e in versions if s <= t and (e is None or t < e)), default=None)
