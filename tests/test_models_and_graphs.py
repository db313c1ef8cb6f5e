"""Queries without a SQL statement: brute-force versions, laws and held-out accuracy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duck
from conftest import data_dir
from touchcredit.operators import markov
from touchcredit.operators.components import connected_components
from touchcredit.operators.web import channel_transitions
from touchcredit.plans import attribution as A
from touchcredit.plans import insights as I
from touchcredit.sources.readers import Inputs


def _union_find_components(folder):
    """Brute-force components with a union-find over the raw rows."""
    con = duck(folder)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    web = con.execute(
        "SELECT user_pseudo_id, nullif(user_id_ui, ''), quote_number_after_generated, order_id_after_generated FROM web_events"
    ).fetchall()
    for b, login, q, o in web:
        nodes = ["browser:" + b] + [p + v for p, v in (("login:", login), ("quote:", q), ("order:", o)) if v is not None]
        for n in nodes:
            find(n)
            union(nodes[0], n)
    for u, q, o in con.execute("SELECT backend_user_id, quote_id, order_id FROM crm_outcomes").fetchall():
        nodes = ["login:" + u] + [p + v for p, v in (("quote:", q), ("order:", o)) if v is not None]
        for n in nodes:
            find(n)
            union(nodes[0], n)
    comp = {n: find(n) for n in list(parent)}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return sorted((n, c, sizes[c]) for n, c in comp.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identity_components_match_union_find(spark, folder):
    got = sorted(tuple(r) for r in I.identity_components(spark, data_dir(folder)).collect())
    assert got == _union_find_components(data_dir(folder))


def test_removal_effects_match_direct_solves(spark):
    inp = Inputs(spark, data_dir("sf0.001"))
    tr = channel_transitions(inp.web_events)
    fast = {r.channel: r.removal_effect for r in markov.removal_effects(tr).collect()}
    rows = tr.collect()
    states = sorted(({r.from_state for r in rows} | {r.to_state for r in rows}) - {"(start)", "(conversion)", "(exit)"})

    def p_convert(removed):
        order = ["(start)"] + [s for s in states if s != removed]
        idx = {s: i for i, s in enumerate(order)}
        n = len(order)
        q, r, tot = np.zeros((n, n)), np.zeros(n), np.zeros(n)
        for t in rows:
            if t.from_state == removed or t.from_state not in idx:
                continue
            i = idx[t.from_state]
            tot[i] += t.transitions
            if t.to_state == "(conversion)":
                r[i] += t.transitions
            elif t.to_state in idx:
                q[i, idx[t.to_state]] += t.transitions
        q = np.divide(q, tot[:, None], out=np.zeros_like(q), where=tot[:, None] > 0)
        r = np.divide(r, tot, out=np.zeros_like(r), where=tot > 0)
        return np.linalg.solve(np.eye(n) - q, r)[0]

    base = p_convert(None)
    for s in states:
        want = max(0.0, 1 - p_convert(s) / base)
        assert math.isclose(fast[s], want, abs_tol=1e-9), (s, fast[s], want)


def test_long_chain_is_one_component(spark):
    n = 700
    ids = spark.range(n).select(F.format_string("n%04d", "id").alias("src"), F.format_string("n%04d", F.col("id") + 1).alias("dst"))
    rows = connected_components(ids.union(spark.createDataFrame([("x", "x")], "src string, dst string"))).collect()
    assert {r.node: r.label for r in rows} == {f"n{k:04d}": "n0000" for k in range(n + 1)} | {"x": "x"}


def test_markov_revenue_sums_to_conversion_revenue(spark):
    d = data_dir("sf0.001")
    total = sum(r.markov_revenue for r in I.markov_removal_effects(spark, d).collect())
    crm = A.conversion_totals(spark, d).first().conversion_revenue
    assert abs(total - crm) < 0.01 * 30


def test_propensity_held_out_auc(spark):
    scored, auc, _ = I.propensity_job(spark, data_dir("sf0.01"))
    assert auc >= 0.70
    rows = scored.collect()
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    n_browsers = duck(data_dir("sf0.01")).execute("SELECT count(DISTINCT user_pseudo_id) FROM web_events").fetchone()[0]
    assert len(rows) == n_browsers
    held = sum(r.held_out for r in rows) / len(rows)
    assert 0.15 < held < 0.25


def test_approx_daily_users_within_five_percent(spark):
    d = data_dir("sf0.01")
    got = {(r.event_date, r.source, r.medium): (r.events, r.approx_browsers) for r in I.approx_daily_channel_users(spark, d).collect()}
    exact = duck(d).execute(
        "SELECT event_date, source, medium, count(*), count(DISTINCT user_pseudo_id) FROM web_events GROUP BY 1, 2, 3"
    ).fetchall()
    assert len(got) == len(exact)
    for day, s, m, events, browsers in exact:
        e, a = got[(day, s, m)]
        assert e == events
        assert abs(a - browsers) <= 0.05 * browsers and (browsers == 0 or a >= 1)


def test_journey_length_quantiles_within_rank_bounds(spark):
    d = data_dir("sf0.01")
    counts = sorted(r.touchpoint_count for r in A.conversion_journeys(spark, d).collect())
    n = len(counts)
    for r in I.approx_journey_length_quantiles(spark, d).collect():
        assert r.journeys == n
        le = sum(c <= r.value for c in counts)
        lt = sum(c < r.value for c in counts)
        assert le >= (r.quantile - 0.01) * n and lt <= (r.quantile + 0.01) * n


def test_data_driven_credit_returns_touched_revenue(spark):
    d = data_dir("sf0.001")
    credited = I.data_driven_attribution(spark, d).agg(F.sum("data_driven_revenue")).first()[0]
    touched = {r.conversion_key for r in A.sequenced_touchpoints(spark, d).collect()}
    revenue = {}
    for r in A.won_conversions_query(spark, d).collect():
        revenue[r.conversion_key] = max(revenue.get(r.conversion_key, 0.0), r.revenue)
    want = sum(revenue[k] for k in touched)
    assert abs(credited - want) < 0.01 * 20


def test_journey_clusters_cover_each_touched_sale_once(spark):
    d = data_dir("sf0.001")
    rows = I.journey_clusters(spark, d).collect()
    keys = [r.conversion_key for r in rows]
    assert len(keys) == len(set(keys))
    touched = {r.conversion_key for r in A.sequenced_touchpoints(spark, d).collect()}
    assert set(keys) == touched
    assert all(0 <= r.cluster < 4 for r in rows)



@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_transitive_attribution_matches_union_find_and_sql(spark, folder):
    d = data_dir(folder)
    con = duck(d)
    comps = _union_find_components(d)
    con.execute("CREATE TABLE comp(node_id VARCHAR, component_id VARCHAR, component_size BIGINT)")
    con.executemany("INSERT INTO comp VALUES (?, ?, ?)", comps)
    sql = """
    WITH conv AS (SELECT order_id AS conversion_key, * FROM crm_outcomes
                  WHERE status = 'won' AND revenue > 0 AND order_id IS NOT NULL),
    cc AS (SELECT c.*, k.component_id FROM conv c JOIN comp k ON k.node_id = 'login:' || c.backend_user_id),
    ec AS (SELECT e.*, k.component_id FROM web_events e JOIN comp k ON k.node_id = 'browser:' || e.user_pseudo_id),
    t AS (SELECT cc.conversion_key, cc.lead_id, cc.revenue, ec.*,
                 row_number() OVER (PARTITION BY cc.conversion_key ORDER BY ec.event_timestamp, cc.lead_id NULLS LAST,
                   ec.event_date NULLS LAST, ec.user_pseudo_id NULLS LAST, ec.ga_client_id NULLS LAST, ec.session_id NULLS LAST,
                   ec.user_id_ui NULLS LAST, ec.event_name NULLS LAST, ec.source NULLS LAST, ec.medium NULLS LAST,
                   ec.traffic_category NULLS LAST, ec.gclid NULLS LAST, ec.fbclid NULLS LAST, ec.fbc NULLS LAST,
                   ec.fbp NULLS LAST, ec.page_uri NULLS LAST, ec.full_page_url NULLS LAST, ec.full_referrer NULLS LAST,
                   ec.form_name NULLS LAST, ec.form_step_name NULLS LAST, ec.form_valid NULLS LAST,
                   ec.quote_number_after_generated NULLS LAST, ec.order_id_after_generated NULLS LAST,
                   ec.custom_event NULLS LAST) AS i,
                 count(*) OVER (PARTITION BY cc.conversion_key) AS n
          FROM cc JOIN ec ON cc.component_id = ec.component_id WHERE ec.event_timestamp IS NOT NULL)
    SELECT source, medium, count(*) AS touchpoints,
           round(fsum(CASE WHEN i = n THEN revenue ELSE 0.0 END) * 100) / 100 AS last_touch_revenue,
           round(fsum(round(100 * revenue / n) / 100) * 100) / 100 AS linear_revenue
    FROM t GROUP BY source, medium
    """
    from compare import assert_same

    assert_same(I.transitive_identity_attribution(spark, d), con, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stitched_preview_is_a_sample_of_stitched_rows(spark, folder):
    from collections import Counter

    d = data_dir(folder)
    preview = Counter(map(repr, A.stitched_preview(spark, d).collect()))
    stitched = Counter(map(repr, A.stitch_events_query(spark, d).collect()))
    assert sum(preview.values()) == min(10, sum(stitched.values()))
    assert all(stitched[k] >= v for k, v in preview.items())


def test_component_outliers_match_union_find(spark):
    d = data_dir("sf0.001")
    comps = _union_find_components(d)
    per = {}
    for node, comp, size in comps:
        kinds = per.setdefault(comp, {"browser": 0, "login": 0, "quote": 0, "order": 0})
        kinds[node.split(":", 1)[0]] += 1
    want = sorted(per.items(), key=lambda kv: (-sum(kv[1].values()), kv[0]))[:20]
    want = [(c, sum(k.values()), k["browser"], k["login"], k["quote"], k["order"]) for c, k in want]
    got = [tuple(r) for r in I.identity_component_outliers(spark, d).collect()]
    assert got == want


def test_cluster_profiles_add_up_to_the_clustered_journeys(spark):
    d = data_dir("sf0.001")
    clustered = I.journey_clusters(spark, d).collect()
    profiles = I.journey_cluster_profiles(spark, d).collect()
    assert sum(p.journeys for p in profiles) == len(clustered)
    assert abs(sum(p.revenue for p in profiles) - sum(r.revenue for r in clustered)) < 0.01 * 4
    for p in profiles:
        members = [r for r in clustered if r.cluster == p.cluster]
        assert p.journeys == len(members)
        assert math.isclose(p.avg_touchpoints, sum(r.touchpoints for r in members) / len(members))
