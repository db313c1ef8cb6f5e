"""Credit restatements, chance ranges and the media mix against laws and plain computations."""

import duckdb
import numpy as np
import pytest

from conftest import data_dir
from touchcredit.operators import channels, changes
from touchcredit.operators.models import MODELS, with_all_credits
from touchcredit.operators.touchpoints import touchpoints
from touchcredit.plans import insights as I
from touchcredit.sources.readers import Inputs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restated_credit_adds_up_to_the_change(spark, folder):
    inp = Inputs(spark, data_dir(folder))
    now = changes.apply_changes(inp.crm_outcomes, inp.crm_outcome_changes)
    totals = {}
    for sign, outcomes in ((-1, inp.crm_outcomes), (1, now)):
        for row in channels.compare_models(with_all_credits(touchpoints(inp.web_events, outcomes))).collect():
            for model in MODELS:
                key = row.source, row.medium, model
                totals[key] = totals.get(key, 0) + sign * row[f"{model}_revenue"]
    for row in I.credit_restatement_report(spark, inp.data_dir).collect():
        assert row.sale_change in ("added", "removed", "kept") and row.sales > 0
        for model in MODELS:
            totals[row.source, row.medium, model] -= row[f"{model}_delta"]
    assert max(map(abs, totals.values())) < 0.05


def test_ranges_match_the_spread_of_a_large_channel(spark):
    folder = data_dir("sf0.01")
    credits = I._credits(Inputs(spark, folder)).groupBy("source", "medium", "conversion_key").sum("linear_revenue").collect()
    checked = 0
    for row in I.attribution_confidence_intervals(spark, folder).collect():
        sales = np.array([c[3] for c in credits if (c.source, c.medium) == (row.source, row.medium)])
        assert len(sales) == row.sales and 0 <= row.lower_revenue <= row.upper_revenue
        if row.sales >= 30:
            draws = np.random.default_rng(1).poisson(1.0, (20_000, len(sales))) @ sales
            low, high = np.quantile(draws, [0.025, 0.975])
            assert max(abs(row.lower_revenue - low), abs(row.upper_revenue - high)) < 0.15 * (high - low)
            checked += 1
    assert checked


def test_media_mix_contributions_add_up_to_revenue(spark):
    folder = data_dir("sf0.01")
    inp = Inputs(spark, folder)
    rows = {r.term: r for r in I.media_mix_model(spark, folder).collect()}
    assert list(rows) == ["baseline", "trend", "social", "search"]
    first, last = duckdb.connect().execute(
        f"SELECT min(d), max(d) FROM (SELECT date_start d FROM '{folder}/meta_ad_insights.parquet'"
        f" UNION ALL SELECT date FROM '{folder}/search_ad_clicks.parquet')"
    ).fetchone()
    now = changes.apply_changes(inp.crm_outcomes, inp.crm_outcome_changes)
    sold = now.where("status = 'won' and revenue > 0 and order_id is not null").where(
        f"to_date(sale_at + interval 11 hours) between '{first}' and '{last}'"
    )
    assert abs(sum(r.contribution for r in rows.values()) - sold.agg({"revenue": "sum"}).first()[0]) < 0.01
