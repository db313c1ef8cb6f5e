"""Web, media and credit-variant queries against their DuckDB statements."""

import pytest
from pyspark.sql import functions as F
from conftest import data_dir
from touchcredit.operators import variants, web
from touchcredit.plans import insights as I
from touchcredit.plans import jobs as J
from touchcredit.sources.readers import Inputs

QUERIES = {
    "sessionize_events": I.sessionize_events,
    "channel_transitions": I.channel_transitions,
    "funnel_by_first_channel": I.funnel_by_first_channel,
    "heavy_browsers": I.heavy_browsers,
    "dedupe_web_events": J.dedupe_web_events,
    "audience_funnel": I.audience_funnel,
    "channel_overlap": I.channel_overlap,
    "clean_stitch_rate": I.clean_stitch_rate,
    "repeat_purchase_customers": I.repeat_purchase_customers,
    "orders_missing_on_web": I.orders_missing_on_web,
    "lead_source_conversion": I.lead_source_conversion,
    "meta_ad_efficiency": I.meta_ad_efficiency,
    "search_click_landing": I.search_click_landing,
    "search_term_revenue": I.search_term_revenue,
    "search_ad_daily_efficiency": I.search_ad_daily_efficiency,
    "channel_roas_by_model": I.channel_roas_by_model,
    "platform_overclaim": I.platform_overclaim,
    "utm_campaign_linear_revenue": I.utm_campaign_linear_revenue,
    "lookback_window_attribution": I.lookback_window_attribution,
    "attribution_by_lookback_days": I.attribution_by_lookback_days,
    "session_landing_attribution": I.session_landing_attribution,
    "half_life_decay_attribution": I.half_life_decay_attribution,
    "deduplicated_touch_linear": I.deduplicated_touch_linear,
    "channel_group_comparison": I.channel_group_comparison,
    "path_frequency": I.path_frequency,
    "shapley_channel_credit": I.shapley_channel_credit,
    "time_to_conversion_by_channel": I.time_to_conversion_by_channel,
    "ingest_web_events": J.ingest_web_events,
    "acquisition_cohort_value": I.acquisition_cohort_value,
    "event_weighted_attribution": I.event_weighted_attribution,
    "resolve_direct_visits": I.resolve_direct_visits,
    "outcome_history": J.outcome_history,
    "crm_state_at_visit": J.crm_state_at_visit,
    "sale_chance_by_lead_age": I.sale_chance_by_lead_age,
    "revenue_report_with_subtotals": I.revenue_report_with_subtotals,
    "search_word_costs": I.search_word_costs,
    "abandoned_quote_audience": J.abandoned_quote_audience,
    "offline_conversion_export": J.offline_conversion_export,
}


def test_white_space_and_nested_parameters(spark):
    urls = {
        "/a?utm_campaign=x&b=1": "x", "/a?b=1&utm_campaign=y&utm_campaign=z": "y", "/a?next=/b?utm_campaign=x": None, "/a?utm_campaign=": "",
        "/a&utm_campaign=x": None, "/a?my_utm_campaign=x": None, "/a": None, None: None,
    }
    found = spark.createDataFrame([(u,) for u in urls], "full_page_url string").select("full_page_url", variants.utm_campaign())
    assert dict(map(tuple, found.collect())) == urls
    channels = spark.createDataFrame([("\tMeta\n", "paid_social "), ("meta", None)], "source string, medium string")
    mapped = variants.with_channel_group(channels, spark.createDataFrame([("meta", "paid_social", "Social")], "source string, medium string, channel_group string"))
    assert [r.channel_group for r in mapped.orderBy("source").collect()] == ["Social", "Unmapped"]
    logins = Inputs(spark, data_dir("sf0.001")).web_events.limit(3).withColumn("user_id_ui", F.lit("ui_1\t"))
    assert {r.rule: r.failing_rows for r in web.quality_rules(logins).collect()}["untrimmed_login"] == 3
