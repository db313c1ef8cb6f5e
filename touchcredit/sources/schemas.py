"""Declared schemas of the input tables. Inputs are never read with inference."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
D = T.DateType()
DBL = T.DoubleType()
L = T.LongType()
B = T.BooleanType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WEB_EVENTS = _struct(
    [
        ("event_timestamp", TS),
        ("event_date", D),
        ("user_pseudo_id", S),
        ("ga_client_id", S),
        ("session_id", S),
        ("user_id_ui", S),
        ("event_name", S),
        ("source", S),
        ("medium", S),
        ("traffic_category", S),
        ("gclid", S),
        ("fbclid", S),
        ("fbc", S),
        ("fbp", S),
        ("page_uri", S),
        ("full_page_url", S),
        ("full_referrer", S),
        ("form_name", S),
        ("form_step_name", S),
        ("form_valid", B),
        ("quote_number_after_generated", S),
        ("order_id_after_generated", S),
        ("custom_event", S),
    ]
)

CRM_OUTCOMES = _struct(
    [
        ("backend_user_id", S),
        ("lead_id", S),
        ("quote_id", S),
        ("order_id", S),
        ("created_at", TS),
        ("sale_at", TS),
        ("status", S),
        ("revenue", DBL),
        ("margin", DBL),
        ("call_result", S),
        ("sales_stage", S),
        ("source_system", S),
    ]
)

CRM_OUTCOME_CHANGES = _struct(
    [("lead_id", S), ("changed_at", TS), ("change_type", S)]
    + [(f.name, f.dataType) for f in CRM_OUTCOMES.fields if f.name != "lead_id"]
)

META_AD_INSIGHTS = _struct(
    [
        ("date_start", D),
        ("date_stop", D),
        ("account_id", S),
        ("campaign_id", L),
        ("campaign_name", S),
        ("adset_id", L),
        ("adset_name", S),
        ("ad_id", L),
        ("ad_name", S),
        ("objective", S),
        ("buying_type", S),
        ("publisher_platform", S),
        ("platform_position", S),
        ("impression_device", S),
        ("spend", DBL),
        ("impressions", L),
        ("reach", L),
        ("frequency", DBL),
        ("clicks", L),
        ("inline_link_clicks", L),
        ("landing_page_views", L),
        ("ctr", DBL),
        ("cpc", DBL),
        ("cpm", DBL),
        ("reported_leads", L),
        ("reported_sales", L),
    ]
)

SEARCH_AD_CLICKS = _struct(
    [
        ("date", D),
        ("timestamp", TS),
        ("customer_id", S),
        ("campaign_id", S),
        ("campaign_name", S),
        ("ad_group_id", S),
        ("ad_group_name", S),
        ("ad_id", S),
        ("keyword_text", S),
        ("search_term", S),
        ("device", S),
        ("network", S),
        ("gclid", S),
        ("cost", DBL),
        ("reported_conversion", B),
    ]
)

CHANNEL_MAP = _struct(
    [("rule_id", L), ("source", S), ("medium", S), ("channel_group", S), ("is_paid", B)]
)

SCHEMAS: dict[str, T.StructType] = {
    "web_events": WEB_EVENTS,
    "crm_outcomes": CRM_OUTCOMES,
    "crm_outcome_changes": CRM_OUTCOME_CHANGES,
    "meta_ad_insights": META_AD_INSIGHTS,
    "search_ad_clicks": SEARCH_AD_CLICKS,
    "channel_map": CHANNEL_MAP,
}

WEB_EVENT_COLUMNS: list[str] = [f.name for f in WEB_EVENTS.fields]
CRM_COLUMNS: list[str] = [f.name for f in CRM_OUTCOMES.fields]
