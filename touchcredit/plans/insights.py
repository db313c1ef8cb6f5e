"""Queries beyond the five-model comparison: web behaviour, media and variants.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes, customers, identity, learning, lift, markov, media, patterns, survival, variants, web
from ..operators.conversions import conversion_matches, won_conversions
from ..operators.journeys import conversion_journeys as build_journeys
from ..operators.models import with_all_credits
from ..operators.touchpoints import touchpoints
from ..sources.readers import Inputs
from ..sources.schemas import WEB_EVENT_COLUMNS


def _touchpoints(inp: Inputs) -> DataFrame:
    return touchpoints(inp.web_events, inp.crm_outcomes)


def _credits(inp: Inputs) -> DataFrame:
    return with_all_credits(_touchpoints(inp))


# ---------------------------------------------------------------- web behaviour
def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.sessionize(Inputs(spark, data_dir).web_events)


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.channel_transitions(Inputs(spark, data_dir).web_events)


def funnel_by_first_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.funnel_by_first_channel(Inputs(spark, data_dir).web_events)


def heavy_browsers(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.heavy_browsers(Inputs(spark, data_dir).web_events, 10)


def approx_daily_channel_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.approx_daily_channel_users(Inputs(spark, data_dir).web_events)


def audience_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.audience_funnel(Inputs(spark, data_dir).web_events)


def channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.channel_overlap(Inputs(spark, data_dir).web_events)


# ---------------------------------------------------------------- CRM against the web
def clean_stitch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return variants.clean_stitch_rate(won_conversions(inp.crm_outcomes), inp.web_events)


def repeat_purchase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.repeat_purchase_customers(won_conversions(Inputs(spark, data_dir).crm_outcomes))


def orders_missing_on_web(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return variants.orders_missing_on_web(won_conversions(inp.crm_outcomes), inp.web_events)


def lead_source_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return variants.lead_source_conversion(inp.web_events, won_conversions(inp.crm_outcomes))


# ---------------------------------------------------------------- media
def meta_ad_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return media.meta_ad_efficiency(Inputs(spark, data_dir).meta_ad_insights)


def search_click_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return media.search_click_landing(inp.search_ad_clicks, inp.web_events)


def search_ad_daily_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-side delivery and cost per campaign and day, with tracked landings."""
    inp = Inputs(spark, data_dir)
    return media.search_daily_efficiency(inp.search_ad_clicks, inp.web_events)


def search_term_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return media.search_term_revenue(inp.search_ad_clicks, _credits(inp))


def search_word_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words in search terms with what they cost and what they sold, to find those to exclude from the campaigns."""
    inp = Inputs(spark, data_dir)
    return media.search_word_costs(inp.search_ad_clicks, _credits(inp))


def channel_roas_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    spend = media.channel_spend(inp.meta_ad_insights, inp.search_ad_clicks)
    return media.channel_roas_by_model(spend, _credits(inp))


def platform_overclaim(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return media.platform_overclaim(inp.meta_ad_insights, inp.search_ad_clicks, _touchpoints(inp))


def utm_campaign_linear_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.utm_campaign_linear(_credits(Inputs(spark, data_dir)))


# ---------------------------------------------------------------- credit variants
def lookback_window_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return variants.lookback_credits(conversion_matches(inp.web_events, inp.crm_outcomes, how="inner"), 30)


def attribution_by_lookback_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, last and linear credit per channel for 7, 14, 30 and 60-day lookback windows."""
    inp = Inputs(spark, data_dir)
    return variants.lookback_comparison(conversion_matches(inp.web_events, inp.crm_outcomes, how="inner"))


def session_landing_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear and last-touch credit per session landing channel."""
    inp = Inputs(spark, data_dir)
    return variants.session_landing_credits(_touchpoints(inp), won_conversions(inp.crm_outcomes), inp.web_events)


def half_life_decay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    m = conversion_matches(inp.web_events, inp.crm_outcomes, how="inner")
    return variants.half_life_credits(m, won_conversions(inp.crm_outcomes), 7.0)


def deduplicated_touch_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.dedup_touch_linear(_touchpoints(Inputs(spark, data_dir)))


def channel_group_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return variants.channel_group_comparison(_credits(inp), inp.channel_map)


def path_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return variants.path_frequency(_touchpoints(inp), won_conversions(inp.crm_outcomes))


def shapley_channel_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return variants.shapley_channel_credit(_touchpoints(inp), won_conversions(inp.crm_outcomes))


def time_to_conversion_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return variants.time_to_conversion(_touchpoints(inp), won_conversions(inp.crm_outcomes))


def approx_journey_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    j = build_journeys(conversion_matches(inp.web_events, inp.crm_outcomes, how="left"))
    return variants.journey_length_quantiles(j)



# ---------------------------------------------------------------- identity resolution
def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ids connected through shared web and CRM rows, labelled by component."""
    inp = Inputs(spark, data_dir)
    return identity.identity_components(inp.web_events, inp.crm_outcomes)


def identity_component_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest resolved identities, with browsers, logins, quotes and orders in each."""
    inp = Inputs(spark, data_dir)
    return identity.component_outliers(identity.identity_components(inp.web_events, inp.crm_outcomes), 20)


def transitive_identity_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-touch and linear credit when a sale matches every event of its resolved identity."""
    inp = Inputs(spark, data_dir)
    ev, oc = inp.web_events, inp.crm_outcomes
    comps = identity.identity_components(ev, oc)
    web_anchor, _ = identity.web_row_nodes()
    crm_anchor, _ = identity.crm_row_nodes()
    conv = identity.component_of(won_conversions(oc), comps, crm_anchor)
    # Sales meet the browsers of their identity first, so that the events are shuffled only once.
    browsers = comps.where(F.col("node_id").startswith("browser:")).select("component_id", F.col("node_id").alias("__node"))
    events = ev.where(F.col("event_timestamp").isNotNull()).select(*WEB_EVENT_COLUMNS, web_anchor.alias("__node"))
    return variants.transitive_credits(conv.join(browsers, "component_id").join(events, "__node").drop("__node"))


# ---------------------------------------------------------------- learned models
def conversion_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase propensity per browser; the model is stored and the hold-out AUC reported."""
    return propensity_job(spark, data_dir)[0]


def propensity_job(spark: SparkSession, data_dir: str) -> tuple[DataFrame, float, str]:
    from .jobs import job_store

    model, scored, auc = learning.train_propensity(Inputs(spark, data_dir).web_events)
    store = job_store(spark, "conversion_propensity_model", data_dir)
    path = f"{store.root}/model"
    model.write().overwrite().save(path)
    store.write(spark.createDataFrame([(auc,)], "held_out_area_under_roc double"), "conversion_propensity_quality")
    return scored, auc, path


def journey_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converting journeys grouped by channel mix, length and timing (k-means)."""
    inp = Inputs(spark, data_dir)
    feats = learning.journey_features(_touchpoints(inp), won_conversions(inp.crm_outcomes))
    return learning.cluster_journeys(feats)[1]


def journey_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, revenue, length, timing and channel mix of each journey cluster."""
    return learning.cluster_profiles(journey_clusters(spark, data_dir))


def data_driven_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel credit from a model of purchasing versus non-purchasing browsers."""
    inp = Inputs(spark, data_dir)
    return learning.data_driven_credit(inp.web_events, _touchpoints(inp), won_conversions(inp.crm_outcomes))


def markov_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel removal effects from a first-order Markov chain over browser journeys."""
    inp = Inputs(spark, data_dir)
    return markov.markov_removal_effects(inp.web_events, won_conversions(inp.crm_outcomes))


# ---------------------------------------------------------------- customers and restatements
def acquisition_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the customers each channel first brought in bought in each week after."""
    inp = Inputs(spark, data_dir)
    return customers.acquisition_cohorts(inp.web_events, inp.crm_outcomes)


def event_weighted_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit per channel by how often each action goes with a purchase; the weights are stored as a report."""
    from .jobs import job_store

    events = Inputs(spark, data_dir).web_events
    store = job_store(spark, "event_weighted_attribution", data_dir)
    store.write(customers.event_weights(events).coalesce(1), "event_weights")
    return customers.event_weighted_credit(_touchpoints(Inputs(spark, data_dir)), store.read("event_weights"))


def credit_restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How CRM changes since the snapshot moved each channel's credit, by added, removed and kept sales."""
    inp = Inputs(spark, data_dir)
    now = changes.apply_changes(inp.crm_outcomes, inp.crm_outcome_changes)
    return customers.credit_restatement(_credits(inp), with_all_credits(touchpoints(inp.web_events, now)))


def attribution_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear revenue per channel with the range that chance alone would give it."""
    return customers.credit_intervals(_credits(Inputs(spark, data_dir)))


def resolve_direct_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of unknown origin take the channel that last brought the same browser."""
    return web.resolve_direct(web.sessionize(Inputs(spark, data_dir).web_events))


def media_mix_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How daily revenue moves with social and search spend, without any tracking."""
    inp = Inputs(spark, data_dir)
    now = changes.apply_changes(inp.crm_outcomes, inp.crm_outcome_changes)
    return media.media_mix(inp.meta_ad_insights, inp.search_ad_clicks, now)


def return_visit_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases each channel adds by bringing browsers back, against similar browsers that others brought back."""
    return lift.channel_lift(lift.return_visits(Inputs(spark, data_dir).web_events), lift.FACTS)


def sale_chance_by_lead_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of leads sold by each age, per channel, counting young open leads fairly."""
    inp = Inputs(spark, data_dir)
    return survival.sold_by_age(survival.lead_ages(inp.web_events, inp.crm_outcomes))


def revenue_report_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear revenue in total and per day, channel group, channel and campaign, with correct subtotals."""
    inp = Inputs(spark, data_dir)
    return variants.revenue_with_subtotals(_credits(inp), inp.channel_map)


def frequent_journey_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel sequences that at least one in a hundred browsers share, among buyers and others."""
    return patterns.frequent_patterns(patterns.browser_journeys(Inputs(spark, data_dir).web_events))
