"""Batch reports over an export folder, one function per report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gamepulse.operators import (
    approx,
    churn,
    churn_reports,
    crashes,
    derived,
    differences,
    forecast,
    identity,
    installs,
    kpi,
    leavers,
    propensity,
    quality,
    retention,
    sequences,
    survival,
    traffic,
)
from gamepulse.operators import campaigns as cp
from gamepulse.plans import chains
from gamepulse.plans.storage import scratch_dir
from gamepulse.sources import events as ev_source
from gamepulse.sources.events import drop_clock_skew
from gamepulse.sources.export import Export
from gamepulse.sources.installs import read_install_table

# Inclusive shard range used by the window-load report.
WINDOW_LO = dt.date(2025, 9, 10)
WINDOW_HI = dt.date(2025, 9, 20)

# Cohort-size floor of the mature-retention tile and the retention matrix.
MIN_COHORT_SIZE = 50


def _ev(spark: SparkSession, export_dir: str) -> DataFrame:
    return Export(spark, export_dir).events()


def _kept(spark, export_dir):
    return drop_clock_skew(_ev(spark, export_dir))


def _reports(spark, export_dir):
    return Export(spark, export_dir).install_reports()


def _range(spark, export_dir, start, end):
    return chains.install_range(_ev(spark, export_dir), start, end)


# --- KPI reports -------------------------------------------------------------


def export_window(spark, export_dir):
    return ev_source.export_window(_ev(spark, export_dir))


def load_events_window(spark, export_dir):
    return ev_source.load_events_window(spark, Export(spark, export_dir).path("game_events"), WINDOW_LO, WINDOW_HI)


def daily_kpis(spark, export_dir):
    return kpi.daily_kpis(_ev(spark, export_dir))


def daily_user_facts(spark, export_dir):
    return kpi.daily_user_facts(_ev(spark, export_dir))


def dau_by_version(spark, export_dir):
    return kpi.dau_by_version(_ev(spark, export_dir))


def ad_revenue_by_format(spark, export_dir):
    return kpi.ad_revenue_by_format(_ev(spark, export_dir))


def ad_revenue_by_country(spark, export_dir):
    return kpi.ad_revenue_by_country(_ev(spark, export_dir))


def session_depth(spark, export_dir):
    return kpi.session_depth(_ev(spark, export_dir))


def release_health(spark, export_dir):
    return kpi.release_health(_ev(spark, export_dir))


def player_sessions(spark, export_dir):
    return kpi.player_sessions(_kept(spark, export_dir))


def ad_revenue_by_placement(spark, export_dir):
    return kpi.ad_revenue_by_placement(_ev(spark, export_dir))


def iap_by_product(spark, export_dir):
    return kpi.iap_by_product(_ev(spark, export_dir))


def ad_funnel(spark, export_dir):
    return kpi.ad_funnel(_ev(spark, export_dir))


def level_funnel(spark, export_dir):
    return kpi.level_funnel(_ev(spark, export_dir))


def top_countries(spark, export_dir):
    return kpi.top_countries(_ev(spark, export_dir))


def install_cohorts(spark, export_dir):
    return retention.install_cohorts(_ev(spark, export_dir))


def activity_days(spark, export_dir):
    return retention.activity_days(_ev(spark, export_dir))


def retention_by_cohort(spark, export_dir):
    return retention.retention_by_cohort(_ev(spark, export_dir))


def retention_curve(spark, export_dir):
    return retention.retention_curve(_ev(spark, export_dir))


def cohort_ltv_curve(spark, export_dir):
    return retention.cohort_ltv_curve(_ev(spark, export_dir))


# --- Derived KPI metrics -----------------------------------------------------


def kpi_totals(spark, export_dir):
    return derived.kpi_totals(daily_kpis(spark, export_dir))


def headline_days(spark, export_dir):
    return derived.headline_days(daily_kpis(spark, export_dir))


def daily_arpdau(spark, export_dir):
    return derived.daily_arpdau(daily_kpis(spark, export_dir))


def mature_retention(spark, export_dir):
    ev = _ev(spark, export_dir)
    return derived.mature_retention(retention.retention_by_cohort(ev), chains.last_day(ev), MIN_COHORT_SIZE)


def retention_matrix(spark, export_dir):
    ev = _ev(spark, export_dir)
    return derived.retention_matrix(retention.retention_by_cohort(ev), chains.last_day(ev), MIN_COHORT_SIZE)


def fold_minor_versions(spark, export_dir):
    ev = _ev(spark, export_dir)
    return derived.fold_minor_versions(kpi.dau_by_version(ev), kpi.daily_kpis(ev))


def retention_curve_pct(spark, export_dir):
    return derived.retention_curve_pct(retention_curve(spark, export_dir))


def ad_fill_rate(spark, export_dir):
    return derived.ad_fill_rate(ad_funnel(spark, export_dir))


def placement_ecpm(spark, export_dir):
    return derived.placement_ecpm(ad_revenue_by_placement(spark, export_dir))


def product_labels(spark, export_dir):
    return derived.product_labels(iap_by_product(spark, export_dir), derived.PRODUCT_PREFIX)


def level_loss_rate(spark, export_dir):
    return derived.level_loss_rate(level_funnel(spark, export_dir))


def revenue_per_1k_users(spark, export_dir):
    return derived.revenue_per_1k_users(top_countries(spark, export_dir))


# --- Installs and churn ------------------------------------------------------
# ``start`` and ``end`` are the first and last install day that a report covers; by
# default they follow the export (see :func:`chains.install_range`).


def read_install_reports(spark, export_dir):
    return _reports(spark, export_dir)


def normalise_installs(spark, export_dir, start=None, end=None):
    return installs.normalise_installs(_reports(spark, export_dir), *_range(spark, export_dir, start, end))


def dedupe_installs(spark, export_dir, start=None, end=None):
    return chains.installs_table(_reports(spark, export_dir), *_range(spark, export_dir, start, end))


def user_rollup(spark, export_dir):
    return churn.user_rollup(_kept(spark, export_dir))


def latest_attribution_id(spark, export_dir):
    return churn.latest_attribution_id(_kept(spark, export_dir))


def last_custom_event(spark, export_dir):
    return churn.last_custom_event(_kept(spark, export_dir))


def flag_inactive(spark, export_dir):
    return churn.flag_inactive(_kept(spark, export_dir))


def quest_claims(spark, export_dir):
    return churn.quest_claims(_kept(spark, export_dir))


def player_summaries(spark, export_dir):
    return churn.player_summaries(_kept(spark, export_dir))


def matched_players(spark, export_dir, start=None, end=None):
    return chains.matched_players(_ev(spark, export_dir), _reports(spark, export_dir), start, end)


def publish_players(spark, export_dir, start=None, end=None):
    return chains.published_players(_ev(spark, export_dir), _reports(spark, export_dir), start, end)


def _installs_and_matched(spark, export_dir, start, end):
    """The installs table and the matched players built on that same table."""
    installs_df = chains.installs_table(_reports(spark, export_dir), start, end)
    summaries = churn.player_summaries(_kept(spark, export_dir))
    return installs_df, churn.matched_players(summaries, installs_df)


def match_summary(spark, export_dir, start=None, end=None):
    start, end = _range(spark, export_dir, start, end)
    installs_df, matched = _installs_and_matched(spark, export_dir, start, end)
    return churn.match_summary(installs_df, matched, start, end)


def audit_players(spark, export_dir, start=None, end=None):
    start, end = _range(spark, export_dir, start, end)
    installs_df, matched = _installs_and_matched(spark, export_dir, start, end)
    meta = churn.match_summary(installs_df, matched, start, end)
    return churn.audit_players(churn.publish_players(matched), meta)


def select_players(spark, export_dir, campaign=churn_reports.ALL_CAMPAIGNS, start=None, end=None):
    return churn_reports.select_players(publish_players(spark, export_dir, start, end), campaign)


def churn_overview(spark, export_dir, campaign=churn_reports.ALL_CAMPAIGNS, start=None, end=None):
    return churn_reports.churn_overview(select_players(spark, export_dir, campaign, start, end))


def playtime_histogram(spark, export_dir, campaign=churn_reports.ALL_CAMPAIGNS, start=None, end=None):
    return churn_reports.playtime_histogram(select_players(spark, export_dir, campaign, start, end))


def level_survival(spark, export_dir, campaign=churn_reports.ALL_CAMPAIGNS, start=None, end=None):
    return churn_reports.level_survival(select_players(spark, export_dir, campaign, start, end))


def quest_funnel(spark, export_dir, campaign=churn_reports.ALL_CAMPAIGNS, start=None, end=None):
    return churn_reports.quest_funnel(select_players(spark, export_dir, campaign, start, end))


def last_event_distribution(spark, export_dir, campaign=churn_reports.ALL_CAMPAIGNS, start=None, end=None):
    return churn_reports.last_event_distribution(select_players(spark, export_dir, campaign, start, end))


def campaign_churn_report(spark, export_dir, start=None, end=None):
    return churn_reports.campaign_churn_report(publish_players(spark, export_dir, start, end))


# --- Campaign reports --------------------------------------------------------


def _campaign(spark, export_dir, start=None, end=None):
    return chains.campaign_inputs(_ev(spark, export_dir), _reports(spark, export_dir), start, end)


def install_attributes(spark, export_dir, start=None, end=None):
    return _campaign(spark, export_dir, start, end)[1]


def install_activity_days(spark, export_dir, start=None, end=None):
    kept, _, device_map, _ = _campaign(spark, export_dir, start, end)
    return cp.install_activity_days(kept, device_map)


def campaign_ltv(spark, export_dir, start=None, end=None):
    kept, attrs, device_map, last = _campaign(spark, export_dir, start, end)
    return cp.campaign_ltv(kept, attrs, device_map, last)


def campaign_retention(spark, export_dir, start=None, end=None):
    kept, attrs, device_map, last = _campaign(spark, export_dir, start, end)
    return cp.campaign_retention(attrs, cp.install_activity_days(kept, device_map), last)


def campaign_ltv_curve(spark, export_dir, start=None, end=None):
    """Cumulative revenue per install by campaign for every offset 0..20."""
    kept, attrs, device_map, last = _campaign(spark, export_dir, start, end)
    return cp.campaign_ltv(kept, attrs, device_map, last, cp.CURVE_DAYS)


def country_retention(spark, export_dir, start=None, end=None):
    kept, attrs, device_map, last = _campaign(spark, export_dir, start, end)
    return cp.country_retention(attrs, cp.install_activity_days(kept, device_map), last)


def retention_grid(spark, export_dir, start=None, end=None):
    kept, attrs, device_map, last = _campaign(spark, export_dir, start, end)
    return cp.retention_grid(attrs, cp.install_activity_days(kept, device_map), last)


def retention_wilson(spark, export_dir, start=None, end=None):
    return cp.with_wilson(retention_grid(spark, export_dir, start, end))


def pooled_retention(spark, export_dir, start=None, end=None):
    return cp.pooled_retention(retention_grid(spark, export_dir, start, end))


def monetisation(spark, export_dir, start=None, end=None):
    kept, attrs, device_map, _ = _campaign(spark, export_dir, start, end)
    return cp.monetisation(kept, attrs, device_map)


def second_purchase_rate(spark, export_dir, start=None, end=None):
    kept, attrs, device_map, _ = _campaign(spark, export_dir, start, end)
    return cp.second_purchase_rate(kept, attrs, device_map)


def purchase_ladder(spark, export_dir, start=None, end=None):
    kept, attrs, device_map, _ = _campaign(spark, export_dir, start, end)
    return cp.purchase_ladder(kept, attrs, device_map)


def iap_purchase_extract(spark, export_dir, start=None, end=None):
    kept, _, device_map, _ = _campaign(spark, export_dir, start, end)
    return cp.iap_purchase_extract(kept, device_map)


def campaign_summary(spark, export_dir, start=None, end=None):
    ev = _ev(spark, export_dir)
    reports = _reports(spark, export_dir)
    start, end = _range(spark, export_dir, start, end)
    kept, attrs, device_map, last = chains.campaign_inputs(ev, reports, start, end)
    return cp.campaign_summary(
        chains.installs_table(reports, start, end),
        chains.matched_players(ev, reports, start, end),
        cp.campaign_retention(attrs, cp.install_activity_days(kept, device_map), last),
        cp.campaign_ltv(kept, attrs, device_map, last),
        cp.monetisation(kept, attrs, device_map),
    )


# --- Approximate and data-quality reports ------------------------------------


def approx_daily_active_users(spark, export_dir):
    return approx.approx_daily_active_users(_ev(spark, export_dir))


def approx_dau_by_version(spark, export_dir):
    return approx.approx_dau_by_version(_ev(spark, export_dir))


def approx_playtime_quantiles(spark, export_dir, start=None, end=None):
    return approx.approx_playtime_quantiles(publish_players(spark, export_dir, start, end))


def approx_top_countries(spark, export_dir):
    return approx.approx_top_countries(_ev(spark, export_dir))


def event_param_catalog(spark, export_dir):
    return quality.event_param_catalog(_ev(spark, export_dir))


def event_log_audit(spark, export_dir):
    return quality.event_log_audit(_ev(spark, export_dir))


def device_identity_clusters(spark, export_dir):
    return identity.device_identity_clusters(_kept(spark, export_dir))


def churn_propensity(spark, export_dir, start=None, end=None):
    """Score the held-out installs and write the scores under the shared
    checkpoint folder; returns the written scores."""
    ev = _ev(spark, export_dir)
    matched = chains.matched_players(ev, _reports(spark, export_dir), start, end)
    path = f"{scratch_dir(spark, 'churn_propensity')}/scores"
    propensity.churn_propensity(drop_clock_skew(ev), matched).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- Player behaviour ----------------------------------------------------------


def ltv_forecast(spark, export_dir, start=None, end=None):
    """Expected revenue of each install up to day 14, from its first three days."""
    kept, attrs, device_map, _ = _campaign(spark, export_dir, start, end)
    return forecast.ltv_forecast(forecast.early_days(kept, attrs, device_map, export_window(spark, export_dir)))


def purchase_context(spark, export_dir):
    return sequences.purchase_context(_kept(spark, export_dir))


def matched_ad_funnel(spark, export_dir):
    return sequences.matched_ad_funnel(_kept(spark, export_dir))


def time_to_churn(spark, export_dir, start=None, end=None):
    return survival.time_to_churn(
        survival.player_times(matched_players(spark, export_dir, start, end), export_window(spark, export_dir))
    )


def crash_aftermath(spark, export_dir):
    return crashes.crash_aftermath(_kept(spark, export_dir))


def campaign_differences(spark, export_dir, start=None, end=None):
    kept, attrs, device_map, _ = _campaign(spark, export_dir, start, end)
    return differences.campaign_differences(
        differences.first_week_revenue(kept, attrs, device_map, export_window(spark, export_dir))
    )


def level_walls(spark, export_dir):
    kept = _kept(spark, export_dir)
    return leavers.level_walls(kept, churn.flag_inactive(kept))


def paths_before_churn(spark, export_dir):
    kept = _kept(spark, export_dir)
    return leavers.paths_before_churn(kept, churn.flag_inactive(kept))


def traffic_quality(spark, export_dir, start=None, end=None):
    x = Export(spark, export_dir)
    return traffic.traffic_quality(
        read_install_table(spark, x.path("paid_installs")),
        normalise_installs(spark, export_dir, start, end),
        x.events(),
        export_window(spark, export_dir),
    )
