"""KPI, campaign and dashboard reports on small made-up exports, worked out by hand."""

import datetime as dt

import pytest

from gamepulse.operators import campaigns, churn, derived
from tests.builders import event, events_df

D1, D2, D3 = (dt.date(2025, 9, k) for k in (1, 2, 3))


def rows(df):
    return [tuple(r) for r in df.collect()]


def _ad(user, value=None, **more):
    return event("ad_impression_MAX", user, "2025-09-01", params_=[*more.items()] + ([("value", value)] if value is not None else []))


def test_headline_figures(spark):
    daily = spark.createDataFrame([(D1, 4, 2, 1.0, 2.0), (D2, 4, 1, 0.5, 0.0), (D3, 2, 1, 8.0, 0.0)], "d date, dau bigint, new_users bigint, iaa_rev double, iap_rev double")
    assert rows(derived.kpi_totals(daily)) == [(4, 2.0, 9.5, 11.5)]
    assert rows(derived.daily_arpdau(daily)) == [(D1, 0.75), (D2, 0.125), (D3, 4.0)]
    assert rows(derived.headline_days(daily)) == [(D1, 4, D2, 4, 0.125)]
    assert rows(derived.headline_days(daily.where("dau = 2"))) == [(D3, 2, None, None, None)]


def test_cohort_tiles(spark):
    cohorts = [(D1, 100, 40.0, 10.0, None, None), (D2, 300, 20.0, 5.0, None, None), (D3, 49, 99.0, 99.0, None, None)]
    retention = spark.createDataFrame(cohorts, "cohort date, size bigint, d1 double, d3 double, d7 double, d14 double")
    last = spark.createDataFrame([(dt.date(2025, 9, 5),)], "last date")
    # Day 3 is past for the first cohort only; the third one is too small.
    assert [(r.day, r.pct) for r in derived.mature_retention(retention, last).collect()] == [(1, 25.0), (3, 10.0), (7, 0.0), (14, 0.0)]
    assert rows(derived.retention_matrix(retention, last)) == [(D1, 100, 40.0, 10.0, None, None), (D2, 300, 20.0, None, None, None)]


def test_curve_and_levels(spark):
    curve = spark.createDataFrame([(0, 4, 4), (1, 1, 3), (14, 0, 0), (15, 1, 1)], "dd int, active bigint, eligible bigint")
    assert rows(derived.retention_curve_pct(curve)) == [(0, 100.0), (1, pytest.approx(100 / 3)), (14, 0.0)]
    levels = spark.createDataFrame([(1, 9, 1, 9, 1.0), (2, 5, 3, 1, 1.0), (3, 1, 0, 0, None)], "lvl bigint, starters bigint, wins bigint, losses bigint, avg_win_time double")
    assert rows(derived.level_loss_rate(levels)) == [(2, 5, 4, 25.0), (3, 1, 0, 0.0)]


@pytest.fixture(scope="module")
def installs(spark):
    """Installs A and B of campaign x and C of y, with the purchases of their devices."""
    attrs = [("A", D1, "x", "Chile", 2), ("B", D2, "x", "Peru", 1), ("C", D1, "y", "Chile", 1)]
    attrs = spark.createDataFrame(attrs, "af_id string, install_date date, campaign string, country string, devices bigint")
    devices = spark.createDataFrame([("a1", "A"), ("a2", "A"), ("b", "B"), ("c", "C")], "user_pseudo_id string, af_id string")

    def buy(user, day, seconds, usd):
        return event("in_app_purchase", user, day, seconds, usd=usd)

    kept = events_df(spark, [buy("a1", "2025-09-02", 5, 4.0), buy("a2", "2025-09-01", 9, 1.0), buy("a2", "2025-09-02", 5, 2.0), buy("b", "2025-09-01", 1, 99.0), buy("b", "2025-09-03", 1, None)])
    return kept, attrs, devices.join(attrs, "af_id")


def test_money_per_campaign(installs):
    kept, attrs, device_map = installs  # B bought once before its install, which doesn't count
    money = {r.campaign: tuple(r)[1:] for r in campaigns.monetisation(kept, attrs, device_map).collect()}
    assert money == {"x": (2, 2, 7.0, 3.5, 3.5, 100.0), "y": (1, 0, 0.0, 0.0, None, 0.0)}
    assert rows(campaigns.second_purchase_rate(kept, attrs, device_map)) == [("x", 2, 1, 50.0)]
    # A's purchases in order of time, then amount: 1, 2, 4; B's only one has no amount.
    assert rows(campaigns.purchase_ladder(kept, attrs, device_map)) == [(1, 2, 1.0), (2, 1, 2.0), (3, 1, 4.0)]


def test_retention_per_campaign(spark, installs):
    _, attrs, _ = installs
    activity = spark.createDataFrame([("A", 0), ("A", 1), ("C", 2), ("B", 1)], "af_id string, age int")
    last = spark.createDataFrame([(D3,)], "last date")
    # On the last day only installs of the first one are past day 1.
    assert sorted(rows(campaigns.campaign_retention(attrs, activity, last, (0, 1)))) == [("x", 0, 2, 1, 50.0), ("x", 1, 1, 1, 100.0), ("y", 0, 1, 0, 0.0), ("y", 1, 1, 0, 0.0)]
    grid = campaigns.retention_grid(attrs, activity, last, (0, 1))
    assert sorted((r.day, r.size, r.retained, r.p) for r in campaigns.pooled_retention(grid).collect()) == [(0, 3, 1, pytest.approx(1 / 3)), (1, 2, 1, 0.5)]


def test_match_summary(spark, installs):
    _, attrs, _ = installs
    matched = attrs.where("af_id <> 'B'")
    assert rows(churn.match_summary(attrs, matched, D1, D3)) == [(3, 2, D1, D1, ["x", "y"], 72)]
    assert rows(churn.match_summary(attrs, matched.limit(0), D1, D3)) == [(3, 0, D1, D3, [], 72)]
