"""The revenue forecast learns from others only, and its totals fit."""

import pytest
from pyspark.sql import functions as F

from gamepulse.operators import forecast
from gamepulse.plans import chains
from gamepulse.sources.events import export_window
from gamepulse.sources.export import Export
from tests.builders import event, events_df, report_df


def _predict(spark, events, reports):
    kept, attrs, device_map, _ = chains.campaign_inputs(events, reports)
    days = forecast.early_days(kept, attrs, device_map, export_window(events))
    return days, {r.af_id: r for r in forecast.ltv_forecast(days).collect()}


def _ad(user, day, usd, af_id=None):
    return event("ad_impression_MAX", user, day, params_=[("value", usd)], props=[("appsflyer_id", af_id)] if af_id else ())


def test_early_days_by_hand(spark):
    rows = [
        _ad("a", "2025-09-02", 1.0, "A"), _ad("a", "2025-09-04", 0.5), event("in_app_purchase", "a", "2025-09-04", usd=2.0),
        _ad("a", "2025-09-05", 8.0), _ad("a", "2025-09-16", 16.0), _ad("a", "2025-09-17", 32.0),
        _ad("b", "2025-09-10", 1.0, "B"), _ad("b", "2025-09-13", 4.0), _ad("c", "2025-09-16", 1.0, "C"), _ad("d", "2025-09-03", 1.0, "D"),
        event("first_open", "z", "2025-09-01"), event("first_open", "z", "2025-09-18"),
    ]
    installs = [(1, "A", "2025-09-02 10:00:00", "net", "x"), (2, "B", "2025-09-10", "net", "x"), (3, "C", "2025-09-16", "net", "x"), (4, "D", "2025-08-31", "net", "x")]
    events = events_df(spark, rows)
    reports = report_df(spark, installs).select(F.lit("paid").alias("origin"), "row_no", "appsflyer_id", "install_time", "media_source", "campaign")
    days, found = _predict(spark, events, reports)
    assert {r.af_id: (r.early_revenue, r.bought, r.from_ads, r.days_active, r.later) for r in days.collect()} == {
        "A": (3.5, 2.0, 1.5, 2.0, 24.0), "B": (1.0, 0.0, 1.0, 1.0, None),  # C is too young, D older than the export
    }
    assert found["A"].later_revenue >= 0 and found["B"].later_revenue in (0.0, 24.0)


@pytest.fixture(scope="module")
def predicted(spark, mid_dir):
    x = Export(spark, mid_dir)
    return x, _predict(spark, x.events(), x.install_reports())


def test_one_row_per_install(predicted):
    days, found = predicted[1]
    assert days.count() == len(found) > 100
    assert all(r.later_revenue is not None and r.later_revenue >= 0 for r in found.values())


def test_later_events_do_not_change_a_prediction(spark, predicted):
    x, (days, before) = predicted
    earner = days.where("later > 0").orderBy(F.desc("later")).first().af_id
    kept, attrs, device_map, _ = chains.campaign_inputs(x.events(), x.install_reports())
    own = device_map.where(F.col("af_id") == earner).select("user_pseudo_id", "install_date")
    late = F.datediff(F.to_date("event_date", "yyyyMMdd"), "install_date") > 2
    events = x.events().join(F.broadcast(own), "user_pseudo_id", "left")
    richer = events.withColumn("event_value_in_usd", F.when(late, 1e6).otherwise(F.col("event_value_in_usd")))
    renamed = richer.withColumn("event_name", F.when(late, "in_app_purchase").otherwise(F.col("event_name")))
    _, after = _predict(spark, renamed.drop("install_date").select(x.events().columns), x.install_reports())
    assert after[earner] == before[earner]
    assert any(after[a] != before[a] for a in before)
