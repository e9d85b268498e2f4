"""Hand-built edge cases of the readers, reports and churn rules.

All ids, names and values below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from gamepulse.functions.params import param_int, param_num, param_num_lenient
from gamepulse.operators import churn, derived, installs
from gamepulse.sources.events import drop_clock_skew, export_window
from gamepulse.sources.installs import union_install_reports
from tests.builders import DAY_US, event, events_df, report_df

D = dt.date


def test_numeric_readers(spark):
    rows = [
        event("x", "u1", "2025-09-01", params_=[("n", "7")]),
        event("x", "u2", "2025-09-01", params_=[("n", {"float_value": 1.5})]),
        event("x", "u3", "2025-09-01", params_=[("n", 2), ("m", 0)]),
        event("x", "u4", "2025-09-01", params_=[("n", {"int_value": 2, "double_value": 3.5})]),
        event("x", "u5", "2025-09-01", params_=[("n", 4), ("n", 9)]),
    ]
    got = {
        r.user_pseudo_id: (r.a, r.b, r.c)
        for r in events_df(spark, rows)
        .select("user_pseudo_id", param_num("n").alias("a"), param_int("n").alias("b"), param_num_lenient("n").alias("c"))
        .collect()
    }
    assert got["u1"] == (None, None, 7.0)
    assert got["u2"] == (1.5, None, None)
    assert got["u4"] == (3.5, 2, 2.0)
    assert got["u5"] == (4.0, 4, 4.0)  # the first entry of a repeated key wins


def _cohort_events(spark):
    rows = [
        event("first_open", "A", "2025-09-01"),
        event("x", "A", "2025-09-02"),
        event("x", "A", "2025-09-04"),
        event("first_open", "B", "2025-09-01"),
        event("first_open", "C", "2025-09-03"),
        event("x", "C", "2025-09-04"),
    ]
    return events_df(spark, rows)


def test_fold_threshold_is_strict(spark):
    dv = spark.createDataFrame(
        [(D(2025, 9, 1), 7, 500), (D(2025, 9, 1), 8, 501)], "d date, v bigint, users bigint"
    )
    daily = spark.createDataFrame([(D(2025, 9, 1),), (D(2025, 9, 2),)], "d date")
    got = {(r.d, r.label): r.users for r in derived.fold_minor_versions(dv, daily).collect()}
    assert got == {
        (D(2025, 9, 1), "older"): 500,
        (D(2025, 9, 1), "v8"): 501,
        (D(2025, 9, 2), "older"): 0,
        (D(2025, 9, 2), "v8"): 0,
    }


def test_fill_rate_and_loss_rate_zero_bases(spark):
    funnel = spark.createDataFrame(
        [(D(2025, 9, 1), "inter", 0, 0, 3)], "d date, ad_type string, requests bigint, fills bigint, shows bigint"
    )
    rows = {r.ad_type: r for r in derived.ad_fill_rate(funnel).collect()}
    assert rows["inter"].fill_pct is None and rows["rewarded"].requests == 0
    levels = spark.createDataFrame([(2, 1, 0, 0, None)], "lvl bigint, starters bigint, wins bigint, losses bigint, avg_win_time double")
    assert derived.level_loss_rate(levels).first().loss_pct == 0.0


def test_campaign_attribution_and_dedupe(spark):
    paid = report_df(spark, [
        (1, "a", "2025-09-01 10:00:00", "ORGANIC", "c1"),
        (2, "b", "2025-09-01 10:00:00", " ", "c1"),
        (3, "c", "2025-09-01 10:00:00", "net", " "),
        (4, "d", "2025-09-01 10:00:00", "net", "paid_d"),
        (5, " e\t", "2025-09-02 10:00:00", "net", "paid_e"),
        (6, "", "2025-09-02 10:00:00", "net", "blank"),
    ])
    organic = report_df(spark, [
        (1, "d", "2025-09-03 10:00:00", "", ""),
        (2, "e", "2030-01-01 10:00:00", "", ""),
    ])
    reports = union_install_reports(paid, organic)
    got = {r.af_id: (r.install_date, r.campaign) for r in installs.dedupe_installs(installs.normalise_installs(reports, end=D(2025, 10, 4))).collect()}
    assert got["a"][1] == "Organic" and got["b"][1] == "Organic" and got["c"][1] == "net"
    assert got["d"] == (D(2025, 9, 3), "Organic")  # the organic row overrides
    assert got["e"] == (D(2025, 9, 2), "paid_e")  # organic date out of range
    assert "" not in got


def test_latest_values_and_inactivity_boundary(spark):
    hour = 3_600_000_000
    base = DAY_US * 20_340  # some midnight

    def at(name, user, ts, **kw):
        iso = (dt.date(1970, 1, 1) + dt.timedelta(days=ts // DAY_US)).isoformat()
        return event(name, user, iso, ts=ts, **kw)

    rows = [
        at("earn", "u1", base + 1, props=[("appsflyer_id", "x")]),
        at("error", "u1", base + 2),
        at("firebase_x", "u1", base + 3),
        at("user_engagement", "u1", base + 10 * hour),
        # u2's heartbeat is exactly 72 hours before the latest event; u3's is
        # one microsecond older.
        at("user_engagement", "u2", base + 10 * hour),
        at("user_engagement", "u3", base + 10 * hour - 1),
        # u4: an old heartbeat, then a recent event that is not a heartbeat.
        at("user_engagement", "u4", base),
        at("shop_open", "u4", base + 80 * hour),
        at("session_start", "u5", base + 82 * hour),
    ]
    kept = drop_clock_skew(events_df(spark, rows))
    assert {r.user_pseudo_id: r.af_id for r in churn.latest_attribution_id(kept).collect()} == {"u1": "x"}
    assert churn.last_custom_event(kept).where("user_pseudo_id = 'u1'").first().last_custom_event == "earn"
    flags = {r.user_pseudo_id: r.inactive for r in churn.flag_inactive(kept).collect()}
    assert flags["u2"] is False and flags["u3"] is True and flags["u4"] is True and flags["u5"] is False


def test_playtime_falls_back_to_engagement(spark):
    rows = [
        event("user_engagement", "u1", "2025-09-01", params_=[("engagement_time_msec", 2500)],
              props=[("appsflyer_id", "a1"), ("online_time", 0)]),
    ]
    s = churn.player_summaries(drop_clock_skew(events_df(spark, rows))).first()
    assert s.playtime_seconds == 3 and s.max_level == 0 and s.main_quest_claims == 0


def test_device_merge(spark):
    summaries = spark.createDataFrame(
        [
            ("a1 ", "d1", True, 100, 5, 2, "earn", 10),
            ("a1", "d2", False, 40, 9, 3, None, 20),
        ],
        "af_id string, user_id string, inactive boolean, playtime_seconds bigint, max_level bigint, "
        "main_quest_claims bigint, last_custom_event string, last_activity_ts bigint",
    )
    inst = spark.createDataFrame([("a1", D(2025, 9, 1), "c")], "af_id string, install_date date, campaign string")
    m = churn.matched_players(summaries, inst).first()
    assert (m.inactive, m.playtime_seconds, m.max_level, m.main_quest_claims, m.last_custom_event) == (
        False, 100, 9, 5, "earn")


def _players(spark, rows):
    return spark.createDataFrame(
        [(D(2025, 9, 1), "c", *r) for r in rows],
        "install_date date, campaign string, inactive boolean, playtime_seconds bigint, max_level bigint, "
        "main_quest_claims bigint, last_custom_event string",
    )


def test_audit_checks(spark):
    p = _players(spark, [(True, 0, 1, 1, None), (False, 3, 2, 0, "earn")])
    meta = spark.createDataFrame([(72,)], "inactivity_hours int")
    a = churn.audit_players(p, meta).first()
    assert a.passed and a.players == 2 and a.zero_playtime_inactive == 1 and a.max_claims == 1
    published = churn.publish_players(p.withColumn("user_id", F.lit("x")))
    assert "user_id" not in published.columns


def test_retention_grid_filters(spark):
    from gamepulse.operators import campaigns as cp

    attrs = spark.createDataFrame(
        [("a", D(2025, 9, 1), "c1", "Chile", 1), ("b", D(2025, 9, 1), "c2", "Peru", 1),
         ("c", D(2025, 9, 10), "c1", "Chile", 1)],
        "af_id string, install_date date, campaign string, country string, devices bigint",
    )
    activity = spark.createDataFrame([("a", 1), ("b", 1), ("b", 3)], "af_id string, age int")
    last = spark.createDataFrame([(D(2025, 9, 5),)], "last date")
    grid = {(r.install_date, r.day): (r.size, r.retained) for r in cp.retention_grid(attrs, activity, last).collect()}
    # Day 3 needs install_date + 3 < last: 9-1 qualifies, 9-10 is immature.
    assert grid == {(D(2025, 9, 1), 1): (2, 2), (D(2025, 9, 1), 3): (2, 1)}
    chile = cp.retention_grid(attrs, activity, last, country="Chile").collect()
    assert {(r.day, r.size, r.retained) for r in chile} == {(1, 1, 1), (3, 1, 0)}
    c2 = cp.retention_grid(attrs, activity, last, campaign="c2", days=(3,)).collect()
    assert [(r.day, r.size, r.retained) for r in c2] == [(3, 1, 1)]


def test_percent_rounding_is_exact_for_large_counts(spark):
    from gamepulse.functions.metrics import pct1

    cases = [(1, 8), (1, 2000), (3, 2000), (2_999_999, 3_000_000), (1_234_567, 9_876_543), (0, 5), (5, 0)]
    df = spark.createDataFrame(cases, "k bigint, n bigint")
    got = [r.p for r in df.select(pct1(F.col("k"), F.col("n")).alias("p")).collect()]

    def want(k, n):
        return None if n == 0 else ((2000 * k + n) // (2 * n)) / 10.0

    assert got == [want(k, n) for k, n in cases]
