"""Levels, last-day paths, media sources and the campaign page, worked out by hand."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gamepulse.functions.metrics import AUTOMATIC_EVENTS
from gamepulse.operators import churn, installs, leavers, pages, traffic
from gamepulse.schemas import INSTALL_REPORT_SCHEMA
from gamepulse.sources.events import MICROS_PER_DAY, drop_clock_skew
from gamepulse.sources.export import Export
from gamepulse.sources.installs import union_install_reports
from tests.builders import event, events_df

DAY = "2025-09-05"


def _activity(spark, **left):
    return spark.createDataFrame(list(left.items()), "user_pseudo_id string, inactive boolean")


def test_level_walls(spark):
    def at(name, user, seconds, level):
        return event(f"level_{name}", user, DAY, seconds, [("level", level)])

    rows = [
        at("start", "a", 1, 1), at("lose", "a", 2, 1), at("lose", "a", 2, 1), at("win", "a", 3, 1), at("lose", "a", 4, 1), at("win", "a", 5, 1),
        at("start", "a", 6, 2), at("start", "a", 6, 1),  # the same time: the larger level counts
        at("win", "b", 1, 1), at("start", "b", 2, 2), at("lose", "b", 3, 2),
        at("start", "c", 1, 3), at("win", "c", 2, 2), at("start", "c", 3, 3), at("start", "c", 9, 61), at("start", "c", 9, "1"),
        at("win", "d", 4, 3),
    ]
    found = leavers.level_walls(events_df(spark, rows), _activity(spark, a=True, b=False, c=True, d=True)).collect()
    assert sorted(tuple(r) for r in found) == [(1, 2, 2, 1.0, 0, 0.0), (2, 3, 1, 0.0, 1, 100 / 3), (3, 2, 1, 0.0, 1, 50.0)]


def test_paths_before_churn(spark):
    rows = [
        event("old", "a", "2025-09-04", 99), event("x", "a", "2025-09-04", 100), event("session_start", "a", DAY, 1),
        event("z", "a", DAY, 100), event("y", "a", DAY, 100), event("y", "a", DAY, 100),
        event("x", "b", DAY, 1), event("z", "b", DAY, 2), event("session_start", "c", DAY, 1), event("firebase_x", "c", DAY, 2),
    ]
    found = {tuple(r.path): tuple(r)[1:] for r in leavers.paths_before_churn(events_df(spark, rows), _activity(spark, a=True, b=False, c=True)).collect()}
    only_left, only_stays = (1, 0, 100.0, 0.0, None), (0, 1, 0.0, 100.0, 0.0)
    assert found == {
        ("x",): (1, 1, 100.0, 100.0, 1.0), ("z",): (1, 1, 100.0, 100.0, 1.0), ("y",): only_left,
        ("x", "y"): only_left, ("y", "z"): only_left, ("x", "y", "z"): only_left, ("x", "z"): only_stays,
    }


def test_paths_equal_a_plain_pass(spark, mid_dir):
    kept = drop_clock_skew(Export(spark, mid_dir).events())
    activity = churn.flag_inactive(kept)
    left = {r.user_pseudo_id: r.inactive for r in activity.collect()}
    rows = defaultdict(set)
    for r in kept.select("user_pseudo_id", "event_timestamp", "event_name").collect():
        if r.event_name not in AUTOMATIC_EVENTS and not r.event_name.startswith("firebase_"):
            rows[r[0]].add((r[1], r[2]))
    want = defaultdict(lambda: [0, 0])
    for user, own in rows.items():
        last = max(own)[0]
        names = [n for t, n in sorted(own) if t >= last - MICROS_PER_DAY]
        for path in {tuple(names[i : i + k]) for k in (1, 2, 3) for i in range(len(names) - k + 1)}:
            want[path][not left[user]] += 1
    found = {tuple(r.path): [r.leavers, r.stayers] for r in leavers.paths_before_churn(kept, activity, least_pct=0.0).collect()}
    assert found == dict(want)


def test_traffic_quality(spark):
    def line(n, af_id, installed, touched, kind, source):
        return (n, af_id, installed, touched, kind, source, "c", "", "android", "20")

    paid = spark.createDataFrame([
        line(1, "A", "2025-09-02 10:00:00", "2025-09-02 09:59:51", "click", " net "),
        line(2, "B", "2025-09-02 10:00:00", "2025-09-02 10:00:05", "click", "net"),
        line(3, "C", "2025-09-02 10:00:00", "2025-09-02 09:59:55", "impression", "net"),
        line(4, "D", "2025-09-02 10:00:00", "", "click", "net"),
        line(5, "E", "2025-09-02 10:00:00", "2025-09-01 10:00:00", "click", "NET"),
        line(6, "E", "2025-09-03", "2025-09-01 10:00:00", "click", "NET"),  # the later line of an id counts
        line(7, "F", "2025-09-02 10:00:00", "", "", ""), line(8, "G", "2025-08-02 10:00:00", "", "", ""),
    ], INSTALL_REPORT_SCHEMA)
    organic = spark.createDataFrame([line(1, "F", "2025-09-02", "", "", "")], INSTALL_REPORT_SCHEMA)
    events = events_df(spark, [event("x", "u", "2025-09-01", props=[("appsflyer_id", " A")]), event("x", "v", "2025-09-04", props=[("appsflyer_id", "C"), ("appsflyer_id", "E")])])
    window = spark.createDataFrame([(dt.date(2025, 9, 1), dt.date(2025, 9, 4))], "lo date, hi date")
    normalised = installs.normalise_installs(union_install_reports(paid, organic))
    found = sorted(tuple(r) for r in traffic.traffic_quality(paid, normalised, events, window).collect())
    assert found == [("NET", 1, None, 0, 0, 0.0), ("net", 4, 5.0, 2, 2, 50.0)]


def test_campaign_page(spark):
    first, second = dt.date(2025, 9, 1), dt.date(2025, 9, 2)
    attrs = spark.createDataFrame([("A", "x", first), ("B", "x", second), ("C", "y", first), ("D", "x", dt.date(2025, 8, 1))], "af_id string, campaign string, install_date date")
    days = spark.createDataFrame([("A", "x", first, 0, 1.0), ("A", "x", first, 2, 2.0), ("B", "x", second, 1, 4.0)], "af_id string, campaign string, install_date date, age int, rev double")
    window = spark.createDataFrame([(first, dt.date(2025, 9, 4))], "lo date, hi date")
    page = pages.campaign_page(days.withColumn("rev", F.col("rev").cast("decimal(38,10)")), attrs, window)
    found = {(r.install_date, r.campaign, r.day): tuple(r)[3:] for r in page.collect()}
    assert found[None, None, 0] == (3, 1.0, pytest.approx(1 / 3), 1, pytest.approx(100 / 3))
    assert found[None, "x", 1] == (2, 5.0, 2.5, 1, 50.0)
    assert found[first, "x", 2] == (1, 3.0, 3.0, 1, 100.0) and found[None, None, 2] == (2, 3.0, 1.5, 1, 50.0)
    assert found[first, "y", 1] == (1, 0.0, 0.0, 0, 0.0)
    assert max(day for _, _, day in found) == 2 and (second, "x", 2) not in found
