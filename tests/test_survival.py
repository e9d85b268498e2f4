"""Survival curves on a worked example."""

import datetime as dt

import pytest

from gamepulse.operators.survival import player_times, time_to_churn


def test_curves_and_test_by_hand(spark):
    # Campaign x loses players on days 1 and 2, y one on day 3; one of each was still active when last seen.
    players = [("x", 1, True), ("x", 2, True), ("x", 2, False), ("y", 0, False), ("y", 3, True), ("y", 3, False)]
    found = time_to_churn(spark.createDataFrame(players, "campaign string, time int, left boolean"))
    rows = {(r.campaign, r.day): (r.at_risk, r.lost, r.survival) for r in found.collect()}
    assert rows == {
        ("x", 0): (3, 0, 1.0), ("x", 1): (3, 1, pytest.approx(2 / 3)), ("x", 2): (2, 1, pytest.approx(1 / 3)),
        ("y", 0): (3, 0, 1.0), ("y", 1): (2, 0, 1.0), ("y", 2): (2, 0, 1.0), ("y", 3): (2, 1, 0.5),
        (None, 0): (6, 0, 1.0), (None, 1): (5, 1, 0.8), (None, 2): (4, 1, pytest.approx(0.6)), (None, 3): (2, 1, pytest.approx(0.3)),
    }
    # x was expected to lose 3/5 on day 1 and 2/4 on day 2; the variances are 6/25 and 1/4.
    want = (2 - 3 / 5 - 2 / 4) ** 2 / (6 / 25 + 1 / 4)
    tests = {r.campaign: r.logrank for r in found.select("campaign", "logrank").distinct().collect()}
    assert tests == {"x": pytest.approx(want), "y": pytest.approx(want), None: None}


def test_no_losses_give_no_test(spark):
    players = spark.createDataFrame([("x", 0, False), ("y", 1, False)], "campaign string, time int, left boolean")
    assert {r.logrank for r in time_to_churn(players).collect()} == {None}
    assert time_to_churn(players.limit(0)).count() == 0


def test_player_times(spark):
    day = 86_400_000_000
    rows = [("x", dt.date(1970, 1, 5), 6 * day + 5, True), ("x", dt.date(1970, 1, 5), 2 * day, False), ("x", dt.date(1970, 1, 1), 9 * day, True)]
    matched = spark.createDataFrame(rows, "campaign string, install_date date, last_activity_ts long, inactive boolean")
    first = spark.createDataFrame([(dt.date(1970, 1, 2),)], "lo date")
    assert sorted(tuple(r) for r in player_times(matched, first).collect()) == [("x", 0, False), ("x", 2, True)]
