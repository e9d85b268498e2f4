"""Crash surroundings against a brute-force join; alerts on made-up series with a planted drop."""

import datetime as dt
import statistics
from collections import defaultdict

import pytest

from gamepulse.operators import alerts, crashes
from gamepulse.sources.events import MICROS_PER_DAY, drop_clock_skew
from gamepulse.sources.export import Export
from tests.builders import event, events_df


def _crash(user, day, seconds, version="20", fatal=1):
    return event("app_exception", user, day, seconds, [("fatal", fatal)], version=version)


def test_crash_surroundings_by_hand(spark):
    ad = [("value", 0.5)]
    rows = [
        event("x", "z", "2025-09-01", 0), event("x", "z", "2025-09-09", 0),
        event("x", "a", "2025-09-04", 99), event("x", "a", "2025-09-04", 100), event("ad_impression_MAX", "a", "2025-09-05", 99, ad),
        _crash("a", "2025-09-05", 100), _crash("a", "2025-09-05", 100, "21"), event("x", "a", "2025-09-05", 100),
        event("ad_impression_MAX", "a", "2025-09-05", 101, ad), event("ad_impression_MAX", "a", "2025-09-05", 101, ad),
        event("x", "a", "2025-09-06", 100), event("x", "a", "2025-09-06", 101),
        _crash("b", "2025-09-05", 5, "beta"), _crash("b", "2025-09-05", 6, "beta", fatal=0), _crash("c", "2025-09-05", 5, "beta"),
        _crash("a", "2025-09-08", 1), _crash("a", "2025-09-01", 86_399),
    ]
    found = {r.v: tuple(r)[1:] for r in crashes.crash_aftermath(events_df(spark, rows)).collect()}
    assert found == {21: (1, 1, 2, 3, 0.5, 1.0, 0), None: (2, 2, 0, 1, 0.0, 0.0, 1)}


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_crash_surroundings_equal_a_plain_join(spark, request, which):
    kept = drop_clock_skew(Export(spark, request.getfixturevalue(which)).events())
    times, crashed = defaultdict(list), set()
    for r in kept.select("user_pseudo_id", "event_timestamp", "event_name", "event_params").collect():
        times[r[0]].append(r[1])
        fatal = next((p.value for p in r.event_params or [] if p.key == "fatal"), None)
        if r.event_name == "app_exception" and fatal and fatal.int_value == 1:
            crashed.add((r[0], r[1]))
    first, last = min(map(min, times.values())), max(map(max, times.values()))
    inside = [(u, t) for u, t in crashed if first + MICROS_PER_DAY <= t <= last - MICROS_PER_DAY]
    before = sum(0 < t - x <= MICROS_PER_DAY for u, t in inside for x in times[u])
    after = [sum(0 < x - t <= MICROS_PER_DAY for x in times[u]) for u, t in inside]
    found = crashes.crash_aftermath(kept).collect()
    assert sum(r.crashes for r in found) == len(inside) > 0
    assert (sum(r.events_before for r in found), sum(r.events_after for r in found)) == (before, sum(after))
    assert sum(r.silent for r in found) == after.count(0)


def test_a_planted_drop_raises_the_only_alert(spark):
    sessions = [100, 96, 104, 99, 101, 103, 97, 100, 98, 30, 101]
    days = [dt.date(2025, 9, 1) + dt.timedelta(i) for i in range(11)]
    rows = [(c, d, 20.0, 0.0, float(n if c == "x" else 100), 5.0, 1.0, 0.0) for c in ("x", None) for d, n in zip(days, sessions, strict=True)]
    columns = ", ".join(f"{c} double" for c in (*alerts.COUNTS, *alerts.REVENUES))
    found = alerts.kpi_alerts(spark.createDataFrame(rows, f"country string, d date, {columns}")).collect()
    assert len(found) == 2 * 6 * 4
    assert [(r.country, r.metric, r.d, r.value) for r in found if r.alert] == [("x", "sessions", days[9], 30.0)]
    [drop] = [r for r in found if r.alert]
    expected = statistics.median(sessions[2:9])
    spread = max(1.4826 * statistics.median(abs(x - expected) for x in sessions[2:9]), expected**0.5)
    assert (drop.expected, drop.score) == (expected, pytest.approx((30 - expected) / spread))
    assert {r.score for r in found if r.metric == "new_users"} == {None}


def test_daily_figures_by_hand(spark):
    rows = [
        event("first_open", "a", "2025-09-01", country="Chile"), event("session_start", "a", "2025-09-01", country=None),
        event("first_open", "b", "2025-09-02", country="Chile"), event("in_app_purchase", "b", "2025-09-02", country="Chile", usd=1.5),
        event("ad_impression_MAX", "b", "2025-09-02", params_=[("value", 0.25)], country="Chile"), event("x", "b", "2025-09-03", country="Peru"),
    ]
    found = {(r.country, r.d.day): tuple(r)[2:] for r in alerts.daily_figures(events_df(spark, rows)).collect()}
    none = (0.0,) * 6
    assert found == {
        ("Chile", 1): (1, 1, 0, 0, 0, 0), ("(not set)", 1): (1, 0, 1, 0, 0, 0), (None, 1): (1, 1, 1, 0, 0, 0),
        ("Chile", 2): (1, 1, 0, 1, 0.25, 1.5), ("(not set)", 2): none, (None, 2): (1, 1, 0, 1, 0.25, 1.5),
    }
