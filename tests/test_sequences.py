"""Purchases in context and matched ads, worked out by hand and against a plain pass over the rows."""

from collections import defaultdict

import pytest

from gamepulse.operators import sequences
from gamepulse.sources.events import drop_clock_skew
from gamepulse.sources.export import Export
from tests.builders import event, events_df

DAY = "2025-09-05"


def _level(ts, level, user="a"):
    return event("level_start", user, DAY, ts, [("level", level)])


def test_purchase_context_by_hand(spark):
    rows = [
        event("session_start", "a", DAY, 100),
        _level(200, 3), _level(200, "7"), _level(250, "x"),
        event("ad_impression_MAX", "a", DAY, 300, [("ad_placement", "shop")]),
        event("ad_impression_MAX", "a", DAY, 300),
        event("in_app_purchase", "a", DAY, 300, [("product_id", "gems ")], usd=2.0),
        event("in_app_purchase", "a", DAY, 20_000, [("product_id", "gems")], usd=None),
        event("in_app_purchase", "a", DAY, 20_000, [("product_id", "gems")], usd=None),
        _level(20_000, 9), event("session_start", "a", DAY, 20_000), _level(20_001, 10),
        event("in_app_purchase", "b", DAY, 50), event("session_start", "c", DAY, 1),
    ]
    found = sequences.purchase_context(events_df(spark, rows)).orderBy("user_pseudo_id", "purchase_ts").collect()
    late = ("gems", None, 7.0, "shop", 19_700.0, 19_900.0)
    assert [(r[0], *r[2:]) for r in found] == [("a", "gems ", 2.0, 7.0, None, None, 200.0), ("a", *late), ("a", *late), ("b", *[None] * 6)]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_purchase_context_equals_a_plain_pass(spark, request, which):
    kept = drop_clock_skew(Export(spark, request.getfixturevalue(which)).events())
    found = sequences.purchase_context(kept).collect()
    by_device = defaultdict(list)
    wanted = ["session_start", "ad_impression_MAX", "in_app_purchase"]
    for r in kept.where(kept.event_name.isin(wanted)).select("user_pseudo_id", "event_timestamp", "event_name", "event_params").collect():
        by_device[r[0]].append(r)
    assert len(found) == sum(r.event_name == wanted[2] for rows in by_device.values() for r in rows)
    for row in found:
        before = [r for r in by_device[row[0]] if r.event_timestamp < row.purchase_ts]
        for kind, seconds in ((wanted[0], row.session_seconds), (wanted[1], row.ad_seconds)):
            last = max((r.event_timestamp for r in before if r.event_name == kind), default=None)
            assert seconds == (None if last is None else (row.purchase_ts - last) / 1e6)


def _ad(name, seconds, kind="rewarded", status=None, user="a"):
    return event(name, user, DAY, seconds, [("ad_type", kind)] + ([("status", status)] if status else []))


def test_matched_ad_funnel_by_hand(spark):
    rows = [
        _ad("ad_show", 5), _ad("ad_request_status", 6, status="success"),  # before any request
        _ad("ad_request", 10), _ad("ad_request", 10), _ad("ad_request_status", 10, status="success"), _ad("ad_show", 10),
        # Interleaved: the second request comes before the first one's fill and takes it.
        _ad("ad_request", 100), _ad("ad_request", 120), _ad("ad_request_status", 124, status="success"), _ad("ad_request_status", 130, status="success"),
        _ad("ad_show", 122), _ad("ad_show", 124 + 3600),
        # A fill of another type, one that failed, one too late, and a show too late.
        _ad("ad_request", 20_000), _ad("ad_request_status", 20_001, "banner", "success"), _ad("ad_request_status", 20_002, status="SUCCESS"),
        _ad("ad_request_status", 23_601, status="success"), _ad("ad_show", 23_602),
        _ad("ad_request", 40_000), _ad("ad_request_status", 43_600, status="success"), _ad("ad_show", 47_201),
        _ad("ad_request", 1, "banner", user="b"), event("ad_request", "a", DAY, 7),
    ]
    found = {r.ad_type: tuple(r)[2:] for r in sequences.matched_ad_funnel(events_df(spark, rows + rows[-9:])).collect()}
    assert found == {"rewarded": (5, 3, 2, 60.0, (0 + 4 + 3600) / 3), "banner": (1, 0, 0, 0.0, None)}


def _plain_funnel(rows):
    out = defaultdict(lambda: [0, 0, 0, 0.0])
    for own in rows.values():
        requests = sorted({t for t, kind in own if kind == "ad_request"})
        for at, end in zip(requests, [*requests[1:], float("inf")], strict=False):
            line = out[at // 86_400_000_000]
            line[0] += 1
            first = min((t for t, kind in own if kind == "fill" and at <= t < end), default=None)
            if first is not None and first - at <= sequences.HOUR_US:
                line[1] += 1
                line[3] += (first - at) / 1e6
                line[2] += any(kind == "ad_show" and at <= t < end and 0 <= t - first <= sequences.HOUR_US for t, kind in own)
    return out


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matched_ad_funnel_equals_a_plain_pass(spark, request, which):
    kept = drop_clock_skew(Export(spark, request.getfixturevalue(which)).events())
    rows = defaultdict(lambda: defaultdict(set))
    for r in kept.where(kept.event_name.isin(*sequences.AD_EVENTS)).select("user_pseudo_id", "event_timestamp", "event_name", "event_params").collect():
        first = {}
        for p in r.event_params or []:
            first.setdefault(p.key, p.value.string_value if p.value else None)
        kind = r.event_name if r.event_name != "ad_request_status" else "fill" if first.get("status") == "success" else None
        if first.get("ad_type") is not None and kind:
            rows[first["ad_type"]][r[0]].add((r[1], kind))
    want = {(ad, day): line for ad, own in rows.items() for day, line in _plain_funnel(own).items()}
    found = sequences.matched_ad_funnel(kept).selectExpr("*", "unix_date(d) as day").collect()
    assert {(r.ad_type, r.day) for r in found} == set(want)
    for r in found:
        n, filled, shown, wait = want[r.ad_type, r.day]
        assert (r.requests, r.filled, r.shown) == (n, filled, shown)
        assert r.avg_fill_seconds == (pytest.approx(wait / filled) if filled else None)
