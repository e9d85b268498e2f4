"""Campaign values, dashboard pages, play sessions, builds and deletion requests on small made-up exports."""

import datetime as dt

from gamepulse.jobs import outputs
from gamepulse.operators import campaigns, erasure, pages
from tests.builders import event, events_df, report_df
from tests.conftest import rows_of

D1, D2 = dt.date(2025, 9, 1), dt.date(2025, 9, 2)
ATTRS = "af_id string, install_date date, campaign string, country string, devices bigint"


def _attrs(spark):
    early = dt.date(2025, 8, 31)
    rows = [("a", D1, "X", "CL", 1), ("b", D1, "X", None, 1), ("c", D2, "Y", "CL", 1), ("d", early, "X", "CL", 1)]
    return spark.createDataFrame(rows, ATTRS)


def test_retention_page(spark):
    activity = spark.createDataFrame([("a", 1), ("a", 2), ("c", 1), ("d", 1)], "af_id string, age int")
    window = spark.createDataFrame([(D1, dt.date(2025, 9, 4))], "lo date, hi date")
    page = pages.retention_page(_attrs(spark), activity, window, days=(1, 3)).collect()
    got = {(r.install_date, r.country, r.campaign, r.day): (r.size, r.retained) for r in page}
    assert len(got) == len(page) and {k[3] for k in got} == {1}
    assert got[None, None, None, 1] == (3, 2)
    assert got[None, "CL", None, 1] == (2, 2) and got[None, "(not set)", None, 1] == (1, 0)
    assert got[D1, None, "X", 1] == (2, 1) and got[D2, "CL", "Y", 1] == (1, 1)
    assert all(r.lower <= r.p <= r.upper for r in page)


def test_campaign_ltv(spark):
    events = events_df(spark, [
        event("ad_impression_MAX", "u1", "2025-09-01", params_=[("value", 0.5)]),
        event("in_app_purchase", "u1", "2025-09-02", usd=2.0),
        event("in_app_purchase", "u3", "2025-09-01", usd=9.0),  # before the install
        event("in_app_purchase", "u3", "2025-09-03", usd=1.0),
    ])
    attrs = _attrs(spark)
    devices = spark.createDataFrame([("u1", "a"), ("u3", "c")], "user_pseudo_id string, af_id string")
    last = spark.createDataFrame([(dt.date(2025, 9, 4),)], "last date")
    ltv = campaigns.campaign_ltv(events, attrs, devices.join(attrs, "af_id"), last, days=(0, 1, 3))
    assert rows_of(ltv) == [
        ("X", 0, 3, 0.5, round(0.5 / 3, 6)), ("X", 1, 3, 2.5, round(2.5 / 3, 6)), ("X", 3, 1, 0.0, 0.0),
        ("Y", 0, 1, 0.0, 0.0), ("Y", 1, 1, 1.0, 1.0),
    ]


def test_purchase_page(spark):
    events = events_df(spark, [
        event("in_app_purchase", "u1", "2025-09-02", 10, usd=4.0),
        event("in_app_purchase", "u1", "2025-09-01", 10, usd=2.0),
        event("in_app_purchase", "u3", "2025-09-03", 10, usd=None),
        event("in_app_purchase", "stranger", "2025-09-03", 10, usd=9.0),
    ])
    attrs = _attrs(spark)
    devices = spark.createDataFrame([("u1", "a"), ("u2", "b"), ("u3", "c")], "user_pseudo_id string, af_id string")
    page = pages.purchase_page(events, attrs, devices.join(attrs, "af_id")).collect()
    got = {(r.country, r.campaign): tuple(r)[2:] for r in page}
    assert len(got) == len(page) == 8
    assert got[None, None] == (4, 2, 1, 6.0, 1.5, 3.0, 50.0, 50.0, 2.0, 4.0, None)
    assert got["(not set)", "X"] == (1, 0, 0, 0.0, 0.0, None, 0.0, None, None, None, None)
    assert got[None, "Y"] == (1, 1, 0, 0.0, 0.0, 0.0, 100.0, 0.0, None, None, None)


def test_erasure_follows_links_and_repeats_without_effect(spark, tmp_path):
    def of(user, *ids):
        return event("x", user, "2025-09-01", props=[("appsflyer_id", i) for i in ids])

    # u1 and u2 share id b; a row without a device carries c, which u2 reported as its second id.
    events = events_df(spark, [of("u1", "a", " b"), of("u2", "b"), of("u2", "z", "c"), of("u3", "d"), of("u3", ""),
                               of(None, "d", "c"), of(None, "d"), of(None)])
    paid = report_df(spark, [(1, " a ", "2025-09-01", "n", "c"), (2, "d", "", "", ""), (3, None, "", "", "")])
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    for name, df in (("game_events", events), ("paid_installs", paid), ("organic_installs", paid.limit(0))):
        df.write.parquet(f"{folder}/{name}.parquet")
    requested = spark.createDataFrame([("a",), (" ",), (None,), ("unknown",)], "af_id string")
    receipt = rows_of(outputs.erase_players(spark, folder, requested, out))
    assert receipt == [("game_events", D1, 8, 4), ("paid_installs", None, 3, 1)]
    left = spark.read.parquet(f"{out}/game_events.parquet")
    assert sorted(r.user_pseudo_id or "" for r in left.collect()) == ["", "", "u3", "u3"]
    again = outputs.erase_players(spark, out, requested, str(tmp_path / "again"))
    assert {r.rows_erased for r in again.collect()} == {0}
    assert erasure.erased_nodes(events, requested.limit(0))[0].count() == 0
