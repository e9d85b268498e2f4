"""Audience figures from stored sketches against exact counts."""

import datetime as dt
from collections import defaultdict

import pytest

from gamepulse.operators.audience import audience_overlap, audience_summaries
from gamepulse.sources.export import Export


def _exact(rows):
    users = defaultdict(set)
    for day, country, v, user in rows:
        for key in {(country, v), (country, None), (None, v), (None, None)}:
            if v is not None or key[1] is None:
                users[day, *key].add(user)
    days, groups, out = sorted({k[0] for k in users}), {k[1:] for k in users}, {}
    for d in days:
        for g in groups:
            week, before, month = (set().union(*(users.get((d - dt.timedelta(i), *g), ()) for i in r)) for r in (range(7), range(7, 14), range(28)))
            if month:
                out[d, *g] = (len(week), len(month), len(week & before), len(week | before))
    return out


@pytest.mark.parametrize("log_size", [14, 10])
def test_close_to_exact_counts(spark, mid_dir, tmp_path, log_size):
    events = Export(spark, mid_dir).events()
    audience_summaries(events, log_size).write.parquet(str(tmp_path / "store"))
    store = spark.read.parquet(str(tmp_path / "store"))
    assert {f.name for f in store.schema} == {"day", "country", "v", "users"}
    found = {(r.d, r.country, r.v): tuple(r)[3:] for r in audience_overlap(store, log_size).collect()}
    rows = events.selectExpr(
        "to_date(event_date, 'yyyyMMdd') d", "coalesce(geo.country, '(not set)') c",
        "if(app_info.version rlike '^[+-]?[0-9]+$', try_cast(app_info.version as bigint), null) v", "user_pseudo_id u",
    ).distinct().collect()
    want = _exact([tuple(r) for r in rows])
    assert set(found) == set(want)
    for key, (week, month, returning, both) in want.items():
        if log_size == 14:  # fewer users than a sketch keeps are counted exactly
            assert found[key] == (week, month, returning)
        assert abs(found[key][0] - week) <= max(50, 0.1 * week) and abs(found[key][1] - month) <= max(50, 0.1 * month)
        assert abs(found[key][2] - returning) <= max(50, 0.1 * both)
