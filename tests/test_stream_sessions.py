"""Sessions from a stream equal those of all rows at once; stops and late rows change nothing."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from gamepulse.sources.export import Export
from gamepulse.streaming import jobs, sessions
from tests.builders import event, events_df


def _run(spark, landing, root):
    sessions.stream_sessions(jobs.event_stream(spark, landing, 1), f"{root}/sessions", f"{root}/checkpoint").awaitTermination()


def _found(spark, root):
    return sorted(tuple(r) for r in sessions.read_sessions(spark, f"{root}/sessions").collect())


def _land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def test_late_rows_join_sessions(spark, tmp_path):
    root, landing = str(tmp_path), str(tmp_path / "in")
    minute = 60

    def tap(day, seconds, shard=None, user="a"):
        row = event("tap", user, day, seconds)
        return row | {"event_date": (shard or day).replace("-", "")}

    _land(events_df(spark, [tap("2025-09-05", 0), tap("2025-09-05", 30 * minute), tap("2025-09-05", 86_000)]), landing)
    _run(spark, landing, root)
    day = events_df(spark, [tap("2025-09-05", 0)]).first().event_timestamp
    at = [day + s * 1_000_000 for s in (0, 30 * minute, 86_000, 86_400 + 1000)]
    assert _found(spark, root) == [("a", at[0], at[0], 1, 0.0), ("a", at[1], at[1], 1, 0.0), ("a", at[2], at[2], 1, 0.0)]

    # A late row closes the gap between the first two; another one is over a day late.
    late = [tap("2025-09-05", 10 * minute, "2025-09-06"), tap("2025-09-06", 1000), tap("2025-09-04", 5, "2025-09-06"), tap("2031-01-01", 5, "2025-09-06")]
    _land(events_df(spark, late), landing)
    _run(spark, landing, root)
    assert _found(spark, root) == [("a", at[0], at[1], 3, 0.0), ("a", at[2], at[3], 2, 0.0)]
    assert spark.read.parquet(f"{root}/sessions/rejected").count() == 2

    # Sessions that can't change any more leave the carried rows, also when a batch is run again.
    _land(events_df(spark, [tap("2025-09-09", 5, user="b")]), landing)
    _run(spark, landing, root)
    carried = spark.read.parquet(f"{root}/sessions/open/batch=2").where("user_pseudo_id is not null")
    assert [r.user_pseudo_id for r in carried.collect()] == ["b"]
    assert len(_found(spark, root)) == 3


def test_whole_rows_are_not_kept_in_memory(spark, tmp_path, monkeypatch):
    kept = []
    persist = DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda self, *a: kept.append(self.columns) or persist(self, *a))
    _land(events_df(spark, [event("tap", "a", "2025-09-05", 0)]), str(tmp_path / "in"))
    _run(spark, str(tmp_path / "in"), str(tmp_path))
    assert kept and not any("event_params" in columns for columns in kept)


def _plain(rows):
    by_user = defaultdict(list)
    for user, ts in rows:
        by_user[user].append(ts)
    out = []
    for user, times in by_user.items():
        for ts in sorted(times):
            if out and out[-1][0] == user and ts - out[-1][2] < sessions.GAP_US:
                out[-1][2:] = [ts, out[-1][3] + 1]
            else:
                out.append([user, ts, ts, 1])
    return sorted(map(tuple, out))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_equals_a_plain_pass(spark, request, tmp_path, which):
    events = Export(spark, request.getfixturevalue(which)).events()
    root, landing = str(tmp_path), str(tmp_path / "in")
    days = sorted(r[0] for r in events.select("event_date").distinct().collect())
    for part in (days[:12], days[12:13], days[13:]):
        _land(events.where(F.col("event_date").isin(part)), landing)
        _run(spark, landing, root)
    near = F.datediff(F.to_date("event_date", "yyyyMMdd"), F.timestamp_micros("event_timestamp").cast("date")).isin(0, 1)
    rows = events.where(near).select("user_pseudo_id", "event_timestamp").collect()
    assert [r[:4] for r in _found(spark, root)] == _plain(rows)
    rejected = spark.read.parquet(f"{root}/sessions/rejected").count()
    assert rejected + len(rows) == events.count() and rejected
