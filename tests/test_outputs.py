"""Jobs that write tables: guards, idempotent reruns and round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from gamepulse.jobs import outputs, reports
from gamepulse.operators import identity
from gamepulse.plans import adhoc, incremental, ingest, materialize, refresh, storage
from gamepulse.plans.chains import installs_table
from gamepulse.sources.events import drop_clock_skew
from gamepulse.operators.churn import player_summaries
from gamepulse.sources.export import Export
from gamepulse.streaming import jobs as streaming
from tests.builders import event, events_df
from tests.conftest import rows_of


def _tmp():
    return tempfile.mkdtemp(prefix="gamepulse-t-")


def test_adhoc_guard_and_cap(spark, small_dir):
    x = Export(spark, small_dir)
    tables = {"game_events": x.events()}
    rows, truncated = adhoc.adhoc_query(spark, "SELECT event_name FROM game_events", tables, max_rows=5)
    assert rows.count() == 5 and truncated
    rows, truncated = adhoc.adhoc_query(spark, "SELECT count(*) AS n FROM game_events", tables, max_rows=5)
    assert rows.count() == 1 and not truncated
    named = "SELECT count(*) AS n FROM game_events WHERE event_name = 'CommandCenter' OR event_name = 'reflect'"
    assert adhoc.adhoc_query(spark, named, tables)[0].first()["n"] == 0
    call = "('java.lang.System', 'lineSeparator')"
    calls = [f"SELECT {name}{call}" for name in ("reflect", "`Reflect` ", "java_method/* */", "identifier('ref' || 'lect')")]
    write = "FROM (SELECT 1 AS a) INSERT OVERWRITE DIRECTORY '/nowhere' USING parquet SELECT a"
    for bad in ("DROP VIEW game_events", "CREATE TABLE t AS SELECT 1", "INSERT INTO t SELECT 1", write, *calls):
        with pytest.raises(adhoc.NotReadOnly):
            adhoc.adhoc_query(spark, bad, tables)
    with pytest.raises(ValueError):
        adhoc.adhoc_query(spark, "SELECT 1", tables, max_rows=0)


def test_failed_audit_keeps_the_players_published_before(spark, small_dir, monkeypatch):
    x, out = Export(spark, small_dir), _tmp()
    before = refresh.churn_refresh(spark, x.events(), x.install_reports(), out).count()
    assert before > 0
    real = refresh.churn.audit_players
    monkeypatch.setattr(refresh.churn, "audit_players", lambda *a: real(*a).withColumn("passed", F.lit(False)))
    with pytest.raises(refresh.AuditFailed):
        refresh.churn_refresh(spark, x.events().limit(0), x.install_reports(), out)
    assert spark.read.parquet(f"{out}/players").count() == before
    assert not spark.read.parquet(f"{out}/audit").first()["passed"]


def test_reports_take_an_install_range(spark, small_dir):
    found = sorted(r.install_date for r in reports.dedupe_installs(spark, small_dir).collect())
    day = found[-1]
    late = reports.dedupe_installs(spark, small_dir, day, day).collect()
    assert late and {r.install_date for r in late} == {day} != set(found)
    nobody = reports.select_players(spark, small_dir, start=day + dt.timedelta(1), end=day + dt.timedelta(9))
    assert nobody.count() == 0


def test_code_version_follows_the_source(tmp_path, monkeypatch):
    module = tmp_path / "made_up_reports" / "kpi"
    module.mkdir(parents=True)
    (tmp_path / "made_up_reports" / "__init__.py").write_text("")
    (module / "daily.py").write_text("users = 1")
    monkeypatch.syspath_prepend(str(tmp_path))
    before = materialize.code_version("made_up_reports")
    assert materialize.code_version("made_up_reports") == before
    (module / "daily.py").write_text("users = 2")
    assert materialize.code_version("made_up_reports") != before


def test_ingest_quarantines_and_reruns(spark):
    # Made-up rows: one with an unreadable day, one without a device id.
    rows = [
        event("a", "u1", "2025-09-01"),
        event("a", "u1", "2025-09-01"),
        event("b", "u2", "2025-09-02"),
        {**event("c", "u3", "2025-09-02"), "event_date": "2025x902"},
        {**event("d", None, "2025-09-02")},
    ]
    ev = events_df(spark, rows)
    out = _tmp()
    first = rows_of(ingest.ingest_events(spark, ev, f"{out}/t", f"{out}/q"))
    again = rows_of(ingest.ingest_events(spark, ev, f"{out}/t", f"{out}/q"))
    assert first == again == [(dt.date(2025, 9, 1), 2), (dt.date(2025, 9, 2), 1)]
    assert spark.read.parquet(f"{out}/q").count() == 2
    later = events_df(spark, [event("a", "u1", "2025-09-03"), event("e", None, "2025-09-03")])
    ingest.ingest_events(spark, later, f"{out}/t", f"{out}/q")
    # Landing all shards together replaces what they brought one by one.
    ingest.ingest_events(spark, ev.unionByName(later), f"{out}/t", f"{out}/q")
    assert sorted(r.event_name for r in spark.read.parquet(f"{out}/q").collect()) == ["c", "d", "e"]


def test_rows_are_not_sorted_into_partitions(spark):
    name = f"days_{uuid.uuid4().hex}"
    spark.sql(f"create table {name} (event_name string, event_day date) using parquet partitioned by (event_day)")
    plan = spark.sql(f"explain insert into {name} select string(id), date_from_unix_date(int(id % 40)) from range(100)").first()[0]
    assert "InsertIntoHadoopFsRelation" in plan and "Sort" not in plan


def test_install_upsert_is_idempotent(spark, mid_dir):
    x = Export(spark, mid_dir)
    reports = x.install_reports()
    table = f"{_tmp()}/installs"
    for batch, origin in ((0, "paid"), (0, "paid"), (1, "organic"), (1, "organic")):
        outputs.apply_install_batch(reports.where(F.col("origin") == origin), table, batch)
    assert rows_of(streaming.read_installs(spark, table)) == rows_of(installs_table(reports))


def test_keyed_table_survives_a_stopped_batch_and_compaction(spark):
    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "k string, v int")

    table, compacted = f"{_tmp()}/t", f"{_tmp()}/t"
    storage.append_batch(rows(("a", 1), (None, 1)), table, 0)
    storage.append_batch(rows(("a", 2), ("b", 2)), table, 1)
    with pytest.raises(Exception, match="made up"):
        failing = rows(("a", 3)).withColumn("v", F.raise_error(F.lit("made up")).cast("int"))
        storage.append_batch(failing, table, 2)
    assert rows_of(storage.newest_rows(spark, table, ["k"])) == rows_of(rows(("a", 2), ("b", 2), (None, 1)))
    storage.append_batch(rows(("a", None)), table, 2)
    want = rows_of(rows(("a", None), ("b", 2), (None, 1)))
    assert rows_of(storage.newest_rows(spark, table, ["k"])) == want
    storage.compact(spark, table, ["k"], compacted)
    storage.append_batch(rows(("a", None)), compacted, 2)
    assert rows_of(storage.newest_rows(spark, compacted, ["k"])) == want


def _shards(ev):
    return [r[0] for r in ev.select("event_date").distinct().orderBy("event_date").collect()]


def test_incremental_summaries_equal_full(spark, odd_dir):
    ev = Export(spark, odd_dir).events()
    store = _tmp()
    # Three batches of whole shards, one applied twice.
    shards = _shards(ev)
    groups = [shards[:10], shards[10:25], shards[25:]]
    for i, g in enumerate(groups):
        incremental.player_summaries_run(ev.where(F.col("event_date").isin(g)), i, store)
    incremental.player_summaries_run(ev.where(F.col("event_date").isin(groups[1])), 1, store)
    want = player_summaries(drop_clock_skew(ev))
    assert rows_of(incremental.read_player_summaries(spark, store)) == rows_of(want)


def test_summaries_go_on_after_compaction(spark, odd_dir):
    ev = Export(spark, odd_dir).events()
    store, compacted, again = _tmp(), _tmp(), _tmp()
    shards = _shards(ev)
    batches = [ev.where(F.col("event_date").isin(g)) for g in (shards[:10], shards[10:20], shards[20:25], shards[25:])]
    for i in (0, 1):
        incremental.player_summaries_run(batches[i], i, store)
    incremental.compact_player_state(spark, store, compacted)
    # A merged batch that is repeated must not count twice.
    for i in (1, 2):
        incremental.player_summaries_run(batches[i], i, compacted)
    incremental.compact_player_state(spark, compacted, again)
    for i in (0, 2, 3):
        incremental.player_summaries_run(batches[i], i, again)
    assert sorted(storage.partition_values(spark, f"{again}/device_state", "batch")) == ["-3", "3"]
    want = player_summaries(drop_clock_skew(ev))
    assert rows_of(incremental.read_player_summaries(spark, again)) == rows_of(want)


def test_identity_components(spark):
    # Made-up devices and ids: d1-a, d2-a, d2-b, d3-b form one component
    # through shared ids; d4-c is alone; d5 has only a blank id.
    rows = [
        event("x", "d1", "2025-09-01", props=[("appsflyer_id", "a")]),
        event("x", "d2", "2025-09-01", props=[("appsflyer_id", " a")]),
        event("x", "d2", "2025-09-02", props=[("appsflyer_id", "b")]),
        event("x", "d3", "2025-09-02", props=[("appsflyer_id", "b")]),
        event("x", "d4", "2025-09-02", props=[("appsflyer_id", "c")]),
        event("x", "d5", "2025-09-02", props=[("appsflyer_id", " ")]),
    ]
    got = rows_of(identity.device_identity_clusters(drop_clock_skew(events_df(spark, rows))))
    assert got == [("d1", "a", 2, 3), ("d2", "a", 2, 3), ("d3", "a", 2, 3), ("d4", "c", 1, 1)]


def test_ingested_table_prunes_partitions(spark, small_dir):
    from gamepulse.sources.events import scan_events, scan_ingested_events

    out = _tmp()
    ev = Export(spark, small_dir).events()
    ingest.ingest_events(spark, ev, f"{out}/t", f"{out}/q")
    window = scan_ingested_events(spark, f"{out}/t", "2025-09-10", "2025-09-20")
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_day" in plan
    direct = scan_events(spark, Export(spark, small_dir).path("game_events"), "2025-09-10", "2025-09-20")
    assert rows_of(window.select(*direct.columns)) == rows_of(direct)


def test_install_csv_reader(spark):
    from gamepulse.sources.installs import read_install_csv

    # A made-up downloaded report: byte-order mark, export-style header
    # names, a quoted value with a comma and doubled quotes, and a blank id.
    text = (
        "﻿AppsFlyer ID,Install Time,Media Source (pid),Campaign (c)\n"
        "id1,2025-09-01 10:00:00,net,\"Spring, \"\"Big\"\" Push\"\n"
        ",2025-09-02 10:00:00,net,c2\n"
        "id3,2025-09-03 10:00:00,organic,\n"
    )
    path = os.path.join(_tmp(), "report.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = read_install_csv(spark, path).orderBy("row_no").collect()
    assert [r.row_no for r in rows] == [1, 2, 3]
    assert rows[0].appsflyer_id == "id1" and rows[0].campaign == 'Spring, "Big" Push'
    assert rows[0].media_source == "net" and rows[0].install_time == "2025-09-01 10:00:00"
    assert rows[1].appsflyer_id == "" and rows[2].campaign == ""


def test_rows_of_later_csv_files_are_newer(spark):
    from gamepulse.sources.installs import read_install_csv

    # Made-up downloads: the larger first day has more lines than the second.
    folder = _tmp()
    for day, ids in (("2025-09-01", ["a", "b", "c"]), ("2025-09-02", ["a", "d"]), ("2025-09-03", [])):
        with open(os.path.join(folder, f"{day}.csv"), "w", encoding="utf-8") as fh:
            fh.write("appsflyer_id,install_time\n" + "".join(f"{i},{day}\n" for i in ids))
    rows = read_install_csv(spark, folder).orderBy("row_no").collect()
    assert [(r.row_no, r.appsflyer_id, r.install_time[-1]) for r in rows] == [
        (1, "a", "1"), (2, "b", "1"), (3, "c", "1"), (4, "a", "2"), (5, "d", "2")
    ]


def test_refresh_into_one_folder_replaces_its_tables(spark, small_dir):
    out = _tmp()
    first = rows_of(outputs.kpi_refresh(spark, small_dir, out))
    assert rows_of(outputs.kpi_refresh(spark, small_dir, out)) == first
    daily = spark.read.parquet(f"{out}/tables/daily")
    assert rows_of(daily) == rows_of(reports.daily_kpis(spark, small_dir))
    assert sorted(os.listdir(f"{out}/tables")) == sorted(refresh.KPI_REPORTS)


def test_results_do_not_depend_on_session_zone(spark, small_dir):
    from gamepulse.operators.quality import event_log_audit

    ev = Export(spark, small_dir).events()
    utc = rows_of(event_log_audit(ev)), rows_of(player_summaries(drop_clock_skew(ev)))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = rows_of(event_log_audit(ev)), rows_of(player_summaries(drop_clock_skew(ev)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_identity_long_chain(spark):
    # A made-up chain of devices each reporting the next id: d0:{i00,i01},
    # d1:{i01,i02}, ... one component whose smallest id is i00.
    n = 24
    rows = []
    for k in range(n):
        rows.append(event("x", f"d{k:02d}", "2025-09-01", props=[("appsflyer_id", f"i{k:02d}")]))
        rows.append(event("x", f"d{k:02d}", "2025-09-02", props=[("appsflyer_id", f"i{k + 1:02d}")]))
    got = rows_of(identity.device_identity_clusters(drop_clock_skew(events_df(spark, rows))))
    assert len(got) == n and {r[1:] for r in got} == {("i00", n + 1, n)}


def test_streaming_inactivity_matches_batch(spark, odd_dir):
    from gamepulse.operators.churn import flag_inactive

    ev = Export(spark, odd_dir).events()
    root = _tmp()
    landing = f"{root}/landing"
    shards = _shards(ev)
    os.makedirs(landing, exist_ok=True)

    def land(subset, tag):
        for s in subset:
            staged = f"{root}/stage/{tag}-{s}"
            ev.where(F.col("event_date") == s).coalesce(1).write.parquet(staged)
            for name in os.listdir(staged):
                if name.endswith(".parquet"):
                    os.replace(f"{staged}/{name}", f"{landing}/{tag}-{s}.parquet")

    def run():
        stream = streaming.event_stream(spark, landing, 6)
        streaming.stream_device_state(stream, f"{root}/state", f"{root}/cp").awaitTermination()

    # Newest shards first, then the rest after a restart.
    land(shards[20:], "a")
    run()
    land(shards[:20], "b")
    run()
    got = streaming.inactivity_from_store(spark, f"{root}/state")
    assert rows_of(got) == rows_of(flag_inactive(drop_clock_skew(ev)))


def test_streaming_installs_match_dedupe(spark, odd_dir):
    x = Export(spark, odd_dir)
    root = _tmp()
    paid_dir, organic_dir = f"{root}/paid", f"{root}/organic"

    def land(table, landing, tag):
        os.makedirs(landing, exist_ok=True)
        staged = f"{root}/stage/{tag}"
        spark.read.parquet(x.path(table)).coalesce(1).write.parquet(staged)
        for name in os.listdir(staged):
            if name.endswith(".parquet"):
                os.replace(f"{staged}/{name}", f"{landing}/{tag}.parquet")

    def run():
        stream = streaming.install_report_stream(spark, paid_dir, organic_dir)
        streaming.stream_installs(stream, f"{root}/installs", f"{root}/cp").awaitTermination()

    # The organic report arrives first here; the winner rule does not depend
    # on arrival order.
    land("organic_installs", organic_dir, "organic")
    os.makedirs(paid_dir, exist_ok=True)
    empty = spark.createDataFrame([], spark.read.parquet(x.path("paid_installs")).schema)
    empty.coalesce(1).write.parquet(f"{root}/stage/empty")
    for name in os.listdir(f"{root}/stage/empty"):
        if name.endswith(".parquet"):
            os.replace(f"{root}/stage/empty/{name}", f"{paid_dir}/empty.parquet")
    run()
    land("paid_installs", paid_dir, "paid")
    run()
    got = streaming.read_installs(spark, f"{root}/installs")
    assert rows_of(got) == rows_of(installs_table(x.install_reports()))


def test_streaming_ingest_equals_batch(spark, small_dir):
    ev = Export(spark, small_dir).events()
    root = _tmp()
    landing = f"{root}/landing"
    os.makedirs(landing, exist_ok=True)
    shards = _shards(ev)

    def land(subset, tag):
        for s in subset:
            staged = f"{root}/stage/{tag}-{s}"
            ev.where(F.col("event_date") == s).coalesce(1).write.parquet(staged)
            for name in os.listdir(staged):
                if name.endswith(".parquet"):
                    os.replace(f"{staged}/{name}", f"{landing}/{tag}-{s}.parquet")

    def run():
        stream = streaming.event_stream(spark, landing, 5)
        for q in streaming.stream_ingest_events(stream, f"{root}/t", f"{root}/q", f"{root}/cp"):
            q.awaitTermination()

    land(shards[::3], "a")
    run()
    run()  # a restart with nothing new writes nothing twice
    land([s for i, s in enumerate(shards) if i % 3], "b")
    run()
    batch = _tmp()
    want = ingest.ingest_events(spark, ev, f"{batch}/t", f"{batch}/q")
    assert rows_of(ingest.day_counts(spark, f"{root}/t")) == rows_of(want)
    assert rows_of(spark.read.parquet(f"{root}/t").drop("event_day")) == rows_of(
        spark.read.parquet(f"{batch}/t").drop("event_day")
    )


def test_small_files_share_a_micro_batch(spark):
    root = _tmp()
    # Made-up rows in twelve files.
    rows = events_df(spark, [event("a", f"u{i}", "2025-09-01") for i in range(12)])
    rows.repartition(12, "user_pseudo_id").write.option("maxRecordsPerFile", 1).parquet(f"{root}/in")
    sizes = []
    stream = streaming.event_stream(spark, f"{root}/in", max_bytes_per_trigger=1_000_000)
    writer = stream.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
    writer.option("checkpointLocation", f"{root}/cp").trigger(availableNow=True).start().awaitTermination()
    assert sizes == [12]


def test_each_csv_file_is_read_by_its_own_header(spark):
    from gamepulse.sources.installs import read_install_csv

    folder = _tmp()
    files = {
        "a.csv": '\ufeffAppsFlyer ID,Install Time,Media Source,Campaign\nid1,2025-09-01,"net, one",x\n',
        "b.csv": 'Campaign (c),extra,install_time,appsflyer_id,media_source,more\ny,"two\nlines",2025-09-02,id2,net,\nz,,2025-09-03,id3,,\n',
        "c.csv": "install_time,appsflyer_id\n",
    }
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    assert [tuple(r) for r in read_install_csv(spark, folder).orderBy("row_no").collect()] == [
        (1, "id1", "2025-09-01", "net, one", "x"), (2, "id2", "2025-09-02", "net", "y"), (3, "id3", "2025-09-03", "", "z"),
    ]


def test_adhoc_queries_read_the_given_tables_only(spark, small_dir):
    secret = f"{_tmp()}/outside.txt"
    with open(secret, "w", encoding="utf-8") as f:
        f.write("not for queries")
    spark.range(3).createOrReplaceTempView("another_view")
    tables = {"game_events": Export(spark, small_dir).events()}
    for bad in (
        f"SELECT * FROM text.`{secret}`",
        f"SELECT (SELECT max(value) FROM text.`{secret}`) AS v, '== Analyzed Logical Plan ==' AS w FROM game_events",
        f"WITH a AS (SELECT * FROM text.`{secret}`) SELECT * FROM a",
        "SELECT * FROM another_view",
        "SELECT count(*) FROM game_events WHERE event_timestamp IN (SELECT id FROM another_view)",
    ):
        with pytest.raises(adhoc.NotReadOnly):
            adhoc.adhoc_query(spark, bad, tables)
    good = "WITH a AS (SELECT event_name AS e FROM GAME_EVENTS) SELECT count(*) AS n FROM a"
    assert adhoc.adhoc_query(spark, good, tables)[0].first()["n"] > 0


def test_install_range_follows_the_export(spark, small_dir):
    from gamepulse.plans.chains import install_range

    events = events_df(spark, [event("a", "u", "2031-03-05"), event("a", "u", "2031-04-09")])
    assert install_range(events) == (dt.date(2031, 1, 5), dt.date(2031, 4, 8))
    assert install_range(events, start=dt.date(2030, 1, 1)) == (dt.date(2030, 1, 1), dt.date(2031, 4, 8))
