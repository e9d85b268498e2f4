"""Data-quality reports over the raw export: parameter catalog and shard audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.metrics import event_date_as_date, is_integer_text
from gamepulse.sources.events import MICROS_PER_DAY, epoch_day, export_window, skew_bounds

SLOTS = ("string_value", "int_value", "float_value", "double_value")


def _entries(events: DataFrame, list_name: str) -> DataFrame:
    """One row per list entry with a key: the key, whether this is the key's
    first entry in its row, how many entries of the row share the key, and
    which value slots are set. Built from array functions that run in
    generated code; no row identity or lambda is needed."""
    keys = F.col(list_name).getField("key")
    exploded = events.select("event_name", keys.alias("_keys"), F.posexplode(list_name).alias("_pos", "_e"))
    key = F.col("_e.key")
    return exploded.where(key.isNotNull()).select(
        F.lit(list_name).alias("list"),
        "event_name",
        key.alias("key"),
        ((F.array_position("_keys", key) - 1) == F.col("_pos")).alias("_first"),
        (F.size("_keys") - F.size(F.array_remove("_keys", key))).alias("_same"),
        *[F.col(f"_e.value.{slot}").isNotNull().alias(slot) for slot in SLOTS],
    )


def event_param_catalog(events: DataFrame) -> DataFrame:
    """Per list, event name and key: rows carrying it, entries, rows carrying
    it more than once, and entries per non-null value slot."""
    entries = _entries(events, "event_params").unionByName(_entries(events, "user_properties"))
    return entries.groupBy("list", "event_name", "key").agg(
        F.count_if("_first").alias("events"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("_first") & (F.col("_same") > 1)).alias("repeated_key_rows"),
        *[F.count_if(slot).alias(slot.replace("_value", "_slot")) for slot in SLOTS],
    )


def _repeated_rows(events: DataFrame) -> DataFrame:
    """Per shard day: rows minus distinct rows, all columns compared.

    Each row is reduced to a 256-bit digest while it is read, so one narrow
    shuffle of digests finds the repeats."""
    whole = F.to_json(F.struct(*events.columns), {"ignoreNullFields": "false"})
    copies = (
        events.select(event_date_as_date().alias("d"), F.unhex(F.sha2(whole, 256)).alias("digest"))
        .groupBy("d", "digest")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return copies.groupBy("d").agg(F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_rows"))


def event_log_audit(events: DataFrame) -> DataFrame:
    """Per shard day: rows, exact repeats (rows minus distinct rows), late
    rows (timestamp day before the shard but inside the plausible clock
    range), skewed clocks (outside it), distinct users and unreadable builds."""
    bounds = skew_bounds(export_window(events))
    ts = F.col("event_timestamp")
    d = event_date_as_date()
    # UTC day of the timestamp, as a day number, whatever the session zone.
    ts_day = F.floor(ts / F.lit(MICROS_PER_DAY))
    inside = ts.between(F.col("ts_lo"), F.col("ts_hi"))
    per_day = (
        events.crossJoin(F.broadcast(bounds))
        .select(
            d.alias("d"),
            "user_pseudo_id",
            (inside & (ts_day < epoch_day(d))).alias("_late"),
            (~inside | ts.isNull()).alias("_skewed"),
            (~is_integer_text(F.col("app_info.version"))).alias("_badv"),
        )
        .groupBy("d")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("_late").alias("late_rows"),
            F.count_if(F.coalesce(F.col("_skewed"), F.lit(True))).alias("skewed_rows"),
            F.count_distinct("user_pseudo_id").alias("users"),
            F.count_if("_badv").alias("bad_version_rows"),
        )
    )
    return (
        per_day.join(_repeated_rows(events), "d", "left")
        .select(
            "d",
            "rows",
            F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("bigint").alias("repeated_rows"),
            "late_rows",
            "skewed_rows",
            "users",
            "bad_version_rows",
        )
        .orderBy("d")
    )


# --- DuckDB statements ------------------------------------------------------


def _catalog_part(lst: str) -> str:
    return f"""
SELECT '{lst}' AS list, event_name, e.key AS key, rid,
  count(*) AS entries,
  count(e.value.string_value) AS s, count(e.value.int_value) AS i,
  count(e.value.float_value) AS f, count(e.value.double_value) AS dbl
FROM (SELECT row_number() OVER () AS rid, event_name, unnest({lst}) AS e FROM game_events)
WHERE e.key IS NOT NULL GROUP BY 1, 2, 3, 4
"""


EVENT_PARAM_CATALOG_SQL = f"""
SELECT list, event_name, key, CAST(count(*) AS BIGINT) AS events, CAST(sum(entries) AS BIGINT) AS entries,
  CAST(count_if(entries > 1) AS BIGINT) AS repeated_key_rows,
  CAST(sum(s) AS BIGINT) AS string_slot, CAST(sum(i) AS BIGINT) AS int_slot,
  CAST(sum(f) AS BIGINT) AS float_slot, CAST(sum(dbl) AS BIGINT) AS double_slot
FROM ({_catalog_part('event_params')} UNION ALL {_catalog_part('user_properties')})
GROUP BY 1, 2, 3
"""

EVENT_LOG_AUDIT_SQL = """
WITH b AS (SELECT epoch_us(CAST(min(CAST(strptime(event_date, '%Y%m%d') AS DATE)) - 1 AS TIMESTAMP)) AS lo,
                  epoch_us(CAST(max(CAST(strptime(event_date, '%Y%m%d') AS DATE)) + 2 AS TIMESTAMP)) AS hi
           FROM game_events),
dist AS (SELECT event_date, count(*) AS n FROM (SELECT DISTINCT * FROM game_events) GROUP BY 1),
a AS (SELECT event_date, CAST(strptime(event_date, '%Y%m%d') AS DATE) AS d, count(*) AS rows,
        sum(CASE WHEN event_timestamp BETWEEN b.lo AND b.hi
            AND CAST(make_timestamp(event_timestamp) AS DATE) < CAST(strptime(event_date, '%Y%m%d') AS DATE)
            THEN 1 ELSE 0 END) AS late_rows,
        sum(CASE WHEN event_timestamp BETWEEN b.lo AND b.hi THEN 0 ELSE 1 END) AS skewed_rows,
        count(DISTINCT user_pseudo_id) AS users,
        sum(CASE WHEN regexp_full_match(coalesce(app_info.version, ''), '[+-]?[0-9]+') THEN 0 ELSE 1 END) AS bad_version_rows
      FROM game_events, b GROUP BY 1, 2)
SELECT a.d, CAST(a.rows AS BIGINT) AS rows, CAST(a.rows - dist.n AS BIGINT) AS repeated_rows,
  CAST(a.late_rows AS BIGINT) AS late_rows, CAST(a.skewed_rows AS BIGINT) AS skewed_rows,
  CAST(a.users AS BIGINT) AS users, CAST(a.bad_version_rows AS BIGINT) AS bad_version_rows
FROM a JOIN dist USING (event_date) ORDER BY 1
"""
