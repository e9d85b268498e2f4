"""Per-device churn summaries and the anonymous matched-player table.

Everything per device is one ``groupBy(user_pseudo_id)`` over the
clock-skew-filtered events. "Latest" values are ``max`` of a
``(timestamp, value)`` struct taken only where the value is present, which
Spark combines map-side, so a device sending millions of rows is reduced in
each map task before the shuffle. The global "latest event" bound is a
one-row aggregate joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.metrics import (
    AUTOMATIC_EVENTS,
    MONEY_DECIMAL,
    is_custom_event,
    round_to_long,
    strip_unicode,
)
from gamepulse.functions.params import param_num_lenient, param_str, user_property_num, user_property_str
from gamepulse.schemas import IDENTIFIER_COLUMNS

INACTIVE_HOURS = 72
MICROS_PER_HOUR = 3_600_000_000

PLAYER_COLUMNS = (
    "install_date",
    "campaign",
    "inactive",
    "playtime_seconds",
    "max_level",
    "main_quest_claims",
    "last_custom_event",
)


def _latest(value: F.Column, ts: F.Column | None = None) -> F.Column:
    """Aggregate: value at the largest timestamp among rows where it is set;
    equal timestamps go to the larger value."""
    ts = F.col("event_timestamp") if ts is None else ts
    return F.max(F.when(value.isNotNull(), F.struct(ts.alias("ts"), value.alias("v")))).getField("v")


def _rollup_columns():
    name = F.col("event_name")
    ts = F.col("event_timestamp")
    online = user_property_num("online_time")
    heartbeat = (name == "user_engagement") | online.isNotNull()
    engagement = F.when(name == "user_engagement", param_num_lenient("engagement_time_msec"))
    return {
        "last_event_ts": F.max(ts),
        "last_heartbeat_ts": F.max(F.when(heartbeat, ts)),
        "max_online_time": F.max(online),
        "_engagement_ms": F.coalesce(F.sum(engagement.cast(MONEY_DECIMAL)), F.lit(0).cast(MONEY_DECIMAL)),
        "max_level": F.max(F.when(name == "level_start", param_num_lenient("level"))),
    }


def _engagement_seconds() -> F.Column:
    return (F.col("_engagement_ms") / F.lit(1000)).cast("double")


def user_rollup(kept: DataFrame) -> DataFrame:
    """Per device: last event, last heartbeat (``user_engagement`` or any row
    with an ``online_time`` property), max ``online_time``, engagement seconds
    and max level started. ``kept`` is the clock-skew-filtered event log."""
    cols = _rollup_columns()
    return (
        kept.groupBy("user_pseudo_id")
        .agg(*[c.alias(n) for n, c in cols.items()])
        .select(
            "user_pseudo_id",
            "last_event_ts",
            "last_heartbeat_ts",
            "max_online_time",
            _engagement_seconds().alias("engagement_seconds"),
            "max_level",
        )
    )


def latest_attribution_id(kept: DataFrame) -> DataFrame:
    """Most recent non-null ``appsflyer_id`` property per device, as stored."""
    return (
        kept.groupBy("user_pseudo_id")
        .agg(_latest(user_property_str("appsflyer_id")).alias("af_id"))
        .where(F.col("af_id").isNotNull())
    )


def last_custom_event(kept: DataFrame) -> DataFrame:
    """Name of each device's latest game-specific event."""
    name = F.col("event_name")
    return (
        kept.groupBy("user_pseudo_id")
        .agg(_latest(F.when(is_custom_event(name), name)).alias("last_custom_event"))
        .where(F.col("last_custom_event").isNotNull())
    )


def _is_claim() -> F.Column:
    return (F.col("event_name") == "earn") & (param_str("position") == "main_quest")


def quest_claims(kept: DataFrame) -> DataFrame:
    """Main-quest reward claims per device (``earn`` at ``main_quest``)."""
    return (
        kept.where(_is_claim())
        .groupBy("user_pseudo_id")
        .agg(F.count(F.lit(1)).alias("main_quest_claims"))
    )


def latest_event_bound(kept: DataFrame) -> DataFrame:
    """One row: the latest kept event time over all devices."""
    return kept.agg(F.max("event_timestamp").alias("_bound"))


def _inactive(hours: int) -> F.Column:
    return F.col("last_activity_ts") < F.col("_bound") - F.lit(hours * MICROS_PER_HOUR)


def flag_inactive(kept: DataFrame, hours: int = INACTIVE_HOURS) -> DataFrame:
    """Per device: last activity (heartbeat, else any event) and whether it is
    strictly more than ``hours`` before the latest kept event of all devices."""
    rolled = user_rollup(kept).select(
        "user_pseudo_id", F.coalesce("last_heartbeat_ts", "last_event_ts").alias("last_activity_ts")
    )
    return rolled.crossJoin(F.broadcast(latest_event_bound(kept))).select(
        "user_pseudo_id", "last_activity_ts", _inactive(hours).alias("inactive")
    )


def device_summaries(kept: DataFrame) -> DataFrame:
    """Every rollup a device needs, in one aggregate over the kept events."""
    name = F.col("event_name")
    cols = _rollup_columns()
    cols["af_id"] = _latest(user_property_str("appsflyer_id"))
    cols["last_custom_event"] = _latest(F.when(is_custom_event(name), name))
    cols["main_quest_claims"] = F.count_if(_is_claim())
    return kept.groupBy("user_pseudo_id").agg(*[c.alias(n) for n, c in cols.items()])


def player_summaries(kept: DataFrame, hours: int = INACTIVE_HOURS) -> DataFrame:
    """One churn summary per attributed device: attribution id as stored,
    inactive flag, playtime (``online_time`` unless null or 0, else
    engagement seconds; rounded), max level (0 if none), claims, last custom
    event and last activity time."""
    online = F.col("max_online_time")
    playtime = F.when(online.isNotNull() & (online != 0), online).otherwise(_engagement_seconds())
    return (
        device_summaries(kept)
        .where(F.col("af_id").isNotNull())
        .crossJoin(F.broadcast(latest_event_bound(kept)))
        .withColumn("last_activity_ts", F.coalesce("last_heartbeat_ts", "last_event_ts"))
        .select(
            "af_id",
            F.col("user_pseudo_id").alias("user_id"),
            _inactive(hours).alias("inactive"),
            round_to_long(playtime).alias("playtime_seconds"),
            F.coalesce(round_to_long(F.col("max_level")), F.lit(0).cast("bigint")).alias("max_level"),
            F.col("main_quest_claims").cast("bigint").alias("main_quest_claims"),
            "last_custom_event",
            "last_activity_ts",
        )
    )


def matched_players(summaries: DataFrame, installs: DataFrame) -> DataFrame:
    """Devices joined to installs on the trimmed attribution id and merged per
    install: inactive only if all devices are, max playtime and level, summed
    claims, latest activity, and the custom event of the most recently active
    device that has one. Unmatched rows on either side are dropped."""
    devices = summaries.withColumn("af_id", strip_unicode(F.col("af_id")))
    joined = devices.join(installs, "af_id")
    lce = F.col("last_custom_event")
    return joined.groupBy("af_id", "install_date", "campaign").agg(
        F.bool_and("inactive").alias("inactive"),
        F.max("playtime_seconds").alias("playtime_seconds"),
        F.max("max_level").alias("max_level"),
        F.sum("main_quest_claims").cast("bigint").alias("main_quest_claims"),
        _latest(lce, F.col("last_activity_ts")).alias("last_custom_event"),
        F.max("last_activity_ts").alias("last_activity_ts"),
    )


def publish_players(matched: DataFrame) -> DataFrame:
    """The anonymous published table: seven columns, no identifier."""
    out = matched.select(*PLAYER_COLUMNS)
    leaked = set(out.columns) & set(IDENTIFIER_COLUMNS)
    if leaked:
        raise ValueError(f"identifier columns would be published: {sorted(leaked)}")
    return out


def match_summary(installs: DataFrame, matched: DataFrame, start, end, hours: int = INACTIVE_HOURS) -> DataFrame:
    """One row of match coverage: installs, matched players, the matched
    install-date range (``start``/``end`` when nothing matched) and the sorted
    distinct campaigns."""
    inst = installs.agg(F.count(F.lit(1)).alias("af_installs"))
    m = matched.agg(
        F.count(F.lit(1)).alias("matched_players"),
        F.coalesce(F.min("install_date"), F.lit(start)).alias("min_date"),
        F.coalesce(F.max("install_date"), F.lit(end)).alias("max_date"),
        F.sort_array(F.collect_set("campaign")).alias("campaigns"),
    )
    return inst.crossJoin(m).select(
        "af_installs", "matched_players", "min_date", "max_date", "campaigns",
        F.lit(hours).cast("int").alias("inactivity_hours"),
    )


def audit_players(players: DataFrame, meta: DataFrame) -> DataFrame:
    """One row of checks over the published table: no identifier columns,
    72-hour rule in the meta row, claims non-negative with at least one
    positive; plus players, inactive, zero-playtime inactive and max claims."""
    no_ids = not (set(players.columns) & set(IDENTIFIER_COLUMNS))
    claims = F.col("main_quest_claims")
    counts = players.agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if("inactive").alias("inactive"),
        F.count_if(F.col("inactive") & (F.col("playtime_seconds") == 0)).alias("zero_playtime_inactive"),
        F.coalesce(F.max(claims), F.lit(0)).cast("bigint").alias("max_claims"),
        F.count_if(claims.isNull() | (claims < 0)).alias("_bad_claims"),
    )
    rule = meta.select((F.col("inactivity_hours") == 72).alias("rule_72h"))
    claims_ok = (F.col("_bad_claims") == 0) & (F.col("max_claims") >= 1)
    return counts.crossJoin(rule).select(
        "players",
        "inactive",
        "zero_playtime_inactive",
        "max_claims",
        F.lit(no_ids).alias("no_identifiers"),
        claims_ok.alias("claims_valid"),
        "rule_72h",
        (F.lit(no_ids) & claims_ok & F.col("rule_72h")).alias("passed"),
    )


# --- DuckDB statements ------------------------------------------------------


def _lp(key: str, slot: str, lst: str) -> str:
    return f"list_filter({lst}, lambda p: p.key = '{key}')[1].value.{slot}"


def _lnum(key: str, lst: str = "event_params") -> str:
    return (
        f"coalesce(CAST({_lp(key, 'int_value', lst)} AS DOUBLE), {_lp(key, 'double_value', lst)}, "
        f"TRY_CAST({_lp(key, 'string_value', lst)} AS DOUBLE))"
    )


_AUTO = ", ".join(f"'{n}'" for n in AUTOMATIC_EVENTS)
_DAYSQL = "CAST(strptime(event_date, '%Y%m%d') AS DATE)"

KEPT_SQL = f"""
SELECT g.* FROM game_events g,
  (SELECT epoch_us(CAST(min({_DAYSQL}) - 1 AS TIMESTAMP)) AS ts_lo,
          epoch_us(CAST(max({_DAYSQL}) + 2 AS TIMESTAMP)) AS ts_hi FROM game_events) b
WHERE g.event_timestamp BETWEEN b.ts_lo AND b.ts_hi
"""

_ONLINE = _lnum("online_time", "user_properties")
_AID = _lp("appsflyer_id", "string_value", "user_properties")
_CUSTOM = f"(event_name NOT IN ({_AUTO}) AND NOT starts_with(event_name, 'firebase_'))"
_CLAIM = f"(event_name = 'earn' AND {_lp('position', 'string_value', 'event_params')} = 'main_quest')"

DEVICE_SQL = f"""
SELECT user_pseudo_id,
  max(event_timestamp) AS last_event_ts,
  max(CASE WHEN event_name = 'user_engagement' OR {_ONLINE} IS NOT NULL THEN event_timestamp END) AS last_heartbeat_ts,
  max({_ONLINE}) AS max_online_time,
  CAST(coalesce(sum(CAST(CASE WHEN event_name = 'user_engagement' THEN {_lnum('engagement_time_msec')} END AS DECIMAL(28,10))), 0) / 1000 AS DOUBLE) AS engagement_seconds,
  max(CASE WHEN event_name = 'level_start' THEN {_lnum('level')} END) AS max_level,
  (max(CASE WHEN {_AID} IS NOT NULL THEN {{'ts': event_timestamp, 'v': {_AID}}} END)).v AS af_id,
  (max(CASE WHEN {_CUSTOM} THEN {{'ts': event_timestamp, 'v': event_name}} END)).v AS last_custom_event,
  CAST(count_if({_CLAIM}) AS BIGINT) AS main_quest_claims
FROM ({KEPT_SQL}) GROUP BY 1
"""

USER_ROLLUP_SQL = f"""
SELECT user_pseudo_id, last_event_ts, last_heartbeat_ts, max_online_time, engagement_seconds, max_level
FROM ({DEVICE_SQL})
"""

LATEST_ATTRIBUTION_ID_SQL = f"SELECT user_pseudo_id, af_id FROM ({DEVICE_SQL}) WHERE af_id IS NOT NULL"

LAST_CUSTOM_EVENT_SQL = (
    f"SELECT user_pseudo_id, last_custom_event FROM ({DEVICE_SQL}) WHERE last_custom_event IS NOT NULL"
)

QUEST_CLAIMS_SQL = (
    f"SELECT user_pseudo_id, main_quest_claims FROM ({DEVICE_SQL}) WHERE main_quest_claims > 0"
)

_BOUND = f"(SELECT max(event_timestamp) FROM ({KEPT_SQL}))"

FLAG_INACTIVE_SQL = f"""
SELECT user_pseudo_id, coalesce(last_heartbeat_ts, last_event_ts) AS last_activity_ts,
  coalesce(last_heartbeat_ts, last_event_ts) < {_BOUND} - {INACTIVE_HOURS * MICROS_PER_HOUR} AS inactive
FROM ({DEVICE_SQL})
"""

PLAYER_SUMMARIES_SQL = f"""
SELECT af_id, user_pseudo_id AS user_id,
  coalesce(last_heartbeat_ts, last_event_ts) < {_BOUND} - {INACTIVE_HOURS * MICROS_PER_HOUR} AS inactive,
  CAST(round(CAST(CASE WHEN max_online_time IS NOT NULL AND max_online_time <> 0 THEN max_online_time
       ELSE engagement_seconds END AS DECIMAL(38,10)), 0) AS BIGINT) AS playtime_seconds,
  coalesce(CAST(round(CAST(max_level AS DECIMAL(38,10)), 0) AS BIGINT), 0) AS max_level,
  main_quest_claims, last_custom_event,
  coalesce(last_heartbeat_ts, last_event_ts) AS last_activity_ts
FROM ({DEVICE_SQL}) WHERE af_id IS NOT NULL
"""


def _matched_sql() -> str:
    from gamepulse.operators.installs import DEDUPE_INSTALLS_SQL, _strip

    return f"""
SELECT i.af_id, i.install_date, i.campaign, bool_and(s.inactive) AS inactive,
  max(s.playtime_seconds) AS playtime_seconds, max(s.max_level) AS max_level,
  CAST(sum(s.main_quest_claims) AS BIGINT) AS main_quest_claims,
  (max(CASE WHEN s.last_custom_event IS NOT NULL THEN {{'ts': s.last_activity_ts, 'v': s.last_custom_event}} END)).v AS last_custom_event,
  max(s.last_activity_ts) AS last_activity_ts
FROM ({PLAYER_SUMMARIES_SQL}) s JOIN ({DEDUPE_INSTALLS_SQL}) i ON {_strip('s.af_id')} = i.af_id
GROUP BY 1, 2, 3
"""


MATCHED_PLAYERS_SQL = _matched_sql()

PUBLISH_PLAYERS_SQL = f"""
SELECT {", ".join(PLAYER_COLUMNS)} FROM ({MATCHED_PLAYERS_SQL}) ORDER BY install_date, campaign
"""


def _match_summary_sql() -> str:
    from gamepulse.operators.installs import DEDUPE_INSTALLS_SQL

    return f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ({DEDUPE_INSTALLS_SQL})) AS af_installs,
  CAST(count(*) AS BIGINT) AS matched_players,
  coalesce(min(install_date), DATE '2025-07-01') AS min_date,
  coalesce(max(install_date), DATE '2025-10-04') AS max_date,
  coalesce(list_sort(list_distinct(list(campaign))), []) AS campaigns,
  {INACTIVE_HOURS} AS inactivity_hours
FROM ({MATCHED_PLAYERS_SQL})
"""


MATCH_SUMMARY_SQL = _match_summary_sql()

AUDIT_PLAYERS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS players, CAST(count_if(inactive) AS BIGINT) AS inactive,
  CAST(count_if(inactive AND playtime_seconds = 0) AS BIGINT) AS zero_playtime_inactive,
  CAST(coalesce(max(main_quest_claims), 0) AS BIGINT) AS max_claims,
  true AS no_identifiers,
  count_if(main_quest_claims IS NULL OR main_quest_claims < 0) = 0 AND coalesce(max(main_quest_claims), 0) >= 1 AS claims_valid,
  true AS rule_72h,
  count_if(main_quest_claims IS NULL OR main_quest_claims < 0) = 0 AND coalesce(max(main_quest_claims), 0) >= 1 AS passed
FROM ({PUBLISH_PLAYERS_SQL})
"""
