"""Tables kept current as shards land, equal to a full recompute.

Each run receives a batch of newly landed rows and an increasing batch id.
The run reduces its rows to mergeable partial aggregates and writes them
into their own ``batch`` partition, so rerunning a batch after a stop
replaces exactly what it wrote before and nothing is counted twice. Readers
merge the partials of all batches; every merge (sum, max, latest-by, or) is
associative, so the merged state equals the aggregate of all rows at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions.metrics import (
    AUTOMATIC_EVENTS,
    MONEY_DECIMAL,
    event_date_as_date,
    is_custom_event,
    round_to_long,
)
from gamepulse.functions.params import param_num_lenient, param_str, user_property_num, user_property_str
from gamepulse.operators.churn import INACTIVE_HOURS, MICROS_PER_HOUR
from gamepulse.operators.kpi import _user_day_facts_exact, daily_kpis_from_facts
from gamepulse.plans.storage import overwrite_partitions, partition_values

MICROS_PER_DAY = 86_400_000_000


def _store_partials(partials: DataFrame, batch_id: int, table_dir: str) -> None:
    """Write one batch's partials, unless the batch is part of a merged partition."""
    merged = [-int(b) for b in partition_values(partials.sparkSession, table_dir, "batch") if int(b) < 0]
    if batch_id >= max(merged, default=0):
        overwrite_partitions(partials.withColumn("batch", F.lit(batch_id)), table_dir, ["batch"])


def _store_merged(merged: DataFrame, table_dir: str, compacted_dir: str) -> None:
    """Write the merged partials of all batches of ``table_dir`` as one partition, named by how
    many batch numbers it covers, as a negative number."""
    batches = [int(b) for b in partition_values(merged.sparkSession, table_dir, "batch")]
    covered = max(b + 1 if b >= 0 else -b for b in batches)
    overwrite_partitions(merged.withColumn("batch", F.lit(-covered)), compacted_dir, ["batch"])


# --- Daily KPIs ------------------------------------------------------------


def daily_kpis_run(spark: SparkSession, batch: DataFrame, batch_id: int, store_dir: str) -> None:
    """Apply one batch: store its user-day partials, then recompute and
    replace the daily rows of every day the batch touched."""
    facts_dir = f"{store_dir}/user_day_facts"
    partials = _user_day_facts_exact(batch).withColumn("batch", F.lit(batch_id))
    overwrite_partitions(partials.hint("rebalance", "d"), facts_dir, ["d", "batch"])
    # The batch's days, a short list, so that only their partitions are read.
    touched = [r.d for r in batch.select(event_date_as_date().alias("d")).distinct().collect()]
    facts = spark.read.parquet(facts_dir).where(F.col("d").isin(touched))
    overwrite_partitions(daily_kpis_from_facts(merge_user_days(facts)), f"{store_dir}/daily", ["d"])


def merge_user_days(facts: DataFrame) -> DataFrame:
    """Merge partial facts (any number per user and day) into one row per user and day."""
    return facts.groupBy("user_pseudo_id", "d").agg(
        F.sum("events").alias("events"),
        F.max("first_open").alias("first_open"),
        F.max("ad_viewer").alias("ad_viewer"),
        F.max("payer").alias("payer"),
        F.sum("sessions").alias("sessions"),
        F.sum("impressions").alias("impressions"),
        F.sum("purchases").alias("purchases"),
        F.sum(F.col("iaa_rev").cast(MONEY_DECIMAL)).alias("iaa_rev"),
        F.sum(F.col("iap_rev").cast(MONEY_DECIMAL)).alias("iap_rev"),
    )


def user_day_facts_run(batch: DataFrame, batch_id: int, facts_dir: str) -> None:
    """Store one batch's user-day partials in their own partition. A batch that
    :func:`compact_user_days` has already merged is left as it is."""
    _store_partials(_user_day_facts_exact(batch), batch_id, facts_dir)


def compact_user_days(spark: SparkSession, facts_dir: str, compacted_dir: str) -> None:
    """Like :func:`compact_player_state`, for the table of :func:`user_day_facts_run`."""
    facts = spark.read.parquet(facts_dir)
    merged = merge_user_days(facts).select(*(F.col(c).cast(facts.schema[c].dataType) for c in facts.columns if c != "batch"))
    _store_merged(merged, facts_dir, compacted_dir)


def read_daily(spark: SparkSession, store_dir: str) -> DataFrame:
    daily = spark.read.parquet(f"{store_dir}/daily")
    return daily.select(
        "d", "dau", "new_users", "sessions", "iaa_rev", "iap_rev", "impressions",
        "ad_viewers", "iap_events", "payers",
    ).orderBy("d")


# --- Player summaries --------------------------------------------------------


def _clock_bucket() -> list[F.Column]:
    """The device-clock day of a row and whether it is exactly midnight: the
    clock-skew bounds are midnights, so these two decide, once the window is
    known, whether a row is kept."""
    ts = F.col("event_timestamp")
    return [
        F.floor(ts / F.lit(MICROS_PER_DAY)).cast("bigint").alias("ts_day"),
        (F.pmod(ts, F.lit(MICROS_PER_DAY)) == 0).alias("at_midnight"),
    ]


def _latest(value: F.Column) -> F.Column:
    return F.max(F.when(value.isNotNull(), F.struct(F.col("event_timestamp").alias("ts"), value.alias("v"))))


def device_partials(batch: DataFrame) -> DataFrame:
    """Per device and clock bucket: the mergeable pieces of a churn summary."""
    name = F.col("event_name")
    ts = F.col("event_timestamp")
    online = user_property_num("online_time")
    heartbeat = (name == "user_engagement") | online.isNotNull()
    day = event_date_as_date()
    return batch.groupBy("user_pseudo_id", *_clock_bucket()).agg(
        F.min(day).alias("min_day"),
        F.max(day).alias("max_day"),
        F.max(ts).alias("last_event_ts"),
        F.max(F.when(heartbeat, ts)).alias("last_heartbeat_ts"),
        F.max(online).alias("max_online_time"),
        F.sum(F.when(name == "user_engagement", param_num_lenient("engagement_time_msec")).cast(MONEY_DECIMAL)).alias("engagement_ms"),
        F.max(F.when(name == "level_start", param_num_lenient("level"))).alias("max_level"),
        _latest(user_property_str("appsflyer_id")).alias("aid"),
        _latest(F.when(is_custom_event(name, AUTOMATIC_EVENTS), name)).alias("custom"),
        F.count_if((name == "earn") & (param_str("position") == "main_quest")).alias("claims"),
    )


def player_summaries_run(batch: DataFrame, batch_id: int, store_dir: str) -> None:
    """Store one batch's per-device partial state in its own partition. A batch that
    :func:`compact_player_state` has already merged is left as it is."""
    _store_partials(device_partials(batch), batch_id, f"{store_dir}/device_state")


def compact_player_state(spark: SparkSession, store_dir: str, compacted_dir: str) -> None:
    """Copy the state into a new store, with the partials of all batches merged to one per
    device and clock bucket, so that reads no longer grow with the number of batches.

    Run it while no job writes to the store, then let the jobs go on with the new one. The
    merged partition is named by how many batch numbers it covers, as a negative number, so
    that a repeated run of one of them is not counted again."""
    state = spark.read.parquet(f"{store_dir}/device_state")
    sums = {"engagement_ms", "claims"}
    keys = ["user_pseudo_id", "ts_day", "at_midnight"]
    merged = state.groupBy(*keys).agg(
        F.min("min_day").alias("min_day"),
        *(
            (F.sum(c) if c in sums else F.max(c)).cast(state.schema[c].dataType).alias(c)
            for c in state.columns
            if c not in (*keys, "min_day", "batch")
        ),
    )
    _store_merged(merged, f"{store_dir}/device_state", f"{compacted_dir}/device_state")


def merge_device_state(state: DataFrame) -> DataFrame:
    """Merge partial device states (any number per device and clock bucket)
    into one row per device, keeping only buckets inside the clock-skew
    window of all data seen, with the latest kept event time as ``_bound``."""
    window = state.agg(F.min("min_day").alias("lo"), F.max("max_day").alias("hi"))
    epoch = F.lit("1970-01-01").cast("date")
    lo_day = F.datediff(F.col("lo"), epoch) - 1
    hi_day = F.datediff(F.col("hi"), epoch) + 2
    kept = state.crossJoin(F.broadcast(window)).where(
        F.col("ts_day").between(lo_day, hi_day - 1) | ((F.col("ts_day") == hi_day) & F.col("at_midnight"))
    )
    bound = kept.agg(F.max("last_event_ts").alias("_bound"))
    devices = kept.groupBy("user_pseudo_id").agg(
        F.max("last_event_ts").alias("last_event_ts"),
        F.max("last_heartbeat_ts").alias("last_heartbeat_ts"),
        F.max("max_online_time").alias("max_online_time"),
        F.coalesce(F.sum("engagement_ms"), F.lit(0).cast(MONEY_DECIMAL)).alias("engagement_ms"),
        F.max("max_level").alias("max_level"),
        F.max("aid").getField("v").alias("af_id"),
        F.max("custom").getField("v").alias("last_custom_event"),
        F.sum("claims").alias("main_quest_claims"),
    )
    return devices.crossJoin(F.broadcast(bound)).withColumn(
        "last_activity_ts", F.coalesce("last_heartbeat_ts", "last_event_ts")
    )


def _is_inactive(hours: int) -> F.Column:
    return F.col("last_activity_ts") < F.col("_bound") - F.lit(hours * MICROS_PER_HOUR)


def summaries_from_state(state: DataFrame, hours: int = INACTIVE_HOURS) -> DataFrame:
    """Player summaries (attributed devices) from partial device states."""
    devices = merge_device_state(state)
    online = F.col("max_online_time")
    seconds = (F.col("engagement_ms") / F.lit(1000)).cast("double")
    playtime = F.when(online.isNotNull() & (online != 0), online).otherwise(seconds)
    return devices.where(F.col("af_id").isNotNull()).select(
        "af_id",
        F.col("user_pseudo_id").alias("user_id"),
        _is_inactive(hours).alias("inactive"),
        round_to_long(playtime).alias("playtime_seconds"),
        F.coalesce(round_to_long(F.col("max_level")), F.lit(0).cast("bigint")).alias("max_level"),
        F.col("main_quest_claims").cast("bigint").alias("main_quest_claims"),
        "last_custom_event",
        "last_activity_ts",
    )


def inactivity_from_state(state: DataFrame, hours: int = INACTIVE_HOURS) -> DataFrame:
    """Last activity and inactive flag of every device from partial states."""
    return merge_device_state(state).select(
        "user_pseudo_id", "last_activity_ts", _is_inactive(hours).alias("inactive")
    )


def read_player_summaries(spark: SparkSession, store_dir: str, hours: int = INACTIVE_HOURS) -> DataFrame:
    """Player summaries over every batch applied so far."""
    return summaries_from_state(spark.read.parquet(f"{store_dir}/device_state"), hours)
