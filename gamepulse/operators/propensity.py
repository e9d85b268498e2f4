"""Churn propensity: which matched players go inactive, learned from their
first 48 hours.

Features come only from an install's events within 48 hours after its
first event, so the inactivity label (decided days later) cannot leak into
them. Installs are split by a stable hash of the id: 80% train a logistic
regression (distributed gradient steps in MLlib), the other 20% are scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.metrics import MONEY_DECIMAL, event_revenue, is_custom_event, strip_unicode
from gamepulse.functions.params import param_num_lenient, param_str, user_property_num, user_property_str
from gamepulse.operators.churn import MICROS_PER_HOUR
from gamepulse.session import checkpoint_root

EARLY_HOURS = 48
TRAIN_SHARE_PERCENT = 80

FEATURES = (
    "events",
    "event_names",
    "sessions",
    "engagement_min",
    "levels_started",
    "max_level",
    "level_wins",
    "level_losses",
    "ad_impressions",
    "purchases",
    "revenue",
    "quest_claims",
    "active_hours",
    "custom_events",
    "max_online_time",
    "span_hours",
)


def in_training_split(af_id: F.Column, train_percent: int = TRAIN_SHARE_PERCENT) -> F.Column:
    """Stable split of ids: the same id always falls on the same side."""
    return F.pmod(F.xxhash64(af_id), F.lit(100)) < train_percent


def early_features(kept: DataFrame, matched: DataFrame, hours: int = EARLY_HOURS) -> DataFrame:
    """Per matched install: activity features over its first ``hours``.

    Devices are linked to installs by their latest trimmed attribution id,
    as in the churn summaries. The first event time per install is a
    ``min`` per device, then per install; the events are then joined to a
    one-row-per-device table, so no install's events are gathered in one task.
    """
    aid = user_property_str("appsflyer_id")
    ts = F.col("event_timestamp")
    devices = kept.groupBy("user_pseudo_id").agg(
        F.max(F.when(aid.isNotNull(), F.struct(ts.alias("ts"), aid.alias("v")))).getField("v").alias("_aid"),
        F.min(ts).alias("_first"),
    ).where(F.col("_aid").isNotNull()).select(
        "user_pseudo_id", strip_unicode(F.col("_aid")).alias("af_id"), "_first"
    ).join(matched.select("af_id"), "af_id")
    starts = devices.groupBy("af_id").agg(F.min("_first").alias("start_ts"))
    device_map = devices.select("user_pseudo_id", "af_id").join(starts, "af_id")
    name = F.col("event_name")
    # Events meet the devices as a few numbers each, without their parameter lists.
    events = kept.select(
        "user_pseudo_id",
        "event_name",
        "event_timestamp",
        F.when(name == "user_engagement", param_num_lenient("engagement_time_msec")).alias("ms"),
        F.when(name == "level_start", param_num_lenient("level")).alias("level"),
        event_revenue().cast(MONEY_DECIMAL).alias("revenue"),
        ((name == "earn") & (param_str("position") == "main_quest")).alias("claim"),
        user_property_num("online_time").alias("online"),
    )
    early = events.join(device_map, "user_pseudo_id").where(
        ts.between(F.col("start_ts"), F.col("start_ts") + F.lit(hours * MICROS_PER_HOUR))
    )
    # One row per install, event name and hour, so distinct names and hours are counted on few rows.
    cells = early.groupBy("af_id", "event_name", F.floor(ts / F.lit(MICROS_PER_HOUR)).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("ms").alias("ms"),
        F.max("level").alias("level"),
        F.sum("revenue").alias("revenue"),
        F.count_if("claim").alias("claims"),
        F.max("online").alias("online"),
        F.min(ts).alias("first"),
        F.max(ts).alias("last"),
    )

    def rows_where(condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("double")

    return cells.groupBy("af_id").agg(
        F.sum("n").cast("double").alias("events"),
        F.count_distinct(name).cast("double").alias("event_names"),
        rows_where(name == "session_start").alias("sessions"),
        (F.coalesce(F.sum("ms"), F.lit(0.0)) / 60000.0).alias("engagement_min"),
        rows_where(name == "level_start").alias("levels_started"),
        F.coalesce(F.max("level"), F.lit(0.0)).alias("max_level"),
        rows_where(name == "level_win").alias("level_wins"),
        rows_where(name == "level_lose").alias("level_losses"),
        rows_where(name == "ad_impression_MAX").alias("ad_impressions"),
        rows_where(name == "in_app_purchase").alias("purchases"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum("claims").cast("double").alias("quest_claims"),
        F.count_distinct("hour").cast("double").alias("active_hours"),
        rows_where(is_custom_event(name)).alias("custom_events"),
        F.coalesce(F.max("online"), F.lit(0.0)).alias("max_online_time"),
        ((F.max("last") - F.min("first")) / F.lit(float(MICROS_PER_HOUR))).alias("span_hours"),
        (F.min("first") / F.lit(86_400_000_000.0)).alias("start_day"),
    )


def churn_propensity(kept: DataFrame, matched: DataFrame, hours: int = EARLY_HOURS) -> DataFrame:
    """Risk of going inactive, in [0, 1], for the held-out 20% of installs."""
    feats = early_features(kept, matched, hours)
    data = matched.select("af_id", F.col("inactive").cast("double").alias("label")).join(feats, "af_id", "left")
    # Heavy-tailed counts are compressed; a missing feature means no activity.
    # The day of the first event says how long the player has had to lapse.
    cols = [F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0))).alias(c) for c in FEATURES]
    data = data.select("af_id", "label", *cols, F.coalesce(F.col("start_day"), F.lit(0.0)).alias("start_day"))
    # One row per install: written once to the shared checkpoint folder, so
    # the optimiser's passes over it do not recompute the event joins.
    checkpoint_root(data.sparkSession)
    data = data.checkpoint(eager=True)
    train = data.where(in_training_split(F.col("af_id")))
    held_out = data.where(~in_training_split(F.col("af_id")))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=[*FEATURES, "start_day"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    ).fit(train)
    scored = model.transform(held_out)
    return scored.select("af_id", vector_to_array("probability")[1].alias("risk"))
