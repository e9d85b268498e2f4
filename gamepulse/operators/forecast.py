"""Expected later revenue of an install, from its first three days.

Most installs earn nothing later and a few earn most of it, so a line fitted to the amounts
would miss the total. A forest of regression trees predicts averages of similar installs
instead: it can't go beyond what was ever earned, and its predictions add up to about the
revenue that comes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.metrics import MONEY_DECIMAL, event_date_as_date, event_revenue
from gamepulse.functions.params import param_num_lenient
from gamepulse.session import checkpoint_root

EARLY_DAYS = 3
HORIZON = 14
FOLDS = 4
FEATURES = (
    "bought", "purchases", "from_ads", "last_day_revenue", "days_active", "last_day_events", "events", "sessions",
    "minutes", "level", "impressions", "devices",
)


def early_days(kept: DataFrame, attrs: DataFrame, device_map: DataFrame, window: DataFrame) -> DataFrame:
    """One row per install that has had its first ``EARLY_DAYS`` days inside the export.

    The features and ``early_revenue`` come from these days only. ``later`` is the revenue
    from then up to age ``HORIZON``, null while the install is too young to know it.
    ``window`` is the export's first and last day (``lo``, ``hi``).
    """
    name = F.col("event_name")
    rows = kept.select(
        "user_pseudo_id",
        event_date_as_date().alias("day"),
        name,
        event_revenue().cast(MONEY_DECIMAL).alias("revenue"),
        F.when(name == "user_engagement", param_num_lenient("engagement_time_msec")).alias("ms"),
        F.when(name == "level_start", param_num_lenient("level")).alias("level"),
    )

    def count(event):
        return F.count_if(name == event).alias(event)

    # A device and day come down to one row before they meet the installs.
    daily = rows.groupBy("user_pseudo_id", "day").agg(
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(name == "in_app_purchase", F.col("revenue")).otherwise(0)).alias("bought"),
        count("in_app_purchase"), count("session_start"), count("ad_impression_MAX"),
        F.count(F.lit(1)).alias("events"), F.sum("ms").alias("ms"), F.max("level").alias("level"),
    )
    age = F.datediff("day", "install_date")
    aged = daily.join(device_map.select("user_pseudo_id", "af_id", "install_date"), "user_pseudo_id").withColumn("age", age)

    def early(value, at=None):
        when = F.col("age") < EARLY_DAYS if at is None else F.col("age") == at
        return F.when(when, value)

    per = aged.where(F.col("age").between(0, HORIZON)).groupBy("af_id").agg(
        F.sum(early(F.col("revenue"))).cast("double").alias("early_revenue"),
        F.sum(F.when(F.col("age") >= EARLY_DAYS, F.col("revenue"))).cast("double").alias("later"),
        F.sum(early(F.col("bought"))).cast("double").alias("bought"),
        F.sum(early(F.col("in_app_purchase"))).alias("purchases"),
        F.sum(early(F.col("revenue") - F.col("bought"))).cast("double").alias("from_ads"),
        F.sum(early(F.col("revenue"), EARLY_DAYS - 1)).cast("double").alias("last_day_revenue"),
        F.count_distinct(early(F.col("age"))).alias("days_active"),
        F.sum(early(F.col("events"), EARLY_DAYS - 1)).alias("last_day_events"),
        F.sum(early(F.col("events"))).alias("events"),
        F.sum(early(F.col("session_start"))).alias("sessions"),
        (F.sum(early(F.col("ms"))) / 60_000).alias("minutes"),
        F.max(early(F.col("level"))).alias("level"),
        F.sum(early(F.col("ad_impression_MAX"))).alias("impressions"),
    )
    seen = attrs.crossJoin(F.broadcast(window)).where(
        (F.col("install_date") >= F.col("lo")) & (F.date_add("install_date", EARLY_DAYS - 1) < F.col("hi"))
    )
    old = F.date_add("install_date", HORIZON) < F.col("hi")
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("early_revenue", *FEATURES)]
    return seen.join(per, "af_id", "left").select("af_id", "campaign", *numbers, F.when(old, F.coalesce("later", F.lit(0.0))).alias("later"))


def ltv_forecast(installs: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``af_id``, ``campaign``, ``early_revenue`` and the expected ``later_revenue`` of each install.

    ``installs`` is the result of :func:`early_days`. Installs are dealt into ``folds`` by a
    hash of their id, and each fold is predicted by a forest fitted on the others, so what an
    install earned later never enters its own prediction. Without any install old enough to
    learn from, 0 is expected.
    """
    checkpoint_root(installs.sparkSession)
    fold = F.pmod(F.xxhash64("af_id"), F.lit(folds))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    data = vectors.transform(installs.withColumn("fold", fold)).select("af_id", "campaign", "early_revenue", "features", "later", "fold").checkpoint()
    known = {r.fold: r["n"] for r in data.groupBy("fold").agg(F.count("later").alias("n")).collect()}
    forest = RandomForestRegressor(
        labelCol="later", predictionCol="later_revenue", numTrees=40, maxDepth=6, minInstancesPerNode=5, featureSubsetStrategy="onethird", seed=7
    )
    parts = []
    for k in range(folds):
        own = data.where(F.col("fold") == k).withColumnRenamed("later", "_later")
        if sum(n for other, n in known.items() if other != k):
            parts.append(forest.fit(data.where((F.col("fold") != k) & F.col("later").isNotNull())).transform(own))
        else:
            parts.append(own.withColumn("later_revenue", F.lit(0.0)))
    columns = ["af_id", "campaign", "early_revenue", F.greatest("later_revenue", F.lit(0.0)).alias("later_revenue")]
    return reduce(DataFrame.unionByName, [p.select(*columns) for p in parts])
