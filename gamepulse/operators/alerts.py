"""Daily figures of every country, held against their last week.

Events come down to one row per user and country each day before anything else. Medians of
a week are taken from seven neighbouring values of a series, so the whole report runs on a table
of days times countries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.metrics import MONEY_DECIMAL, event_date_as_date, sum_exact
from gamepulse.functions.params import param_num
from gamepulse.sources.events import export_window

COUNTS = ("dau", "new_users", "sessions", "impressions")
REVENUES = ("iaa_rev", "iap_rev")
WEEK = 7


def daily_figures(events: DataFrame) -> DataFrame:
    """Users, new users, sessions, ad impressions, ad and purchase revenue per country and day.

    ``country`` is null for all rows together; events without one count as ``(not set)``. The last shard
    day is left out, as it is partial. A country has a row for every day of the export.
    """
    name = F.col("event_name")
    ad, bought = name == "ad_impression_MAX", name == "in_app_purchase"
    user_days = (
        events.select(
            F.coalesce("geo.country", F.lit("(not set)")).alias("country"), event_date_as_date().alias("d"), "user_pseudo_id", name,
            F.when(ad, param_num("value")).alias("ad_value"), F.when(bought, F.col("event_value_in_usd")).alias("usd"),
        )
        .crossJoin(F.broadcast(export_window(events).select("hi")))
        .where(F.col("d") < F.col("hi"))
        .groupBy("country", "d", "user_pseudo_id")
        .agg(
            F.max(name == "first_open").alias("opened"), F.count_if(name == "session_start").alias("sessions"), F.count_if(ad).alias("impressions"),
            sum_exact(F.col("ad_value")).alias("iaa_rev"), sum_exact(F.col("usd")).alias("iap_rev"),
        )
    )
    sums = [F.sum(c).alias(c) for c in ("sessions", "impressions", *REVENUES)]
    by_country = user_days.groupBy("country", "d").agg(F.count("user_pseudo_id").alias("dau"), F.count_if("opened").alias("new_users"), *sums)
    # A user seen in two countries on a day is one user of all countries.
    users = user_days.groupBy("d", "user_pseudo_id").agg(F.max("opened").alias("opened"), *sums)
    everyone = users.groupBy("d").agg(F.count("user_pseudo_id").alias("dau"), F.count_if("opened").alias("new_users"), *sums)
    figures = by_country.withColumn("all", F.lit(False)).unionByName(
        everyone.select(F.lit(None).cast("string").alias("country"), "*", F.lit(True).alias("all"))
    )
    grid = figures.select("country", "all").distinct().crossJoin(everyone.select("d"))
    found = figures.withColumnRenamed("country", "_country").withColumnsRenamed({"d": "_d", "all": "_all"})
    same = F.col("country").eqNullSafe(F.col("_country")) & (F.col("all") == F.col("_all")) & (F.col("d") == F.col("_d"))
    values = [F.coalesce(F.col(c).cast(MONEY_DECIMAL), F.lit(0)).cast("double").alias(c) for c in (*COUNTS, *REVENUES)]
    return grid.join(found, same, "left").select("country", "d", *values)


def _median(values: F.Column) -> F.Column:
    return F.get(F.sort_array(values), F.lit(WEEK // 2))


def kpi_alerts(figures: DataFrame, limit: float = -4.0) -> DataFrame:
    """Every figure of :func:`daily_figures` with what the seven days before it let expect.

    ``expected`` is their median and ``spread`` 1.4826 times their median distance from it, but at
    least what chance alone gives: the square root of an expected count, a tenth of an
    expected revenue. An alert is raised where the value lies ``limit`` spreads or more below.
    """
    metrics = (*COUNTS, *REVENUES)
    long = figures.select("country", "d", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])))
    week = Window.partitionBy("country", "metric").orderBy("d").rowsBetween(-WEEK, -1)
    before = long.withColumn("week", F.collect_list("value").over(week)).where(F.size("week") == WEEK)
    least = F.when(F.col("metric").isin(*REVENUES), F.col("expected") / 10).otherwise(F.sqrt("expected"))
    distance = F.transform("week", lambda x: F.abs(x - F.col("expected")))
    spread = F.greatest(F.lit(1.4826) * _median(distance), least)
    score = (F.col("value") - F.col("expected")) / F.nullif(spread, F.lit(0.0))
    return before.withColumn("expected", _median(F.col("week"))).withColumn("score", score).select(
        "country", "metric", "d", "value", "expected", "score", F.coalesce(F.col("score") <= limit, F.lit(False)).alias("alert")
    )
