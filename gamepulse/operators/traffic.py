"""Paid media sources screened for installs that no player made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.metrics import strip_unicode
from gamepulse.operators.installs import report_order

INSTANT_SECONDS = 10


def seen_ids(events: DataFrame) -> DataFrame:
    """Every attribution id that any event carries, trimmed."""
    own = F.filter("user_properties", lambda p: p["key"] == "appsflyer_id")
    values = events.select(F.explode(F.array_distinct(F.transform(own, lambda p: p["value"]["string_value"]))).alias("id"))
    return values.where("id is not null").select(strip_unicode(F.col("id")).alias("af_id")).distinct()


def traffic_quality(paid: DataFrame, normalised: DataFrame, events: DataFrame, window: DataFrame) -> DataFrame:
    """Per media source: installs, median seconds from touch to install, those within seconds of
    a click, and those whose id no event ever carries.

    ``paid`` is the paid report with all its columns and ``normalised`` the cleaned rows of both reports,
    which decide what row of an id counts. Only installs within ``window`` (``lo``, ``hi``) are taken.
    """
    winners = normalised.groupBy("af_id").agg(F.max_by(F.struct("origin", "row_no", "install_date"), report_order()).alias("row"))
    own = (
        winners.where("row.origin = 'paid'")
        .select("af_id", "row.row_no", "row.install_date")
        .crossJoin(F.broadcast(window))
        .where(F.col("install_date").between(F.col("lo"), F.col("hi")))
        .select("af_id", "row_no")
    )

    def seconds(column):
        return F.unix_timestamp(F.try_to_timestamp(column, F.lit("yyyy-MM-dd HH:mm:ss")))

    lines = paid.select(
        "row_no", strip_unicode(F.col("media_source")).alias("media_source"), "attributed_touch_type",
        (seconds("install_time") - seconds("attributed_touch_time")).alias("wait"),
    ).dropDuplicates(["row_no"])
    instant = (F.col("attributed_touch_type") == "click") & (F.col("wait") < INSTANT_SECONDS)
    return (
        own.join(lines, "row_no")
        .join(seen_ids(events).withColumn("seen", F.lit(True)), "af_id", "left")
        .groupBy("media_source")
        .agg(
            F.count(F.lit(1)).alias("installs"), F.median("wait").alias("median_touch_seconds"),
            F.count_if(instant).alias("instant"), F.count_if(F.col("seen").isNull()).alias("unseen"),
        )
        .withColumn("unseen_pct", F.lit(100.0) * F.col("unseen") / F.col("installs"))
    )
