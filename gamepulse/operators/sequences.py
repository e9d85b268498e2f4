"""What a device did before each of its events: purchases in context, ads from request to show.

Both reports ask for the latest earlier row of some kind. That is one pass over a device's
rows in time order, with no join of pairs. A device that sends a large part of all rows
would be one task's work, so time is cut into buckets: the pass runs within each bucket,
and a table with one row a bucket carries over what was latest before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.params import param_num_lenient, param_str

HOUR_US = 3_600_000_000
AD_EVENTS = ("ad_request", "ad_request_status", "ad_show")


def latest_before(rows: DataFrame, keys: list[str], states: list[str], with_own_time: bool = False) -> DataFrame:
    """``rows`` with each of ``states`` replaced by its largest value at earlier rows of the same ``keys``.

    ``rows`` has the time in ``ts`` (microseconds). A state is a struct that begins with the
    row's time, or null where the row doesn't set it, so the largest value is the latest. Rows of the
    same time count only if ``with_own_time``.
    """
    rows = rows.withColumn("_bucket", F.floor(F.col("ts") / F.lit(HOUR_US)))
    own = Window.partitionBy(*keys, "_bucket").orderBy("ts").rangeBetween(
        Window.unboundedPreceding, 0 if with_own_time else -1
    )
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy(*keys, "_bucket").agg(*[F.max(s).alias(s) for s in states])
    carried = buckets.select(*keys, "_bucket", *[F.max(s).over(earlier).alias(f"_carried_{s}") for s in states])
    within = rows.withColumns({s: F.max(s).over(own) for s in states})
    return within.join(carried, [*keys, "_bucket"]).withColumns(
        {s: F.coalesce(s, f"_carried_{s}") for s in states}
    ).drop("_bucket", *[f"_carried_{s}" for s in states])


def purchase_context(kept: DataFrame) -> DataFrame:
    """One row per purchase, with the device's level, last ad and session start before it.

    ``kept`` is the clock-skew-filtered event log. Only rows with a smaller timestamp count,
    however old. Equal times go to the larger level and the larger placement. Repeated
    purchase rows are kept; times since are in seconds.
    """
    name, ts = F.col("event_name"), F.col("event_timestamp").alias("ts")
    level = F.when(name == "level_start", param_num_lenient("level"))
    rows = kept.where(name.isin("in_app_purchase", "level_start", "ad_impression_MAX", "session_start")).select(
        "user_pseudo_id",
        ts,
        (name == "in_app_purchase").alias("bought"),
        F.when(name == "in_app_purchase", param_str("product_id")).alias("product"),
        F.col("event_value_in_usd").alias("usd"),
        F.when(level.isNotNull(), F.struct(ts, level.alias("value"))).alias("level"),
        F.when(name == "ad_impression_MAX", F.struct(ts, param_str("ad_placement").alias("value"))).alias("ad"),
        F.when(name == "session_start", F.struct(ts)).alias("session"),
    )
    seconds = F.lit(1_000_000.0)
    return latest_before(rows, ["user_pseudo_id"], ["level", "ad", "session"]).where("bought").select(
        "user_pseudo_id",
        F.col("ts").alias("purchase_ts"),
        "product",
        "usd",
        F.col("level.value").alias("level"),
        F.col("ad.value").alias("ad_placement"),
        ((F.col("ts") - F.col("ad.ts")) / seconds).alias("ad_seconds"),
        ((F.col("ts") - F.col("session.ts")) / seconds).alias("session_seconds"),
    )


def matched_ad_funnel(kept: DataFrame, within_us: int = HOUR_US) -> DataFrame:
    """Per UTC day and ad type: requests, those filled, those shown, and the mean wait for a fill.

    A fill or show belongs to the device's latest request of its ad type. A request is filled
    if its first fill comes within ``within_us``, and shown if a show of its own follows that fill
    within the same limit. Repeated rows change nothing.
    """
    name, ts = F.col("event_name"), F.col("event_timestamp").alias("ts")
    keys = ["user_pseudo_id", "ad_type"]
    filled = (name == "ad_request_status") & (param_str("status") == "success")
    rows = (
        kept.where(name.isin(*AD_EVENTS))
        .select(
            "user_pseudo_id",
            param_str("ad_type").alias("ad_type"),
            ts,
            F.when(name == "ad_request", F.struct(ts)).alias("request"),
            F.when(filled, F.col("event_timestamp")).alias("fill"),
            F.when(name == "ad_show", F.col("event_timestamp")).alias("show"),
        )
        .where("ad_type is not null and coalesce(request.ts, fill, show) is not null")
    )
    owned = latest_before(rows, keys, ["request"], with_own_time=True).select(*keys, F.col("request.ts").alias("request"), "fill", "show")
    # Later rows can't be the fill in time, nor a show in time after it.
    near = owned.where(F.coalesce("fill", "show", "request") <= F.col("request") + 2 * within_us)
    own = Window.partitionBy(*keys, "request")
    first = F.min("fill").over(own)
    requests = (
        near.withColumn("first", F.when(first <= F.col("request") + within_us, first))
        .groupBy(*keys, "request")
        .agg(F.max("first").alias("first"), F.coalesce(F.bool_or(F.col("show").between(F.col("first"), F.col("first") + within_us)), F.lit(False)).alias("shown"))
    )
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("request") / F.lit(24 * HOUR_US)).cast("int"))
    return (
        requests.groupBy(day.alias("d"), "ad_type")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count("first").alias("filled"),
            F.count_if("shown").alias("shown"),
            (F.sum(F.col("first") - F.col("request")) / F.lit(1_000_000.0)).alias("wait"),
        )
        .select(
            "d", "ad_type", "requests", "filled", "shown",
            (F.lit(100.0) * F.col("filled") / F.col("requests")).alias("filled_pct"),
            F.when(F.col("filled") > 0, F.col("wait") / F.col("filled")).alias("avg_fill_seconds"),
        )
    )
