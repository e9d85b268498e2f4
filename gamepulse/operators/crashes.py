"""What players do around a crash.

Joining each crash with all rows near it would multiply the rows of a device that crashes
often. Instead every device gets running totals over time, and what lies between two moments is
the difference of the totals there: three lookups a crash, however much happened around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.metrics import MONEY_DECIMAL, event_revenue, is_integer_text
from gamepulse.functions.params import param_int
from gamepulse.operators.sequences import HOUR_US
from gamepulse.sources.events import MICROS_PER_DAY


def running_totals(moments: DataFrame, key: str, values: list[str]) -> DataFrame:
    """``moments`` (one row per ``key`` and ``ts``) with each value's total up to and including the row.

    Time is cut into hours: totals run within an hour, and one row an hour carries those
    before it, so a key with a large share of all rows is spread over many tasks.
    """
    moments = moments.withColumn("_hour", F.floor(F.col("ts") / F.lit(HOUR_US)))
    within = Window.partitionBy(key, "_hour").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy(key, "_hour").agg(*[F.sum(v).alias(v) for v in values])
    carried = hours.select(key, "_hour", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values])
    return moments.withColumns({f"{v}_so_far": F.sum(v).over(within) for v in values}).join(carried, [key, "_hour"]).withColumns(
        {f"{v}_so_far": F.col(f"{v}_so_far") + F.col(f"_before_{v}") for v in values}
    ).drop("_hour", *[f"_before_{v}" for v in values])


def crash_aftermath(kept: DataFrame, reach_us: int = MICROS_PER_DAY) -> DataFrame:
    """Per app build with a fatal crash: crashes, devices, and what these did before and after.

    ``kept`` is the clock-skew-filtered event log. Rows up to ``reach_us`` before and after a
    crash count, those at its own time in neither, and a row near two crashes counts for
    both. Crashes whose surroundings reach out of the log are left out. ``silent`` counts
    those after which nothing came. ``v`` is null for an unreadable build.
    """
    user, ts, version = "user_pseudo_id", F.col("event_timestamp"), F.col("app_info.version")
    build = F.when(is_integer_text(version), version.try_cast("bigint"))
    fatal = (F.col("event_name") == "app_exception") & (param_int("fatal") == 1)
    ends = kept.agg((F.min(ts) + reach_us).alias("from"), (F.max(ts) - reach_us).alias("to"))
    crashes = (
        kept.where(fatal)
        .groupBy(user, ts.alias("at"))
        .agg(F.max(build).alias("v"))
        .crossJoin(F.broadcast(ends))
        .where(F.col("at").between(F.col("from"), F.col("to")))
    )
    edges = F.array(*[F.struct(F.lit(k).alias("edge"), (F.col("at") + k * reach_us).alias("ts")) for k in (-1, 0, 1)])
    lookups = crashes.select(user, "at", "v", F.inline(edges))
    nothing = [F.lit(0).cast("bigint").alias("events"), F.lit(0).cast(MONEY_DECIMAL).alias("revenue")]
    moments = (
        kept.select(user, ts.alias("ts"), F.lit(1).cast("bigint").alias("events"), event_revenue().cast(MONEY_DECIMAL).alias("revenue"))
        .unionByName(lookups.select(user, "ts", *nothing))
        .groupBy(user, "ts")
        .agg(F.sum("events").alias("events"), F.sum("revenue").alias("revenue"))
    )
    found = lookups.join(running_totals(moments, user, ["events", "revenue"]), [user, "ts"])

    def total(value, edge, with_own=True):
        at = F.col(f"{value}_so_far") if with_own else F.col(f"{value}_so_far") - F.col(value)
        return F.max(F.when(F.col("edge") == edge, at))

    around = found.groupBy(user, "at", "v").agg(
        *[(total(x, 0, False) - total(x, -1, False)).alias(f"{x}_before") for x in ("events", "revenue")],
        *[(total(x, 1) - total(x, 0)).alias(f"{x}_after") for x in ("events", "revenue")],
    )
    return around.groupBy("v").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count_distinct(user).alias("users"),
        F.sum("events_before").alias("events_before"),
        F.sum("events_after").alias("events_after"),
        F.sum("revenue_before").cast("double").alias("revenue_before"),
        F.sum("revenue_after").cast("double").alias("revenue_after"),
        F.count_if(F.col("events_after") == 0).alias("silent"),
    )
