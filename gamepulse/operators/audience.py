"""Weekly and monthly users of any country and build, from stored summaries instead of events.

A summary is a theta sketch: up to some ten thousand hashes of users, from which the number
of users is estimated. Sketches can be united and intersected, so one for each day, country and
build answers for every range of days and every wider group. Up to that many users are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.metrics import event_date_as_date, is_integer_text

#: A sketch keeps 2 ** LOG_SIZE hashes, for a standard error of about 0.8%.
LOG_SIZE = 14
WEEK, MONTH = 7, 28


def audience_summaries(events: DataFrame, log_size: int = LOG_SIZE) -> DataFrame:
    """The store: ``day``, ``country``, build ``v`` (null if unreadable) and ``users``, a sketch without ids."""
    version = F.col("app_info.version")
    return events.groupBy(
        event_date_as_date().alias("day"),
        F.coalesce("geo.country", F.lit("(not set)")).alias("country"),
        F.when(is_integer_text(version), version.try_cast("bigint")).alias("v"),
    ).agg(F.theta_sketch_agg("user_pseudo_id", log_size).alias("users"))


def audience_overlap(store: DataFrame, log_size: int = LOG_SIZE) -> DataFrame:
    """Per event day, country and build, each a value or null for all: users of the last 7 and 28
    days, and those of this week who were there the week before (``returning``).

    ``store`` holds the rows of :func:`audience_summaries`. Unreadable builds count
    where ``v`` is null only.
    """
    every = F.lit(None)
    groups = F.array(*[
        F.struct(c.cast("string").alias("country"), v.cast("bigint").alias("v"), F.lit(by_build).alias("by_build"))
        for c in (F.col("country"), every) for v, by_build in ((F.col("v"), True), (every, False))
    ])
    daily = (
        store.select("day", "users", F.inline(groups))
        .where("v is not null or not by_build")
        .groupBy("day", "country", "v")
        .agg(F.theta_union_agg("users", log_size).alias("users"))
    )
    # A day's users belong to the 28 days from then on.
    reached = daily.withColumn("d", F.explode(F.sequence("day", F.date_add("day", MONTH - 1))))
    age = F.datediff("d", "day")
    united = reached.join(store.select(F.col("day").alias("d")).distinct(), "d").groupBy("d", "country", "v").agg(
        F.theta_union_agg(F.when(age < WEEK, F.col("users")), log_size).alias("week"),
        F.theta_union_agg(F.when(age.between(WEEK, 2 * WEEK - 1), F.col("users")), log_size).alias("week_before"),
        F.theta_union_agg("users", log_size).alias("month"),
    )

    def size(sketch):
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")

    return united.select(
        "d", "country", "v", size("week").alias("users_7"), size("month").alias("users_28"),
        size(F.theta_intersection("week", "week_before")).alias("returning"),
    )
