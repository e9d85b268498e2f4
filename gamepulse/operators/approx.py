"""Approximate reports for dashboards at scale.

Distinct users use HyperLogLog++ sketches (``approx_count_distinct``), which
merge map-side into fixed-size registers, so a day's estimate costs a few
kilobytes of shuffle however many rows a device sends. Quantiles use
``percentile_approx``, a mergeable rank sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.metrics import event_date_as_date, event_revenue, is_integer_text, round_half_up, sum_exact

# Target relative standard deviation of the distinct-count sketches: well
# inside a 5% error bound at three standard deviations.
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile sketch: rank error at most 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_users(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users per shard day."""
    return (
        events.select(event_date_as_date().alias("d"), "user_pseudo_id")
        .groupBy("d")
        .agg(F.approx_count_distinct("user_pseudo_id", rsd).alias("dau_approx"))
        .orderBy("d")
    )


def approx_dau_by_version(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users per day and integer build."""
    version = F.col("app_info.version")
    return (
        events.where(is_integer_text(version))
        .select(event_date_as_date().alias("d"), version.try_cast("bigint").alias("v"), "user_pseudo_id")
        .where(F.col("v").isNotNull())
        .groupBy("d", "v")
        .agg(F.approx_count_distinct("user_pseudo_id", rsd).alias("users_approx"))
        .orderBy("d", "v")
    )


def approx_playtime_quantiles(players: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per campaign: players and approximate playtime quartiles and p90."""
    qs = F.percentile_approx("playtime_seconds", [0.25, 0.5, 0.75, 0.9], accuracy)
    return players.groupBy("campaign").agg(F.count(F.lit(1)).alias("players"), qs.alias("_q")).select(
        "campaign",
        "players",
        *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))],
    )


def approx_top_countries(events: DataFrame, k: int = 12, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Countries ranked by estimated distinct users, with exact revenue."""
    return (
        events.select(F.col("geo.country").alias("country"), "user_pseudo_id", event_revenue().alias("_rev"))
        .groupBy("country")
        .agg(
            F.approx_count_distinct("user_pseudo_id", rsd).alias("users_approx"),
            round_half_up(sum_exact(F.col("_rev")), 2).alias("rev"),
        )
        .orderBy(F.desc("users_approx"), F.asc_nulls_last("country"))
        .limit(k)
    )
