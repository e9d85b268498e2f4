"""How long players stay: survival curves that count players still active fairly.

Players are reduced to counts per campaign and number of days before anything else, so all
curves and tests are worked out on a table of a few rows per campaign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def player_times(matched: DataFrame, first_day: DataFrame) -> DataFrame:
    """Campaign, days from install to the last activity (0 at least) and whether the player left.

    Only installs from the first shard day on (``first_day``, one row ``lo``): what earlier
    players did at first is not in the export, and those who left before it are missing.
    """
    active = F.timestamp_micros("last_activity_ts").cast("date")
    return matched.crossJoin(F.broadcast(first_day)).where(F.col("install_date") >= F.col("lo")).select(
        "campaign", F.greatest(F.datediff(active, "install_date"), F.lit(0)).alias("time"), F.col("inactive").alias("left")
    )


def time_to_churn(players: DataFrame) -> DataFrame:
    """Kaplan-Meier curves per campaign, and for all players where ``campaign`` is null.

    ``players`` has ``campaign``, ``time`` in days and ``left``: false for players who were
    still there when last seen. Per day from 0 to the longest time: players ``at_risk``, those
    ``lost`` that day and the share that survives it. ``logrank`` tests whether the
    campaign's players leave like all others (chi-square, one degree of freedom).
    """
    counts = players.groupBy("campaign", "time").agg(F.count(F.lit(1)).alias("n"), F.count_if("left").alias("lost"))
    both = counts.unionByName(
        counts.groupBy("time").agg(F.sum("n").alias("n"), F.sum("lost").alias("lost")).withColumn("campaign", F.lit(None).cast("string"))
    ).withColumn("all", F.col("campaign").isNull())
    days = both.groupBy("campaign", "all").agg(F.explode(F.sequence(F.lit(0), F.max("time"))).alias("day"))
    group = Window.partitionBy("campaign", "all").orderBy("day")
    gone = F.coalesce(F.sum("n").over(group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    curves = (
        days.join(
            both.select(F.col("campaign").alias("_c"), F.col("time").alias("_t"), "n", F.col("lost").alias("_l")),
            F.col("campaign").eqNullSafe(F.col("_c")) & (F.col("day") == F.col("_t")),
            "left",
        )
        .select("campaign", "all", "day", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("_l", F.lit(0)).alias("lost"))
        .withColumn("at_risk", F.sum("n").over(Window.partitionBy("campaign", "all")) - gone)
        .withColumn("survival", F.product(1 - F.col("lost") / F.col("at_risk")).over(group.rowsBetween(Window.unboundedPreceding, 0)))
    )
    # Each day the campaign's losses are held against its share of all losses.
    total = curves.where("all").select("day", F.col("at_risk").cast("double").alias("n_all"), F.col("lost").cast("double").alias("d_all"))
    share = F.col("at_risk") / F.col("n_all")
    spread = F.when(F.col("n_all") > 1, F.col("d_all") * share * (1 - share) * (F.col("n_all") - F.col("d_all")) / (F.col("n_all") - 1)).otherwise(0.0)
    test = (
        curves.where("not all")
        .join(total, "day")
        .groupBy("campaign")
        .agg(F.sum(F.col("lost") - F.col("d_all") * share).alias("more"), F.sum(spread).alias("variance"))
        .select("campaign", F.when(F.col("variance") > 0, F.col("more") ** 2 / F.col("variance")).alias("logrank"))
    )
    return curves.join(test, "campaign", "left").select(
        "campaign", "day", F.col("at_risk").cast("bigint").alias("at_risk"), F.col("lost").cast("bigint").alias("lost"), "survival", "logrank"
    )
