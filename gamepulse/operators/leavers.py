"""Where and after what players leave: levels without a way past, and event paths of the last day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.metrics import is_custom_event
from gamepulse.functions.params import param_int
from gamepulse.operators.kpi import LEVEL_EVENTS
from gamepulse.sources.events import MICROS_PER_DAY


def level_walls(kept: DataFrame, activity: DataFrame, lo: int = 1, hi: int = 60) -> DataFrame:
    """Per level: players, winners, their mean losses before the first win, and players stuck there.

    ``kept`` is the clock-skew-filtered event log and ``activity`` tells per device whether it
    is ``inactive``. A player is stuck where the last level event was, if that level was never
    won and the player has left: at one level at most.
    """
    name, keys = F.col("event_name"), ["user_pseudo_id", "lvl"]
    # Repeated rows and a device's many tries come down to one row a moment first.
    tries = (
        kept.where(name.isin(*LEVEL_EVENTS))
        .select("user_pseudo_id", param_int("level").alias("lvl"), F.col("event_timestamp").alias("ts"), name)
        .where(F.col("lvl").between(lo, hi))
        .groupBy(*keys, "ts")
        .agg(F.max(name == "level_win").alias("won"), F.count_if(name == "level_lose").alias("losses"))
    )
    levels = tries.groupBy(*keys).agg(F.max("ts").alias("last"), F.min(F.when(F.col("won"), F.col("ts"))).alias("first_win"))
    losses = (
        tries.where("losses > 0")
        .join(levels.where("first_win is not null").select(*keys, "first_win"), keys)
        .where(F.col("ts") < F.col("first_win"))
        .groupBy(*keys)
        .agg(F.sum("losses").alias("losses"))
    )
    final = levels.groupBy("user_pseudo_id").agg(F.max(F.struct("last", "lvl")).getField("lvl").alias("final"))
    left = activity.where("inactive").select("user_pseudo_id", F.lit(True).alias("left"))
    players = levels.join(losses, keys, "left").join(final, "user_pseudo_id").join(left, "user_pseudo_id", "left")
    won = F.col("first_win").isNotNull()
    return (
        players.groupBy("lvl")
        .agg(
            F.count(F.lit(1)).alias("players"),
            F.count_if(won).alias("winners"),
            F.avg(F.when(won, F.coalesce("losses", F.lit(0)))).alias("avg_losses"),
            F.count_if(F.col("left") & ~won & (F.col("final") == F.col("lvl"))).alias("stuck"),
        )
        .withColumn("stuck_pct", F.lit(100.0) * F.col("stuck") / F.col("players"))
    )


def paths_before_churn(kept: DataFrame, activity: DataFrame, longest: int = 3, least_pct: float = 1.0) -> DataFrame:
    """Event paths of the last day, by how much more of those who left had them than of those who stay.

    A path is up to ``longest`` game-specific events that follow each other directly in the 24 hours
    before a device's latest one. ``kept`` and ``activity`` are as in :func:`level_walls`. Paths
    of less than ``least_pct`` percent of both groups are left out; ``lift`` is null if no one who stays has the path.
    """
    rows = kept.where(is_custom_event()).select("user_pseudo_id", F.col("event_timestamp").alias("ts"), "event_name")
    devices = (
        rows.groupBy("user_pseudo_id")
        .agg(F.max("ts").alias("last"))
        .join(activity.select("user_pseudo_id", F.coalesce("inactive", F.lit(False)).alias("left")), "user_pseudo_id")
    )
    last_day = rows.join(devices, "user_pseudo_id").where(F.col("ts") >= F.col("last") - MICROS_PER_DAY).select(
        "user_pseudo_id", "left", "ts", "event_name"
    )
    in_order = Window.partitionBy("user_pseudo_id").orderBy("ts", "event_name")
    ahead = [F.col("event_name"), *[F.lead("event_name", k).over(in_order) for k in range(1, longest)]]
    paths = F.array(*[F.when(ahead[n - 1].isNotNull(), F.array(*ahead[:n])) for n in range(1, longest + 1)])
    held = (
        last_day.distinct()
        .select("user_pseudo_id", "left", paths.alias("paths"))
        .select("user_pseudo_id", "left", F.explode("paths").alias("path"))
        .where("path is not null")
        .distinct()
        .groupBy("path")
        .agg(F.count_if("left").alias("leavers"), F.count_if(~F.col("left")).alias("stayers"))
    )
    sizes = devices.agg(F.count_if("left").alias("all_left"), F.count_if(~F.col("left")).alias("all_stay"))

    def pct(part, whole):
        return F.coalesce(F.lit(100.0) * F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))

    return (
        held.crossJoin(F.broadcast(sizes))
        .withColumns({"leaver_pct": pct("leavers", "all_left"), "stayer_pct": pct("stayers", "all_stay")})
        .where(F.greatest("leaver_pct", "stayer_pct") >= least_pct)
        .select("path", "leavers", "stayers", "leaver_pct", "stayer_pct", (F.col("leaver_pct") / F.nullif(F.col("stayer_pct"), F.lit(0.0))).alias("lift"))
    )
