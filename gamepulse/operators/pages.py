"""Whole dashboard pages as one table each: every figure for every choice of filters.

A page shows its numbers at once when a reader picks a country or campaign, so it is
stored with a row for each choice, where null stands for "all". Installs are counted per
combination of values first; the choices are then added up from those few rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.metrics import pct1
from gamepulse.operators.campaigns import RETENTION_DAYS, install_purchases, per_install_purchases, with_wilson
from gamepulse.operators.churn_reports import NO_CUSTOM_EVENT, at_least_curve, playtime_bin, playtime_label
from gamepulse.operators.topk import first_k_per_group

# Country of installs whose first event has none; null means all countries.
NOT_SET = "(not set)"

# Numbered purchases whose mean value the purchase page shows.
LADDER_STEPS = (1, 2, 3)


def _for_every_choice(cells: DataFrame, filters: list[str], *fixed: str):
    """Groups ``cells`` by ``fixed`` and each subset of ``filters``; the others are null."""
    subsets = [c for n in range(len(filters) + 1) for c in combinations(filters, n)]
    sets = [[F.col(c) for c in (*subset, *fixed)] for subset in subsets]
    return cells.groupingSets(sets, *[F.col(c) for c in (*filters, *fixed)])


def _named_country(attrs: DataFrame) -> DataFrame:
    return attrs.withColumn("country", F.coalesce("country", F.lit(NOT_SET)))


def retention_page(attrs: DataFrame, activity: DataFrame, window: DataFrame, days=RETENTION_DAYS) -> DataFrame:
    """Retention with its Wilson interval for every choice of install date, country and
    campaign, and each day in ``days``. Counts installs from the export's first day on that
    are old enough for the day."""
    keys = ["install_date", "country", "campaign"]
    installs = _named_country(attrs)
    active = (
        activity.where(F.col("age").isin(*days))
        .join(installs, "af_id")
        .groupBy(*keys, F.col("age").alias("day"))
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    cells = (
        installs.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"))
        .crossJoin(F.broadcast(window))
        .where(F.col("install_date") >= F.col("lo"))
        .withColumn("day", F.explode(F.array(*[F.lit(n) for n in days])))
        .where(F.date_add("install_date", F.col("day")) < F.col("hi"))
        .join(active, [*keys, "day"], "left")
    )
    page = _for_every_choice(cells, keys, "day").agg(
        F.sum("size").alias("size"), F.coalesce(F.sum("retained"), F.lit(0)).alias("retained")
    )
    return with_wilson(page.select(*keys, "day", "size", "retained"))


def purchase_page(kept: DataFrame, attrs: DataFrame, device_map: DataFrame) -> DataFrame:
    """Buyers, revenue, their ratios and the mean value of the first purchases for every
    choice of country and campaign. Ratios on a zero base are null; nothing is rounded."""
    keys = ["country", "campaign"]
    installs = _named_country(attrs)
    totals = (
        installs.join(per_install_purchases(kept, device_map), "af_id", "left")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("installs"), F.count_if(F.col("buys") >= 1).alias("payers"),
            F.count_if(F.col("buys") >= 2).alias("repeat_payers"), F.sum("usd").alias("usd"),
        )
    )
    value = F.col("event_value_in_usd")
    purchases = install_purchases(kept, device_map).select("af_id", "event_timestamp", "event_value_in_usd")
    order = [F.asc("event_timestamp"), F.asc_nulls_last("event_value_in_usd")]
    step = {n: F.when(F.col("n") == n, value.cast("decimal(28,10)")) for n in LADDER_STEPS}
    ladder = (
        first_k_per_group(purchases, ["af_id"], order, max(LADDER_STEPS))
        .join(installs.select("af_id", *keys), "af_id")
        .groupBy(*keys)
        .agg(
            *[F.sum(c).alias(f"sum_{n}") for n, c in step.items()],
            *[F.count(c).alias(f"count_{n}") for n, c in step.items()],
        )
    )
    added = ["installs", "payers", "repeat_payers", "usd", *[f"{x}_{n}" for n in LADDER_STEPS for x in ("sum", "count")]]
    page = _for_every_choice(totals.join(ladder, keys, "left"), keys).agg(*[F.sum(c).alias(c) for c in added])
    revenue = F.coalesce(F.col("usd").cast("double"), F.lit(0.0))
    payers = F.nullif(F.col("payers"), F.lit(0))
    return page.where(F.col("installs") > 0).select(
        *keys, "installs", "payers", "repeat_payers",
        revenue.alias("revenue"),
        (revenue / F.col("installs")).alias("arpu"),
        (revenue / payers).alias("arppu"),
        (F.lit(100.0) * F.col("payers") / F.col("installs")).alias("conversion_pct"),
        (F.lit(100.0) * F.col("repeat_payers") / payers).alias("second_purchase_pct"),
        *[
            (F.col(f"sum_{n}").cast("double") / F.nullif(F.col(f"count_{n}"), F.lit(0))).alias(f"avg_{n}")
            for n in LADDER_STEPS
        ],
    )


def churn_page(players: DataFrame) -> DataFrame:
    """The churn panels of every campaign, and of all players with campaign null: playtime
    and last event of inactive players, levels and quests of all. No player rows."""
    both = players.withColumn("campaign", F.explode(F.array("campaign", F.lit(None).cast("string"))))
    sizes = both.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if("inactive").alias("_inactive"),
        F.count_if(F.col("main_quest_claims") >= 1).alias("_quest_1"),
    )

    def panel(rows: DataFrame, name: str, label: F.Column, base: str) -> DataFrame:
        same = rows["campaign"].eqNullSafe(sizes["campaign"])
        return rows.join(sizes, same).select(
            rows["campaign"], F.lit(name).alias("panel"), label.alias("label"),
            F.col("users").cast("bigint").alias("users"), pct1(F.col("users"), F.col(base)).alias("pct"),
        )

    def inactive_by(value: F.Column) -> DataFrame:
        return both.where("inactive").groupBy("campaign", value.alias("value")).agg(F.count(F.lit(1)).alias("users"))

    event = F.coalesce("last_custom_event", F.lit(NO_CUSTOM_EVENT))
    levels = at_least_curve(both, "max_level", "value", ("campaign",))
    quests = at_least_curve(both, "main_quest_claims", "value", ("campaign",))
    value = F.col("value")
    return (
        panel(inactive_by(playtime_bin()), "playtime", playtime_label(value), "_inactive")
        .unionByName(panel(levels, "level", value.cast("string"), "_all"))
        .unionByName(panel(quests, "quest", value.cast("string"), "_quest_1"))
        .unionByName(panel(inactive_by(event), "last_event", value, "_inactive"))
    )


def campaign_page(days: DataFrame, attrs: DataFrame, window: DataFrame, ages: int = 21) -> DataFrame:
    """Lifetime value and retention for every choice of install date and campaign, day by day.

    ``days`` has each install's revenue per age at which it was active. Installs from the export's first day on
    count for the days that lie before its last; nothing is rounded."""
    keys = ["install_date", "campaign"]
    active = days.groupBy(*keys, F.col("age").alias("day")).agg(F.sum("rev").alias("rev"), F.count(F.lit(1)).alias("retained"))
    so_far = Window.partitionBy(*keys).orderBy("day")
    cells = (
        attrs.groupBy(*keys).agg(F.count(F.lit(1)).alias("installs"))
        .crossJoin(F.broadcast(window))
        .where(F.col("install_date") >= F.col("lo"))
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(ages - 1))))
        .where(F.date_add("install_date", F.col("day")) < F.col("hi"))
        .join(active, [*keys, "day"], "left")
        .withColumn("revenue", F.coalesce(F.sum("rev").over(so_far), F.lit(0)))
    )
    page = _for_every_choice(cells, keys, "day").agg(
        F.sum("installs").alias("installs"), F.sum("revenue").cast("double").alias("revenue"), F.coalesce(F.sum("retained"), F.lit(0)).alias("retained")
    )
    return page.select(
        *keys, "day", "installs", "revenue", (F.col("revenue") / F.col("installs")).alias("ltv"), "retained",
        (F.lit(100.0) * F.col("retained") / F.col("installs")).alias("retention_pct"),
    )
