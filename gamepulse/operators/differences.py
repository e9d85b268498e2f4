"""Which campaigns truly earn more per install, and which differences may be chance.

Resampling installs one by one would repeat the whole table thousands of times. Installs
that earned the same, to a thousandth, are drawn together instead: a campaign is then at most some
ten thousand amounts with their numbers, whatever its size, and one draw of numbers is
one resampled campaign.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.operators.campaigns import install_days

#: Amounts whose logarithms differ by less than this are drawn together, at their mean.
PRECISION = 0.001
DRAWS = 4000
AGE = 7


def first_week_revenue(kept: DataFrame, attrs: DataFrame, device_map: DataFrame, window: DataFrame, age: int = AGE) -> DataFrame:
    """``campaign`` and ``revenue`` at ages 0 to ``age`` of each install that the export covers so long."""
    per = install_days(kept, device_map).where(F.col("age") <= age).groupBy("af_id").agg(F.sum("rev").alias("rev"))
    whole = (F.col("install_date") >= F.col("lo")) & (F.date_add("install_date", age) < F.col("hi"))
    return attrs.crossJoin(F.broadcast(window)).where(whole).join(per, "af_id", "left").select(
        "campaign", F.coalesce(F.col("rev").cast("double"), F.lit(0.0)).alias("revenue")
    )


def campaign_differences(installs: DataFrame, draws: int = DRAWS) -> DataFrame:
    """For every two campaigns the difference of revenue per install, with its 95% interval.

    ``installs`` has ``campaign`` and ``revenue``. Each campaign is drawn anew ``draws`` times, as many
    installs as it has, with replacement; ``lower`` and ``upper`` are the 2.5th and 97.5th
    percentile of the differences. The same installs always give the same interval.
    """

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("amount")
        n, amount = rows["n"].to_numpy(), rows["amount"].to_numpy()
        rng = np.random.default_rng(zlib.crc32(rows["campaign"].iloc[0].encode()))
        step = max(1, (1 << 22) // len(n))
        means = [rng.multinomial(n.sum(), n / n.sum(), min(step, draws - k)) @ amount / n.sum() for k in range(0, draws, step)]
        return pd.DataFrame({"campaign": rows["campaign"].iloc[:1], "means": [np.concatenate(means)]})

    size = F.floor(F.log(F.abs("revenue")) / PRECISION)
    alike = installs.where("campaign is not null").groupBy("campaign", F.signum("revenue"), size).agg(
        F.count(F.lit(1)).alias("n"), F.avg("revenue").alias("amount")
    )
    drawn = alike.select("campaign", "n", "amount").groupBy("campaign").applyInPandas(draw, "campaign string, means array<double>")
    totals = alike.groupBy("campaign").agg(F.sum("n").alias("installs"), (F.sum(F.col("n") * F.col("amount")) / F.sum("n")).alias("mean"))
    each = drawn.join(totals, "campaign")
    a, b = (each.select(*[F.col(c).alias(f"{c}_{side}") for c in each.columns]) for side in "ab")
    differences = F.sort_array(F.zip_with("means_a", "means_b", lambda x, y: x - y))
    return a.join(b, F.col("campaign_a") < F.col("campaign_b")).withColumn("differences", differences).select(
        "campaign_a", "campaign_b", "installs_a", "installs_b",
        (F.col("mean_a") - F.col("mean_b")).alias("difference"),
        F.get("differences", F.lit(int(draws * 0.025))).alias("lower"),
        F.get("differences", F.lit(draws - 1 - int(draws * 0.025))).alias("upper"),
    )
