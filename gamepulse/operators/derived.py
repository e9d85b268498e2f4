"""Metrics derived from the KPI reports: totals, headline days, rates, grids.

Inputs are the small report tables (one row per day, cohort, level ...),
so these operators never touch the event log themselves. Zero-filled grids
attach the list of series to each day through a one-row aggregate and
explode it, so only output cells are ever produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.metrics import MONEY_DECIMAL
from gamepulse.operators.retention import RETENTION_DAYS


def _exact_sum(col: str) -> F.Column:
    return F.sum(F.col(col).cast(MONEY_DECIMAL)).cast("double")


def kpi_totals(daily: DataFrame) -> DataFrame:
    """Whole-window installs (sum of daily new users) and revenue totals, as
    sums of the already rounded daily values."""
    return daily.agg(
        F.coalesce(F.sum("new_users"), F.lit(0)).cast("bigint").alias("installs"),
        _exact_sum("iap_rev").alias("iap_rev"),
        _exact_sum("iaa_rev").alias("iaa_rev"),
        F.sum(F.col("iap_rev").cast(MONEY_DECIMAL) + F.col("iaa_rev").cast(MONEY_DECIMAL))
        .cast("double")
        .alias("total_rev"),
    )


def _arpdau() -> F.Column:
    rev = F.col("iap_rev").cast(MONEY_DECIMAL) + F.col("iaa_rev").cast(MONEY_DECIMAL)
    return rev.cast("double") / F.col("dau")


def daily_arpdau(daily: DataFrame) -> DataFrame:
    """``(iap_rev + iaa_rev) / dau`` per day from the rounded daily values."""
    return daily.select("d", F.when(F.col("dau") > 0, _arpdau()).alias("arpdau")).orderBy("d")


def headline_days(daily: DataFrame) -> DataFrame:
    """Peak DAU day (earliest on ties; may be the partial last day) and the
    last full day, the second-latest present, with its DAU and ARPDAU."""
    peak = daily.agg(
        F.min_by("d", F.struct(-F.col("dau"), F.col("d"))).alias("peak_day"),
        F.max("dau").alias("peak_dau"),
    )
    latest = daily.agg(F.max("d").alias("_hi"))
    last_full = (
        daily.crossJoin(F.broadcast(latest))
        .where(F.col("d") < F.col("_hi"))
        .agg(F.max_by(F.struct("d", "dau", _arpdau().alias("arpdau")), "d").alias("_f"))
    )
    return peak.crossJoin(last_full).select(
        "peak_day",
        "peak_dau",
        F.col("_f.d").alias("last_full_day"),
        F.col("_f.dau").alias("last_full_dau"),
        F.col("_f.arpdau").alias("last_full_arpdau"),
    )


def _unpivot_retention(retention: DataFrame, last: DataFrame, days) -> DataFrame:
    cells = F.explode(
        F.array(*[F.struct(F.lit(n).alias("day"), F.col(f"d{n}").alias("pct")) for n in days])
    )
    return retention.crossJoin(F.broadcast(last)).select(
        "cohort", "size", F.datediff("last", "cohort").alias("age"), cells.alias("c")
    ).select("cohort", "size", "age", "c.day", "c.pct")


def mature_retention(retention: DataFrame, last: DataFrame, min_size: int = 50, days=RETENTION_DAYS) -> DataFrame:
    """Size-weighted day-N retention over cohorts older than N days (strict)
    with at least ``min_size`` users, from the rounded cohort percentages;
    0 when no cohort qualifies. ``last`` is a one-row frame with column ``last``."""
    cells = _unpivot_retention(retention, last, days)
    ok = (F.col("age") > F.col("day")) & (F.col("size") >= min_size)
    weighted = F.sum(F.when(ok, F.col("size") * F.col("pct").cast("decimal(20,1)")))
    weight = F.sum(F.when(ok, F.col("size")))
    per_day = cells.groupBy("day").agg(weighted.alias("_w"), weight.alias("_n"))
    spine = last.select(F.explode(F.array(*[F.lit(n) for n in days])).alias("day"))
    return (
        spine.join(per_day, "day", "left")
        .select(
            F.col("day").cast("int").alias("day"),
            F.coalesce(
                F.when(F.col("_n") > 0, F.col("_w").cast("double") / F.col("_n")), F.lit(0.0)
            ).alias("pct"),
        )
        .orderBy("day")
    )


def retention_matrix(retention: DataFrame, last: DataFrame, min_size: int = 50, days=RETENTION_DAYS) -> DataFrame:
    """Cohorts with at least ``min_size`` users; a cell is blank (null) unless
    the cohort is more than N days old."""
    age = F.datediff("last", "cohort")
    return (
        retention.where(F.col("size") >= min_size)
        .crossJoin(F.broadcast(last))
        .select(
            "cohort",
            "size",
            *[F.when(age > n, F.col(f"d{n}")).alias(f"d{n}") for n in days],
        )
        .orderBy("cohort")
    )


def fold_minor_versions(dau_version: DataFrame, daily: DataFrame, threshold: int = 500) -> DataFrame:
    """Daily users per major build (over ``threshold`` user-days in total,
    labelled ``v<n>``); minor builds sum into ``older``. Zero-filled over the
    days of the daily report."""
    totals = dau_version.groupBy("v").agg(F.sum("users").alias("_total"))
    labelled = dau_version.join(totals, "v").select(
        "d",
        F.when(F.col("_total") > threshold, F.concat(F.lit("v"), F.col("v").cast("string")))
        .otherwise(F.lit("older"))
        .alias("label"),
        "users",
    )
    cells = labelled.groupBy("d", "label").agg(F.sum("users").alias("users"))
    labels = totals.agg(
        F.array_union(
            F.array(F.lit("older")),
            F.coalesce(
                F.collect_set(
                    F.when(F.col("_total") > threshold, F.concat(F.lit("v"), F.col("v").cast("string")))
                ),
                F.array().cast("array<string>"),
            ),
        ).alias("_labels")
    )
    grid = daily.select("d").crossJoin(F.broadcast(labels)).select(
        "d", F.explode("_labels").alias("label")
    )
    return (
        grid.join(cells, ["d", "label"], "left")
        .select("d", "label", F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"))
        .orderBy("d", "label")
    )


def retention_curve_pct(curve: DataFrame, max_day: int = 14) -> DataFrame:
    """``100 * active / max(eligible, 1)`` for offsets 0..max_day."""
    return (
        curve.where(F.col("dd") <= max_day)
        .select("dd", (F.lit(100.0) * F.col("active") / F.greatest(F.col("eligible"), F.lit(1))).alias("pct"))
        .orderBy("dd")
    )


def ad_fill_rate(funnel: DataFrame, types=("inter", "rewarded")) -> DataFrame:
    """Requests, fills, shows and fill percent for each funnel day and each
    of ``types``; missing cells are 0 and the percent is null without requests."""
    grid = funnel.select("d").distinct().select(
        "d", F.explode(F.array(*[F.lit(t) for t in types])).alias("ad_type")
    )
    counts = ["requests", "fills", "shows"]
    filled = grid.join(funnel, ["d", "ad_type"], "left").select(
        "d", "ad_type", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )
    return filled.withColumn(
        "fill_pct",
        F.when(F.col("requests") > 0, F.lit(100.0) * F.col("fills") / F.col("requests")),
    ).orderBy("d", "ad_type")


def placement_ecpm(placements: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` placements by revenue (ties by name; null revenue last) with
    ``1000 * rev / imps``."""
    top = placements.orderBy(F.desc_nulls_last("rev"), F.asc("pl")).limit(k)
    return top.select(
        "pl", "imps", "rev", (F.lit(1000.0) * F.col("rev") / F.col("imps")).alias("ecpm")
    )


def product_labels(products: DataFrame, prefix: str) -> DataFrame:
    """Adds ``label``: the product id with the first occurrence of ``prefix``
    removed (case-sensitive, anywhere); rows are not regrouped."""
    at = F.instr(F.col("product"), prefix)
    label = F.when(
        at > 0, F.overlay(F.col("product"), F.lit(""), at, F.lit(len(prefix)))
    ).otherwise(F.col("product"))
    return products.select("product", label.alias("label"), "buys", "buyers", "rev")


def level_loss_rate(levels: DataFrame, min_level: int = 2) -> DataFrame:
    """Per level from ``min_level``: attempts and ``100 * losses / attempts``,
    0 when there were no attempts."""
    attempts = F.col("wins") + F.col("losses")
    return (
        levels.where(F.col("lvl") >= min_level)
        .select(
            "lvl",
            "starters",
            attempts.alias("attempts"),
            F.when(attempts > 0, F.lit(100.0) * F.col("losses") / attempts)
            .otherwise(F.lit(0.0))
            .alias("loss_pct"),
        )
        .orderBy("lvl")
    )


def revenue_per_1k_users(geo: DataFrame) -> DataFrame:
    """``1000 * rev / users`` per country of the top-countries report."""
    return geo.select(
        "country", "users", "rev", (F.lit(1000.0) * F.col("rev") / F.col("users")).alias("rev_per_1k")
    )


# --- DuckDB statements ------------------------------------------------------

from gamepulse.operators import kpi as _kpi

_DAILY = f"daily AS ({_kpi.DAILY_KPIS_SQL})"

KPI_TOTALS_SQL = f"""
WITH {_DAILY}
SELECT CAST(coalesce(sum(new_users), 0) AS BIGINT) AS installs,
  CAST(sum(CAST(iap_rev AS DECIMAL(28,10))) AS DOUBLE) AS iap_rev,
  CAST(sum(CAST(iaa_rev AS DECIMAL(28,10))) AS DOUBLE) AS iaa_rev,
  CAST(sum(CAST(iap_rev AS DECIMAL(28,10)) + CAST(iaa_rev AS DECIMAL(28,10))) AS DOUBLE) AS total_rev
FROM daily
"""

DAILY_ARPDAU_SQL = f"""
WITH {_DAILY}
SELECT d, CAST(CAST(iap_rev AS DECIMAL(28,10)) + CAST(iaa_rev AS DECIMAL(28,10)) AS DOUBLE) / dau AS arpdau
FROM daily ORDER BY d
"""

HEADLINE_DAYS_SQL = f"""
WITH {_DAILY},
peak AS (SELECT d AS peak_day, dau AS peak_dau FROM daily ORDER BY dau DESC, d LIMIT 1),
full_day AS (SELECT d, dau, CAST(CAST(iap_rev AS DECIMAL(28,10)) + CAST(iaa_rev AS DECIMAL(28,10)) AS DOUBLE) / dau AS arpdau
  FROM daily WHERE d < (SELECT max(d) FROM daily) ORDER BY d DESC LIMIT 1)
SELECT peak_day, peak_dau, full_day.d AS last_full_day, full_day.dau AS last_full_dau,
  full_day.arpdau AS last_full_arpdau
FROM peak LEFT JOIN full_day ON true
"""

FOLD_MINOR_VERSIONS_SQL = f"""
WITH {_DAILY}, dv AS ({_kpi.DAU_BY_VERSION_SQL}),
tot AS (SELECT v, sum(users) AS total FROM dv GROUP BY v),
lab AS (SELECT 'older' AS label UNION SELECT 'v' || CAST(v AS VARCHAR) FROM tot WHERE total > 500),
cell AS (SELECT dv.d, CASE WHEN tot.total > 500 THEN 'v' || CAST(dv.v AS VARCHAR) ELSE 'older' END AS label,
    sum(dv.users) AS users FROM dv JOIN tot USING (v) GROUP BY 1, 2)
SELECT daily.d, lab.label, CAST(coalesce(cell.users, 0) AS BIGINT) AS users
FROM daily CROSS JOIN lab LEFT JOIN cell ON cell.d = daily.d AND cell.label = lab.label
ORDER BY 1, 2
"""

PLACEMENT_ECPM_SQL = f"""
WITH p AS ({_kpi.AD_REVENUE_BY_PLACEMENT_SQL})
SELECT pl, imps, rev, 1000.0 * rev / imps AS ecpm FROM p ORDER BY rev DESC NULLS LAST, pl LIMIT 10
"""

PRODUCT_PREFIX = "app.hollowkeep.sku."

PRODUCT_LABELS_SQL = f"""
WITH p AS ({_kpi.IAP_BY_PRODUCT_SQL})
SELECT product,
  CASE WHEN strpos(product, '{PRODUCT_PREFIX}') > 0
    THEN substr(product, 1, strpos(product, '{PRODUCT_PREFIX}') - 1)
      || substr(product, strpos(product, '{PRODUCT_PREFIX}') + {len(PRODUCT_PREFIX)})
    ELSE product END AS label,
  buys, buyers, rev
FROM p
"""

REVENUE_PER_1K_USERS_SQL = f"""
WITH g AS ({_kpi.TOP_COUNTRIES_SQL})
SELECT country, users, rev, 1000.0 * rev / users AS rev_per_1k FROM g
"""
