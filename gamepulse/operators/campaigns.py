"""Campaign reports: installs linked to their devices' events.

A device belongs to an install when its latest attribution id, trimmed,
equals the install's id. Events are reduced before they meet the install
table: activity and revenue to one row per device and day, purchases to the
purchase rows only, so each join shuffles compact inputs and a hot device
cannot overload one task. Maturity is strict: an install counts for day N
only when ``install_date + N`` is before the last shard day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.metrics import (
    MONEY_DECIMAL,
    event_date_as_date,
    event_revenue,
    pct1,
    strip_unicode,
    wilson_bounds,
)
from gamepulse.functions.params import param_str, user_property_str
from gamepulse.operators.topk import first_k_per_group

LTV_DAYS = (0, 1, 3, 7, 14)
CURVE_DAYS = tuple(range(21))
RETENTION_DAYS = (1, 3, 7, 14)


def device_links(kept: DataFrame) -> DataFrame:
    """Per device: its trimmed latest attribution id and its earliest event as
    a ``(ts, country is null, country)`` struct."""
    aid = user_property_str("appsflyer_id")
    ts = F.col("event_timestamp")
    country = F.col("geo.country")
    return kept.groupBy("user_pseudo_id").agg(
        F.max(F.when(aid.isNotNull(), F.struct(ts.alias("ts"), aid.alias("v")))).getField("v").alias("_aid"),
        F.min(F.struct(ts.alias("ts"), country.isNull().alias("nul"), country.alias("country"))).alias("_first"),
    ).where(F.col("_aid").isNotNull()).select(
        "user_pseudo_id", strip_unicode(F.col("_aid")).alias("af_id"), "_first"
    )


def install_links(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(attributes, device map)`` of the matched installs, from the devices of
    ``device_links`` joined with their installs.

    Attributes: one row per install with at least one linked device, with
    campaign, install date, country of the earliest event over its devices
    (ties to the smaller country, null last) and the number of devices.
    Device map: ``user_pseudo_id`` to the attributes of its install.
    """
    attrs = links.groupBy("af_id", "install_date", "campaign").agg(
        F.count(F.lit(1)).alias("devices"), F.min("_first").alias("_first")
    ).select(
        "af_id",
        "install_date",
        "campaign",
        F.col("_first.country").alias("country"),
        F.col("devices").cast("bigint").alias("devices"),
    )
    device_map = links.select("user_pseudo_id", "af_id").join(attrs, "af_id")
    return attrs, device_map


def _device_days(kept: DataFrame) -> DataFrame:
    """Per device and shard day: exact revenue of the day."""
    return (
        kept.select("user_pseudo_id", event_date_as_date().alias("day"), event_revenue().alias("_r"))
        .groupBy("user_pseudo_id", "day")
        .agg(F.sum(F.col("_r").cast(MONEY_DECIMAL)).alias("rev"))
    )


def install_days(kept: DataFrame, device_map: DataFrame) -> DataFrame:
    """Per install and age >= 0 on which a linked device sent an event: the
    exact revenue of that age, plus campaign, install date and country."""
    age = F.datediff("day", "install_date")
    return (
        _device_days(kept)
        .join(device_map, "user_pseudo_id")
        .select("af_id", "campaign", "install_date", "country", age.alias("age"), "rev")
        .where(F.col("age") >= 0)
        .groupBy("af_id", "campaign", "install_date", "country", "age")
        .agg(F.sum("rev").alias("rev"))
    )


def install_activity_days(kept: DataFrame, device_map: DataFrame) -> DataFrame:
    """Distinct ``(af_id, age)`` with age >= 0 days since install."""
    return install_days(kept, device_map).select("af_id", F.col("age").cast("int").alias("age"))


def _mature(hi: F.Column) -> F.Column:
    """The install is old enough for horizon ``day``: strictly before ``hi``."""
    return F.date_add(F.col("install_date"), F.col("day")) < hi


def _with_horizons(attrs: DataFrame, last: DataFrame, days) -> DataFrame:
    """Installs times horizons, kept where the install is mature for the day."""
    return (
        attrs.crossJoin(F.broadcast(last))
        .select("*", F.explode(F.array(*[F.lit(n) for n in days])).alias("day"))
        .where(_mature(F.col("last")))
        .drop("last")
    )


def campaign_ltv(kept: DataFrame, attrs: DataFrame, device_map: DataFrame, last: DataFrame, days=LTV_DAYS) -> DataFrame:
    """Per campaign and horizon N: mature installs, their revenue at ages
    0..N and revenue per install. Not rounded. Installs and revenue are added
    up per install date and age before the horizons multiply the rows."""
    cohorts = attrs.groupBy("campaign", "install_date").agg(F.count(F.lit(1)).alias("n"))
    sizes = _with_horizons(cohorts, last, days).groupBy("campaign", "day").agg(F.sum("n").alias("installs"))
    revenue = (
        _device_days(kept)
        .join(device_map, "user_pseudo_id")
        .groupBy("campaign", "install_date", F.datediff("day", "install_date").alias("age"))
        .agg(F.sum("rev").alias("rev"))
        .where(F.col("age") >= 0)
        .crossJoin(F.broadcast(last))
        .select("campaign", "install_date", "age", "rev", "last", F.explode(F.array(*[F.lit(n) for n in days])).alias("day"))
        .where((F.col("age") <= F.col("day")) & _mature(F.col("last")))
        .groupBy("campaign", "day")
        .agg(F.sum("rev").alias("revenue"))
    )
    rev = F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(38,10)")).cast("double")
    return sizes.join(revenue, ["campaign", "day"], "left").select(
        "campaign",
        F.col("day").cast("int").alias("day"),
        F.col("installs").cast("bigint").alias("installs"),
        rev.alias("revenue"),
        (rev / F.col("installs")).alias("ltv"),
    )


def _retained_cells(attrs: DataFrame, activity: DataFrame, last: DataFrame, days) -> DataFrame:
    mature = _with_horizons(attrs, last, days)
    hits = activity.select("af_id", F.col("age").alias("day"), F.lit(True).alias("_hit"))
    return mature.join(hits, ["af_id", "day"], "left")


def campaign_retention(attrs: DataFrame, activity: DataFrame, last: DataFrame, days=RETENTION_DAYS) -> DataFrame:
    """Per campaign and day N: mature installs, those active at age exactly
    N, and the percent (1 place)."""
    return retention_by(attrs, activity, last, "campaign", days)


def country_retention(attrs: DataFrame, activity: DataFrame, last: DataFrame, days=RETENTION_DAYS) -> DataFrame:
    """Per country of the install's first event and day N: mature installs,
    those active at age exactly N, and the percent (1 place)."""
    return retention_by(attrs, activity, last, "country", days)


def retention_by(attrs: DataFrame, activity: DataFrame, last: DataFrame, by: str, days=RETENTION_DAYS) -> DataFrame:
    """Exact day-N retention of mature installs grouped by one attribute."""
    cells = _retained_cells(attrs, activity, last, days)
    return cells.groupBy(by, "day").agg(
        F.count(F.lit(1)).alias("installs"), F.count("_hit").alias("retained")
    ).select(
        by,
        F.col("day").cast("int").alias("day"),
        "installs",
        "retained",
        pct1(F.col("retained"), F.col("installs")).alias("pct"),
    )


def retention_grid(attrs: DataFrame, activity: DataFrame, last: DataFrame, days=RETENTION_DAYS,
                   country: str | None = None, campaign: str | None = None) -> DataFrame:
    """Per install date and day: mature filtered installs (``size``) and those
    active at that exact age. Immature cells are absent."""
    if country is not None:
        attrs = attrs.where(F.col("country") == F.lit(country))
    if campaign is not None:
        attrs = attrs.where(F.col("campaign") == F.lit(campaign))
    cells = _retained_cells(attrs, activity, last, days)
    return cells.groupBy("install_date", "day").agg(
        F.count(F.lit(1)).alias("size"), F.count("_hit").alias("retained")
    ).select("install_date", F.col("day").cast("int").alias("day"), "size", "retained")


def with_wilson(grid: DataFrame, z: float = 1.96) -> DataFrame:
    """Adds ``p`` and its Wilson score interval ``lower``, ``upper``."""
    p, lower, upper = wilson_bounds(F.col("retained"), F.col("size"), z)
    return grid.select("*", p.alias("p"), lower.alias("lower"), upper.alias("upper"))


def pooled_retention(grid: DataFrame, z: float = 1.96) -> DataFrame:
    """Retained and size summed over the mature cohorts of each day, with
    the Wilson interval of the pooled share."""
    pooled = grid.groupBy("day").agg(
        F.sum("size").cast("bigint").alias("size"), F.sum("retained").cast("bigint").alias("retained")
    )
    return with_wilson(pooled, z)


def install_purchases(kept: DataFrame, device_map: DataFrame) -> DataFrame:
    """The ``in_app_purchase`` rows of linked devices at age >= 0, with the
    install's attributes; repeated rows kept."""
    purchases = kept.where(F.col("event_name") == "in_app_purchase").select(
        "user_pseudo_id",
        "event_timestamp",
        "event_value_in_usd",
        event_date_as_date().alias("day"),
        param_str("product_id").alias("product"),
    )
    return (
        purchases.join(device_map, "user_pseudo_id")
        .withColumn("age", F.datediff("day", "install_date"))
        .where(F.col("age") >= 0)
    )


def iap_purchase_extract(kept: DataFrame, device_map: DataFrame) -> DataFrame:
    """Anonymous purchase rows: campaign, install date, country, age, amount
    and product; no device or attribution id."""
    return install_purchases(kept, device_map).select(
        "campaign", "install_date", "country", F.col("age").cast("int").alias("age"),
        F.col("event_value_in_usd").alias("usd"), "product",
    )


def _filter(attrs: DataFrame, country, campaign) -> DataFrame:
    """Installs of one country and campaign (exact text); None keeps all."""
    if country is not None:
        attrs = attrs.where(F.col("country") == F.lit(country))
    if campaign is not None:
        attrs = attrs.where(F.col("campaign") == F.lit(campaign))
    return attrs


def per_install_purchases(kept: DataFrame, device_map: DataFrame) -> DataFrame:
    return install_purchases(kept, device_map).groupBy("af_id").agg(
        F.count(F.lit(1)).alias("buys"),
        F.sum(F.coalesce(F.col("event_value_in_usd"), F.lit(0.0)).cast(MONEY_DECIMAL)).alias("usd"),
    )


def monetisation(kept: DataFrame, attrs: DataFrame, device_map: DataFrame,
                 country: str | None = None, campaign: str | None = None) -> DataFrame:
    """Per campaign: installs, payers, purchase revenue, ARPU, ARPPU and payer
    conversion percent. Not rounded."""
    attrs = _filter(attrs, country, campaign)
    per = attrs.join(per_install_purchases(kept, device_map), "af_id", "left")
    agg = per.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("installs"),
        F.count_if(F.col("buys") >= 1).alias("payers"),
        F.coalesce(F.sum("usd"), F.lit(0).cast("decimal(38,10)")).cast("double").alias("revenue"),
    )
    return agg.select(
        "campaign",
        "installs",
        "payers",
        "revenue",
        (F.col("revenue") / F.col("installs")).alias("arpu"),
        F.when(F.col("payers") > 0, F.col("revenue") / F.col("payers")).alias("arppu"),
        (F.lit(100.0) * F.col("payers") / F.col("installs")).alias("conversion_pct"),
    )


def second_purchase_rate(kept: DataFrame, attrs: DataFrame, device_map: DataFrame,
                         country: str | None = None, campaign: str | None = None) -> DataFrame:
    """Per campaign with payers: payers, payers with two or more purchases,
    and their percent. Not rounded."""
    attrs = _filter(attrs, country, campaign)
    per = per_install_purchases(kept, device_map).join(attrs.select("af_id", "campaign"), "af_id")
    return per.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("payers"), F.count_if(F.col("buys") >= 2).alias("repeat_payers")
    ).select(
        "campaign", "payers", "repeat_payers",
        (F.lit(100.0) * F.col("repeat_payers") / F.col("payers")).alias("rate_pct"),
    )


def purchase_ladder(kept: DataFrame, attrs: DataFrame, device_map: DataFrame, depth: int = 3,
                    country: str | None = None, campaign: str | None = None) -> DataFrame:
    """Buyers and mean amount of each install's 1st..depth-th purchase, in
    time order (ties by smaller amount, null last)."""
    attrs = _filter(attrs, country, campaign)
    rows = install_purchases(kept, device_map).join(attrs.select("af_id"), "af_id").select(
        "af_id", "event_timestamp", "event_value_in_usd"
    )
    ranked = first_k_per_group(
        rows, ["af_id"], [F.asc("event_timestamp"), F.asc_nulls_last("event_value_in_usd")], depth
    )
    return ranked.groupBy("n").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.avg(F.col("event_value_in_usd").cast(MONEY_DECIMAL)).cast("double").alias("avg_value"),
    ).select(F.col("n").cast("int").alias("n"), "buyers", "avg_value").orderBy("n")


def campaign_summary(installs: DataFrame, matched: DataFrame, retention: DataFrame,
                     ltv: DataFrame, money: DataFrame) -> DataFrame:
    """One row per campaign of the installs table with churn, retention,
    lifetime value and monetisation figures; null where a report has none."""
    base = installs.groupBy("campaign").agg(F.count(F.lit(1)).alias("installs"))
    churn = matched.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("matched"), F.count_if("inactive").alias("_inactive")
    )
    ret = retention.groupBy("campaign").agg(
        F.max(F.when(F.col("day") == 1, F.col("pct"))).alias("d1_pct"),
        F.max(F.when(F.col("day") == 7, F.col("pct"))).alias("d7_pct"),
    )
    ltv7 = ltv.where(F.col("day") == 7).select("campaign", F.col("ltv").alias("ltv7"))
    pay = money.select("campaign", "payers", "arpu")
    return (
        base.join(churn, "campaign", "left")
        .join(ret, "campaign", "left")
        .join(ltv7, "campaign", "left")
        .join(pay, "campaign", "left")
        .select(
            "campaign",
            "installs",
            F.coalesce(F.col("matched"), F.lit(0)).cast("bigint").alias("matched"),
            pct1(F.col("_inactive"), F.col("matched")).alias("inactive_pct"),
            "d1_pct",
            "d7_pct",
            "ltv7",
            "payers",
            "arpu",
        )
    )


# --- DuckDB statements ------------------------------------------------------


def _sql_parts() -> dict:
    from gamepulse.operators.churn import _AID, KEPT_SQL
    from gamepulse.operators.installs import DEDUPE_INSTALLS_SQL, _strip
    from gamepulse.operators.kpi import REVENUE_SQL

    day = "CAST(strptime(event_date, '%Y%m%d') AS DATE)"
    ctes = f"""
kept AS ({KEPT_SQL}),
inst AS ({DEDUPE_INSTALLS_SQL}),
lastd AS (SELECT max({day}) AS last FROM game_events),
dl0 AS (SELECT user_pseudo_id,
          (max(CASE WHEN {_AID} IS NOT NULL THEN {{'ts': event_timestamp, 'v': {_AID}}} END)).v AS raw_aid,
          min({{'ts': event_timestamp, 'nul': geo.country IS NULL, 'country': geo.country}}) AS first
        FROM kept GROUP BY 1),
dl AS (SELECT user_pseudo_id, {_strip('raw_aid')} AS af_id, first FROM dl0 WHERE raw_aid IS NOT NULL),
attrs AS (SELECT i.af_id, i.install_date, i.campaign, (min(dl.first)).country AS country,
            CAST(count(*) AS BIGINT) AS devices
          FROM dl JOIN inst i ON dl.af_id = i.af_id GROUP BY 1, 2, 3),
dev_inst AS (SELECT dl.user_pseudo_id, a.* FROM dl JOIN attrs a ON dl.af_id = a.af_id),
idays AS (SELECT di.af_id, di.campaign, di.install_date, {day} - di.install_date AS age,
            sum(CAST({REVENUE_SQL} AS DECIMAL(28,10))) AS rev
          FROM kept k JOIN dev_inst di ON k.user_pseudo_id = di.user_pseudo_id
          GROUP BY 1, 2, 3, 4 HAVING {day} - di.install_date >= 0),
buys AS (SELECT di.af_id, di.campaign, di.install_date, di.country, {day} - di.install_date AS age,
           k.event_timestamp, k.event_value_in_usd,
           list_filter(k.event_params, lambda p: p.key = 'product_id')[1].value.string_value AS product
         FROM kept k JOIN dev_inst di ON k.user_pseudo_id = di.user_pseudo_id
         WHERE k.event_name = 'in_app_purchase' AND {day} - di.install_date >= 0)
"""
    return {"ctes": ctes}


def _with(body: str) -> str:
    return "WITH " + _sql_parts()["ctes"] + body


def _pct(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} > 0 THEN CAST((({part}) * 2000 + ({whole})) // (2 * ({whole})) AS DOUBLE) / 10.0 END"


def _wilson(r: str, n: str) -> str:
    z = 1.96
    p = f"(CAST({r} AS DOUBLE) / {n})"
    centre = f"({p} + {z * z} / (2.0 * {n}))"
    spread = f"({z} * sqrt({p} * (1 - {p}) / {n} + {z * z} / (4.0 * {n} * {n})))"
    denom = f"(1 + {z * z} / {n})"
    return (
        f"CASE WHEN {n} > 0 THEN {p} END AS p, "
        f"CASE WHEN {n} > 0 THEN greatest(0.0, ({centre} - {spread}) / {denom}) END AS lower, "
        f"CASE WHEN {n} > 0 THEN least(1.0, ({centre} + {spread}) / {denom}) END AS upper"
    )


INSTALL_ATTRIBUTES_SQL = _with("SELECT af_id, install_date, campaign, country, devices FROM attrs")

INSTALL_ACTIVITY_DAYS_SQL = _with("SELECT DISTINCT af_id, CAST(age AS INTEGER) AS age FROM idays")

CAMPAIGN_LTV_SQL = _with("""
, mat AS (SELECT a.af_id, a.campaign, h.n AS day FROM attrs a, (VALUES (0), (1), (3), (7), (14)) h(n), lastd
          WHERE a.install_date + h.n < lastd.last)
SELECT campaign, CAST(day AS INTEGER) AS day, CAST(count(*) AS BIGINT) AS installs,
  CAST(coalesce(sum(r), 0) AS DOUBLE) AS revenue, CAST(coalesce(sum(r), 0) AS DOUBLE) / count(*) AS ltv
FROM (SELECT m.campaign, m.day, (SELECT sum(rev) FROM idays i WHERE i.af_id = m.af_id AND i.age <= m.day) AS r
      FROM mat m)
GROUP BY 1, 2
""")

_MAT = """
, mat AS (SELECT a.*, h.n AS day,
            EXISTS (SELECT 1 FROM idays i WHERE i.af_id = a.af_id AND i.age = h.n) AS hit
          FROM attrs a, (VALUES (1), (3), (7), (14)) h(n), lastd WHERE a.install_date + h.n < lastd.last)
"""

CAMPAIGN_RETENTION_SQL = _with(_MAT + f"""
SELECT campaign, CAST(day AS INTEGER) AS day, CAST(count(*) AS BIGINT) AS installs,
  CAST(count_if(hit) AS BIGINT) AS retained, {_pct('count_if(hit)', 'count(*)')} AS pct
FROM mat GROUP BY 1, 2
""")

RETENTION_GRID_SQL = _with(_MAT + """
SELECT install_date, CAST(day AS INTEGER) AS day, CAST(count(*) AS BIGINT) AS size,
  CAST(count_if(hit) AS BIGINT) AS retained
FROM mat GROUP BY 1, 2
""")

RETENTION_WILSON_SQL = f"""
SELECT install_date, day, size, retained, {_wilson('retained', 'size')}
FROM ({RETENTION_GRID_SQL})
"""

POOLED_RETENTION_SQL = f"""
SELECT day, size, retained, {_wilson('retained', 'size')}
FROM (SELECT day, CAST(sum(size) AS BIGINT) AS size, CAST(sum(retained) AS BIGINT) AS retained
      FROM ({RETENTION_GRID_SQL}) GROUP BY 1)
"""

_PER = """
, per AS (SELECT af_id, count(*) AS n, sum(CAST(coalesce(event_value_in_usd, 0) AS DECIMAL(28,10))) AS usd
          FROM buys GROUP BY 1)
"""

MONETISATION_SQL = _with(_PER + """
SELECT a.campaign, CAST(count(*) AS BIGINT) AS installs, CAST(count(per.af_id) AS BIGINT) AS payers,
  CAST(coalesce(sum(per.usd), 0) AS DOUBLE) AS revenue,
  CAST(coalesce(sum(per.usd), 0) AS DOUBLE) / count(*) AS arpu,
  CASE WHEN count(per.af_id) > 0 THEN CAST(coalesce(sum(per.usd), 0) AS DOUBLE) / count(per.af_id) END AS arppu,
  100.0 * count(per.af_id) / count(*) AS conversion_pct
FROM attrs a LEFT JOIN per ON per.af_id = a.af_id GROUP BY 1
""")

SECOND_PURCHASE_RATE_SQL = _with(_PER + """
SELECT a.campaign, CAST(count(*) AS BIGINT) AS payers, CAST(count_if(per.n >= 2) AS BIGINT) AS repeat_payers,
  100.0 * count_if(per.n >= 2) / count(*) AS rate_pct
FROM attrs a JOIN per ON per.af_id = a.af_id GROUP BY 1
""")

PURCHASE_LADDER_SQL = _with("""
, ranked AS (SELECT event_value_in_usd,
               row_number() OVER (PARTITION BY af_id ORDER BY event_timestamp, event_value_in_usd NULLS LAST) AS n
             FROM buys)
SELECT CAST(n AS INTEGER) AS n, CAST(count(*) AS BIGINT) AS buyers,
  CAST(avg(CAST(event_value_in_usd AS DECIMAL(28,10))) AS DOUBLE) AS avg_value
FROM ranked WHERE n <= 3 GROUP BY 1 ORDER BY 1
""")

IAP_PURCHASE_EXTRACT_SQL = _with("""
SELECT campaign, install_date, country, CAST(age AS INTEGER) AS age, event_value_in_usd AS usd, product FROM buys
""")


CAMPAIGN_LTV_CURVE_SQL = CAMPAIGN_LTV_SQL.replace(
    "(VALUES (0), (1), (3), (7), (14)) h(n)", "(SELECT CAST(range AS INTEGER) AS n FROM range(0, 21)) h"
)

COUNTRY_RETENTION_SQL = _with(_MAT + f"""
SELECT country, CAST(day AS INTEGER) AS day, CAST(count(*) AS BIGINT) AS installs,
  CAST(count_if(hit) AS BIGINT) AS retained, {_pct('count_if(hit)', 'count(*)')} AS pct
FROM mat GROUP BY 1, 2
""")


def _campaign_summary_sql() -> str:
    from gamepulse.operators.churn import MATCHED_PLAYERS_SQL

    return _with(_PER + _MAT.replace("mat AS", "mat AS", 1) + f"""
, ret AS (SELECT campaign, day, {_pct('count_if(hit)', 'count(*)')} AS pct FROM mat GROUP BY 1, 2),
lt AS (SELECT m.campaign, CAST(sum(coalesce((SELECT sum(rev) FROM idays i WHERE i.af_id = m.af_id AND i.age <= 7), 0)) AS DOUBLE) / count(*) AS ltv7
       FROM attrs m, lastd WHERE m.install_date + 7 < lastd.last GROUP BY 1),
mon AS (SELECT a.campaign, CAST(count(per.af_id) AS BIGINT) AS payers,
          CAST(coalesce(sum(per.usd), 0) AS DOUBLE) / count(*) AS arpu
        FROM attrs a LEFT JOIN per ON per.af_id = a.af_id GROUP BY 1),
mp AS (SELECT campaign, count(*) AS matched, count_if(inactive) AS ina FROM ({MATCHED_PLAYERS_SQL}) GROUP BY 1),
base AS (SELECT campaign, CAST(count(*) AS BIGINT) AS installs FROM inst GROUP BY 1)
SELECT base.campaign, base.installs, CAST(coalesce(mp.matched, 0) AS BIGINT) AS matched,
  {_pct('mp.ina', 'mp.matched')} AS inactive_pct,
  (SELECT pct FROM ret WHERE ret.campaign = base.campaign AND ret.day = 1) AS d1_pct,
  (SELECT pct FROM ret WHERE ret.campaign = base.campaign AND ret.day = 7) AS d7_pct,
  lt.ltv7, mon.payers, mon.arpu
FROM base LEFT JOIN mp ON mp.campaign = base.campaign LEFT JOIN lt ON lt.campaign = base.campaign
  LEFT JOIN mon ON mon.campaign = base.campaign
""")


CAMPAIGN_SUMMARY_SQL = _campaign_summary_sql()
