"""Install reports to one install per attribution id.

Rows keep the report of origin and their line number, so "the last valid
row wins" is an ordered aggregate ``max_by(.., (origin, row_no))`` per id:
combinable map-side, one shuffle on ``af_id``, no sort of whole reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.metrics import UNICODE_SPACE, strip_unicode

def attribute_campaign(origin: F.Column, media_source: F.Column, campaign: F.Column) -> F.Column:
    """``Organic`` for organic-report rows and for blank or "organic" media
    sources (any case); otherwise the campaign, falling back to the media
    source when the campaign is blank. Inputs are already trimmed."""
    organic = (origin == "organic") | (media_source == "") | (F.lower(media_source) == "organic")
    return F.when(organic, F.lit("Organic")).otherwise(
        F.when(campaign != "", campaign).otherwise(media_source)
    )


def normalise_installs(reports: DataFrame, start=None, end=None) -> DataFrame:
    """Clean report rows: trimmed id, ISO install date from the first 10
    characters, attributed campaign. Rows with a blank id or a date that is
    invalid or outside ``[start, end]`` are dropped; None leaves that side open."""
    af_id = strip_unicode(F.col("appsflyer_id"))
    day = F.try_to_date(F.substring(F.coalesce(F.col("install_time"), F.lit("")), 1, 10), "yyyy-MM-dd")
    media = strip_unicode(F.col("media_source"))
    campaign = strip_unicode(F.col("campaign"))
    in_range = F.col("install_date").isNotNull()
    if start is not None:
        in_range &= F.col("install_date") >= F.lit(start)
    if end is not None:
        in_range &= F.col("install_date") <= F.lit(end)
    return (
        reports.select(
            "origin",
            "row_no",
            af_id.alias("af_id"),
            day.alias("install_date"),
            attribute_campaign(F.col("origin"), media, campaign).alias("campaign"),
        )
        .where(F.col("af_id") != "")
        .where(in_range)
    )


def report_order() -> F.Column:
    """Newest-last order of report rows: paid before organic, then line."""
    return F.struct(F.when(F.col("origin") == "organic", 1).otherwise(0), F.col("row_no"))


def dedupe_installs(normalised: DataFrame) -> DataFrame:
    """One install per ``af_id``: date and campaign of its last valid row."""
    last = F.max_by(F.struct("install_date", "campaign"), report_order())
    return normalised.groupBy("af_id").agg(last.alias("_w")).select(
        "af_id", F.col("_w.install_date").alias("install_date"), F.col("_w.campaign").alias("campaign")
    )


# --- DuckDB statements ------------------------------------------------------

def _strip(c: str) -> str:
    return "regexp_replace(coalesce(" + c + ", ''), '^" + UNICODE_SPACE + "+|" + UNICODE_SPACE + "+$', '', 'g')"


READ_INSTALL_REPORTS_SQL = """
SELECT 'paid' AS origin, row_no, appsflyer_id, install_time, media_source, campaign FROM paid_installs
UNION ALL
SELECT 'organic' AS origin, row_no, appsflyer_id, install_time, media_source, campaign FROM organic_installs
"""

NORMALISE_INSTALLS_SQL = f"""
SELECT origin, row_no, af_id, install_date,
  CASE WHEN origin = 'organic' OR ms = '' OR lower(ms) = 'organic' THEN 'Organic'
       WHEN cp <> '' THEN cp ELSE ms END AS campaign
FROM (SELECT origin, row_no, {_strip('appsflyer_id')} AS af_id,
        TRY_CAST(try_strptime(substr(install_time, 1, 10), '%Y-%m-%d') AS DATE) AS install_date,
        {_strip('media_source')} AS ms, {_strip('campaign')} AS cp
      FROM ({READ_INSTALL_REPORTS_SQL}))
WHERE af_id <> '' AND install_date BETWEEN DATE '2025-07-01' AND DATE '2025-10-04'
"""

DEDUPE_INSTALLS_SQL = f"""
SELECT af_id, arg_max(install_date, ord) AS install_date, arg_max(campaign, ord) AS campaign
FROM (SELECT *, (CASE WHEN origin = 'organic' THEN 1 ELSE 0 END) * 1000000000000 + row_no AS ord
      FROM ({NORMALISE_INSTALLS_SQL}))
GROUP BY af_id
"""
