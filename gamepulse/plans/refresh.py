"""The two refresh jobs: the KPI report bundle and the anonymous churn table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators import churn, kpi, retention
from gamepulse.plans import chains
from gamepulse.plans.storage import scratch_dir, with_place
from gamepulse.sinks.report_files import write_json
from gamepulse.sources.events import export_window

# Table name of each KPI report in the bundle.
KPI_REPORTS = {
    "dau_version": kpi.dau_by_version,
    "daily": kpi.daily_kpis,
    "retention": retention.retention_by_cohort,
    "ret_curve": retention.retention_curve,
    "iaa_by_format": kpi.ad_revenue_by_format,
    "iaa_by_placement": kpi.ad_revenue_by_placement,
    "iap_by_product": kpi.iap_by_product,
    "ad_funnel": kpi.ad_funnel,
    "levels": kpi.level_funnel,
    "geo": kpi.top_countries,
}


def kpi_refresh(spark: SparkSession, events: DataFrame, out_dir: str) -> DataFrame:
    """Find the export window, compute the ten KPI reports over the shards in
    it, and write each as a Parquet table and as JSON records under
    ``out_dir`` (a rerun replaces them). Returns one row per report with the
    rows written and the window.

    Each report scans the export with its own column and shard pruning
    rather than sharing a persisted copy: at full scale a cached projection
    of the parameter lists would be a large fraction of the export itself.
    """
    window = export_window(events).first()
    lo, hi = window["lo"], window["hi"]
    day = F.try_to_date(F.col("event_date"), "yyyyMMdd")
    scoped = events.where(day.between(F.lit(lo), F.lit(hi)))

    def publish(name: str) -> tuple:
        table = f"{out_dir}/tables/{name}"
        KPI_REPORTS[name](scoped).write.mode("overwrite").parquet(table)
        written = spark.read.parquet(table)
        write_json(written, f"{out_dir}/json/{name}")
        return (name, written.count(), lo, hi)

    # The reports are independent jobs; submitted together they share the
    # cluster's task slots instead of waiting for each other.
    with ThreadPoolExecutor(max_workers=len(KPI_REPORTS)) as pool:
        rows = list(pool.map(publish, KPI_REPORTS))
    return spark.createDataFrame(rows, "report string, row_count bigint, lo date, hi date")


def write_players(players: DataFrame, path: str) -> None:
    """Write players ordered by install date and campaign. The row's place splits days on
    which one campaign has very many installs, so no task gets all of them."""
    placed = with_place(players, "_place")
    placed.orderBy("install_date", "campaign", "_place").drop("_place").write.mode("overwrite").parquet(path)


class AuditFailed(RuntimeError):
    """The player table failed a check and was not published."""


def churn_refresh(spark: SparkSession, events: DataFrame, reports: DataFrame, out_dir: str,
                  start=None, end=None) -> DataFrame:
    """Installs and events to the anonymous player table, its meta row and
    the audit, written under ``out_dir``. Returns the published table as
    written; no identifier leaves the job.

    The table is written below the shared checkpoint folder and audited there first. When the
    audit fails, only its result is written, and the players published before stay."""
    staged_path = f"{scratch_dir(spark, 'churn_refresh_staged')}/players"
    start, end = chains.install_range(events, start, end)
    installs = chains.installs_table(reports, start, end)
    matched = chains.matched_players(events, reports, start, end)
    churn.publish_players(matched).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    meta = churn.match_summary(installs, staged, start, end).checkpoint()
    audit_path = f"{out_dir}/audit"
    churn.audit_players(staged, meta).write.mode("overwrite").parquet(audit_path)
    result = spark.read.parquet(audit_path).first()
    if not result["passed"]:
        raise AuditFailed(f"player table failed its audit: {result.asDict()}")
    players_path = f"{out_dir}/players"
    write_players(staged, players_path)
    meta.write.mode("overwrite").parquet(f"{out_dir}/meta")
    return spark.read.parquet(players_path)
