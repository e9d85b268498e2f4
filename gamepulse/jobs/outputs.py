"""Jobs that write tables: refreshes, ingestion, exports, saved results.

Each takes a session and an export folder and returns the rows its report
promises, read back from what it wrote. ``out_dir`` names the folder to write
below; a rerun with the same one replaces the earlier output. Without it, the
job writes to a new folder below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``). ``start`` and ``end`` are the first and last
install day that a job covers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions.metrics import event_date_as_date
from gamepulse.operators import alerts, audience, campaigns, erasure, kpi, pages
from gamepulse.operators.campaigns import RETENTION_DAYS, install_activity_days
from gamepulse.plans import adhoc, ingest, materialize, refresh
from gamepulse.plans.chains import campaign_inputs, install_range, installs_table, published_players
from gamepulse.plans.storage import append_batch, overwrite_partitions, scratch_dir
from gamepulse.session import checkpoint_root
from gamepulse.sinks.report_files import read_csv_lines, write_csv, write_json
from gamepulse.sources.events import export_window
from gamepulse.sources.export import Export
from gamepulse.sources.installs import read_install_csv, read_install_table, union_install_reports
from gamepulse.streaming.jobs import read_installs

# A read-only question an analyst asks of the export: events and devices per
# event name.
SAMPLE_QUESTION = """
SELECT event_name, count(*) AS events, count(DISTINCT user_pseudo_id) AS devices
FROM game_events GROUP BY event_name
"""


def kpi_refresh(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    x = Export(spark, export_dir)
    return refresh.kpi_refresh(spark, x.events(), out_dir or scratch_dir(spark, "kpi_refresh"))


def churn_refresh(spark: SparkSession, export_dir: str, out_dir: str | None = None,
                  start=None, end=None) -> DataFrame:
    x = Export(spark, export_dir)
    out = out_dir or scratch_dir(spark, "churn_refresh")
    return refresh.churn_refresh(spark, x.events(), x.install_reports(), out, start, end)


def materialize_result(spark: SparkSession, export_dir: str, force: bool = False) -> DataFrame:
    """Save daily KPIs keyed by report definition, export window and input
    version; a later run over unchanged input reuses the saved rows."""
    x = Export(spark, export_dir)
    events = x.events()
    window = tuple(export_window(events).first())
    key = materialize.fingerprint(
        f"{kpi.daily_kpis.__module__}.{kpi.daily_kpis.__qualname__} {materialize.code_version()}",
        window,
        materialize.input_version(spark, x.path("game_events")),
    )
    store = f"{checkpoint_root(spark)}/gamepulse/materialized"
    rows, reused = materialize.materialize(spark, "daily_kpis", kpi.daily_kpis(events), key, store, force)
    return rows.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("daily_kpis").alias("name"), "row_count", F.lit(reused).alias("reused")
    )


def adhoc_query(spark: SparkSession, export_dir: str, sql: str = SAMPLE_QUESTION,
                max_rows: int = adhoc.DEFAULT_MAX_ROWS) -> DataFrame:
    """Answer a read-only question over the export tables, with the row cap
    and a ``truncated`` flag."""
    x = Export(spark, export_dir)
    tables = {
        "game_events": x.events(),
        "paid_installs": spark.read.parquet(x.path("paid_installs")),
        "organic_installs": spark.read.parquet(x.path("organic_installs")),
    }
    rows, truncated = adhoc.adhoc_query(spark, sql, tables, max_rows)
    return adhoc.with_truncated_flag(rows, truncated)


def write_report_json(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write daily KPIs as JSON records and read them back."""
    path = f"{out_dir or scratch_dir(spark, 'report_json')}/daily"
    report = kpi.daily_kpis(Export(spark, export_dir).events())
    write_json(report, path)
    schema = ("d string, dau bigint, new_users bigint, sessions bigint, iaa_rev double, iap_rev double, "
              "impressions bigint, ad_viewers bigint, iap_events bigint, payers bigint")
    return spark.read.schema(schema).json(path)


def write_report_csv(spark: SparkSession, export_dir: str, out_dir: str | None = None,
                     start=None, end=None) -> DataFrame:
    """Export the published players as CSV and read its lines back."""
    x = Export(spark, export_dir)
    path = f"{out_dir or scratch_dir(spark, 'report_csv')}/players"
    write_csv(published_players(x.events(), x.install_reports(), start, end), path)
    return read_csv_lines(spark, path)


def ingest_events(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_dir(spark, "ingest")
    events = Export(spark, export_dir).events()
    return ingest.ingest_events(spark, events, f"{out}/events", f"{out}/quarantine")


def merge_install_reports(spark: SparkSession, export_dir: str, out_dir: str | None = None,
                          start=None, end=None) -> DataFrame:
    """Bring the paid report, then the organic report, into an installs
    table, as two downloads arriving one after the other."""
    x = Export(spark, export_dir)
    table = f"{out_dir or scratch_dir(spark, 'installs')}/installs"
    reports = x.install_reports()
    start, end = install_range(x.events(), start, end)
    for number, origin in enumerate(("paid", "organic")):
        apply_install_batch(reports.where(F.col("origin") == origin), table, number, start, end)
    return read_installs(spark, table)


def apply_install_batch(rows: DataFrame, table: str, batch: int, start=None, end=None) -> None:
    """Store one batch of report rows under its number: its winner per id replaces that of
    lower-numbered batches, and running the batch again leaves the table unchanged."""
    append_batch(installs_table(rows, start, end), table, batch)


def publish_players(spark: SparkSession, export_dir: str, out_dir: str | None = None,
                    start=None, end=None) -> DataFrame:
    """Write the anonymous player table, ordered by install date and
    campaign, and return it as written."""
    x = Export(spark, export_dir)
    path = f"{out_dir or scratch_dir(spark, 'players')}/players"
    refresh.write_players(published_players(x.events(), x.install_reports(), start, end), path)
    return spark.read.parquet(path)


def iap_purchase_extract(spark: SparkSession, export_dir: str, out_dir: str | None = None,
                         start=None, end=None) -> DataFrame:
    """Write the anonymous purchase extract of matched installs and return it."""
    x = Export(spark, export_dir)
    kept, _, device_map, _ = campaign_inputs(x.events(), x.install_reports(), start, end)
    path = f"{out_dir or scratch_dir(spark, 'purchases')}/purchases"
    campaigns.iap_purchase_extract(kept, device_map).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def daily_user_facts(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the user-day fact table partitioned by day and return it."""
    path = f"{out_dir or scratch_dir(spark, 'user_day_facts')}/facts"
    facts = kpi.daily_user_facts(Export(spark, export_dir).events())
    # Rows of a day go to few tasks, a large day to several, so that files stay few and even.
    facts.hint("rebalance", "d").write.mode("overwrite").partitionBy("d").parquet(path)
    return spark.read.parquet(path).select(*facts.columns)


def retention_page(spark: SparkSession, export_dir: str, out_dir: str | None = None, days=RETENTION_DAYS,
                   start=None, end=None) -> DataFrame:
    """Write the retention page for every install date, country and campaign."""
    x = Export(spark, export_dir)
    kept, attrs, device_map, _ = campaign_inputs(x.events(), x.install_reports(), start, end)
    path = f"{out_dir or scratch_dir(spark, 'retention_page')}/retention_page"
    activity = install_activity_days(kept, device_map)
    pages.retention_page(attrs, activity, export_window(x.events()), days).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def purchase_page(spark: SparkSession, export_dir: str, out_dir: str | None = None,
                  start=None, end=None) -> DataFrame:
    """Write the purchase page for every country and campaign."""
    x = Export(spark, export_dir)
    kept, attrs, device_map, _ = campaign_inputs(x.events(), x.install_reports(), start, end)
    path = f"{out_dir or scratch_dir(spark, 'purchase_page')}/purchase_page"
    pages.purchase_page(kept, attrs, device_map).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def churn_page(events: DataFrame, paid_csv: str, organic_csv: str, out_dir: str | None = None,
               start=None, end=None, lo=None, hi=None) -> DataFrame:
    """Write the churn page from install reports as downloaded (CSV files, later names newer).

    Installs from ``start`` to ``end`` count; the page shows those from ``lo`` to ``hi``. The players behind it are
    audited first and stay below the checkpoint folder."""
    spark = events.sparkSession
    start, end = install_range(events, start, end)
    reports = union_install_reports(read_install_csv(spark, paid_csv), read_install_csv(spark, organic_csv))
    players = refresh.churn_refresh(spark, events, reports, scratch_dir(spark, "churn_page_players"), start, end)
    shown = players.where(F.col("install_date").between(F.lit(lo or start), F.lit(hi or end)))
    path = f"{out_dir or scratch_dir(spark, 'churn_page')}/churn_page"
    pages.churn_page(shown).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def erase_players(spark: SparkSession, export_dir: str, requested: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the export's three tables without the players of the ``requested`` ids (column
    ``af_id``), and a receipt of rows before and rows erased per table and day, which it returns."""
    x = Export(spark, export_dir)
    out = out_dir or scratch_dir(spark, "erase_players")
    stores = {
        "game_events": (x.events(), event_date_as_date()),
        "paid_installs": (read_install_table(spark, x.path("paid_installs")), F.lit(None).cast("date")),
        "organic_installs": (read_install_table(spark, x.path("organic_installs")), F.lit(None).cast("date")),
    }
    devices, ids = erasure.erased_nodes(x.events(), requested)
    counts = []
    for store, (before, day) in stores.items():
        kept = (erasure.events_without(before, devices, ids) if store == "game_events"
                else erasure.reports_without(before, ids))
        kept.write.mode("overwrite").parquet(f"{out}/{store}.parquet")
        after = spark.read.schema(before.schema).parquet(f"{out}/{store}.parquet")
        for rows, sign in ((before, 1), (after, -1)):
            counts.append(rows.groupBy(F.lit(store).alias("store"), day.alias("day")).agg(
                F.count(F.lit(1)).alias("n")).withColumn("sign", F.lit(sign)))
    receipt = reduce(DataFrame.unionByName, counts).groupBy("store", "day").agg(
        F.sum(F.when(F.col("sign") == 1, F.col("n"))).alias("rows_before"),
        F.sum(F.col("n") * F.col("sign")).alias("rows_erased"),
    )
    receipt.write.mode("overwrite").parquet(f"{out}/receipt")
    return spark.read.parquet(f"{out}/receipt")


def kpi_alerts(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hold every country's daily figures against their last week; the raised alerts are a table of their own."""
    out = out_dir or scratch_dir(spark, "kpi_alerts")
    watched = alerts.kpi_alerts(alerts.daily_figures(Export(spark, export_dir).events()))
    watched.write.mode("overwrite").parquet(f"{out}/figures")
    figures = spark.read.parquet(f"{out}/figures")
    figures.where("alert").drop("alert").write.mode("overwrite").parquet(f"{out}/alerts")
    return figures


def audience_overlap(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the store of audience summaries, a partition a day, and answer from it alone."""
    path = f"{out_dir or scratch_dir(spark, 'audience')}/audience"
    overwrite_partitions(audience.audience_summaries(Export(spark, export_dir).events()), path, ["day"])
    return audience.audience_overlap(spark.read.parquet(path))


def campaign_page(spark: SparkSession, export_dir: str, out_dir: str | None = None, start=None, end=None) -> DataFrame:
    """Write the campaign page: lifetime value and retention of every install date and campaign."""
    x = Export(spark, export_dir)
    path = f"{out_dir or scratch_dir(spark, 'campaign_page')}/campaign_page"
    kept, attrs, device_map, _ = campaign_inputs(x.events(), x.install_reports(), start, end)
    days = campaigns.install_days(kept, device_map)
    pages.campaign_page(days, attrs, export_window(x.events())).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
