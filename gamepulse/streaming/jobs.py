"""Streaming ingestion and the streaming KPI, funnel, inactivity and
install tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gamepulse.operators.installs import normalise_installs, report_order
from gamepulse.operators.kpi import ad_funnel_counts, daily_kpis_from_facts
from gamepulse.plans.incremental import (
    inactivity_from_state,
    merge_user_days,
    player_summaries_run,
    user_day_facts_run,
)
from gamepulse.plans.ingest import split_rows
from gamepulse.plans.storage import append_batch, newest_rows
from gamepulse.schemas import EVENT_SCHEMA, INSTALL_REPORT_SCHEMA
from gamepulse.sources.installs import union_install_reports

# What identifies a row of each table that the streams keep current.
FUNNEL_KEYS = ["d", "ad_type"]
INSTALL_KEYS = ["af_id"]


def event_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Event files arriving in ``source_dir``, read with the declared schema. A micro-batch is
    limited by files or by bytes, not both; by bytes, many small files make no more batches than few large ones."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(source_dir)


def _start(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_ingest_events(stream: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> list[StreamingQuery]:
    """Good rows to the day-partitioned table, bad rows to quarantine. Both
    use the file sink, whose commit log makes every file land exactly once
    across restarts."""
    good, bad = split_rows(stream)
    q_good = _start(
        good.writeStream.format("parquet").partitionBy("event_day").option("path", table_dir),
        f"{checkpoint_dir}/good", available_now,
    )
    q_bad = _start(
        bad.writeStream.format("parquet").option("path", quarantine_dir),
        f"{checkpoint_dir}/bad", available_now,
    )
    return [q_good, q_bad]


def _appending(path: str):
    """Each micro-batch writes the rows that it changed, and nothing else."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, path, batch_id)

    return apply


def _storing_partials(run, path: str):
    """Each micro-batch stores the partial state of its own rows, and readers merge it. So a
    batch costs what its rows cost, however many users the stream has seen: no state of
    earlier batches is loaded, held in memory or saved again."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        run(batch, batch_id, path)

    return apply


def stream_user_day_facts(stream: DataFrame, facts_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the user-day fact table current. Late rows update their own
    shard day whenever they arrive, so there is no watermark."""
    return _start(stream.writeStream.foreachBatch(_storing_partials(user_day_facts_run, facts_dir)), checkpoint_dir, available_now)


def daily_kpis_from_store(spark: SparkSession, facts_dir: str) -> DataFrame:
    """Daily KPIs, exact distinct counts included, from the stored facts."""
    return daily_kpis_from_facts(merge_user_days(spark.read.parquet(facts_dir))).orderBy("d")


def stream_ad_funnel(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep the per-day, per-ad-type request, fill and show counts current."""
    counts = ad_funnel_counts(stream)
    return _start(
        counts.writeStream.outputMode("update").foreachBatch(_appending(table_dir)), checkpoint_dir, available_now
    )


def read_ad_funnel(spark: SparkSession, table_dir: str) -> DataFrame:
    return newest_rows(spark, table_dir, FUNNEL_KEYS).select("d", "ad_type", "requests", "fills", "shows")


def stream_device_state(stream: DataFrame, state_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep per-device, per-clock-day partial churn state current, in a store that
    ``incremental.read_player_summaries`` and ``compact_player_state`` can read too."""
    return _start(stream.writeStream.foreachBatch(_storing_partials(player_summaries_run, state_dir)), checkpoint_dir, available_now)


def inactivity_from_store(spark: SparkSession, state_dir: str) -> DataFrame:
    return inactivity_from_state(spark.read.parquet(f"{state_dir}/device_state"))


def install_report_stream(spark: SparkSession, paid_dir: str, organic_dir: str) -> DataFrame:
    """Both reports as one stream of text rows with origin and line number."""
    paid = spark.readStream.schema(INSTALL_REPORT_SCHEMA).parquet(paid_dir)
    organic = spark.readStream.schema(INSTALL_REPORT_SCHEMA).parquet(organic_dir)
    return union_install_reports(paid, organic)


def stream_installs(reports: DataFrame, table_dir: str, checkpoint_dir: str, start=None,
                    end=None, available_now: bool = True) -> StreamingQuery:
    """Keep one install per attribution id current: each id's winner under
    the "last valid report row" rule is recomputed from state and stored as its newest row."""
    winners = (
        normalise_installs(reports, start, end)
        .groupBy("af_id")
        .agg(F.max_by(F.struct("install_date", "campaign"), report_order()).alias("_w"))
        .select(
            "af_id",
            F.col("_w.install_date").alias("install_date"),
            F.col("_w.campaign").alias("campaign"),
        )
    )
    return _start(
        winners.writeStream.outputMode("update").foreachBatch(_appending(table_dir)), checkpoint_dir, available_now
    )


def read_installs(spark: SparkSession, table_dir: str) -> DataFrame:
    return newest_rows(spark, table_dir, INSTALL_KEYS).select("af_id", "install_date", "campaign")
