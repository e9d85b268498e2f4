"""The analytics event export: one row per event, sharded by day.

The export is read with a declared schema, so no file is sampled to infer it
and nested parameter lists arrive typed. Readers only declare filters and
projections; Catalyst pushes them to the Parquet scan (row-group skipping on
``event_date``, or partition pruning on ``event_day`` for an ingested table).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions.metrics import event_date_as_date
from gamepulse.schemas import EVENT_SCHEMA, INGESTED_SCHEMA

def read_events(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the export at ``path`` (Parquet) with the declared schema."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def _as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    text = str(value)
    return dt.datetime.strptime(text, "%Y%m%d" if len(text) == 8 else "%Y-%m-%d").date()


def scan_events(spark: SparkSession, path: str, lo, hi) -> DataFrame:
    """Event rows whose shard day lies in ``[lo, hi]``, inclusive.

    The bound is applied twice: on the raw ``yyyyMMdd`` text, which Parquet
    can use to skip row groups, and on the parsed day, which is exact.
    """
    lo_d, hi_d = _as_date(lo), _as_date(hi)
    day = event_date_as_date()
    return (
        read_events(spark, path)
        .where(F.col("event_date").between(lo_d.strftime("%Y%m%d"), hi_d.strftime("%Y%m%d")))
        .where(day.between(F.lit(lo_d), F.lit(hi_d)))
    )


def scan_ingested_events(spark: SparkSession, table_dir: str, lo, hi) -> DataFrame:
    """Event rows of ``[lo, hi]`` from a table landed by the ingestion job,
    partitioned by ``event_day``: only the partitions in range are listed
    and read (partition pruning), and the rows keep the export's columns."""
    lo_d, hi_d = _as_date(lo), _as_date(hi)
    table = spark.read.schema(INGESTED_SCHEMA).parquet(table_dir)
    return table.where(F.col("event_day").between(F.lit(lo_d), F.lit(hi_d))).drop("event_day")


def load_events_window(spark: SparkSession, path: str, lo, hi) -> DataFrame:
    """Flat columns of the events in ``[lo, hi]`` with their day as a date."""
    return scan_events(spark, path, lo, hi).select(
        event_date_as_date().alias("event_day"),
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "event_value_in_usd",
        "platform",
    )


def export_window(events: DataFrame) -> DataFrame:
    """One row ``(lo, hi)``: first and last shard day present. Timestamps play
    no part, so a device clock years off cannot move the window."""
    day = event_date_as_date()
    return events.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))


MICROS_PER_DAY = 86_400_000_000


def epoch_day(col: F.Column) -> F.Column:
    """Days since 1970-01-01 of a date column."""
    return F.datediff(col, F.lit("1970-01-01").cast("date"))


def skew_bounds(window: DataFrame) -> DataFrame:
    """Microsecond bounds ``(ts_lo, ts_hi)`` of plausible device clocks:
    midnight UTC of ``lo`` minus one day to midnight of ``hi`` plus two days.
    Computed from day numbers, so the session time zone plays no part."""
    lo_us = (epoch_day(F.col("lo")) - 1).cast("bigint") * F.lit(MICROS_PER_DAY)
    hi_us = (epoch_day(F.col("hi")) + 2).cast("bigint") * F.lit(MICROS_PER_DAY)
    return window.select(lo_us.alias("ts_lo"), hi_us.alias("ts_hi"))


def drop_clock_skew(events: DataFrame) -> DataFrame:
    """Events whose timestamp falls inside :func:`skew_bounds` of the export.

    The one-row bounds are joined by broadcast; its size is one row whatever
    the data size.
    """
    bounds = skew_bounds(export_window(events))
    return (
        events.crossJoin(F.broadcast(bounds))
        .where(F.col("event_timestamp").between(F.col("ts_lo"), F.col("ts_hi")))
        .drop("ts_lo", "ts_hi")
    )


# --- DuckDB statements ------------------------------------------------------

EXPORT_WINDOW_SQL = """
SELECT min(CAST(strptime(event_date, '%Y%m%d') AS DATE)) AS lo,
  max(CAST(strptime(event_date, '%Y%m%d') AS DATE)) AS hi FROM game_events
"""

LOAD_EVENTS_WINDOW_SQL = """
SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_day, event_date, event_timestamp, event_name,
  user_pseudo_id, event_value_in_usd, platform
FROM game_events
WHERE CAST(strptime(event_date, '%Y%m%d') AS DATE) BETWEEN DATE '2025-09-10' AND DATE '2025-09-20'
"""
