"""Landing the raw export as a day-partitioned table, with bad rows set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions.metrics import event_date_as_date
from gamepulse.plans.storage import overwrite_partitions


def is_bad_row() -> F.Column:
    """A row that cannot be placed: unreadable shard day, or no device or
    event name."""
    return (
        event_date_as_date().isNull()
        | F.col("user_pseudo_id").isNull()
        | F.col("event_name").isNull()
    )


def split_rows(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good rows with event_day, bad rows unchanged)``."""
    good = events.where(~is_bad_row()).withColumn("event_day", event_date_as_date())
    bad = events.where(is_bad_row())
    return good, bad


def ingest_events(spark: SparkSession, events: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the good rows partitioned by ``event_day`` and the bad rows to a
    quarantine table partitioned by ``shard``, their ``event_date`` as stored.
    Each shard must be landed whole: a rerun, alone or with other shards,
    replaces the days and shards it writes. Returns the rows per written day,
    read back from the table."""
    good, bad = split_rows(events)
    overwrite_partitions(good, table_dir, ["event_day"])
    overwrite_partitions(bad.withColumn("shard", F.col("event_date")), quarantine_dir, ["shard"])
    return day_counts(spark, table_dir)


def day_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows per ``event_day`` partition of an ingested table."""
    return (
        spark.read.parquet(table_dir)
        .groupBy("event_day")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("event_day")
    )


# --- DuckDB statements ------------------------------------------------------

INGEST_EVENTS_SQL = """
SELECT CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS event_day, CAST(count(*) AS BIGINT) AS rows
FROM game_events
WHERE try_strptime(event_date, '%Y%m%d') IS NOT NULL AND user_pseudo_id IS NOT NULL AND event_name IS NOT NULL
GROUP BY 1 ORDER BY 1
"""
