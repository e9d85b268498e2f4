"""Play sessions kept current while events arrive.

A session is a run of one device's events with less than 30 minutes between them. Events may
come late: those of a shard day are up to a day older. So a session is final once no row can
come that would extend it, and until then it is open. Each micro-batch joins its rows
with the open sessions, writes those that became final and passes on the rest.

Everything a batch writes lies in folders of its own number and depends only on its rows and
on the folder of the batch before. A batch that is run again after a stop replaces what it
wrote, so nothing is lost or counted twice, and what is carried along is only the open sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gamepulse.functions.metrics import MONEY_DECIMAL, event_date_as_date, event_revenue
from gamepulse.plans.storage import table_exists
from gamepulse.sources.events import MICROS_PER_DAY, epoch_day

GAP_US = 30 * 60 * 1_000_000
_SCHEMA = "user_pseudo_id string, start_ts long, end_ts long, events long, revenue decimal(38,10)"


def join_sessions(parts: DataFrame, gap_us: int = GAP_US) -> DataFrame:
    """Sessions of sessions: those of a device with less than ``gap_us`` between them become one.

    Parts are first joined within each hour that they start in, so a device that sends a
    large share of all rows is down to a few parts an hour before all its hours meet.
    """
    for keys in (["user_pseudo_id", F.floor(F.col("start_ts") / (2 * gap_us))], ["user_pseudo_id"]):
        in_order = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
        so_far = F.max("end_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        begins = F.when(so_far.isNull() | (F.col("start_ts") - so_far >= gap_us), F.col("start_ts"))
        # A session is known by where it begins.
        first = F.last("_begin", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
        parts = (
            parts.withColumn("_begin", begins)
            .withColumn("_begin", first)
            .groupBy("user_pseudo_id", F.col("_begin").alias("start_ts"))
            .agg(F.max("end_ts").alias("end_ts"), F.sum("events").alias("events"), F.sum("revenue").cast("decimal(38,10)").alias("revenue"))
        )
    return parts


def _in_time() -> F.Column:
    """The event's UTC day is its shard day or the one before."""
    day = F.floor(F.col("event_timestamp") / F.lit(MICROS_PER_DAY))
    return F.coalesce((epoch_day(event_date_as_date()) - day).between(0, 1), F.lit(False)) & F.col("user_pseudo_id").isNotNull()


def stream_sessions(events: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the sessions of the event stream ``events`` current below ``table_dir``.

    Shard days must arrive in ascending order; the rows of a day may come in any order and
    any number of files. Rows from a wrong clock, and those that come later than a day, go unchanged to the
    folder ``rejected``. Read the sessions with :func:`read_sessions`.
    """

    def apply(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        before = f"{table_dir}/open/batch={number - 1}"
        open_ = spark.read.parquet(before) if number else spark.createDataFrame([], f"{_SCHEMA}, final_before long")
        # No row still to come in this or a later batch is older than the day before the latest shard day.
        reached = open_.agg(F.max("final_before")).first()[0] or 0
        counts = _in_time() & (F.col("event_timestamp") >= reached)
        batch.where(~counts).write.mode("overwrite").parquet(f"{table_dir}/rejected/batch={number}")
        # Only these few columns are kept for the steps below: whole rows would fill memory and disk.
        rows = batch.where(counts).groupBy("user_pseudo_id", F.col("event_timestamp").alias("start_ts")).agg(
            F.max("event_timestamp").alias("end_ts"), F.count(F.lit(1)).alias("events"), F.sum(event_revenue().cast(MONEY_DECIMAL)).alias("revenue"),
            F.max(epoch_day(event_date_as_date())).alias("shard_day"),
        ).persist()
        try:
            latest = rows.agg(F.max("shard_day")).first()[0]
            bound = max(reached, (latest - 1) * MICROS_PER_DAY if latest is not None else 0)
            carried = open_.where("user_pseudo_id is not null").drop("final_before")
            sessions = join_sessions(carried.unionByName(rows.drop("shard_day"))).persist()
            final = F.col("end_ts") + GAP_US <= bound
            sessions.where(final).write.mode("overwrite").parquet(f"{table_dir}/final/batch={number}")
            # The bound is kept in a row of its own, as there may be no open session.
            mark = spark.createDataFrame([(None, None, None, None, None, bound)], f"{_SCHEMA}, final_before long")
            still_open = sessions.where(~final).withColumn("final_before", F.lit(bound).cast("long"))
            still_open.unionByName(mark).write.mode("overwrite").parquet(f"{table_dir}/open/batch={number}")
            sessions.unpersist()
        finally:
            rows.unpersist()

    writer = events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """All sessions, those still open included: device, first and last event time, rows and revenue."""
    columns = ["user_pseudo_id", "start_ts", "end_ts", "events", F.col("revenue").cast("double").alias("revenue")]
    if not table_exists(spark, f"{table_dir}/open"):
        return spark.createDataFrame([], _SCHEMA).select(*columns)
    last = spark.read.parquet(f"{table_dir}/open").agg(F.max("batch")).first()[0]
    open_ = spark.read.parquet(f"{table_dir}/open/batch={last}").where("user_pseudo_id is not null")
    # A batch that stopped before it passed on its open sessions will write its final ones again.
    final = spark.read.schema(f"{_SCHEMA}, batch int").parquet(f"{table_dir}/final").where(F.col("batch") <= last)
    return final.select(*columns).unionByName(open_.select(*columns))
