"""Tables on plain Parquet folders: replaced partitions, keyed tables that grow by
batches, and scratch locations under the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.session import checkpoint_root


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/gamepulse/{job}/{uuid.uuid4().hex}"


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")) or (
        fs.exists(hpath) and len(fs.listStatus(hpath)) > 0
    )


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a table's first partition column, from the folder listing; none if there is no table."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [n.removeprefix(f"{column}=") for n in names if n.startswith(f"{column}=")]


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def with_place(df: DataFrame, name: str) -> DataFrame:
    """Adds a different number to every row, to split large groups of equal rows in a sorted
    write. The rows are checkpointed first, so a repeated task gives them the same numbers."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint().withColumn(name, F.monotonically_increasing_id())


def append_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Write ``rows`` as one batch of a keyed table: one row per key, each the key's complete
    new value. Only the batch's own folder is written, so a run that stops half-way leaves the
    rows of all other batches in place, and running the batch again replaces what it wrote."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def newest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current rows of a keyed table: for each key, its row of the highest batch."""
    table = spark.read.parquet(path)
    values = [c for c in table.columns if c not in (*keys, "batch")]
    newest = F.max_by(F.struct(*values), "batch").alias("_row")
    return table.groupBy(*keys).agg(newest).select(*keys, "_row.*")


def compact(spark: SparkSession, path: str, keys: list[str], compacted_path: str) -> None:
    """Copy the current rows of a keyed table into a new table, as a batch before all others.

    Run it while no job writes to the table, then let the jobs go on with the new one: a batch
    that they repeat still counts as newer than the copied rows."""
    newest_rows(spark, path, keys).write.parquet(f"{compacted_path}/batch=-1")
