"""Session settings the reports rely on, and the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job expects: UTC day boundaries, runtime re-planning, and partitioned writes that
# keep a file open for each partition. Without the last, each task sorts its rows by partition
# first, and whole event rows are so wide that sorting them spills many times the input to disk.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "64",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the reports need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it, so the
    setting must name storage every executor can reach.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        # An application may have named the folder on the context instead.
        current = sc.getCheckpointDir()
        if current is None:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        return current.rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def release_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, a query's shuffle files are deleted as soon as the query ends.

    For jobs that checkpoint step by step: without it the files of all steps stay on the
    executors' disks until the application collects garbage. Frames built within it should
    run once, or start from a checkpoint, as a second run shuffles again.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
