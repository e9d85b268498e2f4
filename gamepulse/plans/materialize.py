"""Saved report results reused while their fingerprint holds."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from gamepulse.plans.storage import table_exists


class TruncatedResult(ValueError):
    """A result cut short by a row cap is never saved."""


def fingerprint(definition: str, window: tuple, input_version: str) -> str:
    """Stable digest of what determines a result: the report's definition,
    the export window and the version of its input."""
    payload = json.dumps([definition, [str(w) for w in window], input_version])
    return hashlib.sha256(payload.encode("utf-8")).hexdigest()


def code_version(package: str = "gamepulse") -> str:
    """Digest of the package's source text: a saved result is computed anew after any change
    to the code, as a report's definition spreads over several modules."""
    digest = hashlib.sha256()
    folders = [files(package)]
    while folders:
        for entry in sorted(folders.pop().iterdir(), key=lambda e: e.name):
            if entry.is_dir():
                folders.append(entry)
            elif entry.name.endswith(".py"):
                digest.update(entry.name.encode("utf-8") + entry.read_bytes())
    return digest.hexdigest()


def input_version(spark: SparkSession, path: str) -> str:
    """Version of an input folder or file: paths, sizes and modification
    times of its files, read from the file system listing only."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listing = fs.listFiles(hpath, True)
    parts = []
    while listing.hasNext():
        st = listing.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode("utf-8")).hexdigest()


def materialize(spark: SparkSession, name: str, report: DataFrame, key: str, store_dir: str,
                force: bool = False, truncated: bool = False) -> tuple[DataFrame, bool]:
    """Return the saved result of ``name`` when its fingerprint equals ``key``
    and ``force`` is false; otherwise compute ``report``, save it in a folder
    of its own, then save the fingerprint record, which names that folder. A
    run that fails leaves the earlier result and its record in place. Returns
    ``(rows, reused)``."""
    if truncated:
        raise TruncatedResult(f"{name}: result was cut short by a row cap and is not saved")
    meta_path = f"{store_dir}/{name}/fingerprint"
    if not force and table_exists(spark, meta_path):
        saved = spark.read.json(meta_path).first()
        if saved is not None and saved["fingerprint"] == key:
            return spark.read.parquet(f"{store_dir}/{name}/{saved['data']}"), True
    data = f"data-{uuid.uuid4().hex}"
    report.write.parquet(f"{store_dir}/{name}/{data}")
    rows = spark.read.parquet(f"{store_dir}/{name}/{data}")
    record = {
        "name": name,
        "fingerprint": key,
        "data": data,
        "saved_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        "row_count": rows.count(),
    }
    spark.createDataFrame([record]).coalesce(1).write.mode("overwrite").json(meta_path)
    return rows, False
