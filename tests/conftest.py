"""Shared fixtures: a local Spark session, the export folders, a DuckDB twin."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from gamepulse.session import configure

TABLES = ("game_events", "paid_installs", "organic_installs")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise pytest.UsageError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gamepulse-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("gamepulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql):
    """Spark result equals the DuckDB statement's result, ignoring row order."""
    got = rows_of(df)
    want = duck_rows(con, sql)
    cols = [d[0] for d in con.execute(sql).description]
    assert df.columns == cols, (df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:5]
