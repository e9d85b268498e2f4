"""Read-only ad-hoc SQL over the export tables, with a row cap."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 100_000
MAX_ROWS_LIMIT = 1_000_000

_LEADING = re.compile(r"^\s*(?:(?:--[^\n]*\n)|(?:/\*.*?\*/)|\s)*", re.S)
_READ_ONLY_START = ("select", "with", "values", "table", "from")
# Physical operators that write or change state; a query plan has none. A plan's line
# opens with the operator's name, so that texts within a query are not taken for one.
_WRITE_NODE = re.compile(r"^[\s:|+*-]*(?:\(\d+\)\s*)?(?:Execute\s+)?\w*(?:Command|InsertInto|WriteFiles|AppendData|OverwriteBy)", re.M)
# Functions that call any Java method, and the clause that can spell their names in parts.
_OPEN_CALL = re.compile(r"\b(?:reflect|try_reflect|java_method|identifier)`?\s*(?:\(|/\*|--)", re.I)

# A name that the query reads from, in parts, as the parsed plan lists it.
_READS = re.compile(r"UnresolvedRelation \[([^\]]*)\]")


class NotReadOnly(ValueError):
    """The statement could change data or metadata."""


def check_read_only(spark: SparkSession, sql: str) -> None:
    """Refuse anything but a single query: the text must open with a query
    keyword and call no Java methods, and the plan Spark makes for it (``EXPLAIN``
    plans without running) must contain no writing or command node."""
    body = _LEADING.sub("", sql)
    first = body.split(None, 1)[0].lower() if body.split() else ""
    if first not in _READ_ONLY_START:
        raise NotReadOnly(f"only queries are allowed, got {first!r}")
    if _OPEN_CALL.search(sql):
        raise NotReadOnly("calls of Java methods and computed names are not allowed")
    if _WRITE_NODE.search(spark.sql(f"EXPLAIN {sql}").first()[0]):
        raise NotReadOnly("the statement plans a write or a command")


def check_tables(spark: SparkSession, sql: str, names: set[str]) -> None:
    """Refuse a query that reads anything but the tables ``names``: a file by its path, or a
    table or view of the catalog. Names that the query itself defines (``WITH``) are free."""
    for name in _READS.findall(spark.sql(f"EXPLAIN EXTENDED {sql}").first()[0]):
        known = name.lower() in {n.lower() for n in names}
        if not known and ("," in name or spark.catalog.tableExists(f"`{name}`")):
            raise NotReadOnly(f"only the given tables may be read, not {name!r}")


def adhoc_query(spark: SparkSession, sql: str, tables: dict[str, DataFrame],
                max_rows: int = DEFAULT_MAX_ROWS) -> tuple[DataFrame, bool]:
    """Run a read-only query over ``tables`` (registered as temporary views by
    name). Returns at most ``max_rows`` rows and whether more existed; the cap
    is planned as a limit of ``max_rows + 1`` so only the rows kept are read
    back to decide truncation."""
    if not 1 <= max_rows <= MAX_ROWS_LIMIT:
        raise ValueError(f"max_rows must be within 1..{MAX_ROWS_LIMIT}")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    check_read_only(spark, sql)
    check_tables(spark, sql, set(tables))
    probe = spark.sql(sql).limit(max_rows + 1).checkpoint(eager=True)
    truncated = probe.count() > max_rows
    return probe.limit(max_rows), truncated


def with_truncated_flag(rows: DataFrame, truncated: bool) -> DataFrame:
    return rows.withColumn("truncated", F.lit(truncated))
