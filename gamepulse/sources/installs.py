"""Install-attribution reports: a paid and an organic report of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.schemas import INSTALL_REPORT_SCHEMA

REPORT_COLUMNS = ("origin", "row_no", "appsflyer_id", "install_time", "media_source", "campaign")

# Header names under which each field has been delivered, in priority order.
HEADER_ALIASES = {
    "appsflyer_id": ("AppsFlyer ID", "appsflyer_id"),
    "install_time": ("Install Time", "install_time", "install_date"),
    "media_source": ("Media Source", "Media Source (pid)", "media_source"),
    "campaign": ("Campaign", "Campaign (c)", "campaign"),
}


def read_install_table(spark: SparkSession, path: str) -> DataFrame:
    """A report already landed as Parquet, with the declared all-text schema."""
    return spark.read.schema(INSTALL_REPORT_SCHEMA).parquet(path)


def read_install_csv(spark: SparkSession, path: str) -> DataFrame:
    """A report as downloaded: headed UTF-8 CSV files, optional BOM, every column text.

    Each file is read by its own header, so names and order may differ between
    files; a field takes the first non-empty value among its aliases. ``row_no``
    numbers the lines of all files in the order of file names, then of lines, so a
    later file's rows are newer (``multiLine`` keeps each file in one split, so
    the order within a file is the file order).
    """
    # No line has more columns than commas and one; headers are the lines that count.
    width = spark.read.text(path).agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    columns = [f"c{i}" for i in range(width)]
    raw = (
        spark.read.schema(", ".join(f"{c} string" for c in columns))
        .option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .csv(path)
    )
    lines = raw.select(
        F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_pos"), F.array(*columns).alias("_line")
    )
    # One row per file: its header, where it stands, and how many lines the files before it hold.
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = lines.groupBy("_file").agg(
        F.min("_pos").alias("_first"), F.min_by("_line", "_pos").alias("_header"), (F.count(F.lit(1)) - 1).alias("_lines")
    ).select(
        "_file", "_first", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"),
        # A byte-order mark can stick to the first name.
        F.transform("_header", lambda name: F.regexp_replace(name, "^\ufeff", "")).alias("_header"),
    )

    def value(name: str) -> F.Column:
        return F.nullif(F.get("_line", F.array_position("_header", F.lit(name)).cast("int") - 1), F.lit(""))

    fields = [F.coalesce(*map(value, aliases), F.lit("")).alias(field) for field, aliases in HEADER_ALIASES.items()]
    row_no = F.col("_before") + F.col("_pos") - F.col("_first")
    return lines.join(files, "_file").where(F.col("_pos") > F.col("_first")).select(row_no.alias("row_no"), *fields)


def union_install_reports(paid: DataFrame, organic: DataFrame) -> DataFrame:
    """Both reports as one text table with the report of origin and line order.
    Values are copied unchanged: no trimming, case folding or blank-to-null."""
    cols = [c for c in REPORT_COLUMNS if c != "origin"]
    return paid.select(F.lit("paid").alias("origin"), *cols).unionByName(
        organic.select(F.lit("organic").alias("origin"), *cols)
    )


def read_install_reports(spark: SparkSession, paid_path: str, organic_path: str) -> DataFrame:
    """Read the paid and organic reports (Parquet) into one text table."""
    return union_install_reports(
        read_install_table(spark, paid_path), read_install_table(spark, organic_path)
    )
