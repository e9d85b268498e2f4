"""First rows per group by an order, safe against one group holding a large
share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_k_per_group(df: DataFrame, keys: list[str], order: list, k: int, salt_buckets: int = 32) -> DataFrame:
    """Rows ranked 1..k within each group of ``keys`` by ``order``, with the
    rank in column ``n``.

    A plain window would sort every row of a hot group in one task. Here each
    group is first split into ``salt_buckets`` hashed slices and only the
    first k rows of each slice survive; the final ranking then sees at most
    ``k * salt_buckets`` rows per group. Rows equal in every order column are
    interchangeable for the rank.
    """
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    by_slice = Window.partitionBy(*keys, "_salt").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(by_slice)).where(F.col("_r") <= k)
    by_group = Window.partitionBy(*keys).orderBy(*order)
    return (
        local.drop("_r", "_salt")
        .withColumn("n", F.row_number().over(by_group))
        .where(F.col("n") <= k)
    )
