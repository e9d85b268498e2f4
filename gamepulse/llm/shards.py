"""Documents dealt into shards of limited size by extendible hashing.

A shard is named by the first bits of its documents' hashes. All start in one shard with
no bits; a shard over the limit splits on one more bit, and the others stay as they are,
so adding documents moves only those of shards that overflow. The directory is worked out
from byte counts of hash cells, a dozen bits at a time, without moving any document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.session import checkpoint_root

#: Bits looked at in one pass; a pass has at most two to this power cells for each split shard.
BITS_PER_PASS = 12
_KEY_BITS = 48


def _directory(rows: DataFrame, known: int, depth: int, max_bytes: int) -> DataFrame:
    """For each cell of ``depth`` bits, the smallest prefix of ``known`` bits or more that fits, if any."""
    cells = rows.groupBy(F.expr(f"shiftrightunsigned(hash, {64 - depth})").alias("cell")).agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n")
    )
    steps = cells.withColumn("depth", F.explode(F.sequence(F.lit(known), F.lit(depth)))).withColumn(
        "prefix", F.expr(f"if(depth = 0, 0L, shiftrightunsigned(cell, {depth} - depth))")
    )
    sizes = steps.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("n"))
    fits = sizes.where((F.col("shard_bytes") <= max_bytes) | (F.col("n") == 1) | (F.col("depth") == 64)).drop("n")
    return (
        steps.join(fits, ["depth", "prefix"])
        .groupBy("cell")
        .agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("shard"))
    )


def assign_shards(docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard of every document, so that no shard's texts exceed ``max_bytes`` of UTF-8.

    Returns one row per input row: ``id_col``, ``n_bytes``, ``shard`` (its bits, ``''`` if one
    shard holds all) and ``shard_bytes``. Only a document over the limit exceeds it, in a
    shard of its own. Rows with one id stay together unless they alone exceed the limit;
    then they split as others do. A null text has no bytes; a null id is an id like others.
    """
    checkpoint_root(docs.sparkSession)
    key, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    low = (1 << (64 - _KEY_BITS)) - 1
    rows = docs.select(
        key.alias("id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"),
        F.xxhash64(key).bitwiseAND(F.lit(~low)).bitwiseOR(
            F.xxhash64(key, F.monotonically_increasing_id()).bitwiseAND(F.lit(low))
        ).alias("hash"),
    ).checkpoint()
    done, known = [], 0
    while True:
        depth = min(64, known + BITS_PER_PASS)
        found = rows.withColumn("cell", F.expr(f"shiftrightunsigned(hash, {64 - depth})")).join(
            _directory(rows, known, depth, max_bytes), "cell", "left"
        )
        done.append(found.where("shard is not null").select("id", "bytes", "shard.*"))
        rows = found.where("shard is null").select("id", "bytes", "hash")
        if depth == 64 or rows.isEmpty():
            break
        rows, known = rows.checkpoint(), depth + 1
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out.select(
        F.col("id").alias(id_col),
        F.col("bytes").alias("n_bytes"),
        F.expr("lpad(bin(prefix), depth, '0')").alias("shard"),
        "shard_bytes",
    )
