"""Connected components of a graph given as a table of edges.

Each round applies two steps to the edge table. The large step links every
larger neighbour of a node to the node's smallest neighbour; the small step
links a node and its smaller neighbours to the smallest of them. Both keep
components as they are and shorten paths, so long chains settle in a number
of rounds that grows with the logarithm of their length. A step is an
aggregate combined map-side and an equi-join, which adaptive execution can
split at a node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.session import checkpoint_root


def _large_step(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("_m")).select(
        "node", F.least("node", "_m").alias("smallest")
    )
    return (
        both.join(smallest, "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )


def _small_step(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    others = edges.join(smallest, "high").select(F.col("low").alias("high"), F.col("smallest").alias("low"))
    return others.where(F.col("high") != F.col("low")).union(smallest).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another one.

    ``edges`` has two columns of one orderable type; direction, repeats, nulls
    and loops do not matter. ``component`` is the smallest node reachable.
    """
    checkpoint_root(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    now = (
        edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    )
    seen = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        now = _small_step(_large_step(now)).checkpoint()
    roots = now.select("low").distinct()
    return now.toDF("node", "component").union(roots.select("low", F.col("low").alias("component")))
