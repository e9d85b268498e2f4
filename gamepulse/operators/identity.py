"""Devices and attribution ids linked into one player: connected components.

The graph is bipartite: a device is joined to every id it ever reported.
Device and id names are kept apart by a prefix, and ids sort first, so the
smallest node of a component is its smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.metrics import strip_unicode
from gamepulse.functions.params import user_property_str
from gamepulse.operators.components import connected_components


def identity_edges(kept: DataFrame) -> DataFrame:
    """Distinct ``(user_pseudo_id, af_id)`` pairs: every non-empty trimmed
    attribution id a device reported."""
    aid = strip_unicode(user_property_str("appsflyer_id"))
    return (
        kept.where(user_property_str("appsflyer_id").isNotNull())
        .select("user_pseudo_id", aid.alias("af_id"))
        .where(F.col("af_id") != "")
        .distinct()
    )


def connected_ids(edges: DataFrame) -> DataFrame:
    """``(user_pseudo_id, cluster)``: the smallest id in each device's component."""
    nodes = edges.select(F.concat(F.lit("a"), "af_id"), F.concat(F.lit("d"), "user_pseudo_id"))
    return (
        connected_components(nodes)
        .where(F.col("node").startswith("d"))
        .select(F.expr("substr(node, 2)").alias("user_pseudo_id"), F.expr("substr(component, 2)").alias("cluster"))
    )


def device_identity_clusters(kept: DataFrame) -> DataFrame:
    """One row per device with an attribution id: its cluster (smallest id of
    its component, code-point order), and the ids and devices in it."""
    edges = identity_edges(kept)
    labels = connected_ids(edges)
    ids = edges.join(labels, "user_pseudo_id").groupBy("cluster").agg(
        F.count_distinct("af_id").alias("ids")
    )
    devices = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("devices"))
    return labels.join(ids, "cluster").join(devices, "cluster").select(
        "user_pseudo_id", "cluster", "ids", "devices"
    )


# --- DuckDB statements ------------------------------------------------------


def _clusters_sql() -> str:
    from gamepulse.operators.churn import _AID, KEPT_SQL
    from gamepulse.operators.installs import _strip

    return f"""
WITH RECURSIVE edges AS (
  SELECT DISTINCT user_pseudo_id, {_strip(_AID)} AS af_id FROM ({KEPT_SQL})
  WHERE {_AID} IS NOT NULL AND {_strip(_AID)} <> ''),
walk(user_pseudo_id, label) AS (
  SELECT user_pseudo_id, af_id FROM edges
  UNION
  SELECT e2.user_pseudo_id, w.label FROM walk w
  JOIN edges e1 ON e1.user_pseudo_id = w.user_pseudo_id JOIN edges e2 ON e2.af_id = e1.af_id),
lab AS (SELECT user_pseudo_id, min(label) AS cluster, count(DISTINCT label) AS ids FROM walk GROUP BY 1)
SELECT user_pseudo_id, cluster, CAST(ids AS BIGINT) AS ids,
  CAST(count(*) OVER (PARTITION BY cluster) AS BIGINT) AS devices
FROM lab
"""


DEVICE_IDENTITY_CLUSTERS_SQL = _clusters_sql()
