"""Deletion requests: which devices and ids belong to the requested players, and the
tables without them.

One player can use several devices, and one device can carry several attribution ids, so
a request covers everything linked to its id, directly or over further links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.metrics import strip_unicode
from gamepulse.operators.components import connected_components
from gamepulse.plans.storage import with_place


def _reported_ids() -> F.Column:
    """Every attribution id in a row's user properties, trimmed; blank ones are left out."""
    entries = F.filter("user_properties", lambda p: p["key"] == "appsflyer_id")
    ids = F.transform(entries, lambda p: strip_unicode(p["value"]["string_value"]))
    return F.filter(ids, lambda i: i != "")


def erased_nodes(events: DataFrame, requested: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(devices, ids)`` to erase for the ids in ``requested`` (column ``af_id``)."""
    links = (
        events.where(F.col("user_pseudo_id").isNotNull())
        .select(F.concat(F.lit("d"), "user_pseudo_id").alias("device"), F.explode(_reported_ids()).alias("id"))
        .select("device", F.concat(F.lit("a"), "id").alias("id"))
        .distinct()
    )
    asked = (
        requested.select(strip_unicode(F.col("af_id")).alias("af_id"))
        .where(F.col("af_id") != "")
        .select(F.concat(F.lit("a"), "af_id").alias("node"))
        .distinct()
    )
    players = connected_components(links)
    hit = players.join(asked, "node").select("component").distinct()
    nodes = players.join(hit, "component").select("node").union(asked).distinct().checkpoint()

    def named(kind: str, column: str) -> DataFrame:
        return nodes.where(F.col("node").startswith(kind)).select(F.expr("substr(node, 2)").alias(column))

    return named("d", "user_pseudo_id"), named("a", "af_id")


def events_without(events: DataFrame, devices: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows without an erased device or id, unchanged. A row's ids are linked to its
    device, so they are looked up only for rows that have no device."""
    known = events.where(F.col("user_pseudo_id").isNotNull()).join(devices, "user_pseudo_id", "left_anti")
    unknown = with_place(events.where(F.col("user_pseudo_id").isNull()), "_row")
    hit = unknown.select("_row", F.explode(_reported_ids()).alias("af_id")).join(ids, "af_id", "left_semi")
    return known.select(*events.columns).union(unknown.join(hit, "_row", "left_anti").select(*events.columns))


def reports_without(report: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of an install report without an erased id, unchanged."""
    erased = strip_unicode(report["appsflyer_id"]) == ids["af_id"]
    return report.join(ids, erased, "left_anti")
