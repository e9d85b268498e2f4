"""The report chains shared by several jobs, assembled lazily from tables.

Each returns DataFrames; nothing is collected. A job that reads one of
these several times lets Spark reuse the shuffle outputs of the common plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.operators import churn, installs
from gamepulse.operators.campaigns import device_links, install_links
from gamepulse.session import checkpoint_root
from gamepulse.sources.events import drop_clock_skew, export_window


def install_range(events: DataFrame, start=None, end=None) -> tuple:
    """First and last install day that reports cover. A side that isn't given follows the
    export: from two months before its first day, to the day before its last, which is partial."""
    if start is None or end is None:
        days = export_window(events).select(F.add_months("lo", -2).alias("start"), F.date_sub("hi", 1).alias("end")).first()
        start, end = start or days.start, end or days.end
    return start, end


def installs_table(reports: DataFrame, start=None, end=None) -> DataFrame:
    """Report lines to one install per attribution id."""
    return installs.dedupe_installs(installs.normalise_installs(reports, start, end))


def matched_players(events: DataFrame, reports: DataFrame, start=None, end=None) -> DataFrame:
    """Device summaries over the clock-skew-filtered events, merged per install."""
    summaries = churn.player_summaries(drop_clock_skew(events))
    return churn.matched_players(summaries, installs_table(reports, *install_range(events, start, end)))


def published_players(events: DataFrame, reports: DataFrame, start=None, end=None) -> DataFrame:
    return churn.publish_players(matched_players(events, reports, start, end))


def last_day(events: DataFrame) -> DataFrame:
    """One row with column ``last``: the latest shard day."""
    return export_window(events).select(F.col("hi").alias("last"))


def campaign_inputs(events: DataFrame, reports: DataFrame, start=None, end=None):
    """``(kept events, install attributes, device map, last day)`` for the
    campaign reports. The matched devices are written to the checkpoint folder,
    so however often a report uses them, the events' user properties are read once."""
    checkpoint_root(events.sparkSession)
    kept = drop_clock_skew(events)
    links = device_links(kept).join(installs_table(reports, *install_range(events, start, end)), "af_id").checkpoint()
    attrs, device_map = install_links(links)
    return kept, attrs, device_map, last_day(events)
