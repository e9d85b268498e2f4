"""An export folder: the event log and the two install reports side by side."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gamepulse.sources.events import read_events
from gamepulse.sources.installs import read_install_reports


@dataclass(frozen=True)
class Export:
    """Tables of one export folder holding ``game_events.parquet``,
    ``paid_installs.parquet`` and ``organic_installs.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def events(self) -> DataFrame:
        return read_events(self.spark, self.path("game_events"))

    def install_reports(self) -> DataFrame:
        return read_install_reports(
            self.spark, self.path("paid_installs"), self.path("organic_installs")
        )
