"""Access to a data folder holding the trip tables as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridelake.sources.tables import read_trip_table
from ridelake.sources.topics import TopicSource

MAIN_TOPIC = "ride-trips"
REPLAY_TOPIC = "ride-trips-replay"
TRIP_TOPICS = (MAIN_TOPIC, REPLAY_TOPIC)


@dataclass(frozen=True)
class TripData:
    """Tables of one data folder: trips, legacy trips, messages and lookups."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def trips(self) -> DataFrame:
        """Stored trips with the 24 declared columns and types."""
        return read_trip_table(self.spark, self.path("trip_records"))

    def legacy(self) -> DataFrame:
        return self.table("legacy_trips")

    def zones(self) -> DataFrame:
        return self.table("zones")

    def licenses(self) -> DataFrame:
        return self.table("licenses")

    def messages(self) -> DataFrame:
        return self.table("trip_messages")

    def topic_source(self) -> TopicSource:
        """The broker records of this folder, be the table one file or a folder of files.

        A stream reads a single file only by a pattern, so the name stands in braces.
        """
        return TopicSource(path=f"{self.folder.rstrip('/')}/{{trip_messages.parquet}}")
