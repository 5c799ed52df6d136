"""The stored artist attribute history, extended as new artist lookups land.

New lookups are appended as observations (one row per looked-up artist: time, list position,
popularity, followers, genres). The versions follow from the observations when they are read,
so that a late lookup takes its place in time order, an update writes no more than it brings,
and one that is repeated or was stopped half-way changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.plans.catalogs import HISTORY_COLUMNS, artist_observations, attribute_versions

_SCHEMA = ("artist_id string, fetched_at timestamp_ntz, pos int, artist_popularity int, "
           "artist_followers bigint, genres array<string>")


class ArtistHistoryStore:
    """Artist attribute versions, from the observations stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        spark.createDataFrame([], _SCHEMA).write.mode("ignore").parquet(path)

    def update(self, artist_lookups: DataFrame) -> None:
        """Add newly landed artist lookups."""
        artist_observations(artist_lookups).write.mode("append").parquet(self.path)

    def add_new(self, artist_lookups: DataFrame) -> None:
        """Add those of all landed lookups whose fetch time isn't stored yet."""
        stored = self.spark.read.schema(_SCHEMA).parquet(self.path)
        self.update(artist_lookups.join(stored.select("fetched_at").distinct(), "fetched_at",
                                        "left_anti"))

    def read(self) -> DataFrame:
        """The history with the columns of ``artist_attribute_history``."""
        seen = self.spark.read.schema(_SCHEMA).parquet(self.path)
        return attribute_versions(seen.distinct()).select(*HISTORY_COLUMNS)
