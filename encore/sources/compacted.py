"""The landing area stored once more by fetch day, without copies, for runs that read few days.

Every run stores only the fetch days that have new pages, in a version folder of its own, and
then records which version holds each day. Readers take the recorded folders alone, so that a
run that was stopped half-way leaves nothing behind that they would see.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages in one stored file, about.
PAGES_PER_FILE = 50_000
_DAYS = ("table_name string, fetched_on date, landed_rows bigint, stored_rows bigint, "
         "version string, stored_at timestamp_ntz")


class CompactedLanding:
    """Landed pages by fetch day under ``path``, each page once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        spark.createDataFrame([], _DAYS).write.partitionBy("table_name").mode("ignore").parquet(
            f"{self.path}/days")

    def days(self) -> DataFrame:
        """The newest record of every table and fetch day."""
        days = self.spark.read.schema(_DAYS).parquet(f"{self.path}/days")
        return days.groupBy("table_name", "fetched_on").agg(F.max_by(
            F.struct("landed_rows", "stored_rows", "version"), "stored_at").alias("newest")).select(
            "table_name", "fetched_on", "newest.*")

    def update(self, table: str, pages: DataFrame) -> None:
        """Store the fetch days of ``pages``, all that has landed, that have grown since last time.

        Landing areas only grow, so a day with as many rows as before has no new page. A day is
        spread over files by its size, and pages meet their copies in the shuffle that does it.
        """
        day = F.to_date("fetched_at").alias("fetched_on")
        landed = pages.groupBy(day).agg(F.count("*").alias("landed_rows"))
        known = self.days().where(F.col("table_name") == table).select(
            "fetched_on", "landed_rows")
        # A row a day: it grows with the calendar, not with the pages.
        grown = self.spark.createDataFrame(landed.exceptAll(known).collect(), landed.schema)
        if grown.isEmpty():
            return
        version = uuid.uuid4().hex
        folder = f"{self.path}/{table}/{version}"
        files = F.ceil(F.col("landed_rows") / PAGES_PER_FILE)
        keys = [c for c in pages.columns if c != "body"]
        grown = grown.withColumnRenamed("fetched_on", "day")
        rows = pages.select("*", day).join(F.broadcast(grown), F.col("fetched_on").eqNullSafe(
            F.col("day"))).withColumn("_file", F.pmod(F.xxhash64(*keys), files)).drop(
            "day", "landed_rows")
        rows.repartition("fetched_on", "_file").distinct().drop("_file").write.partitionBy(
            "fetched_on").parquet(folder)
        stored = self.spark.read.schema("fetched_at timestamp_ntz, fetched_on date").parquet(
            folder).groupBy("fetched_on").agg(F.count("*").alias("stored_rows"))
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        record = grown.join(
            stored, F.col("day").eqNullSafe(F.col("fetched_on"))).select(
            "fetched_on", "landed_rows", "stored_rows",
            F.lit(version).alias("version"), F.lit(now).cast("timestamp_ntz").alias("stored_at"))
        # A folder for each table: tables may be stored at the same time.
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/days/table_name={table}")

    def read(self, table: str, schema, days: Iterable[dt.date] | None = None) -> DataFrame:
        """The stored pages of ``table``; with ``days`` only those folders are opened."""
        held = self.days().where(F.col("table_name") == table)
        if days is not None:
            held = held.where(F.col("fetched_on").isin(list(days)))
        versions = held.groupBy("version").agg(F.collect_list(F.coalesce(
            F.col("fetched_on").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))).alias("days"))
        paths = [f"{self.path}/{table}/{v}/fetched_on={d}" for v, ds in versions.collect() for d in ds]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def compact_landing(spark: SparkSession, path: str, landed: dict[str, DataFrame]) -> DataFrame:
    """Bring the store under ``path`` up to date with ``landed``, tables by name.

    Returns ``table_name, fetched_on, landed_rows, stored_rows``: rows landed, copies included,
    and rows stored of every fetch day.
    """
    store = CompactedLanding(spark, path)
    with ThreadPoolExecutor(len(landed)) as pool:
        list(pool.map(store.update, *zip(*landed.items())))
    return store.days().drop("version")


# --- the result as a DuckDB statement ---------------------------------------------

COMPACT_LANDING_SQL = "\nUNION ALL ".join(f"""
SELECT '{table}' AS table_name, CAST(fetched_at AS DATE) AS fetched_on,
       CAST(sum(copies) AS BIGINT) AS landed_rows, count(*) AS stored_rows
FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL) GROUP BY ALL""" for table in (
    "played_pages", "top_track_pages", "top_artist_pages", "playlist_pages", "playlist_item_pages",
    "audio_lookups", "artist_lookups"))
