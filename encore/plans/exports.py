"""Publishing a build, CSV export of the five flat feeds, and a warehouse from such files."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from encore import schemas
from encore.plans import models
from encore.plans.feeds import FEEDS_CTE
from encore.plans.warehouse import BUILD_ORDER, RESTS_ON, StoredWarehouse, Warehouse
from encore.sources.csv import load_feed_csv, read_csv, write_csv
from encore.sources.tables import keep_table

#: Feed tables by the folder name they are exported under.
EXPORTED_FEEDS = {
    "current_user_recently_played": "songplays",
    "current_user_top_tracks": "top_tracks",
    "current_user_top_artists": "top_artists",
    "current_user_playlists": "playlists",
    "playlist_items": "playlist_items",
}


def export_feeds(warehouse: Warehouse, out_dir: str) -> DataFrame:
    """Write the five feeds as CSV folders under ``out_dir``; return the play feed read back.

    The read-back play feed has the play feed's schema and equals it, except that empty
    text comes back as NULL.
    """
    out = out_dir.rstrip("/")
    for folder, feed in EXPORTED_FEEDS.items():
        write_csv(getattr(warehouse, feed), f"{out}/{folder}")
    return read_csv(warehouse.spark, f"{out}/current_user_recently_played", schemas.SONGPLAYS)


def build_and_export(warehouse: Warehouse, build_dir: str, out_dir: str) -> DataFrame:
    """Rebuild the warehouse under ``build_dir`` and export its feeds if all checks pass.

    A failing check raises :class:`~encore.plans.warehouse.QualityCheckFailed`: its report is
    stored, and nothing is exported.
    """
    warehouse.refresh(build_dir, fail_on_check=True)
    return export_feeds(StoredWarehouse(warehouse.spark, build_dir), out_dir)


def publish(warehouse: Warehouse, out_dir: str) -> DataFrame:
    """Build the warehouse anew and replace the published one if every check passes.

    The tables, the check report and the CSV files (``csv`` inside the build's folder) of a
    build lie together; readers (:class:`~encore.plans.warehouse.StoredWarehouse`) follow a
    record under ``out_dir`` that names the build only once all of it is there. When a check
    fails, only the report and the unpublished tables are left: no CSV is written, and the last
    published version stays. Returns a row for every dimension, fact and view: ``table_name,
    row_count, failed_checks, published``.
    """
    built = warehouse.build(out_dir)
    if not built.failed:
        export_feeds(built, f"{built.out_dir}/csv")
        built.publish()
    return warehouse.spark.createDataFrame(
        [(name, count, built.failed, not built.failed) for name, count in built.counts.items()
         if name.startswith(("dim_", "fct_", "vw_"))],
        "table_name string, row_count bigint, failed_checks bigint, published boolean")


class FeedWarehouse(Warehouse):
    """A warehouse whose models rest on the given feeds alone, such as loaded CSV files.

    ``feeds`` has the five feed tables by name (see :data:`EXPORTED_FEEDS`). Feeds, dimensions
    and facts are stored under the names that ``area`` has for them.
    """

    def __init__(self, spark: SparkSession, area: str, feeds: dict[str, DataFrame]):
        super().__init__(spark, area)
        self.feeds = {feed: keep_table(feeds[feed], area, name)
                      for name, feed in EXPORTED_FEEDS.items()}

    def _hold(self, name: str, df: DataFrame) -> DataFrame:
        return keep_table(df, self.root, name)

    def part(self, feed: str, columns: Iterable[str]) -> DataFrame:
        return self.feeds[feed].select(*columns)

    songplays = property(lambda self: self.feeds["songplays"])
    top_tracks = property(lambda self: self.feeds["top_tracks"])
    top_artists = property(lambda self: self.feeds["top_artists"])
    playlists = property(lambda self: self.feeds["playlists"])
    playlist_items = property(lambda self: self.feeds["playlist_items"])

    @cached_property
    def dim_tracks(self) -> DataFrame:
        return self._hold("dim_tracks", models.dim_tracks(self.songplays, self.top_tracks))

    @cached_property
    def dim_artists(self) -> DataFrame:
        return self._hold("dim_artists", models.dim_artists(
            self.songplays, self.top_tracks, self.top_artists))

    def counts(self) -> DataFrame:
        """Build every model, run all checks and count: ``table_name, row_count, failed_checks``."""
        tables = {name: self.feeds[feed] for name, feed in EXPORTED_FEEDS.items()}
        for name in models_in_order():
            tables[name] = self.table(name)
            tables[name].createOrReplaceTempView(name)
        report = keep_table(self.quality_report(), self.root, "quality_report")
        failed = report.where("NOT passed").count()
        return self.spark.createDataFrame(
            [(name, table.count(), failed) for name, table in tables.items()],
            "table_name string, row_count bigint, failed_checks bigint")


def models_in_order() -> list[str]:
    return [name for name, _ in BUILD_ORDER if name in RESTS_ON]


def warehouse_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the five feed CSV folders below ``folder``, build all models and run the checks."""
    feeds = {feed: load_feed_csv(spark, f"{folder.rstrip('/')}/{name}", feed)
             for name, feed in EXPORTED_FEEDS.items()}
    return FeedWarehouse(spark, folder, feeds).counts()


# --- the results as DuckDB statements ---------------------------------------------
# The play feed as it reads back from CSV: empty text becomes NULL.

CSV_EXPORT_SQL = f"""WITH {FEEDS_CTE}
SELECT {", ".join(f"nullif({f.name}, '') AS {f.name}" if f.dataType.typeName() == "string"
                  else f.name for f in schemas.SONGPLAYS.fields)}
FROM songplays"""
