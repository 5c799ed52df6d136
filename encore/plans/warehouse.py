"""The warehouse over one landing area: every table of the build, lazily, by name.

:class:`Warehouse` wires the feed, model and check steps together. Each property is a
lazy DataFrame; nothing runs until a caller asks for rows or :meth:`Warehouse.refresh`
writes the tables. ``refresh`` is the end-to-end build: it materializes the catalogues and
feeds first (so the marts and the 31 checks read stored tables instead of re-deriving them
from nested pages), rebuilds every mart, registers staging and analysis views for SQL, runs
the checks and records the report.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans import catalogs, feeds, models, operations, quality
from encore.session import shared_dir
from encore.sources.landed import read_landed
from encore.sources.tables import newest_version, read_table, record_version, write_table

#: Tables of a build, in dependency order, with the kind of object each one is.
BUILD_ORDER = [
    ("ingest_songplays", "feed"),
    ("ingest_top_tracks", "feed"),
    ("ingest_top_artists", "feed"),
    ("ingest_playlists", "feed"),
    ("ingest_playlist_items", "feed"),
    ("stg_songplays", "view"),
    ("stg_top_tracks", "view"),
    ("stg_top_artists", "view"),
    ("dim_tracks", "table"),
    ("dim_artists", "table"),
    ("dim_albums", "table"),
    ("fct_songplays", "table"),
    ("fct_top_tracks", "table"),
    ("fct_top_artists", "table"),
    ("vw_songplays_albums", "view"),
    ("vw_songplays_genres", "view"),
    ("vw_top_track_genres", "view"),
    ("vw_top_artist_genres", "view"),
]


#: Stored tables by dependency level; the tables of one level are written concurrently.
STORE_LEVELS = [
    ["audio_catalog", "artist_catalog"],
    ["ingest_songplays", "ingest_top_tracks", "ingest_top_artists", "ingest_playlists",
     "ingest_playlist_items"],
    ["dim_tracks", "dim_artists", "dim_albums", "fct_songplays", "fct_top_tracks",
     "fct_top_artists"],
]

#: One-row-per-id dimensions a build can add.
CURRENT_DIMENSIONS = [("dim_tracks_latest", "table"), ("dim_artists_latest", "table"),
                      ("dim_albums_latest", "table")]

#: What each model is built from directly.
RESTS_ON = {
    "stg_songplays": ["ingest_songplays"],
    "stg_top_tracks": ["ingest_top_tracks"],
    "stg_top_artists": ["ingest_top_artists"],
    "dim_tracks": ["stg_songplays", "stg_top_tracks"],
    "dim_albums": ["stg_songplays", "stg_top_tracks"],
    "dim_artists": ["stg_songplays", "stg_top_tracks", "stg_top_artists"],
    "fct_songplays": ["stg_songplays"],
    "fct_top_tracks": ["stg_top_tracks"],
    "fct_top_artists": ["stg_top_artists"],
    "vw_songplays_albums": ["fct_songplays", "dim_tracks", "dim_albums"],
    "vw_songplays_genres": ["fct_songplays", "dim_artists"],
    "vw_top_track_genres": ["fct_top_tracks", "dim_artists"],
    "vw_top_artist_genres": ["fct_top_artists", "dim_artists"],
}


def needed_for(model: str) -> list[tuple[str, str]]:
    """``model`` and all that it rests on, with the kind of each, in dependency order."""
    if model not in RESTS_ON:
        raise ValueError(f"{model} is no model; choose one of {', '.join(RESTS_ON)}")
    needed, left = set(), [model]
    while left:
        needed.add(name := left.pop())
        left += RESTS_ON.get(name, [])
    return [(name, kind) for name, kind in BUILD_ORDER if name in needed]


#: Tables a build stores; the rest are views over them.
STORED = {"audio_catalog", "artist_catalog", "ingest_songplays", "ingest_top_tracks",
          "ingest_top_artists", "ingest_playlists", "ingest_playlist_items", "dim_tracks",
          "dim_artists", "dim_albums", "fct_songplays", "fct_top_tracks", "fct_top_artists"}


class QualityCheckFailed(RuntimeError):
    """Raised after a build whose quality report has failing checks."""


class Warehouse:
    """All tables derived from the landing area at ``root``.

    ``time_range`` selects the top-list range the top-track and top-artist feeds use.
    ``resolve="latest"`` builds the three dimensions with one current row per id (the
    newest feed row) instead of one row per distinct attribute combination, so a changed
    follower count no longer duplicates an artist in the genre views. ``validate=True``
    leaves out pages that break a page rule (:func:`encore.plans.operations.validate_pages`)
    before anything reads them.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 time_range: str = feeds.DEFAULT_RANGE, resolve: str = "distinct",
                 validate: bool = False):
        if resolve not in ("distinct", "latest"):
            raise ValueError("resolve must be 'distinct' or 'latest'")
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.time_range = time_range
        self.resolve = resolve
        self.validate = validate

    def _hold(self, name: str, df: DataFrame) -> DataFrame:
        """Hook for a built warehouse to store ``df`` as table ``name``."""
        return df

    def landed(self, table: str, columns: Iterable[str] | None = None) -> DataFrame:
        """Landed pages; with ``columns`` their tracks have only what these are made of."""
        pages = read_landed(self.spark, self.root, table, self.fmt, columns)
        if not self.validate:
            return pages
        checked = operations.validate_pages(pages, table)
        return checked.where(~F.col("quarantined")).drop("problems", "quarantined")

    # catalogues
    @cached_property
    def audio_catalog(self) -> DataFrame:
        lookups = self.landed("audio_lookups")
        return self._hold("audio_catalog", catalogs.audio_catalog(lookups))

    @cached_property
    def artist_catalog(self) -> DataFrame:
        lookups = self.landed("artist_lookups")
        return self._hold("artist_catalog", catalogs.artist_catalog(lookups))

    # feeds
    def _track_feed(self, feed: str, columns: Iterable[str] | None = None) -> DataFrame:
        wants = lambda known: columns is None or not set(known).isdisjoint(columns)
        lookups = (self.audio_catalog if wants(feeds.AUDIO_COLUMNS) else None,
                   self.artist_catalog if wants(feeds.PROFILE_COLUMNS) else None)
        if feed == "songplays":
            return feeds.songplays_feed(self.landed("played_pages", columns), *lookups, columns)
        if feed == "top_tracks":
            return feeds.top_tracks_feed(self.landed("top_track_pages", columns), *lookups,
                                         self.time_range, columns)
        return feeds.playlist_items_feed(self.landed("playlist_pages"),
                                         self.landed("playlist_item_pages", columns), *lookups,
                                         columns)

    def part(self, feed: str, columns: Iterable[str]) -> DataFrame:
        """``columns`` of ``songplays``, ``top_tracks`` or ``playlist_items``.

        Reads only the fields that these columns are made of and joins a catalogue only for
        columns that come from it.
        """
        return self._track_feed(feed, columns).select(*columns)

    @cached_property
    def songplays(self) -> DataFrame:
        return self._hold("ingest_songplays", self._track_feed("songplays"))

    @cached_property
    def top_tracks(self) -> DataFrame:
        return self._hold("ingest_top_tracks", self._track_feed("top_tracks"))

    @cached_property
    def playlist_items(self) -> DataFrame:
        return self._hold("ingest_playlist_items", self._track_feed("playlist_items"))

    @cached_property
    def top_artists(self) -> DataFrame:
        feed = feeds.top_artists_feed(self.landed("top_artist_pages"), self.time_range)
        return self._hold("ingest_top_artists", feed)

    @cached_property
    def playlists(self) -> DataFrame:
        return self._hold("ingest_playlists", feeds.playlists_feed(self.landed("playlist_pages")))

    # staging
    @property
    def stg_songplays(self) -> DataFrame:
        return models.staging(self.songplays)

    @property
    def stg_top_tracks(self) -> DataFrame:
        return models.staging(self.top_tracks)

    @property
    def stg_top_artists(self) -> DataFrame:
        return models.staging(self.top_artists)

    # dimensions
    @cached_property
    def dim_tracks(self) -> DataFrame:
        if self.resolve == "latest":
            return self._hold("dim_tracks", self.dim_tracks_latest.drop("fetched_at"))
        tracks = [self.part(f, models.TRACK_OWN_COLUMNS) for f in ("songplays", "top_tracks")]
        dim = models.dim_tracks(*tracks, self.audio_catalog)
        return self._hold("dim_tracks", dim)

    @cached_property
    def dim_artists(self) -> DataFrame:
        if self.resolve == "latest":
            return self._hold("dim_artists", self.dim_artists_latest.drop("fetched_at"))
        credits = [self.part(f, ["artist_id", "artist_name"]) for f in ("songplays", "top_tracks")]
        dim = models.dim_artists(*credits, self.stg_top_artists, self.artist_catalog)
        return self._hold("dim_artists", dim)

    @cached_property
    def dim_albums(self) -> DataFrame:
        if self.resolve == "latest":
            return self._hold("dim_albums", self.dim_albums_latest.drop("fetched_at"))
        dim = models.dim_albums(*[self.part(f, models.ALBUM_DIM_COLUMNS)
                                  for f in ("songplays", "top_tracks")])
        return self._hold("dim_albums", dim)

    @cached_property
    def dim_tracks_latest(self) -> DataFrame:
        dim = models.dim_tracks_latest(self.songplays, self.top_tracks)
        return self._hold("dim_tracks_latest", dim)

    @cached_property
    def dim_artists_latest(self) -> DataFrame:
        dim = models.dim_artists_latest(self.songplays, self.top_tracks, self.top_artists)
        return self._hold("dim_artists_latest", dim)

    @cached_property
    def dim_albums_latest(self) -> DataFrame:
        dim = models.dim_albums_latest(*[self.part(f, [*models.ALBUM_DIM_COLUMNS, "fetched_at"])
                                         for f in ("songplays", "top_tracks")])
        return self._hold("dim_albums_latest", dim)

    # facts
    @cached_property
    def fct_songplays(self) -> DataFrame:
        return self._hold("fct_songplays", self.part("songplays", models.FCT_SONGPLAYS_COLUMNS))

    @cached_property
    def fct_top_tracks(self) -> DataFrame:
        return self._hold("fct_top_tracks", self.part("top_tracks", models.FCT_TOP_TRACKS_COLUMNS))

    @cached_property
    def fct_top_artists(self) -> DataFrame:
        return self._hold("fct_top_artists", models.fct_top_artists(self.stg_top_artists))

    # views
    @property
    def vw_songplays_albums(self) -> DataFrame:
        return models.vw_songplays_albums(self.fct_songplays, self.dim_tracks, self.dim_albums)

    @property
    def vw_songplays_genres(self) -> DataFrame:
        return models.vw_songplays_genres(self.fct_songplays, self.dim_artists)

    @property
    def vw_top_track_genres(self) -> DataFrame:
        return models.vw_top_track_genres(self.fct_top_tracks, self.dim_artists)

    @property
    def vw_top_artist_genres(self) -> DataFrame:
        return models.vw_top_artist_genres(self.fct_top_artists, self.dim_artists)

    def table(self, name: str) -> DataFrame:
        """A built table by its job name (``ingest_songplays``, ``dim_tracks``, ...)."""
        feed_names = {"ingest_songplays": "songplays", "ingest_top_tracks": "top_tracks",
                      "ingest_top_artists": "top_artists", "ingest_playlists": "playlists",
                      "ingest_playlist_items": "playlist_items"}
        return getattr(self, feed_names.get(name, name))

    def check_tables(self, declared=None) -> dict[str, DataFrame]:
        """The tables the declared checks read (all four kinds unless given), by name."""
        if declared is None:
            declared = (quality.NOT_NULL + quality.UNIQUE + quality.EXPRESSIONS
                        + quality.RELATIONSHIPS)
        names = {c[0] for c in declared}
        names |= {c[2] for c in declared if c in quality.RELATIONSHIPS}
        return {n: self.table(n) for n in sorted(names)}

    def quality_report(self) -> DataFrame:
        return quality.quality_report(self.check_tables())

    # --- end-to-end build ------------------------------------------------------------------

    def refresh(self, out_dir: str, fail_on_check: bool = False,
                current_dimensions: bool = False) -> DataFrame:
        """Rebuild every table under ``out_dir`` and return row counts per built table.

        Catalogues, feeds and marts are written as Parquet tables to a new folder for each
        build; staging and analysis views are registered as temporary views under their
        names. The checks then run over the stored tables and their report is stored beside
        them. A finished build is recorded under ``<out_dir>/builds``, and readers
        (:class:`StoredWarehouse`, :func:`stored`) turn to the newest recorded one, so they
        never see half a build. With ``fail_on_check`` a failing check raises
        :class:`QualityCheckFailed` after the report is stored: the build is not recorded,
        and later steps (such as exports) do not run. With ``current_dimensions`` the
        one-row-per-id dimensions (``dim_*_latest``) are stored and counted too.

        Returns ``(table_name, row_count, failed_checks)`` as a small local DataFrame.
        """
        built = self.build(out_dir, current_dimensions)
        if fail_on_check and built.failed:
            raise QualityCheckFailed(
                f"{built.failed} quality checks failed; see {built.out_dir}/quality_report")
        built.publish()
        return self.spark.createDataFrame(
            [(n, c, built.failed) for n, c in built.counts.items()],
            "table_name string, row_count bigint, failed_checks bigint")

    def build(self, out_dir: str, current_dimensions: bool = False) -> _BuiltWarehouse:
        """Store all tables and the check report in a new folder that no reader turns to yet."""
        folder = f"{out_dir.rstrip('/')}/build-{uuid.uuid4().hex}"
        built = _BuiltWarehouse(self, folder, STORED | {n for n, _ in CURRENT_DIMENSIONS})
        latest = [n for n, _ in CURRENT_DIMENSIONS] if current_dimensions else []
        for level in [*STORE_LEVELS, latest]:
            built.store_concurrently(level)
        built.counts = {n: built.table(n).count() for n in [*(n for n, _ in BUILD_ORDER), *latest]}
        report = write_table(quality.quality_report(built.check_tables()),
                             f"{folder}/quality_report")
        built.failed = report.where(~F.col("passed")).count()
        return built

    def register(self) -> None:
        """Make every table of the build queryable by its name in this session."""
        for name, _ in BUILD_ORDER:
            self.table(name).createOrReplaceTempView(name)


def newest_build(spark: SparkSession, out_dir: str) -> str:
    """The folder of the build under ``out_dir`` that started last among the finished ones."""
    return newest_version(spark, f"{out_dir.rstrip('/')}/builds")


class _BuiltWarehouse(Warehouse):
    """A warehouse whose catalogues, feeds and marts are stored under ``out_dir``.

    Each stored table is written once and read back, which
    cuts the lineage: later steps scan Parquet instead of re-deriving nested pages.
    """

    def __init__(self, source: Warehouse, out_dir: str, stored: set[str] = STORED):
        super().__init__(source.spark, source.root, source.fmt, source.time_range,
                         source.resolve, source.validate)
        self.out_dir = out_dir.rstrip("/")
        self.stored = stored
        self.started = dt.datetime.now(dt.timezone.utc).isoformat()
        self.counts: dict[str, int] = {}
        self.failed = 0

    def publish(self) -> None:
        """Let readers turn to this build, in this session and in others."""
        builds = f"{self.out_dir.rpartition('/')[0]}/builds"
        record_version(self.spark, builds, self.started, self.out_dir)
        self.register()

    def _hold(self, name: str, df: DataFrame) -> DataFrame:
        if name not in self.stored:
            return df
        return write_table(df, f"{self.out_dir}/{name}")

    def part(self, feed: str, columns: Iterable[str]) -> DataFrame:
        return getattr(self, feed).select(*columns)

    def store_concurrently(self, names: list[str]) -> None:
        """Store independent tables (one dependency level) as concurrent Spark jobs.

        Each job alone is often too small to use the whole cluster; submitting a level
        together lets the scheduler fill it. Their inputs must already be stored.
        """
        wanted = [n for n in names if n in self.stored]
        if len(wanted) <= 1:
            for name in wanted:
                self.table(name)
            return
        with ThreadPoolExecutor(max_workers=len(wanted)) as pool:
            for future in [pool.submit(self.table, name) for name in wanted]:
                future.result()


class StoredWarehouse(Warehouse):
    """A warehouse that reads the tables a build stored under ``out_dir``.

    Catalogues, feeds, dimensions and facts come from the stored Parquet tables (as
    :meth:`Warehouse.refresh` left them); views and answers are computed over those, so
    queries after a build do not re-derive anything from the landed pages.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.build = newest_build(spark, out_dir)

    def part(self, feed: str, columns: Iterable[str]) -> DataFrame:
        return getattr(self, feed).select(*columns)

    def _stored(self, table: str) -> DataFrame:
        return read_table(self.spark, f"{self.build}/{table}")

    @cached_property
    def audio_catalog(self) -> DataFrame:
        return self._stored("audio_catalog")

    @cached_property
    def artist_catalog(self) -> DataFrame:
        return self._stored("artist_catalog")

    @cached_property
    def songplays(self) -> DataFrame:
        return self._stored("ingest_songplays")

    @cached_property
    def top_tracks(self) -> DataFrame:
        return self._stored("ingest_top_tracks")

    @cached_property
    def top_artists(self) -> DataFrame:
        return self._stored("ingest_top_artists")

    @cached_property
    def playlists(self) -> DataFrame:
        return self._stored("ingest_playlists")

    @cached_property
    def playlist_items(self) -> DataFrame:
        return self._stored("ingest_playlist_items")

    @cached_property
    def dim_tracks(self) -> DataFrame:
        return self._stored("dim_tracks")

    @cached_property
    def dim_artists(self) -> DataFrame:
        return self._stored("dim_artists")

    @cached_property
    def dim_albums(self) -> DataFrame:
        return self._stored("dim_albums")

    @cached_property
    def fct_songplays(self) -> DataFrame:
        return self._stored("fct_songplays")

    @cached_property
    def fct_top_tracks(self) -> DataFrame:
        return self._stored("fct_top_tracks")

    @cached_property
    def fct_top_artists(self) -> DataFrame:
        return self._stored("fct_top_artists")


#: Stored inputs each checked table is derived from.
CHECK_DEPENDS = {
    "stg_songplays": {"ingest_songplays"},
    "fct_songplays": {"ingest_songplays"},
    "stg_top_tracks": {"ingest_top_tracks"},
    "fct_top_tracks": {"ingest_top_tracks"},
    "stg_top_artists": {"ingest_top_artists"},
    "fct_top_artists": {"ingest_top_artists"},
    "dim_tracks": {"dim_tracks", "ingest_songplays", "ingest_top_tracks"},
    "dim_albums": {"dim_albums", "ingest_songplays", "ingest_top_tracks"},
    "dim_artists": {"dim_artists", "ingest_songplays", "ingest_top_tracks",
                    "ingest_top_artists"},
    "vw_songplays_albums": {"ingest_songplays", "dim_tracks", "dim_albums",
                            "ingest_top_tracks"},
    "vw_songplays_genres": {"ingest_songplays", "dim_artists", "ingest_top_tracks",
                            "ingest_top_artists"},
    "vw_top_track_genres": {"ingest_top_tracks", "dim_artists", "ingest_songplays",
                            "ingest_top_artists"},
    "vw_top_artist_genres": {"ingest_top_artists", "dim_artists", "ingest_songplays",
                             "ingest_top_tracks"},
}


def check_inputs(tables: set[str]) -> set[str]:
    """The tables to store before checking ``tables`` (catalogues when a track feed is)."""
    needed = set().union(*(CHECK_DEPENDS[t] for t in tables))
    if needed & {"ingest_songplays", "ingest_top_tracks"}:
        needed |= {"audio_catalog", "artist_catalog"}
    return needed


def run_checks(warehouse: Warehouse, checks, declared=None) -> DataFrame:
    """Run ``checks`` (a function of the check tables, see :mod:`encore.plans.quality`).

    The feeds and dimensions the ``declared`` checks (all by default) read are stored once
    in a folder that this call makes and removes, so the checks scan Parquet instead of
    re-deriving nested pages once per check. The report has one row per declared check (at
    most 31), so it is collected and returned as a small local DataFrame.
    """
    spark = warehouse.spark
    work_dir = f"{shared_dir(spark)}/checks-{uuid.uuid4().hex}"
    built = _BuiltWarehouse(warehouse, work_dir, check_inputs(set(warehouse.check_tables(declared))))
    try:
        for level in STORE_LEVELS:
            built.store_concurrently(level)
        report = checks(built.check_tables(declared))
        return spark.createDataFrame(report.collect(), report.schema)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(work_dir)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read a table of the newest build that :meth:`Warehouse.refresh` stored."""
    return read_table(spark, f"{newest_build(spark, out_dir)}/{name}")


# --- the results as DuckDB statements ---------------------------------------------

def _refresh_sql() -> str:
    from encore.plans.models import MODELS_CTE
    feed_views = {"ingest_songplays": "songplays", "ingest_top_tracks": "top_tracks",
                  "ingest_top_artists": "top_artists", "ingest_playlists": "playlists",
                  "ingest_playlist_items": "playlist_items"}
    counts = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {feed_views.get(name, name)}"
        for name, _ in BUILD_ORDER)
    return f"""WITH {MODELS_CTE},
counts AS ({counts}),
report AS ({quality.ALL_CHECKS_SQL_BODY})
SELECT table_name, row_count,
       (SELECT count(*) FROM report WHERE failures <> 0) AS failed_checks
FROM counts"""


REFRESH_WAREHOUSE_SQL = _refresh_sql()
