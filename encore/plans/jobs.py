"""Runnable jobs: each takes a Spark session and the landing-area folder and returns a
DataFrame. Catalogues, feeds, dimensions and facts are stored first and can be queried by
their names afterwards; other results are lazy.

The landing area holds one folder or Parquet file per landed table
(``played_pages``, ``top_track_pages``, ``top_artist_pages``, ``playlist_pages``,
``playlist_item_pages``, ``audio_lookups``, ``artist_lookups``). Parameters keep the
defaults of the underlying steps unless given.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from encore.plans import (catalogs, charts, feeds, history, insights, moods, operations, playlists,
                          quality, reviews, songs)
from encore.plans.versions import ArtistHistoryStore
from encore.plans.warehouse import Warehouse, needed_for, run_checks
from encore.session import shared_dir
from encore.sources import compacted
from encore.sources.tables import keep_table, table_folder, write_table
from encore.streaming.plays import PlayHistoryStore

LANDED_TABLES = ["played_pages", "top_track_pages", "top_artist_pages", "playlist_pages",
                 "playlist_item_pages", "audio_lookups", "artist_lookups"]


class KeptWarehouse(Warehouse):
    """A warehouse that stores the tables it derives and makes them queryable by name.

    The catalogues are stored before feeds join them: adaptive execution can then split the
    join at a track or artist that has very many rows. With ``only_catalogs`` the rest stays
    lazy, for answers that read few columns of it.
    """

    only_catalogs = False

    def _hold(self, name: str, df: DataFrame) -> DataFrame:
        if self.only_catalogs and name not in ("audio_catalog", "artist_catalog"):
            return df
        return keep_table(df, self.root, name)


class CatalogWarehouse(KeptWarehouse):
    only_catalogs = True


def _w(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


def _view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name`` for SQL."""
    df.createOrReplaceTempView(name)
    return df


# catalogues ------------------------------------------------------------------------------

def build_audio_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One current audio-feature row per track id from every landed audio lookup."""
    return KeptWarehouse(spark, root).audio_catalog


def build_artist_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One current profile row per artist id from every landed artist lookup."""
    return KeptWarehouse(spark, root).artist_catalog


def artist_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each artist's popularity, followers and genres over time.

    Lookups that landed since the last run are added to the stored observations.
    """
    name = "artist_attribute_history"
    store = ArtistHistoryStore(spark, f"{table_folder(spark, root, name)}/observations")
    store.add_new(_w(spark, root).landed("artist_lookups"))
    return keep_table(store.read(), root, name)


# feeds -----------------------------------------------------------------------------------

def ingest_songplays(spark: SparkSession, root: str) -> DataFrame:
    """One enriched row per play of each account's newest recent-plays response."""
    return KeptWarehouse(spark, root).songplays


def ingest_top_tracks(spark: SparkSession, root: str, time_range: str = "long_term") -> DataFrame:
    """One enriched row per ranked track of each account's newest list for a range."""
    return KeptWarehouse(spark, root, time_range=time_range).top_tracks


def ingest_top_tracks_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The enriched top-track feed for all three time ranges, with a time_range column."""
    w = CatalogWarehouse(spark, root)
    feed = feeds.top_tracks_all_ranges(w.landed("top_track_pages"), w.audio_catalog,
                                       w.artist_catalog)
    return keep_table(feed, root, "ingest_top_tracks_ranges")


def ingest_top_artists(spark: SparkSession, root: str, time_range: str = "long_term") -> DataFrame:
    """One row per ranked artist of each account's newest list for a range."""
    return KeptWarehouse(spark, root, time_range=time_range).top_artists


def ingest_playlists(spark: SparkSession, root: str) -> DataFrame:
    """One header row per playlist of each account's newest playlist listing."""
    return KeptWarehouse(spark, root).playlists


def ingest_playlist_items(spark: SparkSession, root: str) -> DataFrame:
    """One enriched row per entry of the playlists in each newest listing."""
    return KeptWarehouse(spark, root).playlist_items


# models ----------------------------------------------------------------------------------

def stg_songplays(spark: SparkSession, root: str) -> DataFrame:
    """The play feed without its fetch time, as the staging view of the warehouse."""
    return _view(CatalogWarehouse(spark, root).stg_songplays, "stg_songplays")


def stg_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The long-term top-track feed without its fetch time (staging view)."""
    return _view(CatalogWarehouse(spark, root).stg_top_tracks, "stg_top_tracks")


def stg_top_artists(spark: SparkSession, root: str) -> DataFrame:
    """The long-term top-artist feed without its fetch time (staging view)."""
    return _view(CatalogWarehouse(spark, root).stg_top_artists, "stg_top_artists")


def dim_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct track attribute rows from plays and top tracks."""
    return KeptWarehouse(spark, root).dim_tracks


def dim_artists(spark: SparkSession, root: str) -> DataFrame:
    """Distinct primary and top artist attribute rows."""
    return KeptWarehouse(spark, root).dim_artists


def dim_albums(spark: SparkSession, root: str) -> DataFrame:
    """Distinct album attribute rows from plays and top tracks."""
    return KeptWarehouse(spark, root).dim_albums


def dim_tracks_latest(spark: SparkSession, root: str) -> DataFrame:
    """One current row per track id, from the newest feed row carrying it."""
    return KeptWarehouse(spark, root).dim_tracks_latest


def dim_artists_latest(spark: SparkSession, root: str) -> DataFrame:
    """One current row per artist id; top-artist rows win ties."""
    return KeptWarehouse(spark, root).dim_artists_latest


def dim_albums_latest(spark: SparkSession, root: str) -> DataFrame:
    """One current row per album id, from the newest feed row carrying it."""
    return KeptWarehouse(spark, root).dim_albums_latest


def fct_songplays(spark: SparkSession, root: str) -> DataFrame:
    """One row per play with its time, keys and secondary credits."""
    return KeptWarehouse(spark, root).fct_songplays


def fct_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """One row per ranked long-term top track with its keys."""
    return KeptWarehouse(spark, root).fct_top_tracks


def fct_top_artists(spark: SparkSession, root: str) -> DataFrame:
    """One row per ranked long-term top artist with its key."""
    return KeptWarehouse(spark, root).fct_top_artists


def vw_songplays_albums(spark: SparkSession, root: str) -> DataFrame:
    """Each play widened with album and track attributes."""
    return _view(CatalogWarehouse(spark, root).vw_songplays_albums, "vw_songplays_albums")


def vw_songplays_genres(spark: SparkSession, root: str) -> DataFrame:
    """Plays per account and genre of the primary artist."""
    return _view(CatalogWarehouse(spark, root).vw_songplays_genres, "vw_songplays_genres")


def vw_top_track_genres(spark: SparkSession, root: str) -> DataFrame:
    """Long-term top tracks per account and genre, unweighted by rank."""
    return _view(CatalogWarehouse(spark, root).vw_top_track_genres, "vw_top_track_genres")


def vw_top_artist_genres(spark: SparkSession, root: str) -> DataFrame:
    """Long-term top artists per account and genre, unweighted by rank."""
    return _view(CatalogWarehouse(spark, root).vw_top_artist_genres, "vw_top_artist_genres")


# checks ----------------------------------------------------------------------------------

def _run_declared_checks(spark: SparkSession, root: str, checks, declared) -> DataFrame:
    return run_checks(_w(spark, root), lambda t: checks(t, declared), declared)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the declared not-null columns."""
    return _run_declared_checks(spark, root, quality.check_not_null, quality.NOT_NULL)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of the declared unique keys."""
    return _run_declared_checks(spark, root, quality.check_unique, quality.UNIQUE)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose foreign key matches no dimension row."""
    return _run_declared_checks(spark, root, quality.check_relationships, quality.RELATIONSHIPS)


def check_expression(spark: SparkSession, root: str) -> DataFrame:
    """Rank rows that break the declared rank rules."""
    return _run_declared_checks(spark, root, quality.check_expression, quality.EXPRESSIONS)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All 31 checks; their inputs are stored once under a folder of their own first."""
    return keep_table(run_checks(_w(spark, root), quality.quality_report), root, "quality_report")


def csv_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export the five feeds as CSV (default: a new shared folder); return plays."""
    from encore.plans.exports import export_feeds
    return export_feeds(CatalogWarehouse(spark, root),
                        out_dir or f"{shared_dir(spark)}/csv-{uuid.uuid4().hex}")


def refresh_warehouse(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the whole warehouse under ``out_dir`` (default: a new shared folder)."""
    target = out_dir or f"{shared_dir(spark)}/warehouse-{uuid.uuid4().hex}"
    return _w(spark, root).refresh(target)


def publish_warehouse(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build with one current row per dimension key; publish only if every check passes."""
    from encore.plans.exports import publish
    return publish(Warehouse(spark, root, resolve="latest"),
                   out_dir or table_folder(spark, root, "published"))


class ModelWarehouse(KeptWarehouse):
    """Stores only what is asked for under its name; models read the stored feeds."""

    def _hold(self, name: str, df: DataFrame) -> DataFrame:
        if name in ("audio_catalog", "artist_catalog"):  # part of the feeds, not a table here
            return write_table(df, f"{shared_dir(self.spark)}/{name}-{uuid.uuid4().hex}")
        return super()._hold(name, df)

    def part(self, feed: str, columns: Iterable[str]) -> DataFrame:
        return getattr(self, feed).select(*columns)


def build_model(spark: SparkSession, root: str, model: str = "vw_songplays_genres") -> DataFrame:
    """Build one model with all that it rests on, and nothing else; count each table."""
    w, built = ModelWarehouse(spark, root), []
    for name, kind in needed_for(model):
        table = w.table(name)
        if kind == "view":
            _view(table, name)
        built.append((name, "view" if kind == "view" else "table", table.count()))
    return spark.createDataFrame(built, "table_name string, stored_as string, row_count bigint")


# credits -----------------------------------------------------------------------------------

def _tracks(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return songs.track_elements(*[w.landed(t, ["track_id", "track_name", "artist_id"]) for t in (
        "played_pages", "top_track_pages", "playlist_item_pages")])


def song_versions(spark: SparkSession, root: str) -> DataFrame:
    """The song of every track id, so that several releases can be counted as one."""
    return keep_table(songs.song_versions(_tracks(spark, root)), root, "song_versions")


def infer_artist_genres(spark: SparkSession, root: str) -> DataFrame:
    """A genre for artists without one, from those they make music with."""
    catalog = catalogs.artist_catalog(_w(spark, root).landed("artist_lookups"))
    return keep_table(songs.infer_artist_genres(_tracks(spark, root), catalog), root,
                      "inferred_artist_genres")


# playlist questions ------------------------------------------------------------------------

def playlist_common_tracks(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per account, the k tracks with the most playlist entries."""
    return insights.playlist_common_tracks(_w(spark, root).part(
        "playlist_items", ["user_id", "playlist_id", "track_id", "track_name"]), k)


def playlist_avg_length(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the mean playlist length in tracks and in minutes."""
    w = _w(spark, root)
    return insights.playlist_avg_length(w.playlists, w.part(
        "playlist_items", ["user_id", "playlist_id", "track_duration"]))


def playlist_top_genres(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per account, the k genres with the most playlist entries."""
    return insights.playlist_top_genres(CatalogWarehouse(spark, root).part(
        "playlist_items", ["user_id", "artist_genre", "artist_genre_others"]), k)


def playlist_top_artists(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per account, the k primary artists with the most playlist entries."""
    return insights.playlist_top_artists(_w(spark, root).part(
        "playlist_items", ["user_id", "artist_id", "artist_name"]), k)


def playlist_release_years(spark: SparkSession, root: str) -> DataFrame:
    """Per account, playlist entries per release year, ranked, with decade totals."""
    return insights.playlist_release_years(_w(spark, root).part(
        "playlist_items", ["user_id", "album_release_year"]))


def playlist_top_keys(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Per account, the k most common musical keys among playlist entries."""
    return insights.playlist_top_keys(CatalogWarehouse(spark, root).part(
        "playlist_items", ["user_id", "track_key"]), k)


def playlist_avg_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Per account, entries and mean track popularity of its playlists."""
    return insights.playlist_avg_popularity(_w(spark, root).part(
        "playlist_items", ["user_id", "track_popularity"]))


def cap_feed(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Playlist entries cut to the first n of each playlist, as a fixed-size fetch."""
    return insights.cap_feed(CatalogWarehouse(spark, root).playlist_items, n)


def _entries(spark: SparkSession, root: str) -> DataFrame:
    """Account, playlist and track of every playlist entry, stored for the joins that follow."""
    entries = _w(spark, root).part("playlist_items", ["user_id", "playlist_id", "track_id"])
    return keep_table(entries, root, "playlist_entries")


def track_neighbours(spark: SparkSession, root: str, k: int = 50, at_least: int = 2) -> DataFrame:
    """For every track, the k tracks that most typically share playlists with it."""
    return keep_table(playlists.track_neighbours(_entries(spark, root), k, at_least), root,
                      "track_neighbours")


def recommended_tracks(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Per account, the k tracks it doesn't know yet that best match what it plays."""
    entries = _entries(spark, root)
    neighbours = keep_table(playlists.track_neighbours(entries), root, "track_neighbours")
    # Needed twice: as what the account likes and as what it knows already.
    played = keep_table(_history(spark, root).select("user_id", "track_id").distinct(), root,
                        "played_tracks")
    return playlists.recommended_tracks(played, entries, neighbours, k)


def playlist_track_history(spark: SparkSession, root: str) -> DataFrame:
    """Which tracks each playlist held, from which run to which, over all runs."""
    w = _w(spark, root)
    return playlists.playlist_track_history(
        w.landed("playlist_pages"), w.landed("playlist_item_pages", ["track_id"]))


# listening profiles ------------------------------------------------------------------------

def user_top_genres(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per account, the k genres it plays most."""
    return insights.user_top_genres(CatalogWarehouse(spark, root).vw_songplays_genres, k)


def global_genre_counts(spark: SparkSession, root: str) -> DataFrame:
    """Plays and accounts per genre over all accounts."""
    return insights.global_genre_counts(CatalogWarehouse(spark, root).vw_songplays_genres)


def audio_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per account, mean audio measures of the plays in its newest response."""
    return insights.audio_profile(CatalogWarehouse(spark, root).part(
        "songplays", ["user_id", *feeds.AUDIO_COLUMNS]))


def lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each account's newest play track ids in lookup batches of 50."""
    return insights.lookup_requests(_w(spark, root).part(
        "songplays", ["user_id", "songplays_id", "track_id"]))


def track_moods(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """All tracks with audio features in k groups by how they sound."""
    return keep_table(moods.track_moods(KeptWarehouse(spark, root).audio_catalog, k), root,
                      "track_moods")


# play history ----------------------------------------------------------------------------

def _history(spark: SparkSession, root: str) -> DataFrame:
    return history.songplay_history(
        _w(spark, root).landed("played_pages", history.HISTORY_VALUES))


def songplay_history(spark: SparkSession, root: str) -> DataFrame:
    """Every landed play response merged into one row per account and play instant.

    Pages that landed since the last run are merged into the stored history.
    """
    store = PlayHistoryStore(spark, f"{table_folder(spark, root, 'songplay_history')}/plays")
    store.add_new(_w(spark, root).landed("played_pages", history.HISTORY_VALUES))
    return keep_table(store.history(), root, "songplay_history")


def weekly_charts(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most played tracks of every week, with last week's and their best rank."""
    return charts.weekly_charts(_history(spark, root), k)


def artist_discoveries(spark: SparkSession, root: str) -> DataFrame:
    """Per account and artist, how popular the artist was at the first play and is now."""
    versions = catalogs.artist_attribute_history(_w(spark, root).landed("artist_lookups"))
    return charts.artist_discoveries(
        _history(spark, root), write_table(
            versions, f"{shared_dir(spark)}/artist-versions-{uuid.uuid4().hex}"))


def genre_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per account, month and genre, the plays in the merged history."""
    return history.genre_trends(_history(spark, root),
                                CatalogWarehouse(spark, root).artist_catalog)


def top_track_changes(spark: SparkSession, root: str,
                      time_range: str = "long_term") -> DataFrame:
    """How each account's top tracks moved between its two newest lists."""
    pages = _w(spark, root).landed("top_track_pages", ["track_id"])
    return feeds.top_track_changes(pages, time_range)


def playlist_overlap_with_plays(spark: SparkSession, root: str) -> DataFrame:
    """Per account, how many playlist entries are tracks it has played."""
    entries = _w(spark, root).part("playlist_items", ["user_id", "track_id"])
    return history.playlist_overlap_with_plays(entries, _history(spark, root))


def listening_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Per account, listening sessions (no gap over 30 minutes) with plays and minutes."""
    return history.listening_sessions(_history(spark, root), gap_minutes)


def year_in_review(spark: SparkSession, root: str, year: int = 2026) -> DataFrame:
    """Per account, its listening year in one row: plays, favourites, longest daily streak."""
    plays = keep_table(_history(spark, root), root, "songplay_history")
    return reviews.year_in_review(plays, CatalogWarehouse(spark, root).artist_catalog, year)


def missed_play_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches in which plays may be lost, as a full response didn't reach back far enough."""
    return reviews.missed_play_gaps(_w(spark, root).landed("played_pages", []))


def daily_listening(spark: SparkSession, root: str) -> DataFrame:
    """Per account and UTC day: plays, listening minutes, distinct tracks."""
    return history.daily_listening(_history(spark, root))


def artist_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per primary artist: plays, distinct listeners, first and last play."""
    return history.artist_reach(_history(spark, root))


def user_most_played_tracks(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per account, the k tracks it played most often."""
    return history.user_most_played_tracks(_history(spark, root), k)


def approx_track_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accounts that played each track (counted exactly)."""
    return history.track_listeners(_history(spark, root))


def approx_top_tracks(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most played tracks over all accounts, with play counts."""
    return history.top_tracks_overall(_history(spark, root), k)


def approx_playlist_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of reported playlist size."""
    return history.playlist_size_quantiles(_w(spark, root).playlists)


# operations ------------------------------------------------------------------------------

def compact_landing(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store every landed page once, by fetch day; later runs add only days with new pages."""
    w = _w(spark, root)
    return compacted.compact_landing(spark, out_dir or table_folder(spark, root, "landed"),
                                     {t: w.landed(t) for t in LANDED_TABLES})


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    """Per landed table: pages, pages landed over a day late, worst delay."""
    w = _w(spark, root)
    return operations.late_landings({t: w.landed(t) for t in LANDED_TABLES})


def unmatched_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Feed track and artist ids that no landed lookup covers yet."""
    w = _w(spark, root)
    ids = ["track_id", "artist_id"]
    return operations.unmatched_lookups(
        *[w.landed(t, ids) for t in ("played_pages", "top_track_pages", "playlist_item_pages")],
        w.landed("audio_lookups"), w.landed("artist_lookups"))


def validate_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages that break a rule, with the rules and number of copies."""
    w = _w(spark, root)
    return operations.quarantine_report({t: w.landed(t) for t in LANDED_TABLES})
