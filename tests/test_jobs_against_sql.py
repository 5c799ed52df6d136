"""Every job with a SQL statement of its result equals that statement run in DuckDB."""

from __future__ import annotations

import os

import pytest

from conftest import assert_matches_sql, duck
from encore.plans import (catalogs, charts, exports, feeds, history, insights, jobs, models,
                          operations, playlists, quality, reviews, warehouse)
from encore.sources import compacted
from encore.streaming import plays

CASES = {
    "build_audio_catalog": (jobs.build_audio_catalog, catalogs.AUDIO_CATALOG_SQL),
    "build_artist_catalog": (jobs.build_artist_catalog, catalogs.ARTIST_CATALOG_SQL),
    "artist_attribute_history": (jobs.artist_attribute_history,
                                 catalogs.ARTIST_ATTRIBUTE_HISTORY_SQL),
    "ingest_songplays": (jobs.ingest_songplays, feeds.SONGPLAYS_FEED_SQL),
    "ingest_top_tracks": (jobs.ingest_top_tracks, feeds.TOP_TRACKS_FEED_SQL),
    "ingest_top_artists": (jobs.ingest_top_artists, feeds.TOP_ARTISTS_FEED_SQL),
    "ingest_playlists": (jobs.ingest_playlists, feeds.PLAYLISTS_FEED_SQL),
    "ingest_playlist_items": (jobs.ingest_playlist_items, feeds.PLAYLIST_ITEMS_FEED_SQL),
    "stg_songplays": (jobs.stg_songplays, models.STG_SONGPLAYS_SQL),
    "stg_top_tracks": (jobs.stg_top_tracks, models.STG_TOP_TRACKS_SQL),
    "stg_top_artists": (jobs.stg_top_artists, models.STG_TOP_ARTISTS_SQL),
    "dim_tracks": (jobs.dim_tracks, models.DIM_TRACKS_SQL),
    "dim_artists": (jobs.dim_artists, models.DIM_ARTISTS_SQL),
    "dim_albums": (jobs.dim_albums, models.DIM_ALBUMS_SQL),
    "dim_tracks_latest": (jobs.dim_tracks_latest, models.DIM_TRACKS_LATEST_SQL),
    "dim_artists_latest": (jobs.dim_artists_latest, models.DIM_ARTISTS_LATEST_SQL),
    "dim_albums_latest": (jobs.dim_albums_latest, models.DIM_ALBUMS_LATEST_SQL),
    "fct_songplays": (jobs.fct_songplays, models.FCT_SONGPLAYS_SQL),
    "fct_top_tracks": (jobs.fct_top_tracks, models.FCT_TOP_TRACKS_SQL),
    "fct_top_artists": (jobs.fct_top_artists, models.FCT_TOP_ARTISTS_SQL),
    "vw_songplays_albums": (jobs.vw_songplays_albums, models.VW_SONGPLAYS_ALBUMS_SQL),
    "vw_songplays_genres": (jobs.vw_songplays_genres, models.VW_SONGPLAYS_GENRES_SQL),
    "vw_top_track_genres": (jobs.vw_top_track_genres, models.VW_TOP_TRACK_GENRES_SQL),
    "vw_top_artist_genres": (jobs.vw_top_artist_genres, models.VW_TOP_ARTIST_GENRES_SQL),
    "check_not_null": (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "check_unique": (jobs.check_unique, quality.CHECK_UNIQUE_SQL),
    "check_relationships": (jobs.check_relationships, quality.CHECK_RELATIONSHIPS_SQL),
    "check_expression": (jobs.check_expression, quality.CHECK_EXPRESSION_SQL),
    "quality_report": (jobs.quality_report, quality.QUALITY_REPORT_SQL),
    "playlist_common_tracks": (jobs.playlist_common_tracks, insights.PLAYLIST_COMMON_TRACKS_SQL),
    "playlist_avg_length": (jobs.playlist_avg_length, insights.PLAYLIST_AVG_LENGTH_SQL),
    "playlist_top_genres": (jobs.playlist_top_genres, insights.PLAYLIST_TOP_GENRES_SQL),
    "playlist_top_artists": (jobs.playlist_top_artists, insights.PLAYLIST_TOP_ARTISTS_SQL),
    "playlist_release_years": (jobs.playlist_release_years, insights.PLAYLIST_RELEASE_YEARS_SQL),
    "playlist_top_keys": (jobs.playlist_top_keys, insights.PLAYLIST_TOP_KEYS_SQL),
    "playlist_avg_popularity": (jobs.playlist_avg_popularity,
                                insights.PLAYLIST_AVG_POPULARITY_SQL),
    "user_top_genres": (jobs.user_top_genres, insights.USER_TOP_GENRES_SQL),
    "global_genre_counts": (jobs.global_genre_counts, insights.GLOBAL_GENRE_COUNTS_SQL),
    "audio_profile": (jobs.audio_profile, insights.AUDIO_PROFILE_SQL),
    "lookup_requests": (jobs.lookup_requests, insights.LOOKUP_REQUESTS_SQL),
    "cap_feed": (jobs.cap_feed, insights.CAP_FEED_SQL),
    "songplay_history": (jobs.songplay_history, history.SONGPLAY_HISTORY_SQL),
    "daily_listening": (jobs.daily_listening, history.DAILY_LISTENING_SQL),
    "artist_reach": (jobs.artist_reach, history.ARTIST_REACH_SQL),
    "user_most_played_tracks": (jobs.user_most_played_tracks,
                                history.USER_MOST_PLAYED_TRACKS_SQL),
    "approx_track_listeners": (jobs.approx_track_listeners, history.APPROX_TRACK_LISTENERS_SQL),
    "late_landings": (jobs.late_landings, operations.LATE_LANDINGS_SQL),
    "unmatched_lookups": (jobs.unmatched_lookups, operations.UNMATCHED_LOOKUPS_SQL),
    "csv_export": (jobs.csv_export, exports.CSV_EXPORT_SQL),
    "genre_trends": (jobs.genre_trends, history.GENRE_TRENDS_SQL),
    "top_track_changes": (jobs.top_track_changes, feeds.TOP_TRACK_CHANGES_SQL),
    "approx_top_tracks": (jobs.approx_top_tracks, history.APPROX_TOP_TRACKS_SQL),
    "listening_sessions": (jobs.listening_sessions, history.LISTENING_SESSIONS_SQL),
    "ingest_top_tracks_ranges": (jobs.ingest_top_tracks_ranges, feeds.TOP_TRACKS_ALL_RANGES_SQL),
    "refresh_warehouse": (jobs.refresh_warehouse, warehouse.REFRESH_WAREHOUSE_SQL),
    "playlist_overlap_with_plays": (jobs.playlist_overlap_with_plays,
                                    history.PLAYLIST_OVERLAP_WITH_PLAYS_SQL),
    "track_neighbours": (jobs.track_neighbours, playlists.TRACK_NEIGHBOURS_SQL),
    "recommended_tracks": (jobs.recommended_tracks, playlists.RECOMMENDED_TRACKS_SQL),
    "playlist_track_history": (jobs.playlist_track_history, playlists.PLAYLIST_TRACK_HISTORY_SQL),
    "missed_play_gaps": (jobs.missed_play_gaps, reviews.MISSED_PLAY_GAPS_SQL),
    "year_in_review": (jobs.year_in_review, reviews.YEAR_IN_REVIEW_SQL),
    "weekly_charts": (jobs.weekly_charts, charts.WEEKLY_CHARTS_SQL),
    "artist_discoveries": (jobs.artist_discoveries, charts.ARTIST_DISCOVERIES_SQL),
    "compact_landing": (jobs.compact_landing, compacted.COMPACT_LANDING_SQL),
    "stream_songplays": (plays.stream_songplays_job, history.SONGPLAY_HISTORY_SQL),
    "stream_genre_counts": (plays.stream_genre_counts_job, plays.STREAM_GENRE_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_sf0_01(spark, data_dir, name):
    root = f"{data_dir}/sf0.01"
    job, sql = CASES[name]
    assert_matches_sql(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("name", ["ingest_songplays", "ingest_playlist_items", "dim_artists",
                                  "vw_songplays_genres", "quality_report", "songplay_history",
                                  "artist_attribute_history", "playlist_avg_length"])
def test_job_matches_sql_on_smallest_sample(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    job, sql = CASES[name]
    assert_matches_sql(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("name", ["ingest_songplays", "ingest_top_tracks", "ingest_playlists",
                                  "ingest_playlist_items", "build_audio_catalog",
                                  "unmatched_lookups", "late_landings", "quality_report",
                                  "compact_landing", "weekly_charts", "artist_discoveries"])
def test_job_matches_sql_with_duplicated_pages(spark, data_dir, name):
    root = f"{data_dir}/odd"
    if not os.path.isdir(root):
        pytest.skip("no odd-rows sample")
    job, sql = CASES[name]
    assert_matches_sql(job(spark, root), duck(root), sql)
