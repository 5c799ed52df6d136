"""Playlist answers on made-up entries: ties at the cut, empty and unlisted playlists."""

from __future__ import annotations

from encore.plans import insights


def _items(spark, rows):
    cols = ("user_id string, playlist_id string, track_rank int, track_id string, "
            "track_name string, track_duration double, artist_id string, artist_name string, "
            "artist_genre string, artist_genre_others string, track_key int, "
            "album_release_year int, track_popularity int")
    return spark.createDataFrame(rows, cols)


def test_top_k_tie_keeps_exactly_k_rows_lower_key_first(spark):
    items = _items(spark, [
        ("u", "p1", 1, "tB", "b", 3.0, "a1", "A", "rock", "pop, jazz", 5, 1999, 10),
        ("u", "p1", 2, "tA", "a", 3.0, "a1", "A", "rock", None, 5, 1999, 20),
        ("u", "p2", 1, "tC", "c", 3.0, "a2", "B", None, "", -1, 2001, None),
        ("u", "p2", 2, "tA", "a", 3.0, "a1", "A", "rock", None, 7, 2004, 30),
    ])
    common = insights.playlist_common_tracks(items, k=2).orderBy("rank").collect()
    assert [(r.track_id, r.entries, r.playlists, r.rank) for r in common] == [
        ("tA", 2, 2, 1), ("tB", 1, 1, 2)]
    keys = insights.playlist_top_keys(items, k=2).orderBy("rank").collect()
    assert [(r.track_key, r.entries) for r in keys] == [(5, 2), (-1, 1)]
    genres = insights.playlist_top_genres(items, k=5).orderBy("rank").collect()
    assert [(r.artist_genre, r.entries) for r in genres] == [("rock", 3), ("jazz", 1),
                                                            ("pop", 1)]
    years = {r.album_release_year: (r.decade, r.decade_entries, r.rank)
             for r in insights.playlist_release_years(items).collect()}
    assert years == {1999: (1990, 2, 1), 2001: (2000, 2, 2), 2004: (2000, 2, 3)}
    popularity = insights.playlist_avg_popularity(items).collect()[0]
    assert (popularity.entries, popularity.avg_popularity) == (4, 20.0)


def test_average_length_counts_empty_playlists_as_zero(spark):
    playlists = spark.createDataFrame(
        [("u", "p1", 10), ("u", "p_empty", 4), ("v", None, None)],
        "user_id string, playlist_id string, playlist_size int")
    items = _items(spark, [
        ("u", "p1", 1, "t1", "x", 3.0, "a", "A", None, None, 1, 2000, 1),
        ("u", "p1", 2, "t2", "y", 1.5, "a", "A", None, None, 1, 2000, 1),
        ("u", "p_unlisted", 1, "t3", "z", 9.0, "a", "A", None, None, 1, 2000, 1),
    ])
    got = {r.user_id: (r.playlists, r.avg_tracks, r.avg_minutes)
           for r in insights.playlist_avg_length(playlists, items).collect()}
    assert got == {"u": (2, 7.0, 2.25), "v": (1, None, 0.0)}


def test_listening_sessions_cross_midnight_and_split_on_gaps(spark):
    import datetime as dt

    from encore.plans import history

    t = dt.datetime(2026, 1, 1, 23, 40)
    minutes = [0, 30, 45, 76, 200]       # gaps: 30 (same), 15 (same), 31 (new), 124 (new)
    plays = spark.createDataFrame(
        [("u", t + dt.timedelta(minutes=m), 2.5) for m in minutes]
        + [("v", t, None)],
        "user_id string, played_utc timestamp_ntz, track_duration double")
    got = sorted((r.user_id, r.session_start, r.session_end, r.plays, r.minutes)
                 for r in history.listening_sessions(plays).collect())

    def at(m):
        return t + dt.timedelta(minutes=m)

    assert got == [("u", at(0), at(45), 3, 7.5), ("u", at(76), at(76), 1, 2.5),
                   ("u", at(200), at(200), 1, 2.5), ("v", t, t, 1, None)]
