"""A hand-worked account: drop rules, ranks, dimensions and genre counts."""

from __future__ import annotations

import datetime as dt

import pages as P
from encore.plans import catalogs, feeds, models, quality


def _build(spark, extra_top_artist=None):
    plays = P.played(spark, [("u1", P.T0, 0, [
        (P.track("t1", ["A", "B"]), "2026-03-01T10:00:00Z"),
        (P.track("t1", ["A", "B"]), "2026-03-01T09:00:00Z"),
        (P.track(None, ["A"]), "2026-03-01T08:00:00Z"),
        (P.track("t2", ["B"]), "2026-03-01T07:00:00Z"),
        (P.track("t3", ["C"]), "2026-03-01T06:00:00Z"),
    ])])
    lookups = P.artist_lookups(spark, [(P.T0, [P.artist("A", ["rock", "indie", "folk"]),
                                               P.artist("B", ["rock"]), P.artist("C", [])])])
    audio = catalogs.audio_catalog(P.audio_lookups(spark, [(P.T0, ["t1", "t2"])]))
    artists = catalogs.artist_catalog(lookups)
    songplays = feeds.songplays_feed(plays, audio, artists)
    tops = P.top_artists(spark, [("u1", P.T0, None, [extra_top_artist] if extra_top_artist
                                  else [])])
    top_artists = feeds.top_artists_feed(tops)
    empty_tracks = feeds.top_tracks_feed(P.top_tracks(spark, [("u1", P.T0, None, [])]),
                                         audio, artists)
    stg = [models.staging(songplays), models.staging(empty_tracks),
           models.staging(top_artists)]
    return songplays, stg, (songplays, empty_tracks, top_artists)


def _genres(df):
    return {r["artist_genre"]: r["count"] for r in df.collect()}


def test_songplay_ids_keep_gaps_and_secondary_credits(spark):
    songplays, _, _ = _build(spark)
    got = sorted((r.songplays_id, r.track_id, r.artist_id_others)
                 for r in songplays.collect())
    assert got == [(1, "t1", "B"), (2, "t1", "B"), (4, "t2", None), (5, "t3", None)]
    t3 = songplays.where("track_id = 't3'").collect()[0]
    assert t3.track_danceability is None and t3.artist_genre is None


def test_dimensions_and_play_genres(spark):
    _, (s_plays, s_tracks, s_artists), _ = _build(spark)
    assert models.dim_tracks(s_plays, s_tracks).count() == 3
    dim_artists = models.dim_artists(s_plays, s_tracks, s_artists)
    assert dim_artists.count() == 3
    genres = models.vw_songplays_genres(models.fct_songplays(s_plays), dim_artists)
    assert _genres(genres) == {"rock": 3, "folk": 2, "indie": 2}


def test_conflicting_artist_row_counts_twice_and_fails_unique(spark):
    changed = P.artist("A", ["rock", "indie", "folk"], followers=999)
    _, (s_plays, s_tracks, s_artists), (plays, tracks, tops) = _build(spark, changed)
    dim_artists = models.dim_artists(s_plays, s_tracks, s_artists)
    assert dim_artists.count() == 4
    genres = models.vw_songplays_genres(models.fct_songplays(s_plays), dim_artists)
    assert _genres(genres) == {"rock": 5, "folk": 4, "indie": 4}
    unique = quality.check_unique({"dim_artists": dim_artists},
                                  declared=[("dim_artists", "artist_id")])
    assert unique.collect()[0]["failures"] == 1
    latest = models.dim_artists_latest(plays, tracks, tops)
    assert latest.count() == 3
    assert latest.where("artist_id = 'A'").collect()[0]["artist_followers"] == 999
    latest_genres = models.vw_songplays_genres(
        models.fct_songplays(s_plays), latest.drop("fetched_at"))
    assert _genres(latest_genres) == {"rock": 3, "folk": 2, "indie": 2}


def test_newest_run_per_account_and_page_offsets(spark):
    old, new = P.T0, P.T0 + dt.timedelta(days=1)
    plays = P.played(spark, [
        ("u1", old, 0, [(P.track("t9", ["A"]), "2026-02-01T00:00:00Z")]),
        ("u1", new, 0, [(P.track("t1", ["A"]), "2026-03-01T00:00:00Z")]),
        ("u1", new, 100, [(P.track("t2", ["A"]), "2026-03-01T00:00:00Z")]),
        ("u1", new, 100, [(P.track("t2", ["A"]), "2026-03-01T00:00:00Z")]),  # landed twice
        ("u2", old, None, [(P.track("t3", ["A"]), "2026-02-01T00:00:00Z")]),
    ])
    empty = catalogs.audio_catalog(P.audio_lookups(spark, [(P.T0, [None])]))
    artists = catalogs.artist_catalog(P.artist_lookups(spark, [(P.T0, [None])]))
    got = sorted((r.user_id, r.songplays_id, r.track_id, r.fetched_at)
                 for r in feeds.songplays_feed(plays, empty, artists).collect())
    assert got == [("u1", 1, "t1", new), ("u1", 101, "t2", new), ("u2", 1, "t3", old)]


def test_lookup_newest_wins_and_repeats_do_not_multiply(spark):
    later = P.T0 + dt.timedelta(hours=1)
    lookups = P.artist_lookups(spark, [
        (P.T0, [P.artist("A", ["old"], followers=1)]),
        (later, [P.artist("A", ["new"], followers=2), P.artist("A", ["dup"], followers=3)]),
        (later, [P.artist("A", ["new"], followers=2), P.artist("A", ["dup"], followers=3)]),
    ])
    catalog = catalogs.artist_catalog(lookups).collect()
    assert [(r.artist_id, r.artist_followers, r.artist_genre) for r in catalog] == [
        ("A", 2, "new")]


def test_empty_feed_keeps_schema(spark):
    plays = P.played(spark, [("u1", P.T0, 0, [])])
    audio = catalogs.audio_catalog(P.audio_lookups(spark, [(P.T0, [])]))
    artists = catalogs.artist_catalog(P.artist_lookups(spark, [(P.T0, [])]))
    df = feeds.songplays_feed(plays, audio, artists)
    assert df.count() == 0
    assert "songplays_id" in df.columns and len(df.columns) == 31


def test_artist_history_store_appends_and_closes_versions(spark, scratch):
    from encore.plans.versions import ArtistHistoryStore

    t1, t2, t3 = (P.T0 + dt.timedelta(days=d) for d in (0, 1, 2))
    first = P.artist_lookups(spark, [(t1, [P.artist("A", ["rock"], followers=1)]),
                                     (t3, [P.artist("A", ["rock"], followers=1)])])
    late = P.artist_lookups(spark, [(t2, [P.artist("A", ["rock"], followers=2),
                                          P.artist("B", [], followers=5)])])
    store = ArtistHistoryStore(spark, f"{scratch}/artists")
    store.update(first)
    assert [(r.valid_from, r.valid_to) for r in store.read().collect()] == [(t1, None)]
    store.update(late)
    store.update(late)
    got = sorted((r.artist_id, r.valid_from, r.valid_to, r.artist_followers)
                 for r in store.read().collect())
    assert got == [("A", t1, t2, 1), ("A", t2, t3, 2), ("A", t3, None, 1), ("B", t2, None, 5)]
    batch = catalogs.artist_attribute_history(first.unionByName(late))
    assert sorted(tuple(r) for r in batch.collect()) == sorted(
        tuple(r) for r in store.read().collect())
