"""Builders of small landed pages for tests. All names, ids and values are made up."""

from __future__ import annotations

import datetime as dt

from encore import schemas

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def track(tid, credits, name=None, duration_ms=210000, popularity=50, album=("al1", "Album",
                                                                               "1999-06-15",
                                                                               "album")):
    return {"id": tid, "name": name or f"name {tid}",
            "artists": [{"id": a, "name": f"artist {a}" if a else None} for a in credits],
            "duration_ms": duration_ms, "explicit": False, "popularity": popularity,
            "album": dict(zip(["id", "name", "release_date", "type"], album))}


def artist(aid, genres, followers=100, popularity=60):
    return {"id": aid, "name": f"artist {aid}", "genres": genres, "popularity": popularity,
            "followers": {"total": followers}}


def played(spark, pages):
    """``pages``: list of (user_id, fetched_at, page_offset, [(track, played_at), ...])."""
    rows = [{"user_id": u, "fetched_at": f, "landed_at": f, "page_offset": o,
             "body": {"items": [None if e is None else {"track": t, "played_at": p}
                                for e in items for t, p in [e or (None, None)]]}}
            for u, f, o, items in pages]
    return spark.createDataFrame(rows, schemas.PLAYED_PAGES)


def top_artists(spark, pages):
    """``pages``: list of (user_id, fetched_at, time_range, [artist, ...])."""
    rows = [{"user_id": u, "fetched_at": f, "landed_at": f, "page_offset": 0, "time_range": r,
             "body": {"items": items}} for u, f, r, items in pages]
    return spark.createDataFrame(rows, schemas.TOP_ARTIST_PAGES)


def top_tracks(spark, pages):
    rows = [{"user_id": u, "fetched_at": f, "landed_at": f, "page_offset": 0, "time_range": r,
             "body": {"items": items}} for u, f, r, items in pages]
    return spark.createDataFrame(rows, schemas.TOP_TRACK_PAGES)


def artist_lookups(spark, lookups):
    """``lookups``: list of (fetched_at, [artist, ...])."""
    rows = [{"fetched_at": f, "landed_at": f, "body": {"artists": items}} for f, items in lookups]
    return spark.createDataFrame(rows, schemas.ARTIST_LOOKUPS)


def audio_lookups(spark, lookups):
    """``lookups``: list of (fetched_at, [track id or None, ...])."""
    rows = [{"fetched_at": f, "landed_at": f,
             "body": [None if i is None else {"id": i, "danceability": 0.5, "energy": 0.5,
                                               "key": 1, "loudness": -5.0, "mode": 1,
                                               "speechiness": 0.1, "acousticness": 0.2,
                                               "instrumentalness": 0.0, "liveness": 0.3,
                                               "valence": 0.4} for i in ids]}
            for f, ids in lookups]
    return spark.createDataFrame(rows, schemas.AUDIO_LOOKUPS)
