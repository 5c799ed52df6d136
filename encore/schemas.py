"""Explicit schemas for landed API pages and for the flat tables built from them.

Every read of landed data goes through one of these schemas, so a scan never
infers types and unused nested fields are pruned before they reach memory.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import types as T

# --- shared nested shapes of the listening API -----------------------------

CREDIT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

ALBUM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("type", T.StringType()),
])

TRACK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("artists", T.ArrayType(CREDIT)),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("explicit", T.BooleanType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("album", ALBUM),
])

ARTIST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("followers", T.StructType([T.StructField("total", T.LongType())])),
])

AUDIO_FEATURES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("danceability", T.DoubleType()),
    T.StructField("energy", T.DoubleType()),
    T.StructField("key", T.IntegerType()),
    T.StructField("loudness", T.DoubleType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("speechiness", T.DoubleType()),
    T.StructField("acousticness", T.DoubleType()),
    T.StructField("instrumentalness", T.DoubleType()),
    T.StructField("liveness", T.DoubleType()),
    T.StructField("valence", T.DoubleType()),
])

PLAYLIST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("tracks", T.StructType([T.StructField("total", T.IntegerType())])),
    T.StructField("public", T.BooleanType()),
    T.StructField("collaborative", T.BooleanType()),
])


#: Fields of ``TRACK`` by the flat column that is made of them.
TRACK_FIELDS = {
    "track_id": "id",
    "track_name": "name",
    "track_duration": "duration_ms",
    "track_is_explicit": "explicit",
    "track_popularity": "popularity",
    "album_id": "album.id",
    "album_name": "album.name",
    "album_release_year": "album.release_date",
    "album_type": "album.type",
    "artist_id": "artists.id",
    "artist_id_others": "artists.id",
    "artist_name": "artists.name",
    "artist_name_others": "artists.name",
}


def track_fields(columns: Iterable[str]) -> set[str]:
    """The track fields to read for these flat columns; the ids tell which rows count."""
    return {"id", "artists.id"} | {TRACK_FIELDS[c] for c in columns if c in TRACK_FIELDS}


def with_fields(kind: T.DataType, fields: set[str], inside: bool = False) -> T.DataType:
    """``kind`` with every ``TRACK`` in it reduced to ``fields`` (dotted paths).

    A scan with such a schema reads only these columns of a Parquet file, and what follows
    it (dropping copies of pages, shuffles) carries no others.
    """
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(with_fields(kind.elementType, fields, inside))
    if not isinstance(kind, T.StructType):
        return kind
    if not inside and kind != TRACK:
        return T.StructType([T.StructField(f.name, with_fields(f.dataType, fields))
                             for f in kind])
    below = {f.name: {p.removeprefix(f.name + ".") for p in fields if p.startswith(f.name + ".")}
             for f in kind}
    return T.StructType([T.StructField(f.name, with_fields(f.dataType, below[f.name], True))
                         for f in kind if f.name in fields or below[f.name]])


def _items(element: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("items", T.ArrayType(element))])


_ENVELOPE = [
    T.StructField("user_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("page_offset", T.IntegerType()),
]

_LOOKUP_ENVELOPE = [
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
]

PLAYED_PAGES = T.StructType(_ENVELOPE + [
    T.StructField("body", _items(T.StructType([
        T.StructField("track", TRACK),
        T.StructField("played_at", T.StringType()),
    ]))),
])

TOP_TRACK_PAGES = T.StructType(_ENVELOPE + [
    T.StructField("time_range", T.StringType()),
    T.StructField("body", _items(TRACK)),
])

TOP_ARTIST_PAGES = T.StructType(_ENVELOPE + [
    T.StructField("time_range", T.StringType()),
    T.StructField("body", _items(ARTIST)),
])

PLAYLIST_PAGES = T.StructType(_ENVELOPE + [
    T.StructField("body", _items(PLAYLIST)),
])

PLAYLIST_ITEM_PAGES = T.StructType(_ENVELOPE + [
    T.StructField("playlist_id", T.StringType()),
    T.StructField("body", _items(T.StructType([
        T.StructField("track", TRACK),
        T.StructField("added_at", T.StringType()),
    ]))),
])

AUDIO_LOOKUPS = T.StructType(_LOOKUP_ENVELOPE + [
    T.StructField("body", T.ArrayType(AUDIO_FEATURES)),
])

ARTIST_LOOKUPS = T.StructType(_LOOKUP_ENVELOPE + [
    T.StructField("body", T.StructType([T.StructField("artists", T.ArrayType(ARTIST))])),
])

#: Landed tables by name, with their schema.
LANDED = {
    "played_pages": PLAYED_PAGES,
    "top_track_pages": TOP_TRACK_PAGES,
    "top_artist_pages": TOP_ARTIST_PAGES,
    "playlist_pages": PLAYLIST_PAGES,
    "playlist_item_pages": PLAYLIST_ITEM_PAGES,
    "audio_lookups": AUDIO_LOOKUPS,
    "artist_lookups": ARTIST_LOOKUPS,
}

#: Columns that identify one landed page; rows equal in them are copies of one page.
PAGE_KEYS = {
    "played_pages": ["user_id", "fetched_at", "page_offset"],
    "top_track_pages": ["user_id", "fetched_at", "page_offset", "time_range"],
    "top_artist_pages": ["user_id", "fetched_at", "page_offset", "time_range"],
    "playlist_pages": ["user_id", "fetched_at", "page_offset"],
    "playlist_item_pages": ["user_id", "fetched_at", "page_offset", "playlist_id"],
    "audio_lookups": ["fetched_at"],
    "artist_lookups": ["fetched_at"],
}

# --- flat tables ------------------------------------------------------------


_SIMPLE = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _fields(spec: str) -> list[T.StructField]:
    """Turn ``"a string, b int"`` into struct fields (flat, simple types only)."""
    out = []
    for part in spec.split(","):
        name, kind = part.split()
        out.append(T.StructField(name, _SIMPLE[kind]))
    return out


HEAD = ("track_id string, track_name string, track_duration double, "
        "track_is_explicit boolean, track_popularity int")
ALBUM_COLS = "album_id string, album_name string, album_release_year int, album_type string"
CREDITS = ("artist_name string, artist_name_others string, artist_id string, "
           "artist_id_others string")
AUDIO = ("track_danceability double, track_energy double, track_key int, "
         "track_loudness double, track_mode int, track_speechiness double, "
         "track_acousticness double, track_instrumentalness double, "
         "track_liveness double, track_valence double")
PROFILE = ("artist_popularity int, artist_followers bigint, artist_genre string, "
           "artist_genre_others string")

SONGPLAYS = T.StructType(_fields(
    f"user_id string, songplays_id int, {HEAD}, track_played_at timestamp_ntz, "
    f"{ALBUM_COLS}, {CREDITS}, {AUDIO}, {PROFILE}, fetched_at timestamp_ntz"))

TOP_TRACKS = T.StructType(_fields(
    f"user_id string, track_rank int, {HEAD}, {ALBUM_COLS}, {CREDITS}, {AUDIO}, {PROFILE}, "
    "fetched_at timestamp_ntz"))

PLAYLIST_ITEMS = T.StructType(_fields(
    f"user_id string, track_rank int, {HEAD}, {ALBUM_COLS}, {CREDITS}, {AUDIO}, {PROFILE}, "
    "playlist_id string, fetched_at timestamp_ntz"))

TOP_ARTISTS = T.StructType(_fields(
    f"user_id string, artist_rank int, artist_id string, artist_name string, {PROFILE}, "
    "fetched_at timestamp_ntz"))

PLAYLISTS = T.StructType(_fields(
    "user_id string, playlist_rank int, playlist_id string, playlist_name string, "
    "playlist_size int, playlist_is_public boolean, playlist_is_collaborative boolean, "
    "fetched_at timestamp_ntz"))

AUDIO_CATALOG = T.StructType(_fields(f"track_id string, {AUDIO}, fetched_at timestamp_ntz"))

ARTIST_CATALOG = T.StructType(_fields(
    f"artist_id string, artist_name string, {PROFILE}, fetched_at timestamp_ntz"))

#: Flat feeds by the name of the job that builds them.
FEEDS = {
    "songplays": SONGPLAYS,
    "top_tracks": TOP_TRACKS,
    "top_artists": TOP_ARTISTS,
    "playlists": PLAYLISTS,
    "playlist_items": PLAYLIST_ITEMS,
}


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
