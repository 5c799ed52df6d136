"""Feed jobs: each account's newest landed response turned into one flat, enriched table.

* plays          -> one row per play (``songplays_id`` = position in the response)
* top tracks     -> one row per ranked track of one time range
* top artists    -> one row per ranked artist of one time range (no lookup)
* playlists      -> one header row per playlist
* playlist items -> one row per entry of the listed playlists

Track feeds take audio measures from :func:`encore.plans.catalogs.audio_catalog` by track
id and the primary artist's profile from :func:`encore.plans.catalogs.artist_catalog` by
artist id, with left joins: a missing lookup leaves NULLs and never adds or drops rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.functions import columns as C
from encore.operators.pages import (flatten_select, has_primary_credit, newest_run,
                                    unwrap_items)
from encore.plans.catalogs import ARTIST_CATALOG_CTE, AUDIO_CATALOG_CTE
from encore.sources.landed import distinct_pages

DEFAULT_RANGE = "long_term"

AUDIO_COLUMNS = [c for c in schemas.names(schemas.AUDIO_CATALOG)
                 if c not in ("track_id", "fetched_at")]
PROFILE_COLUMNS = ["artist_popularity", "artist_followers", "artist_genre", "artist_genre_others"]

#: Playlist header columns: path in the unwrapped element row -> output name.
PLAYLIST_COLUMNS = {
    "user_id": "user_id",
    "playlist_rank": "playlist_rank",
    "item.id": "playlist_id",
    "item.name": "playlist_name",
    "item.tracks.total": "playlist_size",
    "item.public": "playlist_is_public",
    "item.collaborative": "playlist_is_collaborative",
    "fetched_at": "fetched_at",
}


def track_columns(track: Column) -> dict[str, Column]:
    """Flat track, album and credit columns of a ``TRACK`` struct (text kept as is)."""
    album = track.getField("album")
    return {
        "track_id": track.getField("id"),
        "track_name": track.getField("name"),
        "track_duration": C.minutes(track.getField("duration_ms")),
        "track_is_explicit": track.getField("explicit"),
        "track_popularity": track.getField("popularity"),
        "album_id": album.getField("id"),
        "album_name": album.getField("name"),
        "album_release_year": C.release_year(album.getField("release_date")),
        "album_type": album.getField("type"),
        **C.artist_credits(track.getField("artists")),
    }


def enrich(tracks: DataFrame, audio: DataFrame | None, artists: DataFrame | None,
           schema) -> DataFrame:
    """Add audio measures by ``track_id`` and the primary artist's profile by ``artist_id``.

    Both are left joins on a key that is unique in the catalogue, so the feed keeps its
    row count; without a catalogue its columns are left out. The catalogues grow with the
    data and are not broadcast blindly; adaptive execution broadcasts one only when its
    measured size is small. Over stored catalogues it otherwise splits the skewed partitions
    of popular tracks and artists on the feed side.
    """
    if audio is not None:
        tracks = tracks.join(audio.select("track_id", *AUDIO_COLUMNS), "track_id", "left")
    if artists is not None:
        tracks = tracks.join(artists.select("artist_id", *PROFILE_COLUMNS), "artist_id", "left")
    return tracks.select(*[c for c in schemas.names(schema) if c in tracks.columns])


def _track_feed(pages: DataFrame, track: Column, rank: str, extra: dict[str, Column],
                keep: list[str], audio: DataFrame | None, artists: DataFrame | None, schema,
                columns: Iterable[str] | None = None) -> DataFrame:
    """Rows of a track feed; with ``columns`` only those of them that tracks have."""
    made = {n: c for n, c in track_columns(track).items()
            if columns is None or n in {*columns, "track_id", "artist_id"}}
    items = unwrap_items(pages, "body.items", keep, rank)
    flat = (items
            .where(has_primary_credit(track))
            .select(*keep, rank, *[c.alias(n) for n, c in (made | extra).items()]))
    return enrich(flat, audio, artists, schema)


def songplays_feed(played_pages: DataFrame, audio: DataFrame | None, artists: DataFrame | None,
                   columns: Iterable[str] | None = None) -> DataFrame:
    """One enriched row per play of each account's newest recent-plays response.

    Tracks without an id or without a primary credit id are dropped after ranking, so
    ``songplays_id`` keeps gaps. ``track_played_at`` is the written wall-clock time.
    """
    pages = distinct_pages(newest_run(played_pages))
    item = F.col("item")
    return _track_feed(pages, item.getField("track"), "songplays_id",
                       {"track_played_at": C.wall_clock(item.getField("played_at"))},
                       ["user_id", "fetched_at"], audio, artists, schemas.SONGPLAYS, columns)


def _in_range(pages: DataFrame, time_range: str) -> DataFrame:
    return pages.where(F.coalesce(F.col("time_range"), F.lit(DEFAULT_RANGE)) == time_range)


def top_tracks_feed(top_track_pages: DataFrame, audio: DataFrame | None,
                    artists: DataFrame | None, time_range: str = DEFAULT_RANGE,
                    columns: Iterable[str] | None = None) -> DataFrame:
    """One enriched row per ranked track of each account's newest list for ``time_range``."""
    pages = distinct_pages(newest_run(_in_range(top_track_pages, time_range)))
    return _track_feed(pages, F.col("item"), "track_rank", {}, ["user_id", "fetched_at"],
                       audio, artists, schemas.TOP_TRACKS, columns)


def top_tracks_all_ranges(top_track_pages: DataFrame, audio: DataFrame,
                          artists: DataFrame) -> DataFrame:
    """The top-track feed for every time range in one pass.

    Like :func:`top_tracks_feed`, with the newest run taken per account *and range*, and a
    ``time_range`` column after ``user_id`` (NULL ranges read as ``long_term``). One scan
    and one set of shuffles serve all ranges instead of one per range.
    """
    ranged = top_track_pages.withColumn(
        "time_range", F.coalesce(F.col("time_range"), F.lit(DEFAULT_RANGE)))
    pages = distinct_pages(newest_run(ranged, ["user_id", "time_range"]))
    schema = T.StructType([schemas.TOP_TRACKS["user_id"],
                           T.StructField("time_range", T.StringType())]
                          + [f for f in schemas.TOP_TRACKS.fields if f.name != "user_id"])
    return _track_feed(pages, F.col("item"), "track_rank", {},
                       ["user_id", "time_range", "fetched_at"], audio, artists, schema)


def top_track_changes(top_track_pages: DataFrame,
                      time_range: str = DEFAULT_RANGE) -> DataFrame:
    """How each account's top tracks moved between its two newest lists for ``time_range``.

    One row per account and track in either list, for accounts with at least two runs:
    ``rank`` now (NULL if it dropped out), ``previous_rank`` (NULL if new), ``change`` =
    previous_rank - rank (positive means it moved up) and ``status`` (``new``, ``up``,
    ``down``, ``same`` or ``dropped``). A track listed twice takes its best rank. Runs are
    numbered per account over the distinct fetch times only (a handful per account); the
    two lists meet in one aggregation per account and track, not in an outer join.
    """
    from pyspark.sql import Window

    pages = _in_range(top_track_pages, time_range)
    newest_first = Window.partitionBy("user_id").orderBy(F.desc("fetched_at"))
    runs = (pages.select("user_id", "fetched_at").distinct()
            .withColumn("_run", F.row_number().over(newest_first))
            .where(F.col("_run") <= 2)
            .withColumn("_runs", F.max("_run").over(Window.partitionBy("user_id")))
            .where(F.col("_runs") == 2)
            .drop("_runs"))
    items = unwrap_items(distinct_pages(pages.join(runs, ["user_id", "fetched_at"])),
                         "body.items", ["user_id", "_run"], "track_rank")
    both = (items
            .where(F.col("item.id").isNotNull())
            .groupBy("user_id", F.col("item.id").alias("track_id"))
            .agg(F.min(F.when(F.col("_run") == 1, F.col("track_rank"))).alias("rank"),
                 F.min(F.when(F.col("_run") == 2, F.col("track_rank"))).alias("previous_rank")))
    change = F.col("previous_rank") - F.col("rank")
    status = (F.when(F.col("previous_rank").isNull(), "new")
              .when(F.col("rank").isNull(), "dropped")
              .when(change > 0, "up").when(change < 0, "down").otherwise("same"))
    return both.select("user_id", "track_id", "rank", "previous_rank",
                       change.cast("int").alias("change"), status.alias("status"))


def top_artists_feed(top_artist_pages: DataFrame, time_range: str = DEFAULT_RANGE) -> DataFrame:
    """One row per ranked artist of each account's newest list for ``time_range``.

    Values come from the list element itself; NULL elements are dropped, NULL ids kept.
    """
    pages = distinct_pages(newest_run(_in_range(top_artist_pages, time_range)))
    items = unwrap_items(pages, "body.items", ["user_id", "fetched_at"], "artist_rank")
    a = F.col("item")
    return (items
            .where(a.isNotNull())
            .select("user_id", "artist_rank",
                    a.getField("id").alias("artist_id"),
                    a.getField("name").alias("artist_name"),
                    a.getField("popularity").alias("artist_popularity"),
                    a.getField("followers").getField("total").alias("artist_followers"),
                    *[c.alias(n) for n, c in C.genre_columns(a.getField("genres")).items()],
                    "fetched_at"))


def playlists_feed(playlist_pages: DataFrame) -> DataFrame:
    """One header row per playlist of each account's newest playlist listing.

    ``playlist_size`` is the reported total, not the number of entries fetched.
    """
    pages = distinct_pages(newest_run(playlist_pages))
    items = unwrap_items(pages, "body.items", ["user_id", "fetched_at"], "playlist_rank")
    return flatten_select(items.where(F.col("item").isNotNull()), PLAYLIST_COLUMNS)


def listed_playlists(playlist_pages: DataFrame) -> DataFrame:
    """``(user_id, fetched_at, playlist_id)`` of the playlists in each newest listing."""
    newest = newest_run(playlist_pages)
    return (newest
            .select("user_id", "fetched_at", F.explode("body.items.id").alias("playlist_id"))
            .where(F.col("playlist_id").isNotNull())
            .distinct())


def playlist_items_feed(playlist_pages: DataFrame, playlist_item_pages: DataFrame,
                        audio: DataFrame | None, artists: DataFrame | None,
                        columns: Iterable[str] | None = None) -> DataFrame:
    """One enriched row per entry of the playlists in each account's newest listing.

    Entry pages must come from the same run as the listing (equal ``fetched_at``) and
    name a listed playlist; others are dropped with one semi-join. ``track_rank`` is the
    position in the playlist and restarts for each playlist.
    """
    listed = listed_playlists(playlist_pages)
    pages = distinct_pages(
        playlist_item_pages.join(listed, ["user_id", "fetched_at", "playlist_id"], "left_semi"))
    return _track_feed(pages, F.col("item").getField("track"), "track_rank", {},
                       ["user_id", "fetched_at", "playlist_id"], audio, artists,
                       schemas.PLAYLIST_ITEMS, columns)


# --- the results as DuckDB statements ---------------------------------------------
# Independent statements of each feed over the landed tables registered as views under
# their own names. Tests compare the Spark jobs with them.

def _others_sql(values: str) -> str:
    kept = f"list_filter({values}, lambda x: x IS NOT NULL)"
    return f"CASE WHEN len({kept}) > 0 THEN array_to_string({kept}, ', ') END"


def _track_sql(t: str) -> str:
    """Flat track columns of the DuckDB struct expression ``t``."""
    d = f"{t}.album.release_date"
    padded = (f"CASE len({d}) WHEN 4 THEN {d} || '-01-01' WHEN 7 THEN {d} || '-01' "
              f"ELSE {d} END")
    year = f"year(try_cast({padded} AS DATE))"
    return f"""
        {t}.id AS track_id, {t}.name AS track_name,
        {t}.duration_ms / 60000 AS track_duration, {t}.explicit AS track_is_explicit,
        {t}.popularity AS track_popularity,
        {t}.album.id AS album_id, {t}.album.name AS album_name,
        CAST(CASE WHEN regexp_full_match({d}, '\\d{{4}}(-\\d{{2}}(-\\d{{2}})?)?')
                   AND {year} > 0 THEN {year} END AS INTEGER) AS album_release_year,
        {t}.album.type AS album_type,
        {t}.artists[1].name AS artist_name,
        {_others_sql(f"list_transform({t}.artists[2:], lambda x: x.name)")} AS artist_name_others,
        {t}.artists[1].id AS artist_id,
        {_others_sql(f"list_transform({t}.artists[2:], lambda x: x.id)")} AS artist_id_others"""


def _wall_clock_sql(p: str) -> str:
    pattern = "'^(\\d{4}-\\d{2}-\\d{2})[T ](\\d{2}:\\d{2}:\\d{2})'"
    return (f"try_cast(CASE WHEN regexp_extract({p}, {pattern}, 1) <> '' THEN "
            f"regexp_extract({p}, {pattern}, 1) || ' ' || regexp_extract({p}, {pattern}, 2) "
            f"END AS TIMESTAMP)")


_ENRICHED_TAIL = """
        c.track_danceability, c.track_energy, c.track_key, c.track_loudness, c.track_mode,
        c.track_speechiness, c.track_acousticness, c.track_instrumentalness,
        c.track_liveness, c.track_valence,
        r.artist_popularity, r.artist_followers, r.artist_genre, r.artist_genre_others"""


def _newest_pages(table: str, keys: str, where: str = "TRUE") -> str:
    return f"""
    SELECT DISTINCT ON ({keys}) *
    FROM {table} p
    WHERE {where}
      AND fetched_at = (SELECT max(fetched_at) FROM {table} q
                        WHERE q.user_id = p.user_id AND {where.replace('p.', 'q.')})"""


_SONGPLAYS_BODY = f"""
played_newest AS ({_newest_pages("played_pages", "user_id, fetched_at, page_offset")}),
played_items AS (
    SELECT p.user_id, p.fetched_at,
           CAST(coalesce(p.page_offset, 0) + g.pos AS INTEGER) AS songplays_id, g.item
    FROM played_newest p,
         LATERAL (SELECT unnest(p.body.items) AS item,
                         generate_subscripts(p.body.items, 1) AS pos) g
),
played_flat AS (
    SELECT user_id, songplays_id, {_track_sql("item.track")},
           {_wall_clock_sql("item.played_at")} AS track_played_at, fetched_at
    FROM played_items
    WHERE item.track.id IS NOT NULL AND item.track.artists[1].id IS NOT NULL
),
songplays AS (
    SELECT f.user_id, f.songplays_id, f.track_id, f.track_name, f.track_duration,
           f.track_is_explicit, f.track_popularity, f.track_played_at, f.album_id,
           f.album_name, f.album_release_year, f.album_type, f.artist_name,
           f.artist_name_others, f.artist_id, f.artist_id_others, {_ENRICHED_TAIL},
           f.fetched_at
    FROM played_flat f
    LEFT JOIN audio_catalog c ON c.track_id = f.track_id
    LEFT JOIN artist_catalog r ON r.artist_id = f.artist_id
)"""

_TOP_TRACKS_BODY = f"""
top_tracks_newest AS ({_newest_pages(
    "top_track_pages", "user_id, fetched_at, page_offset, time_range",
    "coalesce(p.time_range, 'long_term') = 'long_term'")}),
top_tracks_items AS (
    SELECT p.user_id, p.fetched_at,
           CAST(coalesce(p.page_offset, 0) + g.pos AS INTEGER) AS track_rank, g.item
    FROM top_tracks_newest p,
         LATERAL (SELECT unnest(p.body.items) AS item,
                         generate_subscripts(p.body.items, 1) AS pos) g
),
top_tracks_flat AS (
    SELECT user_id, track_rank, {_track_sql("item")}, fetched_at
    FROM top_tracks_items
    WHERE item.id IS NOT NULL AND item.artists[1].id IS NOT NULL
),
top_tracks AS (
    SELECT f.user_id, f.track_rank, f.track_id, f.track_name, f.track_duration,
           f.track_is_explicit, f.track_popularity, f.album_id, f.album_name,
           f.album_release_year, f.album_type, f.artist_name, f.artist_name_others,
           f.artist_id, f.artist_id_others, {_ENRICHED_TAIL}, f.fetched_at
    FROM top_tracks_flat f
    LEFT JOIN audio_catalog c ON c.track_id = f.track_id
    LEFT JOIN artist_catalog r ON r.artist_id = f.artist_id
)"""

_TOP_ARTISTS_BODY = f"""
top_artists_newest AS ({_newest_pages(
    "top_artist_pages", "user_id, fetched_at, page_offset, time_range",
    "coalesce(p.time_range, 'long_term') = 'long_term'")}),
top_artists AS (
    SELECT p.user_id, CAST(coalesce(p.page_offset, 0) + g.pos AS INTEGER) AS artist_rank,
           g.a.id AS artist_id, g.a.name AS artist_name, g.a.popularity AS artist_popularity,
           g.a.followers.total AS artist_followers, g.a.genres[1] AS artist_genre,
           {_others_sql("g.a.genres[2:]")} AS artist_genre_others, p.fetched_at
    FROM top_artists_newest p,
         LATERAL (SELECT unnest(p.body.items) AS a,
                         generate_subscripts(p.body.items, 1) AS pos) g
    WHERE g.a IS NOT NULL
)"""

_PLAYLISTS_BODY = f"""
playlists_newest AS ({_newest_pages("playlist_pages", "user_id, fetched_at, page_offset")}),
playlists AS (
    SELECT p.user_id, CAST(coalesce(p.page_offset, 0) + g.pos AS INTEGER) AS playlist_rank,
           g.e.id AS playlist_id, g.e.name AS playlist_name,
           g.e.tracks.total AS playlist_size, g.e.public AS playlist_is_public,
           g.e.collaborative AS playlist_is_collaborative, p.fetched_at
    FROM playlists_newest p,
         LATERAL (SELECT unnest(p.body.items) AS e,
                         generate_subscripts(p.body.items, 1) AS pos) g
    WHERE g.e IS NOT NULL
)"""

_PLAYLIST_ITEMS_BODY = f"""
listed AS (SELECT DISTINCT user_id, fetched_at, playlist_id FROM playlists
           WHERE playlist_id IS NOT NULL),
item_pages AS (
    SELECT DISTINCT ON (i.user_id, i.fetched_at, i.page_offset, i.playlist_id) i.*
    FROM playlist_item_pages i
    JOIN listed l ON l.user_id = i.user_id AND l.fetched_at = i.fetched_at
                 AND l.playlist_id = i.playlist_id
),
entry_items AS (
    SELECT p.user_id, p.fetched_at, p.playlist_id,
           CAST(coalesce(p.page_offset, 0) + g.pos AS INTEGER) AS track_rank, g.item
    FROM item_pages p,
         LATERAL (SELECT unnest(p.body.items) AS item,
                         generate_subscripts(p.body.items, 1) AS pos) g
),
entries_flat AS (
    SELECT user_id, track_rank, {_track_sql("item.track")}, playlist_id, fetched_at
    FROM entry_items
    WHERE item.track.id IS NOT NULL AND item.track.artists[1].id IS NOT NULL
),
playlist_items AS (
    SELECT f.user_id, f.track_rank, f.track_id, f.track_name, f.track_duration,
           f.track_is_explicit, f.track_popularity, f.album_id, f.album_name,
           f.album_release_year, f.album_type, f.artist_name, f.artist_name_others,
           f.artist_id, f.artist_id_others, {_ENRICHED_TAIL}, f.playlist_id, f.fetched_at
    FROM entries_flat f
    LEFT JOIN audio_catalog c ON c.track_id = f.track_id
    LEFT JOIN artist_catalog r ON r.artist_id = f.artist_id
)"""

#: All five feeds (and both catalogues) as one block of common table expressions named
#: ``songplays``, ``top_tracks`` (long term), ``top_artists`` (long term), ``playlists``
#: and ``playlist_items``.
FEEDS_CTE = ",\n".join([AUDIO_CATALOG_CTE, ARTIST_CATALOG_CTE, _SONGPLAYS_BODY,
                        _TOP_TRACKS_BODY, _TOP_ARTISTS_BODY, _PLAYLISTS_BODY,
                        _PLAYLIST_ITEMS_BODY])

SONGPLAYS_FEED_SQL = f"WITH {FEEDS_CTE}\nSELECT * FROM songplays"
TOP_TRACKS_FEED_SQL = f"WITH {FEEDS_CTE}\nSELECT * FROM top_tracks"
TOP_ARTISTS_FEED_SQL = f"WITH {FEEDS_CTE}\nSELECT * FROM top_artists"
PLAYLISTS_FEED_SQL = f"WITH {FEEDS_CTE}\nSELECT * FROM playlists"
PLAYLIST_ITEMS_FEED_SQL = f"WITH {FEEDS_CTE}\nSELECT * FROM playlist_items"

TOP_TRACK_CHANGES_SQL = """
WITH pages AS (SELECT DISTINCT * FROM top_track_pages
               WHERE coalesce(time_range, 'long_term') = 'long_term'),
runs AS (SELECT user_id, fetched_at,
                row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC) AS run
         FROM (SELECT DISTINCT user_id, fetched_at FROM pages)),
listed AS (
    SELECT p.user_id, r.run, g.item.id AS track_id,
           min(CAST(coalesce(p.page_offset, 0) + g.pos AS INTEGER)) AS track_rank
    FROM pages p JOIN runs r ON r.user_id = p.user_id AND r.fetched_at = p.fetched_at,
         LATERAL (SELECT unnest(p.body.items) AS item,
                         generate_subscripts(p.body.items, 1) AS pos) g
    WHERE r.run <= 2 AND g.item.id IS NOT NULL
      AND p.user_id IN (SELECT user_id FROM runs WHERE run = 2)
    GROUP BY p.user_id, r.run, g.item.id
),
now AS (SELECT user_id, track_id, track_rank AS rank FROM listed WHERE run = 1),
before AS (SELECT user_id, track_id, track_rank AS previous_rank FROM listed WHERE run = 2)
SELECT coalesce(n.user_id, b.user_id) AS user_id, coalesce(n.track_id, b.track_id) AS track_id,
       n.rank, b.previous_rank, CAST(b.previous_rank - n.rank AS INTEGER) AS change,
       CASE WHEN b.previous_rank IS NULL THEN 'new' WHEN n.rank IS NULL THEN 'dropped'
            WHEN b.previous_rank > n.rank THEN 'up' WHEN b.previous_rank < n.rank THEN 'down'
            ELSE 'same' END AS status
FROM now n FULL OUTER JOIN before b ON n.user_id = b.user_id AND n.track_id = b.track_id"""

TOP_TRACKS_ALL_RANGES_SQL = f"""WITH {AUDIO_CATALOG_CTE}, {ARTIST_CATALOG_CTE},
ranged AS (SELECT * REPLACE (coalesce(time_range, 'long_term') AS time_range)
           FROM top_track_pages),
newest AS (
    SELECT DISTINCT * FROM ranged p
    WHERE fetched_at = (SELECT max(fetched_at) FROM ranged q
                        WHERE q.user_id = p.user_id AND q.time_range = p.time_range)),
items AS (
    SELECT p.user_id, p.time_range, p.fetched_at,
           CAST(coalesce(p.page_offset, 0) + g.pos AS INTEGER) AS track_rank, g.item
    FROM newest p,
         LATERAL (SELECT unnest(p.body.items) AS item,
                         generate_subscripts(p.body.items, 1) AS pos) g
),
flat AS (
    SELECT user_id, time_range, track_rank, {_track_sql("item")}, fetched_at
    FROM items WHERE item.id IS NOT NULL AND item.artists[1].id IS NOT NULL
)
SELECT f.user_id, f.time_range, f.track_rank, f.track_id, f.track_name, f.track_duration,
       f.track_is_explicit, f.track_popularity, f.album_id, f.album_name,
       f.album_release_year, f.album_type, f.artist_name, f.artist_name_others,
       f.artist_id, f.artist_id_others, {_ENRICHED_TAIL}, f.fetched_at
FROM flat f
LEFT JOIN audio_catalog c ON c.track_id = f.track_id
LEFT JOIN artist_catalog r ON r.artist_id = f.artist_id"""
