"""Warehouse models: staging views, dimensions, facts and analysis views.

The star schema over the three listening feeds:

* staging  - the feeds without ``fetched_at`` (``stg_songplays``, ``stg_top_tracks``,
  ``stg_top_artists``)
* dimensions - distinct attribute rows of tracks, artists and albums, shared by all
  accounts; a ``*_latest`` variant keeps one current row per id instead
* facts    - plays, ranked top tracks and ranked top artists with their keys
* views    - plays widened with album and track attributes, and plays / top tracks /
  top artists counted per genre

Every function is a plain ``DataFrame -> DataFrame`` step; nothing runs until a sink or
an action asks for rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.operators.latest import latest_per_key
from encore.plans.feeds import FEEDS_CTE

TRACK_OWN_COLUMNS = ["track_id", "track_name", "track_duration", "track_is_explicit",
                     "track_popularity"]
TRACK_DIM_COLUMNS = TRACK_OWN_COLUMNS + [
    f"track_{f}" for f in ("danceability", "energy", "key", "loudness", "mode", "speechiness",
                           "acousticness", "instrumentalness", "liveness", "valence")]
ARTIST_DIM_COLUMNS = ["artist_id", "artist_name", "artist_popularity", "artist_followers",
                      "artist_genre", "artist_genre_others"]
ALBUM_DIM_COLUMNS = ["album_id", "album_name", "album_release_year", "album_type"]

FCT_SONGPLAYS_COLUMNS = ["user_id", "songplays_id", "track_id", "track_played_at", "album_id",
                         "artist_id", "artist_id_others", "artist_name_others"]
FCT_TOP_TRACKS_COLUMNS = ["user_id", "track_rank", "track_id", "album_id", "artist_name_others",
                          "artist_id", "artist_id_others"]
FCT_TOP_ARTISTS_COLUMNS = ["user_id", "artist_rank", "artist_id"]


# --- staging -----------------------------------------------------------------------------

def staging(feed: DataFrame) -> DataFrame:
    """A feed's staging view: every column but ``fetched_at``, unchanged."""
    return feed.drop("fetched_at")


# --- dimensions --------------------------------------------------------------------------

def distinct_union(frames: list[DataFrame], columns: list[str]) -> DataFrame:
    """Rows of ``columns`` from all ``frames``, each distinct row once (NULLs equal).

    One ``distinct`` after the union: every task drops its own repeats before the single
    shuffle, so a track played millions of times costs one row per task.
    """
    return reduce(DataFrame.unionByName, [f.select(*columns) for f in frames]).distinct()


def dim_tracks(stg_songplays: DataFrame, stg_top_tracks: DataFrame,
               audio: DataFrame | None = None) -> DataFrame:
    """Distinct track attribute rows from plays and top tracks (one row per combination).

    With ``audio`` the measures come from that catalogue: it then meets each distinct track
    once, not each play.
    """
    frames = [stg_songplays, stg_top_tracks]
    if audio is None:
        return distinct_union(frames, TRACK_DIM_COLUMNS)
    return distinct_union(frames, TRACK_OWN_COLUMNS).join(audio, "track_id", "left").select(
        *TRACK_DIM_COLUMNS)


def dim_artists(stg_songplays: DataFrame, stg_top_tracks: DataFrame, stg_top_artists: DataFrame,
                profiles: DataFrame | None = None) -> DataFrame:
    """Distinct primary and top artist attribute rows; secondary credits add none.

    With ``profiles`` what is known of primary artists comes from that catalogue: it then
    meets each distinct artist once, not each play.
    """
    frames = [stg_songplays, stg_top_tracks]
    if profiles is not None:
        named = distinct_union(frames, ["artist_id", "artist_name"])
        frames = [named.join(profiles.drop("artist_name"), "artist_id", "left")]
    return distinct_union([*frames, stg_top_artists], ARTIST_DIM_COLUMNS)


def dim_albums(stg_songplays: DataFrame, stg_top_tracks: DataFrame) -> DataFrame:
    """Distinct album attribute rows from plays and top tracks."""
    return distinct_union([stg_songplays, stg_top_tracks], ALBUM_DIM_COLUMNS)


def _latest(candidates: list[tuple[DataFrame, int]], key: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: newest ``fetched_at`` wins, then the higher source priority."""
    tagged = [df.where(F.col(key).isNotNull())
              .select(*columns, "fetched_at", F.lit(priority).alias("_priority"))
              for df, priority in candidates]
    rows = reduce(DataFrame.unionByName, tagged)
    values = [c for c in columns if c != key] + ["fetched_at"]
    order = [F.col("fetched_at"), F.col("_priority"), F.struct(*[F.col(c) for c in values])]
    return latest_per_key(rows, [key], order, values).select(*columns, "fetched_at")


def dim_tracks_latest(songplays: DataFrame, top_tracks: DataFrame) -> DataFrame:
    """One current row per track id: the newest feed row; at equal times a play row wins."""
    return _latest([(songplays, 1), (top_tracks, 0)], "track_id", TRACK_DIM_COLUMNS)


def dim_artists_latest(songplays: DataFrame, top_tracks: DataFrame,
                       top_artists: DataFrame) -> DataFrame:
    """One current row per artist id; at equal times a top-artists row wins."""
    return _latest([(top_artists, 2), (songplays, 1), (top_tracks, 0)], "artist_id",
                   ARTIST_DIM_COLUMNS)


def dim_albums_latest(songplays: DataFrame, top_tracks: DataFrame) -> DataFrame:
    """One current row per album id: the newest feed row carrying it."""
    return _latest([(songplays, 1), (top_tracks, 0)], "album_id", ALBUM_DIM_COLUMNS)


# --- facts -------------------------------------------------------------------------------

def fct_songplays(stg_songplays: DataFrame) -> DataFrame:
    """One row per play: its time, track, album and artist keys and secondary credits."""
    return stg_songplays.select(*FCT_SONGPLAYS_COLUMNS)


def fct_top_tracks(stg_top_tracks: DataFrame) -> DataFrame:
    """One row per ranked top track with its keys and secondary credits."""
    return stg_top_tracks.select(*FCT_TOP_TRACKS_COLUMNS)


def fct_top_artists(stg_top_artists: DataFrame) -> DataFrame:
    """One row per ranked top artist with its key (NULL ids stay)."""
    return stg_top_artists.select(*FCT_TOP_ARTISTS_COLUMNS)


# --- views -------------------------------------------------------------------------------

def vw_songplays_albums(fct: DataFrame, tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Each play with its album's name, year and type and some track attributes.

    Two left joins on equal non-NULL keys; a key matching several dimension rows repeats
    the play once per match, as in the star schema it reads.
    """
    t = tracks.select("track_id", "track_name", "track_popularity", "track_danceability",
                      "track_speechiness")
    a = albums.select("album_id", "album_name", "album_release_year", "album_type")
    joined = fct.join(t, "track_id", "left").join(a, "album_id", "left")
    return joined.select(*FCT_SONGPLAYS_COLUMNS, "album_name", "album_release_year",
                         "album_type", "track_name", "track_popularity",
                         "track_danceability", "track_speechiness")


def artist_genres(artists: DataFrame) -> DataFrame:
    """``(artist_id, artist_genre, weight)``: how often each artist contributes each genre.

    A row contributes its primary genre and each packed secondary genre; a repeated genre
    or a repeated dimension row adds weight, as it counts again in the genre views.
    """
    return (artists
            .where(F.col("artist_id").isNotNull())
            .select("artist_id",
                    F.explode(C.genre_list(F.col("artist_genre"), F.col("artist_genre_others")))
                    .alias("artist_genre"))
            .groupBy("artist_id", "artist_genre")
            .agg(F.count(F.lit(1)).alias("weight")))


def genre_counts(fact: DataFrame, artists: DataFrame) -> DataFrame:
    """Rows of ``fact`` per account and genre of their primary artist.

    The fact is first reduced to one count per account and artist (partial aggregation
    before any shuffle) and the dimension to one weight per artist and genre, so the join
    moves two small aggregates instead of every play; the result sums count x weight.
    """
    per_artist = (fact
                  .where(F.col("artist_id").isNotNull())
                  .groupBy("user_id", "artist_id")
                  .agg(F.count(F.lit(1)).alias("_rows")))
    return (per_artist
            .join(artist_genres(artists), "artist_id")
            .groupBy("user_id", "artist_genre")
            .agg(F.sum(F.col("_rows") * F.col("weight")).alias("count")))


def vw_songplays_genres(fct: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays per account and genre: a play counts once for every genre of its artist."""
    return genre_counts(fct, artists)


def vw_top_track_genres(fct: DataFrame, artists: DataFrame) -> DataFrame:
    """Top tracks per account and genre, unweighted by rank."""
    return genre_counts(fct, artists)


def vw_top_artist_genres(fct: DataFrame, artists: DataFrame) -> DataFrame:
    """Top artists per account and genre, unweighted by rank."""
    return genre_counts(fct, artists)



# --- the results as DuckDB statements ---------------------------------------------
# Independent statements of each model over the landed tables registered as views under
# their own names. Tests compare the Spark models with them.

_TRACK_DIM = ", ".join(TRACK_DIM_COLUMNS)
_ARTIST_DIM = ", ".join(ARTIST_DIM_COLUMNS)
_ALBUM_DIM = ", ".join(ALBUM_DIM_COLUMNS)


def _genre_counts_sql(fact: str) -> str:
    return f"""
    SELECT f.user_id, g.artist_genre, count(*) AS count
    FROM {fact} f
    JOIN dim_artists d ON d.artist_id = f.artist_id,
         LATERAL (SELECT unnest(
             CASE WHEN d.artist_genre IS NULL THEN [] ELSE [d.artist_genre] END ||
             CASE WHEN d.artist_genre_others IS NULL OR d.artist_genre_others = '' THEN []
                  ELSE string_split(d.artist_genre_others, ', ') END) AS artist_genre) g
    GROUP BY f.user_id, g.artist_genre"""


def _latest_sql(sources: list[tuple[str, int]], key: str, columns: str) -> str:
    union = " UNION ALL ".join(
        f"SELECT {columns}, fetched_at, {priority} AS priority FROM {name} "
        f"WHERE {key} IS NOT NULL" for name, priority in sources)
    return f"""
    SELECT {columns}, fetched_at FROM ({union})
    QUALIFY row_number() OVER (PARTITION BY {key}
                               ORDER BY fetched_at DESC, priority DESC) = 1"""


MODELS_CTE = f"""{FEEDS_CTE},
stg_songplays AS (SELECT * EXCLUDE (fetched_at) FROM songplays),
stg_top_tracks AS (SELECT * EXCLUDE (fetched_at) FROM top_tracks),
stg_top_artists AS (SELECT * EXCLUDE (fetched_at) FROM top_artists),
dim_tracks AS (SELECT {_TRACK_DIM} FROM stg_songplays
               UNION SELECT {_TRACK_DIM} FROM stg_top_tracks),
dim_artists AS (SELECT {_ARTIST_DIM} FROM stg_songplays
                UNION SELECT {_ARTIST_DIM} FROM stg_top_tracks
                UNION SELECT {_ARTIST_DIM} FROM stg_top_artists),
dim_albums AS (SELECT {_ALBUM_DIM} FROM stg_songplays
               UNION SELECT {_ALBUM_DIM} FROM stg_top_tracks),
fct_songplays AS (SELECT {", ".join(FCT_SONGPLAYS_COLUMNS)} FROM stg_songplays),
fct_top_tracks AS (SELECT {", ".join(FCT_TOP_TRACKS_COLUMNS)} FROM stg_top_tracks),
fct_top_artists AS (SELECT {", ".join(FCT_TOP_ARTISTS_COLUMNS)} FROM stg_top_artists),
vw_songplays_albums AS (
    SELECT f.*, a.album_name, a.album_release_year, a.album_type, t.track_name,
           t.track_popularity, t.track_danceability, t.track_speechiness
    FROM fct_songplays f
    LEFT JOIN dim_tracks t ON t.track_id = f.track_id
    LEFT JOIN dim_albums a ON a.album_id = f.album_id
),
vw_songplays_genres AS ({_genre_counts_sql("fct_songplays")}),
vw_top_track_genres AS ({_genre_counts_sql("fct_top_tracks")}),
vw_top_artist_genres AS ({_genre_counts_sql("fct_top_artists")})"""


def _model_sql(name: str) -> str:
    return f"WITH {MODELS_CTE}\nSELECT * FROM {name}"


STG_SONGPLAYS_SQL = _model_sql("stg_songplays")
STG_TOP_TRACKS_SQL = _model_sql("stg_top_tracks")
STG_TOP_ARTISTS_SQL = _model_sql("stg_top_artists")
DIM_TRACKS_SQL = _model_sql("dim_tracks")
DIM_ARTISTS_SQL = _model_sql("dim_artists")
DIM_ALBUMS_SQL = _model_sql("dim_albums")
FCT_SONGPLAYS_SQL = _model_sql("fct_songplays")
FCT_TOP_TRACKS_SQL = _model_sql("fct_top_tracks")
FCT_TOP_ARTISTS_SQL = _model_sql("fct_top_artists")
VW_SONGPLAYS_ALBUMS_SQL = _model_sql("vw_songplays_albums")
VW_SONGPLAYS_GENRES_SQL = _model_sql("vw_songplays_genres")
VW_TOP_TRACK_GENRES_SQL = _model_sql("vw_top_track_genres")
VW_TOP_ARTIST_GENRES_SQL = _model_sql("vw_top_artist_genres")

DIM_TRACKS_LATEST_SQL = f"""WITH {FEEDS_CTE}
{_latest_sql([("songplays", 1), ("top_tracks", 0)], "track_id", _TRACK_DIM)}"""
DIM_ARTISTS_LATEST_SQL = f"""WITH {FEEDS_CTE}
{_latest_sql([("top_artists", 2), ("songplays", 1), ("top_tracks", 0)], "artist_id",
             _ARTIST_DIM)}"""
DIM_ALBUMS_LATEST_SQL = f"""WITH {FEEDS_CTE}
{_latest_sql([("songplays", 1), ("top_tracks", 0)], "album_id", _ALBUM_DIM)}"""
