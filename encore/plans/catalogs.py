"""Lookup catalogues: one current row per track (audio features) and per artist (profile).

Lookups land as batches of up to 50 ids, keyed only by the ids inside the body. An id can
be looked up many times with values as of each lookup; the catalogue keeps the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import columns as C
from encore.operators.latest import latest_per_key
from encore.operators.sequence import previous_along

AUDIO_FIELDS = ["danceability", "energy", "key", "loudness", "mode", "speechiness",
                "acousticness", "instrumentalness", "liveness", "valence"]


def audio_catalog(audio_lookups: DataFrame) -> DataFrame:
    """One row per track id from every landed audio lookup: the newest lookup wins.

    Candidates are non-NULL elements with a non-NULL id. Among an id's candidates the
    one from the greatest ``fetched_at`` wins, ties going to the earliest list position.
    A copy of a landed lookup gives identical candidates, so it cannot change the pick.
    """
    elements = (audio_lookups
                .select("fetched_at", F.posexplode("body").alias("pos", "a"))
                .where(F.col("a.id").isNotNull())
                .select(F.col("a.id").alias("track_id"), "fetched_at", "pos",
                        *[F.col(f"a.{f}").alias(f"track_{f}") for f in AUDIO_FIELDS]))
    values = [f"track_{f}" for f in AUDIO_FIELDS] + ["fetched_at"]
    return latest_per_key(elements, ["track_id"],
                          [F.col("fetched_at"), -F.col("pos")], values)


def artist_catalog(artist_lookups: DataFrame) -> DataFrame:
    """One profile row per artist id from every landed artist lookup: the newest wins.

    Followers come from ``followers.total`` (NULL when ``followers`` is NULL); genres
    split into the first genre and the rest packed with ``", "``.
    """
    elements = (artist_lookups
                .select("fetched_at", F.posexplode("body.artists").alias("pos", "a"))
                .where(F.col("a.id").isNotNull())
                .select(F.col("a.id").alias("artist_id"), "fetched_at", "pos",
                        F.col("a.name").alias("artist_name"),
                        F.col("a.popularity").alias("artist_popularity"),
                        F.col("a.followers.total").alias("artist_followers"),
                        *[c.alias(n) for n, c in C.genre_columns(F.col("a.genres")).items()]))
    values = schemas.names(schemas.ARTIST_CATALOG)[1:]
    return latest_per_key(elements, ["artist_id"],
                          [F.col("fetched_at"), -F.col("pos")], values)


def artist_observations(artist_lookups: DataFrame) -> DataFrame:
    """``(artist_id, fetched_at, pos, artist_popularity, artist_followers, genres)`` per
    non-NULL looked-up artist with an id; a lookup landed twice counts once."""
    return (artist_lookups
            .select("fetched_at", F.posexplode("body.artists").alias("pos", "a"))
            .where(F.col("a.id").isNotNull())
            .select(F.col("a.id").alias("artist_id"), "fetched_at", "pos",
                    F.col("a.popularity").alias("artist_popularity"),
                    F.col("a.followers.total").alias("artist_followers"),
                    F.col("a.genres").alias("genres"))
            .distinct())


def attribute_versions(observations: DataFrame) -> DataFrame:
    """Collapse ordered observations into versions (type-2 rows).

    A version starts at an artist's first observation and whenever popularity, follower
    count or the ordered genre list differs from the previous observation (NULL equals
    NULL). ``valid_to`` is the next version's ``valid_from``. Previous and next values are
    found per artist and hour (:func:`encore.operators.sequence.previous_along`), so an
    artist looked up in every batch does not end up in one task. Keeps ``pos`` and the
    raw ``genres`` so versions can later be merged with new observations.
    """
    obs = observations.withColumn("_hour", F.date_trunc("hour", "fetched_at"))
    state = F.struct("artist_popularity", "artist_followers", "genres")
    with_prev = previous_along(obs, "artist_id", "_hour", ["fetched_at", "pos"], state, "_prev")
    versions = with_prev.where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(state))
    with_next = previous_along(versions, "artist_id", "_hour", ["fetched_at", "pos"],
                               F.col("fetched_at"), "valid_to", reverse=True)
    return with_next.select(
        "artist_id",
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
        "artist_popularity",
        "artist_followers",
        F.when(F.size("genres") > 0, F.array_join("genres", C.PACK_SEPARATOR))
        .alias("artist_genres"),
        "pos",
        "genres",
    )


HISTORY_COLUMNS = ["artist_id", "valid_from", "valid_to", "artist_popularity",
                   "artist_followers", "artist_genres"]


def artist_attribute_history(artist_lookups: DataFrame) -> DataFrame:
    """Versioned history of each artist's popularity, followers and genres from all lookups.

    See :func:`attribute_versions`; :class:`encore.plans.versions.ArtistHistoryStore` keeps
    the same history as a stored table, appending versions as new lookups land.
    """
    return attribute_versions(artist_observations(artist_lookups)).select(*HISTORY_COLUMNS)


# --- the results as DuckDB statements ---------------------------------------------
# Independent statements of what the catalogues contain, over the landed tables registered
# as views under their own names. Tests compare the Spark jobs with them.

AUDIO_CATALOG_CTE = """
audio_candidates AS (
    SELECT l.fetched_at, g.pos, g.a
    FROM audio_lookups l,
         LATERAL (SELECT unnest(l.body) AS a, generate_subscripts(l.body, 1) AS pos) g
),
audio_catalog AS (
    SELECT a.id AS track_id,
           a.danceability AS track_danceability, a.energy AS track_energy,
           a."key" AS track_key, a.loudness AS track_loudness, a."mode" AS track_mode,
           a.speechiness AS track_speechiness, a.acousticness AS track_acousticness,
           a.instrumentalness AS track_instrumentalness, a.liveness AS track_liveness,
           a.valence AS track_valence, fetched_at
    FROM audio_candidates
    WHERE a.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY fetched_at DESC, pos) = 1
)"""

ARTIST_CATALOG_CTE = """
artist_candidates AS (
    SELECT l.fetched_at, g.pos, g.a
    FROM artist_lookups l,
         LATERAL (SELECT unnest(l.body.artists) AS a,
                         generate_subscripts(l.body.artists, 1) AS pos) g
),
artist_catalog AS (
    SELECT a.id AS artist_id, a.name AS artist_name, a.popularity AS artist_popularity,
           a.followers.total AS artist_followers,
           a.genres[1] AS artist_genre,
           CASE WHEN len(list_filter(a.genres[2:], lambda x: x IS NOT NULL)) > 0
                THEN array_to_string(list_filter(a.genres[2:], lambda x: x IS NOT NULL), ', ')
           END AS artist_genre_others,
           fetched_at
    FROM artist_candidates
    WHERE a.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY fetched_at DESC, pos) = 1
)"""

AUDIO_CATALOG_SQL = f"WITH {AUDIO_CATALOG_CTE}\nSELECT * FROM audio_catalog"
ARTIST_CATALOG_SQL = f"WITH {ARTIST_CATALOG_CTE}\nSELECT * FROM artist_catalog"

ARTIST_ATTRIBUTE_HISTORY_SQL = """
WITH obs AS (
    SELECT DISTINCT g.a.id AS artist_id, l.fetched_at, g.pos,
           g.a.popularity AS artist_popularity, g.a.followers.total AS artist_followers,
           g.a.genres AS genres
    FROM artist_lookups l,
         LATERAL (SELECT unnest(l.body.artists) AS a,
                         generate_subscripts(l.body.artists, 1) AS pos) g
    WHERE g.a.id IS NOT NULL
),
marked AS (
    SELECT *, lag({'p': artist_popularity, 'f': artist_followers, 'g': genres})
              OVER (PARTITION BY artist_id ORDER BY fetched_at, pos) AS prev,
              row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at, pos) AS n
    FROM obs
),
versions AS (
    SELECT * FROM marked
    WHERE n = 1 OR prev IS DISTINCT FROM
                   {'p': artist_popularity, 'f': artist_followers, 'g': genres}
)
SELECT artist_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY artist_id ORDER BY fetched_at, pos) AS valid_to,
       artist_popularity, artist_followers,
       CASE WHEN len(genres) > 0 THEN array_to_string(genres, ', ') END AS artist_genres
FROM versions"""
