"""Answers about each account's listening: playlist questions, top genres and profiles.

The playlist questions read the playlist feeds directly (the dimensions leave out tracks
seen only in playlists). "Most" means most playlist entries: an entry is one row and a
repeated track counts again. Top-k lists number rows per account by count, ties going to
the lower key, and keep the first ``k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.operators.ranking import rank_within
from encore.plans.models import MODELS_CTE

AUDIO_MEASURES = ["danceability", "energy", "loudness", "speechiness", "acousticness",
                  "instrumentalness", "liveness", "valence"]


def _entries() -> F.Column:
    return F.count(F.lit(1)).alias("entries")


def playlist_common_tracks(items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tracks with the most entries across each account's playlists."""
    per_track = (items
                 .groupBy("user_id", "track_id")
                 .agg(F.min("track_name").alias("track_name"), _entries(),
                      F.count_distinct("playlist_id").alias("playlists")))
    return (rank_within(per_track, ["user_id"], [F.desc("entries"), F.asc("track_id")], k)
            .select("user_id", "track_id", "track_name", "entries", "playlists", "rank"))


def playlist_avg_length(playlists: DataFrame, items: DataFrame) -> DataFrame:
    """Mean playlist length per account, in tracks (reported size) and in minutes.

    Minutes are summed per playlist as whole milliseconds, so the result does not depend
    on the order rows are added in; a listed playlist without entries counts as 0.
    """
    ms = F.round(F.col("track_duration") * F.lit(60000)).cast("bigint")
    per_playlist = (items
                    .groupBy("user_id", "playlist_id")
                    .agg(F.sum(ms).alias("_ms")))
    return (playlists
            .join(per_playlist, ["user_id", "playlist_id"], "left")
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("playlists"),
                 F.avg("playlist_size").alias("avg_tracks"),
                 (F.sum(F.coalesce(F.col("_ms"), F.lit(0))) / F.count(F.lit(1)) / F.lit(60000.0))
                 .alias("avg_minutes")))


def genre_entries(items: DataFrame) -> DataFrame:
    """``(user_id, artist_genre)`` once per genre contributed by each entry's artist."""
    return items.select(
        "user_id",
        F.explode(C.genre_list(F.col("artist_genre"), F.col("artist_genre_others")))
        .alias("artist_genre"))


def playlist_top_genres(items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` genres with the most playlist entries per account (all genres count)."""
    per_genre = genre_entries(items).groupBy("user_id", "artist_genre").agg(_entries())
    return (rank_within(per_genre, ["user_id"], [F.desc("entries"), F.asc("artist_genre")], k)
            .select("user_id", "artist_genre", "entries", "rank"))


def playlist_top_artists(items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` primary artists with the most playlist entries per account."""
    per_artist = (items
                  .where(F.col("artist_id").isNotNull())
                  .groupBy("user_id", "artist_id")
                  .agg(F.min("artist_name").alias("artist_name"), _entries()))
    return (rank_within(per_artist, ["user_id"], [F.desc("entries"), F.asc("artist_id")], k)
            .select("user_id", "artist_id", "artist_name", "entries", "rank"))


def playlist_release_years(items: DataFrame) -> DataFrame:
    """Entries per release year per account, ranked, with the decade's total."""
    from pyspark.sql import Window

    per_year = (items
                .where(F.col("album_release_year").isNotNull())
                .groupBy("user_id", "album_release_year")
                .agg(_entries())
                .withColumn("decade", (F.col("album_release_year")
                                       - F.col("album_release_year") % 10).cast("int")))
    decade = Window.partitionBy("user_id", "decade")
    with_decade = per_year.withColumn("decade_entries", F.sum("entries").over(decade))
    return (rank_within(with_decade, ["user_id"],
                        [F.desc("entries"), F.asc("album_release_year")])
            .select("user_id", "album_release_year", "decade", "entries", "decade_entries",
                    "rank"))


def playlist_top_keys(items: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` musical keys most common among each account's playlist entries."""
    per_key = (items
               .where(F.col("track_key").isNotNull())
               .groupBy("user_id", "track_key")
               .agg(_entries()))
    return (rank_within(per_key, ["user_id"], [F.desc("entries"), F.asc("track_key")], k)
            .select("user_id", "track_key", "entries", "rank"))


def playlist_avg_popularity(items: DataFrame) -> DataFrame:
    """Entries and mean track popularity per account's playlists."""
    return items.groupBy("user_id").agg(
        _entries(), F.avg("track_popularity").alias("avg_popularity"))


def user_top_genres(songplays_genres: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` genres each account plays most, from the play-genre view."""
    return (rank_within(songplays_genres, ["user_id"], [F.desc("count"), F.asc("artist_genre")], k)
            .select("user_id", "artist_genre", "count", "rank"))


def global_genre_counts(songplays_genres: DataFrame) -> DataFrame:
    """Plays per genre over all accounts and the number of accounts playing it.

    The view has one row per account and genre, so accounts are its rows per genre.
    """
    return songplays_genres.groupBy("artist_genre").agg(
        F.sum("count").cast("bigint").alias("plays"),
        F.count(F.lit(1)).alias("accounts"))


def audio_profile(songplays: DataFrame) -> DataFrame:
    """Per account, the mean audio measures of the plays in its newest response."""
    return songplays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count("track_danceability").alias("audio_rows"),
        *[F.avg(f"track_{m}").alias(f"avg_{m}") for m in AUDIO_MEASURES])


def lookup_requests(songplays: DataFrame, batch_size: int = 50) -> DataFrame:
    """Each account's play feed track ids, in order and with repeats, in lookup batches.

    Rows are numbered per account by ``songplays_id``; batch ``b`` holds numbers
    ``50 b + 1 .. 50 b + 50``. A batch is at most ``batch_size`` ids, so collecting one
    is bounded.
    """
    numbered = rank_within(songplays.select("user_id", "songplays_id", "track_id"),
                           ["user_id"], [F.asc("songplays_id")], name="_n")
    batches = (numbered
               .withColumn("batch", ((F.col("_n") - 1) / batch_size).cast("int"))
               .groupBy("user_id", "batch")
               .agg(F.array_sort(F.collect_list(F.struct("_n", "track_id"))).alias("_ids")))
    return batches.select("user_id", "batch",
                          F.transform("_ids", lambda s: s["track_id"]).alias("track_ids"),
                          F.size("_ids").alias("size"))


def cap_feed(items: DataFrame, n: int = 100) -> DataFrame:
    """Only the first ``n`` entries of each playlist, as a fixed-size fetch would return."""
    return items.where(F.col("track_rank") <= n)


# --- the results as DuckDB statements ---------------------------------------------
# Independent statements of each answer over the landed tables registered as views under
# their own names. Tests compare the Spark jobs with them.

def _top_sql(body: str, order: str, k: int | None) -> str:
    cap = f"WHERE rank <= {k}" if k is not None else ""
    return f"""SELECT * FROM (
        SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY {order}) AS INTEGER)
                  AS rank FROM ({body})) {cap}"""


def _with(body: str) -> str:
    return f"WITH {MODELS_CTE}\n{body}"


_ITEM_GENRES = """
    SELECT i.user_id, g.artist_genre FROM playlist_items i,
    LATERAL (SELECT unnest(
        CASE WHEN i.artist_genre IS NULL THEN [] ELSE [i.artist_genre] END ||
        CASE WHEN i.artist_genre_others IS NULL OR i.artist_genre_others = '' THEN []
             ELSE string_split(i.artist_genre_others, ', ') END) AS artist_genre) g"""

PLAYLIST_COMMON_TRACKS_SQL = _with(_top_sql(
    """SELECT user_id, track_id, min(track_name) AS track_name, count(*) AS entries,
              count(DISTINCT playlist_id) AS playlists
       FROM playlist_items GROUP BY user_id, track_id""", "entries DESC, track_id", 10))

PLAYLIST_AVG_LENGTH_SQL = _with("""
    SELECT p.user_id, count(*) AS playlists, avg(p.playlist_size) AS avg_tracks,
           CAST(sum(coalesce(e.ms, 0)) AS DOUBLE) / count(*) / 60000.0 AS avg_minutes
    FROM playlists p
    LEFT JOIN (SELECT user_id, playlist_id,
                      sum(CAST(round(track_duration * 60000) AS BIGINT)) AS ms
               FROM playlist_items GROUP BY user_id, playlist_id) e
      ON e.user_id = p.user_id AND e.playlist_id = p.playlist_id
    GROUP BY p.user_id""")

PLAYLIST_TOP_GENRES_SQL = _with(_top_sql(
    f"SELECT user_id, artist_genre, count(*) AS entries FROM ({_ITEM_GENRES}) "
    "GROUP BY user_id, artist_genre", "entries DESC, artist_genre", 5))

PLAYLIST_TOP_ARTISTS_SQL = _with(_top_sql(
    """SELECT user_id, artist_id, min(artist_name) AS artist_name, count(*) AS entries
       FROM playlist_items WHERE artist_id IS NOT NULL GROUP BY user_id, artist_id""",
    "entries DESC, artist_id", 10))

PLAYLIST_RELEASE_YEARS_SQL = _with(_top_sql(
    """SELECT user_id, album_release_year,
              CAST(album_release_year - album_release_year % 10 AS INTEGER) AS decade,
              count(*) AS entries,
              CAST(sum(count(*)) OVER (PARTITION BY user_id,
                   album_release_year - album_release_year % 10) AS BIGINT) AS decade_entries
       FROM playlist_items WHERE album_release_year IS NOT NULL
       GROUP BY user_id, album_release_year""", "entries DESC, album_release_year", None))

PLAYLIST_TOP_KEYS_SQL = _with(_top_sql(
    """SELECT user_id, track_key, count(*) AS entries FROM playlist_items
       WHERE track_key IS NOT NULL GROUP BY user_id, track_key""", "entries DESC, track_key", 2))

PLAYLIST_AVG_POPULARITY_SQL = _with("""
    SELECT user_id, count(*) AS entries, avg(track_popularity) AS avg_popularity
    FROM playlist_items GROUP BY user_id""")

USER_TOP_GENRES_SQL = _with(
    "SELECT user_id, artist_genre, count, rank FROM ("
    + _top_sql("SELECT * FROM vw_songplays_genres", "count DESC, artist_genre", 5) + ")")

GLOBAL_GENRE_COUNTS_SQL = _with("""
    SELECT artist_genre, CAST(sum(count) AS BIGINT) AS plays, count(DISTINCT user_id) AS accounts
    FROM vw_songplays_genres GROUP BY artist_genre""")

AUDIO_PROFILE_SQL = _with(f"""
    SELECT user_id, count(*) AS plays, count(track_danceability) AS audio_rows,
           {", ".join(f"avg(track_{m}) AS avg_{m}" for m in AUDIO_MEASURES)}
    FROM songplays GROUP BY user_id""")

LOOKUP_REQUESTS_SQL = _with("""
    SELECT user_id, CAST(batch AS INTEGER) AS batch,
           list(track_id ORDER BY n) AS track_ids, CAST(count(*) AS INTEGER) AS size
    FROM (SELECT user_id, track_id,
                 row_number() OVER (PARTITION BY user_id ORDER BY songplays_id) AS n,
                 (row_number() OVER (PARTITION BY user_id ORDER BY songplays_id) - 1) // 50
                 AS batch
          FROM songplays)
    GROUP BY user_id, batch""")

CAP_FEED_SQL = _with("SELECT * FROM playlist_items WHERE track_rank <= 100")
