"""Reports on an account's listening over time: gaps between responses, and its year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.operators.sequence import greatest_before
from encore.plans.catalogs import ARTIST_CATALOG_CTE
from encore.plans.history import HISTORY_CTE, PLAYED_UTC_SQL
from encore.plans.models import artist_genres

#: Plays that a response holds at most.
FULL_RESPONSE = 50


def missed_play_gaps(played_pages: DataFrame) -> DataFrame:
    """Stretches in which an account's plays may be lost.

    A full response whose earliest play (``resumed_at``) is later than every play that earlier
    runs of the account had seen (``known_until``) may leave out plays between the two. One row
    per such run. Plays without a readable time count towards a full response all the same.
    """
    pages = played_pages.select("user_id", "fetched_at", "landed_at", "page_offset", F.col(
        "body.items.played_at").alias("times")).distinct()
    instants = F.transform("times", C.utc_instant)
    runs = pages.groupBy("user_id", "fetched_at").agg(
        F.sum(F.greatest(F.size("times"), F.lit(0))).alias("plays"),
        F.min(F.array_min(instants)).alias("resumed_at"),
        F.max(F.array_max(instants)).alias("newest")).withColumn("_day", F.to_date("fetched_at"))
    runs = greatest_before(runs, "user_id", "_day", "fetched_at", "newest", "known_until")
    seconds = F.timestamp_diff("SECOND", F.col("known_until"), F.col("resumed_at"))
    return runs.where((F.col("plays") >= FULL_RESPONSE) & (F.col("resumed_at") > F.col(
        "known_until"))).select("user_id", "fetched_at", "known_until", "resumed_at",
                                (seconds / 3600).alias("gap_hours"))


def _favourite(rows: DataFrame, value: str, plays: Column, name: str) -> DataFrame:
    """Per account the ``value`` with the most plays, the smallest of equals.

    Plays are added up per account and value first, so that a busy account spreads over tasks.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy("user_id", value).agg(plays.alias("n"))
    return counts.groupBy("user_id").agg(F.min_by(value, F.struct(-F.col("n"), value)).alias(
        name), F.count("*").alias(f"distinct_{value}"))


def year_in_review(history: DataFrame, artist_catalog: DataFrame, year: int = 2026) -> DataFrame:
    """An account's year in one row: plays, minutes, favourites and longest daily streak.

    Days are UTC. Genres count as in the genre reports: a play counts for every genre of its
    primary artist. Ties go to the smallest text.
    """
    plays = history.where(F.year("played_utc") == year)
    tracks = _favourite(plays, "track_id", F.count("*"), "top_track_id")
    by_artist = plays.where("artist_id IS NOT NULL").groupBy("user_id", "artist_id").agg(
        F.count("*").alias("plays"))
    artists = _favourite(by_artist, "artist_id", F.sum("plays"), "top_artist_id")
    genres = _favourite(by_artist.join(artist_genres(artist_catalog), "artist_id"), "artist_genre",
                        F.sum(F.col("plays") * F.col("weight")), "top_genre")
    daily = plays.groupBy("user_id", F.to_date("played_utc").alias("day")).agg(
        F.count("*").alias("plays"), F.sum("track_duration").alias("minutes"))
    # Days in a row have the same distance from their number: at most 366 rows an account.
    number = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    streaks = daily.withColumn("streak", F.date_sub("day", number)).groupBy(
        "user_id", "streak").agg(F.count("*").alias("days"), F.sum("plays").alias("plays"),
                                 F.sum("minutes").alias("minutes"))
    totals = streaks.groupBy("user_id").agg(
        F.sum("plays").alias("plays"), F.sum("minutes").alias("minutes"),
        F.sum("days").alias("active_days"), F.max("days").alias("longest_streak"))
    for part in (tracks, artists, genres):
        totals = totals.join(part, "user_id", "left")
    none = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return totals.select(
        "user_id", "plays", "minutes", none("distinct_track_id").alias("distinct_tracks"),
        none("distinct_artist_id").alias("distinct_artists"), "top_track_id", "top_artist_id",
        "top_genre", "active_days", "longest_streak")


# --- the results as DuckDB statements ---------------------------------------------

YEAR_IN_REVIEW_SQL = f"""WITH {HISTORY_CTE}, {ARTIST_CATALOG_CTE},
plays AS (FROM songplay_history WHERE year(played_utc) = 2026),
tracks AS (SELECT user_id, track_id, count(*) AS n FROM plays GROUP BY ALL),
artists AS (SELECT user_id, artist_id, count(*) AS n FROM plays GROUP BY ALL),
genres AS (
    SELECT user_id, unnest(
        CASE WHEN artist_genre IS NULL THEN [] ELSE [artist_genre] END ||
        CASE WHEN coalesce(artist_genre_others, '') = '' THEN []
             ELSE string_split(artist_genre_others, ', ') END) AS artist_genre
    FROM plays JOIN artist_catalog USING (artist_id)),
genre_counts AS (SELECT user_id, artist_genre, count(*) AS n FROM genres GROUP BY ALL),
days AS (SELECT DISTINCT user_id, CAST(played_utc AS DATE) AS day FROM plays),
streaks AS (
    SELECT user_id, count(*) AS days FROM (
        SELECT user_id, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER)
               AS start FROM days) GROUP BY user_id, start)
SELECT user_id, count(*) AS plays, sum(track_duration) AS minutes,
       count(DISTINCT track_id) AS distinct_tracks, count(DISTINCT artist_id) AS distinct_artists,
       (SELECT track_id FROM tracks t WHERE t.user_id = p.user_id ORDER BY n DESC, track_id LIMIT 1)
           AS top_track_id,
       (SELECT artist_id FROM artists t WHERE t.user_id = p.user_id ORDER BY n DESC, artist_id LIMIT 1)
           AS top_artist_id,
       (SELECT artist_genre FROM genre_counts t WHERE t.user_id = p.user_id
        ORDER BY n DESC, artist_genre LIMIT 1) AS top_genre,
       (SELECT count(*) FROM days t WHERE t.user_id = p.user_id) AS active_days,
       (SELECT max(days) FROM streaks t WHERE t.user_id = p.user_id) AS longest_streak
FROM plays p GROUP BY user_id"""

MISSED_PLAY_GAPS_SQL = f"""WITH {HISTORY_CTE},
plays AS (SELECT user_id, fetched_at, {PLAYED_UTC_SQL} AS played FROM history_candidates),
runs AS (
    SELECT user_id, fetched_at, count(*) AS n, min(played) AS resumed_at, max(played) AS newest
    FROM plays GROUP BY ALL),
known AS (
    SELECT *, max(newest) OVER (PARTITION BY user_id ORDER BY fetched_at
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known_until
    FROM runs)
SELECT user_id, fetched_at, known_until, resumed_at,
       date_diff('second', known_until, resumed_at) / 3600 AS gap_hours
FROM known WHERE n >= 50 AND resumed_at > known_until"""
