"""Charts over all accounts, and who was early to an artist."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.ranking import rank_within
from encore.operators.sequence import fill_forward_along
from encore.plans.catalogs import ARTIST_ATTRIBUTE_HISTORY_SQL
from encore.plans.history import HISTORY_CTE


def weekly_charts(history: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most played tracks of every week (Monday to Sunday, UTC) over all accounts.

    ``previous_rank`` is the track's rank in the chart of the week before, ``peak_rank`` its best
    one so far and ``weeks_on_chart`` the number of charts so far that hold it. Ties go to the
    smaller id. Plays are counted per week and track before any ranking, and each task passes on
    at most ``k`` tracks of a week.
    """
    plays = history.where("track_id IS NOT NULL").groupBy(
        F.trunc(F.to_date("played_utc"), "week").alias("week"), "track_id").agg(
        F.count("*").alias("plays"))
    charts = rank_within(plays, ["week"], [F.desc("plays"), F.asc("track_id")], k)
    along = Window.partitionBy("track_id").orderBy("week")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_week = F.lag("week").over(along) == F.date_sub("week", 7)
    return charts.select(
        "week", "rank", "track_id", "plays",
        F.when(last_week, F.lag("rank").over(along)).alias("previous_rank"),
        F.min("rank").over(so_far).alias("peak_rank"),
        F.count("*").over(so_far).alias("weeks_on_chart"))


def artist_discoveries(history: DataFrame, versions: DataFrame) -> DataFrame:
    """How popular each artist that an account plays was at its first play, and is now.

    ``versions`` is the artist attribute history. The version in force at the first play counts,
    or the artist's first one if the play is older than all of them; an artist without versions
    keeps its row with nulls. First plays and versions are lined up in time per artist and hour,
    so an artist that most accounts play doesn't end up in one task.
    """
    first = history.where("artist_id IS NOT NULL").groupBy("user_id", "artist_id").agg(
        F.min("played_utc").alias("first_played"), F.count("*").alias("plays"))
    # A version that another one replaces at the same moment is never in force.
    versions = versions.where("valid_to IS NULL OR valid_to > valid_from").select(
        "artist_id", "valid_from", "valid_to", F.struct(
            F.col("artist_popularity").alias("popularity"),
            F.col("artist_followers").alias("followers")).alias("version"))
    changes = versions.select("artist_id", F.col("valid_from").alias("at"),
                              F.lit(False).alias("is_play"), "version")
    timeline = changes.unionByName(
        first.withColumnsRenamed({"first_played": "at"}).withColumn("is_play", F.lit(True)),
        allowMissingColumns=True).withColumn("_hour", F.date_trunc("hour", "at"))
    plays = fill_forward_along(timeline, "artist_id", "_hour", ["at", "is_play"], "version",
                               "then").where("is_play")
    ends = versions.groupBy("artist_id").agg(
        F.min_by("version", "valid_from").alias("first"),
        F.max_by("version", "valid_from").alias("now"))
    then = F.coalesce("then", "first")
    return plays.join(ends, "artist_id", "left").select(
        "user_id", "artist_id", F.col("at").alias("first_played"), "plays",
        then["popularity"].alias("popularity_then"), F.col("now.popularity").alias("popularity_now"),
        then["followers"].alias("followers_then"), F.col("now.followers").alias("followers_now"))


# --- the results as DuckDB statements ---------------------------------------------

WEEKLY_CHARTS_SQL = f"""WITH {HISTORY_CTE},
plays AS (
    SELECT CAST(date_trunc('week', played_utc) AS DATE) AS week, track_id, count(*) AS plays
    FROM songplay_history WHERE track_id IS NOT NULL GROUP BY ALL),
charts AS (
    SELECT week, CAST(row_number() OVER (
               PARTITION BY week ORDER BY plays DESC, track_id) AS INTEGER) AS rank, track_id, plays
    FROM plays QUALIFY rank <= 100)
SELECT c.*,
       (SELECT rank FROM charts p WHERE p.track_id = c.track_id AND p.week = c.week - 7)
           AS previous_rank,
       (SELECT min(rank) FROM charts p WHERE p.track_id = c.track_id AND p.week <= c.week)
           AS peak_rank,
       (SELECT count(*) FROM charts p WHERE p.track_id = c.track_id AND p.week <= c.week)
           AS weeks_on_chart
FROM charts c"""

ARTIST_DISCOVERIES_SQL = f"""WITH {HISTORY_CTE},
versions AS ({ARTIST_ATTRIBUTE_HISTORY_SQL}),
firsts AS (
    SELECT user_id, artist_id, min(played_utc) AS first_played, count(*) AS plays
    FROM songplay_history WHERE artist_id IS NOT NULL GROUP BY ALL),
starts AS (SELECT artist_id, min(valid_from) AS start FROM versions GROUP BY ALL)
SELECT f.user_id, f.artist_id, f.first_played, f.plays,
       t.artist_popularity AS popularity_then, n.artist_popularity AS popularity_now,
       t.artist_followers AS followers_then, n.artist_followers AS followers_now
FROM firsts f LEFT JOIN starts s USING (artist_id)
LEFT JOIN versions t ON t.artist_id = f.artist_id
    AND t.valid_from <= greatest(f.first_played, s.start)
    AND coalesce(t.valid_to > greatest(f.first_played, s.start), true)
LEFT JOIN versions n ON n.artist_id = f.artist_id AND n.valid_to IS NULL"""
