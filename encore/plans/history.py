"""The merged play history and the reports built on it.

Successive recent-plays responses overlap: a play fetched in several runs appears in each.
The history merges every landed response into one row per account and play instant
(``played_utc``), so it grows with listening, not with how often an account is fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.plans.catalogs import ARTIST_CATALOG_CTE
from encore.operators.pages import has_primary_credit, unwrap_items

#: What the history keeps of the played track.
HISTORY_VALUES = ["track_id", "album_id", "artist_id", "track_duration"]
HISTORY_COLUMNS = ["user_id", "played_utc"] + HISTORY_VALUES + ["first_fetched_at",
                                                                "last_fetched_at"]


def play_candidates(played_pages: DataFrame) -> DataFrame:
    """Every play of every landed response, with the feed's drop rules and ``played_utc``.

    Columns: ``user_id, played_utc, track_id, album_id, artist_id, track_duration,
    fetched_at, position``. Plays without a parseable time are dropped. A page landed
    twice gives identical candidates, which the merge reduces away, so pages are not
    deduplicated first (that would shuffle every page body once more).
    """
    items = unwrap_items(played_pages, "body.items", ["user_id", "fetched_at"], "position")
    track = F.col("item.track")
    return (items
            .where(has_primary_credit(track))
            .select("user_id",
                    C.utc_instant(F.col("item.played_at")).alias("played_utc"),
                    track.getField("id").alias("track_id"),
                    track.getField("album").getField("id").alias("album_id"),
                    F.get(track.getField("artists"), 0).getField("id").alias("artist_id"),
                    C.minutes(track.getField("duration_ms")).alias("track_duration"),
                    "fetched_at", "position")
            .where(F.col("played_utc").isNotNull()))


def merge_plays(candidates: DataFrame) -> DataFrame:
    """One row per ``(user_id, played_utc)`` from play candidates (or stored history rows).

    Values come from the candidate with the greatest ``fetched_at``, ties going to the
    earliest position; ``first_fetched_at``/``last_fetched_at`` span all candidates. The
    merge is associative, so merging new pages into a stored history gives the same rows
    as merging everything at once. Each task reduces its own rows per play before the
    shuffle, so an account holding a large share of all plays never lands in one task.
    """
    if "first_fetched_at" not in candidates.columns:
        candidates = (candidates
                      .withColumn("first_fetched_at", F.col("fetched_at"))
                      .withColumn("last_fetched_at", F.col("fetched_at")))
    picked = F.max_by(F.struct(*HISTORY_VALUES, "position"),
                      F.struct(F.col("last_fetched_at"), -F.col("position")))
    merged = (candidates
              .groupBy("user_id", "played_utc")
              .agg(picked.alias("_pick"),
                   F.min("first_fetched_at").alias("first_fetched_at"),
                   F.max("last_fetched_at").alias("last_fetched_at")))
    return merged.select("user_id", "played_utc",
                         *[F.col("_pick").getField(c).alias(c) for c in HISTORY_VALUES],
                         "first_fetched_at", "last_fetched_at",
                         F.col("_pick").getField("position").alias("position"))


def songplay_history(played_pages: DataFrame) -> DataFrame:
    """The merged history of every landed recent-plays response, one row per play."""
    return merge_plays(play_candidates(played_pages)).select(*HISTORY_COLUMNS)


def genre_trends(history: DataFrame, artist_catalog: DataFrame) -> DataFrame:
    """Plays per account, calendar month (UTC) and genre of the catalogued primary artist.

    Plays are counted per account, month and artist first; the join then meets a per-artist
    genre weight (a repeated genre counts again), as in the genre views.
    """
    from encore.plans.models import artist_genres

    per_artist = (history
                  .where(F.col("artist_id").isNotNull())
                  .groupBy("user_id", F.trunc(F.to_date("played_utc"), "month").alias("month"),
                           "artist_id")
                  .agg(F.count(F.lit(1)).alias("_plays")))
    return (per_artist
            .join(artist_genres(artist_catalog), "artist_id")
            .groupBy("user_id", "month", "artist_genre")
            .agg(F.sum(F.col("_plays") * F.col("weight")).cast("bigint").alias("plays")))


def playlist_overlap_with_plays(items: DataFrame, history: DataFrame) -> DataFrame:
    """Per account with playlist entries: how many entries are tracks it has played.

    ``entries`` counts the account's playlist entries (repeats count again),
    ``played_entries`` those whose track appears in the account's merged play history,
    ``share`` their ratio. The history is reduced to distinct (account, track) pairs
    before the join, which is keyed by both, so a busy account spreads over many tasks.
    """
    played = (history.select("user_id", "track_id").distinct()
              .withColumn("_played", F.lit(1)))
    return (items.select("user_id", "track_id")
            .join(played, ["user_id", "track_id"], "left")
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count("_played").alias("played_entries"))
            .withColumn("share", F.col("played_entries") / F.col("entries")))


def listening_sessions(history: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Listening sessions per account: runs of plays with no gap over ``gap_minutes``.

    A play starts a new session when more than ``gap_minutes`` passed since the account's
    previous play. One row per session: ``session_start`` and ``session_end`` (first and
    last play), ``plays`` and ``minutes`` (summed as whole milliseconds). The previous play
    and the session each play belongs to are found per account and day, carrying values
    across days with small per-day aggregates, so an account with a large share of all
    plays never lands in one task.
    """
    from encore.operators.sequence import fill_forward_along, previous_along

    plays = (history.select("user_id", "played_utc", "track_duration")
             .withColumn("_day", F.to_date("played_utc")))
    with_prev = previous_along(plays, "user_id", "_day", ["played_utc"],
                               F.col("played_utc"), "_prev")
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    starts = with_prev.withColumn(
        "_start", F.when(F.col("_prev").isNull()
                         | (F.col("played_utc") > F.col("_prev") + gap), F.col("played_utc")))
    assigned = fill_forward_along(starts, "user_id", "_day", ["played_utc"], "_start",
                                  "session_start")
    ms = F.round(F.col("track_duration") * F.lit(60000)).cast("bigint")
    return (assigned
            .groupBy("user_id", "session_start")
            .agg(F.max("played_utc").alias("session_end"),
                 F.count(F.lit(1)).alias("plays"),
                 (F.sum(ms) / F.lit(60000.0)).alias("minutes")))


def daily_listening(history: DataFrame) -> DataFrame:
    """Plays, listening minutes and distinct tracks per account and UTC day.

    Minutes are summed as whole milliseconds, so the total does not depend on row order.
    """
    ms = F.round(F.col("track_duration") * F.lit(60000)).cast("bigint")
    return (history
            .groupBy("user_id", F.to_date("played_utc").alias("day"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 (F.sum(ms) / F.lit(60000.0)).alias("minutes"),
                 F.count_distinct("track_id").alias("distinct_tracks")))


def artist_reach(history: DataFrame) -> DataFrame:
    """Plays, distinct listeners and first/last play per primary artist."""
    return (history
            .where(F.col("artist_id").isNotNull())
            .groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("user_id").alias("listeners"),
                 F.min("played_utc").alias("first_played"),
                 F.max("played_utc").alias("last_played")))


def user_most_played_tracks(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tracks each account played most, with when it last played them."""
    from encore.operators.ranking import rank_within

    per_track = (history
                 .groupBy("user_id", "track_id")
                 .agg(F.count(F.lit(1)).alias("plays"),
                      F.max("played_utc").alias("last_played")))
    return (rank_within(per_track, ["user_id"], [F.desc("plays"), F.asc("track_id")], k)
            .select("user_id", "track_id", "plays", "last_played", "rank"))


def track_listeners(history: DataFrame) -> DataFrame:
    """Distinct accounts that played each track.

    Counted as distinct ``(track, account)`` pairs, then pairs per track: two partial
    aggregations with no per-group state beyond a counter. For per-track counts over
    millions of tracks this is cheaper than a cardinality sketch per track (kilobytes of
    registers each) and it is exact, which also covers small tracks where an estimate
    must equal the true count.
    """
    pairs = (history
             .where(F.col("track_id").isNotNull())
             .select("track_id", "user_id")
             .distinct())
    return pairs.groupBy("track_id").agg(F.count(F.lit(1)).alias("listeners"))


def top_tracks_overall(history: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most played tracks across all accounts, with their play counts.

    Play counts per track are one partial aggregation; the top ``k`` is taken with a
    bounded per-task sort and merge (``TakeOrderedAndProject``), ties going to the lower
    track id.
    """
    counts = history.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))
    return counts.orderBy(F.desc("plays"), F.asc("track_id")).limit(k)


def playlist_size_quantiles(playlists: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of reported playlist size.

    ``percentile_approx`` merges per-task quantile summaries; with ``accuracy`` 10000 the
    rank of each answer is within 0.01% of the row count of the exact rank.
    """
    q = F.percentile_approx("playlist_size", [0.5, 0.9, 0.99], accuracy)
    return (playlists
            .where(F.col("playlist_size").isNotNull())
            .agg(q.alias("_q"))
            .select(*[F.col("_q")[i].cast("int").alias(n)
                      for i, n in enumerate(["p50", "p90", "p99"])]))


# --- the results as DuckDB statements ---------------------------------------------
# Independent statements over the landed tables registered as views under their names.

_STAMP = "'^(\\d{4}-\\d{2}-\\d{2})[T ](\\d{2}:\\d{2}:\\d{2})'"
PLAYED_UTC_SQL = f"""
    try_cast(CASE WHEN regexp_extract(e.played_at, {_STAMP}, 1) <> ''
                  THEN regexp_extract(e.played_at, {_STAMP}, 1) || ' ' ||
                       regexp_extract(e.played_at, {_STAMP}, 2)
             END AS TIMESTAMP)""" + """
    - to_minutes(CASE
        WHEN regexp_matches(e.played_at, '[+-]\\d{2}:?\\d{2}$') THEN
          (CASE WHEN substr(regexp_extract(e.played_at, '([+-])\\d{2}:?\\d{2}$', 1), 1, 1) = '-'
                THEN -1 ELSE 1 END)
          * (CAST(regexp_extract(e.played_at, '[+-](\\d{2}):?(\\d{2})$', 1) AS INTEGER) * 60
             + CAST(regexp_extract(e.played_at, '[+-](\\d{2}):?(\\d{2})$', 2) AS INTEGER))
        ELSE 0 END)"""

HISTORY_CTE = f"""
history_pages AS (SELECT DISTINCT ON (user_id, fetched_at, page_offset) * FROM played_pages),
history_candidates AS (
    SELECT p.user_id, p.fetched_at, coalesce(p.page_offset, 0) + g.pos AS position, g.e
    FROM history_pages p,
         LATERAL (SELECT unnest(p.body.items) AS e,
                         generate_subscripts(p.body.items, 1) AS pos) g
),
history_plays AS (
    SELECT user_id, {PLAYED_UTC_SQL} AS played_utc,
           e.track.id AS track_id, e.track.album.id AS album_id,
           e.track.artists[1].id AS artist_id, e.track.duration_ms / 60000 AS track_duration,
           fetched_at, position
    FROM history_candidates
    WHERE e.track.id IS NOT NULL AND e.track.artists[1].id IS NOT NULL
),
songplay_history AS (
    SELECT user_id, played_utc, track_id, album_id, artist_id, track_duration,
           min(fetched_at) OVER w AS first_fetched_at, max(fetched_at) OVER w AS last_fetched_at
    FROM history_plays
    WHERE played_utc IS NOT NULL
    WINDOW w AS (PARTITION BY user_id, played_utc)
    QUALIFY row_number() OVER (PARTITION BY user_id, played_utc
                               ORDER BY fetched_at DESC, position) = 1
)"""

SONGPLAY_HISTORY_SQL = f"WITH {HISTORY_CTE}\nSELECT * FROM songplay_history"

DAILY_LISTENING_SQL = f"""WITH {HISTORY_CTE}
SELECT user_id, CAST(played_utc AS DATE) AS day, count(*) AS plays,
       sum(CAST(round(track_duration * 60000) AS BIGINT)) / 60000.0 AS minutes,
       count(DISTINCT track_id) AS distinct_tracks
FROM songplay_history GROUP BY user_id, CAST(played_utc AS DATE)"""

ARTIST_REACH_SQL = f"""WITH {HISTORY_CTE}
SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       min(played_utc) AS first_played, max(played_utc) AS last_played
FROM songplay_history WHERE artist_id IS NOT NULL GROUP BY artist_id"""

USER_MOST_PLAYED_TRACKS_SQL = f"""WITH {HISTORY_CTE}
SELECT * FROM (
    SELECT user_id, track_id, count(*) AS plays, max(played_utc) AS last_played,
           CAST(row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, track_id)
                AS INTEGER) AS rank
    FROM songplay_history GROUP BY user_id, track_id)
WHERE rank <= 10"""

APPROX_TRACK_LISTENERS_SQL = f"""WITH {HISTORY_CTE}
SELECT track_id, count(DISTINCT user_id) AS listeners
FROM songplay_history WHERE track_id IS NOT NULL GROUP BY track_id"""

GENRE_TRENDS_SQL = f"""WITH {HISTORY_CTE}, {ARTIST_CATALOG_CTE}
SELECT h.user_id, CAST(date_trunc('month', h.played_utc) AS DATE) AS month, g.artist_genre,
       count(*) AS plays
FROM songplay_history h
JOIN artist_catalog c ON c.artist_id = h.artist_id,
     LATERAL (SELECT unnest(
         CASE WHEN c.artist_genre IS NULL THEN [] ELSE [c.artist_genre] END ||
         CASE WHEN c.artist_genre_others IS NULL OR c.artist_genre_others = '' THEN []
              ELSE string_split(c.artist_genre_others, ', ') END) AS artist_genre) g
GROUP BY h.user_id, CAST(date_trunc('month', h.played_utc) AS DATE), g.artist_genre"""

def _overlap_sql() -> str:
    from encore.plans.feeds import FEEDS_CTE
    return f"""WITH {FEEDS_CTE}, {HISTORY_CTE}
SELECT i.user_id, count(*) AS entries, count(p.track_id) AS played_entries,
       count(p.track_id) / count(*) AS share
FROM playlist_items i
LEFT JOIN (SELECT DISTINCT user_id, track_id FROM songplay_history) p
  ON p.user_id = i.user_id AND p.track_id = i.track_id
GROUP BY i.user_id"""


PLAYLIST_OVERLAP_WITH_PLAYS_SQL = _overlap_sql()

APPROX_TOP_TRACKS_SQL = f"""WITH {HISTORY_CTE}
SELECT track_id, count(*) AS plays FROM songplay_history
GROUP BY track_id ORDER BY plays DESC, track_id LIMIT 100"""

LISTENING_SESSIONS_SQL = f"""WITH {HISTORY_CTE},
marked AS (
    SELECT *, CASE WHEN lag(played_utc) OVER w IS NULL
                     OR played_utc > lag(played_utc) OVER w + INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS is_start
    FROM songplay_history
    WINDOW w AS (PARTITION BY user_id ORDER BY played_utc)
),
numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY played_utc
                                  ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT user_id, min(played_utc) AS session_start, max(played_utc) AS session_end,
       count(*) AS plays,
       sum(CAST(round(track_duration * 60000) AS BIGINT)) / 60000.0 AS minutes
FROM numbered GROUP BY user_id, session"""
