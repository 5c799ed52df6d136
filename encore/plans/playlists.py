"""What playlists tell about tracks: neighbours, recommendations, and how playlists changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.ranking import rank_within
from encore.plans.feeds import FEEDS_CTE
from encore.plans.history import HISTORY_CTE

#: Tracks of one playlist that one group of the pair count holds.
BLOCK = 500
#: Groups in which tracks are numbered.
BUCKETS = 1024


def _numbered(sizes: DataFrame) -> DataFrame:
    """``sizes`` with a ``number`` of its own for every track, the same one in every run.

    Tracks are counted within hash buckets, so that no task numbers all of them.
    """
    bucket = F.pmod(F.xxhash64("track_id"), F.lit(BUCKETS))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("track_id"))
    return sizes.withColumn("bucket", bucket).select(
        "track_id", "playlists", (place * F.lit(BUCKETS) + F.col("bucket")).alias("number"))


def track_neighbours(entries: DataFrame, k: int = 50, at_least: int = 2) -> DataFrame:
    """For every track the ``k`` tracks that most typically share playlists with it.

    ``entries`` has ``user_id, playlist_id, track_id``; a track counts once per playlist.
    ``together`` is the number of playlists that hold both, at least ``at_least``;
    ``similarity`` divides it by the root of the product of both tracks' playlist counts. Ties
    go to the smaller id. Tracks in fewer playlists can't reach the number and leave first.

    A playlist of n tracks has n * n / 2 pairs. Its tracks are dealt into blocks of about
    ``BLOCK`` and each block meets the playlist in a group of its own, so that a very long
    playlist spreads over many tasks; every task adds up its own pairs before the shuffle.
    Pairs are counted by the numbers of their tracks, which take a fraction of the room that
    ids do; only pairs that are common enough get the ids back.
    """
    held = entries.select("user_id", "playlist_id", "track_id").where(
        "track_id IS NOT NULL").distinct()
    sizes = _numbered(held.groupBy("track_id").agg(F.count("*").alias("playlists")).where(
        F.col("playlists") >= at_least))
    held = held.join(sizes.select("track_id", "number"), "track_id").drop("track_id")
    blocks = held.groupBy("user_id", "playlist_id").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    held = held.join(blocks, ["user_id", "playlist_id"])
    one = held.select("user_id", "playlist_id", "number",
                      F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    other = held.select("user_id", "playlist_id", F.col("number").alias("neighbour"),
                        F.pmod(F.xxhash64("number"), F.col("blocks")).cast("int").alias("block"))
    pairs = (one.join(other, ["user_id", "playlist_id", "block"])
             .where(F.col("number") < F.col("neighbour"))
             .groupBy("number", "neighbour").agg(F.count("*").alias("together"))
             .where(F.col("together") >= at_least))
    both = pairs.select("together", F.explode(F.array(
        F.struct("number", "neighbour"),
        F.struct(F.col("neighbour").alias("number"), F.col("number").alias("neighbour")))).alias(
            "pair")).select("pair.*", "together")
    rated = (both.join(sizes.select(F.col("number").alias("neighbour"),
                                    F.col("track_id").alias("neighbour_id"),
                                    F.col("playlists").alias("others")), "neighbour")
             .join(sizes, "number")
             .withColumn("similarity", F.round(
                 F.col("together") / F.sqrt(F.col("playlists") * F.col("others")), 6)))
    ranked = rank_within(rated, ["number"], [F.desc("similarity"), F.asc("neighbour_id")], k)
    return ranked.select("track_id", "rank", "neighbour_id", "together", "similarity")


def recommended_tracks(plays: DataFrame, entries: DataFrame, neighbours: DataFrame,
                       k: int = 20) -> DataFrame:
    """Per account the ``k`` unknown tracks that best match what it plays.

    Candidates are the neighbours of all tracks in ``plays`` (``user_id, track_id``) without
    those that the account has played or has in its playlists (``entries``). ``score`` adds up
    their similarity to the account's tracks, to six decimals; ties go to the smaller id.
    """
    played = plays.select("user_id", "track_id").distinct()
    known = played.union(entries.select("user_id", "track_id")).distinct()
    near = neighbours.select("track_id", "neighbour_id", "similarity")
    scored = (played.join(near, "track_id")
              .groupBy("user_id", F.col("neighbour_id").alias("track_id"))
              .agg(F.round(F.sum("similarity"), 6).alias("score"),
                   F.count("*").alias("matched_tracks"))
              .join(known, ["user_id", "track_id"], "left_anti"))
    ranked = rank_within(scored, ["user_id"], [F.desc("score"), F.asc("track_id")], k)
    return ranked.select("user_id", "rank", "track_id", "score", "matched_tracks")


def playlist_track_history(playlist_pages: DataFrame, playlist_item_pages: DataFrame) -> DataFrame:
    """Which tracks every playlist held, and from which run to which.

    An account's runs are the fetch times of its listings. A playlist that a run doesn't list
    holds nothing then; one that it lists without any page of entries is skipped in that run.
    One row per unbroken stay of a track: ``valid_from`` is its first run, ``valid_to`` the next
    run after its last one that isn't skipped, null while it lasts.

    Only runs that list a playlist have rows for it. For each of them the run that follows
    (``after``) is found once: the account's next run, unless that one is skipped. A stay goes
    on as long as the track's next run is the one that follows.
    """
    runs = playlist_pages.select("user_id", "fetched_at").distinct().withColumn(
        "next_at", F.lead("fetched_at").over(Window.partitionBy("user_id").orderBy("fetched_at")))
    listed = playlist_pages.select(
        "user_id", "fetched_at", F.explode("body.items.id").alias("playlist_id")).where(
        "playlist_id IS NOT NULL").distinct()
    run = ["user_id", "fetched_at", "playlist_id"]
    entries = playlist_item_pages.select(*run, F.col("body.items.track.id").alias("ids"))
    listed = (listed.join(runs, ["user_id", "fetched_at"])
              .join(entries.select(*run).distinct().withColumn("fetched", F.lit(True)), run, "left"))
    later = Window.partitionBy("user_id", "playlist_id").orderBy("fetched_at")
    skipped = (F.lead("fetched_at").over(later) == F.col("next_at")) & F.lead(
        F.col("fetched").isNull()).over(later)
    follows = F.when(F.coalesce(skipped, F.lit(False)), None).otherwise(
        F.struct(F.col("next_at").alias("at")))
    listed = listed.withColumn("follows", follows).withColumn("after", F.first(
        "follows", ignorenulls=True).over(later.rowsBetween(0, Window.unboundedFollowing))["at"])
    held = (entries.select(*run, F.explode("ids").alias("track_id"))
            .where("track_id IS NOT NULL").distinct()
            .join(listed.select(*run, "after"), run))
    stay = Window.partitionBy("user_id", "playlist_id", "track_id").orderBy("fetched_at")
    starts = ~F.lag("after").over(stay).eqNullSafe(F.col("fetched_at"))
    held = held.withColumn("starts", starts).withColumn(
        "stay", F.sum(F.col("starts").cast("int")).over(stay))
    return held.groupBy("user_id", "playlist_id", "track_id", "stay").agg(
        F.min("fetched_at").alias("valid_from"),
        F.max_by("after", "fetched_at").alias("valid_to")).drop("stay")


# --- the results as DuckDB statements ---------------------------------------------

_NEIGHBOURS_CTE = """held AS (
    SELECT DISTINCT user_id, playlist_id, track_id FROM playlist_items WHERE track_id IS NOT NULL),
sizes AS (SELECT track_id, count(*) AS n FROM held GROUP BY track_id),
pairs AS (
    SELECT a.track_id, b.track_id AS neighbour_id, count(*) AS together
    FROM held a JOIN held b USING (user_id, playlist_id)
    WHERE a.track_id <> b.track_id GROUP BY ALL HAVING count(*) >= 2),
rated AS (
    SELECT p.*, round(together / sqrt(a.n * b.n), 6) AS similarity
    FROM pairs p JOIN sizes a ON a.track_id = p.track_id JOIN sizes b ON b.track_id = neighbour_id),
neighbours AS (
    SELECT track_id, CAST(row_number() OVER (
               PARTITION BY track_id ORDER BY similarity DESC, neighbour_id) AS INTEGER) AS rank,
           neighbour_id, together, similarity
    FROM rated QUALIFY rank <= 50)"""

TRACK_NEIGHBOURS_SQL = f"WITH {FEEDS_CTE},\n{_NEIGHBOURS_CTE}\nSELECT * FROM neighbours"

RECOMMENDED_TRACKS_SQL = f"""WITH {FEEDS_CTE}, {HISTORY_CTE},
{_NEIGHBOURS_CTE},
played AS (SELECT DISTINCT user_id, track_id FROM songplay_history),
scored AS (
    SELECT user_id, neighbour_id AS track_id, round(sum(similarity), 6) AS score,
           count(*) AS matched_tracks
    FROM played JOIN neighbours USING (track_id) GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER (
           PARTITION BY user_id ORDER BY score DESC, track_id) AS INTEGER) AS rank,
       track_id, score, matched_tracks
FROM scored
ANTI JOIN (FROM played UNION SELECT user_id, track_id FROM playlist_items) USING (user_id, track_id)
QUALIFY rank <= 20"""

#: Looks at every run of every playlist that was ever listed.
PLAYLIST_TRACK_HISTORY_SQL = """WITH runs AS (SELECT DISTINCT user_id, fetched_at FROM playlist_pages),
listed AS (
    SELECT DISTINCT user_id, fetched_at, unnest(body.items).id AS playlist_id FROM playlist_pages),
fetched AS (SELECT DISTINCT user_id, fetched_at, playlist_id, true AS there FROM playlist_item_pages),
seen AS (
    SELECT r.user_id, r.fetched_at, p.playlist_id, l.playlist_id IS NOT NULL AS is_listed,
           row_number() OVER w AS n, lead(r.fetched_at) OVER w AS next_at
    FROM runs r JOIN (SELECT DISTINCT user_id, playlist_id FROM listed) p USING (user_id)
    LEFT JOIN listed l USING (user_id, fetched_at, playlist_id)
    LEFT JOIN fetched f USING (user_id, fetched_at, playlist_id)
    WHERE l.playlist_id IS NULL OR f.there
    WINDOW w AS (PARTITION BY r.user_id, p.playlist_id ORDER BY r.fetched_at)),
held AS (
    SELECT DISTINCT s.*, i.track_id
    FROM seen s JOIN (SELECT user_id, fetched_at, playlist_id, unnest(body.items).track.id AS track_id
                      FROM playlist_item_pages) i USING (user_id, fetched_at, playlist_id)
    WHERE is_listed AND i.track_id IS NOT NULL),
stays AS (
    SELECT *, n - row_number() OVER (
        PARTITION BY user_id, playlist_id, track_id ORDER BY n) AS stay FROM held)
SELECT user_id, playlist_id, track_id, min(fetched_at) AS valid_from, arg_max_null(next_at, n) AS valid_to
FROM stays GROUP BY user_id, playlist_id, track_id, stay"""
