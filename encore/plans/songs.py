"""What track credits tell: releases of the same song, and genres of artists without one."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.components import smallest_connected
from encore.session import shared_dir
from encore.sources.tables import write_table


def track_elements(played_pages: DataFrame, top_track_pages: DataFrame,
                   playlist_item_pages: DataFrame) -> DataFrame:
    """``track_id, track_name, artist_ids`` of every track in the pages of all runs."""
    listed = lambda pages: pages.select(F.explode("body.items").alias("item"))
    parts = [part.select(F.col("track.id").alias("track_id"), F.col("track.name").alias(
        "track_name"), F.col("track.artists.id").alias("artist_ids")) for part in (
        listed(played_pages).select("item.track"), listed(playlist_item_pages).select("item.track"),
        listed(top_track_pages).withColumnRenamed("item", "track"))]
    return parts[0].union(parts[1]).union(parts[2])


def song_versions(tracks: DataFrame) -> DataFrame:
    """Map every track id to its song, named by the smallest id that the song was released under.

    Two tracks are the same song if they share their id, or the artist of the first credit and
    the name, in lower case and without spaces around it; and so are tracks joined through
    others. ``versions`` is the number of ids of the song.
    """
    name = F.lower(F.trim("track_name"))
    tracks = tracks.where("track_id IS NOT NULL").select(
        "track_id", F.get("artist_ids", 0).alias("artist_id"), name.alias("name")).distinct()
    named = tracks.where("artist_id IS NOT NULL AND name <> ''")
    smallest = named.groupBy("artist_id", "name").agg(F.min("track_id").alias("song_id"))
    found = smallest_connected(named.join(smallest, ["artist_id", "name"]).select(
        "track_id", "song_id"))
    songs = tracks.select("track_id").distinct().join(
        found.toDF("track_id", "song_id"), "track_id", "left").select(
        "track_id", F.coalesce("song_id", "track_id").alias("song_id"))
    return songs.join(songs.groupBy("song_id").agg(F.count("*").alias("versions")), "song_id").select(
        "track_id", "song_id", "versions")


def infer_artist_genres(tracks: DataFrame, artist_catalog: DataFrame) -> DataFrame:
    """Give artists without a genre the one most common among those they make music with.

    Artists credited on the same track are linked. Only the nearest artists with genres count,
    ``distance`` links away, each once per genre; ``supporters`` of them have the genre, and ties
    go to the smallest text. The search starts from the known artists and goes one link further
    at a time. It carries which of them it came from, and every step is stored.
    """
    spark = tracks.sparkSession
    folder = f"{shared_dir(spark)}/genres-{uuid.uuid4().hex}"
    others = F.split(F.coalesce("artist_genre_others", F.lit("")), ", ")
    genres = write_table(artist_catalog.select("artist_id", F.explode(F.concat(
        F.array("artist_genre"), others)).alias("artist_genre")).where(
        "artist_genre <> ''").distinct(), f"{folder}/known")
    together = tracks.select(F.array_sort(F.array_distinct(F.filter(
        "artist_ids", lambda a: a.isNotNull()))).alias("ids")).where("size(ids) > 1").distinct()
    numbered = together.withColumn("track", F.monotonically_increasing_id())
    credits = write_table(numbered.select("track", F.explode("ids").alias("artist_id")),
                          f"{folder}/credits")
    known = genres.select("artist_id").distinct()
    frontier = known.select("artist_id", F.col("artist_id").alias("source"))
    reached, steps = known, []
    while not steps or not frontier.isEmpty():
        through = credits.join(frontier, "artist_id").select("track", "source").distinct()
        frontier = write_table(
            credits.join(through, "track").select("artist_id", "source").distinct().join(
                reached, "artist_id", "left_anti"), f"{folder}/distance-{len(steps) + 1}")
        reached = reached.union(frontier.select("artist_id"))
        steps.append(frontier.withColumn("distance", F.lit(len(steps) + 1)))
    found = steps[0]
    for step in steps[1:]:
        found = found.union(step)
    counts = found.join(genres.withColumnRenamed("artist_id", "source"), "source").groupBy(
        "artist_id", "distance", "artist_genre").agg(F.count("*").alias("supporters"))
    return counts.groupBy("artist_id", "distance").agg(F.min_by(
        F.struct("artist_genre", "supporters"), F.struct(-F.col("supporters"), "artist_genre")).alias(
        "best")).select("artist_id", "best.artist_genre", "distance", "best.supporters")

