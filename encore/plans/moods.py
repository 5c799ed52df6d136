"""Tracks grouped by how they sound: k-means over their audio measures."""

from __future__ import annotations

import math
import uuid

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import shared_dir
from encore.sources.tables import write_table

MEASURES = ["danceability", "energy", "loudness", "speechiness", "acousticness",
            "instrumentalness", "liveness", "valence"]


def scaled_measures(catalog: DataFrame) -> DataFrame:
    """``track_id`` and ``point``: the measures with mean 0 and sample deviation 1.

    Tracks with a measure that is null, NaN or infinite are left out; a measure that is the
    same everywhere becomes 0.
    """
    columns = [F.col(f"track_{m}").cast("double") for m in MEASURES]
    usable = [c.isNotNull() & ~F.isnan(c) & (F.abs(c) != math.inf) for c in columns]
    tracks = catalog.select("track_id", *[c.alias(m) for c, m in zip(columns, MEASURES)]).where(
        F.array_min(F.array(*usable)))
    found = tracks.agg(*[f(m).alias(f"{f.__name__}_{m}") for m in MEASURES
                         for f in (F.avg, F.stddev_samp, F.min, F.max)]).first()
    scaled = [(F.col(m) - found[f"avg_{m}"]) / found[f"stddev_samp_{m}"]
              if found[f"min_{m}"] != found[f"max_{m}"] else F.lit(0.0) for m in MEASURES]
    return tracks.select("track_id", F.array(*scaled).alias("point"))


def track_moods(catalog: DataFrame, k: int = 8, seed: int = 1) -> DataFrame:
    """``track_id, mood, distance`` of every track with all measures.

    ``mood`` is the track's k-means cluster (0 to k - 1), ``distance`` how far it lies from the
    mean of its mood. Points are laid out by track before clustering, so that a rerun starts from
    the same centres. Should a cluster end without a track, clustering starts anew from other
    centres. With ``k`` different tracks or fewer each of them has a mood of its own; tracks
    with equal measures always share one.
    """
    spark = catalog.sparkSession
    points = write_table(scaled_measures(catalog), f"{shared_dir(spark)}/moods-{uuid.uuid4().hex}")
    few = points.select("point").distinct().limit(k + 1).collect()
    if len(few) <= k:
        places = F.array(*[F.array(*map(F.lit, r.point)) for r in sorted(few)])
        place = F.array_position(places, F.col("point")) if few else F.lit(1)
        return points.select("track_id", (place - 1).cast("int").alias("mood"),
                             F.lit(0.0).alias("distance"))
    laid_out = points.repartition(spark.sparkContext.defaultParallelism, "track_id")
    laid_out = laid_out.sortWithinPartitions("track_id").withColumn(
        "features", array_to_vector("point"))
    found = None
    while found is None or means.count() < k:
        model = KMeans(k=k, seed=seed, maxIter=500, tol=1e-4, predictionCol="mood").fit(laid_out)
        found = model.transform(laid_out).select("track_id", "point", "mood")
        means = found.groupBy("mood").agg(F.array(*[
            F.avg(F.col("point")[i]) for i in range(len(MEASURES))]).alias("mean"))
        seed += 1
    squares = F.zip_with("point", "mean", lambda x, m: (x - m) * (x - m))
    return found.join(means, "mood").select("track_id", "mood", F.sqrt(F.aggregate(
        squares, F.lit(0.0), lambda total, square: total + square)).alias("distance"))
