"""Keep the play history and per-account genre counts current while play pages stream in.

Landed recent-plays pages are read with Structured Streaming (file source, explicit
schema). Each micro-batch is merged by itself and appended to a stored log of plays; reading
the history merges the log (:func:`encore.plans.history.merge_plays`). Merging is
associative and a repeated play changes nothing, so pages may arrive in any order and late,
a batch that is replayed after a stop counts once, and a batch writes no more than it brings.

Genre counts are derived from the history and the current artist catalogue when read, so a
later lookup that changes an artist's genres is reflected without replaying plays.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.plans import catalogs, models
from encore.plans.history import HISTORY_COLUMNS, HISTORY_VALUES, merge_plays, play_candidates
from encore.session import shared_dir
from encore.sources.landed import landed_path
from encore.sources.tables import write_table

_LOG_SCHEMA = ("user_id string, played_utc timestamp_ntz, track_id string, album_id string, "
               "artist_id string, track_duration double, first_fetched_at timestamp_ntz, "
               "last_fetched_at timestamp_ntz, position int")


class PlayHistoryStore:
    """The play history, from the log of plays stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        spark.createDataFrame([], _LOG_SCHEMA).write.mode("ignore").parquet(path)

    def _merged(self) -> DataFrame:
        return merge_plays(self.spark.read.schema(_LOG_SCHEMA).parquet(self.path))

    def history(self) -> DataFrame:
        """The merged play history: one row per account and play instant."""
        return self._merged().select(*HISTORY_COLUMNS)

    def artist_plays(self) -> DataFrame:
        """History plays per account and primary artist."""
        return (self._merged()
                .where(F.col("artist_id").isNotNull())
                .groupBy("user_id", "artist_id")
                .agg(F.count(F.lit(1)).alias("plays")))

    def upsert(self, pages: DataFrame) -> None:
        """Add a batch of landed recent-plays pages."""
        merge_plays(play_candidates(pages)).write.mode("append").parquet(self.path)

    def add_new(self, pages: DataFrame) -> None:
        """Add those of all landed ``pages`` that earlier calls haven't added.

        Pages are recorded after their plays: a run that stopped in between adds the plays once
        more, which changes nothing.
        """
        seen = f"{self.path}-pages"
        keys = schemas.PAGE_KEYS["played_pages"]
        landed = pages.select(*keys).distinct()
        landed.limit(0).write.mode("ignore").parquet(seen)
        known = self.spark.read.schema(landed.schema).parquet(seen).alias("known")
        same = [F.col(f"known.{k}").eqNullSafe(F.col(f"landed.{k}")) for k in keys]
        new = write_table(landed.alias("landed").join(known, same, "left_anti"),
                          f"{self.path}-new/{uuid.uuid4().hex}")
        same = [F.col(f"page.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]
        self.upsert(pages.alias("page").join(new.alias("new"), same, "left_semi"))
        new.write.mode("append").parquet(seen)

    def compacted(self, path: str) -> PlayHistoryStore:
        """A new store under ``path`` with the same history in one row per play."""
        self._merged().write.parquet(path)
        return PlayHistoryStore(self.spark, path)


def _state_dir(spark: SparkSession, root: str, name: str) -> str:
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/streams/{name}-{digest}"


def stream_plays(spark: SparkSession, root: str, state_dir: str,
                 fmt: str = "parquet", files_per_batch: int | None = None,
                 available_now: bool = True, store: PlayHistoryStore | None = None):
    """Start (or resume) the stream of landed play pages into a :class:`PlayHistoryStore`.

    Progress is kept in ``<state_dir>/checkpoint``; a restart resumes after the last
    committed batch. Plays go to ``store``, by default the one under ``<state_dir>/plays``;
    name another to go on with a compacted one. With ``available_now`` the query processes
    what has landed and stops; otherwise it keeps running. Returns ``(query, store)``.
    """
    store = store or PlayHistoryStore(spark, f"{state_dir}/plays")
    reader = spark.readStream.schema(schemas.with_fields(
        schemas.PLAYED_PAGES, schemas.track_fields(HISTORY_VALUES)))
    # By default Spark skips files a week older than the newest; a late page may be older.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A one-element glob: the file source then accepts a single landed file as well as a
    # folder of files, and picks up files that land in the folder later.
    parent, _, name = landed_path(root, "played_pages", fmt).rpartition("/")
    path = f"{parent}/{{{name}}}"
    pages = reader.json(path) if fmt == "json" else reader.format(fmt).load(path)
    writer = (pages.writeStream
              .foreachBatch(lambda batch, _: store.upsert(batch))
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), store


def genre_counts(artist_plays: DataFrame, artist_catalog: DataFrame) -> DataFrame:
    """Per account and genre: plays weighted by each catalogued artist's genres."""
    return (artist_plays
            .join(models.artist_genres(artist_catalog), "artist_id")
            .groupBy("user_id", "artist_genre")
            .agg(F.sum(F.col("plays") * F.col("weight")).cast("bigint").alias("count")))


def stream_songplays_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the play stream over everything landed so far and return the stored history."""
    query, store = stream_plays(spark, root, _state_dir(spark, root, "plays"))
    query.awaitTermination()
    return store.history()


def stream_genre_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the play stream and return per-account genre counts over the stored history."""
    query, store = stream_plays(spark, root, _state_dir(spark, root, "plays"))
    query.awaitTermination()
    lookups = spark.read.schema(schemas.ARTIST_LOOKUPS).parquet(
        landed_path(root, "artist_lookups"))
    return genre_counts(store.artist_plays(), catalogs.artist_catalog(lookups))


# --- the results as DuckDB statements ---------------------------------------------

def _stream_genre_counts_sql() -> str:
    from encore.plans.catalogs import ARTIST_CATALOG_CTE
    from encore.plans.history import HISTORY_CTE
    return f"""WITH {ARTIST_CATALOG_CTE}, {HISTORY_CTE}
SELECT h.user_id, g.artist_genre, count(*) AS count
FROM songplay_history h
JOIN artist_catalog c ON c.artist_id = h.artist_id,
     LATERAL (SELECT unnest(
         CASE WHEN c.artist_genre IS NULL THEN [] ELSE [c.artist_genre] END ||
         CASE WHEN c.artist_genre_others IS NULL OR c.artist_genre_others = '' THEN []
              ELSE string_split(c.artist_genre_others, ', ') END) AS artist_genre) g
GROUP BY h.user_id, g.artist_genre"""


STREAM_GENRE_COUNTS_SQL = _stream_genre_counts_sql()
