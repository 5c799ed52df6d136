"""Operational reports on the landing area: late pages, ids still to look up, bad pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import columns as C
from encore.operators.pages import unwrap_items
from encore.sources.landed import distinct_pages

_HOUR_MICROS = 3_600_000_000
_TIME_RANGES = ["long_term", "medium_term", "short_term"]
#: Most elements one page of each table can hold (the API's page sizes).
PAGE_LIMITS = {"played_pages": 50, "top_track_pages": 50, "top_artist_pages": 50,
               "playlist_pages": 50, "playlist_item_pages": 100, "audio_lookups": 50,
               "artist_lookups": 50}


#: Rules that a page may break and still be used: all its elements count, and one bad play
#: time costs that play alone.
WARNINGS = ["oversized_page", "unparseable_played_at"]


def _delay_micros() -> Column:
    return F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("landed_at"))


def late_landings(landed: dict[str, DataFrame], late_after_hours: int = 24) -> DataFrame:
    """Per landed table: distinct pages, pages landed over a day after fetch, worst delay."""
    frames = []
    for table, pages in landed.items():
        delay = _delay_micros()
        envelope = pages.select(*schemas.PAGE_KEYS[table], "landed_at")
        frames.append(distinct_pages(envelope).agg(
            F.count(F.lit(1)).alias("pages"),
            F.count_if(delay > late_after_hours * _HOUR_MICROS).alias("late_pages"),
            (F.max(delay) / F.lit(float(_HOUR_MICROS))).alias("max_delay_hours"),
        ).select(F.lit(table).alias("table_name"), "pages", "late_pages", "max_delay_hours"))
    return reduce(DataFrame.unionByName, frames)


def _feed_tracks(pages: DataFrame, track_path: str | None) -> DataFrame:
    items = unwrap_items(distinct_pages(pages), "body.items", [], "_rank")
    track = F.col("item") if track_path is None else F.col("item").getField(track_path)
    return items.select(track.getField("id").alias("track_id"),
                        F.get(track.getField("artists"), 0).getField("id").alias("artist_id"))


def unmatched_lookups(played_pages: DataFrame, top_track_pages: DataFrame,
                      playlist_item_pages: DataFrame, audio_lookups: DataFrame,
                      artist_lookups: DataFrame) -> DataFrame:
    """Track and artist ids seen in the feeds (all runs) that no landed lookup covers.

    ``occurrences`` counts the feed elements carrying the id. Ids are counted per task
    before the shuffle and the lookup side is reduced to distinct ids, so the anti-join
    moves one row per id on each side.
    """
    tracks = reduce(DataFrame.unionByName, [
        _feed_tracks(played_pages, "track"),
        _feed_tracks(top_track_pages, None),
        _feed_tracks(playlist_item_pages, "track"),
    ])
    seen = (tracks
            .select(F.explode(F.array(
                F.struct(F.lit("track").alias("kind"), F.col("track_id").alias("id")),
                F.struct(F.lit("artist").alias("kind"), F.col("artist_id").alias("id"))))
                .alias("k"))
            .select("k.kind", "k.id")
            .where(F.col("id").isNotNull())
            .groupBy("kind", "id")
            .agg(F.count(F.lit(1)).alias("occurrences")))
    known_tracks = (audio_lookups.select(F.explode("body").alias("a"))
                    .select(F.lit("track").alias("kind"), F.col("a.id").alias("id")))
    known_artists = (artist_lookups.select(F.explode("body.artists").alias("a"))
                     .select(F.lit("artist").alias("kind"), F.col("a.id").alias("id")))
    known = known_tracks.unionByName(known_artists).where(F.col("id").isNotNull()).distinct()
    return seen.join(known, ["kind", "id"], "left_anti").select("kind", "id", "occurrences")


def _page_problems(pages: DataFrame, table: str) -> Column:
    """An array of the rule names a landed page breaks (empty when it is fine)."""
    is_feed = "user_id" in pages.columns
    items = F.col("body") if table == "audio_lookups" else (
        F.col("body.artists") if table == "artist_lookups" else F.col("body.items"))
    rules: list[tuple[str, Column]] = [
        ("missing_fetched_at", F.col("fetched_at").isNull()),
        ("missing_landed_at", F.col("landed_at").isNull()),
        ("missing_body", F.col("body").isNull()),
        ("missing_items", F.col("body").isNotNull() & items.isNull()),
        ("landed_before_fetch", F.col("landed_at") < F.col("fetched_at")),
        ("oversized_page", F.size(items) > PAGE_LIMITS[table]),
    ]
    if is_feed:
        rules += [
            ("missing_user_id", F.col("user_id").isNull()),
            ("negative_page_offset", F.col("page_offset") < 0),
        ]
    if "time_range" in pages.columns:
        rules.append(("unknown_time_range",
                      F.col("time_range").isNotNull() & ~F.col("time_range").isin(_TIME_RANGES)))
    if "playlist_id" in pages.columns:
        rules.append(("missing_playlist_id", F.col("playlist_id").isNull()))
    if table == "played_pages":
        bad_time = F.exists(items, lambda e: e.getField("played_at").isNotNull()
                            & C.wall_clock(e.getField("played_at")).isNull())
        rules.append(("unparseable_played_at", bad_time))
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def validate_pages(pages: DataFrame, table: str) -> DataFrame:
    """Every page of ``table`` with ``problems`` (rule names broken) and ``quarantined``.

    A page is quarantined when it breaks a rule other than :data:`WARNINGS`; it keeps all
    its columns, so usable pages can go on to ingest with ``where(~quarantined)``.
    """
    problems = _page_problems(pages, table)
    return (pages
            .withColumn("problems", problems)
            .withColumn("quarantined",
                        F.size(F.array_except("problems", F.lit(WARNINGS))) > 0))


def quarantine_report(landed: dict[str, DataFrame]) -> DataFrame:
    """The pages of all landed tables that break a rule, with their envelope and reasons.

    One row per distinct page: ``table_name``, the envelope (``user_id``,
    ``fetched_at``, ``landed_at``, ``page_offset``, ``time_range``, ``playlist_id``; NULL
    where a table has no such column), ``problems`` (the broken rules) and ``copies`` (how
    many times the page landed). Besides the per-page rules of :func:`validate_pages`:

    * ``duplicate_copy`` - the page landed more than once; ingest keeps one copy.
    * ``unlisted_playlist`` - an entry page whose playlist no listing of the same account
      and run names.

    Pages are counted per identity and rule set with a partial aggregation, so a page
    copied very many times costs one row per task, not one group in one task.
    """
    frames = []
    listings = None
    if "playlist_pages" in landed:
        listings = (landed["playlist_pages"]
                    .select("user_id", "fetched_at",
                            F.explode("body.items.id").alias("playlist_id"))
                    .where(F.col("playlist_id").isNotNull())
                    .distinct()
                    .withColumn("_listed", F.lit(True)))
    for table, pages in landed.items():
        checked = validate_pages(pages.select(*schemas.names(schemas.LANDED[table])), table)
        envelope = [c for c in ["user_id", "fetched_at", "landed_at", "page_offset",
                                "time_range", "playlist_id"] if c in pages.columns]
        counted = (checked.groupBy(*envelope, "problems")
                   .agg(F.count(F.lit(1)).alias("copies")))
        extra = [F.when(F.col("copies") > 1, F.lit("duplicate_copy"))]
        if table == "playlist_item_pages" and listings is not None:
            counted = counted.join(listings, ["user_id", "fetched_at", "playlist_id"], "left")
            extra.append(F.when(F.col("_listed").isNull(), F.lit("unlisted_playlist")))
        problems = F.filter(F.concat(F.col("problems"), F.array(*extra)),
                            lambda x: x.isNotNull())
        missing = {c: F.lit(None).cast(t) for c, t in
                   [("user_id", "string"), ("page_offset", "int"), ("time_range", "string"),
                    ("playlist_id", "string")] if c not in pages.columns}
        frames.append(counted
                      .withColumn("problems", problems)
                      .where(F.size("problems") > 0)
                      .withColumns(missing)
                      .select(F.lit(table).alias("table_name"), "user_id", "fetched_at",
                              "landed_at", "page_offset", "time_range", "playlist_id",
                              "problems", "copies"))
    return reduce(DataFrame.unionByName, frames)


# --- the results as DuckDB statements ---------------------------------------------

def _late_sql(table: str) -> str:
    keys = ", ".join(schemas.PAGE_KEYS[table])
    delay = "epoch_us(landed_at) - epoch_us(fetched_at)"
    return (f"SELECT '{table}' AS table_name, count(*) AS pages, "
            f"count(*) FILTER (WHERE {delay} > 24 * {_HOUR_MICROS}) AS late_pages, "
            f"max({delay}) / {float(_HOUR_MICROS)} AS max_delay_hours "
            f"FROM (SELECT DISTINCT ON ({keys}) * FROM {table})")


LATE_LANDINGS_SQL = " UNION ALL ".join(_late_sql(t) for t in PAGE_LIMITS)

UNMATCHED_LOOKUPS_SQL = """
WITH tracks AS (
    SELECT unnest(body.items).track AS t
    FROM (SELECT DISTINCT ON (user_id, fetched_at, page_offset) * FROM played_pages)
    UNION ALL
    SELECT unnest(body.items) AS t
    FROM (SELECT DISTINCT ON (user_id, fetched_at, page_offset, time_range) *
          FROM top_track_pages)
    UNION ALL
    SELECT unnest(body.items).track AS t
    FROM (SELECT DISTINCT ON (user_id, fetched_at, page_offset, playlist_id) *
          FROM playlist_item_pages)
),
seen AS (
    SELECT 'track' AS kind, t.id AS id FROM tracks WHERE t.id IS NOT NULL
    UNION ALL
    SELECT 'artist', t.artists[1].id FROM tracks WHERE t.artists[1].id IS NOT NULL
),
known AS (
    SELECT 'track' AS kind, unnest(body).id AS id FROM audio_lookups
    UNION ALL
    SELECT 'artist', unnest(body.artists).id FROM artist_lookups
)
SELECT kind, id, count(*) AS occurrences FROM seen
WHERE (kind, id) NOT IN (SELECT (kind, id) FROM known WHERE id IS NOT NULL)
GROUP BY kind, id"""
