"""Operators on landed pages: newest run, list unwrapping with ranks, credit filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_run(pages: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Keep only the pages of each group's greatest ``fetched_at``.

    Each run overwrites the previous answer, so only the newest fetch of an account
    counts. The per-group maximum is a small partial aggregate (one row per account);
    the pages are then semi-joined to it. Adaptive execution broadcasts that maximum
    when it measures small and otherwise runs a shuffle join whose skewed partitions (a
    shared account with a large share of all pages) it splits; pages are never gathered
    per account in one task.
    """
    keys = list(by)
    newest = pages.groupBy(*keys).agg(F.max("fetched_at").alias("fetched_at"))
    return pages.join(newest, keys + ["fetched_at"], "left_semi")


def unwrap_items(pages: DataFrame, items: Column | str, keep: Sequence[str],
                 rank: str = "rank") -> DataFrame:
    """One row per list element, ranked by its position in the whole list.

    ``rank = coalesce(page_offset, 0) + position in the page`` (1-based), so a later
    page continues the numbering and filtered elements leave gaps. Order is captured by
    ``posexplode`` before any shuffle. NULL elements are kept as NULL ``item`` values.
    """
    items_col = F.col(items) if isinstance(items, str) else items
    exploded = pages.select(
        *keep,
        F.coalesce(F.col("page_offset"), F.lit(0)).alias("_offset"),
        F.posexplode(items_col).alias("_pos", "item"),
    )
    return exploded.select(
        *keep,
        (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("int").alias(rank),
        "item",
    )


def has_primary_credit(track: Column) -> Column:
    """True for a track with an id whose first credit has an id (the droppable rows fail)."""
    first_credit = F.get(track.getField("artists"), 0)
    return track.getField("id").isNotNull() & first_credit.getField("id").isNotNull()


def flatten_select(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select dotted paths (``"track.album.name"``) under new names, in mapping order.

    The caller-supplied map is the hook for adding or renaming flat columns of a feed.
    """
    return df.select(*[F.col(path).alias(name) for path, name in mapping.items()])


def unfold_list_column(df: DataFrame, key: str, singular: str) -> DataFrame:
    """Replace list column ``key`` by ``singular`` (first element) and ``singular_others``.

    The rest is packed with ``", "`` (NULL when empty); a frame without ``key`` is
    returned unchanged.
    """
    from encore.functions.columns import first_and_others

    if key not in df.columns:
        return df
    first, others = first_and_others(F.col(key))
    return df.withColumns({singular: first, f"{singular}_others": others}).drop(key)
