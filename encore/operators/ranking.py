"""Top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                k: int | None = None, name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... within each ``group`` by ``order``; keep ``rank <= k`` if given.

    ``order`` must end with the group key so ties break deterministically (the lower key
    wins). With ``k`` set, Spark plans a per-task group limit before the shuffle, so each
    task sends at most ``k`` rows per group and a large group does not move whole.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(window).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col(name) <= k)
    return ranked


def sort_by_count(df: DataFrame, count: str = "count", key: str = "artist_genre",
                  group: Sequence[str] = ("user_id",)) -> DataFrame:
    """Order rows by group, then commonest first, ties by key (a global sort; for output)."""
    return df.orderBy(*group, F.desc(count), F.asc(key))
