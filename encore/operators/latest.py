"""Pick one current row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the greatest ``order``.

    ``order`` is compared left to right (e.g. newest fetch, then earliest position), so
    the choice is deterministic. This is a ``max_by`` aggregation: every task reduces its
    own rows per key before the shuffle, so a key repeated millions of times (a popular
    track looked up in every batch) costs one row per task, not a skewed partition.
    """
    pick = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*order))
    reduced = df.groupBy(*keys).agg(pick.alias("_pick"))
    return reduced.select(*keys, *[F.col("_pick").getField(v).alias(v) for v in values])
