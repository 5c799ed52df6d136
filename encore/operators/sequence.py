"""Previous and next values along time per key, without one task per key.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one task, so
a key holding a large share of the rows (a popular artist looked up in every batch)
becomes one huge task. Here the window is partitioned by key *and* a time bucket; the
first row of each bucket takes its previous value from the last row of the nearest earlier
bucket, found with a small per-bucket aggregate and a window over buckets (a key has at
most one row per bucket there).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_along(df: DataFrame, key: str, bucket: str, order: Sequence[str],
                   value: Column, out: str, reverse: bool = False) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``key`` in ``order``.

    ``bucket`` must be monotone in ``order`` (e.g. the day of the time column). With
    ``reverse=True`` the *next* row's value is returned instead. The first row of a key
    gets NULL. Only ``out`` is added.
    """
    sort = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    bucket_sort = F.col(bucket).desc() if reverse else F.col(bucket).asc()
    within = Window.partitionBy(key, bucket).orderBy(*sort)
    rows = (df.withColumn("_value", value)
            .withColumn(out, F.lag("_value").over(within))
            .withColumn("_first", F.row_number().over(within) == 1))

    ordering = F.struct(*[F.col(c) for c in order])
    edge = F.min_by("_value", ordering) if reverse else F.max_by("_value", ordering)
    edges = rows.groupBy(key, bucket).agg(edge.alias("_edge"))
    by_bucket = Window.partitionBy(key).orderBy(bucket_sort)
    across = edges.withColumn("_carry", F.lag("_edge").over(by_bucket)).drop("_edge")

    # One row per (key, bucket) on the right; the left is already partitioned by
    # (key, bucket) from its window, so only the small side moves.
    return (rows.join(across, [key, bucket], "left")
            .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out)))
            .drop("_value", "_first", "_carry"))


def fill_forward_along(df: DataFrame, key: str, bucket: str, order: Sequence[str],
                       value: str, out: str) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` of the same ``key`` at or before each row.

    Within a (key, bucket) window the value is filled forward; rows before the bucket's
    first non-NULL value take the last non-NULL value of the nearest earlier bucket that
    has one, from a per-bucket aggregate and a window over buckets. ``bucket`` must be
    monotone in ``order``.
    """
    sort = [F.col(c).asc() for c in order]
    within = (Window.partitionBy(key, bucket).orderBy(*sort)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = df.withColumn(out, F.last(value, ignorenulls=True).over(within))
    # One row per (key, bucket), also for buckets without a value (their _last is NULL).
    newest_value = F.max(F.when(F.col(value).isNotNull(),
                                F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))))
    lasts = df.groupBy(key, bucket).agg(newest_value.getField("_v").alias("_last"))
    earlier = (Window.partitionBy(key).orderBy(bucket)
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = lasts.select(key, bucket,
                           F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    return (rows.join(carried, [key, bucket], "left")
            .withColumn(out, F.coalesce(F.col(out), F.col("_carry")))
            .drop("_carry"))


def greatest_before(df: DataFrame, key: str, bucket: str, order: str, value: str,
                    out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` of the same ``key`` in all rows before this one.

    ``order`` must be unique within a key and ``bucket`` monotone in it; ``bucket`` is dropped.
    Each bucket has a window of its own and starts from the greatest value of the buckets
    before it.
    """
    so_far = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    carried = df.groupBy(key, bucket).agg(F.max(value).alias("_greatest")).select(
        key, bucket, F.max("_greatest").over(
            so_far(Window.partitionBy(key).orderBy(bucket))).alias("_carried"))
    within = F.max(value).over(so_far(Window.partitionBy(key, bucket).orderBy(order)))
    return (df.withColumn("_within", within).join(carried, [key, bucket])
            .withColumn(out, F.greatest("_within", "_carried"))
            .drop("_within", "_carried", bucket))
