"""Helpers that the corpus operators share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import encore
from encore.session import shared_dir

#: Rows that are Python objects at the same time; documents can be long.
ROWS_AT_ONCE = 256


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver has it.

    That serves local sessions and shared file systems; elsewhere install the package on the
    executors or send it with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    own = str(Path(encore.__file__).parents[1])
    if own not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([own, *filter(None, paths)])


_kept: dict[Hashable, Any] = {}


def kept_in_worker(owner: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, kept for later tasks of the same ``owner`` in this Python worker.

    Workers serve one stage after another. What another owner has kept is dropped first, so
    that the memories of several stages don't add up.
    """
    if owner not in _kept:
        _kept.clear()
        _kept[owner] = make()
    return _kept[owner]


def map_rows(frame: DataFrame, schema: str,
             make: Callable[[], Callable[..., Iterable[tuple]]]) -> DataFrame:
    """Run every row of ``frame`` through a Python function that yields rows of ``schema``.

    ``make`` is called once per task and returns the function, which takes the row's values
    in column order. Rows travel as Arrow batches and only a few hundred are unpacked at once.
    """
    share_package(frame.sparkSession)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                rows = [out for row in zip(*(c.to_pylist() for c in part.columns))
                        for out in function(*row)]
                if rows:
                    yield to_batch(rows, arrow)

    return frame.mapInArrow(run, schema)


def to_batch(rows: list[tuple], arrow: pa.Schema) -> pa.RecordBatch:
    """An Arrow batch of row tuples."""
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), arrow)], schema=arrow)


def local_frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A frame of a few rows that the driver has, sent as Arrow data.

    Plain Python rows would be unpacked by Python workers with other settings, which then take
    memory beside those of the operators for a while.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(arrow.names, row)) for row in rows], arrow))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for ``name`` under the folder that all executors share."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read back.

    Later steps then start from files that outlive any executor, and joins on the result
    see a plain scan, which adaptive execution can split when a key is hot.
    """
    path = new_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def running_total(frame: DataFrame, group: list[str], value: Column, order: list[Column],
                  name: str, buckets: int = 1024) -> DataFrame:
    """Add the sum of ``value`` over the rows that come before this one in its group.

    Rows are ordered by a hash bucket of ``order`` and then by ``order``. Each bucket is
    summed in a task of its own and starts from the total of the buckets before it, so that
    no task holds a whole group, however large.
    """
    rows = frame.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    rows = rows.withColumn("_value", value.cast("long"))
    sums = rows.groupBy(*group, "_bucket").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sums.select(*(F.col(g).alias(f"_{g}") for g in group), F.col("_bucket").alias("_b"),
                         F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group]
    joined = rows.join(starts, [F.col("_bucket") == F.col("_b"), *same])
    return joined.withColumn(name, F.col("_start") + F.col("_inside")).select(
        *frame.columns, name)
