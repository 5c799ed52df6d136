"""Scans of landed API responses.

A landing area holds one folder (or Parquet file) per feed, ``<root>/<table>.parquet`` by
default. Each page is one row: an envelope (account, fetch time, landing time, page
offset, ...) and the response ``body``. Pages are read with the explicit schema from
:mod:`encore.schemas`, so Parquet pushes filters on envelope columns down and reads only
the nested fields a job uses; JSON Lines landings use the same schema and fail fast on
malformed lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from encore import schemas


def landed_path(root: str, table: str, fmt: str = "parquet") -> str:
    suffix = {"parquet": ".parquet", "json": ".json"}.get(fmt, "")
    return f"{root.rstrip('/')}/{table}{suffix}"


def read_landed(spark: SparkSession, root: str, table: str, fmt: str = "parquet",
                columns: Iterable[str] | None = None) -> DataFrame:
    """Read one landed table (``played_pages``, ``audio_lookups``, ...) with its schema.

    With ``columns`` the tracks in its pages have only the fields that these flat columns
    are made of.
    """
    schema = schemas.LANDED[table]
    if columns is not None:
        schema = schemas.with_fields(schema, schemas.track_fields(columns))
    reader = spark.read.schema(schema)
    path = landed_path(root, table, fmt)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    return reader.format(fmt).load(path)


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Count a page landed twice once (identical rows count once).

    A hash aggregation over the whole row: no sort of page bodies, each task drops its
    own copies before the shuffle, and the shuffle is keyed by the whole page, so one
    busy account still spreads over many tasks. Callers that need few columns read only
    those; rows equal in the page keys of
    :data:`encore.schemas.PAGE_KEYS` are copies, so envelope columns suffice then.
    """
    return pages.distinct()
