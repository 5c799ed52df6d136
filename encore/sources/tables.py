"""Stored tables: Parquet folders that are written once and never replaced."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import shared_dir


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` in the new folder ``path`` and return the stored table, read back.

    Reading back cuts the lineage, so later steps scan the stored columns instead of
    recomputing ``df``.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Store ``df`` as the table ``name`` of the landing area ``root`` and return it read back.

    Each call writes a version folder of its own under the shared folder, records it there, and
    then points the session's view ``name`` at it, so results of earlier calls stay readable.
    Other sessions find the newest version with :func:`newest_table`.
    """
    spark, folder = df.sparkSession, table_folder(df.sparkSession, root, name)
    started = dt.datetime.now(dt.timezone.utc).isoformat()
    path = f"{folder}/{uuid.uuid4().hex}"
    kept = write_table(df, path)
    record_version(spark, f"{folder}/versions", started, path)
    kept.createOrReplaceTempView(name)
    return kept


def table_folder(spark: SparkSession, root: str, name: str) -> str:
    """Where all versions of the table ``name`` of the landing area ``root`` are."""
    area = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tables/{area}/{name}"


def record_version(spark: SparkSession, versions: str, started: str, folder: str) -> None:
    """Add a finished version to the record that readers choose from."""
    row = spark.range(1).select(F.lit(started).alias("started"), F.lit(folder).alias("folder"))
    row.coalesce(1).write.mode("append").json(versions)


def newest_version(spark: SparkSession, versions: str) -> str:
    """The folder of the recorded version that started last."""
    found = spark.read.schema("started string, folder string").json(versions)
    return found.agg(F.max_by("folder", "started")).first()[0]


def newest_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest stored version of the table ``name`` of ``root``, from whatever session."""
    return read_table(spark, newest_version(
        spark, f"{table_folder(spark, root, name)}/versions"))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Write ``df`` to a new database table over JDBC (driver jar and credentials are the
    caller's; ``numPartitions`` in ``properties`` bounds the concurrent connections)."""
    df.write.jdbc(url, table, properties=properties)
