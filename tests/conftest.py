"""Shared fixtures: one local Spark session and DuckDB views over the sample tables."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

LANDED = ["played_pages", "top_track_pages", "top_artist_pages", "playlist_pages",
          "playlist_item_pages", "audio_lookups", "artist_lookups"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder
               .master("local[4]")
               .appName("encore-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from ``TEST_DATA_DIR``)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each landed table of ``root`` as a view of its name."""
    con = duckdb.connect()
    for table in LANDED:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def assert_matches_sql(df, con, sql: str) -> None:
    """``df`` has the columns and, as a multiset, the rows that ``sql`` gives in DuckDB."""
    rel = con.sql(sql)
    assert df.columns == rel.columns
    expected = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    got = rows(df)
    assert got == expected, (list((got - expected).items())[:3],
                             list((expected - got).items())[:3])
