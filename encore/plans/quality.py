"""Data-quality checks declared on the built tables.

Four kinds of check, each giving a failure count where zero passes:

* not_null       - rows whose column is NULL (empty text is not NULL)
* unique         - distinct non-NULL key values found in more than one row; outside the
  three dimensions the key includes ``user_id``
* relationships  - fact rows whose non-NULL foreign key matches no dimension row
* expression     - rows where a declared predicate is false (NULL passes)

:func:`quality_report` runs all 31 declared checks. Each check is an aggregate over one
table, so a report is a union of one-row aggregates; a check on a table never collects its
rows anywhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Declared not-null columns, as (table, column).
NOT_NULL = [
    ("stg_songplays", "track_id"),
    ("stg_songplays", "artist_id"),
    ("stg_top_artists", "artist_id"),
    ("stg_top_tracks", "track_id"),
    ("stg_top_tracks", "artist_id"),
    ("dim_tracks", "track_id"),
    ("dim_tracks", "track_name"),
    ("dim_artists", "artist_id"),
    ("dim_artists", "artist_name"),
    ("dim_albums", "album_id"),
    ("dim_albums", "album_name"),
    ("fct_songplays", "songplays_id"),
    ("vw_songplays_albums", "track_id"),
]

#: Declared unique keys, as (table, column).
UNIQUE = [
    ("stg_top_artists", "artist_id"),
    ("stg_top_tracks", "track_id"),
    ("dim_tracks", "track_id"),
    ("dim_artists", "artist_id"),
    ("dim_albums", "album_id"),
    ("fct_songplays", "songplays_id"),
    ("vw_songplays_genres", "artist_genre"),
    ("vw_top_artist_genres", "artist_genre"),
    ("vw_top_track_genres", "artist_genre"),
]

#: Tables shared by all accounts; elsewhere a unique key is unique per account.
SHARED_TABLES = {"dim_tracks", "dim_artists", "dim_albums"}

#: Declared foreign keys, as (fact table, column, dimension table).
RELATIONSHIPS = [
    ("fct_songplays", "album_id", "dim_albums"),
    ("fct_songplays", "track_id", "dim_tracks"),
    ("fct_songplays", "artist_id", "dim_artists"),
    ("fct_top_tracks", "track_id", "dim_tracks"),
    ("fct_top_tracks", "album_id", "dim_albums"),
    ("fct_top_tracks", "artist_id", "dim_artists"),
    ("fct_top_artists", "artist_id", "dim_artists"),
]

#: Declared row predicates, as (table, column, SQL expression that must hold).
EXPRESSIONS = [
    ("fct_top_tracks", "track_rank", "track_rank >= 1"),
    ("fct_top_artists", "artist_rank", "artist_rank >= 1"),
]

CHECK_COLUMNS = ["table_name", "column_name", "failures"]


def _row(df: DataFrame, table: str, column: str, failures) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     failures.cast("bigint").alias("failures"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null(tables: dict[str, DataFrame], declared=NOT_NULL) -> DataFrame:
    """One row per declared column: rows where it is NULL. One scan per table."""
    by_table: dict[str, list[str]] = {}
    for table, column in declared:
        by_table.setdefault(table, []).append(column)
    frames = []
    for table, cols in by_table.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(counts.unpivot([], cols, "column_name", "failures").select(
            F.lit(table).alias("table_name"), "column_name", "failures"))
    return _union(frames)


def check_unique(tables: dict[str, DataFrame], declared=UNIQUE,
                 shared=SHARED_TABLES) -> DataFrame:
    """One row per declared key: distinct non-NULL values seen in more than one row."""
    frames = []
    for table, column in declared:
        keys = [column] if table in shared else ["user_id", column]
        repeated = (tables[table]
                    .where(F.col(column).isNotNull())
                    .groupBy(*keys).count()
                    .where(F.col("count") > 1)
                    .agg(F.count(F.lit(1)).alias("_n")))
        frames.append(_row(repeated, table, column, F.col("_n")))
    return _union(frames)


def check_relationships(tables: dict[str, DataFrame], declared=RELATIONSHIPS) -> DataFrame:
    """One row per foreign key: fact rows whose non-NULL key has no dimension row.

    Both sides are reduced to one row per key before the anti-join (the fact side with
    its row count), so a key held by a large share of the fact rows moves as one row per
    task, and a key present in several dimension rows still matches once.
    """
    frames = []
    for fact, column, dim in declared:
        parents = tables[dim].select(column).where(F.col(column).isNotNull()).distinct()
        orphans = (tables[fact]
                   .where(F.col(column).isNotNull())
                   .groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
                   .join(parents, column, "left_anti")
                   .agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("_n")))
        frames.append(_row(orphans, fact, column, F.col("_n")))
    return _union(frames)


def check_expression(tables: dict[str, DataFrame], declared=EXPRESSIONS) -> DataFrame:
    """One row per declared predicate: rows where it is false (NULL passes)."""
    frames = []
    for table, column, predicate in declared:
        failing = tables[table].agg(F.count_if(~F.expr(predicate)).alias("_n"))
        frames.append(_row(failing, table, column, F.col("_n")))
    return _union(frames)


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All declared checks: ``(table_name, column_name, check_name, failures, passed)``."""
    kinds = [
        ("not_null", check_not_null(tables)),
        ("unique", check_unique(tables)),
        ("relationships", check_relationships(tables)),
        ("expression_is_true", check_expression(tables)),
    ]
    return _union([df.select("table_name", "column_name", F.lit(kind).alias("check_name"),
                             "failures", (F.col("failures") == 0).alias("passed"))
                   for kind, df in kinds])


# --- the results as DuckDB statements ---------------------------------------------
# The declared checks as plain SQL over the models' common table expressions.

def _not_null_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures FROM {t}"
        for t, c in NOT_NULL)


def _unique_sql() -> str:
    parts = []
    for t, c in UNIQUE:
        keys = c if t in SHARED_TABLES else f"user_id, {c}"
        parts.append(
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) "
            f"AS failures FROM (SELECT {keys} FROM {t} WHERE {c} IS NOT NULL "
            f"GROUP BY {keys} HAVING count(*) > 1)")
    return " UNION ALL ".join(parts)


def _relationships_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{f}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) "
        f"AS failures FROM {f} WHERE {c} IS NOT NULL AND {c} NOT IN "
        f"(SELECT {c} FROM {d} WHERE {c} IS NOT NULL)"
        for f, c, d in RELATIONSHIPS)


def _expression_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE NOT ({p})) AS BIGINT) AS failures FROM {t}"
        for t, c, p in EXPRESSIONS)


def _checks_sql(body: str) -> str:
    from encore.plans.models import MODELS_CTE
    return f"WITH {MODELS_CTE}\n{body}"


#: Every declared check as ``(table_name, column_name, failures)`` rows, over the models.
ALL_CHECKS_SQL_BODY = " UNION ALL ".join([_not_null_sql(), _unique_sql(),
                                          _relationships_sql(), _expression_sql()])

CHECK_NOT_NULL_SQL = _checks_sql(_not_null_sql())
CHECK_UNIQUE_SQL = _checks_sql(_unique_sql())
CHECK_RELATIONSHIPS_SQL = _checks_sql(_relationships_sql())
CHECK_EXPRESSION_SQL = _checks_sql(_expression_sql())
QUALITY_REPORT_SQL = _checks_sql(" UNION ALL ".join(
    f"SELECT table_name, column_name, '{kind}' AS check_name, failures, failures = 0 AS passed "
    f"FROM ({body})"
    for kind, body in [("not_null", _not_null_sql()), ("unique", _unique_sql()),
                       ("relationships", _relationships_sql()),
                       ("expression_is_true", _expression_sql())]))
