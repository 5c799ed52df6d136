"""Edge cases of the value-cleaning expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from encore.functions import columns as C


def _one(spark, expr, value, kind):
    df = spark.createDataFrame([(value,)], f"v {kind}")
    return df.select(expr(F.col("v")).alias("r")).collect()[0]["r"]


def test_first_and_others(spark):
    cases = [(None, (None, None)), ([], (None, None)), (["a"], ("a", None)),
             (["a", "b", "c"], ("a", "b, c")), (["a", None, "c"], ("a", "c")),
             (["a", None], ("a", None))]
    for values, expected in cases:
        first = _one(spark, lambda c: C.first_and_others(c)[0], values, "array<string>")
        rest = _one(spark, lambda c: C.first_and_others(c)[1], values, "array<string>")
        assert (first, rest) == expected, values


def test_release_year(spark):
    for text, expected in [("1999", 1999), ("1999-06", 1999), ("1999-06-15", 1999),
                           ("0000", None), ("", None), ("x", None), ("1999-13-01", None),
                           (None, None), ("1999-02-30", None), (" 1999", None)]:
        assert _one(spark, C.release_year, text, "string") == expected, text


def test_wall_clock_and_utc_instant(spark):
    cases = [("2020-10-11T17:06:59.987Z", dt.datetime(2020, 10, 11, 17, 6, 59),
              dt.datetime(2020, 10, 11, 17, 6, 59)),
             ("2020-10-11T17:06:59+02:00", dt.datetime(2020, 10, 11, 17, 6, 59),
              dt.datetime(2020, 10, 11, 15, 6, 59)),
             ("2020-10-11T01:06:59.5-03:30", dt.datetime(2020, 10, 11, 1, 6, 59),
              dt.datetime(2020, 10, 11, 4, 36, 59)),
             ("2020-10-11T17:06:59", dt.datetime(2020, 10, 11, 17, 6, 59),
              dt.datetime(2020, 10, 11, 17, 6, 59)),
             ("yesterday", None, None), ("2020-13-11T17:06:59Z", None, None), (None, None, None)]
    for text, wall, utc in cases:
        assert _one(spark, C.wall_clock, text, "string") == wall, text
        assert _one(spark, C.utc_instant, text, "string") == utc, text


def test_utc_instant_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, C.utc_instant, "2026-03-08T02:30:00+00:00", "string")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == dt.datetime(2026, 3, 8, 2, 30, 0)


def test_minutes(spark):
    assert _one(spark, C.minutes, 210000, "bigint") == 3.5


def test_packed_pieces(spark):
    for text, expected in [(None, []), ("", []), ("a", ["a"]), ("a, b", ["a", "b"]),
                           ("a,b", ["a,b"])]:
        assert _one(spark, C.packed_pieces, text, "string") == expected, text


def test_genre_list_counts_split_secondary_genres(spark):
    df = spark.createDataFrame([("a, b", "c, d")], "g string, o string")
    got = df.select(C.genre_list(F.col("g"), F.col("o")).alias("r")).collect()[0]["r"]
    assert got == ["a, b", "c", "d"]


def test_flatten_select_and_unfold(spark):
    from encore.operators.pages import flatten_select, unfold_list_column

    df = spark.createDataFrame([({"a": {"b": 1}}, ["x", "y", "z"])],
                               "s struct<a: struct<b: int>>, genres array<string>")
    assert flatten_select(df, {"s.a.b": "depth"}).collect()[0]["depth"] == 1
    unfolded = unfold_list_column(df, "genres", "genre")
    row = unfolded.collect()[0]
    assert (row["genre"], row["genre_others"]) == ("x", "y, z")
    assert "genres" not in unfolded.columns
    assert unfold_list_column(df, "missing", "m").columns == df.columns


def test_play_times_are_read_whole(spark):
    texts = ["2026-01-01T10:00:00+02", "2026-01-01T10:00:00+0200", "2026-01-01T10:00:00.5+02:00",
             "2026-01-01T08:00:00Z", "2026-01-01T10:00:00garbage"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(
        C.utc_instant(F.col("t")).cast("string").alias("at")).collect()
    assert [r.at for r in found] == ["2026-01-01 08:00:00"] * 4 + [None]
