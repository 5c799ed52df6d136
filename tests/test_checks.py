"""Each check counts planted defects the declared way."""

from __future__ import annotations

from encore.plans import quality


def test_not_null_and_unique_count_values(spark):
    df = spark.createDataFrame([("u", "x"), ("u", "x"), ("u", "x"), ("u", None), ("u", None)],
                               "user_id string, k string")
    tables = {"t": df}
    assert quality.check_not_null(tables, [("t", "k")]).collect()[0]["failures"] == 2
    assert quality.check_unique(tables, [("t", "k")]).collect()[0]["failures"] == 1


def test_unique_is_per_account_outside_dimensions(spark):
    df = spark.createDataFrame([("u1", "x"), ("u2", "x")], "user_id string, k string")
    tables = {"fact": df, "dim": df}
    assert quality.check_unique(tables, [("fact", "k")]).collect()[0]["failures"] == 0
    assert quality.check_unique(tables, [("dim", "k")], shared={"dim"}).collect()[0][
        "failures"] == 1


def test_relationships_count_child_rows(spark):
    child = spark.createDataFrame([("x",), ("y",), ("y",), (None,)], "k string")
    parent = spark.createDataFrame([("x",), ("x",)], "k string")
    got = quality.check_relationships({"c": child, "p": parent}, [("c", "k", "p")])
    assert got.collect()[0]["failures"] == 2


def test_expression_null_passes(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "r int")
    got = quality.check_expression({"t": df}, [("t", "r", "r >= 1")])
    assert got.collect()[0]["failures"] == 1


def test_case_and_spaces_matter_for_unique(spark):
    df = spark.createDataFrame([("u", "Rock"), ("u", "rock"), ("u", "rock ")],
                               "user_id string, k string")
    assert quality.check_unique({"t": df}, [("t", "k")]).collect()[0]["failures"] == 0
