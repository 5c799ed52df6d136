"""Plan shape and invariants: no Python in the hot path, no cartesian products."""

from __future__ import annotations

from contextlib import contextmanager

import pytest

from conftest import rows
from encore.plans import jobs

JOBS = ["ingest_songplays", "ingest_playlist_items", "vw_songplays_genres", "dim_artists",
        "songplay_history", "playlist_top_genres", "quality_report", "artist_attribute_history",
        "unmatched_lookups", "approx_track_listeners"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def _forced_splitting(spark, **more):
    """Shuffle joins only, and every partition above the median counts as skewed."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        **more,
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _read_schemas(df) -> list:
    """The schemas of all file scans in the optimised plan."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    found = [leaves.apply(i) for i in range(leaves.size())]
    return [leaf.requiredSchema() for leaf in found if leaf.nodeName().startswith("Scan parquet")]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian_nodes(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"]:
        assert node not in plan, (name, node)


def test_scan_prunes_and_pushes_filters(spark, data_dir):
    df = jobs.ingest_top_artists(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "PushedFilters" in plan
    assert "ReadSchema" in plan


@pytest.mark.parametrize("name, fields", [
    ("playlist_release_years", "track:struct<id:string,artists:array<struct<id:string>>,"
                               "album:struct<release_date:string>>"),
    ("unmatched_lookups", "track:struct<id:string,artists:array<struct<id:string>>>"),
])
def test_only_the_needed_track_fields_are_read(spark, data_dir, name, fields):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    scans = [s.catalogString() for s in _read_schemas(df)]
    assert any(fields in s for s in scans)
    assert not any("duration_ms" in s for s in scans)


def test_both_enrichment_joins_split_hot_keys(spark, data_dir):
    """Over stored catalogues, a track or artist with very many rows is dealt to many tasks."""
    with _forced_splitting(spark, **{"spark.sql.shuffle.partitions": "64"}):
        feed = jobs.CatalogWarehouse(spark, f"{data_dir}/sf0.1").playlist_items
        feed.collect()
        plan = _plan(feed)
    assert plan.split("== Initial Plan ==")[0].count("SortMergeJoin(skew=true)") >= 2


def test_top_k_is_limited_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.playlist_common_tracks(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["vw_songplays_genres", "songplay_history",
                                  "playlist_release_years"])
def test_results_do_not_depend_on_partition_count(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    before = rows(getattr(jobs, name)(spark, root))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows(getattr(jobs, name)(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert before == after


@pytest.mark.parametrize("name", ["ingest_songplays", "vw_songplays_genres", "check_relationships",
                                  "ingest_playlist_items", "songplay_history"])
def test_results_hold_on_shuffle_joins_with_skew_splitting(spark, data_dir, name):
    """Force the large-data plan: no broadcast, every partition counted as skewed."""
    root = f"{data_dir}/sf0.01"
    expected = rows(getattr(jobs, name)(spark, root))
    with _forced_splitting(spark):
        df = getattr(jobs, name)(spark, root)
        got = rows(df)
        plan = _plan(df)
    assert got == expected
    assert "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("name", ["ingest_songplays", "songplay_history", "daily_listening",
                                  "late_landings", "artist_attribute_history", "genre_trends"])
def test_results_do_not_depend_on_session_time_zone(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    in_utc = rows(getattr(jobs, name)(spark, root))
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = rows(getattr(jobs, name)(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert in_utc == elsewhere


@pytest.mark.parametrize("name", ["vw_songplays_genres", "dim_artists", "playlist_avg_length",
                                  "playlist_top_genres", "songplay_history", "artist_reach",
                                  "artist_attribute_history", "build_artist_catalog",
                                  "top_track_changes", "listening_sessions", "late_landings",
                                  "unmatched_lookups", "genre_trends", "lookup_requests"])
def test_pages_landed_twice_change_nothing(spark, data_dir, name):
    import os

    odd = f"{data_dir}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no sample with repeated pages")
    job = getattr(jobs, name)
    assert rows(job(spark, odd)) == rows(job(spark, f"{data_dir}/sf0.01"))
