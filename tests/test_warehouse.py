"""The end-to-end build: stored tables, registered views, checks and reruns."""

from __future__ import annotations

import glob
import os

import pages as P
import pytest

from conftest import rows
from encore import schemas
from encore.plans import jobs
from encore.plans.warehouse import BUILD_ORDER, QualityCheckFailed, Warehouse, stored
from encore.sources import csv as csv_io


def test_refresh_twice_gives_the_same_tables(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    first = rows(Warehouse(spark, root).refresh(scratch))
    assert {r[0] for r in first} == {n for n, _ in BUILD_ORDER}
    genres_sql = rows(spark.sql("SELECT * FROM vw_songplays_genres"))
    assert genres_sql == rows(jobs.vw_songplays_genres(spark, root))
    second = rows(Warehouse(spark, root).refresh(scratch))
    assert first == second
    report = stored(spark, scratch, "quality_report")
    assert report.count() == 31
    assert rows(stored(spark, scratch, "dim_albums")) == rows(jobs.dim_albums(spark, root))


def test_failing_check_leaves_a_report_and_no_export(spark, data_dir, scratch):
    from encore.plans.exports import build_and_export

    with pytest.raises(QualityCheckFailed):
        build_and_export(Warehouse(spark, f"{data_dir}/sf0.01"), f"{scratch}/built",
                         f"{scratch}/csv")
    assert not os.path.exists(f"{scratch}/csv")
    [report] = glob.glob(f"{scratch}/built/build-*/quality_report")
    assert spark.read.parquet(report).where("NOT passed").count() > 0


def test_build_and_export_writes_the_feeds_when_checks_pass(spark, scratch):
    from encore.plans.exports import build_and_export

    root = f"{scratch}/landing"
    P.played(spark, [("u1", P.T0, 0, [(P.track("t1", ["A"]), "2026-03-01T10:00:00Z")])]) \
        .write.parquet(f"{root}/played_pages.parquet")
    P.audio_lookups(spark, [(P.T0, ["t1"])]).write.parquet(f"{root}/audio_lookups.parquet")
    P.artist_lookups(spark, [(P.T0, [P.artist("A", ["rock"])])]).write.parquet(
        f"{root}/artist_lookups.parquet")
    for table in ["top_track_pages", "top_artist_pages", "playlist_pages", "playlist_item_pages"]:
        spark.createDataFrame([], schemas.LANDED[table]).write.parquet(f"{root}/{table}.parquet")
    back = build_and_export(Warehouse(spark, root), f"{scratch}/built", f"{scratch}/csv")
    assert [(r.user_id, r.track_id, r.artist_genre) for r in back.collect()] == [
        ("u1", "t1", "rock")]


def test_csv_export_round_trip(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    back = jobs.csv_export(spark, root, scratch)
    feed = jobs.ingest_songplays(spark, root)
    empty_to_null = feed.replace("", None)
    assert rows(back) == rows(empty_to_null)
    tops = csv_io.load_feed_csv(spark, f"{scratch}/current_user_top_artists", "top_artists")
    assert rows(tops) == rows(jobs.ingest_top_artists(spark, root).replace("", None))


def test_csv_load_reads_the_original_layout(spark, scratch):
    # Made-up single-account file in the original layout: raw artists column,
    # True/False booleans, a year written 2019.0 and empty fields.
    text = (
        "track_rank,track_id,track_name,artists,track_duration,track_is_explicit,"
        "track_popularity,album_id,album_name,album_release_year,album_type\n"
        "1,t1,\"Song, with comma\",\"[{'id': 'a1'}]\",3.5,True,40,al1,Album,2019.0,album\n"
        "2,t2,,[],,False,,al2,\"multi\nline\",,single\n")
    folder = f"{scratch}/original/top"
    import os
    os.makedirs(folder)
    with open(f"{folder}/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write(text)
    df = csv_io.load_feed_csv(spark, folder, "top_tracks", user_id="u9",
                              fetched_at="2026-01-01 00:00:00")
    got = sorted(df.select("user_id", "track_rank", "track_name", "track_is_explicit",
                           "album_release_year", "album_name", "track_duration").collect())
    assert [tuple(r) for r in got] == [
        ("u9", 1, "Song, with comma", True, 2019, "Album", 3.5),
        ("u9", 2, None, False, None, "multi\nline", None)]


def test_latest_resolution_gives_one_row_per_id(spark, data_dir):
    from pyspark.sql import functions as F

    w = Warehouse(spark, f"{data_dir}/sf0.001", resolve="latest")
    for dim, key in [("dim_tracks", "track_id"), ("dim_artists", "artist_id"),
                     ("dim_albums", "album_id")]:
        df = getattr(w, dim)
        assert df.groupBy(key).count().where(F.col("count") > 1).count() == 0
    report = {(r.table_name, r.column_name, r.check_name): r.failures
              for r in w.quality_report().collect()}
    assert report[("dim_artists", "artist_id", "unique")] == 0


def test_answers_over_a_stored_build(spark, data_dir, scratch):
    from encore.plans import insights
    from encore.plans.warehouse import StoredWarehouse

    root = f"{data_dir}/sf0.001"
    Warehouse(spark, root).refresh(scratch)
    stored_w = StoredWarehouse(spark, scratch)
    assert "Scan parquet" in stored_w.playlist_items._jdf.queryExecution().executedPlan() \
        .toString()
    assert rows(insights.playlist_top_genres(stored_w.playlist_items)) == rows(
        jobs.playlist_top_genres(spark, root))
    assert rows(stored_w.vw_songplays_genres) == rows(jobs.vw_songplays_genres(spark, root))
