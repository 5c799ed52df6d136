"""Publishing, building one model, warehouses from CSV files, and moods, on made-up pages."""

from __future__ import annotations

import glob
import math

import pages as P
import pytest

from conftest import rows
from encore import schemas
from encore.plans import exports, jobs, moods
from encore.plans.warehouse import RESTS_ON, StoredWarehouse, Warehouse, needed_for
from encore.sources.tables import newest_table


def landing(spark, folder, credits=("A",), repeated=False):
    """Pages of one account; ``repeated`` lists a top track twice, which breaks a check."""
    track = P.track("t1", list(credits))
    made = {"played_pages": P.played(spark, [("u1", P.T0, 0, [(track, "2026-03-01T10:00:00Z")])]),
            "top_track_pages": P.top_tracks(
                spark, [("u1", P.T0, None, [track] * (1 + repeated))]),
            "audio_lookups": P.audio_lookups(spark, [(P.T0, ["t1"])]),
            "artist_lookups": P.artist_lookups(spark, [(P.T0, [P.artist("A", ["rock"])])])}
    for name, schema in schemas.LANDED.items():
        made.get(name, spark.createDataFrame([], schema)).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_failed_check_keeps_the_published_version(spark, scratch):
    good, bad = (landing(spark, f"{scratch}/{name}", repeated=name == "bad")
                 for name in ("good", "bad"))
    first = exports.publish(Warehouse(spark, good, resolve="latest"), f"{scratch}/out").collect()
    assert len(first) == 10 and all(r.published and not r.failed_checks for r in first)
    assert len(glob.glob(f"{scratch}/out/*/csv/*")) == 5
    second = exports.publish(Warehouse(spark, bad, resolve="latest"), f"{scratch}/out").collect()
    assert not any(r.published for r in second) and second[0].failed_checks == 1
    assert len(glob.glob(f"{scratch}/out/*/csv/*")) == 5
    assert len(glob.glob(f"{scratch}/out/*/quality_report")) == 2
    other = StoredWarehouse(spark.newSession(), f"{scratch}/out")
    other.register()
    assert other.spark.sql("SELECT * FROM fct_top_tracks").count() == 1
    assert spark.sql("SELECT * FROM vw_top_track_genres").first().artist_genre == "rock"


def test_one_model_and_only_what_it_needs(spark, scratch):
    root = landing(spark, f"{scratch}/in")
    for name in ("dim_albums", "audio_catalog"):
        spark.range(3).createOrReplaceTempView(name)
    built = {r.table_name: (r.stored_as, r.row_count) for r in jobs.build_model(spark, root).collect()}
    assert len(built) == 9 and built["vw_songplays_genres"] == ("view", 1)
    assert built["dim_artists"] == ("table", 1)
    assert spark.table("dim_albums").count() == spark.table("audio_catalog").count() == 3
    assert newest_table(spark.newSession(), root, "fct_songplays").count() == 1
    assert [n for n, _ in needed_for("stg_top_artists")] == ["ingest_top_artists", "stg_top_artists"]
    with pytest.raises(ValueError):
        needed_for("ingest_songplays")


def test_csv_files_give_the_same_warehouse(spark, data_dir, scratch):
    source = jobs.KeptWarehouse(spark, f"{data_dir}/sf0.001")
    exports.export_feeds(source, scratch)
    got = rows(exports.warehouse_from_csv(spark, scratch))
    straight = exports.FeedWarehouse(spark, f"{scratch}/straight", {
        feed: getattr(source, feed).replace("", None) for feed in exports.EXPORTED_FEEDS.values()})
    assert got == rows(straight.counts())
    assert {r[0] for r in got} == {*exports.EXPORTED_FEEDS, *RESTS_ON}


def catalog(spark, points):
    """Tracks with ``points`` as their first two measures and 1 as the others."""
    names = [f"track_{m}" for m in moods.MEASURES]
    return spark.createDataFrame([(f"t{i}", *p, *[1.0] * 6) for i, p in enumerate(points)],
                                 "track_id string, " + ", ".join(f"{n} double" for n in names))


def test_moods_are_the_groups_that_lie_together(spark):
    groups = [(x + i / 99, y + j / 99) for x, y in ((0, 0), (9, 0), (0, 9)) for i in range(5)
              for j in range(5)]
    tracks = catalog(spark, groups + [(None, 1.0), (math.nan, 1.0), (math.inf, 1.0)])
    found = {r.track_id: r for r in moods.track_moods(tracks, k=3).collect()}
    assert len(found) == 75
    assert [len({found[f"t{i}"].mood for i in range(g, g + 25)}) for g in (0, 25, 50)] == [1] * 3
    assert {r.mood for r in found.values()} == {0, 1, 2}
    assert found["t12"].distance == pytest.approx(0, abs=1e-9)


def test_few_tracks_have_moods_of_their_own(spark):
    found = moods.track_moods(catalog(spark, [(1.0, 2.0), (1.0, 2.0), (3.0, 2.0)]), k=3).collect()
    assert sorted((r.track_id, r.mood, r.distance) for r in found) == [
        ("t0", 0, 0.0), ("t1", 0, 0.0), ("t2", 1, 0.0)]
    assert moods.track_moods(catalog(spark, []).limit(0), k=3).count() == 0
