"""Page validation and quarantine on made-up landed pages."""

from __future__ import annotations

import datetime as dt

import pages as P
from encore import schemas
from encore.plans import operations


def test_quarantine_reasons(spark):
    later = P.T0 + dt.timedelta(hours=1)
    good = ("u1", P.T0, 0, [(P.track("t1", ["A"]), "2026-03-01T10:00:00Z")])
    plays = P.played(spark, [
        good, good,                                                   # landed twice
        ("u2", P.T0, -5, [(P.track("t2", ["A"]), "not a time")]),    # bad offset and time
    ])
    plays = plays.withColumn(
        "landed_at",
        plays.landed_at - (plays.user_id == "u2").cast("int") * dt.timedelta(hours=2))
    tops = P.top_artists(spark, [("u1", later, "forever", [P.artist("A", ["rock"])])])
    report = operations.quarantine_report({"played_pages": plays, "top_artist_pages": tops})
    got = {(r.table_name, r.user_id, tuple(sorted(r.problems)), r.copies)
           for r in report.collect()}
    assert got == {
        ("played_pages", "u1", ("duplicate_copy",), 2),
        ("played_pages", "u2", ("landed_before_fetch", "negative_page_offset",
                                "unparseable_played_at"), 1),
        ("top_artist_pages", "u1", ("unknown_time_range",), 1),
    }


def test_unlisted_playlist_entries_are_quarantined(spark):
    listing = spark.createDataFrame(
        [{"user_id": "u1", "fetched_at": P.T0, "landed_at": P.T0, "page_offset": 0,
          "body": {"items": [{"id": "p1", "name": "mix", "tracks": {"total": 1},
                              "public": True, "collaborative": False}]}}],
        schemas.PLAYLIST_PAGES)
    entries = spark.createDataFrame(
        [{"user_id": "u1", "fetched_at": P.T0, "landed_at": P.T0, "page_offset": 0,
          "playlist_id": pid, "body": {"items": [{"track": P.track("t1", ["A"]),
                                                   "added_at": None}]}}
         for pid in ["p1", "p2"]], schemas.PLAYLIST_ITEM_PAGES)
    report = operations.quarantine_report({"playlist_pages": listing,
                                           "playlist_item_pages": entries})
    assert [(r.playlist_id, list(r.problems)) for r in report.collect()] == [
        ("p2", ["unlisted_playlist"])]


def test_late_landings_counts_distinct_pages(spark):
    good = ("u1", P.T0, 0, [])
    plays = P.played(spark, [good, good, ("u2", P.T0, 0, [])])
    plays = plays.withColumn(
        "landed_at", (plays.user_id == "u2").cast("int") * dt.timedelta(days=3) + plays.landed_at)
    row = operations.late_landings({"played_pages": plays}).collect()[0]
    assert (row.pages, row.late_pages, row.max_delay_hours) == (2, 1, 72.0)


def test_validated_warehouse_leaves_out_quarantined_pages(spark, scratch):
    from encore.plans.warehouse import Warehouse

    plays = P.played(spark, [
        ("u1", P.T0, 0, [(P.track("t1", ["A"]), "2026-03-01T10:00:00Z")]),
        ("u2", P.T0, -1, [(P.track("t2", ["A"]), "2026-03-01T10:00:00Z")]),  # bad offset
    ])
    plays.write.parquet(f"{scratch}/played_pages.parquet")
    P.audio_lookups(spark, [(P.T0, ["t1"])]).write.parquet(f"{scratch}/audio_lookups.parquet")
    P.artist_lookups(spark, [(P.T0, [P.artist("A", ["rock"])])]).write.parquet(
        f"{scratch}/artist_lookups.parquet")
    plain = {r.user_id for r in Warehouse(spark, scratch).songplays.collect()}
    checked = {r.user_id for r in Warehouse(spark, scratch, validate=True).songplays.collect()}
    assert (plain, checked) == ({"u1", "u2"}, {"u1"})


def test_validation_keeps_large_pages_and_good_plays_beside_a_bad_time(spark, scratch):
    from encore.plans.warehouse import Warehouse

    many = [(P.track(f"t{i}", ["A"]), f"2026-03-01T10:{i:02}:00Z") for i in range(51)]
    P.played(spark, [
        ("u1", P.T0, 0, many),
        ("u2", P.T0, 0, [(P.track("t1", ["A"]), "not a time"),
                         (P.track("t2", ["A"]), "2026-03-01T10:00:00Z")]),
    ]).write.parquet(f"{scratch}/played_pages.parquet")
    P.audio_lookups(spark, [(P.T0, ["t1"])]).write.parquet(f"{scratch}/audio_lookups.parquet")
    P.artist_lookups(spark, [(P.T0, [P.artist("A", ["rock"])])]).write.parquet(
        f"{scratch}/artist_lookups.parquet")
    plays = Warehouse(spark, scratch, validate=True).songplays.collect()
    assert sum(r.user_id == "u1" for r in plays) == 51
    assert sorted(r.track_played_at is None for r in plays if r.user_id == "u2") == [False, True]
