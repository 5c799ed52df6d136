"""Neighbours, recommendations, playlist histories and reviews on hand-worked made-up cases."""

from __future__ import annotations

import datetime as dt
import re

import pages as P
import pytest

from encore import schemas
from encore.plans import history, jobs, playlists, reviews

RUNS = [P.T0 + dt.timedelta(days=i) for i in range(6)]


def entries(spark, held):
    """``held``: playlist id to a text of one-letter track ids."""
    return spark.createDataFrame([("u", p, t) for p, ts in held.items() for t in ts],
                                 "user_id string, playlist_id string, track_id string")


@pytest.mark.parametrize("block", [1, 2, 500])
def test_neighbours_share_at_least_two_playlists(spark, monkeypatch, block):
    monkeypatch.setattr(playlists, "BLOCK", block)
    held = entries(spark, {"p1": "abcaa", "p2": "abc", "p3": "abd", "p4": "dB"})
    found = [tuple(r) for r in playlists.track_neighbours(held, k=1).orderBy("track_id").collect()]
    assert found == [("a", 1, "b", 3, 1.0), ("b", 1, "a", 3, 1.0), ("c", 1, "a", 2, 0.816497)]
    assert playlists.track_neighbours(held).count() == 6


def test_pairs_are_counted_by_numbers_of_their_tracks(spark, monkeypatch):
    monkeypatch.setattr(playlists, "BUCKETS", 3, raising=False)
    names = [f"t{i:02}" for i in range(20)]
    held = spark.createDataFrame([("u", p, t) for p in ("p1", "p2") for t in names],
                                 "user_id string, playlist_id string, track_id string")
    found = playlists.track_neighbours(held)
    assert {(r.track_id, r.neighbour_id, r.together) for r in found.collect()} == {
        (a, b, 2) for a in names for b in names if a != b}
    # Long ids would make every counted pair several times as large.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    counted = re.findall(r"Aggregate \[([^\]]*)\]", plan)
    assert counted and not any("neighbour_id#" in keys for keys in counted)


def test_recommendations_leave_out_what_is_known(spark):
    near = spark.createDataFrame(
        [("a", "x", 0.5), ("b", "x", 0.25), ("a", "y", 0.75), ("a", "b", 1.0), ("b", "own", 1.0)],
        "track_id string, neighbour_id string, similarity double")
    plays = spark.createDataFrame([("u", "a"), ("u", "a"), ("u", "b"), ("v", "zz")],
                                  "user_id string, track_id string")
    own = spark.createDataFrame([("u", "own"), ("v", "x")], "user_id string, track_id string")
    found = playlists.recommended_tracks(plays, own, near).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [("u", 1, "x", 0.75, 2), ("u", 2, "y", 0.75, 1)]


def test_recommendations_merge_the_plays_once(spark, data_dir):
    found = jobs.recommended_tracks(spark, f"{data_dir}/sf0.001")
    assert not any("played_pages" in file for file in found.inputFiles())


def playlist_rows(spark, listed, held):
    """Landed pages: playlists listed by run number, and tracks by run number and playlist."""
    envelope = lambda run: {"user_id": "u", "fetched_at": RUNS[run], "landed_at": RUNS[-1],
                            "page_offset": 0}
    return (spark.createDataFrame(
        [{**envelope(run), "body": {"items": [{"id": p} for p in ids]}}
         for run, ids in listed.items()], schemas.PLAYLIST_PAGES), spark.createDataFrame(
        [{**envelope(run), "playlist_id": p, "body": {"items": [
            {"track": P.track(t, ["A"]) if t != "-" else None} for t in ts]}}
         for (run, p), ts in held.items()], schemas.PLAYLIST_ITEM_PAGES))


def test_playlist_history_over_skipped_and_missing_runs(spark):
    listing, items = playlist_rows(
        spark, {0: ["p"], 1: ["p"], 2: ["p", None], 3: ["q"], 4: ["p", "q"], 5: ["p", "q"]},
        # Run 1 lists p without its entries and is skipped; run 3 doesn't list it at all.
        {(0, "p"): "ab", (2, "p"): "aa-", (3, "p"): "a", (4, "p"): "a", (5, "p"): "b",
         (3, "q"): "c", (5, "q"): "c"})
    found = playlists.playlist_track_history(listing.union(listing), items.union(items))
    number = {at: i for i, at in enumerate(RUNS)} | {None: None}
    got = sorted((r.playlist_id, r.track_id, number[r.valid_from], number[r.valid_to])
                 for r in found.collect())
    assert got == [("p", "a", 0, 3), ("p", "a", 4, 5), ("p", "b", 0, 2), ("p", "b", 5, None),
                   ("q", "c", 3, None)]


def test_gaps_need_a_full_response_and_a_known_play(spark):
    at = lambda day, n: [(P.track("t", ["A"]) if i else None, f"2026-03-{day:02}T10:{i:02}:00Z")
                         for i in range(n)]
    day = [dt.datetime(2026, 3, d, 12) for d in range(1, 9)]
    pages = [("u", day[0], 0, at(1, 50)), ("u", day[2], 0, at(3, 49)), ("u", day[4], 0, at(5, 50)),
             ("u", day[4], 0, at(5, 50)), ("u", day[5], 0, at(2, 50)), ("u", day[7], 0, at(8, 50)),
             ("v", day[7], 0, at(8, 50))]
    found = [(r.fetched_at.day, r.known_until.day, r.resumed_at.day, round(r.gap_hours, 3))
             for r in reviews.missed_play_gaps(P.played(spark, pages)).collect()]
    assert sorted(found) == [(5, 3, 5, 47.2), (8, 5, 8, 71.183)]


def test_year_counts_streaks_and_breaks_ties(spark):
    times = ["2025-12-31T23:59:59Z", "2026-01-01T00:30:00+01:00", "2026-01-01T10:00:00Z",
             "2026-01-02T10:00:00Z", "2026-01-04T10:00:00Z", "2026-01-05T01:00:00Z"]
    tracks = [P.track("t9", ["Z"]), P.track("t9", ["Z"]), P.track("t2", ["B"]),
              P.track("t1", ["A"]), P.track("t1", ["B"]), P.track("t2", ["A"])]
    plays = history.songplay_history(P.played(spark, [("u", P.T0, 0, [*zip(tracks, times)])]))
    catalog = spark.createDataFrame(
        [("A", "pop", "rock, pop"), ("B", "rock", None)],
        "artist_id string, artist_genre string, artist_genre_others string")
    [row] = reviews.year_in_review(plays, catalog).collect()
    assert tuple(row) == ("u", 4, 14.0, 2, 2, "t1", "A", "pop", 4, 2)
    assert reviews.year_in_review(plays, catalog, 2024).count() == 0
