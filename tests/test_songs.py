"""Charts, discoveries, songs and inferred genres on made-up rows, some against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pages as P

from encore import schemas
from encore.operators.components import smallest_connected
from encore.plans import charts, songs

TRACKS = "track_id string, track_name string, artist_ids array<string>"


def groups(items, links):
    """The set of items that each item is linked with, directly or not."""
    found = {i: {i} for i in items}
    for a, b in links:
        if found[a] is not found[b]:
            found[a] |= found[b]
            for i in found[b]:
                found[i] = found[a]
    return found


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(3)
    links = [(f"c{i:02}", f"c{i + 1:02}") for i in range(40)]
    links += [("hub", f"s{i}") for i in range(60)] + [("x", "x")]
    links += [(f"r{rng.randrange(80)}", f"r{rng.randrange(80)}") for _ in range(50)]
    found = groups({n for link in links for n in link}, links)
    got = {r.node: r.smallest for r in smallest_connected(
        spark.createDataFrame(links * 2, "a string, b string")).collect()}
    assert got == {n: min(g) for n, g in found.items() if n != min(g)}
    assert smallest_connected(spark.createDataFrame([], "a string, b string")).count() == 0


def test_songs_are_joined_by_id_and_by_name(spark):
    rows = [("t3", " Song ", ["A"]), ("t2", "song", ["A", "B"]), ("t2", "Other", ["B"]),
            ("t1", "other", ["B"]), ("t4", "song", ["B"]), ("t5", " ", ["A"]), ("t6", "", ["A"]),
            ("t7", "song", [None, "A"]), ("t8", None, None), ("t9", "Song (Live)", ["A"]),
            (None, "song", ["A"])]
    got = songs.song_versions(spark.createDataFrame(rows * 2, TRACKS)).collect()
    assert {r.track_id: (r.song_id, r.versions) for r in got} == {
        **{t: ("t1", 3) for t in ("t1", "t2", "t3")},
        **{t: (t, 1) for t in ("t4", "t5", "t6", "t7", "t8", "t9")}}
    assert len(got) == 9


def nearest_genres(credits, genres):
    """Genre, distance and supporters of every unknown artist, by a search from each of them."""
    near = {a: {b for c in credits if a in c for b in c} - {a, None}
            for c in credits for a in c if a}
    out = {}
    for artist in near.keys() - genres.keys():
        seen, edge, distance = {artist}, {artist}, 0
        while edge and not edge & genres.keys():
            edge = {b for a in edge for b in near[a]} - seen
            seen |= edge
            distance += 1
        votes = Counter(g for a in edge & genres.keys() for g in genres[a])
        if votes:
            genre = min(votes, key=lambda g: (-votes[g], g))
            out[artist] = (genre, distance, votes[genre])
    return out


def test_genres_come_from_the_nearest_known_artists(spark):
    rng = random.Random(5)
    credits = [[f"a{rng.randrange(60)}" for _ in range(rng.choice([1, 2, 2, 3]))] for _ in range(50)]
    credits += [["u1", "k1"], ["u2", None, "u1"], ["u3", "u2"], ["lonely"], ["k1", "u1"]]
    known = {f"a{i}": [rng.choice("xyz"), rng.choice("xyz")] for i in range(0, 60, 9)} | {
        "k1": ["jazz", "Jazz"]}
    catalog = [(a, g, o) for a, (g, o) in known.items()] + [("u1", None, None), ("u2", "", "")]
    got = songs.infer_artist_genres(
        spark.createDataFrame([("t", "n", c) for c in credits] + [("t", "n", None)], TRACKS),
        spark.createDataFrame(catalog, "artist_id string, artist_genre string, "
                                       "artist_genre_others string")).collect()
    expected = nearest_genres(credits, {a: {*g} for a, g in known.items()})
    assert expected["u3"] == ("Jazz", 3, 1)
    assert {r.artist_id: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)


def test_tracks_of_all_pages(spark):
    track = P.track("t", ["A", None])
    at = {"user_id": "u", "fetched_at": P.T0, "landed_at": P.T0, "page_offset": 0}
    items = spark.createDataFrame([{**at, "playlist_id": "p", "body": {"items": [
        {"track": track}, {"track": None}]}}], schemas.PLAYLIST_ITEM_PAGES)
    got = songs.track_elements(P.played(spark, [("u", P.T0, 0, [(track, "x")])]),
                               P.top_tracks(spark, [("u", P.T0, None, [track])]), items)
    assert Counter(r.track_id for r in got.collect()) == {"t": 3, None: 1}
    assert got.first().artist_ids == ["A", None]


def test_charts_count_weeks_from_monday(spark):
    monday = dt.datetime(2026, 3, 2)
    played = {0: "aaabbc", 1: "bba", 3: "caab"}  # week: tracks played
    rows = [(monday + dt.timedelta(weeks=w, days=6 * (i % 2), hours=i), t)
            for w, ts in played.items() for i, t in enumerate(ts)]
    history = spark.createDataFrame(rows, "played_utc timestamp_ntz, track_id string")
    got = charts.weekly_charts(history, k=2).orderBy("week", "rank").collect()
    assert [((r.week - monday.date()).days // 7, *tuple(r)[1:]) for r in got] == [
        (0, 1, "a", 3, None, 1, 1), (0, 2, "b", 2, None, 2, 1),
        (1, 1, "b", 2, 2, 1, 2), (1, 2, "a", 1, 1, 1, 2),
        (3, 1, "a", 2, None, 1, 3), (3, 2, "b", 1, None, 1, 3)]


def test_discoveries_take_the_version_in_force(spark):
    day = lambda d, h=0: dt.datetime(2026, 3, d, h)
    versions = spark.createDataFrame(
        [("A", day(5), day(9), 10, 100), ("A", day(9), day(9), 1, 1), ("A", day(9), None, None, 300)],
        "artist_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
        "artist_popularity int, artist_followers long")
    plays = spark.createDataFrame(
        [("early", "A", day(1)), ("mid", "A", day(8, 23)), ("mid", "A", day(20)),
         ("late", "A", day(9)), ("late", "B", day(9)), ("late", None, day(9, 1))],
        "user_id string, artist_id string, played_utc timestamp_ntz")
    got = {(r.user_id, r.artist_id): tuple(r)[2:] for r in charts.artist_discoveries(
        plays, versions).collect()}
    assert got == {("early", "A"): (day(1), 1, 10, None, 100, 300),
                   ("mid", "A"): (day(8, 23), 2, 10, None, 100, 300),
                   ("late", "A"): (day(9), 1, None, None, 300, 300),
                   ("late", "B"): (day(9), 1, None, None, None, None)}
