"""Stores that grow with what lands: pages by fetch day, plays and artist versions."""

from __future__ import annotations

import datetime as dt
import glob

import pages as P

from conftest import rows
from encore import schemas
from encore.plans import catalogs, history
from encore.plans.versions import ArtistHistoryStore
from encore.sources.compacted import CompactedLanding, compact_landing
from encore.streaming.plays import PlayHistoryStore

DAYS = [P.T0 + dt.timedelta(days=i) for i in range(3)]


def plays(spark, *pages):
    """Pages of one play each; ``pages`` are pairs of a run's day and an offset."""
    return P.played(spark, [("u", DAYS[d], o, [(P.track(f"t{d}{o}", ["A"]),
                                               f"2026-03-0{d + 1}T10:0{o or 0}:00Z")])
                            for d, o in pages])


def test_compacting_adds_only_days_that_have_grown(spark, scratch):
    first = plays(spark, (0, 0), (0, 0), (1, None), (1, 5))
    days = compact_landing(spark, scratch, {"played_pages": first})
    assert sorted(tuple(r)[1:] for r in days.collect()) == [
        (DAYS[0].date(), 2, 1), (DAYS[1].date(), 2, 2)]
    compact_landing(spark, scratch, {"played_pages": first})
    assert len(glob.glob(f"{scratch}/played_pages/*")) == 1
    late = first.union(plays(spark, (1, 7), (2, 0)))
    days = compact_landing(spark, scratch, {"played_pages": late})
    assert sorted(tuple(r)[1:] for r in days.collect()) == [
        (DAYS[0].date(), 2, 1), (DAYS[1].date(), 3, 3), (DAYS[2].date(), 1, 1)]
    store = CompactedLanding(spark.newSession(), scratch)
    assert rows(store.read("played_pages", schemas.PLAYED_PAGES)) == rows(late.distinct())
    one = store.read("played_pages", schemas.PLAYED_PAGES, [DAYS[0].date()])
    assert one.count() == 1 and all("fetched_on=2026-03-01" in f for f in one.inputFiles())
    assert store.read("audio_lookups", schemas.AUDIO_LOOKUPS).count() == 0


def test_stored_plays_take_each_page_once(spark, scratch):
    store = PlayHistoryStore(spark, f"{scratch}/plays")
    pages = plays(spark, (0, None), (2, 0))
    store.add_new(pages)
    store.add_new(pages.union(pages))
    logged = spark.read.parquet(store.path).count()
    assert logged == 2
    late = pages.union(plays(spark, (1, 0), (0, 3)))
    store.add_new(late)
    assert spark.read.parquet(store.path).count() == 4
    assert rows(store.history()) == rows(history.songplay_history(late))


def test_stored_artist_versions_take_each_lookup_once(spark, scratch):
    store = ArtistHistoryStore(spark, scratch)
    lookups = [(DAYS[i], [P.artist("A", ["rock"], popularity=i)]) for i in range(3)]
    some = P.artist_lookups(spark, [lookups[0], lookups[2]])
    store.add_new(some)
    store.add_new(some)
    assert spark.read.parquet(scratch).count() == 2
    store.add_new(P.artist_lookups(spark, lookups))
    assert rows(store.read()) == rows(catalogs.artist_attribute_history(
        P.artist_lookups(spark, lookups)))
