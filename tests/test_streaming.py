"""The streamed play history equals the batch history, across stops and replays."""

from __future__ import annotations

import os
import random
import time

import pages as P
from conftest import duck, rows
from encore import schemas
from encore.plans import catalogs, history
from encore.streaming import plays


def _landing_in_pieces(spark, src_root, dest_root, pieces, seed):
    """Copy ``played_pages`` into ``pieces`` files in random row order (late pages mixed in)."""
    pages = spark.read.schema(schemas.PLAYED_PAGES).parquet(f"{src_root}/played_pages.parquet")
    rows_ = pages.collect()
    random.Random(seed).shuffle(rows_)
    folder = f"{dest_root}/played_pages.parquet"
    for i in range(pieces):
        chunk = rows_[i::pieces]
        spark.createDataFrame(chunk, schemas.PLAYED_PAGES).coalesce(1).write.mode(
            "append").parquet(folder)
    return folder


def test_stream_in_batches_with_restart_equals_batch_history(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001"
    _landing_in_pieces(spark, src, scratch, pieces=4, seed=7)
    state = f"{scratch}/state"
    expected = rows(history.songplay_history(
        spark.read.schema(schemas.PLAYED_PAGES).parquet(f"{src}/played_pages.parquet")))

    query, store = plays.stream_plays(spark, scratch, state, files_per_batch=1)
    query.awaitTermination()
    assert rows(store.history()) == expected

    # A second run over the same landing resumes from the checkpoint and adds nothing.
    query, store = plays.stream_plays(spark, scratch, state, files_per_batch=1)
    query.awaitTermination()
    assert rows(store.history()) == expected

    con = duck(src)
    counts = plays.genre_counts(store.artist_plays(), catalogs.artist_catalog(
        spark.read.schema(schemas.ARTIST_LOOKUPS).parquet(f"{src}/artist_lookups.parquet")))
    assert rows(counts) == rows(spark.createDataFrame(
        con.sql(plays.STREAM_GENRE_COUNTS_SQL).df()))


def test_repeated_batches_and_compaction_change_nothing(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001"
    pages = spark.read.schema(schemas.PLAYED_PAGES).parquet(f"{src}/played_pages.parquet")
    store = plays.PlayHistoryStore(spark, f"{scratch}/plays")
    store.upsert(pages)
    first_history, first_counts = rows(store.history()), rows(store.artist_plays())
    store.upsert(pages)   # the same pages again, as after a stop before the commit
    assert rows(store.history()) == first_history
    assert rows(store.artist_plays()) == first_counts
    assert first_history == rows(history.songplay_history(pages))
    smaller = store.compacted(f"{scratch}/compacted")
    assert rows(smaller.history()) == first_history
    assert spark.read.parquet(smaller.path).count() == sum(first_history.values())


def test_a_batch_writes_no_more_than_it_brings(spark, data_dir, scratch):
    pages = spark.read.schema(schemas.PLAYED_PAGES).parquet(
        f"{data_dir}/sf0.001/played_pages.parquet")
    store = plays.PlayHistoryStore(spark, f"{scratch}/plays")
    store.upsert(pages)
    before = spark.read.parquet(store.path).count()
    store.upsert(P.played(
        spark, [("u1", P.T0, 0, [(P.track("t1", ["A"]), "2026-03-01T10:00:00Z")])]))
    assert spark.read.parquet(store.path).count() == before + 1


def test_a_file_older_than_those_already_read_is_still_merged(spark, scratch):
    folder = f"{scratch}/played_pages.parquet"
    play = lambda user: (user, P.T0, 0, [(P.track("t1", ["A"]), "2026-03-01T10:00:00Z")])
    P.played(spark, [play("u1")]).coalesce(1).write.parquet(folder)
    query, _ = plays.stream_plays(spark, scratch, f"{scratch}/state")
    query.awaitTermination()
    known = set(os.listdir(folder))
    P.played(spark, [play("u2")]).coalesce(1).write.mode("append").parquet(folder)
    for name in set(os.listdir(folder)) - known:
        os.utime(f"{folder}/{name}", (time.time() - 10 * 86_400,) * 2)
    query, store = plays.stream_plays(spark, scratch, f"{scratch}/state")
    query.awaitTermination()
    assert {r.user_id for r in store.history().collect()} == {"u1", "u2"}


def test_repeating_an_old_artist_update_keeps_later_ones(spark, scratch):
    from encore.plans.versions import ArtistHistoryStore

    lookup = lambda name: P.artist_lookups(spark, [(P.T0, [P.artist(name, ["rock"])])])
    store = ArtistHistoryStore(spark, f"{scratch}/artists")
    for name in ["A", "B", "A"]:
        store.update(lookup(name))
    assert {r.artist_id for r in store.read().collect()} == {"A", "B"}
