"""Test-item passages in documents, against a brute-force search for every window."""

from __future__ import annotations

import random
import re

import pytest

from encore.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    """Word count, covered words and item ids of every document, window by window."""
    windows = {}
    for item, text in items:
        own = words(text)
        size = min(contamination.SPAN, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            windows.setdefault(tuple(own[i:i + size]), set()).add(str(item))
    found = []
    for doc, text in docs:
        own, covered, ids = words(text), set(), set()
        for size in {*map(len, windows)}:
            for i in range(len(own) - size + 1):
                if (hit := windows.get(tuple(own[i:i + size]))):
                    covered.update(range(i, i + size))
                    ids |= hit
        found.append((doc, len(own), len(covered), sorted(ids)))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def made_up():
    """Texts from few words, so that they share passages of every length, and odd ones."""
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choice(["Red", "blue", "ÉTÉ", "7", "日本"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([9, 10, 11, 14, 30, 30, 8, 9])]
    items += [(8, None), (9, ""), (10, "one"), (11, items[4][1])]
    docs = [(i, text(draw.randrange(400))) for i in range(60)]
    docs += [(60 + i, f"{text(5)}, {item[1]}; {text(5)}") for i, item in enumerate(items)]
    docs += [(80, None), (81, " ... "), (82, "x" * 300_000), (83, "a ONE b"), docs[0]]
    return docs, items


def test_equals_brute_force(spark, made_up):
    docs, items = made_up
    found = contamination.find_passages(
        spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id int, text string, size int"),
        spark.createDataFrame(items, "item_id long, text string"))
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect()), key=str)
    assert got == brute(docs, items)
    assert sum(r[2] > 0 for r in got) > 10


def test_a_shuffle_join_gives_the_same(spark, made_up):
    docs, items = made_up
    frames = [spark.createDataFrame(docs, "doc_id int, text string"),
              spark.createDataFrame(items, "item_id long, text string")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = contamination.find_passages(*frames).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got), key=str) == brute(
        docs, items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    some = spark.createDataFrame([(1, "a b c")], "doc_id int, text string")
    items = none.withColumnRenamed("doc_id", "item_id")
    assert contamination.find_passages(none, items).count() == 0
    assert [tuple(r) for r in contamination.find_passages(some, items).collect()] == [
        (1, 3, 0, [], [])]


def test_long_texts_hash_like_short_ones():
    text = "ab cde " * 100_000 + "y" * 300_000 + " ab"
    found = contamination.Words(text)
    assert len(found) == 200_002
    assert len(set(found.hashes.tolist())) == 3
    assert found.hashes[0] == contamination.Words("AB").hashes[0] == found.hashes[-1]
