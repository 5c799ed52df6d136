"""Draws, slots, long texts and labelled spans against brute force. All texts are made up."""

from __future__ import annotations

import hashlib
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import licenses, mixing, secrets, sharding


def test_permutations_have_an_inverse():
    size = np.repeat([1, 2, 7, 64, 1000], 50)
    index, key = np.arange(250) % size, mixing.cycle_key(size, np.arange(250), 3)
    there = mixing.permuted(index, size, key)
    assert (there < size).all()
    assert (mixing.permuted(there, size, key, back=True) == index).all()


def test_slots_hold_exactly_the_words_of_the_goal():
    rng = np.random.default_rng(1)
    sizes = np.append(rng.integers(1, 400, 300), 0)
    goals = (sizes * rng.random(301) * 3).astype(np.int64)
    slots, last = mixing.fill(sizes, goals, 16, seed=4)
    for i, (size, goal) in enumerate(zip(sizes, goals)):
        blocks, taken = -(-size // 16), 0
        for turn in range(slots[i]):
            key = mixing.cycle_key(np.array([i]), np.array([turn // blocks]), 4)
            block = mixing.permuted(np.array([turn % blocks]), np.array([blocks]), key)[0]
            words = min(16, size - block * 16)
            taken += min(words, last[i]) if turn == slots[i] - 1 else words
        assert taken == goal


def test_shards_draw_their_counts_at_random_and_hold_every_slot_once():
    totals = np.array([0, 1, 50, 6400])
    spans = [mixing.draw_counts(totals, shard, 64, seed=2) for shard in range(64)]
    assert (spans[0][0] == 0).all() and (spans[-1][1] == totals).all()
    assert all((a[1] == b[0]).all() for a, b in zip(spans, spans[1:]))
    counts = np.array([until - since for since, until in spans])[:, 3]
    # Multinomial counts of mean 100 have a variance of about 98.
    assert 50 < counts.var() < 170


def test_small_sources_take_part_of_a_block(spark):
    docs = spark.createDataFrame([(i, s, "word " * 100) for i, s in enumerate("abc")],
                                 "doc_id long, source string, text string")
    rows = mixing.Mix(docs, lambda names: [5.0, 2.0, 1.0]).taken().orderBy("doc_id").collect()
    assert [r.target for r in rows] == [187.5, 75.0, 37.5]
    assert [r.taken for r in rows] == [188, 75, 37]


def test_growing_again_and_again_moves_rows_only_into_the_new_shard(spark):
    tree = sharding.grid(8)
    keys = spark.range(3000).select(F.col("id").cast("string").alias("key"))
    for new in range(8, 12):
        grown = sharding.grow(tree)
        moved = keys.select(sharding.descend(F.col("key"), tree).alias("old"), sharding.descend(
            F.col("key"), grown).alias("new")).where("old <> new").groupBy("new").count().collect()
        assert [r.new for r in moved] == [new] and moved[0]["count"] > 3000 / (new + 1) / 2
        tree = grown


def test_licenses_in_a_text_of_200_000_words(spark):
    text = "some words of a text " * 40_000 + "under the MIT License"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    started = time.monotonic()
    [row] = licenses.find_licenses(docs).collect()
    assert (row.n_words, [(s.label, s.first) for s in row.spans]) == (200_004, [("mit", 200_002)])
    assert time.monotonic() - started < 60  # the square of the length would take minutes


def test_headers_and_identifiers_of_common_licenses(spark):
    header = ("under the terms of the GNU General Public License as published by the Free Software "
              "Foundation, either version {} of the License, or (at your option) any later version.")
    isc = next(t.text for t in licenses.NOTICES if t.label == "isc")
    texts = [header.format(3), header.format(2), isc.capitalize(), "SPDX-License-Identifier: MIT",
             "SPDX-License-Identifier: GPL-3.0-or-later", "SPDX-License-Identifier: GPL-2.0-only",
             "Creative Commons Attribution-ShareAlike 4.0 International License",
             isc[:isc.index(" provided")]]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [s.label for s in r.spans] for r in licenses.find_licenses(docs).collect()}
    assert found == {0: ["gpl", "gpl-3.0"], 1: ["gpl"], 2: ["isc"], 3: ["mit"], 4: ["gpl-3.0"],
                     5: [], 6: ["cc-by-sa"], 7: []}


def brute_labelled(text):
    """Labelled spans by plain search, one place after the other."""
    def runs(allowed):
        return [(m.start(), m.end()) for m in re.finditer(f"[{allowed}]+", text)]
    out = [("hex", a, b) for a, b in runs("0-9a-f") if b - a >= 24]
    at = 0
    while (at := text.find("AKIA", at)) >= 0:
        end = at + 4
        while end < len(text) and re.match("[A-Z0-9]", text[end]):
            end += 1
        if end - at >= 20:
            out.append(("access", at, end))
        at = end
    return sorted(out)


def test_labelled_spans_and_candidates_of_a_long_checksum_list():
    digest = lambda i: hashlib.md5(str(i).encode()).hexdigest()
    lines = [f"{digest(i)} file{i}.txt AKIA{digest(-i).upper()}" for i in range(50_000)]
    text = "\n".join(lines)
    started = time.monotonic()
    spans = secrets.labelled_spans(text)
    others = [*secrets.other_candidates(text, spans)]
    assert time.monotonic() - started < 20
    assert sorted(s[:3] for s in spans) == brute_labelled(text)
    assert [o[3] for o in others] == [f"file{i}" for i in range(10, 50_000)]


@pytest.mark.parametrize("text, found", [
    ("a Xy9kQ2 b", ["Xy9kQ2"]), ("plain Words AND well-known 123456", []), ("camelCase", ["camelCase"]),
    ("password = hunter22x", []), ("x=1 token: abcdef123 zz9zz9", ["zz9zz9"])])
def test_short_strings_are_candidates_too(text, found):
    assert [c[3] for c in secrets.other_candidates(text, secrets.labelled_spans(text))] == found


def test_assignments_are_labelled_from_the_name_to_the_value():
    text = "API-KEY=abcdef; apikey: 'abcde' Password\" = \"s3cret/x\" token=abc token=abcdef"
    spans = [s for s in secrets.labelled_spans(text) if s[0] == "assign"]
    assert [text[s:e] for _, s, e, _ in spans] == ["Password\" = \"s3cret/x", "token=abcdef"]
