"""Token alignment against plain sets of token ends. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from encore.llm import alignment, queries

TEXTS = ["The quick brown fox.", "The quick brown fox.", None, "", " ", "a  b\n\nc", "Grüße, 日本語!",
         "<|endoftext|> </s>", "1234567890 zzzzzzzzzzz", "many words in a row " * 400, "퟿﻿é"]


@pytest.fixture(scope="module")
def paths():
    return [queries.vocabulary_path(f) for f in (queries.BYTE_LEVEL, queries.PIECES)]


def brute(texts, a, b):
    groups = []
    for text in texts:
        found, ids = [], alignment.encode_both(text, a, b)
        ends = [[sum(map(len, map(e.bytes.__getitem__, side[:i + 1]))) for i in range(len(side))]
                for e, side in zip((a, b), ids)]
        at = [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            new = [e.index(end) + 1 for e in ends]
            found.append([side[i:j] for side, i, j in zip(ids, at, new)])
            at = new
        groups.append(found)
    linked = [Counter((x, y) for one, two in g for x in one for y in two) for g in groups]
    counts = Counter(pair for pairs in linked for pair in pairs)
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    text = lambda g: ";".join("|".join(",".join(map(str, side)) for side in pair) for pair in g)
    return [(sum(len(one) for one, _ in g), sum(len(two) for _, two in g), len(g), pairs.total(),
             sum(n for p, n in pairs.items() if counts[p] == best[p[0]]),
             sum(n * counts[p] for p, n in pairs.items()),
             sha256(text(g).encode()).hexdigest() if g else "") for g, pairs in zip(groups, linked)]


def test_equals_brute_force(spark, paths):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)],
                                 "doc_id int, text string, pair int")
    got = [tuple(r)[1:] for r in sorted(alignment.align(docs, *paths).collect())]
    assert got == brute(TEXTS, alignment.ByteLevel(paths[0]), alignment.Pieces(paths[1]))
    assert got[2] == got[3] == (0, 0, 0, 0, 0, 0, "") and got[0][2] > 3
    assert alignment.align(docs.limit(0), *paths).count() == 0


def test_pieces_of_long_texts_encode_alike(paths, monkeypatch):
    encoders = alignment.ByteLevel(paths[0]), alignment.Pieces(paths[1])
    text = "  Some words,  and more of them; a b c 123 d e\nf g " * 50
    whole = alignment.encode_both(text, *encoders)
    monkeypatch.setattr(alignment, "PIECE_CHARS", 40)
    assert len([*alignment._pieces(text)]) > 40
    assert alignment.encode_both(text, *encoders) == whole and whole[0]


def test_byte_level_ids_equal_the_tokenizers_library(paths):
    tokenizer = Tokenizer.from_file(paths[0])
    tokenizer.encode_special_tokens = True
    encoder, draw = alignment.ByteLevel(paths[0]), random.Random(2)
    letters = [*map(chr, range(0xD800)), *"ab 1.'\n" * 4000]
    for _ in range(3000):
        text = "".join(draw.choices(letters, k=20))
        assert encoder.encode(text) == tokenizer.encode(" " + text, add_special_tokens=False).ids
