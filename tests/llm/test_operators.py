"""Corpus operators on small made-up documents, against brute-force versions."""

from __future__ import annotations

import hashlib
import os
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from encore.llm import (bpe, exact_dedup, fingerprints, jaccard, language, licenses, mixing, pii,
                        queries, secrets, sharding)

ENGLISH = "the cat and the dog were in the house when the rain began to fall on the roof again "
GERMAN = "der hund und die katze waren in dem haus als der regen auf das dach zu fallen begann "
#: Made-up credentials and personal data.
PRIVATE = ("password=3f9a77c0b1d2e4f5a6 call +1 (415) 555-0101 or ann.lee7@mail.example.com "
           "card 4111111111111111 on 2024-02-29 from 10.1.2.3")
TEXTS = [ENGLISH * 3, ENGLISH * 3, ENGLISH * 3 + "today", GERMAN * 3, None, "", " \n ", "one",
         PRIVATE, "Under the MIT License, and the GNU General\nPublic License. CC BY-SA",
         "x" * 30_000, "a b " * 9_000, "日本語 ÉÀ ½ \U0001F600"]
SCHEMA = "doc_id bigint, text string, lang string, source string, size string, bucket int"
JOBS = [queries.license_scan, queries.source_mix, queries.merkle_fingerprints,
        queries.shard_assignment, queries.token_round_trip, queries.exact_duplicates,
        queries.secret_scan, queries.near_duplicate_classes, queries.pseudonymised_documents,
        queries.language_ids]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a row that is there twice, and extra columns whose names operators use too."""
    rows = [(i, t, None if i == 6 else "de" if i == 3 else "en", None if i == 5 else f"s{i % 3}",
             "x", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_every_job_takes_odd_and_empty_tables(spark, docs, scratch, job):
    docs.write.parquet(f"{scratch}/odd/documents.parquet")
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert {r.doc_id for r in job(spark, f"{scratch}/odd").collect()} == set(range(len(TEXTS)))
    assert job(spark, f"{scratch}/none").count() == 0


def test_licence_names_and_notices(docs):
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert [(s.label, s.first, s.last) for s in found[9].spans] == [
        ("gpl", 6, 9), ("cc-by", 10, 11), ("mit", 2, 3)]
    assert found[0].spans == [] and found[4].n_words == 0


def test_a_notice_with_an_inserted_word_is_one_span(spark):
    text = licenses.NOTICES[5].text.replace("any person", "any other person")
    row = licenses.find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert [(s.label, s.first) for s in row.first().spans] == [("mit", 0)]


def test_notices_with_several_inserted_words_are_found(spark):
    terms = "licensed under the terms of the "
    texts = [terms + "GNU General Public License version 3", terms + "Apache License, Version 2.0",
             f"{licenses.NOTICES[1].text[:49]} " * 3 + licenses.NOTICES[1].text]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [s.label for s in r.spans] for r in licenses.find_licenses(docs).collect()}
    assert found == {0: ["gpl", "gpl-3.0"], 1: ["apache", "apache-2.0"], 2: ["bsd"]}


def test_targets_are_shared_out_below_the_limit():
    assert mixing.targets([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    assert mixing.targets([10, 100, 0], [9, 1, 5]) == pytest.approx([30, 80, 0])


def test_mix_comes_near_its_targets_and_repeats(spark):
    docs = spark.range(300).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 100).alias("text"),
        F.when(F.col("id") < 200, "big").otherwise(F.lit(None)).alias("source"))
    mix = lambda d: mixing.Mix(d, queries.repeating_weights, block_words=32)
    first = mix(docs)
    rows = first.taken().collect()
    for size in (20_000, 10_000):
        own = [r for r in rows if r.source_size == size]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02)
    assert max(r.taken for r in rows) <= 300
    assert sorted(rows) == sorted(mix(docs.repartition(5)).taken().collect())
    words = first.documents().select(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0]
    assert words == sum(r.taken for r in rows)


def test_small_sources_reach_their_targets_over_many_shards(spark):
    docs = spark.range(312).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 32).alias("text"),
        F.when(F.col("id") < 12, F.concat(F.lit("s"), "id")).otherwise("big").alias("source"))
    mix = mixing.Mix(docs, lambda names: [1.0] * len(names), block_words=32, shard_blocks=4)
    assert [r.taken for r in mix.taken().where("doc_id < 12").collect()] == [96] * 12
    assert mix.slots.select("shard").distinct().count() > 50


def test_fingerprints_locate_an_edit():
    lines = [f"{ENGLISH} line {i}" for i in range(40)]
    old = fingerprints.fingerprint("\n".join(lines))
    lines[17] = "something else altogether"
    new = fingerprints.fingerprint("\n".join(lines))
    assert fingerprints.changed_paragraphs(old, new) == [17]
    assert 0.9 < fingerprints.likeness(old, new) < 1 == fingerprints.likeness(old, old)


def test_an_edit_of_text_without_spaces_keeps_the_rest():
    text = "".join(chr(0x4E00 + i * i * 7 % 5000) for i in range(600))  # made up
    for line, other in ((text, text[::-1]), ("x" * 3000, "y" * 3000)):
        assert "".join(fingerprints.pieces(line)) == line
        old, new = (fingerprints.fingerprint(t) for t in (line, fingerprints.edit(line, other)))
        assert 0.5 < fingerprints.likeness(old, new) < 1


def test_documents_meet_their_neighbour_across_buckets(spark):
    docs = spark.createDataFrame([(i * i, f"text number {i} " * 3) for i in range(50)],
                                 "doc_id long, text string").repartition(7)
    texts = {r.doc_id: r.text for r in docs.collect()}
    ids = sorted(texts, reverse=True)
    spread = fingerprints.with_next(docs, rows_per_bucket=6).collect()
    buckets = {}
    for r in spread:
        buckets.setdefault(r.bucket, []).append((r.guest, -r.doc_id))
    pairs = {(-a[1], -b[1]) for rows in buckets.values() for a, b in
             zip(sorted(rows), sorted(rows)[1:])}
    assert len(buckets) > 5 and pairs == {*zip(ids, ids[1:] + ids[:1])}


def test_a_new_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    rows = sharding.assign_shards(docs, sharding.grid(8), sharding.grid(9)).collect()
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {8} and 300 < len(moved) < 600
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 400 < len(slots) < 600


def test_token_ids_equal_those_of_the_tokenizers_library():
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(queries.vocabulary_path())
    own = bpe.codec(queries.vocabulary_path())
    for text in [*filter(None, TEXTS), "it's ΟΔΟΣ <|endoftext|>x", "-" * 999, "é \x85 \x1c a"]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert list(own.encode(text)) == ids
        assert own.decode(ids) == tokenizer.decode(ids, skip_special_tokens=False)


def test_short_words_are_merged_like_long_ones_but_without_a_tree(monkeypatch):
    own = bpe.BytePairCodec(queries.vocabulary_path())
    words = ["thanwhti", "aaaab", "x", "größe", "international" * 4, "-" * 64]  # made up
    starts = [[*map(own.inner.__getitem__, w.encode()[:-1]), own.last[w.encode()[-1]]]
              for w in words]
    merged = [own.merge_long(ids) for ids in starts]
    monkeypatch.delattr(bpe.PairTree, "__init__")
    monkeypatch.delattr(bpe.PairTree, "first")
    assert [own.encode_word(w) for w in words] == merged


def test_digest_index_is_taken_up_again(spark, scratch):
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    first = exact_dedup.DigestIndex(spark, f"{scratch}/index", "digests_one", 4)
    first.deduplicate(frame([(5, "a  b"), (3, "a\nb"), (9, None)])).collect()
    again = exact_dedup.DigestIndex(spark, f"{scratch}/index", "digests_two", 4)
    for _ in range(2):  # a repeated call changes nothing
        rows = again.deduplicate(frame([(1, "a b"), (2, "c"), (9, "")])).collect()
        assert {(r.doc_id, r.keep_id, r.kept) for r in rows} == {
            (1, 3, False), (2, 2, True), (9, 9, True)}


def test_secrets_are_found_by_learned_format():
    keys = [hashlib.sha256(str(i).encode()).hexdigest()[:20] for i in range(300)]
    learned = secrets.Automaton(keys[:200])
    assert sum(learned.likelihood(k) > 0.8 for k in keys[200:]) > 90
    assert max(map(learned.likelihood, ["international-1999", "ABCDEFGH12345678"])) < 0.1


def test_long_secrets_are_found_by_learned_format():
    keys = [hashlib.sha256(str(i).encode()).hexdigest()[:20] for i in range(300)]  # made up
    assert secrets.Automaton(keys).likelihood("".join(keys[:10])) > 0.8


def test_near_duplicates_equal_brute_force(spark):
    base = [f"w{i}" for i in range(120)]
    texts = {0: "", 1: " ".join(base), 2: " ".join(base).upper()}
    for i in range(3, 90):  # each differs from the base in a few words of its own
        words = list(base)
        for j in range(i % 5):
            words[(i * 7 + j * 31) % 120] = f"x{i}"
        texts[i] = " ".join(words)
    sets = {i: set(jaccard.word_ngrams(t).tolist()) for i, t in texts.items()}
    links = dict.fromkeys(texts, 0)
    for a, b in combinations(texts, 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = {r.doc_id: r for r in jaccard.near_duplicates(docs).collect()}
    assert {i: r.links for i, r in found.items()} == links
    assert found[0].class_id == 0 and {r.class_id for i, r in found.items() if links[i]} == {1}


def test_short_texts_share_steps_as_often_as_they_are_similar():
    ngrams = jaccard.word_ngrams("a b c d e f g h i")
    paths = [jaccard.chosen_paths(g, 20_000, 3) for g in (ngrams, ngrams[:4])]
    met = sum(a[-1] == b[-1] for a, b in zip(*paths)) / 20_000
    assert len(ngrams) == 5 and met == pytest.approx(0.8 ** 3, abs=0.02)


def test_near_duplicates_without_ids_keep_their_links(spark):
    texts = [ENGLISH * 3, ENGLISH * 3, ENGLISH * 3 + "today", GERMAN]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    assert sorted(r.links for r in jaccard.near_duplicates(docs).collect()) == [0, 2, 2, 2]


def test_pseudonyms_keep_format_and_turn_back():
    new, spans = pii.Pseudonyms("key").replace(PRIVATE)
    assert [s[0] for s in spans] == ["phone", "email", "card", "date", "ip"]
    assert not any(PRIVATE[start:end] in new for _, start, end in spans)
    number = re.search(r"card (\d{16}) on \d{4}-\d\d-\d\d from", new)[1]
    assert pii.checksum(number[:-1]) == int(number[-1])
    assert pii.Pseudonyms("key", back=True).replace(new)[0] == PRIVATE
    assert sorted(pii.permute(i, 77, b"k") for i in range(77)) == list(range(77))


@pytest.mark.parametrize("text, kinds", [  # made-up numbers
    ("4111 1111 1111 1111 12/27", ["card"]), ("4111111111111111 123", ["card"]),
    ("4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1 12/27", ["card"]),
    ("555-123-4567 555-987-6543", ["phone", "phone"]),
    ("4111-1111-1111-1111 555-123-4567", ["card", "phone"]),
    ("12/31/1985", ["date"]), ("31/12/1985 and 1985-12-31", ["date", "date"])])
def test_personal_data_side_by_side_is_replaced(text, kinds):
    for key in map(str, range(40)):
        new, spans = pii.Pseudonyms(key).replace(text)
        assert [s[0] for s in spans] == kinds
        assert pii.Pseudonyms(key, back=True).replace(new)[0] == text


def test_without_any_label_texts_with_letters_stay(docs):
    plain = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_identified(plain, language.fit(plain))
    assert {r.doc_id for r in kept.collect()} == {*range(len(TEXTS))} - {4, 5, 6}


def test_a_rare_language_is_learned_beside_a_common_one(spark):
    docs = spark.createDataFrame([(i, GERMAN if i < 3 else ENGLISH, "de" if i < 3 else "en")
                                  for i in range(900)], "doc_id long, text string, lang string")
    model = language.fit(docs, max_documents=10, max_words=20, max_runs=60)
    assert model.languages == ["de", "en"]
    assert language.Identifier(model).predict("der hund und die katze")[0] == "de"


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = language.fit(docs.where(~queries.held_out()))
    found = language.identify(docs.where(queries.held_out()), model).join(
        docs.select("doc_id", "lang"), "doc_id")
    right = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
