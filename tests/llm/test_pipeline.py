"""The corpus pipeline, stage by stage, over small made-up documents."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from encore.llm import language, mixing, queries

ENGLISH = "the house and the garden were full of people when the rain stopped".split()
GERMAN = "das haus und der garten waren voller menschen als der regen nachliess".split()


def text(words, seed, n=60):
    return " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Documents in two languages: 40 to 43 hold copies, 50 to 52 no language."""
    rows = [(i, text(GERMAN if i % 4 == 0 else ENGLISH, i), "de" if i % 4 == 0 else "en",
             f"s{i % 3}", 0) for i in range(40)]
    rows += [(40, rows[1][1], None, "s1", 0), (41, rows[2][1].replace(" ", "\n\t"), "en", "s2", 0),
             (42, rows[3][1] + " extra", "en", None, 0), (43, "new " + rows[4][1], "xx", "s0", 0),
             (50, None, "en", "s0", 0), (51, "", "de", "s0", 0), (52, "12 - 34", "en", "s1", 0)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long")


def ids(frame):
    return sorted(r.doc_id for r in frame.select("doc_id").collect())


def test_language_stage_fills_in_languages_and_drops_texts_without(spark, docs):
    kept = corpus_pipeline.keep_identified_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept) == [*range(44)]
    found = {r.doc_id: r.lang for r in kept.collect()}
    assert found[40] == "en" and found[43] == "de"
    assert all(found[i] == ("de" if i % 4 == 0 else "en") for i in range(40))


def test_copies_go_and_all_other_documents_stay(spark, docs):
    identified = docs.where("doc_id < 50")
    distinct = corpus_pipeline.drop_exact_copies(spark, identified, "")
    assert ids(distinct) == [*range(40), 42, 43] and distinct.columns == docs.columns
    kept = corpus_pipeline.drop_near_copies(spark, distinct, "")
    left = ids(kept)
    assert len(left) == 40 and kept.columns == docs.columns
    assert len({3, 42} & {*left}) == len({4, 43} & {*left}) == 1


def test_mix_and_encoding_keep_text(spark, docs):
    mixed = corpus_pipeline.mix_sources(spark, docs.where("doc_id < 40"), "")
    assert mixed.columns == docs.columns
    ids_of = {r.doc_id: r.ids for r in corpus_pipeline.encode_tokens(spark, mixed, "").collect()}
    tokenizer = Tokenizer.from_file(queries.vocabulary_path())
    parts = {r.doc_id: r.text for r in mixed.collect()}
    assert {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in parts.items()} == ids_of


def test_whole_run(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() > 0
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0


def test_without_labels_every_text_with_a_letter_stays(docs):
    model = language.LanguageModel([])
    assert ids(language.keep_identified(docs, model)) == [*range(44)]


def test_the_mix_sends_its_sources_without_python_workers(spark):
    docs = spark.createDataFrame([(1, "one two", "a"), (2, "three", None)],
                                 "doc_id long, text string, source string")
    sources = mixing.Mix(docs, queries.repeating_weights).sources
    assert [r.name for r in sources.orderBy("number").collect()] == ["a", None]
    assert "RDD" not in sources._jdf.queryExecution().optimizedPlan().toString()


def test_the_mix_needs_one_python_worker_in_a_task(spark, docs):
    parts = mixing.Mix(docs, queries.repeating_weights, block_words=8).parts()
    plan = parts._jdf.queryExecution().optimizedPlan().toString()
    assert sum(plan.count(step) for step in ("MapInArrow", "ArrowEvalPython")) == 1
