"""From raw documents to token ids: identify languages, deduplicate, mix sources, encode.

Every stage takes ``(spark, docs, sf_dir)`` and returns what goes on: all but the last return
the columns of ``documents``. ``run`` writes each stage's result to the shared folder and
starts the next one from there, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm import bpe, exact_dedup, jaccard, language, mixing, queries
from encore.llm.common import stored

#: Words in a block of the mix.
BLOCK_WORDS = 1024


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text has no language, such as empty ones."""
    return language.keep_identified(docs, language.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id of every text."""
    return exact_dedup.new_index(spark).keep_first(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every class of near duplicates."""
    return jaccard.keep_representatives(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take parts of documents so that the sources have their target weights."""
    return mixing.Mix(docs, queries.repeating_weights, block_words=BLOCK_WORDS).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of every part of the mix."""
    return bpe.encode_documents(docs, queries.vocabulary_path())


STAGES = [
    ("language identification", keep_identified_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
