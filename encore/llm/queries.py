"""The corpus operators applied to the tables of a folder, as jobs of ``(spark, sf_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (alignment, bpe, contamination, exact_dedup, fingerprints, jaccard, language,
                        licenses, mixing, pii, secrets, sharding)

#: Vocabulary file of the encoding job, in the folder that ``TOKENIZER_DIR`` names.
VOCABULARY = "word_bpe_49k.json"
#: Files of the two tokenizers that are aligned, in the same folder.
BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SHARDS = 8


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def vocabulary_path(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named or noticed in every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of licence names that
    stand word for word; ``labels`` adds notices; ``score`` is the best cover of a template.
    """
    found = licenses.find_licenses(documents(spark, sf_dir))
    named = F.filter("spans", lambda s: s["template"] < len(licenses.NAMES))
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(
        F.transform(spans, lambda s: s["label"]))), ",")
    firsts = F.transform(named, lambda s: s["first"])
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(firsts).alias("first_word"), F.array_max(firsts).alias("last_word"),
        joined(named).alias("base_labels"), joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0)).alias(
            "score"))


def repeating_weights(sources: list[str | None]) -> list[float]:
    return [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(sources))]


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    return mixing.Mix(documents(spark, sf_dir), repeating_weights).taken()


def merkle_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.compare_edits(documents(spark, sf_dir))


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard once there is one more."""
    tree = sharding.grid(SHARDS)
    placed = sharding.assign_shards(documents(spark, sf_dir), tree, sharding.grow(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         "slot", "grown_shard")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the decoded text."""
    return bpe.round_trip(documents(spark, sf_dir), vocabulary_path())


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays for every text, from a new digest index."""
    return exact_dedup.new_index(spark).deduplicate(documents(spark, sf_dir))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts of labelled ones and all places.

    ``base_sha256`` is the digest of the labelled places, ``spans`` lists all of them, both
    as ``kind:start:end`` joined by commas.
    """
    found = secrets.find_secrets(documents(spark, sf_dir))
    labelled = F.filter("spans", lambda s: s["kind"] != secrets.BY_FORMAT)
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(
        f"n_{kind}") for kind, *_ in secrets.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(written(labelled).cast("binary"), 256).alias(
        "base_sha256"), written(F.col("spans")).alias("spans"))


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with personal data replaced under the key in ``PSEUDONYM_KEY``.

    Without that variable a fixed key is used, which links equal values but hides them from
    nobody who has this code.
    """
    key = os.environ.get("PSEUDONYM_KEY", "encore")
    return pii.pseudonymise(documents(spark, sf_dir), key)


def held_out() -> Column:
    """Whether a document is kept out of language learning: one in five, by its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def language_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four in five of them."""
    docs = documents(spark, sf_dir)
    model = language.fit(docs.where(~held_out()))
    return language.identify(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near duplicates of every document and its number of links."""
    return jaccard.near_duplicates(documents(spark, sf_dir))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in items of the benchmark, and in which.

    ``items_sha256`` is the digest of the ids of these items as text, sorted and comma-joined.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = contamination.find_passages(documents(spark, sf_dir), items)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return alignment.align(documents(spark, sf_dir), vocabulary_path(BYTE_LEVEL),
                           vocabulary_path(PIECES))
