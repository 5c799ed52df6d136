"""Language identification by known words first, shorter and shorter letter runs after them.

A word that the model knows is scored by its log frequency in each language. An unseen word
is read from left to right: at each letter the longest known letter run counts, and where
none of that length is known, the next shorter one is tried.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import kept_in_worker, share_package, stored

LETTERS = re.compile(r"[^\W\d_]+")
#: What a text without letters gets.
UNDETERMINED = "und"
#: Longest letter run that stands in for an unseen word.
LONGEST_RUN = 4
#: Distinct words that one task remembers before it starts anew.
REMEMBERED_WORDS = 150_000


@dataclass
class LanguageModel:
    """Log frequencies of words and letter runs: a row of ``scores`` for each, by language."""

    languages: list[str]
    words: dict[str, int] = field(default_factory=dict)
    runs: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.float32))

    def word(self, word: str) -> np.ndarray:
        """Score of one lower-case word in each language."""
        known = self.words.get(word)
        if known is not None:
            return self.scores[known]
        found, at, runs = [], 0, f" {word} "
        while at < len(runs):
            for length in range(min(LONGEST_RUN, len(runs) - at), 0, -1):
                place = self.runs.get(runs[at:at + length])
                if place is not None:
                    found.append(place)
                    at += length - 1
                    break
            at += 1
        return self.scores[found].sum(axis=0, dtype=float) / max(1, len(found))


class Identifier:
    """Applies a model to whole texts and remembers the words it has scored."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.model.languages)))

    def place(self, word: str) -> int:
        at = len(self.places)
        if at == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.places[word] = at
        self.scores[at] = self.model.word(word)
        return at

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language, and its share of the likelihood of all languages."""
        words = LETTERS.findall((text or "").lower())
        if not self.model.languages or not any(any(map(str.isalpha, w)) for w in words):
            return UNDETERMINED, 0.0
        if len(self.places) > REMEMBERED_WORDS:
            self.forget()
        places = self.places
        at = [places[w] if w in places else self.place(w) for w in words]
        total = self.scores[at].sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def _log_shares(counts: pa.Table, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """The items of ``counts`` (``lang, item, n``) and their smoothed log shares by language."""
    items = counts["item"].combine_chunks().dictionary_encode()
    table = np.zeros((len(items.dictionary), len(languages)))
    place = pc.index_in(counts["lang"], pa.array(languages, pa.string()))
    table[items.indices.to_numpy(), place.to_numpy()] = counts["n"].to_numpy()
    shares = np.log((table + 0.1) / (table.sum(axis=0) + 0.1 * max(1, len(table))))
    return items.dictionary.to_pylist(), shares.astype(np.float32)


def fit(labelled: DataFrame, max_documents: int = 6000, max_words: int = 60_000,
        max_runs: int = 60_000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``max_documents`` documents of each language.

    The documents are those whose ``doc_id`` has the smallest hashes, whatever their order
    in storage. Of each language up to ``max_words`` most frequent words and ``max_runs`` most
    frequent letter runs are kept, so that a rare one is learned beside any other. Rows without
    text or language teach nothing.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    shares = labelled.groupBy("lang").agg(F.least(F.lit(1.0), max_documents / F.count("*")).alias(
        "share"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30))
    chosen = labelled.select("doc_id", "text", "lang").join(F.broadcast(shares), "lang").where(
        draw <= F.ceil(F.col("share") * (1 << 30)))
    letters = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]+"), F.lit(0))
    words = stored(chosen.select("lang", F.explode(letters).alias("item")).groupBy(
        "lang", "item").agg(F.count("*").alias("n")), "language-words")
    padded = F.concat(F.lit(" "), "item", F.lit(" "))
    starts = F.sequence(F.lit(1), F.length("item") + 2)
    pieces = F.flatten(F.transform(starts, lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_RUN), F.length("item") + 3 - i)),
        lambda n: F.substring(padded, i, n))))
    short = words.where(F.length("item") <= 64)
    runs = stored(short.select("lang", "n", F.explode(pieces).alias("item")).groupBy(
        "lang", "item").agg(F.sum("n").alias("n")), "language-runs")

    def most(counts: DataFrame, limit: int, least: int) -> pa.Table:
        """Items from the count on from which all of a language fit; its highest always does."""
        counts = counts.where(F.col("n") >= least)
        kept, cuts = Counter(), {}
        for language, n, items in sorted(counts.groupBy("lang", "n").agg(
                F.count("*")).collect(), key=lambda r: -r[1]):
            kept[language] += items
            if kept[language] <= limit or language not in cuts:
                cuts[language] = n
        cuts = counts.sparkSession.createDataFrame(pa.table({
            "lang": pa.array([*cuts], pa.string()), "cut": pa.array([*cuts.values()], pa.int64())}))
        return counts.join(F.broadcast(cuts), "lang").where("n >= cut").select(
            "lang", "item", "n").orderBy("item", "lang").toArrow()

    top_words, top_runs = most(words, max_words, 3), most(runs, max_runs, 1)
    languages = sorted(pc.unique(top_runs["lang"]).to_pylist())
    (words, word_scores), (runs, run_scores) = (
        _log_shares(top, languages) for top in (top_words, top_runs))
    return LanguageModel(
        languages, {w: i for i, w in enumerate(words)},
        {r: i for i, r in enumerate(runs, len(words))}, np.concatenate([word_scores, run_scores]))


def predictor(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A function that turns a text column into ``lang_pred`` and ``score``.

    A null text, or one without a letter, gets ``und`` and score 0, as does every text when
    the model has learned no language. Ties go to the language that sorts first. Texts become
    Python strings one at a time, so that long ones don't add up.
    """
    share_package(spark)
    shared, owner = spark.sparkContext.broadcast(model), ("language", uuid.uuid4().hex)

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = kept_in_worker(owner, lambda: Identifier(shared.value))
        for texts in batches:
            found = [own.predict(text.as_py()) for text in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    # Else a filter on the result would be moved below it and run everything a second time.
    return predict.asNondeterministic()


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document, from its whole text alone."""
    found = predictor(docs.sparkSession, model)(F.col("text"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose text has a language, which goes into ``lang``; other columns stay.

    When the model has learned no language, every text with a letter counts as having one and
    keeps its ``lang``.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("lang", predictor(docs.sparkSession, model)(F.col("text"))["lang_pred"])
    return found.where(F.col("lang") != UNDETERMINED)
