"""Licence notices in text, found by voting along diagonals.

Every pair of neighbouring words in the corpus is hashed and joined to the places where
licence templates have that pair. A notice lines up with its template on one diagonal (place
in the text minus place in the template), so each diagonal counts its matches; neighbouring
diagonals, a few inserted or missing words apart, are merged; and a span is kept when it
covers enough of its template.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What separates words once A-Z are in lower case.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Words of a notice, what finding it means, and how much of it must be there."""

    label: str
    text: str
    least_cover: float = 0.8


#: Names of licences, which must stand word for word.
NAMES = (
    Template("gpl", "gnu general public license", 1.0),
    Template("apache", "apache license", 1.0),
    Template("cc-by", "cc by", 1.0),
    Template("mit", "mit license", 1.0),
)
#: Sentences by which notices say more than a name does, or do without one.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without "
                    "modification are permitted provided that the following conditions are met"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "licensed under cc by sa 4 0"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy "
                    "of this software and associated documentation files"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose "
                    "with or without fee is hereby granted provided that the above copyright notice "
                    "and this permission notice appear in all copies"),
    # One word tells these from other licences, so every word must be there.
    Template("gpl-3.0", "gnu general public license as published by the free software foundation "
                        "either version 3", 1.0),
    Template("cc-by-sa", "creative commons attribution sharealike", 1.0),
    Template("apache-2.0", "spdx license identifier apache 2 0", 1.0),
    Template("gpl-3.0", "spdx license identifier gpl 3 0", 1.0),
    Template("mit", "spdx license identifier mit", 1.0),
)


def words(text: Column) -> Column:
    """Words of a text after lower-casing A-Z; null counts as empty.

    The two other letters whose lower case has an ASCII letter are set apart first.
    """
    plain = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")),
                      F.lit("İ"), F.lit("ı"))
    return F.filter(F.split(F.lower(plain), SEPARATOR), lambda w: w != "")


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = NAMES + NOTICES,
                  max_shift: int = 4) -> DataFrame:
    """Every document with the spans that match a template.

    Returns ``doc_id, n_words, spans``; a span has ``template`` (its number in ``templates``),
    ``label``, ``first`` and ``last`` (words from 0) and ``cover`` (share of the template's
    word pairs that are there). ``max_shift`` is how many diagonals apart two runs of one
    notice may lie; for longer templates it is half their length. Templates have two words or more. A null text counts as empty; rows that
    repeat both id and text count once.
    """
    pairs = [(i, t.label, t.least_cover, len(w) - 1, at, *w[at:at + 2])
             for i, t in enumerate(templates) for w in [t.text.split()] for at in range(len(w) - 1)]
    places = docs.sparkSession.createDataFrame(
        pairs, "template int, label string, least double, pairs int, at int, one string, "
               "two string").withColumn("hash", F.xxhash64("one", "two"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                        words(F.col("text")).alias("words")).withColumn(
        "n_words", F.size("words").cast("long"))
    # A row carries its own two words, not the text's, so that work grows with the length.
    # An empty first element keeps documents without any match in the result.
    pair = lambda one, two: F.struct(one.alias("this"), two.alias("next"))
    nothing = F.lit(None).cast("string")
    rolling = texts.select("doc_id", "text_key", "n_words", F.posexplode(F.concat(
        F.array(pair(nothing, nothing)), F.zip_with("words", F.slice(
            "words", 2, F.greatest(F.size("words"), F.lit(1))), pair))).alias("n", "pair"))
    hashed = rolling.select("doc_id", "text_key", "n_words", "n", "pair.*", F.when(
        F.col("pair.next").isNotNull(), F.xxhash64("pair.this", "pair.next")).alias("hash"))
    met = hashed.join(F.broadcast(places), "hash", "left").where(
        "n = 0 OR (this = one AND next = two)")
    document = ["doc_id", "text_key", "n_words"]
    about = ["template", "label", "least", "pairs"]
    votes = met.groupBy(
        *document, *about, (F.col("n") - 1 - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("hits"))
    # A diagonal with less than a quarter of the template is chance.
    votes = votes.where(F.col("template").isNull() | (F.size("hits") * 4 >= F.col("pairs")))
    along = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    shift = F.when(F.col("least") < 1, F.least(
        F.col("pairs"), F.greatest(F.lit(max_shift), F.col("pairs") / 2))).otherwise(0)
    # A run that is enough by itself doesn't take in repeats of its own words.
    whole = F.size("hits") >= F.col("least") * F.col("pairs")
    repeats = F.arrays_overlap("hits", F.lag("hits").over(along)) & (
        whole | F.lag(whole).over(along))
    apart = (F.col("diagonal") - F.lag("diagonal").over(along) > shift) | repeats
    votes = votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
    merged = votes.withColumn("group", F.sum("apart").over(along)).groupBy(
        *document, *about, "group").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("covered"),
        F.min(F.col("diagonal") + F.array_min("hits")).alias("first"),
        F.max(F.col("diagonal") + F.array_max("hits") + 1).alias("last"))
    cover = F.col("covered") / F.col("pairs")
    length = F.col("last") - F.col("first")
    verified = (cover >= F.col("least")) & (length <= F.col("pairs") + F.greatest(
        F.lit(max_shift), F.col("pairs") / 2))
    span = F.struct("template", "label", F.col("first").cast("long").alias("first"),
                    F.col("last").cast("long").alias("last"), cover.alias("cover"))
    return merged.groupBy(*document).agg(F.array_sort(F.collect_list(
        F.when(verified, span))).alias("spans")).select("doc_id", "n_words", "spans")
