"""Merkle trees over the sections and paragraphs of a document.

A document is cut into sections (runs of paragraphs), those into paragraphs (lines), and
those into pieces of a few words. Where a section or piece ends depends on its own last
paragraph or word alone, so an edit changes only the branches that it touches. The root
tests equality; comparing branches from the root down locates the edits.

A fingerprint is written as ``root:section/section/...``, a section as
``paragraph.paragraph...`` and a paragraph as the short hashes of its pieces.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from encore.llm.common import ROWS_AT_ONCE, share_package, to_batch

#: One paragraph in so many ends a section, one word in so many ends a piece.
PARAGRAPHS_PER_SECTION = 8
WORDS_PER_PIECE = 4
#: Hexadecimal digits of a piece's hash in the written fingerprint.
PIECE_DIGITS = 6
WORDS = re.compile(r"\s*\S+\s*")
#: Longer words, as in text without spaces, are cut inside: after one character in so many,
#: by the checksum of the last few, and at the latest after so many.
LONG_WORD, CHARS_PER_PIECE, LAST_CHARS, MOST_CHARS = 24, 8, 4, 64


def _cut(word: str) -> list[str]:
    """A long word in pieces; the last one is what is left."""
    out, start = [], 0
    for end in range(LAST_CHARS, len(word)):
        if end - start >= LAST_CHARS and (end - start == MOST_CHARS or zlib.crc32(
                word[end - LAST_CHARS:end].encode("utf-8", "replace")) % CHARS_PER_PIECE == 0):
            out.append(word[start:end])
            start = end
    return [*out, word[start:]]


def pieces(paragraph: str) -> list[str]:
    """A paragraph cut after every word whose checksum says so; joined, it is whole again.

    Long words are cut inside as well.
    """
    out, rest = [], []
    for word in WORDS.findall(paragraph) or [paragraph]:
        if len(word) > LONG_WORD and len(word.strip()) > LONG_WORD:
            *before, word = _cut(word)
            if before:
                out += ["".join([*rest, before[0]]), *before[1:]]
                rest = []
        rest.append(word)
        if zlib.crc32(word.strip().encode("utf-8", "replace")) % WORDS_PER_PIECE == 0:
            out.append("".join(rest))
            rest = []
    return [*out, "".join(rest)] if rest else out


def _digest(*children: bytes) -> bytes:
    return hashlib.blake2b(b"".join(children), digest_size=16).digest()


def fingerprint(text: str) -> str:
    """The written tree of a text; equal texts, and only those, have equal ones."""
    sections, branches, paragraphs, written = [], [], [], []
    for paragraph in text.split("\n") if text else []:
        leaves = [_digest(p.encode("utf-8", "replace")) for p in pieces(paragraph)]
        paragraphs.append(_digest(b"paragraph", *leaves))
        written.append("".join([leaf.hex()[:PIECE_DIGITS] for leaf in leaves]))
        if paragraphs[-1][0] % PARAGRAPHS_PER_SECTION == 0:
            branches.append(_digest(b"section", *paragraphs))
            sections.append(".".join(written))
            paragraphs, written = [], []
    if paragraphs:
        branches.append(_digest(b"section", *paragraphs))
        sections.append(".".join(written))
    return f"{_digest(b'root', *branches).hex()}:{'/'.join(sections)}"


def _differing(a: list[str], b: list[str]) -> tuple[list[str], list[str]]:
    """What each list has that the other lacks, repeats counted."""
    left, right = Counter(a), Counter(b)
    return [*(left - right).elements()], [*(right - left).elements()]


def _leaves(paragraphs: list[str]) -> list[str]:
    return [p[i:i + PIECE_DIGITS] for p in paragraphs for i in range(0, len(p), PIECE_DIGITS)]


def likeness(a: str, b: str) -> float:
    """Share of pieces that two fingerprints have in common, from 0 to 1.

    Equal roots end the comparison at once; otherwise only sections that differ are opened,
    and in them only paragraphs that differ.
    """
    (root_a, _, tree_a), (root_b, _, tree_b) = a.partition(":"), b.partition(":")
    if root_a == root_b:
        return 1.0
    total = sum(len(t) - t.count("/") - t.count(".") for t in (tree_a, tree_b)) // PIECE_DIGITS
    below = _differing(tree_a.split("/"), tree_b.split("/"))
    below = _differing(*([p for section in side for p in section.split(".")] for side in below))
    left, right = _differing(*map(_leaves, below))
    return 1.0 - (len(left) + len(right)) / total if total else 0.0


def changed_paragraphs(a: str, b: str) -> list[int]:
    """Numbers (from 0) of the paragraphs of ``a`` that ``b`` does not have."""
    old, new = (re.split("[./]", f.partition(":")[2]) for f in (a, b))
    missing = Counter(old) - Counter(new)
    out = []
    for i, paragraph in enumerate(old):
        if missing[paragraph] > 0:
            missing[paragraph] -= 1
            out.append(i)
    return out


def _place(cuts: list[int], value: Column) -> Column:
    """How many of the descending ``cuts`` are at or above ``value``: a binary search."""
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    many = F.lit(cuts)
    return F.aggregate(F.lit(steps), F.lit(0), lambda low, step: F.when(
        (low + step <= len(cuts)) & (F.get(many, low + step - 1) >= value), low + step
    ).otherwise(low))


def with_next(docs: DataFrame, rows_per_bucket: int = 2000, max_buckets: int = 10_000) -> DataFrame:
    """Spread documents so that each meets the next one by descending ``doc_id``.

    Returns ``bucket, guest, doc_id, text``, ordered within each partition. A bucket holds a
    range of ids. Its last document needs the first one of the next bucket, which comes along
    as a guest; after the last bucket comes the first one again. One shuffle moves each text
    once.
    """
    rows = docs.count()
    buckets = max(1, min(max_buckets, rows // rows_per_bucket))
    shares = [i / buckets for i in range(1, buckets + 1)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 20 * max_buckets)).first()[0]
    cuts = sorted(set(found or []), reverse=True)
    text = F.coalesce("text", F.lit("")).alias("text")
    if not cuts:
        spread = docs.select(F.lit(0).alias("bucket"), F.lit(False).alias("guest"), "doc_id", text)
    else:
        home = F.coalesce(_place(cuts, F.col("doc_id")), F.lit(len(cuts))) - 1
        home = F.when(F.col("doc_id").isNull(), len(cuts) - 1).otherwise(home)
        opens = F.get(F.lit(cuts), home) == F.col("doc_id")
        before = F.struct(F.pmod(home - 1, F.lit(len(cuts))).alias("bucket"),
                          F.lit(True).alias("guest"))
        own = F.struct(home.alias("bucket"), F.lit(False).alias("guest"))
        places = F.when(opens, F.array(own, before)).otherwise(F.array(own))
        spread = docs.select("doc_id", text, F.inline(places)).select(
            "bucket", "guest", "doc_id", "text")
    return spread.repartition("bucket").sortWithinPartitions(
        "bucket", "guest", F.desc_nulls_last("doc_id"), "text")


def edit(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited copy of it, and compare both and its neighbour.

    The edit replaces the last third of the text by the start of the next document, by
    descending ``doc_id``; rows that share an id follow each other by text. Columns:
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``. A null text counts as empty; a lone document is its own neighbour.
    """
    schema = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    share_package(docs.sparkSession)

    def row(doc_id: int, text: str, own: str, following: str, other: str) -> tuple:
        edited = edit(text, following)
        changed = own if edited == text else fingerprint(edited)
        return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8")).hexdigest(), own,
                changed, likeness(own, changed), likeness(own, other))

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Each row of a bucket is held until the next one is known."""
        first = last = None
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                for bucket, guest, doc_id, text in zip(*(c.to_pylist() for c in part.columns)):
                    now = (bucket, guest, doc_id, text, fingerprint(text))
                    if last and last[0] != bucket:
                        yield from close(first, last)
                        last = None
                    if last and not last[1]:
                        yield row(*last[2:], *now[3:])
                    first, last = (first if last else now), now
        if last:
            yield from close(first, last)

    def close(first: tuple, last: tuple) -> Iterator[tuple]:
        """Without a guest the bucket is the only one, and its first row follows its last."""
        if not last[1]:
            yield row(*last[2:], *first[3:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for found in results(batches):
            rows.append(found)
            if len(rows) == ROWS_AT_ONCE:
                yield to_batch(rows, arrow)
                rows = []
        if rows:
            yield to_batch(rows, arrow)

    return with_next(docs.select("doc_id", "text")).mapInArrow(run, schema)
