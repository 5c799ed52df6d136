"""Alignment of two tokenizers over a corpus.

Both tokenizers cover the same bytes. Where tokens of both end at the same byte, the text is
cut; all tokens between two cuts form a group, and every pair of tokens in it is a link.

The cuts are found by merging both lists of token ends in lockstep: a NumPy vector holds a
pair of pointers for every document of a batch, every step moves the pointer that lies behind
(both, where they are level: that is a cut), and documents that are through leave the vector.
A long document takes several places in it, each from one known cut to another, so that the
number of steps doesn't grow with the longest text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from encore.llm.common import share_package, stored

#: Characters of text that are merged together.
BATCH_CHARS = 1 << 21
#: Longer texts are encoded in pieces of about this many characters.
PIECE_CHARS = 1 << 18
#: Tokens after which a document takes another place in the state vector.
STRIDE = 256
#: How byte-level vocabularies split a text before merging: contractions, words, numbers, others.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Both tokenizers always start a new token between a letter and a space before a letter.
_BREAK = re.compile(r"(?<=[A-Za-z])(?= [A-Za-z])")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for every byte.

    Printable Latin-1 characters stand for themselves, the other bytes follow from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Encoder:
    """Token ids of a text, and the bytes of every id."""

    def __init__(self, tokens: dict[int, bytes]):
        self.bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.lengths = np.array([*map(len, self.bytes)])
        self.size = len(self.bytes)

    def checked(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.bytes.__getitem__, ids)) == text


class ByteLevel(Encoder):
    """A byte-level vocabulary file of the ``tokenizers`` library, whose ids rise in merge order.

    ``tiktoken`` applies it, with the same result in a quarter of the time.
    """

    def __init__(self, path: str):
        letters = _byte_letters()
        tokenizer = Tokenizer.from_file(path)
        special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        tokens = {i: bytes(letters[c] for c in token)
                  for token, i in tokenizer.get_vocab().items() if token not in special}
        super().__init__(tokens)
        self.encoding = Encoding("byte-level", pat_str=WORD_PATTERN, special_tokens={},
                                 mergeable_ranks={token: i for i, token in tokens.items()})

    def encode(self, text: str) -> list[int]:
        """Ids of a space and ``text``."""
        return self.encoding.encode_ordinary(" " + text)


class Pieces(Encoder):
    """A ``sentencepiece`` model, which puts a space before every text itself."""

    def __init__(self, path: str):
        self.processor = sp = SentencePieceProcessor(model_file=path)
        super().__init__({i: bytes([int(piece[3:-1], 16)]) if sp.is_byte(i)
                          else piece.replace("▁", " ").encode()
                          for i in range(sp.get_piece_size()) for piece in [sp.id_to_piece(i)]})

    def encode(self, text: str) -> list[int]:
        return self.processor.encode(text)


def _pieces(text: str) -> Iterator[str]:
    """``text`` in pieces that encode to the same tokens, each without its leading space."""
    start = 0
    while len(text) - start > PIECE_CHARS and (cut := _BREAK.search(text, start + PIECE_CHARS)):
        yield text[start:cut.start()]
        start = cut.start() + 1
    yield text[start:]


def encode_both(text: str | None, a: Encoder, b: Encoder) -> tuple[list[int], list[int]]:
    """Ids of both tokenizers, or none where they don't give back the bytes of the text."""
    found: tuple[list[int], list[int]] = [], []
    for piece in _pieces(text) if text else ():
        whole = (" " + piece).encode()
        for encoder, ids in zip((a, b), found):
            new = encoder.encode(piece)
            if not encoder.checked(new, whole):
                return [], []
            ids += new
    return found


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each group its first ``a`` and ``b`` token, in text order.

    Both lists of ends rise over a whole batch; ``parts`` are ``a`` tokens after which one part
    of it stops. Each part whose last token also ends a ``b`` token has its own pointers.
    """
    stops = parts[b_ends[np.searchsorted(b_ends, a_ends[parts])] == a_ends[parts]] + 1
    a = np.concatenate([[0], stops[:-1]]).astype(np.int64)
    b = np.searchsorted(b_ends, a_ends[a - 1], side="right")
    b[0] = 0
    starts, cuts = np.zeros(len(a_ends) + 1, bool), np.zeros(len(b_ends) + 1, bool)
    starts[0] = cuts[0] = True
    while len(a):
        difference = a_ends[a] - b_ends[b]
        a = a + (difference <= 0)
        b = b + (difference >= 0)
        level = difference == 0
        starts[a[level]] = True
        cuts[b[level]] = True
        going = a < stops
        if not going.all():
            a, b, stops = a[going], b[going], stops[going]
    return np.flatnonzero(starts[:-1]), np.flatnonzero(cuts[:-1])


@dataclass
class Aligned:
    """Groups of a batch: their first tokens, sizes and documents, and the documents' tokens."""

    a: np.ndarray
    b: np.ndarray
    a_first: np.ndarray
    b_first: np.ndarray
    a_size: np.ndarray
    b_size: np.ndarray
    document: np.ndarray
    a_counts: np.ndarray
    b_counts: np.ndarray


def align_batch(texts: list[str | None], a: Encoder, b: Encoder) -> Aligned:
    """Encode the texts and cut them into groups."""
    ids = [encode_both(text, a, b) for text in texts]
    counts = [np.array([len(pair[side]) for pair in ids], np.int64) for side in (0, 1)]
    flat = [np.fromiter(chain.from_iterable(pair[side] for pair in ids), np.int64)
            for side in (0, 1)]
    if not len(flat[0]):
        empty = np.zeros(0, np.int64)
        return Aligned(*[empty] * 7, *counts)
    ends = [np.cumsum(e.lengths[i]) for e, i in zip((a, b), flat)]
    last = np.cumsum(counts[0])[counts[0] > 0] - 1
    parts = np.union1d(last, np.arange(STRIDE - 1, len(flat[0]), STRIDE))
    a_first, b_first = lockstep(*ends, parts)
    size = [np.diff(first, append=len(i)) for first, i in zip((a_first, b_first), flat)]
    document = np.searchsorted(np.cumsum(counts[0]), a_first, side="right")
    return Aligned(*flat, a_first, b_first, *size, document, *counts)


def _spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``sizes`` things in each group: the group of every thing and its number in it."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def links(found: Aligned, b_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, id pair (``a * b_size + b``) and number of links, for each different pair."""
    group, at = _spread(found.a_size * found.b_size)
    wide = found.b_size[group]
    pair = found.a[found.a_first[group] + at // wide] * b_size + found.b[
        found.b_first[group] + at % wide]
    top = int(pair.max(initial=0)) + 1
    both, times = np.unique(found.document[group] * top + pair, return_counts=True)
    return both // top, both % top, times


class GroupWriter:
    """Ids as text with what follows them: a comma, or the end of their side of a group."""

    def __init__(self, size: int):
        self.size = size
        self.words = [f"{i}{after}" for end in "|;" for i in range(size) for after in ("," + end)]


def group_texts(found: Aligned, writer: GroupWriter) -> list[str]:
    """``a1,a2|b1;a3|b2`` for every document, empty where it has no tokens."""
    before = np.cumsum(found.a_size + found.b_size) - found.a_size - found.b_size
    codes = np.empty(len(found.a) + len(found.b), np.int64)
    for ids, sizes, start, offset in (
            (found.a, found.a_size, before, 0),
            (found.b, found.b_size, before + found.a_size, 2 * writer.size)):
        group, at = _spread(sizes)
        codes[start[group] + at] = offset + 2 * ids + (at == sizes[group] - 1)
    words, start, texts = writer.words, 0, []
    for n in (found.a_counts + found.b_counts).tolist():
        texts.append("".join([words[c] for c in codes[start:start + n].tolist()])[:-1])
        start += n
    return texts


def align(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Groups and links of every document, judged by how common the links are in the corpus.

    ``a_path`` is a byte-level vocabulary, ``b_path`` a piece model, on a path that all executors
    see. A pair of ids counts once for every document row that links it. Returns for each row
    ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links``, ``n_best`` (links whose pair has the
    highest count that its ``a`` id has), ``count_sum`` (counts of all links) and
    ``groups_sha256`` of the groups as text. Null and empty texts, and those that a tokenizer
    doesn't give back byte for byte, have no tokens: zeros and an empty digest.
    """
    share_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
        "groups_sha256 string, links array<struct<pair: bigint, times: int>>")
    arrow = to_arrow_schema(schema)
    b_size = SentencePieceProcessor(model_file=b_path).get_piece_size()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = ByteLevel(a_path), Pieces(b_path)
        writer = GroupWriter(max(a.size, b.size))
        for batch in batches:
            for part in _by_length(batch):
                found = align_batch(part["text"].to_pylist(), a, b)
                n = part.num_rows
                documents, pairs, times = links(found, b_size)
                offsets = np.searchsorted(documents, np.arange(n + 1)).astype(np.int32)
                made = pa.StructArray.from_arrays(
                    [pa.array(pairs), pa.array(times.astype(np.int32))], fields=[*arrow.field(
                        "links").type.value_type])
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array(found.a_counts), pa.array(found.b_counts),
                    pa.array(np.bincount(found.document, minlength=n)),
                    pa.array(np.bincount(found.document, found.a_size * found.b_size, n).astype(
                        np.int64)),
                    pa.array([sha256(t.encode()).hexdigest() if t else ""
                              for t in group_texts(found, writer)]),
                    pa.ListArray.from_arrays(pa.array(offsets), made, type=arrow.field(
                        "links").type)], schema=arrow)

    found = docs.select("doc_id", "text").mapInArrow(run, schema)
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "token-links")
    each = found.select("row", F.inline("links"))
    counts = each.groupBy("pair").agg(F.count("*").alias("documents"))
    highest = F.max("documents").over(Window.partitionBy(F.expr(f"pair div {b_size}")))
    counts = stored(counts.select("pair", "documents", (F.col("documents") == highest).alias(
        "best")), "token-pairs")
    judged = each.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    none = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return found.drop("links").join(judged, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", none("n_best"), none("count_sum"),
        "groups_sha256")


def _by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``BATCH_CHARS`` bytes of text."""
    lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start] - lengths[start]
        end = max(start + 1, int(np.searchsorted(ends, before + BATCH_CHARS)))
        yield batch.slice(start, end - start)
        start = end
