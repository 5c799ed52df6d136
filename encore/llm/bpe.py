"""Byte-pair encoding and decoding with a public vocabulary file.

The vocabulary is a ``tokenizers`` JSON file of the word-end kind: text is normalised (NFC,
white space to one space, lower case), split into words, and each word's UTF-8 bytes are
merged pair by pair, lowest rank first. In a short word the next pair is looked up in the list
of ranks. In a longer one a segment tree over the ranks of neighbouring pairs keeps the next
merge at its root, so that a word of n symbols takes O(n log n) steps, however long it is. A
task remembers the words that it has encoded.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from array import array

import regex
from pyspark.sql import DataFrame

from encore.llm.common import kept_in_worker, map_rows

#: Distinct words that one Python worker remembers before it starts anew.
REMEMBERED_WORDS = 300_000
#: Up to so many bytes a word's ranks are searched one by one, which is faster than a tree.
SHORT_WORD = 64
#: The tokenizer's split pattern: what it matches is a word, the rest is dropped.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class PairTree:
    """The leftmost lowest-ranked pair of neighbouring symbols, under point updates.

    A leaf holds ``rank * size + position`` of the pair that starts at its position, or
    ``NONE``; an inner node holds the smaller of its children, and so the root is the next
    merge.
    """

    NONE = 1 << 62

    def __init__(self, ranks: list[int]):
        self.size = size = 1 << max(0, len(ranks) - 1).bit_length()
        leaves = [r * size + i if r < self.NONE else r for i, r in enumerate(ranks)]
        self.nodes = nodes = [self.NONE] * size + leaves + [self.NONE] * (size - len(ranks))
        for i in range(size - 1, 0, -1):
            left, right = nodes[2 * i], nodes[2 * i + 1]
            nodes[i] = left if left < right else right

    def first(self) -> int:
        """Position of the next pair to merge, or -1."""
        root = self.nodes[1]
        return root % self.size if root < self.NONE else -1

    def set(self, position: int, rank: int) -> None:
        """Give the pair at ``position`` another rank; stop where a parent stays as it was."""
        nodes, i = self.nodes, self.size + position
        value = rank * self.size + position if rank < self.NONE else rank
        nodes[i] = value
        while i > 1:
            other = nodes[i ^ 1]
            i >>= 1
            if other < value:
                value = other
            if nodes[i] == value:
                return
            nodes[i] = value


class BytePairCodec:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, model = spec["model"]["vocab"], spec["model"]
        suffix = model["end_of_word_suffix"]
        self.tokens = {i: t for t, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens.update({i: t for t, i in self.special.items()})
        pairs = [(vocabulary[a] << 32 | vocabulary[b], vocabulary[a + b])
                 for a, b in model["merges"]]
        self.ranks = {pair: rank for rank, (pair, _) in enumerate(pairs)}
        self.merged = [whole for _, whole in pairs]
        self.inner = [vocabulary[c] for c in byte_characters()]
        self.last = [vocabulary[c + suffix] for c in byte_characters()]
        self.words = regex.compile(WORD_PATTERN)
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known_words: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word: merge its leftmost lowest-ranked pair until none is left."""
        data = word.encode("utf-8", "replace")
        ids = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        return self.merge_short(ids) if len(ids) <= SHORT_WORD else self.merge_long(ids)

    def merge_short(self, ids: list[int]) -> list[int]:
        """Merge with a list of the ranks of neighbouring pairs."""
        none, rank_of, merged = PairTree.NONE, self.ranks.get, self.merged
        ranks = [rank_of(a << 32 | b, none) for a, b in zip(ids, ids[1:])]
        while ranks and (lowest := min(ranks)) < none:
            at = ranks.index(lowest)
            ids[at] = whole = merged[lowest]
            del ids[at + 1], ranks[at]
            if at < len(ranks):
                ranks[at] = rank_of(whole << 32 | ids[at + 1], none)
            if at:
                ranks[at - 1] = rank_of(ids[at - 1] << 32 | whole, none)
        return ids

    def merge_long(self, ids: list[int]) -> list[int]:
        """Merge with a tree of the ranks of neighbouring pairs."""
        count, none, ranks = len(ids), PairTree.NONE, self.ranks
        after, before = [*range(1, count + 1)], [*range(-1, count - 1)]
        tree = PairTree([ranks.get(a << 32 | b, none) for a, b in zip(ids, ids[1:])])
        while (at := tree.first()) >= 0:
            gone = after[at]
            ids[at] = whole = self.merged[ranks[ids[at] << 32 | ids[gone]]]
            ids[gone] = -1
            after[at] = right = after[gone]
            if right < count:
                before[right] = at
                tree.set(gone, none)
                tree.set(at, ranks.get(whole << 32 | ids[right], none))
            else:
                tree.set(at, none)
            if (left := before[at]) >= 0:
                tree.set(left, ranks.get(ids[left] << 32 | whole, none))
        return [i for i in ids if i >= 0]

    def encode_piece(self, piece: str) -> bytes:
        """Ids, as bytes, of a piece of text that stands between two spaces."""
        found = []
        for part in self.split.split(piece):
            if part in self.special:
                found.append(array("I", [self.special[part]]).tobytes())
                continue
            # A capital sigma has one lower-case form here, also at the end of a word.
            part = unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3").lower()
            for word in self.words.findall(part):
                found.append(remembered(self.known_words, word, self.encode_word))
        return b"".join(found)

    def encode(self, text: str) -> array:
        """Ids of a whole text. No token spans a space or a line break."""
        known, ids = self.known, array("I")
        ids.frombytes(b"".join([known[p] if p in known else remembered(known, p, self.encode_piece)
                                for p in text.replace("\n", " ").split(" ")]))
        return ids

    def decode(self, ids: array | list[int]) -> str:
        """Tokens of the ids with a space between; the vocabulary names no other decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


def remembered(known: dict[str, bytes], key: str, encode) -> bytes:
    """The ids of ``key``, as bytes; kept for the next time if it is a short one."""
    ids = known.get(key)
    if ids is None:
        ids = encode(key)
        ids = ids if isinstance(ids, bytes) else array("I", ids).tobytes()
        if len(known) >= REMEMBERED_WORDS:
            known.clear()
        if len(key) <= 64:
            known[key] = ids
    return ids


def codec(path: str) -> BytePairCodec:
    """The codec of a file, read once for all tasks of a Python worker."""
    return kept_in_worker(("codec", path), lambda: BytePairCodec(path))


def little_endian(ids: array) -> bytes:
    """Ids as unsigned 32-bit integers, lowest byte first."""
    return array("I", ids).tobytes()


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` (list of token ids) of every document.

    ``vocabulary`` is a file that every executor has under this path. A null or empty text
    has no ids; repeated rows stay repeated.
    """
    def make():
        own = codec(vocabulary)
        return lambda doc_id, text: [(doc_id, own.encode(text or ""))]

    return map_rows(docs.select("doc_id", "text"), "doc_id bigint, ids array<bigint>", make)


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``doc_id`` and ``ids``."""
    def make():
        own = codec(vocabulary)
        return lambda doc_id, ids: [(doc_id, own.decode(ids or []))]

    return map_rows(encoded.select("doc_id", "ids"), "doc_id bigint, text string", make)


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document.

    Encoding and decoding run in one pass, so that ids never leave the task. Columns:
    ``doc_id, n_tokens, ids_sha256`` (of the ids as little-endian unsigned 32-bit integers)
    ``, decoded_sha256``. A null text counts as empty.
    """
    def make():
        own = codec(vocabulary)

        def row(doc_id, text):
            ids = own.encode(text or "")
            return [(doc_id, len(ids), hashlib.sha256(little_endian(ids)).hexdigest(),
                     hashlib.sha256(own.decode(ids).encode("utf-8")).hexdigest())]
        return row

    return map_rows(docs.select("doc_id", "text"),
                    "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
                    make)
