"""Passages of test items inside documents, found by winnowing.

Of every window of consecutive word groups (k-grams) the one with the smallest hash is kept as
a fingerprint. Two texts that share ``SPAN`` words or more share such a window whole and so
the fingerprint in it: joining the fingerprints misses no shared passage. Around every shared
fingerprint the equal words are then followed to both sides, and the passage counts when it
has ``SPAN`` words. Items with fewer words are looked for as a whole, by a hash of all of them.

Documents send only fingerprints that a bit filter of the items' fingerprints lets through.
The filter has a fixed size however many items there are; what it lets through by chance
drops out in the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import map_rows, stored

#: Consecutive words that make a shared passage.
SPAN = 10
#: Words in a k-gram; ``SPAN - GRAM + 1`` k-grams make a window.
GRAM = 5
#: Bits of the filter, as a power of two (2 MB).
FILTER_BITS = 24
#: Bytes of text that are hashed at once.
PIECE = 1 << 17

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE)
#: UTF-8 bytes of words: digits, letters, and everything beyond ASCII.
_IN_WORD = ((_LOWER >= 48) & (_LOWER <= 57)) | ((_LOWER >= 97) & (_LOWER <= 122)) | (_LOWER >= 128)
_VALUE = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER] * _IN_WORD

_HIT = "size int, at int, hash bigint, before array<string>, after array<string>"


class Words:
    """Byte ranges and hashes of the words of a UTF-8 text, a piece of it at a time."""

    def __init__(self, text: str | None):
        self.text = (text or "").encode()
        data = np.frombuffer(self.text, np.uint8)
        parts = [self._piece(data, *cut) for cut in self._cuts(data)]
        self.starts, self.ends, self.hashes = (
            np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3

    @staticmethod
    def _cuts(data: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pieces that end where no word does, however long a word is."""
        start = 0
        while start < len(data):
            end = start + PIECE
            while end < len(data) and (inside := _IN_WORD[data[end:end + PIECE]]).all():
                end += PIECE
            end = min(len(data), end + int((~inside).argmax())) if end < len(data) else len(data)
            yield start, end
            start = end

    @staticmethod
    def _piece(data: np.ndarray, start: int, end: int) -> tuple[np.ndarray, ...]:
        part = data[start:end]
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = _IN_WORD[part]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        powers, inverse = _powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUE[part] * powers[:len(part)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * inverse[starts]
        return starts + start, ends + start, hashes ^ (hashes >> np.uint64(31))

    def __len__(self) -> int:
        return len(self.starts)

    def word(self, at: int) -> str:
        return self.text[self.starts[at]:self.ends[at]].lower().decode()

    def grams(self, size: int) -> np.ndarray:
        """Hash of every run of ``size`` consecutive words."""
        n = max(0, len(self) - size + 1)
        total = np.zeros(n, np.uint64)
        for i in range(size if n else 0):
            total = total * _FACTOR + self.hashes[i:i + n]
        return (total ^ (total >> np.uint64(29))) * _FACTOR


_tables = [np.ones(1, np.uint64)] * 2


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash factor and of its inverse, at least ``n`` of each."""
    if len(_tables[0]) < n:
        for i, base in enumerate((int(_FACTOR), pow(int(_FACTOR), -1, 1 << 64))):
            factors = np.full(max(n, PIECE + 1), base, np.uint64)
            factors[0] = 1
            _tables[i] = np.cumprod(factors, dtype=np.uint64)
    return _tables


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash of every ``window`` in a row, the last one of equals."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)[:, ::-1]
    places = np.arange(window - 1, len(hashes)) - views.argmin(axis=1)
    return places[np.flatnonzero(np.diff(places, prepend=-1))]


def fingerprints(words: Words, sizes: list[int], passes: np.ndarray | None = None) -> list[tuple]:
    """Fingerprints with the words around them that can belong to one passage.

    ``sizes`` are the passage lengths to find: ``SPAN`` by winnowing, shorter ones by a hash of
    all words. With the filter ``passes`` only fingerprints that it knows are returned.
    """
    found = []
    for size in sizes:
        gram = GRAM if size == SPAN else size
        hashes = words.grams(gram)
        places = winnow(hashes, SPAN - GRAM + 1) if size == SPAN else np.arange(len(hashes))
        if passes is not None:
            bit = hashes[places] >> np.uint64(64 - FILTER_BITS)
            places = places[(passes[bit >> np.uint64(3)] >> (bit & np.uint64(7)) & 1) > 0]
        for at in places.tolist():
            before = range(at - 1, max(-1, at - 1 - (size - gram)), -1)
            after = range(at, min(len(words), at + size))
            found.append((size, at, int(hashes[at].view(np.int64)), [*map(words.word, before)],
                          [*map(words.word, after)]))
    return found


def _bit_filter(items: DataFrame) -> np.ndarray:
    """A bit for every hash prefix among the items' fingerprints, collected in fixed size."""
    places = items.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("bit"))
    found = places.groupBy(F.expr("bit div 32").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit % 32 AS int)))").alias("bits")).toArrow()
    words = np.zeros(1 << (FILTER_BITS - 5), "<u4")
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    return words.view(np.uint8)


def _equal_from_start(one: Column, other: Column) -> Column:
    """How many elements two lists share before the first difference."""
    same = F.zip_with(one, other, lambda a, b: F.coalesce(a == b, F.lit(False)))
    differs = F.array_position(same, False)
    return F.when(differs == 0, F.size(same)).otherwise(differs - 1).cast("int")


def _covered(spans: Column) -> Column:
    """Number of words inside any of the ``(first, end)`` spans."""
    add = lambda state, span: F.struct(
        F.greatest(state["end"], span["end"]).alias("end"),
        (state["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(state["end"], span["first"]))
         ).alias("words"))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("int").alias("words"))
    return F.aggregate(F.array_sort(spans), start, add, lambda state: state["words"])


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Words of ``docs`` (``doc_id, text``) that lie in passages of ``items`` (``item_id, text``).

    One row per document row: ``doc_id, n_words, n_hit``, ``spans`` (first word and the one after
    the last, sorted, may overlap) and ``item_ids`` (text, sorted, each once). Words are runs of
    ASCII letters and digits and of anything beyond ASCII, compared without ASCII case. A passage
    has ``SPAN`` words, or all words of a shorter item. Null and empty texts have no words; a
    passage of an item without an id counts as hit but names no item.
    """
    spark = docs.sparkSession

    def item_rows() -> Callable[..., Iterator[tuple]]:
        def rows(item: str | None, text: str | None) -> Iterator[tuple]:
            words = Words(text)
            if len(words):
                for print_ in fingerprints(words, [min(SPAN, len(words))]):
                    yield item, *print_
        return rows

    known = stored(map_rows(items.select(F.col("item_id").cast("string"), "text"),
                            f"item_id string, {_HIT}", item_rows), "item-fingerprints")
    sizes = sorted(r.size for r in known.select("size").distinct().collect())
    passes = spark.sparkContext.broadcast(_bit_filter(known))

    def document_rows() -> Callable[..., Iterator[tuple]]:
        bits = passes.value

        def rows(doc_id, text: str | None) -> Iterator[tuple]:
            words = Words(text)
            yield doc_id, len(words), [dict(zip(("size", "at", "hash", "before", "after"), found))
                                       for found in fingerprints(words, sizes, bits)]
        return rows

    kind = docs.schema["doc_id"].dataType.simpleString()
    read = map_rows(docs.select("doc_id", "text"),
                    f"doc_id {kind}, n_words bigint, found array<struct<"
                    + ", ".join(c.replace(" ", ": ", 1) for c in _HIT.split(", ")) + ">>",
                    document_rows)
    read = stored(read.withColumn("row", F.monotonically_increasing_id()), "document-fingerprints")
    theirs = known.select("item_id", "size", "hash", F.col("before").alias("item_before"),
                          F.col("after").alias("item_after"))
    back = _equal_from_start(F.col("before"), F.col("item_before"))
    ahead = _equal_from_start(F.col("after"), F.col("item_after"))
    span = F.struct((F.col("at") - F.col("back")).alias("first"),
                    (F.col("at") + F.col("ahead")).alias("end"))
    hits = (read.select("row", F.inline("found")).join(theirs, ["size", "hash"])
            .select("row", "item_id", "size", "at", back.alias("back"), ahead.alias("ahead"))
            .where(F.col("back") + F.col("ahead") >= F.col("size"))
            .groupBy("row").agg(F.array_sort(F.collect_set(span)).alias("spans"),
                                F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    none = lambda name: F.coalesce(name, F.array().cast(hits.schema[name].dataType))
    return read.join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long").alias(
            "n_hit"), none("spans").alias("spans"), none("item_ids").alias("item_ids"))
