"""Mix sources to target weights, in blocks of words.

The documents of a source are packed into blocks of a fixed number of words. A source's target
fixes how many slots it fills, a multinomial draw how many of them each output shard has, and
the n-th slot that it fills anywhere holds the block at place n of a pseudorandom permutation of
its blocks; when all have been used, the next permutation begins. Of a source's last block only
the words that its target still wants are taken. Slots and blocks meet in a join by index.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from encore.llm.common import local_frame, running_total, share_package, stored

#: A word with the white space after it.
WORD = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"


def targets(sizes: list[int], weights: list[float], limit: float = 3.0) -> list[float]:
    """Share out the sum of ``sizes`` by weight, but at most ``limit`` times each size.

    What is above the limit is shared among the others by weight until none is above it.
    """
    out, open_ = [0.0] * len(sizes), [i for i, (s, w) in enumerate(zip(sizes, weights)) if s and w]
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > limit * sizes[i]]
        for i in full or open_:
            out[i] = limit * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return out


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray,
             back: bool = False) -> np.ndarray:
    """Each index in a pseudorandom permutation, chosen by ``key``, of 0 to ``size`` - 1.

    A Feistel network permutes the next power of four; what falls outside goes through again.
    ``back`` gives the place of each index instead.
    """
    value, size, key = (np.asarray(a).astype(np.uint64) for a in (index, size, key))
    half = np.array([max(1, (int(s - 1).bit_length() + 1) // 2) for s in size.tolist()], np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    todo = np.arange(len(value))
    while len(todo):
        h, m = half[todo], mask[todo]
        left, right = value[todo] >> h, value[todo] & m
        for i in reversed(range(6)) if back else range(6):
            mixed = ((left if back else right) + key[todo] + np.uint64(i)) * np.uint64(
                0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(32))) & m
            left, right = (right ^ mixed, left) if back else (right, left ^ mixed)
        value[todo] = left << h | right
        todo = todo[value[todo] >= size[todo]]
    return value.astype(np.int64)


def cycle_key(number: np.ndarray, cycle: np.ndarray, seed: int) -> np.ndarray:
    """The key of a source's permutation in its first, second, ... pass over its blocks."""
    number, cycle = (np.asarray(a).astype(np.uint64) for a in (number, cycle))
    return (number * np.uint64(0xD6E8FEB86659FD93) + cycle * np.uint64(0xA0761D6478BD642F)
            + np.uint64(seed)) * np.uint64(0xE7037ED1A0B428DB)


def fill(sizes: np.ndarray, goals: np.ndarray, block: int, seed: int) -> tuple[np.ndarray, ...]:
    """How many slots each source needs for ``goals`` words, and the words its last slot takes.

    A source's last block may be short; the permutation says whether it is among those used in
    the last pass over the blocks.
    """
    blocks = -(-sizes // block)
    some = np.maximum(sizes, 1)
    cycle, rest = goals // some, goals % some
    missing = blocks * block - sizes
    at = permuted(np.maximum(blocks - 1, 0), np.maximum(blocks, 1),
                  cycle_key(np.arange(len(sizes)), cycle, seed), back=True)
    slots = -(-rest // block)
    slots = np.where(slots > at, -(-(rest + missing) // block), slots)
    before = (slots - 1) * block - np.where(slots - 1 > at, missing, 0)
    return cycle * blocks + slots, np.where(slots > 0, rest - before, block)


def draw_counts(totals: np.ndarray, shard: int, shards: int, seed: int) -> tuple[np.ndarray, ...]:
    """How many slots of each source come before ``shard``, and up to its end.

    Every slot falls on each shard with the same chance. The shards are halved again and again
    and a binomial draw says how many slots each half has; all shards meet the same draws on
    their way down, so together they hold every slot once.
    """
    low, high, before = 0, shards, np.zeros_like(totals)
    while high - low > 1:
        middle = (low + high) // 2
        left = np.random.default_rng([seed, low, high]).binomial(
            totals, (middle - low) / (high - low))
        if shard < middle:
            totals, high = left, middle
        else:
            before, totals, low = before + left, totals - left, middle
    return before, before + totals


class Mix:
    """A mix of ``docs`` (``doc_id, source, text``) in which sources have their target shares.

    ``weigh`` takes the sources, ordered by code point with null last, and returns their
    weights. ``max_sources`` bounds what the driver holds of them; more raise an error. The
    same documents, in any order and partitioning, give the same mix for the same ``seed``.
    Null and empty texts take no part.
    """

    def __init__(self, docs: DataFrame, weigh: Callable[[list[str | None]], list[float]],
                 block_words: int = 64, shard_blocks: int = 1024, limit: float = 3.0,
                 seed: int = 1, max_sources: int = 100_000):
        self.docs, self.block_words = docs, block_words
        spark = docs.sparkSession
        sizes = stored(docs.select(
            "doc_id", "source", F.xxhash64("text").alias("text_key"),
            F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast(
                "long").alias("size")), "sizes")
        found = sizes.groupBy("source").agg(F.sum("size")).limit(max_sources + 1).collect()
        if len(found) > max_sources:
            raise ValueError(f"more than {max_sources} sources")
        found.sort(key=lambda r: (r[0] is None, r[0] or ""))
        names, totals = [r[0] for r in found], [r[1] for r in found]
        goals = targets(totals, weigh(names), limit)
        rows = [(i, *r) for i, r in enumerate(zip(names, totals, goals))]
        self.sources = local_frame(
            spark, rows, "number int, name string, source_size long, target double")
        named = sizes.join(F.broadcast(self.sources), F.col("source").eqNullSafe(F.col("name")))
        #: Every row with its size, its source's number and the words before it in the source.
        self.places = stored(running_total(
            named.select("doc_id", "text_key", "size", "number", "source_size", "target"),
            ["number"], F.col("size"), [F.col("doc_id"), F.col("text_key")], "start"), "places")
        self.slots = self._slots(np.array(totals, np.int64), goals, shard_blocks, limit, seed)

    def _slots(self, sizes: np.ndarray, goals: list[float], shard_blocks: int, limit: float,
               seed: int) -> DataFrame:
        """``shard, number, turn, block, room``: which block fills each slot, and up to which word.

        Every source has its slots from its target; shards have about ``shard_blocks`` each.
        """
        # Rounded along the running total, so that small sources together keep their share.
        words = np.diff(np.floor(np.cumsum([0.0, *goals]) + 0.5 + 1e-6)).astype(np.int64)
        words = np.minimum(words, np.floor(limit * sizes + 1e-9).astype(np.int64))
        block_words = self.block_words
        slots, last = fill(sizes, words, block_words, seed)
        blocks = -(-sizes // block_words)
        shards = math.ceil(int(slots.sum()) / shard_blocks)
        schema = "shard bigint, number int, turn bigint, block bigint, room bigint"
        arrow = to_arrow_schema(StructType.fromDDL(schema))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (s for batch in batches for s in batch.column(0).to_pylist()):
                before, after = draw_counts(slots, shard, shards, seed)
                count = after - before
                number = np.repeat(np.arange(len(slots)), count)
                turn = np.arange(len(number)) + np.repeat(before - np.cumsum(count) + count, count)
                block = permuted(turn % blocks[number], blocks[number],
                                 cycle_key(number, turn // blocks[number], seed))
                room = np.where(turn == slots[number] - 1, last[number], block_words)
                columns = np.full(len(number), shard), number, turn, block, room
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, field.type) for c, field in zip(columns, arrow)], schema=arrow)

        # All in one step: each further one in a task would keep a Python worker of its own.
        spark = self.docs.sparkSession
        share_package(spark)
        return spark.range(shards).mapInArrow(run, schema)

    def parts(self) -> DataFrame:
        """What the mix takes: one row for each slot and document that its block has words of.

        Columns: ``shard, number, turn, doc_id, text_key, start, first, words`` - ``words``
        words from word ``first`` (from 0) of the document.
        """
        b, start, end = F.lit(self.block_words), F.col("start"), F.col("start") + F.col("size")
        covered = self.places.where("size > 0").withColumn("block", F.explode(F.sequence(
            F.floor(start / b), F.floor((end - 1) / b))))
        first = F.greatest(F.col("block") * b, start)
        held = covered.withColumn("from", first).join(self.slots, ["number", "block"])
        until = F.least(F.col("block") * b + F.col("room"), end)
        return held.where(until > F.col("from")).select(
            "shard", "number", "turn", "doc_id", "text_key", "start",
            (F.col("from") - start).alias("first"), (until - F.col("from")).alias("words"))

    def taken(self) -> DataFrame:
        """``doc_id, size, source_size, target, taken`` of every row: how much the mix takes."""
        used = self.parts().groupBy("number", "start").agg(F.sum("words").alias("used"))
        return self.places.join(used, ["number", "start"], "left").select(
            "doc_id", "size", "source_size", "target",
            F.when(F.col("size") > 0, F.coalesce("used", F.lit(0))).otherwise(0).alias("taken"))

    def documents(self) -> DataFrame:
        """The mix itself: the columns of ``docs``, one row for each part that was taken.

        ``text`` holds the part's words with their white space, ``n_chars``, if there is one,
        its length.
        """
        key = F.xxhash64("text").alias("_key")
        texts = self.docs.select("*", key).dropDuplicates(["doc_id", "_key"])
        wanted = self.parts().groupBy("doc_id", "text_key").agg(
            F.collect_list(F.struct("first", "words")).alias("_parts")).withColumnRenamed(
            "doc_id", "_id")
        joined = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id"))
                            & (F.col("_key") == F.col("text_key")))
        cut = joined.withColumn("_words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
        cut = cut.withColumn("_part", F.explode("_parts")).withColumn("text", F.array_join(F.slice(
            "_words", F.col("_part.first").cast("int") + 1, F.col("_part.words").cast("int")), ""))
        if "n_chars" in self.docs.columns:
            kind = self.docs.schema["n_chars"].dataType
            cut = cut.withColumn("n_chars", F.length("text").cast(kind))
        return cut.select(*self.docs.columns)
