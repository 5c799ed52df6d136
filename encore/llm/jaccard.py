"""Near-duplicate documents: a Jaccard join on word n-grams along chosen paths.

Each run sends a document down a path: the next step is the n-gram that hashes lowest under
the path so far, so that similar documents choose the same steps. Documents that share a path
form a bucket. Small buckets are compared pair by pair; larger ones are split by one more
step, up to a given depth, and what is still together then is compared in blocks. Runs are
repeated with other hashes until the target recall is met: a pair of Jaccard similarity s
shares d steps with probability s**d in each run.

Documents with the same n-grams are one member, so copies are never expanded into pairs.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from encore.llm.common import map_rows, share_package, stored, to_batch

WORDS = re.compile(r"\w+")
#: Buckets up to this size are compared as they are; blocks of larger ones have this size.
SMALL_BUCKET = 64
BLOCK = 256


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_ngrams(text: str | None, n: int = 5) -> np.ndarray:
    """Distinct hashes of all runs of ``n`` lower-case words; a shorter text is one run."""
    words = [zlib.crc32(w.encode("utf-8", "replace")) for w in WORDS.findall((text or "").lower())]
    hashes = np.array(words, np.uint64)
    total = np.zeros(max(min(1, len(words)), len(words) - n + 1), np.uint64)
    for i in range(min(n, len(words))):
        total = _mix(total + hashes[i:i + len(total)] + np.uint64(i))
    return np.unique(total)


def member(ngrams: np.ndarray) -> int:
    """A number for a set of n-grams."""
    return int.from_bytes(hashlib.blake2b(ngrams.tobytes(), digest_size=8).digest(), "big",
                          signed=True)


def chosen_paths(ngrams: np.ndarray, runs: int, depth: int) -> list[list[int]]:
    """For each run the path after one step, two steps and so on.

    Every step is drawn from all n-grams, so that two texts share it with the probability of
    their similarity, however short they are.
    """
    path = _mix(np.arange(1, runs + 1, dtype=np.uint64))
    steps = []
    for _ in range(depth):
        chosen = _mix(ngrams[None, :] ^ path[:, None]).argmin(axis=1)
        path = _mix(path + ngrams[chosen])
        steps.append(path.view(np.int64))
    return np.stack(steps, axis=1).tolist()


def runs_for(recall: float, similarity: float, depth: int) -> int:
    """Runs after which a pair at the threshold has met with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** depth))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share."""
    if len(sets) == 2:
        own = np.diag([len(s) for s in sets])
        return own + (1 - np.eye(2)) * len(np.intersect1d(*sets, assume_unique=True))
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    met = count[column] > 1
    place = np.cumsum(count > 1) - 1
    owner, column = owner[met], place[column[met]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        shared += has @ has.T
    return shared


def linked(rows: list[tuple], similarity: float) -> Iterator[tuple[int, int, int]]:
    """``member, links, root`` of every member that is near another one of a comparison.

    A row is ``comparison, bucket, across, side, member, copies, buckets, ngrams``. A pair
    that shares several buckets counts in the lowest of them only. ``root`` is the lowest
    member that can be reached here.
    """
    rows = [*{r[4]: r for r in rows}.values()]
    if len(rows) < 2:
        return
    sets = [np.frombuffer(r[7], np.uint32) for r in rows]
    size = np.array([len(s) for s in sets], float)
    shared = shared_counts(sets)
    near = np.triu(shared >= similarity * (size[:, None] + size - shared) - 1e-9, 1)
    if rows[0][2]:
        side = np.array([r[3] for r in rows])
        near &= side[:, None] != side
    buckets = [set(r[6]) for r in rows]
    links, root = [0] * len(rows), list(range(len(rows)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, j in zip(*(x.tolist() for x in near.nonzero())):
        if min(buckets[i] & buckets[j]) == rows[0][1]:
            links[i] += rows[j][5]
            links[j] += rows[i][5]
            a, b = top(i), top(j)
            low, high = (a, b) if rows[a][4] < rows[b][4] else (b, a)
            root[high] = low
    for i, r in enumerate(rows):
        if links[i]:
            yield r[4], links[i], rows[top(i)][4]


def components(edges: DataFrame) -> DataFrame:
    """``member, root`` for the connected parts of ``member, root`` edges.

    Every round hangs the neighbours of each node on the lowest of them, first the higher
    ones and then the lower ones, until each part is a star. Parts never meet in one task.
    """
    def lowest(pairs: DataFrame) -> DataFrame:
        low = stored(pairs.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        return pairs.join(low, "a").withColumn("low", F.least("a", "low"))

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    now = stored(edges.where("member <> root").select(
        F.greatest("member", "root").alias("a"), F.least("member", "root").alias("b")).distinct(),
        "edges")
    before = None
    while (after := state(now)) != before:
        before = after
        both = now.union(now.select("b", "a"))
        met = lowest(lowest(both).where("b > a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        now = stored(met.select("a", F.col("low").alias("b")).union(
            met.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct(),
            "edges")
    return now.select(F.col("a").alias("member"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, n: int = 5, depth: int = 3,
                    recall: float = 0.995) -> DataFrame:
    """The class of near duplicates of every document and its number of links.

    Returns ``doc_id, class_id, links``: ``class_id`` is the smallest ``doc_id`` that can be
    reached over pairs of at least ``similarity``, and ``links`` counts the other rows that
    are that similar to this one, copies included. A text without words is in a class of its
    own and has no links. Every candidate pair is checked on its whole sets of n-grams.
    """
    spark = docs.sparkSession
    runs = runs_for(recall, similarity, depth)

    def scan():
        def row(doc_id, text, text_key):
            ngrams = word_ngrams(text, n)
            if not len(ngrams):
                return [(doc_id, text_key, None, None)]
            return [(doc_id, text_key, member(ngrams), chosen_paths(ngrams, runs, depth))]
        return row

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    scanned = stored(map_rows(keyed, "doc_id bigint, text_key bigint, member bigint, "
                              "paths array<array<bigint>>", scan), "scanned")
    members = stored(scanned.where("member is not null").groupBy("member").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
        F.coalesce(F.min_by("text_key", "doc_id"), F.min("text_key")).alias("text_key"),
        F.any_value("paths").alias("paths")), "members")

    # All steps of all runs at once: a member's bucket in a run is the first one small enough.
    steps = members.select("member", F.posexplode("paths").alias("run", "path")).select(
        "member", "run", F.posexplode("path").alias("level", "step"))
    sizes = stored(steps.groupBy("step").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("member")).alias("who")).where(
        "size > 1"), "sizes")
    ends = steps.join(sizes, "step").where(
        (F.col("size") <= SMALL_BUCKET) | (F.col("level") == depth - 1))
    # Buckets with the same members are one.
    wanted = ends.groupBy("member").agg(F.collect_set(F.struct(
        "run", "level", F.xxhash64("size", "who").alias("bucket"), "size")).alias("own"))
    wanted = wanted.join(members.select(
        "member", F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "copies"), "member")

    def spread():
        def row(text, known, copies, own):
            ngrams = word_ngrams(text, n)
            if member(ngrams) != known:  # another text with this key
                return
            data = ngrams.astype(np.uint32)
            data = np.unique(data).tobytes()
            ends = {}
            for b in sorted(own, key=lambda b: b["level"]):
                ends.setdefault(b["run"], (b["bucket"], b["size"]))
            ends = {*ends.values()}
            buckets = [bucket for bucket, _ in ends]
            for bucket, size in ends:
                blocks = -(-size // BLOCK) if size > SMALL_BUCKET else 1
                side = known % blocks
                for other in range(blocks):
                    pair = (min(side, other), max(side, other))
                    name = zlib.crc32(b"%d,%d" % pair) if blocks > 1 else 0
                    yield (bucket ^ name, bucket, side != other, side, known, copies,
                           buckets, data)
        return row

    schema = ("comparison bigint, bucket bigint, across boolean, side int, member bigint, "
              "copies bigint, buckets array<bigint>, ngrams binary")
    # Copies without an id can't be told apart, so one of them stands for all.
    texts = keyed.where("doc_id is not null").union(
        keyed.where("doc_id is null").dropDuplicates(["text"]))
    texts = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id"))
                       & (F.col("text_key") == F.col("_key")))
    spread_out = map_rows(texts.select("text", "member", "copies", "own"), schema, spread)
    arrow = to_arrow_schema(StructType.fromDDL("member bigint, links bigint, root bigint"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come ordered by comparison; one comparison is held at a time."""
        held: list[tuple] = []
        out: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and held[0][:3] != row[:3]:
                    out += linked(held, similarity)
                    held = []
                    if len(out) > 10_000:
                        yield to_batch(out, arrow)
                        out = []
                held.append(row)
        out += linked(held, similarity)
        if out:
            yield to_batch(out, arrow)

    share_package(spark)
    found = stored(spread_out.repartition("comparison").sortWithinPartitions(
        "comparison", "bucket", "across").mapInArrow(
        compare, "member bigint, links bigint, root bigint"), "links")
    roots = components(found.select("member", "root"))
    links = found.groupBy("member").agg(F.sum("links").alias("links"))
    about = members.drop("paths").join(links, "member", "left").join(roots, "member", "left")
    about = about.withColumn("root", F.coalesce("root", "member"))
    lowest = about.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    about = stored(about.join(lowest, "root").select(
        "member", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")),
        "classes")
    return scanned.select("doc_id", "member").join(about, "member", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"))


def keep_representatives(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates, with all its columns: the lowest id.

    Ids are taken to be unique, as they are after exact deduplication.
    """
    kept = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(
        F.col("doc_id").alias("_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
