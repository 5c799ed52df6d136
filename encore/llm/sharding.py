"""Weighted hash tree: a key descends from region to rack to shard by weighted hash draws.

At every level each child draws a number from the hash of the key and the child's name,
divided by the child's weight, and the smallest draw wins. A child whose weight stays as it
was keeps its draw, so a change of weights moves keys only between the subtree that changed
and its siblings; a new branch takes keys only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import running_total


@dataclass(frozen=True)
class Branch:
    """A region, rack or shard. A shard has a number and a weight; others sum their children."""

    name: str
    children: tuple["Branch", ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def grid(shards: int, shards_per_rack: int = 2, racks_per_region: int = 2) -> Branch:
    """A tree of equal shards, filled rack by rack and region by region.

    Trees of different sizes share few draws; :func:`grow` adds to one that is in use.
    """
    def level(children: list[Branch], size: int, kind: str) -> list[Branch]:
        return [Branch(f"{kind}{i // size}", tuple(children[i:i + size]))
                for i in range(0, len(children), size)]

    leaves = [Branch(f"shard{i}", shard=i) for i in range(shards)]
    racks = level(leaves, shards_per_rack, "rack")
    return Branch("root", tuple(level(racks, racks_per_region, "region")))


def grow(tree: Branch) -> Branch:
    """``tree`` with one more shard, in a region of its own, which takes keys only into itself."""
    def leaves(branch: Branch) -> list[int]:
        return [branch.shard] if branch.shard is not None else [
            s for c in branch.children for s in leaves(c)]

    new = max(leaves(tree), default=-1) + 1
    region = Branch(f"region of shard{new}", (Branch(f"shard{new}", shard=new),))
    return Branch(tree.name, (*tree.children, region))


def draw(key: Column, branch: Branch) -> Column:
    """An exponential draw at the rate of the branch's weight, the same for equal keys."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(branch.name)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(float(branch.weight))


def descend(key: Column, branch: Branch) -> Column:
    """The shard that ``key`` reaches below ``branch``; branches without weight get none."""
    if branch.shard is not None:
        return F.lit(branch.shard)
    open_ = [c for c in branch.children if c.weight > 0]
    if len(open_) == 1:
        return descend(key, open_[0])
    draws = [F.struct(draw(key, c).alias("draw"), F.lit(i).alias("child"))
             for i, c in enumerate(open_)]
    chosen = F.least(*draws)["child"]
    return F.element_at(F.array(*(descend(key, c) for c in open_)), chosen + 1)


def assign_shards(docs: DataFrame, tree: Branch, grown: Branch | None = None) -> DataFrame:
    """Put every document into a shard and number the rows of each shard from 0.

    Returns ``doc_id, text, size, shard, slot, grown_shard``: ``size`` is the text's UTF-8
    bytes plus one (a null text has none), and ``grown_shard`` the place in the tree
    ``grown`` (null without one). The shard depends on ``doc_id`` and the tree alone, also
    for a null id; rows that share an id share a shard and have slots of their own.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    placed = docs.select(
        "doc_id", "text",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        descend(key, tree).cast("int").alias("shard"),
        (descend(key, grown) if grown else F.lit(None)).cast("int").alias("grown_shard"))
    return running_total(placed, ["shard"], F.lit(1), [F.col("doc_id"), F.col("text_crc32")],
                         "slot")
