"""Repair of conversation structure by the cheapest edits.

A whole conversation is empty or has an optional system turn and then user and assistant turns
in alternation, ending with the assistant. Rows can be kept, given another role, deleted, and
empty turns can be inserted. Costs are found from the end of each conversation backwards: a
node is a number of rows dealt with and what the last turn was, an arc is one edit.

Often several cheapest ways exist. The one whose edit initials come first in the alphabet is
taken, by prefix doubling: arcs on cheapest ways are ranked by their first letter, then by the
first 2, 4, 8, ... letters of the best way that starts with them. Each step joins two ways of
half the length through the node where the first one ends. All conversations of a batch are
ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from encore.llm.common import share_package

RELABEL, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
EDITS = "DIKR"
#: What the last turn was: none yet, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that a user or assistant row becomes after each of them.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = ("", "system", "user", "assistant")
#: Where a conversation may end, and what the inserted turns cost elsewhere.
END_COSTS = (0, 2 * INSERT, INSERT, 0)
#: Rows that are ranked together.
BATCH_ROWS = 1 << 16

_SPACE = r"[\x20\x09-\x0D]"


def faults(rows: DataFrame) -> DataFrame:
    """Add ``fault``: ``blank``, ``duplicate``, ``truncated`` or null, whichever comes first.

    A blank text has only white space, a duplicate has the role and text of an earlier row of
    its conversation, a truncated text doesn't end with ``.``, ``!`` or ``?``. Of rows with
    equal ``turn`` the one with the smaller role and text is the earlier one.
    """
    last = F.regexp_extract("text", rf"([^\x20\x09-\x0D]){_SPACE}*\z", 1)
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return rows.withColumn("fault", F.when(last == "", "blank").when(
        F.row_number().over(copies) > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated"))


def plan(conversations: list[list[tuple[str, str | None]]]) -> list[tuple[int, str]]:
    """Cost and edit initials for each conversation, a list of ``(role initial, fault)``."""
    arcs, starts, totals = [], [], []
    for rows in conversations:
        first, ahead = 4 * len(totals), list(END_COSTS)
        costs = [ahead]
        for initial, fault in reversed(rows):
            extra = UNFINISHED if fault == "truncated" else 0
            here = [ahead[s] + DELETE for s in range(4)]
            if fault not in ("blank", "duplicate"):
                for state in range(4):
                    kept = _kept(state, initial)
                    here[state] = min(here[state], ahead[NEXT[state]] + RELABEL + extra,
                                      *([ahead[kept] + extra] if kept else []))
            for _ in range(2):
                here = [min(here[s], here[NEXT[s]] + INSERT) for s in range(4)]
            costs.append(here)
            ahead = here
        costs.reverse()
        starts.append(first)
        totals.extend(costs)
        arcs.append(_cheapest_arcs(rows, costs, first))
    if not conversations:
        return []
    table = np.full((4 * len(totals), 4), -1)
    found = np.array([a for part in arcs for a in part], np.int64).reshape(-1, 3)
    table[found[:, 0], found[:, 1]] = found[:, 2]
    ways = _least_ways(table, np.array(starts))
    return [(totals[s // 4][NONE], way) for s, way in zip(starts, ways)]


def _kept(state: int, initial: str) -> int:
    """What a kept row makes the last turn, or 0 where it can't stay as it is."""
    if initial == "s" and state == NONE:
        return SYSTEM
    return NEXT[state] if initial == ROLES[NEXT[state]][0] else 0


def _cheapest_arcs(rows: list, costs: list[list[int]], first: int) -> Iterator[tuple]:
    """``(node, edit, next node)`` of every edit on a cheapest way to the end."""
    for at, here in enumerate(costs):
        node = first + 4 * at
        for state in range(4):
            after = NEXT[state]
            if here[state] == here[after] + INSERT:
                yield node + state, 1, node + after
            if at == len(rows):
                continue
            (initial, fault), ahead = rows[at], costs[at + 1]
            extra = UNFINISHED if fault == "truncated" else 0
            if here[state] == ahead[state] + DELETE:
                yield node + state, 0, node + 4 + state
            if fault in ("blank", "duplicate"):
                continue
            kept = _kept(state, initial)
            if kept and here[state] == ahead[kept] + extra:
                yield node + state, 2, node + 4 + kept
            if here[state] == ahead[after] + RELABEL + extra:
                yield node + state, 3, node + 4 + after


def _least_ways(arcs: np.ndarray, starts: np.ndarray) -> list[str]:
    """The first of the ways from every start in alphabetical order, as edit initials.

    ``arcs[node, edit]`` is the next node or -1. ``rank`` orders arcs by the first letters of
    the best way through them, ``reached`` is the node where these letters end. Ways that are
    over stay in a last node, whose rank is the lowest.
    """
    nodes, over = len(arcs), len(arcs)
    arcs = np.vstack([arcs, np.full((1, 4), -1)])
    missing = arcs < 0
    ended = missing.all(axis=1)
    rank = np.where(missing, 5, np.arange(1, 5))
    reached = np.where(missing, over, arcs)
    rank[ended, 0] = 0
    every = np.arange(nodes + 1)
    letters, doubled = None, []
    while True:
        best = rank.argmin(axis=1)
        letters = best if letters is None else letters
        doubled.append(reached[every, best])
        if (doubled[-1][starts] == over).all():
            break
        ahead = rank[every, best][reached]
        _, rank = np.unique(rank * (rank.max() + 1) + ahead, return_inverse=True)
        rank = rank.reshape(arcs.shape)
        rank[missing] = rank.max() + 1
        rank[ended, 0] = -1
        rank += 1
        reached = doubled[-1][reached]
    paths = starts[:, None]
    for step in reversed(doubled):
        paths = np.stack([paths, step[paths]], axis=2).reshape(len(starts), -1)
    initials = np.frombuffer(EDITS.encode(), np.uint8)[letters[paths]]
    return [bytes(row[~end]).decode() for row, end in zip(initials, ended[paths])]


def apply(turns: list[dict], audit: str) -> list[tuple[str, str]]:
    """Role and text of the turns that the edits leave."""
    made, state, rows = [], NONE, iter(turns)
    for edit in audit:
        row = next(rows) if edit != "I" else {"text": ""}
        if edit == "D":
            continue
        state = _kept(state, row["role"][:1]) if edit == "K" else NEXT[state]
        made.append((row["role"] if edit == "K" else ROLES[state], row["text"]))
    return made


def _batches(rows: list[dict]) -> Iterator[list[dict]]:
    """Conversations in runs of about ``BATCH_ROWS`` rows and similar length."""
    part, longest = [], 0
    for row in sorted(rows, key=lambda r: len(r["turns"])):
        longest = len(row["turns"]) + 1
        if part and longest * len(part) >= BATCH_ROWS:
            yield part
            part = []
        part.append(row)
    if part:
        yield part


def repair(rows: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in ``rows`` (``conv_id, turn, role, text``).

    Rows count in the order of ``turn`` (null first), then role and text; other columns don't
    matter. Null roles and texts count as one space: such a text is blank, such a role can't be
    kept. Returns one row per ``conv_id``: ``gaps`` (turn numbers missing between the smallest
    and the largest), the rows with each fault (``blank, duplicate, truncated``), ``illegal``
    (neighbours that may not follow each other), ``cost``, ``audit`` (initials of keep, relabel,
    delete and insert, in order) and ``repaired``, the role and text of all turns that result.
    A conversation is repaired as one value, so one must fit into a row.
    """
    share_package(rows.sparkSession)
    text = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = rows.select("conv_id", F.col("turn").cast("bigint"), text("role"), text("text"))
    rows = faults(rows.repartition("conv_id"))  # the only shuffle: both groupings are within it
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "fault")))
    whole = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias(
            "gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        turns.alias("turns"))
    initials = F.transform("turns", lambda t: F.substring(t["role"], 1, 1))
    pairs = F.zip_with(F.slice(initials, 1, F.greatest(F.size("turns") - 1, F.lit(0))),
                       F.slice(initials, 2, F.size("turns")), lambda a, b: F.concat(a, b))
    whole = whole.withColumn("illegal", F.size(F.filter(
        pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("bigint"))
    kept = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal"]
    result = StructType([*(whole.schema[c] for c in kept), *StructType.fromDDL(
        "cost bigint, audit string, repaired array<struct<role: string, text: string>>")])
    arrow = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _batches(batch.to_pylist()):
                plans = plan([[(t["role"][:1], t["fault"]) for t in r["turns"]] for r in part])
                yield pa.RecordBatch.from_pylist(
                    [{**{c: r[c] for c in kept}, "cost": cost, "audit": audit, "repaired": [
                        dict(zip(("role", "text"), turn)) for turn in apply(r["turns"], audit)]}
                     for r, (cost, audit) in zip(part, plans)], schema=arrow)

    return whole.select(*kept, "turns").mapInArrow(run, result)

