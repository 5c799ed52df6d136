"""Conversation repair against a search of all ways. All conversations are made up."""

from __future__ import annotations

import heapq
import random

from encore.llm import conversations


def brute(rows):
    """Cheapest cost and first edits in the alphabet: best-first over whole edit strings."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(heap)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, audit
        wanted = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, audit + "I", at, wanted))
        if at < len(rows):
            role, fault = rows[at]
            extra = 5 if fault == "truncated" else 0
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                heapq.heappush(heap, (cost + 1 + extra, audit + "R", at + 1, wanted))
                if role == wanted or (role == "s" and last == ""):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role))


def test_plans_equal_a_full_search():
    draw = random.Random(5)
    made = [[(draw.choice("uuaas x"), draw.choice([None, None, None, "blank", "truncated",
                                                   "duplicate"]))
             for _ in range(draw.choice([0, 1, 2, 3, 5, 8, 13, 40]))] for _ in range(400)]
    assert conversations.plan(made) == [brute(rows) for rows in made]
    assert conversations.plan([]) == []


def test_faults_edits_and_result(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"),
            (1, 3, "user", "Hello?"), (1, 4, "user", " \t"),
            (2, None, None, None), (2, 7, "user", "One. "), (2, 9, "assistant", "cut off"),
            (3, 0, "assistant", "")]
    frame = spark.createDataFrame([(*r, "x") for r in rows],
                                  "conv_id int, turn int, role string, text string, fault string")
    got = {r.conv_id: r for r in conversations.repair(frame).collect()}
    one, two, three = (got[i] for i in (1, 2, 3))
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (1, 1, 1, 0, 3)
    assert (one.cost, one.audit) == (5, "KKDRD")
    assert [tuple(t) for t in one.repaired] == [
        ("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello?")]
    assert (two.gaps, two.blank, two.truncated, two.cost, two.audit) == (1, 1, 1, 6, "DDD")
    assert (three.cost, three.audit, three.repaired) == (2, "D", [])
    assert conversations.repair(frame.limit(0)).count() == 0


def test_a_long_conversation(spark):
    rows = spark.range(20_000).selectExpr(
        "1 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
        "concat(id, '.') AS text")
    found = conversations.repair(rows).first()
    assert (found.cost, found.audit, len(found.repaired)) == (0, "K" * 20_000, 20_000)
