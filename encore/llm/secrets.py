"""Credentials in text, found by formats that are learned from labelled ones.

Three patterns label credentials: values assigned to a telling name, cloud access keys and
long hexadecimal strings. From a bounded sample of them a probabilistic automaton is learned
for each label: their prefix tree is folded together wherever two states continue and end in
statistically compatible ways. Every string in the corpus that could be a credential is then
scored by the automata, so that one without a telling name or prefix is found by its format.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import map_rows, stored

#: Label, pattern, group that holds the credential, and its least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
#: The label of a string that only its format gives away.
BY_FORMAT = "format"
#: Any other string that may be a credential: as long as the shortest that a pattern labels, with
#: a letter, and no plain word: it has a digit, or a capital after a small letter.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9]|[A-Za-z+/_=-]*[a-z][A-Z])"
                       r"[A-Za-z0-9+/_=-]{6,}")
#: Kinds as they are listed.
ORDER = {kind: i for i, kind in enumerate([*(p[0] for p in PATTERNS), BY_FORMAT])}


def labelled_spans(text: str) -> list[tuple[str, int, int, str]]:
    """``kind, start, end, credential`` of what the patterns find, without overlap per kind."""
    return [(kind, m.start(), m.end(), m[group]) for kind, pattern, group, least in PATTERNS
            for m in pattern.finditer(text) if len(m[group]) >= least]


def other_candidates(text: str, taken: list[tuple[str, int, int, str]]) -> Iterable[tuple]:
    """Credential-like strings outside the labelled spans."""
    spans = sorted((start, end) for _, start, end, _ in taken)
    at, reached = 0, 0  # how far the spans that begin before the string's end reach
    for m in CANDIDATE.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            reached = max(reached, spans[at][1])
            at += 1
        if reached <= m.start() and re.search("[A-Za-z]", m[0]):
            yield BY_FORMAT, m.start(), m.end(), m[0]


class Automaton:
    """A probabilistic automaton folded from the prefix tree of example strings.

    Two states are compatible when the shares of strings that end there, and that go on with
    each character, differ by no more than the Hoeffding bound at ``alpha``, and the same
    holds for the states that follow.
    """

    def __init__(self, examples: Iterable[str], alpha: float = 0.05):
        self.spread = math.sqrt(0.5 * math.log(2 / alpha))
        self.next: list[dict[str, int]] = [{}]
        self.taken: list[Counter] = [Counter()]
        self.ends, self.visits = [0], [0]
        examples = sorted(examples)
        for example in examples:
            self._grow(example)
        self._fold()
        self.alphabet = len({c for e in examples for c in e}) or 1
        scores = sorted(self.score(e) for e in examples)
        #: Nineteen in twenty examples score at least this.
        self.usual = scores[len(scores) // 20] if scores else 0.0
        self.shortest = min(map(len, examples), default=0)

    def _grow(self, example: str) -> None:
        state = 0
        self.visits[0] += 1
        for char in example:
            self.taken[state][char] += 1
            if char not in self.next[state]:
                self.next[state][char] = len(self.next)
                self.next.append({})
                self.taken.append(Counter())
                self.ends.append(0)
                self.visits.append(0)
            state = self.next[state][char]
            self.visits[state] += 1
        self.ends[state] += 1

    def _alike(self, x: int, n: int, y: int, m: int) -> bool:
        return abs(x / n - y / m) <= self.spread * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            if not self._alike(self.ends[a], n, self.ends[b], m):
                return False
            for char in self.taken[a].keys() | self.taken[b].keys():
                if not self._alike(self.taken[a][char], n, self.taken[b][char], m):
                    return False
                if char in self.next[a] and char in self.next[b]:
                    pairs.append((self.next[a][char], self.next[b][char]))
        return True

    def _merge(self, a: int, b: int) -> None:
        """Add the subtree of ``b`` to ``a`` and what follows it."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            self.taken[a] += self.taken[b]
            for char, after in self.next[b].items():
                if char in self.next[a]:
                    pairs.append((self.next[a][char], after))
                else:
                    self.next[a][char] = after

    def _fold(self) -> None:
        """Breadth first, merge each new state into the first compatible settled one."""
        settled, waiting = [0], deque((0, c) for c in sorted(self.next[0]))
        while waiting:
            parent, char = waiting.popleft()
            state = self.next[parent][char]
            if state in settled:
                continue
            for old in settled:
                if self._compatible(old, state):
                    self.next[parent][char] = old
                    known = {*self.next[old]}
                    self._merge(old, state)
                    waiting.extend((old, c) for c in sorted(self.next[old].keys() - known))
                    break
            else:
                settled.append(state)
                waiting.extend((state, c) for c in sorted(self.next[state]))

    def score(self, text: str) -> float:
        """Mean log likelihood of a character; an unseen step counts as one in a thousand."""
        state, total = 0, 0.0
        for char in text:
            seen = self.taken[state][char] if state is not None else 0
            total += math.log(seen / self.visits[state]) if seen else math.log(1e-3)
            state = self.next[state].get(char) if seen else state
        return total / max(1, len(text))

    def likelihood(self, text: str) -> float:
        """1 for a string as likely as the examples, towards 0 the less likely it is."""
        if len(text) < self.shortest:
            return 0.0
        return min(1.0, math.exp(self.score(text) - self.usual))


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, candidates``: labelled spans and other credential-like strings per document."""
    def make():
        def row(doc_id, text):
            spans = labelled_spans(text or "")
            spans += other_candidates(text or "", spans)
            return [(doc_id, [dict(zip(("kind", "start", "end", "value"), s)) for s in spans])]
        return row

    return map_rows(
        docs.select("doc_id", "text"),
        "doc_id bigint, candidates array<struct<kind string, start bigint, end bigint, "
        "value string>>", make)


def learn_formats(candidates: DataFrame, max_examples: int = 400,
                  max_length: int = 200) -> dict[str, Automaton]:
    """An automaton per label from at most ``max_examples`` distinct credentials of each.

    ``max_length`` bounds the characters of an example; longer strings are scored all the same.
    The examples are those with the smallest hashes, so the sample doesn't depend on order.
    """
    found = candidates.select(F.inline("candidates")).where(F.length("value") <= max_length)
    formats = {}
    for kind, *_ in PATTERNS:
        sample = found.where(F.col("kind") == kind).select("value").distinct().orderBy(
            F.xxhash64("value"), "value").limit(max_examples).collect()
        if sample:
            formats[kind] = Automaton(row[0] for row in sample)
    return formats


def find_secrets(docs: DataFrame, least_likelihood: float = 0.8) -> DataFrame:
    """Every document with the credentials in its whole text.

    Returns ``doc_id`` and ``spans``, a list of ``kind, start, end`` (code points, end
    exclusive) and ``likelihood`` (0 to 1, the best of the learned formats), by start and
    then kind. Labelled spans stay however they score; other strings are kept, as ``format``,
    from ``least_likelihood`` on. A null or empty text has none; repeated rows stay repeated.
    """
    candidates = stored(find_candidates(docs), "candidates")
    shared = docs.sparkSession.sparkContext.broadcast(learn_formats(candidates))

    def make():
        formats = [*shared.value.values()]

        def row(doc_id, found):
            spans = []
            for c in found:
                best = max((f.likelihood(c["value"]) for f in formats), default=0.0)
                if c["kind"] != BY_FORMAT or best >= least_likelihood:
                    spans.append({"kind": c["kind"], "start": c["start"], "end": c["end"],
                                  "likelihood": best})
            return [(doc_id, sorted(spans, key=lambda s: (s["start"], ORDER[s["kind"]])))]
        return row

    return map_rows(candidates, "doc_id bigint, spans array<struct<kind string, start bigint, "
                    "end bigint, likelihood double>>", make)
