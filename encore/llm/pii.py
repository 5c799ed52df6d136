"""Pseudonyms that keep the format of personal data.

Card numbers, telephone numbers, network addresses, dates and the names in e-mail addresses
are recognised, validated and replaced by a keyed permutation of all values of their format
(a Feistel network that walks on until it is back inside the format). Equal values get equal
pseudonyms in every document, different values different ones, and the key turns them back.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame

from encore.llm.common import map_rows

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

#: Kinds that their form and value settle.
PLAIN = re.compile(
    r"(?P<date>(?<![\d.-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![\d-]|[./]\d))"
    r"|(?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d))", re.ASCII)
#: Digits and marks in which cards and telephone numbers may stand side by side.
NUMBERS = re.compile(r"[+(]?\d[\d ().+-]{10,}\d", re.ASCII)
START = re.compile(r"[+(]|(?<!\d)\d", re.ASCII)
CARD = re.compile(r"\d(?:[ -]?\d){12,18}(?!\d)", re.ASCII)
PHONE = re.compile(r"(?:(?<!\w)\+\d{1,3}[ .-]?)?(?:(?<!\d)\(\d{3}\)[ .-]?|(?<!\d)\d{3}[ .-])\d{3}[ .-]"
                   r"\d{4}(?!\d)", re.ASCII)
EMAIL = re.compile(r"(?<![\w.+-])([\w.+-]+)(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)")


def permute(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of the numbers from 0 to ``size`` - 1, or its inverse."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    rounds = range(ROUNDS)
    while True:
        left, right = value >> half, value & mask
        for i in reversed(rounds) if back else rounds:
            side = left if back else right
            mixed = hashlib.blake2b(b"%d:%d:%d" % (i, size, side), key=key, digest_size=16)
            bits = int.from_bytes(mixed.digest(), "big") & mask
            left, right = (right ^ bits, left) if back else (right, left ^ bits)
        value = left << half | right
        if value < size:
            return value


def checksum(digits: str) -> int:
    """The check digit that a card number with these leading digits ends in."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    new = iter(digits)
    return "".join([next(new) if c.isdigit() else c for c in shape])


def _change_digits(digits: str, key: bytes, back: bool) -> str:
    """Other digits with the same two check sums, doubling from the last or the one before.

    A longer number around them is then valid exactly if it was before, so that the new text
    is read like the old one.
    """
    size, body, last = len(digits) - 1, digits[:-1], int(digits[-1])
    rest, after = last - checksum(body), checksum(digits)
    while True:
        body = f"{permute(int(body), 10 ** size, key, back):0{size}}"
        new = body + str((checksum(body) + rest) % 10)
        if checksum(new) == after:
            return new


def card(text: str, key: bytes, back: bool) -> str:
    return _refill(text, _change_digits(re.sub(r"\D", "", text), key, back))


def phone(text: str, key: bytes, back: bool) -> str:
    """The country code stays, the ten digits after it change."""
    digits = re.sub(r"\D", "", text)
    return _refill(text, digits[:-10] + _change_digits(digits[-10:], key, back))


def ip(text: str, key: bytes, back: bool) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in text.split(".")):
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, back)
    return ".".join(str(b) for b in value.to_bytes(4, "big"))


def date(text: str, key: bytes, back: bool) -> str | None:
    """Days from 1900 to 2099; equal days are equal whatever way they are written.

    With slashes the day comes first, or the month where that is no date. Days after the 12th
    become such days, so that a date with the month first is read like that again.
    """
    forms = ["%Y-%m-%d"] if text[4] == "-" else [f"%d{text[2]}%m{text[5]}%Y"]
    if text[2] == text[5] == "/":
        forms.append("%m/%d/%Y")
    for form in forms:
        try:
            day = datetime.datetime.strptime(text, form)
        except ValueError:
            continue
        late, number = day.day > 12, day.toordinal()
        if not FIRST_DAY <= number <= LAST_DAY:
            return None
        while True:
            number = FIRST_DAY + permute(number - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, back)
            new = datetime.date.fromordinal(number)
            if (new.day > 12) == late:
                return new.strftime(form)
    return None


def email_name(text: str, key: bytes, back: bool) -> str:
    """Letters become letters and digits digits; case, marks and the domain stay."""
    sizes = [(10, "0") if "0" <= c <= "9" else (26, "a") if "a" <= c <= "z" else (26, "A")
             if "A" <= c <= "Z" else (1, c) for c in text]
    value, size = 0, 1
    for c, (n, base) in zip(text, sizes):
        value, size = value * n + ord(c) - ord(base), size * n
    value = permute(value, size, key, back) if size > 1 else value
    out = []
    for n, base in reversed(sizes):
        value, place = divmod(value, n)
        out.append(chr(ord(base) + place))
    return "".join(reversed(out))


CHANGES = {"card": card, "phone": phone, "ip": ip, "date": date, "email": email_name}


def _cards(text: str, start: int, first: bool) -> Iterator[int]:
    """Where valid card numbers from ``start`` end.

    Groups of one or two digits are read as a card only where a row of digits begins
    (``first``); further on they are columns of figures.
    """
    longest = CARD.match(text, start)
    for end in range(longest.end() if longest else 0, start + 12, -1):
        if text[end - 1] in " -" or end < longest.end() and text[end] not in " -":
            continue
        groups = re.split("[ -]", text[start:end])
        digits = "".join(groups)
        if len(digits) < 13:
            return
        if (first or min(map(len, groups)) > 2) and checksum(digits[:-1]) == int(digits[-1]):
            yield end


def numbers(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of cards and telephone numbers outside the ``taken`` places.

    Where they could be read in several ways, the one that covers the most digits counts, and
    of equal ones the one with the most numbers.
    """
    out = []
    for run in NUMBERS.finditer(text):
        near = [t for t in taken if t[0] < run.end() and run.start() < t[1]]
        found = []
        for at in START.finditer(text, run.start(), run.end()):
            start = at.start()
            if number := PHONE.match(text, start):
                found.append((number.end(), start, "phone"))
            if at[0] not in "+(":
                first = not re.search(r"[0-9][ -]$", text[max(0, start - 2):start])
                found += [(end, start, "card") for end in _cards(text, start, first)]
        found = sorted(f for f in found if not any(f[1] < t[1] and t[0] < f[0] for t in near))
        ends, best = [0], [(0, 0, None, 0)]  # digits, numbers, the last one, what is before it
        for one in found:
            before = bisect_right(ends, one[1]) - 1
            digits = len(re.sub(r"\D", "", text[one[1]:one[0]]))
            way = (best[before][0] + digits, best[before][1] + 1, one, before)
            ends.append(one[0])
            best.append(way if way[:2] > best[-1][:2] else (*best[-1][:2], None, len(best) - 1))
        at = len(best) - 1
        while at:
            _, _, one, at = best[at]
            if one:
                out.append((one[1], one[0], one[2]))
    return out


class Pseudonyms:
    """Replaces personal data in texts under one key, or puts it back."""

    def __init__(self, key: str, back: bool = False):
        secret = hashlib.blake2b(key.encode()).digest()

        @lru_cache(maxsize=50_000)
        def change(kind: str, text: str) -> str | None:
            own = hashlib.blake2b(kind.encode(), key=secret, digest_size=32).digest()
            return CHANGES[kind](text, own, back)

        self.change = change

    def replace(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """The new text, and the kind, start and end (code points) of what was replaced.

        A pseudonym is as long as what it replaces, but for network addresses; the places are
        those in the old text.
        """
        found = [(m.start(), m.end(), "email") for m in EMAIL.finditer(text)] if "@" in text else []
        names = [*found]
        for m in PLAIN.finditer(text):
            if (self.change(m.lastgroup, m[0]) is not None
                    and not any(m.start() < n[1] and n[0] < m.end() for n in names)):
                found.append((m.start(), m.end(), m.lastgroup))
        parts, spans, last = [], [], 0
        for start, end, kind in sorted(found + numbers(text, found)):
            parts += [text[last:start], self.change(kind, text[start:end])]
            spans.append((kind, start, end))
            last = end
        return "".join([*parts, text[last:]]), spans


def pseudonymise(docs: DataFrame, key: str, back: bool = False) -> DataFrame:
    """Every document with its personal data replaced.

    Returns ``doc_id, text, n_replaced, replaced``; ``replaced`` lists ``kind:start:end`` in
    the old text. With ``back`` the same key restores what it has replaced. A null text stays
    null and repeated rows stay repeated.
    """
    def make():
        own = Pseudonyms(key, back)

        def row(doc_id, text):
            if text is None:
                return [(doc_id, None, 0, "")]
            new, spans = own.replace(text)
            return [(doc_id, new, len(spans), ",".join(f"{k}:{s}:{e}" for k, s, e in spans))]
        return row

    return map_rows(docs.select("doc_id", "text"),
                    "doc_id bigint, text string, n_replaced bigint, replaced string", make)
