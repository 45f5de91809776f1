"""Replace personal numbers, addresses and dates by keyed pseudonyms of the same format.

A value is found by its format and checked (card checksum, real calendar date, number ranges).  The part that
identifies it is read as one integer below the number of values of that format, and a Feistel network
permutes these integers under a secret key.  Results outside the valid values are permuted again until they
are valid, so the replacement is a permutation of the valid values: equal values get equal pseudonyms in
every document, different ones stay different, and the key's owner can undo it.  Phone numbers and addresses
outside the ranges in use are permuted among themselves.
"""

from __future__ import annotations

import datetime
import re
from collections import Counter
from collections.abc import Callable
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.support import map_columns

ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY


def permute(value: int, size: int, key: bytes, tweak: str, undo: bool = False,
            valid: Callable[[int], bool] = lambda _: True) -> int:
    """Map ``value`` to another valid integer below ``size``, one to one; ``undo`` maps it back."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, half // 8 + 1
    while True:
        left, right = value >> half, value & mask
        for k in reversed(range(ROUNDS)) if undo else range(ROUNDS):
            if undo:
                left, right = right, left
            said = k.to_bytes(1) + right.to_bytes(width)
            noise = b""
            while len(noise) < width:
                noise += blake2b(said + len(noise).to_bytes(4), key=key, person=tweak.encode()[:16]).digest()
            left ^= int.from_bytes(noise[:width]) & mask
            if not undo:
                left, right = right, left
        value = left << half | right
        if value < size and valid(value):
            return value


def _luhn(digits: str) -> int:
    """Checksum of a card number; 0 if it is right."""
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10


def _refill(shape: str, digits: str) -> str:
    """Put new digits in the places of the old ones."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in shape)


def _is_card(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and digits[0] != "0" and not _luhn(digits)


def _next_card(groups: list[str], start: int) -> tuple[int, int] | None:
    """First and behind the last group of the first card from ``start`` on.

    Printed cards have at least four digits in each group but the last.  The shortest card at a place counts, so
    that a code or date behind it doesn't change how it is read.
    """
    for a in range(start, len(groups)):
        digits = ""
        for b in range(a, len(groups)):
            digits += groups[b]
            if len(digits) > 19:
                break
            if _is_card(digits):
                return a, b + 1
            if len(groups[b]) < 4:
                break
    return None


def _cards(run: str, key: bytes, undo: bool) -> list[tuple[int, int, str]]:
    """Start, end and replacement of each card among neighbouring groups of digits.

    New digits that would make the groups read differently are permuted again, so that ``undo`` finds the same cards.
    """
    places = [m.span() for m in re.finditer("[0-9]+", run)]
    groups = [run[a:b] for a, b in places]
    cards, at = [], 0
    while card := _next_card(groups, at):
        cards.append((at, card, card))
        at = card[1]
    # What is left at the end may be a card in groups of any size.
    first, size = len(groups), 0
    while first > at and size + len(groups[first - 1]) <= 19:
        first -= 1
        size += len(groups[first])
    while 0 < first < len(groups) and run[places[first][0] - 1] == "-":
        first += 1
    if _is_card("".join(groups[first:])):
        cards.append((at, (first, len(groups)), None))

    for after, (a, b), read in reversed(cards) if undo else cards:
        sizes = [len(g) for g in groups[a:b]]
        n = sum(sizes) - 1
        # Only groups within 18 digits before the card can be read together with it.
        near = max(after, a - 18)

        def refilled(body: int, sizes=sizes) -> list[str]:
            digits = iter(f"{body}{-_luhn(f'{body}0') % 10}")
            return ["".join(next(digits) for _ in range(k)) for k in sizes]

        def valid(body: int, a=a, b=b, n=n, near=near, read=read, refilled=refilled) -> bool:
            if body < 10 ** (n - 1):
                return False
            found = _next_card(groups[near:a] + refilled(body) + groups[b : b + 19], 0)
            return (found and (found[0] + near, found[1] + near)) == read

        groups[a:b] = refilled(permute(int("".join(groups[a:b])[:-1]), 10**n, key, f"card{n}", undo, valid))
    new = _refill(run, "".join(groups))
    return [(places[a][0], places[b - 1][1], new[places[a][0] : places[b - 1][1]]) for _, (a, b), _ in cards]


def _phone(m: re.Match, key: bytes, undo: bool) -> str:
    digits = re.sub(r"\D", "", m["national"])
    usual = lambda v: v // 10**9 >= 2 and v // 10**6 % 10 >= 2  # area and exchange begin with 2 to 9
    kind = usual(int(digits))
    new = permute(int(digits), 10**10, key, "phone", undo, lambda v: usual(v) == kind)
    return m[0][: m.start("national") - m.start()] + _refill(m["national"], f"{new:010d}")


def _social(m: re.Match, key: bytes, undo: bool) -> str | None:
    def valid(v: int) -> bool:
        area, group, serial = v // 10**6, v // 10**4 % 100, v % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    value = int(m[0].replace("-", ""))
    return _refill(m[0], f"{permute(value, 10**9, key, 'social', undo, valid):09d}") if valid(value) else None


def _address(m: re.Match, key: bytes, undo: bool) -> str | None:
    parts = [int(x) for x in m[0].split(".")]
    if max(parts) > 255:
        return None
    usual = lambda v: 0 < v >> 24 < 224
    value = int.from_bytes(bytes(parts))
    kind = usual(value)
    return ".".join(map(str, permute(value, 1 << 32, key, "address", undo, lambda v: usual(v) == kind).to_bytes(4)))


def _email(m: re.Match, key: bytes, undo: bool) -> str:
    """Letters stay letters and digits stay digits; the domain is kept."""
    name = m["user"].lower()
    sizes = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in name]
    value = total = 0
    size = 1
    for c, n in zip(name, sizes, strict=True):
        value = value * n + (int(c) if n == 10 else ord(c) - 97 if n == 26 else 0)
        size *= n
    total = permute(value, size, key, "email" + re.sub("[a-z]", "a", re.sub("[0-9]", "9", name))[:11], undo)
    out = []
    for c, n in zip(reversed(name), reversed(sizes), strict=True):
        total, k = divmod(total, n)
        out.append(str(k) if n == 10 else chr(97 + k) if n == 26 else c)
    return "".join(reversed(out)) + m[0][len(name):]


def _date(m: re.Match, key: bytes, undo: bool) -> str | None:
    a, mark, b, c = m["a"], m["mark"], m["b"], m["c"]
    orders = [(a, b, c)] if len(a) == 4 else [(c, b, a), (c, a, b)] if len(c) == 4 else []
    for k, (year, month, day) in enumerate(orders):
        try:
            old = datetime.date(int(year), int(month), int(day)).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if not 0 <= old < DAYS:
            return None
        # A month that stands first stays readable as one only before a day over 12.
        fits = lambda v, k=k: k == 0 or datetime.date.fromordinal(v + FIRST_DAY).day > 12
        new = datetime.date.fromordinal(permute(old, DAYS, key, f"date{k}", undo, fits) + FIRST_DAY)
        order = "%Y{0}%m{0}%d" if len(a) == 4 else "%m{0}%d{0}%Y" if k else "%d{0}%m{0}%Y"
        return new.strftime(order.format(mark))
    return None


#: Kind, its format and its replacement.  Where two formats fit at a place, the first one counts.
KINDS = {
    "email": (r"(?P<user>[A-Za-z0-9](?:[A-Za-z0-9._+-]{0,62}[A-Za-z0-9])?)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _email),
    "address": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    "date": (r"(?<![\d./-])(?P<a>\d{4}|\d{2})(?P<mark>[-/.])(?P<b>\d{2})(?P=mark)(?P<c>\d{4}|\d{2})(?![/-]?\d)", _date),
    "social": (r"(?<![\d-])\d{3}-\d{2}-\d{4}(?!-?\d)", _social),
    "phone": (r"(?<![\d+])(?:\+?1[ .-]?)?(?P<national>(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\d)", _phone),
}
#: All kinds in the order of their counts.
NAMES = (*KINDS, "card")
_PATTERNS = {kind: (re.compile(pattern, re.ASCII), replace) for kind, (pattern, replace) in KINDS.items()}
_DIGIT_GROUPS = re.compile(r"(?<![\d-])\d(?:[ -]?\d){12,}", re.ASCII)
_ANY = re.compile(r"[0-9]{2}|@")


def pseudonymize(text: str | None, key: bytes, undo: bool = False) -> tuple[str | None, Counter]:
    """The text with all valid values replaced, and how many there were of each kind."""
    counts: Counter = Counter()
    if not text or not _ANY.search(text):
        return text, counts
    found: list[tuple[int, int, str]] = []
    taken = bytearray(len(text))
    for kind, (pattern, replace) in _PATTERNS.items():
        for m in pattern.finditer(text):
            if taken.find(1, *m.span()) >= 0:
                continue
            new = replace(m, key, undo)
            if new is not None:
                found.append((m.start(), m.end(), new))
                taken[m.start() : m.end()] = b"\1" * (m.end() - m.start())
                counts[kind] += 1
    rest = text
    if found:  # cards may stand right beside other values
        pieces, at = [], 0
        for a, b, _ in sorted(found):
            pieces += [text[at:a], "_" * (b - a)]
            at = b
        rest = "".join(pieces) + text[at:]
    for m in _DIGIT_GROUPS.finditer(rest):
        cards = _cards(m[0], key, undo)
        found += [(m.start() + a, m.start() + b, new) for a, b, new in cards]
        counts.update(["card"] * len(cards))
    out, at = [], 0
    for a, b, new in sorted(found):
        out += [text[at:a], new]
        at = b
    return "".join(out) + text[at:], counts


def pseudonymize_texts(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, text, n_<kind> for each kind, n_replaced), one row for each row of ``docs``.

    ``key`` is any secret of up to 64 bytes.  Null texts stay null.  Other columns are left out.
    """
    secret = key.encode()

    def replace(batch: pa.RecordBatch) -> dict:
        found = [pseudonymize(t, secret) for t in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "text": [t for t, _ in found],
                "n_replaced": [c.total() for _, c in found]} | {f"n_{k}": [c[k] for _, c in found] for k in NAMES}

    return map_columns(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), replace,
        "doc_id long, text string, " + ", ".join(f"n_{k} long" for k in NAMES) + ", n_replaced long")
