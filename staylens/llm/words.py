"""Word and shingle hashes of UTF-8 text, computed over whole texts with NumPy.

A word's hash is a polynomial over its bytes, read off one running sum per text, so no Python code runs
per word.  Equal words have equal hashes; different ones collide with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

import numpy as np

_LOWER = {c: c + 32 for c in range(65, 91)}
_SPACES = {9, 10, 11, 12, 13, 32}


def _table(lower: bool, separators: set[int]) -> bytes:
    return bytes(32 if c in separators else _LOWER.get(c, c) if lower else c for c in range(256))


#: Words between white space, letters as they are.
PLAIN = _table(False, _SPACES)
#: Words between white space, A-Z in lower case.
FOLDED = _table(True, _SPACES)
#: Runs of ASCII letters, digits and all non-ASCII characters, A-Z in lower case.
ALPHANUMERIC = _table(True, {c for c in range(128) if not (48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122)})

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_ROLL = np.uint64(0xD6E8FEB86659FD93)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 14)
        for k, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(size, base)
            factors[0] = 1
            _powers[k] = np.cumprod(factors)
    return _powers[0], _powers[1]


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values one to one, so that each bit depends on all of them."""
    h = h + np.uint64(salt)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_spans(text: bytes, table: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's bytes after ``table``, with the first byte and the end of each word."""
    raw = np.frombuffer(text.translate(table), np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = raw != 32
    edges = np.flatnonzero(np.diff(inside))
    return raw, edges[::2], edges[1::2]


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each of the ordered spans of bytes; long texts are summed a megabyte at a time."""
    out = np.empty(len(starts), np.uint64)
    cuts = np.append(np.searchsorted(starts, np.arange(0, max(len(raw), 1), 1 << 20)), len(starts))
    for i, j in zip(cuts[:-1], cuts[1:], strict=True):
        if i == j:
            continue
        first = starts[i]
        piece = raw[first : ends[j - 1]]
        powers, inverses = _power_tables(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * powers[: len(piece)], out=total[1:])
        out[i:j] = (total[ends[i:j] - first] - total[starts[i:j] - first]) * inverses[starts[i:j] - first]
    return mix(out)


def word_hashes(text: bytes, table: bytes) -> np.ndarray:
    """Hashes of the words of a text, in order."""
    return hash_spans(*word_spans(text, table))


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """Rolling hash of each run of ``length`` consecutive words; none if there are fewer."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = words[:n].copy()
    for k in range(1, length):
        h = h * _ROLL + words[k : k + n]
    return h


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of the ``length``-word shingles; a shorter text is one shingle as a whole."""
    if not len(words):
        return words
    return np.unique(mix(windows(words, min(length, len(words))), min(length, len(words))))
