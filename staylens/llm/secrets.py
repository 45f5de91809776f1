"""Find credentials in source code, configuration and prose.

Three patterns give the base findings.  Beyond them, an assignment-aware lexer reads name-literal pairs from
the common forms of source and configuration (``name = "x"``, ``"name": 'x'``, ``name := x``, ``name => x``),
follows constants that are assigned to other names or joined to other literals, and scores each literal by the
most sensitive name it reaches.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.support import map_columns

#: Kind, pattern, group that is measured and its least length.
BASE = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
)
_HEX_RUN = re.compile(r"[0-9a-f]{32}")

#: How sensitive a name is by the words in it; 1 is enough for any literal that could be a credential.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 1.0,
             "apikey": 1.0, "credential": 1.0, "credentials": 1.0, "bearer": 1.0, "auth": 0.6, "key": 0.6,
             "private": 0.4, "access": 0.3, "signature": 0.4, "salt": 0.5, "pin": 0.4}

#: Names that end in one of these words say where a credential lies or what it is called, not what it is.
ABOUT = {"path", "file", "filename", "dir", "directory", "folder", "url", "uri", "name", "type", "length", "size"}

_PATH = re.compile(r"(?:[A-Za-z]:|~|\.{1,2})?[/\\][\w .-]+(?:[/\\][\w .-]*)+")
_ASSIGN = re.compile(
    r"""(?P<name>[A-Za-z_][A-Za-z0-9_.\-]{0,99})["'\]]{0,2}[ \t]*(?::=|=>|==?|:)[ \t]*(?=["'`A-Za-z0-9+/_$({])""")
_TERM = re.compile(r""""(?P<d>[^"\\\n]*(?:\\.[^"\\\n]*)*)"|'(?P<s>[^'\\\n]*(?:\\.[^'\\\n]*)*)'|`(?P<b>[^`\n]*)`"""
                   r"""|\$?[({]{0,2}(?P<word>[A-Za-z0-9+/_.=-]+)[)}]{0,2}""")
_JOIN = re.compile(r"[ \t]*\+[ \t]*")
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def _sensitivity(name: str) -> float:
    words = [w.lower() for w in _NAME_WORDS.findall(name)]
    if not words or words[-1] in ABOUT:
        return 0.0
    return min(1.0, sum({w: SENSITIVE.get(w, 0.0) for w in words}.values()))


def _randomness(literal: str) -> float:
    """Share of a credential's usual traits: length, entropy per character, and mixed kinds of characters."""
    if len(literal) < 8 or not re.fullmatch(r"[\x21-\x7E]+", literal):
        return 0.0
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    kinds = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, entropy / 3.0) * (1.0 if kinds > 1 else 0.4)


def named_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through constants."""
    if "=" not in text and ":" not in text:
        return []
    # One entry for each assignment: its sensitivity, its literals, and the earlier assignments it takes up.
    weights: list[float] = []
    parts: list[tuple[list[tuple[int, int]], list[int]]] = []
    latest: dict[str, int] = {}
    for m in _ASSIGN.finditer(text):
        at, spans, taken = m.end(), [], []
        while term := _TERM.match(text, at):
            kind = term.lastgroup
            if kind == "word" and term[kind] in latest:
                taken.append(latest[term[kind]])
            elif kind == "word" and not re.search("[0-9]", term[kind]):
                pass  # the name of something else
            elif term[kind] and "://" not in term[kind] and not _PATH.fullmatch(term[kind]):
                spans.append(term.span(kind))
            joined = _JOIN.match(text, term.end())
            if not joined:
                break
            at = joined.end()
        latest[m["name"]] = len(parts)
        weights.append(_sensitivity(m["name"]))
        parts.append((spans, taken))
    score: dict[tuple[int, int], float] = {}
    for k in range(len(parts) - 1, -1, -1):  # from the last one back, so each is final when its turn comes
        if weights[k]:
            for span in parts[k][0]:
                score[span] = max(score.get(span, 0.0), weights[k])
            for earlier in parts[k][1]:
                weights[earlier] = max(weights[earlier], weights[k])
    return sorted(s for s, w in score.items() if w * _randomness(text[slice(*s)]) >= 0.55)


def scan(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all findings in order; kind 3 marks those of the lexer that no base one covers."""
    text = text or ""
    found = []
    for kind, (_, pattern, group, least) in enumerate(BASE):
        if kind == 2 and not _HEX_RUN.search(text):
            continue
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    found.sort()
    starts = [s for s, _, _ in found]
    reach = [0, *accumulate((e for _, _, e in found), max)]
    # A literal that goes on after a base finding is kept beside it, so that nothing of it is left in the text.
    found += [(a, 3, b) for a, b in named_literals(text) if reach[bisect_right(starts, a)] < b]
    return sorted(found)


KINDS = (*(name for name, *_ in BASE), "literal")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scan each whole text; one row for each row of ``docs``.

    Returns (doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_literal).  ``spans`` lists
    kind:start:end in code points, end exclusive, and ``base_sha256`` is the digest of the base ones alone.
    A null text counts as empty.
    """
    def report(batch: pa.RecordBatch) -> dict:
        out = {k: [] for k in ("n_assign", "n_access", "n_hex", "n_literal", "base_sha256", "spans")}
        for text in batch.column("text").to_pylist():
            found = scan(text)
            counts = Counter(kind for _, kind, _ in found)
            for kind, name in enumerate(KINDS):
                out[f"n_{name}"].append(counts[kind])
            said = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found]
            base = [s for s, (_, kind, _) in zip(said, found, strict=True) if kind < 3]
            out["spans"].append(",".join(said))
            out["base_sha256"].append(hashlib.sha256(",".join(base).encode()).hexdigest())
        return out | {"doc_id": batch.column("doc_id")}

    return map_columns(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), report,
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_literal long")


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each finding by ``[kind]``, overlapping ones together; null texts, all rows and columns stay."""
    def masked(text: str | None) -> str | None:
        found = scan(text)
        if not found:
            return text
        out, at = [], 0
        for start, kind, end in found:
            if start >= at:
                out += [text[at:start], f"[{KINDS[kind]}]"]
            at = max(at, end)
        return "".join(out) + text[at:]

    def rewrite(batch: pa.RecordBatch) -> dict:
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        return columns | {text_col: [masked(t) for t in batch.column(text_col).to_pylist()]}

    return map_columns(docs, rewrite, docs.schema)
