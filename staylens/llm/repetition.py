"""Quality rules on repetition: how much of a text lies inside n-grams and lines that it says more than once.

Rolling hashes of each n-gram length run over the word hashes of the whole text.  A longer n-gram can repeat
only where the shorter ones do, so most texts are done after the shortest length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.support import map_columns, utf8
from staylens.llm.words import PLAIN, hash_spans, mix, windows, word_spans

#: Largest share of a text's word characters inside repeated n-grams, by their length in words.  These are the
#: published limits for web text.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of the characters inside lines that repeat an earlier one.
LINE_LIMIT = 0.20

_SYMBOLS = b"#*$%&|<>"
_BLANKS = b" \t\n\v\f\r"


def _repeated(words: np.ndarray, length: int) -> np.ndarray:
    """Marks the words inside ``length``-word windows that occur twice or more."""
    again = pd.Index(mix(windows(words, length))).duplicated(keep=False)
    inside = np.zeros(len(words) + 1, np.int64)
    inside[: len(again)] += again
    inside[length : length + len(again)] -= again
    return np.cumsum(inside[:-1]) > 0


def measure(text: bytes) -> dict:
    """Counts and shares of one UTF-8 text."""
    raw, starts, ends = word_spans(text, PLAIN)
    words = hash_spans(raw, starts, ends)
    points = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    chars = points[ends] - points[starts]
    total = int(chars.sum())
    triples = _repeated(words, 3)
    shares = dict.fromkeys(NGRAM_LIMITS, 0.0)
    if triples.any():
        for length in NGRAM_LIMITS:
            inside = _repeated(words, length)
            if not inside.any():
                break
            shares[length] = int(chars[inside].sum()) / total
    seen, n_lines, line_chars = set(), 0, 0
    if b"\n" in text:
        for line in text.split(b"\n"):
            if line.strip(_BLANKS):
                if line in seen:
                    n_lines += 1
                    line_chars += len(line)
                seen.add(line)
    return {"n_words": len(words), "word_chars": total, "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
            "n_dup_lines": n_lines, "n_repeat_words": int(triples.sum()), "ngram_shares": list(shares.values()),
            "line_share": line_chars / max(len(text), 1)}


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure each text and decide whether to keep it; one row for each row of ``docs``.

    ``base_failed`` marks texts under 50 words and texts with over half of their words inside repeated 3-word
    windows.  ``kept`` also asks that no share passes its limit: ``ngram_shares`` (characters inside repeated
    n-grams of 5 to 10 words) and ``line_share`` (bytes of repeated lines).  A null text counts as empty.
    """
    def rules(batch: pa.RecordBatch) -> dict:
        found = [measure(text) for text in utf8(batch.column("text"))]
        return {"doc_id": batch.column("doc_id")} | {k: [m[k] for m in found] for k in columns}

    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ngram_shares", "line_share")
    measured = map_columns(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), rules,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "ngram_shares array<double>, line_share double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = F.col("line_share") <= LINE_LIMIT
    for k, limit in enumerate(NGRAM_LIMITS.values()):
        within &= F.col("ngram_shares")[k] <= limit
    return (measured.withColumn("base_failed", failed).withColumn("kept", ~failed & within)
            .select("doc_id", *columns[:5], "base_failed", "kept", *columns[5:]))
