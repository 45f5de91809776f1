"""Column expressions that parse the raw export's text fields.

All of them are built from native Spark functions so they stay inside
whole-stage code generation; unreadable text becomes null, never an error
(ANSI mode is on, so ``try_cast`` is used instead of ``cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.config import NA_TOKENS, PROPERTY_OTHER, PROPERTY_RULES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_double(c) -> Column:
    """Text to double; text that isn't written as a plain number gives null."""
    c = _col(c)
    number = c.cast("string").rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    return nan_to_null(F.when(number, c.try_cast("double")))


def parse_currency(c) -> Column:
    """``$1,250.00`` -> 1250.0; junk such as ``ask`` or ``$`` -> null."""
    return to_double(F.regexp_replace(_col(c), r"[$,]", ""))


def is_close(c, target: float, rtol: float = 1e-5, atol: float = 1e-8) -> Column:
    """numpy-style closeness test; null input gives false."""
    return F.coalesce(F.abs(_col(c) - F.lit(target)) <= F.lit(atol + rtol * abs(target)),
                      F.lit(False))


def parse_iso_date(c) -> Column:
    """``yyyy-MM-dd`` text to a date; any other layout or an impossible date -> null."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"))


def parse_percent(c) -> Column:
    """``94%`` -> 0.94; ``N/A`` -> null."""
    return to_double(F.regexp_replace(_col(c), "%", "")) / F.lit(100.0)


def parse_tf(c) -> Column:
    """Exactly ``t`` -> true and ``f`` -> false; anything else (``T``, null) -> null."""
    c = _col(c)
    return F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False))


def is_t(c) -> Column:
    """True only for the text ``t``; null and any other text give false."""
    return F.coalesce(_col(c) == "t", F.lit(False))


def first_number(c) -> Column:
    """First run of digits and dots in the text as a double, else null."""
    return to_double(F.nullif(F.regexp_extract(_col(c), r"[\d.]+", 0), F.lit("")))


def contains_ci(c, keyword: str) -> Column:
    """Case-insensitive substring test; null text gives false."""
    return F.coalesce(F.lower(_col(c)).contains(keyword.lower()), F.lit(False))


def keyword_bucket(c, rules=PROPERTY_RULES, otherwise: str = PROPERTY_OTHER) -> Column:
    """First rule whose keyword occurs in the lower-cased text names the bucket."""
    low = F.lower(_col(c))
    expr = None
    for keywords, label in rules:
        cond = None
        for k in keywords:
            hit = low.contains(k)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr.otherwise(F.lit(otherwise)), F.lit(otherwise))


def null_na_tokens(c) -> Column:
    """Text that CSV readers treat as missing becomes null."""
    c = _col(c)
    return F.when(~c.isin(*NA_TOKENS), c)


def is_missing_text(c) -> Column:
    """Null, or text equal to one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*NA_TOKENS)


def text_list(c) -> Column:
    """Parse list text into ``array<string>``.

    Accepts a JSON array (escapes such as ``\\u2013`` decoded) or a Python
    style single-quoted list literal; anything else gives an empty list.
    """
    c = F.trim(_col(c))
    as_json = F.from_json(c, "array<string>")
    # Single-quoted literal: turn the item quotes into double quotes first.
    requoted = F.regexp_replace(
        F.regexp_replace(F.regexp_replace(c, r"^\[\s*'", '["'), r"'\s*\]$", '"]'),
        r"'\s*,\s*'", '","')
    as_literal = F.when(c.startswith("['"), F.from_json(requoted, "array<string>"))
    parsed = F.when(c.startswith("["), F.coalesce(as_json, as_literal))
    return F.coalesce(F.filter(parsed, lambda x: x.isNotNull()), F.array().cast("array<string>"))
