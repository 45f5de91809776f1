"""Review-text classification: automatic cancellation notes and the script a comment is written in.

All tests are Java regular expressions evaluated inside Spark's generated
code; each comment is read whole, never truncated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of the automatic note a platform posts when a host cancels a stay.
CANCELLATION_NOTE = r"^\[auto\] The host cancelled this booking"
CANCELLATION_DAYS = r"cancelled this booking (\d+) days? before arrival"
CJK_SCRIPT = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}]"
ACCENTED_LATIN = r"[À-ÖØ-öø-ɏ]"


def is_blank(c: Column) -> Column:
    return c.isNull() | (F.trim(F.regexp_replace(c, r"\s+", " ")) == "")


def is_cancellation_note(c: Column) -> Column:
    return F.coalesce(c.rlike(CANCELLATION_NOTE), F.lit(False))


def cancellation_days(c: Column) -> Column:
    days = F.regexp_extract(c, CANCELLATION_DAYS, 1)
    return F.when(is_cancellation_note(c) & (days != ""), days.cast("bigint"))


def script_class(c: Column) -> Column:
    """blank, auto_note, cjk, accented_latin or plain."""
    return (F.when(is_blank(c), "blank").when(is_cancellation_note(c), "auto_note")
            .when(c.rlike(CJK_SCRIPT), "cjk").when(c.rlike(ACCENTED_LATIN), "accented_latin")
            .otherwise("plain"))
