"""Monthly forecasts for many series at once, by the rule that would have served best one year earlier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR = 12


def month_number(date: str | Column) -> Column:
    """Months since January of year 0."""
    return F.year(date) * YEAR + F.month(date) - 1


def month_start(number: str) -> Column:
    """First day of a month that is given by its number."""
    return F.make_date(F.floor(F.col(number) / YEAR).cast("int"), (F.col(number) % YEAR + 1).cast("int"), F.lit(1))


def _counted(month: Column) -> Column:
    return F.coalesce(F.try_element_at("months", month.cast("int")), F.lit(0)).cast("double")


def _rules(total: dict[int, int], origin: int) -> list[Column]:
    """Forecasts of ``month``, one of the twelve from ``origin`` on, from what was counted before ``origin``.

    They start from the count of the same month a year earlier, from the series' last year spread like the total
    of all series over its last three years, or from the mean of both.  Each is taken as it is, or follows half or
    all of the total's growth over the last year.
    """
    def spanned(first: int, last: int) -> int:
        return sum(total.get(m, 0) for m in range(first, last))

    three = spanned(origin - 3 * YEAR, origin)
    shares = [sum(total.get(origin + i - YEAR * y, 0) for y in (1, 2, 3)) / three if three else 1 / YEAR
              for i in range(YEAR)]
    last, before = spanned(origin - YEAR, origin), spanned(origin - 2 * YEAR, origin - YEAR)
    growth = min(max(last / before, 0.5), 2.0) if before else 1.0
    repeated = _counted(F.col("month") - YEAR)
    level = sum((_counted(F.lit(origin - i)) for i in range(1, YEAR + 1)), F.lit(0.0))
    spread = level * F.element_at(F.array(*map(F.lit, shares)), (F.col("month") - origin + 1).cast("int"))
    return [base * growth ** power for base in (repeated, (repeated + spread) / 2, spread) for power in (0, 0.5, 1)]


def forecast_months(counts: DataFrame, series: str, start: int) -> DataFrame:
    """Forecast the twelve months from ``start`` on, and the twelve before as if they were not known yet.

    ``counts`` has one row (series, month, n) for each month with a count; months are numbered as by
    ``month_number``.  Returns (series, month, counted, expected) for each series with a count before ``start``.
    ``counted`` is null from ``start`` on.  A forecast only uses earlier months: the rule is the one with the least
    absolute error over the year before its origin, where it was applied to what was known a year before.
    A series is held as one row with a map of its months.
    """
    known = counts.where(F.col("month") < start)
    total = {r["month"]: r["n"] for r in known.groupBy("month").agg(F.sum("n").alias("n")).collect()}
    rows = known.groupBy(series).agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("months"))

    def months(first: int, n: int) -> DataFrame:
        return rows.select(series, "months", F.explode(F.sequence(F.lit(first), F.lit(first + n - 1))).alias("month"))

    def best(origin: int) -> Column:
        tried = _rules({m: n for m, n in total.items() if m < origin - YEAR}, origin - YEAR)
        errors = months(origin - YEAR, YEAR).agg(
            *[F.sum(F.abs(_counted(F.col("month")) - rule)).alias(f"e{i}") for i, rule in enumerate(tried)]).first()
        chosen = min(range(len(tried)), key=lambda i: errors[i] or 0.0)
        return _rules({m: n for m, n in total.items() if m < origin}, origin)[chosen]

    past = months(start - YEAR, YEAR).select(series, "month", _counted(F.col("month")).cast("long").alias("counted"),
                                             best(start - YEAR).alias("expected"))
    future = months(start, YEAR).select(series, "month", F.lit(None).cast("long").alias("counted"),
                                        best(start).alias("expected"))
    return past.union(future)
