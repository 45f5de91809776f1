"""Data-quality operators: column profiles, duplicates, rules, orphans and key audits.

Profiles are computed over an unpivoted ``(column, value)`` view so a wide
table costs one aggregation rather than one distinct count per column.
Exact duplicate detection first groups on a 64-bit row hash, which moves
only eight bytes per row, and re-checks only the rows of colliding hashes
by their full values, so long review texts are shuffled only when they
really repeat.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.config import NA_TOKENS
from staylens.functions import parsing as P


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def row_hash(df: DataFrame) -> Column:
    return F.xxhash64(*[_q(c) for c in df.columns])


def _side_by_side(*frames: DataFrame) -> DataFrame:
    """Single-row aggregates with distinct column names, stacked and folded into one row."""
    from functools import reduce

    cols = [c for f in frames for c in f.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def duplicate_summary(df: DataFrame) -> DataFrame:
    """One row: n_rows, distinct_rows, duplicate_surplus, duplicate_members, max_copies.

    Rows are equal when every column is equal, nulls equal to nulls.  The
    result is a lazy one-row plan, so several tables' summaries run as one job.
    """
    h = df.withColumn("_h", row_hash(df))
    per_hash = h.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
    totals = per_hash.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"), F.count(F.lit(1)).alias("_hashes"),
                          F.count_if(F.col("_n") > 1).alias("_shared"))
    candidates = h.join(per_hash.where(F.col("_n") > 1).select("_h"), "_h", "left_semi")
    # Candidate rows regroup by their full values; a hash shared by unequal rows
    # splits into several exact groups here.
    groups = candidates.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    g = groups.agg(F.count(F.lit(1)).alias("_groups"),
                   F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("_members"),
                   F.coalesce(F.max("_n"), F.lit(1)).alias("_max"))
    j = _side_by_side(totals, g)
    distinct = F.col("_hashes") - F.col("_shared") + F.col("_groups")
    return j.select(F.col("_rows").cast("bigint").alias("n_rows"), distinct.cast("bigint").alias("distinct_rows"),
                    (F.col("_rows") - distinct).cast("bigint").alias("duplicate_surplus"),
                    F.col("_members").cast("bigint").alias("duplicate_members"),
                    F.col("_max").cast("bigint").alias("max_copies"))


def unpivot_text(df: DataFrame, columns: list[str], value_name: str = "value") -> DataFrame:
    """Long ``(column_name, value)`` view with every value cast to text."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias(value_name)) for c in columns
    ])).alias("_kv")).select("_kv.column_name", f"_kv.{value_name}")


def profile_columns(df: DataFrame, table_name: str, na_tokens: bool = False) -> DataFrame:
    """Per column: type, rows, missing count and percent, exact distinct non-missing values."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    text_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    long = unpivot_text(df, df.columns)
    if na_tokens and text_cols:
        missing = F.col("value").isNull() | (F.col("column_name").isin(*text_cols) & P.is_missing_text("value"))
    else:
        missing = F.col("value").isNull()
    # Values travel as 128-bit fingerprints (two independent 64-bit hashes), so a
    # long review text costs 16 bytes in the shuffle; two different values share
    # a fingerprint with probability about n^2 / 2^129.
    long = long.select("column_name", F.xxhash64("value").alias("_h1"),
                       F.xxhash64(F.lit("fingerprint"), F.col("value")).alias("_h2"), missing.alias("_missing"))
    per_value = long.groupBy("column_name", "_h1", "_h2", "_missing").agg(F.count(F.lit(1)).alias("_n"))
    per_col = per_value.groupBy("column_name").agg(
        F.sum("_n").alias("n_rows"), F.sum(F.when(F.col("_missing"), F.col("_n")).otherwise(0)).alias("n_missing"),
        F.count_if(~F.col("_missing")).alias("n_distinct"))
    type_map = F.create_map(*[x for k, v in types.items() for x in (F.lit(k), F.lit(v))])
    # Every column sees every row, so each column's own total is the table's row count;
    # an empty table has no per-column rows and reports zeros.
    out = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string") \
        .join(per_col, "column_name", "left")
    n_rows = F.coalesce("n_rows", F.lit(0))
    n_missing = F.coalesce("n_missing", F.lit(0))
    return out.select(
        F.lit(table_name).alias("table_name"), "column_name", type_map[F.col("column_name")].alias("data_type"),
        n_rows.cast("bigint").alias("n_rows"), n_missing.cast("bigint").alias("n_missing"),
        F.coalesce(F.try_divide(F.lit(100.0) * n_missing, n_rows), F.lit(0.0)).alias("missing_pct"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))


def approx_distinct_columns(df: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates for every column, plus the exact row count.

    The table is unpivoted to ``(column, value)`` so each column gets one
    sketch in a grouped aggregation; one wide aggregate with a sketch per
    column would carry every sketch's registers in a single buffer row.
    Values are compared through their text form, which is exact for the
    numeric, date and text types of the raw tables.
    """
    long = unpivot_text(df, df.columns)
    est = long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("n_distinct_approx"),
                                          F.count(F.lit(1)).alias("n_rows"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    out = names.join(est, "column_name", "left")
    return out.select(F.lit(table_name).alias("table_name"), "column_name",
                      F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                      F.coalesce("n_distinct_approx", F.lit(0)).cast("bigint").alias("n_distinct_approx"))


def first_distinct_values(df: DataFrame, columns: list[str], k: int = 3) -> dict[str, list[str]]:
    """The ``k`` smallest distinct non-null values of each column (code-point order).

    Each round is one partial ``min`` aggregate per column over values above
    the previous round's minimum, so no value is shuffled and a value held by
    most rows costs nothing extra.  Only the k values per column are returned.
    """
    found = {c: [] for c in columns}
    for _ in range(k):
        aggs = []
        for i, c in enumerate(columns):
            x = _q(c)
            if found[c]:
                x = F.when(x > F.lit(found[c][-1]), x)
            aggs.append(F.min(x).alias(f"_m{i}"))
        row = df.agg(*aggs).collect()[0]
        for i, c in enumerate(columns):
            v = row[f"_m{i}"]
            if v is not None and (not found[c] or v != found[c][-1]):
                found[c].append(v)
    return found


def validate_rules(listings: DataFrame) -> DataFrame:
    """Rows breaking each domain rule; rules whose column is absent are skipped."""
    cols = set(listings.columns)
    rules = []
    if "price" in cols:
        rules.append(("price_negative", F.coalesce(P.parse_currency("price") < 0, F.lit(False))))
    if "latitude" in cols:
        rules.append(("latitude_out_of_range", F.coalesce(~F.col("latitude").between(-90, 90), F.lit(True))))
    if "longitude" in cols:
        rules.append(("longitude_out_of_range", F.coalesce(~F.col("longitude").between(-180, 180), F.lit(True))))
    if "minimum_nights" in cols:
        rules.append(("minimum_nights_below_1", F.coalesce(F.col("minimum_nights") < 1, F.lit(False))))
    wide = listings.agg(F.count(F.lit(1)).alias("n_rows"),
                        *[F.count_if(c).alias(f"_r{i}") for i, (_, c) in enumerate(rules)])
    arr = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"_r{i}").alias("n_violations"))
                    for i, (n, _) in enumerate(rules)])
    return wide.select("n_rows", F.explode(arr).alias("r")).select(
        "r.rule", F.col("r.n_violations").cast("bigint").alias("n_violations"), F.col("n_rows").cast("bigint"))


def orphan_values(source: DataFrame, col: str, reference: DataFrame, ref_col: str, label: str) -> DataFrame:
    """Values of ``source.col`` missing from ``reference.ref_col`` with the rows carrying them."""
    counts = source.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    ref = reference.select(F.col(ref_col).alias(col)).where(F.col(col).isNotNull()).distinct()
    missing = counts.join(ref, col, "left_anti")
    return missing.select(F.lit(label).alias("source"), F.col(col).cast("string").alias("key_value"),
                          F.col("n_rows").cast("bigint"))


def key_audit(df: DataFrame, table_name: str, key_cols: list[str]) -> DataFrame:
    """Presence, uniqueness and agreement of a table's natural key.

    Keys are counted on the key columns alone; only rows of repeated keys
    are compared by their full values.
    """
    any_null = None
    for c in key_cols:
        any_null = F.col(c).isNull() if any_null is None else (any_null | F.col(c).isNull())
    keyed = df.where(~any_null)
    per_key = keyed.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_key.where(F.col("_n") > 1).select(*key_cols)
    rows = keyed.join(repeated, key_cols, "left_semi")
    variants = rows.distinct().groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_v"))
    k = per_key.agg(F.count(F.lit(1)).alias("n_distinct_keys"), F.count_if(F.col("_n") > 1).alias("n_repeated_keys"))
    c = variants.agg(F.count_if(F.col("_v") > 1).alias("n_conflicting_keys"))
    t = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(any_null).alias("n_null_keys"))
    j = _side_by_side(t, k, c)
    return j.select(F.lit(table_name).alias("table_name"), F.lit(",".join(key_cols)).alias("key_columns"),
                    *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in
                      ("n_rows", "n_null_keys", "n_distinct_keys", "n_repeated_keys", "n_conflicting_keys")])


def attribute_conflicts(df: DataFrame, entity_col: str, member_col: str, attributes: list[str]) -> DataFrame:
    """Entities whose repeated attributes disagree or are missing on some members."""
    rows = df.select(entity_col, member_col, *attributes).distinct()
    long = rows.select(entity_col, member_col, F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), _q(a).cast("string").alias("value")) for a in attributes
    ])).alias("kv")).select(entity_col, member_col, "kv.attribute", "kv.value")
    g = long.groupBy(entity_col, "attribute").agg(
        F.count_distinct(member_col).alias("n_listings"), F.count_distinct("value").alias("n_values"),
        F.count_if(F.col("value").isNull()).alias("n_null"))
    return g.where((F.col("n_values") >= 2) | ((F.col("n_values") >= 1) & (F.col("n_null") >= 1))).select(
        entity_col, "attribute", F.col("n_listings").cast("bigint"), F.col("n_values").cast("bigint"),
        F.col("n_null").cast("bigint"))


def collision_groups(df: DataFrame, group_cols: list[str], member_col: str) -> DataFrame:
    """Groups of two or more distinct members sharing exact values of ``group_cols``."""
    d = df.select(*group_cols, member_col).where(
        F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in group_cols))).distinct()
    g = d.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_listings"),
                                   F.array_sort(F.collect_list(member_col)).alias("listing_ids"))
    return g.where(F.col("n_listings") >= 2).select(*group_cols, F.col("n_listings").cast("bigint"), "listing_ids")


def head_samples(df: DataFrame, table_name: str, order_cols: list[str], n: int = 3,
                 na_tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """First ``n`` values of every column in ``order_cols`` order, as text, repeats kept.

    Null, NaN and the texts in ``na_tokens`` are no values.  Fractional numbers show all their digits and no
    exponent (``4.0``, ``0.00001``).  The limit per column applies inside each map task before the shuffle (a window
    group limit), so only ``n`` values per column and task move, whatever the table size.
    """
    from pyspark.sql import Window

    kinds = dict(df.dtypes)
    fractional = [c for c in df.columns if kinds[c] in ("double", "float")]

    def value(c: str) -> Column:
        if kinds[c] == "string":
            return F.when(~_q(c).isin(*na_tokens), _q(c))
        return F.when(~F.isnan(_q(c)), _q(c)).cast("string") if c in fractional else _q(c).cast("string")

    order = F.struct(*[F.col(c) for c in order_cols])
    long = df.select(order.alias("_o"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in df.columns
    ])).alias("kv")).select("_o", "kv.column_name", "kv.value").where(F.col("value").isNotNull())
    w = Window.partitionBy("column_name").orderBy("_o")
    top = long.withColumn("sample_rank", F.row_number().over(w)).where(F.col("sample_rank") <= n)

    @F.pandas_udf("string")
    def digits(text: pd.Series) -> pd.Series:
        return text.map(lambda t: np.format_float_positional(float(t), trim="0"))

    exact = top.where(F.col("column_name").isin(fractional)).withColumn("value", digits("value"))
    return top.where(~F.col("column_name").isin(fractional)).union(exact).select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("sample_rank").cast("int"),
        F.col("value").alias("sample_text"))
