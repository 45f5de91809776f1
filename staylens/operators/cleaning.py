"""Listings cleaning: typed columns, parsed text and derived flags.

``clean_listings`` keeps every row and only adds or retypes columns, so it
is one projection that Catalyst fuses into the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.config import DEFAULT, PROPERTY_CATEGORIES, DatasetConfig
from staylens.functions import parsing as P


def clean_listings(listings: DataFrame, cfg: DatasetConfig = DEFAULT) -> DataFrame:
    """Parse prices, dates, rates and flags; add the derived columns.

    Added: ``price_clean``, ``price_is_sentinel``, ``bathrooms_filled``,
    ``bathroom_is_shared``, ``property_category``, ``has_reviews`` and
    ``license_disclosed``.  Columns that are absent are skipped; three
    unusable columns are dropped.
    """
    cols = set(listings.columns)
    new = {}
    if "price" in cols:
        new["price_clean"] = P.parse_currency("price")
        new["price_is_sentinel"] = P.is_close(P.parse_currency("price"), cfg.sentinel_price,
                                              cfg.sentinel_rtol, cfg.sentinel_atol)
    for c in cfg.date_columns:
        if c in cols:
            new[c] = P.parse_iso_date(c)
    for c in cfg.percent_columns:
        if c in cols:
            new[c] = P.parse_percent(c)
    for c in cfg.boolean_columns:
        if c in cols:
            new[c] = P.parse_tf(c)
    if "bathrooms" in cols and "bathrooms_text" in cols:
        new["bathrooms_filled"] = F.coalesce(F.col("bathrooms"), P.first_number("bathrooms_text"))
        new["bathroom_is_shared"] = P.contains_ci("bathrooms_text", "shared")
    if "property_type" in cols:
        new["property_category"] = P.keyword_bucket("property_type")
    if "first_review" in cols:
        new["has_reviews"] = P.parse_iso_date("first_review").isNotNull()
    if "license" in cols:
        new["license_disclosed"] = F.col("license").isNotNull()
    out = listings.withColumns(new)
    return out.drop(*[c for c in cfg.dropped_columns if c in cols])


def cleaning_audit(listings: DataFrame, cfg: DatasetConfig = DEFAULT) -> DataFrame:
    """Counts of what cleaning changed, one row per metric, over all rows."""
    clean = clean_listings(listings, cfg)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("price_is_sentinel")).alias("price_sentinel"),
        F.count_if(F.col("price").isNotNull() & F.col("price_clean").isNull()).alias("price_unreadable"),
        F.count_if(F.col("bathrooms").isNull() & F.col("bathrooms_filled").isNotNull()).alias("bathrooms_filled"),
        F.count_if(F.col("bathroom_is_shared")).alias("bathroom_shared"),
    ]
    for cat in PROPERTY_CATEGORIES:
        aggs.append(F.count_if(F.col("property_category") == cat).alias(f"category:{cat}"))
    wide = clean.agg(*aggs)
    names = wide.columns
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(f"`{n}`").cast("bigint").alias("value")) for n in names
    ])).alias("m")).select("m.metric", "m.value")
