"""Dataset configuration: column roles, rule limits and domain constants."""

from __future__ import annotations

from dataclasses import dataclass, field


# Text that pandas-style CSV readers treat as missing.
NA_TOKENS = ("", "N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# Ordered property-type rules: the first keyword found in the lower-cased
# property type names the category; no match (or null) gives "Other".
PROPERTY_RULES = (
    (("hotel", "bnb", "bed and breakfast"), "Hotel/B&B"),
    (("private room",), "Private room"),
    (("shared room",), "Shared room"),
    (("entire",), "Entire place"),
)
PROPERTY_OTHER = "Other"
PROPERTY_CATEGORIES = ("Hotel/B&B", "Private room", "Shared room", "Entire place", "Other")

# Amenity keyword flags used as model features (flag name, keyword).
AMENITY_KEYWORDS = (
    ("has_parking", "parking"),
    ("has_washer", "washer"),
    ("has_dishwasher", "dishwasher"),
    ("has_workspace", "workspace"),
    ("has_self_check_in", "self check-in"),
    ("has_private_entrance", "private entrance"),
    ("has_bathtub", "bathtub"),
    ("has_coffee_maker", "coffee"),
    ("has_tv", "tv"),
    ("has_garden", "garden"),
)


@dataclass(frozen=True)
class DatasetConfig:
    """One city snapshot and the rules applied to it."""

    city: str = "city"
    snapshot_date: str = "2026-03-14"
    sentinel_price: float = 9999.0
    # numpy.isclose defaults: |x - s| <= atol + rtol * |s|
    sentinel_rtol: float = 1e-5
    sentinel_atol: float = 1e-8
    ordinary_price_limit: float = 1000.0
    reliable_min_listings: int = 10
    weekend_days: tuple = (0, 6)          # 0 Sunday .. 6 Saturday
    festival_months: tuple = (8,)
    date_columns: tuple = ("host_since", "first_review", "last_review", "last_scraped",
                           "calendar_last_scraped")
    percent_columns: tuple = ("host_response_rate", "host_acceptance_rate")
    boolean_columns: tuple = ("host_is_superhost", "host_has_profile_pic", "host_identity_verified",
                              "has_availability", "instant_bookable")
    dropped_columns: tuple = ("neighbourhood", "neighbourhood_group_cleansed", "calendar_updated")
    host_attributes: tuple = ("host_name", "host_since", "host_location", "host_response_time",
                              "host_response_rate", "host_acceptance_rate", "host_is_superhost",
                              "host_listings_count", "host_identity_verified")
    extra: dict = field(default_factory=dict)


DEFAULT = DatasetConfig()
