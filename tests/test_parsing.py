import datetime as dt

from pyspark.sql import functions as F

from staylens.functions import parsing as P
from staylens.operators.cleaning import clean_listings
from staylens.operators.dimensions import date_flags, dim_host


def col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_currency_and_sentinel(spark):
    rows = col(spark, ["$1,250.00", "$9,999.00", None, "ask", "$", "nan"]).select(
        P.parse_currency("v").alias("p"), P.is_close(P.parse_currency("v"), 9999.0).alias("s")).collect()
    assert [(r.p, r.s) for r in rows] == [(1250.0, False), (9999.0, True), (None, False), (None, False),
                                          (None, False), (None, False)]


def test_dates_percent_boolean(spark):
    d = col(spark, ["2024-02-29", "2025-02-30", "14/03/2019", None]).select(P.parse_iso_date("v").alias("d"))
    assert [r.d for r in d.collect()] == [dt.date(2024, 2, 29), None, None, None]
    p = col(spark, ["94%", "N/A", None]).select(P.parse_percent("v").alias("p")).collect()
    assert [r.p for r in p] == [0.94, None, None]
    b = col(spark, ["t", "f", "T", None]).select(P.parse_tf("v").alias("b")).collect()
    assert [r.b for r in b] == [True, False, None, None]


def test_property_buckets(spark):
    rows = col(spark, ["Private room in bed and breakfast", "Entire loft", "Boat", None, "Shared room in hostel",
                       "Room in hotel", "Private room in home"]).select(P.keyword_bucket("v").alias("c")).collect()
    assert [r.c for r in rows] == ["Hotel/B&B", "Entire place", "Other", "Other", "Shared room", "Hotel/B&B",
                                   "Private room"]


def test_text_list_both_quote_styles(spark):
    rows = col(spark, ['["Wifi", "Free parking \\u2013 on premises"]', "['email', 'phone']", "[]", "junk", None]) \
        .select(P.text_list("v").alias("a")).collect()
    assert rows[0].a == ["Wifi", "Free parking – on premises"]
    assert rows[1].a == ["email", "phone"]
    assert rows[2].a == [] and rows[3].a == [] and rows[4].a == []


def _listing(spark, rows):
    cols = ["id", "host_id", "bathrooms", "bathrooms_text", "price", "property_type", "first_review", "license",
            "host_name", "host_location"]
    return spark.createDataFrame(rows, "id long, host_id long, bathrooms double, bathrooms_text string, price string, "
                                       "property_type string, first_review string, license string, host_name string, "
                                       "host_location string").select(*cols)


def test_bathrooms_fill_and_flags(spark):
    df = _listing(spark, [(1, 1, None, "1.5 shared baths", "$10", "Entire loft", "2020-01-01", None, None, "x"),
                          (2, 1, None, "Half-bath", "$9,999.00", "Boat", None, "L-1", "a", "y"),
                          (3, 2, 2.0, "1 bath", None, None, None, None, "b", None)])
    c = clean_listings(df).orderBy("id").collect()
    assert [(r.bathrooms_filled, r.bathroom_is_shared) for r in c] == [(1.5, True), (None, False), (2.0, False)]
    assert [r.price_is_sentinel for r in c] == [False, True, False]
    assert [r.has_reviews for r in c] == [True, False, False]
    assert [r.license_disclosed for r in c] == [False, True, False]
    assert c[0].price_clean == 10.0 and c[2].price_clean is None


def test_dim_host_first_non_null_per_column(spark):
    df = _listing(spark, [(1, 7, None, None, None, None, None, None, None, "x"),
                          (2, 7, None, None, None, None, None, None, "a", "y"),
                          (3, 5, None, None, None, None, None, None, None, None)])
    h = dim_host(df, columns=("host_name", "host_location")).orderBy("host_key").collect()
    assert [(r.host_key, r.host_id, r.host_name, r.host_location) for r in h] == [(1, 5, None, None), (2, 7, "a", "x")]


def test_date_flags(spark):
    df = spark.createDataFrame([(dt.date(2025, 9, 21),), (dt.date(2026, 8, 7),)], "d date")
    r = df.select(*date_flags("d")).collect()
    assert (r[0].day_of_week, r[0].is_weekend, r[0].season, r[0].is_festival_month) == (0, True, "Autumn", False)
    assert (r[1].day_of_week, r[1].is_weekend, r[1].season, r[1].is_festival_month) == (5, False, "Summer", True)
