from pyspark.sql import functions as F

from staylens.operators import quality as Q


def test_duplicate_counts_three_identical_rows(spark):
    rows = [(1, "a", None)] * 3 + [(2, "b", 1.0), (3, None, None), (3, None, None)]
    s = Q.duplicate_summary(spark.createDataFrame(rows, "k long, t string, d double")).collect()[0]
    assert (s.n_rows, s.distinct_rows, s.duplicate_surplus, s.duplicate_members, s.max_copies) == (6, 3, 3, 5, 3)


def test_duplicate_counts_empty(spark):
    s = Q.duplicate_summary(spark.createDataFrame([], "k long")).collect()[0]
    assert (s.n_rows, s.duplicate_surplus, s.duplicate_members, s.max_copies) == (0, 0, 0, 1)


def test_rules_treat_null_coordinates_as_violations(spark):
    df = spark.createDataFrame([("$5", 90.0, 0.0, 1), ("-$3", 91.0, None, 0), (None, None, 10.0, None)],
                               "price string, latitude double, longitude double, minimum_nights long")
    r = {x.rule: x.n_violations for x in Q.validate_rules(df).collect()}
    assert r == {"price_negative": 1, "latitude_out_of_range": 2, "longitude_out_of_range": 1,
                 "minimum_nights_below_1": 1}


def test_key_audit_detects_conflicts(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (2, "z"), (None, "n")], "k long, v string")
    r = Q.key_audit(df, "t", ["k"]).collect()[0]
    assert (r.n_rows, r.n_null_keys, r.n_distinct_keys, r.n_repeated_keys, r.n_conflicting_keys) == (5, 1, 2, 2, 1)


def test_first_distinct_values_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), ("B",), ("é",), (None,)], "s string")
    assert Q.first_distinct_values(df, ["s"], 3)["s"] == ["B", "a", "b"]


def test_profile_counts_na_tokens(spark):
    df = spark.createDataFrame([("N/A",), ("x",), (None,), ("x",)], "s string")
    r = Q.profile_columns(df, "t", na_tokens=True).collect()[0]
    assert (r.n_rows, r.n_missing, r.n_distinct, r.missing_pct) == (4, 2, 1, 50.0)


def test_head_samples_keep_repeats_in_key_order(spark):
    df = spark.createDataFrame([(3, "c"), (1, None), (2, "b"), (4, "b"), (5, "a")], "k long, v string")
    got = [(r.sample_rank, r.sample_text) for r in
           Q.head_samples(df, "t", ["k"], 3).where("column_name = 'v'").orderBy("sample_rank").collect()]
    assert got == [(1, "b"), (2, "c"), (3, "b")]
