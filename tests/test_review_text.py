import datetime as dt

from staylens.plans import activity

# made-up reviews for the test, including an automatic note, CJK and accented text, blanks and a repeat
ROWS = [
    (1, 10, dt.date(2024, 1, 3), 100, "A", "[auto] The host cancelled this booking 16 days before arrival. This note is generated automatically."),
    (1, 11, dt.date(2024, 1, 9), 101, "B", "Great stay, lovely host"),
    (1, 11, dt.date(2024, 1, 9), 101, "B", "Great stay, lovely host"),
    (1, 12, dt.date(2024, 1, 20), 102, "C", "很好的地方"),
    (2, 13, dt.date(2024, 2, 1), 103, "D", "Très bien situé"),
    (2, 14, dt.date(2024, 2, 2), 104, "E", "   \n "),
    (2, 15, dt.date(2024, 2, 3), 105, "F", None),
    (2, 16, dt.date(2024, 2, 4), 106, "G", "[auto] The host cancelled this booking 1 day before arrival. This note is generated automatically."),
]


def _folder(spark, tmp_path):
    df = spark.createDataFrame(ROWS, "listing_id long, id long, date date, reviewer_id long, reviewer_name string, "
                                     "comments string")
    df.write.parquet(str(tmp_path / "reviews.parquet"))
    return str(tmp_path)


def test_cancellation_notes(spark, tmp_path):
    out = {(r.listing_id, r.month.month): r for r in activity.cancellation_notes(spark, _folder(spark, tmp_path)).collect()}
    assert (out[(1, 1)].n_reviews, out[(1, 1)].n_cancellations, out[(1, 1)].mean_days_notice) == (3, 1, 16.0)
    assert (out[(2, 2)].n_reviews, out[(2, 2)].n_cancellations, out[(2, 2)].mean_days_notice) == (4, 1, 1.0)
    assert abs(out[(2, 2)].cancellation_share - 0.25) < 1e-12


def test_language_mix(spark, tmp_path):
    out = {r.month.month: r for r in activity.review_language_mix(spark, _folder(spark, tmp_path)).collect()}
    jan, feb = out[1], out[2]
    assert (jan.n_reviews, jan.n_plain, jan.n_cjk, jan.n_auto_note) == (3, 1, 1, 1)
    assert (feb.n_reviews, feb.n_accented_latin, feb.n_blank, feb.n_auto_note) == (4, 1, 2, 1)


def test_calendar_min_nights_drift(spark, tmp_path):
    rows = [(1, dt.date(2026, 3, 14), "t", None, None, 2, 30), (1, dt.date(2026, 3, 15), "t", None, None, 3, 30),
            (1, dt.date(2026, 3, 15), "t", None, None, 3, 30), (2, dt.date(2026, 3, 14), "f", None, None, 1, 30)]
    spark.createDataFrame(rows, "listing_id long, date date, available string, price string, adjusted_price string, "
                                "minimum_nights long, maximum_nights long").write.parquet(str(tmp_path / "calendar.parquet"))
    out = activity.calendar_min_nights_drift(spark, str(tmp_path)).collect()
    assert [(r.listing_id, r.n_values, r.min_nights, r.max_nights, r.n_nights) for r in out] == [(1, 2, 2, 3, 2)]
