"""staylens: Spark-native analytics for short-term-rental listing snapshots.

The package turns a city's raw listings, calendar, reviews and area tables
into data-quality reports, a star schema, exploratory summaries, hypothesis
tests, regression diagnostics and cross-validated price models.  Every
operator is a DataFrame-to-DataFrame function so the work runs on Spark
executors; only small results (category levels, p x p matrices, fitted
models) ever reach the driver.
"""

__version__ = "0.1.0"
