"""Named analyses over a snapshot folder: each takes (spark, base) and returns a DataFrame."""
