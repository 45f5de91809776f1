"""Readers for the raw export formats: multi-line CSV, lookup CSV and GeoJSON.

Multi-line CSV is not splittable, so each file is read by one task;
parallelism comes from many files.  Read once, then store as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.parsing import null_na_tokens, parse_tf
from staylens.sources.tables import SCHEMAS

GEOMETRY_SCHEMA = "struct<type:string, coordinates:array<array<array<array<double>>>>>"


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Wide listings export: quoted fields may hold newlines, commas and doubled quotes.

    Text equal to a missing-value token (``N/A``, ``NA``, ``nan``...) becomes null,
    as the export's consumers treat it.
    """
    df = (spark.read.schema(SCHEMAS["listings"])
          .option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
          .csv(path))
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: null_na_tokens(c) for c in text})


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Small CSV with inferred types; a column with no values at all is kept as text."""
    df = (spark.read.option("header", True).option("inferSchema", True).option("multiLine", True)
          .option("quote", '"').option("escape", '"').option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False).csv(path))
    fixes = {f.name: F.col(f"`{f.name}`").cast("string") for f in df.schema.fields
             if isinstance(f.dataType, T.NullType)}
    return df.withColumns(fixes) if fixes else df


def read_calendar_csv(spark: SparkSession, path: str) -> DataFrame:
    """Calendar export (splittable single-line CSV) with declared types."""
    return (spark.read.schema(SCHEMAS["calendar"]).option("header", True).option("dateFormat", "yyyy-MM-dd")
            .csv(path))


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reviews export: every field quoted, inner quotes doubled, newlines kept inside comments.

    A quoted empty field stays an empty string; an unquoted empty field is null.
    """
    return (spark.read.schema(SCHEMAS["reviews"])
            .option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
            .option("dateFormat", "yyyy-MM-dd").option("nullValue", None).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def type_calendar(calendar: DataFrame) -> DataFrame:
    """Typed calendar: ``available`` from exact ``t``/``f`` text to a nullable boolean."""
    return calendar.select("listing_id", "date", parse_tf("available").alias("available"),
                           F.col("price").cast("string"), F.col("adjusted_price").cast("string"),
                           "minimum_nights", "maximum_nights")


def read_geojson_features(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature of a GeoJSON FeatureCollection document.

    The geometry is declared as text, so Spark keeps each geometry object's
    JSON verbatim; polygon and position counts come from parsing that text.
    """
    schema = T.StructType([T.StructField("type", T.StringType()), T.StructField("features", T.ArrayType(
        T.StructType([T.StructField("type", T.StringType()),
                      T.StructField("properties", T.StructType([
                          T.StructField("neighbourhood", T.StringType()),
                          T.StructField("neighbourhood_group", T.StringType())])),
                      T.StructField("geometry", T.StringType())])))])
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    feats = doc.select(F.explode("features").alias("f"))
    geom = F.from_json(F.col("f.geometry"), GEOMETRY_SCHEMA)
    rings = F.flatten(geom["coordinates"])
    return feats.select(
        F.col("f.properties.neighbourhood").alias("neighbourhood"),
        F.col("f.properties.neighbourhood_group").alias("neighbourhood_group"),
        F.col("f.geometry").alias("geometry"),
        F.size(geom["coordinates"]).cast("bigint").alias("n_polygons"),
        F.aggregate(rings, F.lit(0).cast("bigint"), lambda acc, r: acc + F.size(r)).alias("n_positions"))
