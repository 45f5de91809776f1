"""Writers: stored tables, CSV and JSON result documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def store_table(df: DataFrame, warehouse: str, name: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet table ``<warehouse>/<name>``, replacing an earlier one; return its row count.

    The count is read back from the stored files, so it reports what was
    committed rather than recomputing the input.
    """
    path = f"{warehouse.rstrip('/')}/{name}"
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path).count()


def read_stored(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{warehouse.rstrip('/')}/{name}")


def _slots(spark: SparkSession, warehouse: str, name: str) -> list[tuple[int, str]]:
    """The two folders of a table with the times when they were completed (0: never), the latest first."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    found = []
    for slot in ("a", "b"):
        path = f"{warehouse.rstrip('/')}/{name}/{slot}"
        done = hadoop.Path(f"{path}/_SUCCESS")
        fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found.append((fs.getFileStatus(done).getModificationTime() if fs.exists(done) else 0, path))
    return sorted(found, reverse=True)


def replace_table(df: DataFrame, warehouse: str, name: str) -> DataFrame:
    """Store ``df`` as the new state of a table and return that.

    Two folders take turns, so ``df`` may read the table itself, and its last state stays readable until the new one
    is complete, also when a write fails.
    """
    spark = df.sparkSession
    path = _slots(spark, warehouse, name)[1][1]
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def current_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame | None:
    """The last complete state that ``replace_table`` stored, if there is one."""
    completed, path = _slots(spark, warehouse, name)[0]
    return spark.read.parquet(path) if completed else None


def register_tables(spark: SparkSession, warehouse: str, names: list[str]) -> None:
    """Expose stored tables to SQL as temporary views of the same names."""
    for n in names:
        read_stored(spark, warehouse, n).createOrReplaceTempView(n)


def write_csv(df: DataFrame, path: str, round_digits: int | None = None) -> None:
    """One CSV file with a header; doubles optionally rounded (half-even) to ``round_digits``."""
    if round_digits is not None:
        df = df.select(*[F.bround(F.col(f.name), round_digits).alias(f.name)
                         if f.dataType.simpleString() == "double" else F.col(f.name) for f in df.schema.fields])
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_json_document(sections: dict[str, DataFrame], path: str, tags: dict | None = None) -> None:
    """One JSON document: each section becomes an array of its rows; nulls are kept.

    Sections are small result tables; they are nested with ``collect_list``
    inside Spark and the single document is written by one task.
    """


    parts = []
    for name, df in sections.items():
        parts.append(df.agg(F.collect_list(F.struct(*df.columns)).alias(name)))
    doc = parts[0]
    for p in parts[1:]:
        doc = doc.unionByName(p, allowMissingColumns=True)
    doc = doc.agg(*[F.first(n, ignorenulls=True).alias(n) for n in sections])
    for k, v in (tags or {}).items():
        doc = doc.withColumn(k, F.lit(v))
    doc.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)



def describe_tables(spark: SparkSession, warehouse: str, names: list[str]) -> DataFrame:
    """One row per (table, column) of stored tables with the column type, for catalogue listings."""
    rows = []
    for n in names:
        for f in read_stored(spark, warehouse, n).schema.fields:
            rows.append((n, f.name, f.dataType.simpleString(), f.nullable))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, nullable boolean")
