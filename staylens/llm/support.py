"""Small helpers shared by the corpus operators: Arrow batch functions and stored intermediate tables."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylens.session import checkpoint_dir, ship_package


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder that every executor can reach."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


_tables = threading.local()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs a reread and not a recomputation.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    _tables.paths = [*stored_paths(), path]
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_paths() -> list[str]:
    """Tables that this thread has stored and not removed, in order."""
    return getattr(_tables, "paths", [])


def remove_stored(spark: SparkSession, paths: list[str]) -> None:
    """Remove tables that ``stored`` wrote in this thread and that nothing reads any more; others are left alone."""
    for path in set(paths) & set(stored_paths()):
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _tables.paths = [p for p in stored_paths() if p not in paths]


#: Rows of the bitmap in ``without``; it is broadcast and takes 2 MB at most.
FILTER_WORDS = 1 << 17


def without(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` isn't in ``ids``; only rows that may be in it are shuffled, for their texts are long.

    A bitmap of id hashes tells most others apart.  It has one row for 64 bits, so its size has a fixed bound.
    """
    place = F.pmod(F.xxhash64(column), F.lit(64 * FILTER_WORDS))
    bits = (ids.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("_word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("_bits")))
    marked = rows.withColumn("_place", place).withColumn("_word", F.shiftright("_place", 6)).join(
        F.broadcast(bits), "_word", "left")
    likely = F.coalesce(F.expr("shiftright(_bits, cast(_place % 64 as int)) & 1") == 1, F.lit(False))
    return (marked.where(~likely).select(*rows.columns)
            .union(marked.where(likely).select(*rows.columns).join(ids.select(column), column, "left_anti")
                   .select(*rows.columns)))


def map_columns(df: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str | StructType) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of ``df``; it returns one sequence per column of ``schema``.

    A batch may yield more or fewer rows than it received.
    """
    ship_package(df.sparkSession)
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = fn(batch)
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, arrow.field(n).type, from_pandas=False)
                 for n, c in ((n, columns[n]) for n in arrow.names)], schema=arrow)
            del batch, columns
        pa.default_memory_pool().release_unused()  # workers are used again, by stages that need memory of their own

    return df.mapInArrow(run, struct)


def utf8(column: pa.Array) -> list[bytes]:
    """Texts of an Arrow string column as UTF-8 bytes; null becomes empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]
