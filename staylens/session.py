"""Spark session helpers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str | None = None, app_name: str = "staylens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    Adaptive execution stays on so Spark can coalesce small shuffles, turn
    joins against measured-small sides into broadcasts and split skewed
    partitions (one listing can hold a tenth of all reviews).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    parts = shuffle_partitions or int(os.environ.get("STAYLENS_SHUFFLE_PARTITIONS", "8"))
    builder = (builder
               .config("spark.driver.memory", os.environ.get("STAYLENS_DRIVER_MEMORY", "8g"))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.retainedJobs", "200")
               .config("spark.ui.retainedStages", "200")
               .config("spark.sql.ui.retainedExecutions", "50")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.shuffle.partitions", str(parts))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder there.  Only when the setting is absent
    (a local run or a test) is a fresh private folder created and set; on a
    cluster that would be out of the executors' reach, so there it is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    path = tempfile.mkdtemp(prefix="staylens-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, for plans that read it several times."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


#: Rows of a few numbers that are sent to every task rather than shuffled with what they are joined to.
SMALL_ROWS = 500_000


def small_side(df: DataFrame) -> tuple[DataFrame, bool]:
    """``df`` stored once, and whether it has few enough rows to broadcast it; else joins shuffle both sides."""
    df = settled(df)
    return df, df.count() <= SMALL_ROWS


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers before a pandas UDF runs.

    On a cluster the package is deployed with the job (``--py-files`` or an
    installed wheel).  In local mode the workers only see the driver's working
    directory, so the package is zipped once per session and added with
    ``addPyFile``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="staylens-pkg-")
    archive = shutil.make_archive(os.path.join(out, "staylens"), "zip", os.path.dirname(pkg_dir), "staylens")
    sc.addPyFile(archive)
    _SHIPPED.add(key)
