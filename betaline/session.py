"""Spark session setup and shared scratch storage for truncating lineage."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from betaline.sources.folder import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Listing a table's ~100 monthly partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the `spark-submit` setting applies."""
    builder = SparkSession.builder.appName("betaline").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which reflects the cluster's intended parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_writes_concurrently(
    spark: SparkSession, *writes: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent writes concurrently to use otherwise idle cores.

    Waits for all writes to finish before returning or raising.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    return [future.result() for future in futures]


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    Only a local session may leave it unset, in which case a temporary folder is used.
    """
    path = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="betaline-"))
        path = spark.sparkContext.getCheckpointDir()
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return get_shared_folder(spark).temporary_child(f"betaline-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, for plans that reuse it or iterate.

    Unlike a cache, the copy survives executor loss, and its size is known during join planning.
    """
    path = (create_scratch_folder(df.sparkSession) / "rows").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
