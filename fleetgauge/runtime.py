"""Spark session configuration, the shared scratch directory and checkpoints that survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Static settings that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Long-running streams checkpoint every batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams and loops reuse more query plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column nearly doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults applied to every session, unless the user has already set a value.
PREFERRED_SETTINGS = {
    # Split join partitions skewed by a high-volume server, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Telemetry compresses so well that a few megabytes hold enough rows for several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A sample takes two or three bytes on disk, so a default-sized split would hold tens of millions of rows.
    "spark.sql.files.maxPartitionBytes": "8m",
    # Shuffle sizes are measured compressed; the rows take 10-20x as much memory during aggregation.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # A run spans few date partitions, so let each task write them concurrently instead of sorting by day first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Unlike the default encoding, this one has statistics that support timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A Python worker holds several copies of a batch, and its memory is outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Additional defaults for clusters, where a month of fleet-wide streaming state does not fit in the heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("fleetgauge")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    configure_session(spark)
    return spark


def configure_session(spark: SparkSession) -> None:
    """Set the time zone to UTC, which every operator assumes, and apply defaults for unset settings."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    defaults = PREFERRED_SETTINGS | ({} if is_local_mode(spark) else CLUSTER_SETTINGS)
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The directory may only be left unset in local mode, which falls back to a temporary directory
    that is removed when the process exits.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="fleetgauge-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared scratch directory, truncating its lineage."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as compressed Parquet, for large data or reads that benefit from column pruning."""
    return write_and_reload(df, new_scratch_path(df.sparkSession, prefix))


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory as Parquet and read it back.

    Upstream shuffle files are cleaned up immediately rather than at the next garbage collection.
    """
    with temporary_setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], T], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    The threads inherit the caller's job group, so cancelling that group also cancels their jobs.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
