"""Query plans for database files and disk queues."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.analytics import storage
from fleetgauge.operators import file_io
from fleetgauge.plans.common import flatten_points
from fleetgauge.sources.telemetry import Telemetry


def file_io_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average stall times, size and I/O totals per database file and poll."""
    source = Telemetry(spark, data_dir)
    return file_io.file_io_stats(source["io_polls"], source["servers"])


def file_io_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve file I/O gauges per database file and poll."""
    return flatten_points(file_io.file_io_metrics(file_io_stats(spark, data_dir)))


def disk_queue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue length gauge for each logical disk."""
    return flatten_points(
        file_io.disk_queue_metrics(Telemetry(spark, data_dir)["io_polls"])
    )


def interval_file_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read and write latency of each file between consecutive polls."""
    return storage.interval_file_latency(Telemetry(spark, data_dir)["io_polls"])


def slowest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten files by average I/O stall time in each data centre."""
    source = Telemetry(spark, data_dir)
    return storage.slowest_files(source["io_polls"], source["servers"])


def database_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total size, log size and growth of each database by day."""
    source = Telemetry(spark, data_dir)
    return storage.database_growth(source["io_polls"], source["servers"])
