"""Queries for host processes and disks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sort_array

from fleetgauge.analytics import hosts as reports
from fleetgauge.jobs.hosts import check_disks, check_processes, deliver_host_checks
from fleetgauge.jobs.workspace import Workspace
from fleetgauge.operators import disks, processes
from fleetgauge.plans.common import flatten_points
from fleetgauge.sinks.series import parse_series
from fleetgauge.sources.telemetry import Telemetry


def process_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the process rules and return each poll's process counts and check statuses."""
    workspace = Workspace.scratch(spark, "process-check")
    check_processes(Telemetry(spark, data_dir), workspace)
    return workspace.results.read().drop("tags")


def disk_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the disk rules and return each poll's disks with their names and tags."""
    workspace = Workspace.scratch(spark, "disk-check")
    check_disks(Telemetry(spark, data_dir), workspace)
    columns = ["server", "ts", "rule_id", "disk", "mountpoint", "tags", "read_only"]
    return flatten_points(workspace.results.read(), *columns)


def host_check_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the process and disk checks to a directory and return the received series."""
    workspace = Workspace.scratch(spark, "host-checks")
    deliver_host_checks(Telemetry(spark, data_dir), workspace)
    series = parse_series(workspace.transport.received(spark)).withColumn(
        "tags", sort_array("tags")
    )
    return flatten_points(series, "host", "metric", "epoch_s", "value", "tags")


def process_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all descendants, at any depth, of the processes matched by a rule."""
    source = Telemetry(spark, data_dir)
    return processes.process_descendants(source["host_polls"], source.rules.processes())


def process_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a rule's process count stayed outside its healthy range on a host."""
    source = Telemetry(spark, data_dir)
    counts = processes.process_counts(source["host_polls"], source.rules.processes())
    return reports.process_incidents(processes.process_status(counts))


def read_only_disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mount points that have been read-only, and whether they still are."""
    return disks.read_only_disks(Telemetry(spark, data_dir)["host_polls"])
