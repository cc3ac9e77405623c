"""Query plans for SQL Server wait statistics."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.analytics import waits as reports
from fleetgauge.jobs.training import cluster_servers
from fleetgauge.jobs.workspace import Workspace
from fleetgauge.operators import waits
from fleetgauge.plans.common import flatten_points
from fleetgauge.sources.telemetry import Telemetry


def wait_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each snapshot's nonzero, non-ignored wait types and compute their share of total wait time."""
    source = Telemetry(spark, data_dir)
    return waits.wait_shares(source["wait_stats"], source.rules.ignored_waits())


def top_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top wait types that account for 95% of each snapshot's wait time."""
    source = Telemetry(spark, data_dir)
    return waits.top_waits(source["wait_stats"], source.rules.ignored_waits())


def wait_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average resource and CPU wait gauges for the top wait types."""
    return flatten_points(waits.wait_metrics(top_waits(spark, data_dir)))


def interval_top_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top wait types between consecutive snapshots of each server."""
    source = Telemetry(spark, data_dir)
    return reports.interval_top_waits(
        source["wait_stats"], source.rules.ignored_waits()
    )


def fleet_wait_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the latest wait times to product, data centre and fleet level."""
    source = Telemetry(spark, data_dir)
    ignored_waits = source.rules.ignored_waits()
    return reports.fleet_wait_rollup(
        source["wait_stats"], source["servers"], ignored_waits
    )


def wait_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign servers to five clusters by wait profile, with each server's distance to its centroid."""
    return cluster_servers(
        Telemetry(spark, data_dir), Workspace.scratch(spark, "wait-clusters")
    )
