"""Queries for availability groups, their replicas and their databases."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.analytics import availability as reports
from fleetgauge.defaults import METRIC_PREFIX
from fleetgauge.jobs.monitors import monitor_availability_groups
from fleetgauge.jobs.summaries import track_config_versions
from fleetgauge.jobs.workspace import Workspace
from fleetgauge.operators import availability
from fleetgauge.operators.points import POINT_COLUMNS, build_snapshot_points
from fleetgauge.operators.polls import entries
from fleetgauge.plans.common import flatten_points, build_incremental_inputs
from fleetgauge.sources.telemetry import Telemetry


def availability_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the availability-group monitor and return its health and commit-lag gauges."""
    workspace = Workspace.scratch(spark, "availability-groups")
    monitor_availability_groups(Telemetry(spark, data_dir), workspace)
    return flatten_points(workspace.results.read())


def replica_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state and settings of each server's local replicas at every poll."""
    return availability.replica_status(Telemetry(spark, data_dir)["replica_polls"])


def replica_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each server's local replicas to a history table and return that table."""
    history = availability.replica_history(replica_status(spark, data_dir))
    return (
        Workspace.scratch(spark, "replicas").append_history("history", history).read()
    )


def replica_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online, health and connection gauges for each server's local replicas."""
    return flatten_points(availability.replica_metrics(replica_status(spark, data_dir)))


def db_replica_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each replicated database's synchronization state, log positions and queues at every poll."""
    source = Telemetry(spark, data_dir)
    return availability.db_replica_status(source["replica_polls"], source["servers"])


def db_replica_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the replicated databases to a history table and return that table."""
    history = availability.db_replica_history(db_replica_status(spark, data_dir))
    return (
        Workspace.scratch(spark, "db-replicas")
        .append_history("history", history)
        .read()
    )


def db_replica_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit-lag and state gauges for each replicated database."""
    return flatten_points(
        availability.db_replica_metrics(db_replica_status(spark, data_dir))
    )


def wide_rows_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the send and redo queue columns of all database replicas into gauges with row and static tags."""
    source = Telemetry(spark, data_dir)
    points = build_snapshot_points(
        entries(source["replica_polls"], "db_replica_states"),
        source["servers"],
        measures=[
            "log_send_queue_size",
            "log_send_rate",
            "redo_queue_size",
            "redo_rate",
        ],
        tag_columns={
            "replica_id": "replica_id",
            "database_id": "database_id",
            "state": "database_state_desc",
        },
        prefix=f"{METRIC_PREFIX}hadr.",
    )
    return flatten_points(points, *POINT_COLUMNS)


def replica_failovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all replica role changes."""
    return reports.replica_failovers(Telemetry(spark, data_dir)["replica_polls"])


def primary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a group did not have exactly one primary."""
    return reports.primary_conflicts(Telemetry(spark, data_dir)["replica_polls"])


def replica_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily maximum queue drain times for each secondary database."""
    source = Telemetry(spark, data_dir)
    return reports.replica_recovery_times(source["replica_polls"], source["servers"])


def failover_data_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily maximum commit lag between each secondary database and its primary."""
    return reports.failover_data_loss(Telemetry(spark, data_dir)["replica_polls"])


def replica_config_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge replica settings into a versioned table in two overlapping runs and return it."""
    workspace = Workspace.scratch(spark, "config-versions")
    for source in build_incremental_inputs(Telemetry(spark, data_dir), "replica_polls"):
        track_config_versions(source, workspace)
    return workspace.results.read().drop("last_seen")
