"""Replication and availability-group monitors that write history tables and emit gauges.

Writes are idempotent: every table skips the polls it already contains. If a run is interrupted between
writes, rerunning it updates only the remaining tables.
"""

from functools import partial

from pyspark.sql import DataFrame

from fleetgauge.jobs.workspace import Workspace
from fleetgauge.operators import availability, replication
from fleetgauge.operators.agents import running_snapshot_agents, stopped_repl_agents
from fleetgauge.operators.extents import Extent
from fleetgauge.operators.points import union_points
from fleetgauge.operators.polls import entries
from fleetgauge.runtime import run_in_parallel
from fleetgauge.sources.telemetry import Telemetry


def record_replication_polls(polls: DataFrame, out: Workspace) -> None:
    """Store publication and subscription history, and emit their status, backlog and alert gauges."""
    publications = entries(polls, "publications")
    backlog = replication.subscription_backlog(polls)
    histories = {
        "publication_history": replication.publication_history(publications),
        "subscription_history": replication.subscription_history(backlog),
    }
    points = union_points(
        replication.publication_metrics(publications),
        replication.subscription_metrics(backlog),
        replication.subscription_alerts(backlog),
    )
    _record(polls, histories, points, out)


def record_replica_polls(polls: DataFrame, servers: DataFrame, out: Workspace) -> None:
    """Store each server's local replicas and their databases, and emit health and commit-lag gauges."""
    replicas = availability.replica_status(polls)
    databases = availability.db_replica_status(polls, servers)
    histories = {
        "replica_history": availability.replica_history(replicas),
        "db_replica_history": availability.db_replica_history(databases),
    }
    points = union_points(
        availability.replica_metrics(replicas),
        availability.db_replica_metrics(databases),
    )
    _record(polls, histories, points, out)


def _record(
    polls: DataFrame, histories: dict[str, DataFrame], points: DataFrame, out: Workspace
) -> None:
    extent = Extent(polls)
    append_tasks = (
        partial(out.append_history, name, rows, extent)
        for name, rows in histories.items()
    )
    run_in_parallel(out.spark, *append_tasks, partial(out.emit, points, extent=extent))


def monitor_replication(source: Telemetry, out: Workspace) -> None:
    record_replication_polls(source["replication_polls"], out)


def monitor_availability_groups(source: Telemetry, out: Workspace) -> None:
    record_replica_polls(source["replica_polls"], source["servers"], out)


def monitor_stopped_agents(source: Telemetry, out: Workspace) -> None:
    """Flag log-reader and distribution agents that have stopped."""
    polls = source["replication_polls"]
    out.emit(stopped_repl_agents(polls, source["servers"]), extent=Extent(polls))


def monitor_snapshot_agents(source: Telemetry, out: Workspace) -> None:
    """Flag running snapshot agents, because they lock the tables they copy."""
    polls = source["replication_polls"]
    out.emit(running_snapshot_agents(polls, source["servers"]), extent=Extent(polls))
