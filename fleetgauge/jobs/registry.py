"""Registry of the batch jobs available to a fleet run, keyed by name."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from fleetgauge.jobs import (
    feed,
    monitors,
    scheduler,
    sessions,
    transactions,
)
from fleetgauge.jobs.workspace import Workspace
from fleetgauge.sources.telemetry import Telemetry


@dataclass(frozen=True)
class Job:
    """A job function and its input tables. The function writes to its workspace's ``results`` table.

    A job that is not ``incremental`` requires the full history on every run.
    """

    run: Callable[[Telemetry, Workspace], object]
    reads: Sequence[str]
    incremental: bool = True


_FEED_TABLES = ["io_polls", "wait_stats", "repl_errors", "servers", "check_rules"]

COLLECTORS = {
    "replication_monitor_job": Job(monitors.monitor_replication, ["replication_polls"]),
    "availability_group_job": Job(
        monitors.monitor_availability_groups, ["replica_polls", "servers"]
    ),
    "transaction_volume_job": Job(transactions.measure_transactions, ["perf_counters"]),
    "stopped_repl_agents_job": Job(
        monitors.monitor_stopped_agents, ["replication_polls", "servers"]
    ),
    "snapshot_agents_job": Job(
        monitors.monitor_snapshot_agents, ["replication_polls", "servers"]
    ),
    "disk_queue_metrics": Job(feed.collect_disk_queues, ["io_polls"]),
}

NOTIFIERS = {}

# The first two run only on request because the collectors already store the same points.
ON_REQUEST = {}

JOBS = COLLECTORS | NOTIFIERS | ON_REQUEST
