"""Query plans for replication publications, subscriptions, agents and errors."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.analytics import replication as reports
from fleetgauge.analytics import topology
from fleetgauge.jobs import monitors
from fleetgauge.jobs.feed import ErrorLedger
from fleetgauge.jobs.workspace import Workspace
from fleetgauge.operators import replication, replication_errors
from fleetgauge.operators.points import union_points
from fleetgauge.operators.polls import entries
from fleetgauge.plans.common import flatten_points, build_incremental_inputs
from fleetgauge.runtime import materialize
from fleetgauge.sources.telemetry import Telemetry


def replication_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the replication monitor and return its status, backlog and alert gauges."""
    out = Workspace.scratch(spark, "replication-monitor")
    monitors.monitor_replication(Telemetry(spark, data_dir), out)
    return flatten_points(out.results.read())


def publication_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every polled publication to a history table and return that table."""
    publications = entries(
        Telemetry(spark, data_dir)["replication_polls"], "publications"
    )
    history_df = replication.publication_history(publications)
    return (
        Workspace.scratch(spark, "publications")
        .append_history("history", history_df)
        .read()
    )


def publication_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and failure gauges for each publication."""
    publications = entries(
        Telemetry(spark, data_dir)["replication_polls"], "publications"
    )
    return flatten_points(replication.publication_metrics(publications))


def subscription_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every polled transactional subscription with its pending commands."""
    return replication.subscription_backlog(
        Telemetry(spark, data_dir)["replication_polls"]
    )


def subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every subscription and its backlog to a history table and return that table."""
    history_df = replication.subscription_history(subscription_backlog(spark, data_dir))
    return (
        Workspace.scratch(spark, "subscriptions")
        .append_history("history", history_df)
        .read()
    )


def subscription_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, latency and backlog gauges for each subscription."""
    return flatten_points(
        replication.subscription_metrics(subscription_backlog(spark, data_dir))
    )


def subscription_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four 0/1 alert gauges for each subscription."""
    return flatten_points(
        replication.subscription_alerts(subscription_backlog(spark, data_dir))
    )


def stopped_repl_agents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the check for stopped log-reader and distribution agents and return its gauges."""
    out = Workspace.scratch(spark, "stopped-agents")
    monitors.monitor_stopped_agents(Telemetry(spark, data_dir), out)
    agent_cols = [
        "job_id",
        "job_name",
        "category",
        "run_requested_date",
        "stop_execution_date",
    ]
    return out.results.read().select("server", "ts", *agent_cols, "metric", "value")


def snapshot_agents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the check for running snapshot agents and return its gauges."""
    out = Workspace.scratch(spark, "snapshot-agents")
    monitors.monitor_snapshot_agents(Telemetry(spark, data_dir), out)
    date_cols = [
        "start_execution_date",
        "stop_execution_date",
        "next_scheduled_run_date",
    ]
    agent_cols = ["job_id", "job_name", "session_id", *date_cols]
    return out.results.read().select("server", "ts", *agent_cols, "metric", "value")


def repl_error_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the error log into a ledger table in two overlapping runs and return the ledger."""
    ledger = ErrorLedger(Workspace.scratch(spark, "error-ledger"))
    for source in build_incremental_inputs(Telemetry(spark, data_dir), "repl_errors"):
        ledger.ingest(source["repl_errors"], source["servers"])
    return ledger.read()


def repl_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gauge of 1 for each new replication error, plus zero-valued heartbeats between errors."""
    source = Telemetry(spark, data_dir)
    errors = source["repl_errors"]
    servers = source["servers"]
    new_errors = materialize(replication_errors.find_new_repl_errors(errors, servers))
    polls = replication_errors.get_error_polls(errors, source["io_polls"], servers)
    return flatten_points(
        union_points(
            replication_errors.repl_error_metrics(new_errors),
            replication_errors.repl_error_heartbeat(new_errors, polls),
        )
    )


def replication_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription outage with its start time, recovery time and peak backlog."""
    return reports.replication_outages(Telemetry(spark, data_dir)["replication_polls"])


def subscription_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily percentage of polls where each subscription was up and within its latency threshold."""
    return reports.subscription_service_levels(
        Telemetry(spark, data_dir)["replication_polls"]
    )


def repl_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each server's errors into bursts, with a maximum gap of five minutes."""
    return reports.repl_error_bursts(Telemetry(spark, data_dir)["repl_errors"])


def repl_error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized error messages with the number of servers affected by each."""
    return reports.repl_error_signatures(Telemetry(spark, data_dir)["repl_errors"])


def backlog_at_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each error to the latest replication health poll as of the error time."""
    source = Telemetry(spark, data_dir)
    return reports.backlog_at_error(source["repl_errors"], source["replication_polls"])


def replication_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all databases downstream of each published database, with hop count and latency."""
    return topology.replication_reach(Telemetry(spark, data_dir)["replication_polls"])
