"""Batch jobs for the central feed of file I/O, wait and replication error gauges."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, struct, when

from fleetgauge.jobs.waits import recompute_wait_metrics
from fleetgauge.jobs.workspace import POLL_POINTS, Workspace
from fleetgauge.operators.catalog import filter_to_distributors
from fleetgauge.operators.extents import Extent
from fleetgauge.operators.file_io import (
    disk_queue_metrics,
    file_io_metrics,
    file_io_stats,
)
from fleetgauge.operators.ledgers import mark_sent
from fleetgauge.operators.points import as_database_tier, with_static_tags
from fleetgauge.operators.polls import POLL_KEYS
from fleetgauge.operators.replication_errors import (
    ERROR_METRIC,
    get_error_polls,
    find_new_repl_errors,
    newest_errors,
    repl_error_heartbeat,
    repl_error_metrics,
)
from fleetgauge.runtime import run_in_parallel, materialize
from fleetgauge.sinks.restatement import RestatedPoints
from fleetgauge.sinks.tables import Transform, rebalance_by_day
from fleetgauge.sources.telemetry import Telemetry


class ErrorLedger:
    """Track the replication errors collected from distributors and whether each has been reported.

    The table is append-only and partitioned by error date, so a run reads only the partitions its errors fall in.
    The ``newest`` snapshot holds the state that heartbeats need from other partitions, and the last reported load.
    """

    def __init__(self, out: Workspace):
        self.table = out.history("error_ledger", "error_time")
        self.undated = out.history("undated_errors", "collected_at")
        self.newest = out.snapshot("newest_errors")
        self._out = out

    def read(self) -> DataFrame:
        last_reported_load = self.newest.note("reported_through", -1)
        loads = [load for load in self.table.loads() if load <= last_reported_load]
        reported = self.table.read_loads(loads).withColumn("sent", lit(1))
        if self.newest.note("needs_receipt"):
            unacknowledged = self._out.outbox.unacknowledged_entries(
                self._out.results, _assign_error_polls
            )
            reported = mark_sent(reported, unacknowledged, POLL_KEYS, sent=0)
        return reported.union(self.unreported())

    def unreported(self) -> DataFrame:
        """Return the errors whose points may not have been stored yet."""
        return self.table.read(
            after=self.newest.note("reported_through", -1)
        ).withColumn("sent", lit(0))

    def ingest(self, errors: DataFrame, servers: DataFrame) -> None:
        """Append new errors as unsent. Undated errors cannot be deduplicated across polls and are stored separately."""
        new_errors = find_new_repl_errors(
            errors, servers, self.table.overlapping(Extent(errors, "error_time"))
        )
        undated = filter_to_distributors(
            errors.filter(col("error_time").isNull()), servers
        ).distinct()
        run_in_parallel(
            self.table.spark,
            lambda: self.table.write(
                rebalance_by_day(new_errors.drop("sent"), "error_time")
            ),
            lambda: self.undated.append_new(undated, POLL_KEYS, Extent(errors)),
        )

    def gauges(self, polls: DataFrame, existing_points: DataFrame | None) -> DataFrame:
        """Return points for unreported errors, plus heartbeats for ``polls`` not covered by ``existing_points``."""
        known_errors = unreported = self.unreported()
        if existing_points is not None:
            reported_polls = existing_points.filter(_is_error_point()).select(
                "server", col("ts").alias("collected_at")
            )
            polls = polls.join(
                reported_polls.join(unreported, POLL_KEYS, "left_anti"),
                POLL_KEYS,
                "left_anti",
            )
        if self.newest.exists():
            latest_errors = self.newest.read()
            known_errors = known_errors.unionByName(
                latest_errors, allowMissingColumns=True
            )
            first_polls = polls.groupBy("server").agg(
                F.min("collected_at").alias("first_poll")
            )
            late_poll_servers = materialize(
                first_polls.join(latest_errors, "server").filter(
                    "first_poll <= last_poll"
                )
            )
            if not late_poll_servers.isEmpty():
                error_history = self.table.read().join(
                    late_poll_servers, "server", "left_semi"
                )
                known_errors = known_errors.unionByName(
                    error_history, allowMissingColumns=True
                )
        return repl_error_metrics(unreported).union(
            repl_error_heartbeat(known_errors, polls)
        )

    def mark_reported(self, needs_receipt: bool) -> None:
        """Record that all error points are stored. With ``needs_receipt``, they count as sent only once acknowledged."""
        errors = (
            self.unreported().drop("sent").withColumn("last_poll", col("collected_at"))
        )
        metadata = {
            "reported_through": self.table.newest_load(),
            "needs_receipt": needs_receipt,
        }
        self.newest.merge(errors, newest_errors, **metadata)


def tagged_file_metrics(io_polls: DataFrame, servers: DataFrame) -> DataFrame:
    """Return file I/O gauges with ``static_tags``, joined before each file row is exploded into twelve points."""
    stats = with_static_tags(
        file_io_stats(io_polls, servers), servers, time="collected_at"
    )
    return file_io_metrics(stats, keep=["static_tags"])


def collect_metric_feed(source: Telemetry, out: Workspace) -> None:
    """Store the feed with each server's static tags. Errors count as sent once they are stored."""
    servers = source["servers"]
    file_metrics = tagged_file_metrics(source["io_polls"], servers)
    wait_metrics = recompute_wait_metrics(
        source["wait_stats"], source.rules.ignored_waits(), servers
    )
    _store_feed(
        source,
        out,
        [file_metrics],
        wait_metrics,
        lambda errors: with_static_tags(errors, servers),
    )
    run_in_parallel(
        out.spark,
        lambda: ErrorLedger(out).mark_reported(needs_receipt=False),
        lambda: out.deliver(out.results, as_database_tier),
    )


def collect_io(source: Telemetry, out: Workspace) -> None:
    """Deliver the feed and disk queue metrics. Errors count as sent once the service acknowledges them."""
    io_polls = source["io_polls"]
    poll_metrics = [
        file_io_metrics(file_io_stats(io_polls, source["servers"])),
        disk_queue_metrics(io_polls),
    ]
    _store_feed(
        source,
        out,
        poll_metrics,
        recompute_wait_metrics(source["wait_stats"], source.rules.ignored_waits()),
    )
    ErrorLedger(out).mark_reported(needs_receipt=True)
    out.deliver(out.results, _assign_error_polls)


def collect_disk_queues(source: Telemetry, out: Workspace) -> None:
    """Store and deliver the queue length of every logical disk."""
    out.emit(disk_queue_metrics(source["io_polls"]), extent=source.extent("io_polls"))


def _store_feed(
    source: Telemetry,
    out: Workspace,
    poll_metrics: Sequence[DataFrame],
    wait_metrics: RestatedPoints,
    transform_errors: Transform = lambda errors: errors,
) -> None:
    """Append new ``poll_metrics`` and error points, and restate wait metrics for changed snapshots."""
    errors = source["repl_errors"]
    io_polls = source["io_polls"]
    servers = source["servers"]
    ledger = ErrorLedger(out)
    ledger.ingest(errors, servers)
    inputs = [io_polls, source["wait_stats"], errors, ledger.unreported()]
    extent = Extent(
        reduce(DataFrame.union, (df.select("collected_at") for df in inputs))
    )
    existing_points = out.points.overlapping(extent)
    error_points = transform_errors(
        ledger.gauges(get_error_polls(errors, io_polls, servers), existing_points)
    )
    incoming_points = reduce(DataFrame.unionByName, [*poll_metrics, error_points])
    if existing_points is None:
        out.points.write(incoming_points.unionByName(wait_metrics.points))
        return
    # A poll's sources arrive separately, so the deduplication key includes the metric and error message.
    message = when(_is_error_point(), array_join("tags", ",")).otherwise("")
    out.points.append_new(incoming_points, [*POLL_POINTS, "metric", message], extent)
    out.points.restate(
        [wait_metrics, _recompute_heartbeats(error_points, ledger.unreported())]
    )


def _recompute_heartbeats(error_points: DataFrame, errors: DataFrame) -> RestatedPoints:
    """Build a restatement that retracts the zero-valued heartbeats of polls with late-arriving errors."""
    polls = errors.select("server", col("collected_at").alias("ts")).distinct()

    def filter_affected_heartbeats(points: DataFrame) -> DataFrame:
        return points.filter(_is_error_point() & (col("value") == 0)).join(
            polls, list(POLL_POINTS), "left_semi"
        )

    return RestatedPoints(
        filter_affected_heartbeats(error_points),
        filter_affected_heartbeats,
        polls.select("ts"),
    )


def _is_error_point() -> Column:
    return col("metric").endswith(ERROR_METRIC)


def _assign_error_polls(points: DataFrame) -> DataFrame:
    """Add the poll key to each error point. Errors without a message are tracked through their poll's other points."""
    poll_key = struct("server", col("ts").alias("collected_at"))
    return points.withColumn("entry", when(_is_error_point(), poll_key))
