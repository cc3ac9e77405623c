"""Report each scheduler log entry once, using a deduplication ledger and a per-entry outbox."""

from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, concat_ws, count, lit, md5, struct

from fleetgauge.defaults import METRIC_PREFIX
from fleetgauge.functions.tags import tag_list
from fleetgauge.functions.times import scheduler_day
from fleetgauge.jobs.workspace import Workspace
from fleetgauge.operators.ledgers import mark_sent
from fleetgauge.operators.points import (
    as_database_tier,
    to_gauge_points,
    with_static_tags,
)
from fleetgauge.operators.scheduler import (
    ENTRY_KEYS,
    STATUS_METRIC,
    enrich_job_runs,
    deduplicate_job_history,
    job_status_metrics,
    compute_ledger_changes,
    find_new_job_runs,
    find_new_or_renewed_runs,
    filter_reportable_rows,
)
from fleetgauge.runtime import run_in_parallel
from fleetgauge.sinks.outbox import Outbox, RetryPolicy, has_outcome
from fleetgauge.sinks.series import single_series_body
from fleetgauge.sinks.tables import rebalance_by_day
from fleetgauge.sinks.transports import Transport
from fleetgauge.sources.telemetry import Telemetry

LEDGER = "ledger"
JOB_LEDGER = "job_ledger"

_MIN_RUN_DATE = date(1900, 1, 1)


class JobLedger:
    """Track the keys of unexpired entries that have a stored point, partitioned by run day.

    Rows are never updated: keys are appended from the stored points, purging drops whole partitions, and
    delivery status is derived from the outbox receipts.
    """

    # Extra retention for expired days, so that a run overlapping the previous one can still find them.
    GRACE = timedelta(days=1)

    def __init__(self, out: Workspace):
        self.table = out.history(JOB_LEDGER, "run_day")
        self._out = out

    def entries(self) -> DataFrame:
        return self.table.read().filter(col("run_day") >= self._noted_day("cutoff"))

    def read(self) -> DataFrame:
        """Return the entries with a ``sent`` flag indicating whether the service accepted their point."""
        pending = self._out.outbox.unacknowledged_entries(
            self._out.results, _add_entry_keys
        )
        return mark_sent(
            self.entries().withColumn("sent", lit(1)), pending, ENTRY_KEYS, sent=0
        )

    def reported(self, since: date) -> DataFrame | None:
        """Return the keys and ``run_date`` of entries that have a stored point.

        Includes every such run on or after ``since``, and may include earlier ones.
        """
        points = self._out.results
        if not points.exists():
            return None
        if not self.table.exists() or since < self._noted_day("kept_from"):
            # Old polls can contain entries already purged from the ledger, so fall back to the stored points.
            return _select_ledger_keys(points.read())
        return self.table.read().union(
            _select_ledger_keys(
                points.read(after=self.table.note("points_through", -1))
            )
        )

    def add(self, runs: DataFrame, **options: Any) -> None:
        """Append the keys of ``runs``. ``options`` are passed to the table's ``write``."""
        self.table.write(
            rebalance_by_day(_select_ledger_keys(runs), "run_day"), **options
        )

    def update(self, cutoff: date) -> None:
        """Add the entries whose points were stored since the last call, and purge the runs before ``cutoff``."""
        points = self._out.results
        new_points = points.read(after=self.table.note("points_through", -1))
        self._purge_and_add(
            new_points, cutoff, cutoff - self.GRACE, points_through=points.newest_load()
        )

    def purge(self, cutoff: date) -> None:
        """Drop the runs before ``cutoff`` with no grace period, regardless of delivery status."""
        if any(day < cutoff for day in self.table.days()):
            self._purge_and_add(self.table.read_loads([]), cutoff, cutoff)

    def _purge_and_add(
        self, runs: DataFrame, cutoff: date, retain_from: date, **metadata: int
    ) -> None:
        cutoff, retain_from = max(cutoff, self._noted_day("cutoff")), max(
            retain_from, self._noted_day("kept_from")
        )
        self.add(
            runs.filter(scheduler_day("run_date") >= retain_from),
            replacing=[day for day in self.table.days() if day < retain_from],
            cutoff=cutoff.isoformat(),
            kept_from=retain_from.isoformat(),
            **metadata,
        )

    def _noted_day(self, key: str) -> date:
        return date.fromisoformat(self.table.note(key, _MIN_RUN_DATE.isoformat()))


def _select_ledger_keys(runs: DataFrame) -> DataFrame:
    return runs.select(
        *ENTRY_KEYS, "run_date", scheduler_day("run_date").alias("run_day")
    )


def _add_entry_keys(points: DataFrame) -> DataFrame:
    return as_database_tier(points).withColumn("entry", struct(ENTRY_KEYS))


def record_job_log(
    job_history: DataFrame, servers: DataFrame, out: Workspace, renew: bool = False
) -> None:
    """Store a point for each new entry, add it to the ledger, purge expired entries and deliver pending points.

    With ``renew``, an id whose entry has expired is treated as new when a later poll reports it with a newer run.
    """
    ledger = JobLedger(out)
    cutoff = add_months("collected_at", -1)
    min_cutoff, max_cutoff = job_history.agg(F.min(cutoff), F.max(cutoff)).first()
    if min_cutoff is None:
        min_cutoff, max_cutoff = date.max, _MIN_RUN_DATE
    rows = filter_reportable_rows(job_history, servers)
    reported = ledger.reported(since=min_cutoff)
    if renew:
        new_runs = find_new_or_renewed_runs(rows, reported)
    else:
        new_runs = find_new_job_runs(
            deduplicate_job_history(rows), reported, col("collected_at")
        )
    runs = with_static_tags(
        enrich_job_runs(new_runs, servers), servers, time="collected_at"
    )
    passthrough_cols = [
        "instance_id",
        "job_id",
        "jobname",
        "step_id",
        "run_date",
        "static_tags",
    ]
    out.results.write(
        job_status_metrics(
            rebalance_by_day(runs, "collected_at"), keep=passthrough_cols
        )
    )
    run_in_parallel(
        out.spark,
        lambda: ledger.update(max_cutoff),
        lambda: out.deliver(out.results, _add_entry_keys),
    )


def report_job_status(source: Telemetry, out: Workspace) -> None:
    record_job_log(source["job_history"], source["servers"], out)


def merge_job_ledger(runs: DataFrame, out: Workspace, now: Column) -> DataFrame:
    """Insert new runs into a stored ledger of full rows, delete expired ones and return each row's action."""
    ledger = out.snapshot(LEDGER)
    changes = out.snapshot("ledger_changes")
    changes.write(compute_ledger_changes(runs, ledger.read(), now))
    ledger.write(changes.read().filter(col("action") != "deleted").drop("action"))
    return changes.read()


class JobLogOutbox:
    """Outbox that sends each log entry as a separate document with its full message.

    The service may reject a very long message. Sending entries individually keeps it from blocking the others,
    so it is attempted once per flush until accepted. Payloads and receipts are append-only.
    """

    def __init__(self, out: Workspace):
        self.payloads = out.history("payloads")
        self._outbox = Outbox(
            out.spark,
            out.root,
            RetryPolicy(retries=0, permanent=()),
            single_series=True,
        )

    def enqueue(self, job_history: DataFrame, prefix: str = METRIC_PREFIX) -> None:
        """Enqueue a payload for each new entry. The document id is derived only from the entry's key."""
        entries = deduplicate_job_history(job_history)
        if self.payloads.exists():
            entries = entries.join(self.payloads.read(), ENTRY_KEYS, "left_anti")
        tags = tag_list(message="message")
        points = to_gauge_points(
            entries, prefix + STATUS_METRIC, "run_status", tags, keep=["instance_id"]
        )
        document_id = md5(concat_ws("/", *ENTRY_KEYS))
        self.payloads.write(
            points.select(
                *ENTRY_KEYS,
                document_id.alias("document_id"),
                single_series_body().alias("body"),
            )
        )

    def flush(self, transport: Transport) -> None:
        """Make one delivery attempt for each unsent payload."""
        self._outbox.flush(
            self.payloads,
            transport,
            pack=lambda df: df.select(*ENTRY_KEYS, "document_id", "body"),
        )

    def read(self) -> DataFrame:
        """Return the payloads with a ``sent`` flag indicating whether they have a successful receipt."""
        payloads = self.payloads.read().withColumn("sent", lit(0))
        receipts = self._outbox.receipts
        if not receipts.exists():
            return payloads
        return mark_sent(
            payloads, receipts.read().filter(has_outcome("accepted")), ENTRY_KEYS
        )

    def attempts(self) -> DataFrame:
        """Return the delivery attempt count, last response status and ``sent`` flag for each payload."""
        receipts = self._outbox.receipts.read()
        counts = receipts.groupBy(ENTRY_KEYS).agg(
            count("*").cast("int").alias("attempts")
        )
        last_receipts = receipts.filter(has_outcome("accepted")).union(
            self._outbox.refused()
        )
        summary = counts.join(
            last_receipts.select(*ENTRY_KEYS, col("status").alias("last_status")),
            ENTRY_KEYS,
        )
        joined = self.read().join(summary, ENTRY_KEYS, "left").fillna({"attempts": 0})
        return joined.select(*ENTRY_KEYS, "attempts", "last_status", "sent")
