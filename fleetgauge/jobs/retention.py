"""Retention for an output folder: purge expired rows and compact days that span many loads.

Each step commits a new load to its table, so an interruption leaves all tables consistent and preserves their
metadata on what was sent and applied. No files are deleted here; obsolete folders are returned to the caller.
"""

from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql.functions import add_months, lit

from fleetgauge.files import Location
from fleetgauge.jobs.scheduler import JOB_LEDGER, JobLedger
from fleetgauge.jobs.sessions import SESSION_STATE
from fleetgauge.jobs.workspace import RESULTS, Workspace
from fleetgauge.operators.sessions import purge_sessions
from fleetgauge.sinks.outbox import Outbox
from fleetgauge.sinks.tables import Table

# Name suffixes of the tables that no job reads incrementally by load.
_PLAIN_HISTORIES = (
    "_history",
    "applied_polls",
    "hourly_totals",
    "matches",
    "undated_errors",
    "wait_rows",
)
_NON_TABLE_DIRS = ("checkpoint", "landing", "progress", "run_log", "waiting")


def apply_retention(out: Workspace, now: datetime, grace: timedelta) -> list[str]:
    """Purge and compact the tables under ``out`` as of ``now``. No job may write to them concurrently.

    Returns the folders that have been superseded for at least ``grace`` and are safe to delete.
    """
    (month_ago,) = out.spark.range(1).select(add_months(lit(now), -1)).first()
    obsolete_folders = []
    for workspace, name in _iter_tables(out):
        table = Table(out.spark, workspace.path(name))
        if name == JOB_LEDGER:
            JobLedger(workspace).purge(month_ago)
            table.compact()
        elif name == SESSION_STATE:
            table.compact(lambda state: purge_sessions(state, lit(now)))
        elif table.folder.path.endswith("/outbox/receipts"):
            Outbox(out.spark, workspace.root).compact()
        elif name.endswith(_PLAIN_HISTORIES) or (
            name == RESULTS and not _is_partially_submitted(workspace)
        ):
            table.compact()
        obsolete_folders += table.superseded(grace)
    return obsolete_folders


def _is_partially_submitted(out: Workspace) -> bool:
    """Return whether only some result loads were submitted. Compacting them would resend the submitted points."""
    return 0 <= out.outbox.offered_through() < out.results.newest_load()


def _iter_tables(out: Workspace) -> Iterator[tuple[Workspace, str]]:
    for name in Location(out.spark, out.root).children():
        folder = Location(out.spark, out.path(name))
        if name in _NON_TABLE_DIRS or not folder.is_folder():
            continue
        if Table(out.spark, folder.path).exists():
            yield out, name
        else:
            yield from _iter_tables(out / name)
