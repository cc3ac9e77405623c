"""Query plan that reports row counts before and after applying the retention rules."""

from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from fleetgauge.files import ScratchFolder
from fleetgauge.jobs.retention import apply_retention
from fleetgauge.jobs.scheduler import JOB_LEDGER, JobLedger
from fleetgauge.jobs.sessions import SESSION_STATE, SessionState
from fleetgauge.jobs.transactions import CURRENT_DEVIATION, measure_transactions
from fleetgauge.jobs.workspace import Workspace
from fleetgauge.operators.scheduler import ENTRY_KEYS, get_job_runs
from fleetgauge.runtime import run_in_parallel, materialize
from fleetgauge.sinks.tables import Table
from fleetgauge.sources.telemetry import Telemetry, compute_period_ends


def history_retention_job(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2024, 4, 1, tzinfo=UTC)
) -> DataFrame:
    """Load a ledger and two state tables in three runs, apply retention, and count rows per table and server."""
    scratch_dir = ScratchFolder(spark, "retention")
    source = Telemetry(spark, data_dir)
    out = Workspace(spark, scratch_dir.path)
    jobs = {
        "job_history": _ingest_job_runs,
        "session_polls": _apply_polls,
        "perf_counters": measure_transactions,
    }

    def load_incrementally(table: str) -> None:
        for cutoff in [
            *compute_period_ends(source[table], "collected_at", 3)[:-1],
            None,
        ]:
            jobs[table](source.before(cutoff), out)

    run_in_parallel(spark, *(partial(load_incrementally, table) for table in jobs))
    counts_before = materialize(_count_rows(out, "rows_before"))
    for obsolete in apply_retention(out, now, grace=timedelta(0)):
        scratch_dir.discard(obsolete)
    join_keys = ["table_name", "server"]
    counts = counts_before.join(_count_rows(out, "rows_after"), join_keys, "left")
    return counts.join(
        _count_rows(out, "rows_on_disk", all_files=True), join_keys, "left"
    ).fillna(0)


def _ingest_job_runs(source: Telemetry, out: Workspace) -> None:
    ledger = JobLedger(out)
    runs = get_job_runs(source["job_history"], source["servers"])
    ledger.add(
        runs.join(ledger.entries(), ENTRY_KEYS, "left_anti")
        if ledger.table.exists()
        else runs
    )


def _apply_polls(source: Telemetry, out: Workspace) -> None:
    SessionState(out).apply(source["session_polls"], source["servers"])


def _count_rows(out: Workspace, name: str, all_files: bool = False) -> DataFrame:
    """Count reader-visible rows per table and server, or all rows on disk if ``all_files`` is set."""

    def read_server_rows(table: str) -> DataFrame:
        df = Table(out.spark, out.path(table)).read()
        if all_files:
            df = out.spark.read.schema(df.schema).parquet(
                out.path(table), recursiveFileLookup=True
            )
        if table == SESSION_STATE:
            df = df.dropna(subset="session_id")
        return df.select(lit(table).alias("table_name"), "server")

    combined_df = reduce(
        DataFrame.union,
        map(read_server_rows, (JOB_LEDGER, SESSION_STATE, CURRENT_DEVIATION)),
    )
    return combined_df.groupBy("table_name", "server").agg(count("*").alias(name))
