"""Operators for the job scheduler log, which contains many duplicates because polls overlap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    inline,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from fleetgauge.defaults import METRIC_PREFIX
from fleetgauge.functions.columns import is_true
from fleetgauge.functions.tags import tag_list
from fleetgauge.functions.times import month_ago
from fleetgauge.operators import catalog
from fleetgauge.operators.joins import join_exploded_dimension
from fleetgauge.operators.ledgers import filter_unsent
from fleetgauge.operators.points import to_gauge_points

ENTRY_KEYS = ["server", "instance_id"]
JOB = ["server", "job_id"]
STATUS_METRIC = "job.status"
OUTCOME_STEP, FIRST_STEP = 0, 1
FAILED, SUCCEEDED, RETRY, CANCELLED, IN_PROGRESS = range(5)

# Dashboards filter on these exact labels, including the misspelling. Retries have no label.
STATUS_LABELS = {
    FAILED: "Failed",
    SUCCEEDED: "Succesful",
    CANCELLED: "Cancelled",
    IN_PROGRESS: "In Progress",
}


def deduplicate_job_history(job_history: DataFrame) -> DataFrame:
    """Deduplicate log entries, keeping the row from the earliest poll.

    Spark applies the rank limit in every task before the shuffle, so duplicates do not cause skew.
    """
    row_num = row_number().over(Window.partitionBy(ENTRY_KEYS).orderBy("collected_at"))
    return (
        job_history.withColumn("_copy", row_num).filter(col("_copy") == 1).drop("_copy")
    )


def filter_job_outcomes(job_history: DataFrame) -> DataFrame:
    """Return the deduplicated entries that report on a whole run rather than on one of its steps."""
    return deduplicate_job_history(job_history).filter(col("step_id") == OUTCOME_STEP)


def is_failed_run() -> Column:
    return (col("step_id") == OUTCOME_STEP) & (col("run_status") == FAILED)


def enrich_job_runs(entries: DataFrame, servers: DataFrame) -> DataFrame:
    """Add the job's name, description, category and a status label. Uncataloged jobs are dropped."""
    labels = create_map(*(lit(item) for pair in STATUS_LABELS.items() for item in pair))
    jobs = catalog.jobs(servers).withColumnRenamed("job_name", "jobname")
    enriched = join_exploded_dimension(entries, jobs, JOB, spread_by="instance_id")
    return enriched.withColumn(
        "run_status_descrip", try_element_at(labels, col("run_status"))
    )


def get_job_runs(job_history: DataFrame, servers: DataFrame) -> DataFrame:
    """Return the deduplicated log entries of cataloged jobs, enriched with job metadata."""
    return enrich_job_runs(deduplicate_job_history(job_history), servers)


def is_expired(now: Column) -> Column:
    """Return whether an entry's run started more than a calendar month before ``now``."""
    return is_true(col("run_date") < month_ago(now))


def filter_reportable_rows(job_history: DataFrame, servers: DataFrame) -> DataFrame:
    """Return the rows that belong to cataloged jobs and had not expired at collection time."""
    unexpired = job_history.filter(~is_expired(col("collected_at")))
    cataloged_jobs = servers.select("server", explode("jobs.job_id").alias("job_id"))
    return join_exploded_dimension(
        unexpired, cataloged_jobs, JOB, "left_semi", spread_by="instance_id"
    )


def find_new_job_runs(
    runs: DataFrame, ledger: DataFrame | None, now: Column
) -> DataFrame:
    """Return the runs that have not expired by ``now`` and are not in the ledger, as unsent ledger rows."""
    new_runs = runs.filter(~is_expired(now))
    if ledger is not None:
        new_runs = new_runs.join(ledger, ENTRY_KEYS, "left_anti")
    return new_runs.withColumn("sent", lit(0))


def find_new_or_renewed_runs(
    reportable: DataFrame, reported: DataFrame | None
) -> DataFrame:
    """Return each entry's first reportable row, and its first after each expiry, as unsent ledger rows.

    An entry expires once the cutoff passes its last reported ``run_date``. The first row after an expiry is
    always the first of its day, so the array aggregation processes at most one row per entry per day.
    """
    daily_first_polls = reportable.groupBy(
        *ENTRY_KEYS, month_ago("collected_at").alias("cutoff")
    ).agg(
        F.min("collected_at").alias("collected_at"),
        min_by("run_date", "collected_at").alias("run_date"),
    )
    sorted_days = sort_array(collect_list(struct("cutoff", "collected_at", "run_date")))
    per_entry = daily_first_polls.groupBy(ENTRY_KEYS).agg(sorted_days.alias("days"))
    ledger = reportable.limit(0) if reported is None else reported
    per_entry = per_entry.join(
        ledger.groupBy(ENTRY_KEYS).agg(F.max("run_date").alias("reported")),
        ENTRY_KEYS,
        "left",
    )

    def append_if_due(acc: Column, day: Column) -> Column:
        last_run_date = coalesce(try_element_at(acc, lit(-1))["run_date"], "reported")
        return when(day["cutoff"] <= last_run_date, acc).otherwise(
            concat(acc, array(day))
        )

    to_report = per_entry.select(
        *ENTRY_KEYS, inline(aggregate("days", F.slice("days", 1, 0), append_if_due))
    )
    join_keys = [*ENTRY_KEYS, "collected_at"]
    return (
        reportable.dropDuplicates(join_keys)
        .join(to_report, join_keys, "left_semi")
        .withColumn("sent", lit(0))
    )


def drop_expired_job_runs(ledger: DataFrame, now: Column) -> DataFrame:
    """Drop ledger entries that have expired by ``now``, whether or not they were sent."""
    return ledger.filter(~is_expired(now))


def compute_ledger_changes(
    runs: DataFrame, ledger: DataFrame, now: Column
) -> DataFrame:
    """Merge runs into a ledger; ``action`` marks each row as inserted, deleted or kept."""
    existing = ledger.withColumn(
        "action", when(is_expired(now), "deleted").otherwise("kept")
    )
    return existing.unionByName(
        find_new_job_runs(runs, ledger, now).withColumn("action", lit("inserted"))
    )


def flag_pending_work(
    job_history: DataFrame, servers: DataFrame, ledger: DataFrame, now: Column
) -> DataFrame:
    """Return ``Y``/``N`` flags for whether each known server has entries to ingest and entries to send."""
    new_runs = find_new_job_runs(get_job_runs(job_history, servers), ledger, now)
    work_items = (
        servers.select("server")
        .union(job_history.select("server"))
        .withColumn("work", lit("none"))
        .union(new_runs.select("server", lit("has_new_runs")))
        .union(filter_unsent(ledger).select("server", lit("has_unsent_runs")))
    )
    return work_items.groupBy("server").agg(
        *(
            when(bool_or(col("work") == flag_name), "Y").otherwise("N").alias(flag_name)
            for flag_name in ("has_new_runs", "has_unsent_runs")
        )
    )


def job_status_metrics(
    ledger: DataFrame,
    prefix: str = METRIC_PREFIX,
    keep: Sequence[str] = ("instance_id",),
) -> DataFrame:
    """Build a run status gauge for each unsent entry, tagged with the run's details."""
    tags = tag_list(
        sqlserver="server",
        jobName="jobname",
        jobDescrip="description",
        jobId="job_id",
        step_id="step_id",
        step_name="step_name",
        sqlmessageid="sql_message_id",
        run_duration="run_duration",
        run_time="run_time",
        run_status="run_status",
        run_status_descrip="run_status_descrip",
        run_date="run_date",
        jobcategory="category",
        categoryid="category_id",
    )
    return to_gauge_points(
        filter_unsent(ledger), prefix + STATUS_METRIC, "run_status", tags, keep=keep
    )
