"""Scheduled job reports: reliability, failure causes and server load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    to_date,
    unix_seconds,
    when,
)

from fleetgauge.functions.columns import is_true, explode_structs
from fleetgauge.functions.times import duration_seconds, scheduler_timestamp
from fleetgauge.operators import catalog
from fleetgauge.operators.counters import filter_cpu_samples
from fleetgauge.operators.intervals import summarize_intervals
from fleetgauge.operators.joins import join_dimension
from fleetgauge.operators.quantiles import compute_exact_quantiles
from fleetgauge.operators.scheduler import (
    CANCELLED,
    ENTRY_KEYS,
    FAILED,
    FIRST_STEP,
    JOB,
    OUTCOME_STEP,
    RETRY,
    SUCCEEDED,
    deduplicate_job_history,
    filter_job_outcomes,
)
from fleetgauge.operators.sequences import (
    next_non_null,
    previous_non_null,
    running_sum,
    scan_by_id,
    scan_by_time,
)
from fleetgauge.runtime import materialize

SECONDS_PER_DAY = 86_400


def get_timestamped_runs(job_history: DataFrame) -> DataFrame:
    """Return runs with a valid start time and non-negative duration, adding ``started_at`` and ``ended_at``."""
    runs = filter_job_outcomes(job_history).withColumn(
        "started_at", scheduler_timestamp("run_date", "run_time")
    )
    ended_at = timestamp_seconds(
        unix_seconds("started_at") + duration_seconds("run_duration")
    )
    return runs.filter(
        col("started_at").isNotNull() & (col("run_duration") >= 0)
    ).select(
        *ENTRY_KEYS, "job_id", "run_status", "started_at", ended_at.alias("ended_at")
    )


def _get_runs_with_duration(job_history: DataFrame) -> DataFrame:
    """Return all runs, with ``seconds`` set only for successful runs with a non-negative duration."""
    is_valid_success = (col("run_status") == SUCCEEDED) & (col("run_duration") >= 0)
    seconds = when(is_valid_success, duration_seconds("run_duration")).alias("seconds")
    return filter_job_outcomes(job_history).select(
        *JOB, "instance_id", "run_date", "run_status", seconds
    )


def job_reliability(job_history: DataFrame, servers: DataFrame) -> DataFrame:
    """Compute each job's failure rate and the median, p95 and maximum duration of its successful runs."""
    status = col("run_status")
    runs = materialize(_get_runs_with_duration(job_history))
    counts = runs.groupBy(JOB).agg(
        count("*").alias("runs"),
        count_if(status == FAILED).alias("failed"),
        count_if(status == CANCELLED).alias("cancelled"),
        F.max("seconds").alias("max_s"),
    )
    durations = compute_exact_quantiles(
        runs, JOB, "seconds", "instance_id", median_s=0.5, p95_s=0.95
    )
    failure_rate = (col("failed") / col("runs")).alias("failure_rate")
    return (
        counts.join(durations, JOB, "left")
        .join(catalog.jobs(servers), JOB, "left")
        .select(
            *JOB,
            "job_name",
            "runs",
            "failed",
            "cancelled",
            failure_rate,
            "median_s",
            "p95_s",
            "max_s",
        )
    )


def slow_job_runs(
    job_history: DataFrame, factor: float = 3, min_extra_s: int = 0, min_runs: int = 1
) -> DataFrame:
    """Find successful runs that took more than ``factor`` times their job's median duration.

    To reduce noise, require at least ``min_extra_s`` above the median or ``min_runs`` successful runs per job.
    """
    runs = materialize(_get_runs_with_duration(job_history).dropna(subset="seconds"))
    medians = compute_exact_quantiles(runs, JOB, "seconds", "instance_id", median_s=0.5)
    with_median = join_dimension(
        runs, medians.filter(col("n") >= min_runs), JOB, spread_by="instance_id"
    )
    seconds = col("seconds")
    median = col("median_s")
    slow_runs = with_median.filter(
        (seconds > median * factor) & (seconds >= median + min_extra_s)
    )
    return slow_runs.select(*ENTRY_KEYS, "job_id", "run_date", "seconds", "median_s")


def missed_job_runs(
    job_history: DataFrame, job_schedules: DataFrame, grace_s: int = 60
) -> DataFrame:
    """Find scheduled runs that did not start within ``grace_s``, with one row per gap between actual starts.

    A run that never starts writes no log entry, so no status gauge shows it. Start times come from first-step
    or outcome entries, regardless of run status. Scheduled times are checked from a server's first log export
    to ``grace_s`` before its last, so a run that has logged nothing by then is reported as missed until it
    does. ``last_start`` and ``next_start`` are null if the log has no earlier or later start, respectively.
    """
    export_time = unix_seconds("collected_at")
    periods = job_history.groupBy("server").agg(
        F.min(export_time).alias("since"), (F.max(export_time) - grace_s).alias("until")
    )
    start_entries = job_history.filter(col("step_id").isin(OUTCOME_STEP, FIRST_STEP))
    starts = start_entries.select(
        *JOB, scheduler_timestamp("run_date", "run_time").alias("instant")
    ).dropna()
    events = starts.withColumn("start", col("instant")).unionByName(
        _expand_schedules(job_schedules, periods), allowMissingColumns=True
    )
    timeline = materialize(
        events.groupBy(*JOB, "instant").agg(F.max("start").alias("start"))
    )
    with_starts = scan_by_time(
        timeline,
        JOB,
        "instant",
        last_start=previous_non_null("start"),
        next_start=next_non_null("start"),
    )
    started_in_time = is_true(
        unix_seconds("next_start") - unix_seconds("instant") <= grace_s
    )
    missed = with_starts.filter(col("start").isNull() & ~started_in_time)
    return missed.groupBy(*JOB, "last_start", "next_start").agg(
        F.min("instant").alias("first_due"),
        F.max("instant").alias("last_due"),
        count("*").alias("missed_runs"),
    )


def _expand_schedules(job_schedules: DataFrame, periods: DataFrame) -> DataFrame:
    """Expand enabled schedules into one row per scheduled time (``instant``).

    ``periods`` bounds each server's range with ``since`` and ``until``, in epoch seconds. Schedules are
    expanded a day at a time, so one that fires every second does not overload a single row or task.
    """
    first_due = unix_seconds("starts_at")
    is_recurring = is_true(col("every_s") > 0)
    enabled = job_schedules.filter(col("enabled") & first_due.isNotNull())
    ranges = enabled.join(periods, "server").select(
        *JOB,
        first_due.alias("first"),
        greatest("every_s", lit(1)).alias("step"),
        greatest("since", first_due).alias("since"),
        least("until", unix_seconds("ends_at"), when(~is_recurring, first_due)).alias(
            "until"
        ),
    )
    day_starts = explode(sequence("since", "until", lit(SECONDS_PER_DAY)))
    days = ranges.filter(col("since") <= col("until")).withColumn("day", day_starts)
    min_offset = pmod(col("first") - col("day"), "step")
    max_offset = least(col("until") - col("day"), lit(SECONDS_PER_DAY - 1))
    scheduled_days = days.filter(min_offset <= max_offset).repartition(*JOB, "day")
    scheduled_runs = scheduled_days.withColumn(
        "offset", explode(sequence(min_offset, max_offset, "step"))
    )
    return scheduled_runs.select(
        *JOB, timestamp_seconds(col("day") + col("offset")).alias("instant")
    )


def job_failure_streaks(job_history: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of consecutive job failures and the run that ended each one (null if ongoing)."""
    failed = col("run_status") == FAILED
    next_non_failure = next_non_null(when(~failed, struct("instance_id", "run_status")))
    statuses = materialize(
        filter_job_outcomes(job_history).select(*JOB, "instance_id", "run_status")
    )
    runs = scan_by_id(statuses, JOB, "instance_id", ender=next_non_failure)
    streaks = (
        runs.filter(failed)
        .groupBy(*JOB, "ender")
        .agg(
            F.min("instance_id").alias("first_instance_id"),
            F.max("instance_id").alias("last_instance_id"),
            count("*").alias("failures"),
            col("ender.instance_id").alias("next_instance_id"),
            col("ender.run_status").alias("next_status"),
        )
    )
    return streaks.filter(col("failures") >= min_failures).drop("ender")


def job_failure_causes(job_history: DataFrame) -> DataFrame:
    """Return each failed run with its last failed step. A run's outcome is logged after its steps."""
    is_step = col("step_id") != OUTCOME_STEP
    status = col("run_status")
    outcome = when(~is_step, struct("instance_id", "run_status", "run_date"))
    pruned = job_history.withColumn(
        "message", when(is_step & (status == FAILED), col("message"))
    )
    deduplicated = materialize(
        deduplicate_job_history(pruned).drop("collected_at", "run_time", "run_duration")
    )
    entries = scan_by_id(
        deduplicated, JOB, "instance_id", run=next_non_null(outcome, inclusive=True)
    )
    cause = struct(
        col("step_id").alias("failed_step_id"),
        col("step_name").alias("failed_step_name"),
        "sql_message_id",
        "message",
    )
    failures = (
        entries.filter(col("run.run_status") == FAILED)
        .groupBy(*JOB, "run")
        .agg(
            count_if(is_step).alias("step_entries"),
            count_if(is_step & (status == RETRY)).alias("retries"),
            max_by(cause, when(is_step & (status == FAILED), col("instance_id"))).alias(
                "cause"
            ),
        )
    )
    return failures.select(
        "server",
        "run.instance_id",
        "job_id",
        "run.run_date",
        "step_entries",
        "retries",
        "cause.*",
    )


def job_peak_concurrency(job_history: DataFrame) -> DataFrame:
    """Compute peak concurrency per server and day, measured at run starts, and when it was first reached."""
    runs = get_timestamped_runs(job_history).filter(col("ended_at") > col("started_at"))
    boundary_events = [struct("started_at", lit(1)), struct("ended_at", lit(-1))]
    deltas = (
        runs.select(
            "server", explode_structs(boundary_events, "instant timestamp, change int")
        )
        .groupBy("server", "instant")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
        )
    )
    concurrency = scan_by_time(
        materialize(deltas), ["server"], "instant", running=running_sum("change")
    )
    starts = concurrency.filter(col("starts") > 0)
    return starts.groupBy("server", to_date("instant").alias("day")).agg(
        F.sum("starts").alias("runs_started"),
        F.max("running").alias("peak"),
        min_by("instant", struct(-col("running"), "instant")).alias("peak_at"),
    )


def cpu_during_jobs(job_history: DataFrame, counter_samples: DataFrame) -> DataFrame:
    """Compute the server's mean and maximum CPU usage during each run that has samples."""
    cpu_samples = filter_cpu_samples(counter_samples).withColumnRenamed(
        "cooked_value", "value"
    )
    summary = summarize_intervals(
        get_timestamped_runs(job_history), cpu_samples, ["server"]
    )
    return summary.withColumnsRenamed(
        {"mean_value": "mean_cpu", "max_value": "max_cpu"}
    )
