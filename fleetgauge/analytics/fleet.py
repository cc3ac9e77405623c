"""Fleet health and monitoring coverage reports."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from fleetgauge.functions.columns import ColumnOrName
from fleetgauge.functions.numbers import truncated_ratio
from fleetgauge.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    scheduler_timestamp,
    time_bucket,
)
from fleetgauge.operators.counters import filter_cpu_samples
from fleetgauge.operators.joins import join_dimension
from fleetgauge.operators.polls import POLL_KEYS
from fleetgauge.operators.quantiles import compute_exact_quantiles
from fleetgauge.operators.replication import is_failing
from fleetgauge.operators.scheduler import is_failed_run
from fleetgauge.operators.sequences import previous_non_null, scan_by_time
from fleetgauge.operators.sessions import is_tracked
from fleetgauge.operators.transactions import COUNTER_KEYS, get_cumulative_counters
from fleetgauge.runtime import materialize

HEALTHY_SYNCHRONIZATION = 2
SILENCE_LIMIT = timedelta(hours=2)

# (table, entity kind, column path) for each array of ids that references the catalog.
_CATALOG_ID_REFERENCES = [
    ("io_polls", "database", "file_stats.database_id"),
    ("io_polls", "database", "master_files.database_id"),
    ("session_polls", "database", "requests.database_id"),
    ("replica_polls", "database", "db_replica_states.database_id"),
    ("replication_polls", "job", "job_activity.job_id"),
]


def find_collection_gaps(
    polls: Mapping[str, DataFrame], factor: float = 1.5
) -> DataFrame:
    """Find gaps between polls that exceed ``factor`` times the median interval for that source and server."""
    collector_keys = ["source", "server"]
    labelled_polls = (
        df.select(lit(name).alias("source"), *POLL_KEYS) for name, df in polls.items()
    )
    poll_times = (
        reduce(DataFrame.union, labelled_polls)
        .distinct()
        .withColumnRenamed("collected_at", "next_seen")
    )
    intervals = materialize(
        scan_by_time(
            poll_times,
            collector_keys,
            "next_seen",
            last_seen=previous_non_null("next_seen"),
        ).withColumn("pause", micros_between("last_seen", "next_seen"))
    )
    medians = compute_exact_quantiles(
        intervals, collector_keys, "pause", "next_seen", usual=0.5
    )
    with_median = join_dimension(
        intervals, medians, collector_keys, spread_by="next_seen"
    )
    return with_median.filter(col("pause") > col("usual") * factor).select(
        *collector_keys,
        "last_seen",
        "next_seen",
        truncated_ratio("pause", MICROS_PER_SECOND).alias("gap_s"),
        truncated_ratio("usual", MICROS_PER_SECOND).alias("usual_s"),
    )


def find_silent_periods(
    readings: DataFrame,
    last_seen: DataFrame | None = None,
    limit: timedelta = SILENCE_LIMIT,
) -> DataFrame:
    """Find periods when a server sent no data for longer than ``limit``; ``resumed_at`` is null if ongoing.

    The latest reading across all servers is used as the current time. ``last_seen`` (``server``, ``ts``) holds
    the high-water marks of earlier readings, so servers absent from ``readings`` can still be reported.
    """
    # A gap longer than the limit cannot fit in a bucket of that width, so only the buckets need sorting.
    buckets = readings.groupBy("server", time_bucket("collected_at", limit)).agg(
        F.min("collected_at").alias("first"), F.max("collected_at").alias("ts")
    )
    buckets = buckets.select("server", "first", "ts")
    if last_seen is not None:
        buckets = buckets.unionByName(last_seen, allowMissingColumns=True)
    window = Window.partitionBy("server").orderBy(asc_nulls_first("first"))
    gaps = buckets.select(
        "server",
        F.max("ts").over(window).alias("last_seen"),
        (F.max("ts").over(window) + limit).alias("alert_at"),
        lead("first").over(window).alias("resumed_at"),
    )
    max_event_time = buckets.agg(F.max("ts")).scalar()
    return gaps.filter(coalesce("resumed_at", max_event_time) > col("alert_at"))


def detect_server_restarts(perf_counters: DataFrame) -> DataFrame:
    """Detect restarts as polls in which most of a server's cumulative counters decreased.

    The restart occurred between ``last_up_at`` and ``noticed_at`` and resets the since-startup gauges.
    A majority is required because a single counter also decreases when its database is reattached.
    """
    previous = previous_non_null(struct("collected_at", "cntr_value"))
    with_previous = scan_by_time(
        materialize(get_cumulative_counters(perf_counters)),
        COUNTER_KEYS,
        "collected_at",
        before=previous,
    )
    decreased = col("cntr_value") < col("before.cntr_value")
    reset_counts = with_previous.groupBy(
        "server", col("collected_at").alias("noticed_at")
    ).agg(
        F.max(when(decreased, col("before.collected_at"))).alias("last_up_at"),
        count("before").alias("counters"),
        count_if(decreased).alias("counters_reset"),
    )
    return reset_counts.filter(col("counters_reset") * 2 > col("counters"))


def find_uncataloged_entities(
    servers: DataFrame, telemetry: Mapping[str, DataFrame]
) -> DataFrame:
    """Find servers, databases and jobs referenced in ``telemetry`` but missing from the catalog.

    These are gaps in monitoring coverage: the collectors drop such jobs and leave such databases unnamed.
    """

    def explode_entities(df: DataFrame, kind: str, ids: Column) -> DataFrame:
        entities = df.withColumns(
            {"kind": lit(kind), "id": explode(ids.cast("array<string>"))}
        )
        return entities.dropna(subset="id")

    keys = ["server", "kind", "id"]
    server_ids = array("server")
    tables = {
        name: df.withColumnRenamed("ts", "collected_at")
        for name, df in telemetry.items()
    }
    referenced = [
        *(explode_entities(df, "server", server_ids) for df in tables.values()),
        *(
            explode_entities(tables[table], kind, col(ids))
            for table, kind, ids in _CATALOG_ID_REFERENCES
        ),
        explode_entities(tables["job_history"], "job", array("job_id")),
    ]
    cataloged = [
        explode_entities(servers, "server", server_ids),
        explode_entities(servers, "database", col("databases.database_id")),
        explode_entities(servers, "job", col("jobs.job_id")),
    ]
    observations = reduce(
        DataFrame.union, (df.select(*keys, "collected_at") for df in referenced)
    )
    periods = observations.groupBy(keys).agg(
        F.min("collected_at").alias("first_seen"),
        F.max("collected_at").alias("last_seen"),
    )
    return periods.join(
        reduce(DataFrame.union, (df.select(keys) for df in cataloged)),
        keys,
        "left_anti",
    )


def _aggregate_daily(
    df: DataFrame, time_col: ColumnOrName, **aggregations: Column
) -> DataFrame:
    grouped = df.groupBy("server", to_date(time_col).alias("day"))
    return grouped.agg(*(expr.alias(name) for name, expr in aggregations.items()))


def _is_unhealthy(state: Column) -> Column:
    return (state["is_local"] == 1) & (
        state["synchronization_health"] < HEALTHY_SYNCHRONIZATION
    )


def fleet_health_scorecard(
    *,
    counter_samples: DataFrame,
    job_history: DataFrame,
    repl_errors: DataFrame,
    replication_polls: DataFrame,
    replica_polls: DataFrame,
    session_polls: DataFrame,
) -> DataFrame:
    """Return health metrics per server and day with a session poll, aggregating each source before joining."""
    poll_count = count_distinct("collected_at")
    daily_counts = [
        _aggregate_daily(
            job_history.filter(is_failed_run()),
            scheduler_timestamp("run_date", lit(0)),
            failed_runs=count_distinct("instance_id"),
        ),
        _aggregate_daily(repl_errors, "error_time", error_reports=count_distinct("id")),
        _aggregate_daily(
            replication_polls.filter(exists("subscriptions", is_failing)),
            "collected_at",
            failing_replication_polls=poll_count,
        ),
        _aggregate_daily(
            replica_polls.filter(exists("replica_states", _is_unhealthy)),
            "collected_at",
            unhealthy_replica_polls=poll_count,
        ),
    ]
    count_cols = [df.columns[-1] for df in daily_counts]
    daily_cpu = _aggregate_daily(
        filter_cpu_samples(counter_samples), "ts", mean_cpu=avg("cooked_value")
    )
    tracked_requests = F.filter(
        "requests", lambda r: is_tracked(r["session_id"], r["command"])
    )
    max_elapsed_s = truncated_ratio(
        F.max(array_max(tracked_requests["total_elapsed_time"])), 1000
    )
    scorecard = _aggregate_daily(
        session_polls, "collected_at", longest_request_s=max_elapsed_s
    )
    for df in (daily_cpu, *daily_counts):
        scorecard = scorecard.join(df, ["server", "day"], "left")
    return scorecard.fillna(0, count_cols).select(
        "server", "day", "mean_cpu", *count_cols, "longest_request_s"
    )
