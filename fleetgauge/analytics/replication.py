"""Replication incident reports: outages, error bursts, error signatures and backlog."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    count_if,
    lag,
    lit,
    lower,
    min_by,
    regexp_replace,
    size,
    struct,
    to_date,
    trim,
    unix_micros,
    when,
)

from fleetgauge.functions.columns import is_true
from fleetgauge.functions.numbers import percent_of
from fleetgauge.functions.times import time_bucket
from fleetgauge.operators.polls import (
    POLL_KEYS,
    deduplicate_polls,
    explode_keyed_entries,
)
from fleetgauge.operators.replication import (
    SUBSCRIPTION_KEYS,
    alert_flags,
    is_failing,
    subscription_backlog,
    filter_transactional,
)
from fleetgauge.operators.sequences import (
    TIME_BLOCK,
    next_non_null,
    previous_non_null,
    scan,
    scan_by_time,
)
from fleetgauge.runtime import materialize

# Patterns for the variable parts of an error message, mapped to placeholders. Applied in order.
_PLACEHOLDERS = {r"'[^']*'": "?", r"[0-9]+": "#", r"[ \t\r\n]+": " "}


def deduplicate_errors(repl_errors: DataFrame) -> DataFrame:
    """Deduplicate error records across polls."""
    return repl_errors.drop("collected_at").distinct()


def replication_outages(replication_polls: DataFrame) -> DataFrame:
    """Group a subscription's consecutive failed polls into outages, with recovery time and peak backlog."""
    group_keys = ["server", *SUBSCRIPTION_KEYS]
    failed = (alert_flags()["failed"] == 1).alias("failed")
    backlog = subscription_backlog(replication_polls).dropna(subset=SUBSCRIPTION_KEYS)
    polls = materialize(
        backlog.select(*POLL_KEYS, *SUBSCRIPTION_KEYS, failed, "pendingcmdcount")
    )
    recovered_at = next_non_null(when(~col("failed"), col("collected_at")))
    outages = (
        scan_by_time(polls, group_keys, "collected_at", recovered_at=recovered_at)
        .filter("failed")
        .groupBy(*group_keys, "recovered_at")
        .agg(
            F.min("collected_at").alias("started_at"),
            F.max("collected_at").alias("last_failed_at"),
            F.count("*").alias("polls"),
            F.max("pendingcmdcount").alias("peak_pending"),
        )
    )
    return outages.select(
        *group_keys,
        "started_at",
        "last_failed_at",
        "recovered_at",
        "polls",
        "peak_pending"
    )


def subscription_service_levels(replication_polls: DataFrame) -> DataFrame:
    """Compute the daily percentage of polls in which each subscription was up and within its latency threshold.

    A subscription can stay up and still be too stale to use, which ``replication_outages`` misses.
    """
    polls = filter_transactional(
        explode_keyed_entries(replication_polls, "subscriptions", SUBSCRIPTION_KEYS)
    )
    failed = alert_flags()["failed"] == 1
    slow = is_true(col("latency") > col("latencythreshold"))
    return polls.groupBy(
        "server", *SUBSCRIPTION_KEYS, to_date("collected_at").alias("day")
    ).agg(
        F.count("*").alias("polls"),
        count_if(failed).alias("failed_polls"),
        count_if(slow).alias("slow_polls"),
        percent_of(count_if(~failed & ~slow), F.count("*")).alias("good_percent"),
        F.max("latency").alias("worst_latency_s"),
    )


def repl_error_bursts(
    repl_errors: DataFrame, gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Sessionize errors at most ``gap`` apart into bursts per server, with the most frequent error code."""
    # Errors in a bucket of width ``gap`` always belong to the same burst, so only the buckets need sorting.
    bucket_counts = materialize(
        deduplicate_errors(repl_errors.dropna(subset="error_time"))
        .groupBy("server", time_bucket("error_time", gap).alias("slot"), "error_code")
        .agg(
            F.min("error_time").alias("first"),
            F.max("error_time").alias("last"),
            F.count("*").alias("errors"),
        )
    )
    window = Window.partitionBy("server").orderBy("slot")
    continues_burst = col("first") <= lag("last").over(window) + gap
    burst_starts = (
        bucket_counts.groupBy("server", "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opens", when(continues_burst, None).otherwise(col("first")))
        .select("server", "slot", F.max("opens").over(window).alias("started_at"))
    )
    code_counts = (
        bucket_counts.join(burst_starts, ["server", "slot"])
        .groupBy("server", "started_at", "error_code")
        .agg(F.max("last").alias("last"), F.sum("errors").alias("errors"))
    )
    sort_key = when(col("error_code").isNotNull(), struct(-col("errors"), "error_code"))
    return code_counts.groupBy("server", "started_at").agg(
        F.max("last").alias("ended_at"),
        F.sum("errors").alias("errors"),
        min_by("error_code", sort_key).alias("top_code"),
    )


def repl_error_signatures(repl_errors: DataFrame) -> DataFrame:
    """Mask quoted names and numbers in error messages, then count errors and servers per signature."""
    template = col("error_text")
    for pattern, placeholder in _PLACEHOLDERS.items():
        template = regexp_replace(template, pattern, placeholder)
    return (
        deduplicate_errors(repl_errors.filter(col("error_text").rlike(r"[^ \t\r\n]")))
        .groupBy(lower(trim(template)).alias("signature"))
        .agg(
            F.count("*").alias("errors"),
            count_distinct("server").alias("server_count"),
            F.min("error_time").alias("first_seen"),
            F.max("error_time").alias("last_seen"),
        )
    )


def backlog_at_error(
    repl_errors: DataFrame,
    replication_polls: DataFrame,
    max_age: timedelta = timedelta(hours=2),
) -> DataFrame:
    """As-of join each error to its server's latest backlog and failed subscription count within ``max_age``."""
    pending_count = aggregate(
        coalesce(array_compact("pending_commands.pendingcmdcount"), array()),
        lit(0).cast("bigint"),
        lambda total, count: total + count,
    )
    failed_count = size(F.filter(coalesce("subscriptions", array()), is_failing))
    health = struct(
        col("collected_at").alias("polled_at"),
        pending_count.alias("pending_commands"),
        failed_count.cast("bigint").alias("failed_subscriptions"),
    )
    polls = deduplicate_polls(
        replication_polls.select(*POLL_KEYS, health.alias("health"))
    )
    errors = (
        repl_errors.select("server", "id", "error_time")
        .dropna(subset="error_time")
        .distinct()
    )
    timeline = errors.unionByName(
        polls.withColumnRenamed("collected_at", "error_time"), allowMissingColumns=True
    )
    is_error = col("health").isNull()
    # Break timestamp ties by sorting polls before errors.
    sort_key = unix_micros("error_time") * 2 + is_error.cast("int")
    block = time_bucket("error_time", TIME_BLOCK)
    matched = scan(
        timeline, ["server"], sort_key, block, poll=previous_non_null("health")
    ).filter(is_error)
    recent_poll = when(
        col("poll.polled_at") >= col("error_time") - max_age, col("poll")
    )
    return matched.withColumn("poll", recent_poll).select(
        "server", "id", "error_time", "poll.*"
    )
