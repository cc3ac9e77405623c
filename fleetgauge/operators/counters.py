"""Filtering, averaging and metric naming for OS performance counter samples. Supports batch and streaming."""

import math
from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lower,
    spark_partition_id,
    try_divide,
    when,
    zeroifnull,
)

from fleetgauge.defaults import (
    DATABASE_TIER_TAGS,
    METRIC_PREFIX,
    SYSTEM_DATABASES,
    WATCHED_COUNTERS,
)
from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.paths import counter_metric_name, matches_counters
from fleetgauge.functions.tags import tag_list
from fleetgauge.functions.times import format_interval
from fleetgauge.operators.points import to_gauge_points
from fleetgauge.runtime import get_shuffle_partitions

SERIES_KEY = ["server", "path"]
AVERAGING_WINDOW = timedelta(minutes=1)
CPU_PATH = r"\processor information(_total)\% processor time"
# Maximum samples per aggregation task, since a task holds all of its windows in memory at once.
AVERAGED_PER_TASK = 4_000_000

_WINDOW_KEY = [*SERIES_KEY, "instance", "ts"]


def instance_label() -> Column:
    """Return the lowercased instance name, or ``_total`` if the counter has no instance."""
    has_instance = col("instance_name") != ""
    return when(has_instance, lower("instance_name")).otherwise("_total")


def filter_valid_samples(samples: DataFrame) -> DataFrame:
    """Keep samples with a finite value and lowercase their path."""
    return samples.filter(is_finite("cooked_value")).withColumn("path", lower("path"))


def filter_cpu_samples(samples: DataFrame) -> DataFrame:
    """Return the valid samples of each server's total CPU utilization."""
    return filter_valid_samples(samples).filter(col("path").endswith(CPU_PATH))


def _filter_instances(samples: DataFrame, exclude: Sequence[str]) -> DataFrame:
    labelled = filter_valid_samples(samples).withColumn("instance", instance_label())
    return labelled.filter(~col("instance").isin(*(name.lower() for name in exclude)))


def select_counters(
    samples: DataFrame,
    paths: Sequence[str] = WATCHED_COUNTERS,
    exclude: Sequence[str] = SYSTEM_DATABASES,
) -> DataFrame:
    """Return valid samples matching ``paths`` with an ``instance`` column, dropping instances in ``exclude``."""
    return _filter_instances(samples.filter(matches_counters("path", paths)), exclude)


def counter_averages(
    samples: DataFrame, window: timedelta = AVERAGING_WINDOW
) -> DataFrame:
    """Compute the mean ``value`` and ``samples`` count per series, instance and window starting at ``ts``."""
    averages = samples.groupBy(
        *SERIES_KEY, "instance", F.window("ts", format_interval(window))
    ).agg(avg("cooked_value").alias("value"), count("cooked_value").alias("samples"))
    start = col("window.start").alias("ts")
    return averages.select(*SERIES_KEY, "instance", start, "value", "samples")


def _estimate_aggregation_tasks(samples: DataFrame) -> int | None:
    """Return the task count needed, or None for streams or if input and shuffle partitions are small enough."""
    if samples.isStreaming:
        return None
    spark = samples.sparkSession
    partition_ids = samples.select(spark_partition_id().alias("split"))
    total_rows, max_partition_rows = (
        partition_ids.groupBy("split")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    if (
        not total_rows
        or max(max_partition_rows, total_rows / get_shuffle_partitions(spark))
        <= AVERAGED_PER_TASK
    ):
        return None
    # After an explicit shuffle, partial and final aggregation run in the same task, and each holds its own windows.
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(2 * total_rows / AVERAGED_PER_TASK),
    )


def _batched_averages(samples: DataFrame, window: timedelta, n_tasks: int) -> DataFrame:
    """Compute ``counter_averages`` by merging per-batch partial sums across ``n_tasks`` tasks."""
    start = F.window("ts", format_interval(window))["start"].alias("ts")
    windowed = samples.select(
        *SERIES_KEY,
        "instance",
        start,
        col("cooked_value").cast("double").alias("total"),
    )
    partial_sums = windowed.mapInArrow(
        _sum_batches, windowed.schema.toNullable().add("samples", "long")
    )
    sample_count = zeroifnull(F.sum("samples"))
    grouped = partial_sums.repartition(n_tasks, *_WINDOW_KEY).groupBy(_WINDOW_KEY)
    return grouped.agg(
        try_divide(F.sum("total"), sample_count).alias("value"),
        sample_count.alias("samples"),
    )


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(_WINDOW_KEY, use_threads=False)
        partial_sums = grouped.aggregate([("total", "sum"), ("total", "count")])
        yield from partial_sums.rename_columns(
            {"total_sum": "total", "total_count": "samples"}
        ).to_batches()


def watched_averages(
    samples: DataFrame,
    paths: Sequence[str] = WATCHED_COUNTERS,
    window: timedelta = AVERAGING_WINDOW,
    exclude: Sequence[str] = SYSTEM_DATABASES,
) -> DataFrame:
    """Compute ``counter_averages`` of ``select_counters``, matching paths per window instead of per sample.

    Batch input is counted first so that per-task memory stays bounded regardless of input or partition size.
    """
    filtered = _filter_instances(samples, exclude)
    n_tasks = _estimate_aggregation_tasks(samples)
    averages = (
        _batched_averages(filtered, window, n_tasks)
        if n_tasks
        else counter_averages(filtered, window)
    )
    # Referencing an aggregate column prevents predicate pushdown below the aggregation.
    return averages.filter(
        matches_counters(when(col("samples") > 0, col("path")), paths)
    )


def counter_metrics(averages: DataFrame, prefix: str = METRIC_PREFIX) -> DataFrame:
    """Convert each average to a gauge point named after its counter and tagged with its instance."""
    metric = counter_metric_name("path", prefix)
    tags = tag_list(*DATABASE_TIER_TAGS, instance="instance")
    return to_gauge_points(
        averages, metric, "value", tags, time="ts", keep=["path", "instance", "samples"]
    )


def sample_points(samples: DataFrame, prefix: str = METRIC_PREFIX) -> DataFrame:
    """Convert each raw sample to a gauge point tagged with its original path and instance."""
    tags = tag_list(path="path", instance="instance_name")
    return to_gauge_points(
        samples, counter_metric_name("path", prefix), "cooked_value", tags, time="ts"
    )
