"""Compute hourly volumes from cumulative database counters, and their deviation from a baseline."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_trunc,
    lit,
    max_by,
    pmod,
    rtrim,
    struct,
    try_subtract,
    unix_micros,
    when,
)

from fleetgauge.defaults import METRIC_PREFIX
from fleetgauge.functions.columns import explode_structs
from fleetgauge.functions.numbers import to_decimal, truncated_ratio
from fleetgauge.functions.tags import tag_list
from fleetgauge.functions.times import to_micros
from fleetgauge.operators.points import to_gauge_points

COUNTER_KEYS = ["server", "counter_name", "instance_name"]
TRANSACTIONS_COUNTER = "Transactions/sec"
MAIN_DATABASE = "appdb"
# Dashboards rely on this spelling.
VOLUME_METRIC = "TransactioCountThreshold"
MEASUREMENT_WINDOW = timedelta(minutes=58)
BASELINE_WINDOW = timedelta(hours=24)


def normalize_readings(perf_counters: DataFrame) -> DataFrame:
    """Trim trailing spaces from counter and instance names. Null instance names become empty strings."""
    return perf_counters.withColumns(
        {
            "counter_name": rtrim("counter_name"),
            "instance_name": coalesce(rtrim("instance_name"), lit("")),
        }
    )


def filter_transaction_readings(
    perf_counters: DataFrame, database: str | None = MAIN_DATABASE
) -> DataFrame:
    """Return the transaction counter readings for ``database``, or for all databases if it is None."""
    readings = normalize_readings(perf_counters).filter(
        col("counter_name") == TRANSACTIONS_COUNTER
    )
    return (
        readings
        if database is None
        else readings.filter(col("instance_name") == database)
    )


def _aggregate_by_hour(readings: DataFrame, span: timedelta) -> DataFrame:
    epoch_micros = unix_micros("collected_at")
    readings_in_span = readings.filter(
        pmod(epoch_micros, lit(to_micros(timedelta(hours=1)))) <= to_micros(span)
    )
    hourly = readings_in_span.groupBy(
        *COUNTER_KEYS, date_trunc("hour", "collected_at").alias("hour_start")
    ).agg(
        F.min("collected_at").alias("first_at"),
        F.max("collected_at").alias("ts"),
        max_by("cntr_value", struct(-epoch_micros, "cntr_value")).alias("first_value"),
        max_by("cntr_value", struct(epoch_micros, "cntr_value")).alias("last_value"),
        count("*").alias("readings"),
    )
    delta = try_subtract("last_value", "first_value")
    return hourly.withColumn(
        "total", when(has_multiple_readings() & (delta >= 0), delta)
    )


def has_multiple_readings() -> Column:
    """Return whether an hour has readings at two or more distinct timestamps."""
    return col("first_at") < col("ts")


def hourly_totals(
    readings: DataFrame, span: timedelta = MEASUREMENT_WINDOW
) -> DataFrame:
    """Compute each counter's increase within the first ``span`` of each hour.

    An hour needs at least two distinct timestamps; ``ts`` is the latest. Timestamp ties use the
    largest value. ``total`` is null if the counter decreased, which indicates a server restart.
    """
    return (
        _aggregate_by_hour(readings, span)
        .filter(has_multiple_readings())
        .select(*COUNTER_KEYS, "hour_start", "ts", "readings", "total")
    )


def get_hourly_boundary_readings(
    readings: DataFrame, span: timedelta = MEASUREMENT_WINDOW
) -> DataFrame:
    """Return each hour's first and last readings and ``total``, which suffice for incremental updates."""
    return _aggregate_by_hour(readings, span).drop("readings")


def combine_hours(hours: DataFrame, span: timedelta = MEASUREMENT_WINDOW) -> DataFrame:
    """Merge rows from ``get_hourly_boundary_readings`` that share the same counter and hour."""
    boundaries = [struct("first_at", "first_value"), struct("ts", "last_value")]
    return get_hourly_boundary_readings(
        hours.select(
            *COUNTER_KEYS,
            explode_structs(boundaries, "collected_at timestamp, cntr_value bigint")
        ),
        span,
    )


def get_cumulative_counters(perf_counters: DataFrame) -> DataFrame:
    """Return the counters that accumulate from startup, deduplicated to the maximum value per timestamp."""
    cumulative = normalize_readings(perf_counters).filter(
        col("counter_name").endswith("/sec")
    )
    return cumulative.groupBy(*COUNTER_KEYS, "collected_at").agg(
        F.max("cntr_value").alias("cntr_value")
    )


def hourly_counter_delta(
    perf_counters: DataFrame, span: timedelta = MEASUREMENT_WINDOW
) -> DataFrame:
    """Compute the hourly ``delta`` of every cumulative counter, with the count of distinct timestamps."""
    return hourly_totals(
        get_cumulative_counters(perf_counters), span
    ).withColumnRenamed("total", "delta")


def transaction_deviation(
    hourly: DataFrame, baseline: timedelta = BASELINE_WINDOW
) -> DataFrame:
    """Compute each hour's deviation from its trailing mean, as a whole percentage of that hour's total.

    The mean includes the current hour and excludes restarts. A series has one row per hour, so the
    window size is bounded by the time range, regardless of how many readings a server reports.
    """
    series_window = Window.partitionBy("server", "instance_name").orderBy(
        unix_micros("ts")
    )
    trailing_window = series_window.rangeBetween(
        -to_micros(baseline), Window.currentRow
    )
    mean = truncated_ratio(
        F.sum(to_decimal("total")).over(trailing_window),
        count("total").over(trailing_window),
    )
    with_mean = hourly.select(
        "server", "instance_name", "ts", "total", mean.alias("mean_24h")
    )
    diff_from_mean = to_decimal("total") - col("mean_24h")
    return with_mean.withColumn(
        "deviation", truncated_ratio(diff_from_mean * 100, col("total"))
    )


def transaction_metrics(deviation: DataFrame, prefix: str = METRIC_PREFIX) -> DataFrame:
    """Build a deviation gauge for each hour with a non-negative deviation."""
    non_negative = deviation.filter(col("deviation") >= 0)
    tags = tag_list(host="server")
    return to_gauge_points(
        non_negative,
        prefix + VOLUME_METRIC,
        "deviation",
        tags,
        time="ts",
        keep=["total", "mean_24h"],
    )
