"""Compare hourly transaction volume with its 24-hour baseline."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, date_trunc, explode, lit, sequence

from fleetgauge.jobs.workspace import Workspace
from fleetgauge.operators.extents import Extent
from fleetgauge.operators.transactions import (
    BASELINE_WINDOW,
    MAIN_DATABASE,
    MEASUREMENT_WINDOW,
    VOLUME_METRIC,
    combine_hours,
    get_hourly_boundary_readings,
    has_multiple_readings,
    transaction_deviation,
    transaction_metrics,
    filter_transaction_readings,
)
from fleetgauge.runtime import run_in_parallel, materialize
from fleetgauge.sinks.restatement import RestatedPoints
from fleetgauge.sinks.tables import SnapshotTable, get_latest_rows
from fleetgauge.sources.telemetry import Telemetry

HOUR = timedelta(hours=1)
CURRENT_DEVIATION = "current_deviation"


def current_deviation(out: Workspace) -> SnapshotTable:
    """Return the snapshot table that holds the latest deviation for each server."""
    return out.snapshot(CURRENT_DEVIATION)


def publish_deviation(deviation: DataFrame, out: Workspace) -> None:
    """Upsert each server's latest deviation into ``current_deviation``. Servers with no new data keep their row."""
    table = current_deviation(out)
    rows = deviation.drop("instance_name")
    if table.exists():
        rows = table.read().join(rows, ["server", "ts"], "left_anti").unionByName(rows)
    table.write(get_latest_rows(rows, ["server"]))


def recompute_hourly_deviations(
    readings: DataFrame, out: Workspace
) -> tuple[DataFrame, RestatedPoints]:
    """Merge readings into the hourly totals and return the deviations and gauges for the affected hours.

    A reading affects its own hour and the server's next 24 hours, whose baselines include that hour.
    """
    hourly_readings = materialize(get_hourly_boundary_readings(readings))
    extent = Extent(hourly_readings, "hour_start")
    history = out.daily("hourly_totals", "hour_start")
    history.merge(hourly_readings, combine_hours, extent)

    hour_range = sequence("hour_start", col("hour_start") + BASELINE_WINDOW, lit(HOUR))
    affected_hours = hourly_readings.select(
        "server", explode(hour_range).alias("hour")
    ).distinct()

    def filter_affected_hours(df: DataFrame) -> DataFrame:
        with_hour = df.withColumn("hour", date_trunc("hour", "ts"))
        return with_hour.join(affected_hours, ["server", "hour"], "left_semi").drop(
            "hour"
        )

    def filter_replaced_points(stored: DataFrame) -> DataFrame:
        return filter_affected_hours(
            stored.filter(col("metric").endswith(VOLUME_METRIC))
        )

    hourly_totals = history.read(
        {day + offset * BASELINE_WINDOW for day in extent.days for offset in (-1, 0, 1)}
    )
    deviations = filter_affected_hours(
        transaction_deviation(hourly_totals.filter(has_multiple_readings()))
    )
    timestamps = affected_hours.select(
        explode(array("hour", col("hour") + MEASUREMENT_WINDOW))
    )
    return deviations, RestatedPoints(
        transaction_metrics(deviations), filter_replaced_points, timestamps
    )


def record_readings(readings: DataFrame, out: Workspace) -> None:
    """Update hourly totals and deviations, and emit volume increases. Late readings restate the affected points."""
    deviations, gauges = recompute_hourly_deviations(readings, out)

    def emit_gauges() -> None:
        out.points.restate([gauges])
        out.deliver(out.results)

    run_in_parallel(out.spark, lambda: publish_deviation(deviations, out), emit_gauges)


def measure_transactions(
    source: Telemetry, out: Workspace, database: str = MAIN_DATABASE
) -> None:
    """Measure volume for one database per server. A partial hour in ``source`` is deferred to the next run."""
    record_readings(
        filter_transaction_readings(source.aligned(HOUR)["perf_counters"], database),
        out,
    )
