"""Query plans for database counters and transaction volume."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs.counters import collect_custom_counters
from fleetgauge.jobs.training import forecast_transactions
from fleetgauge.jobs.transactions import (
    current_deviation,
    measure_transactions,
    publish_deviation,
)
from fleetgauge.jobs.workspace import Workspace
from fleetgauge.operators import transactions
from fleetgauge.plans.common import flatten_points, build_incremental_inputs
from fleetgauge.sources.telemetry import Telemetry


def _compute_deviation(source: Telemetry, database: str | None) -> DataFrame:
    readings = transactions.filter_transaction_readings(
        source["perf_counters"], database
    )
    return transactions.transaction_deviation(transactions.hourly_totals(readings))


def hourly_counter_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly delta of each cumulative counter, or null where the server restarted."""
    return transactions.hourly_counter_delta(
        Telemetry(spark, data_dir)["perf_counters"]
    )


def transaction_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed deviation of each database's hourly transaction count from its 24-hour mean."""
    return _compute_deviation(Telemetry(spark, data_dir), database=None)


def current_transaction_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each server's latest deviation over incremental runs and return the final table."""
    out = Workspace.scratch(spark, "current-deviation")
    for source in build_incremental_inputs(Telemetry(spark, data_dir), "perf_counters"):
        publish_deviation(_compute_deviation(source, transactions.MAIN_DATABASE), out)
    return current_deviation(out).read()


def transaction_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transaction monitor and return its deviation gauges for hours at or above the baseline."""
    out = Workspace.scratch(spark, "transaction-volume")
    measure_transactions(Telemetry(spark, data_dir), out)
    return flatten_points(out.results.read())


def custom_counter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the custom counter rules and return the user-defined gauges."""
    out = Workspace.scratch(spark, "custom-counters")
    collect_custom_counters(Telemetry(spark, data_dir), out)
    return flatten_points(
        out.results.read(), "server", "ts", "rule_id", "metric", "value", "tags"
    )


def transaction_forecast(
    spark: SparkSession, data_dir: str, holdout_start: date = date(2024, 3, 31)
) -> DataFrame:
    """Return actual and forecast hourly transactions from ``holdout_start`` onward, training on earlier days."""
    out = Workspace.scratch(spark, "transaction-forecast")
    return forecast_transactions(Telemetry(spark, data_dir), out, holdout_start).drop(
        "flat_mean"
    )
