"""Shared helpers for the predefined queries."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join

from fleetgauge.sources.schemas import get_event_time_column
from fleetgauge.sources.telemetry import Telemetry, compute_period_ends

FLAT_POINT_COLUMNS = ("server", "ts", "metric", "value", "tags")


def flatten_points(points: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` (default ``FLAT_POINT_COLUMNS``), with tags as a comma-separated string."""
    return points.withColumn("tags", array_join("tags", ",")).select(
        *(columns or FLAT_POINT_COLUMNS)
    )


def build_incremental_inputs(
    source: Telemetry, table: str
) -> tuple[Telemetry, Telemetry]:
    """Build inputs for two overlapping runs of an incremental job: the earlier half, then the full dataset."""
    midpoint, _ = compute_period_ends(source[table], get_event_time_column(table), 2)
    return source.before(midpoint).aligned(timedelta(hours=1)), source
