"""Compute wait gauges that remain correct when a snapshot's rows arrive at different times."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetgauge.jobs.workspace import POLL_POINTS, Workspace
from fleetgauge.operators.extents import Extent
from fleetgauge.operators.points import with_static_tags
from fleetgauge.operators.polls import POLL_KEYS
from fleetgauge.operators.waits import (
    WAIT_METRIC_PREFIX,
    WaitTypes,
    top_waits,
    wait_metrics,
)
from fleetgauge.sinks.restatement import RestatedPoints


def recompute_wait_metrics(
    wait_stats: DataFrame, ignore: WaitTypes, servers: DataFrame | None = None
) -> RestatedPoints:
    """Recompute the gauges for the given snapshots, adding ``static_tags`` if the ``servers`` catalog is provided."""
    top_wait_stats = top_waits(wait_stats, ignore)
    if servers is None:
        points = wait_metrics(top_wait_stats)
    else:
        points = wait_metrics(
            with_static_tags(top_wait_stats, servers, time="collected_at"),
            keep=["static_tags"],
        )
    snapshots = wait_stats.select("server", col("collected_at").alias("ts")).distinct()

    def filter_replaced_points(stored: DataFrame) -> DataFrame:
        return stored.filter(col("metric").contains(WAIT_METRIC_PREFIX)).join(
            snapshots, list(POLL_POINTS), "left_semi"
        )

    return RestatedPoints(points, filter_replaced_points, snapshots.select("ts"))


def complete_snapshots(wait_stats: DataFrame, out: Workspace) -> DataFrame:
    """Append the new rows in ``wait_stats`` and return all stored rows for the same snapshots."""
    history = out.history("wait_rows", "collected_at")
    extent = Extent(wait_stats)
    history.append_new(wait_stats, [*POLL_KEYS, "wait_type"], extent)
    rows_in_range = history.read(extent.days).filter(extent.covers("collected_at"))
    return rows_in_range.join(
        wait_stats.select(POLL_KEYS).distinct(), POLL_KEYS, "left_semi"
    )
