"""Wait statistics reports: deltas between snapshots and fleet-wide rollups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    grouping,
    lit,
    struct,
    when,
)

from fleetgauge.defaults import BENIGN_WAITS
from fleetgauge.functions.columns import is_true
from fleetgauge.functions.numbers import percent_of
from fleetgauge.operators.catalog import tag_columns
from fleetgauge.operators.polls import POLL_KEYS, get_latest_polls
from fleetgauge.operators.sequences import previous_non_null, scan_by_time
from fleetgauge.operators.waits import (
    DOMINANT_PERCENT,
    WaitTypes,
    filter_dominant_waits,
    filter_nonzero_waits,
    exclude_ignored_waits,
)


def interval_top_waits(
    wait_stats: DataFrame,
    ignore: WaitTypes = BENIGN_WAITS,
    threshold: float = DOMINANT_PERCENT,
) -> DataFrame:
    """Return the dominant waits since each server's previous snapshot, rather than since startup.

    If any cumulative counter decreased, ``restarted`` is set and all deltas are computed from 0.
    """
    waits = exclude_ignored_waits(wait_stats, ignore)
    snapshots = scan_by_time(
        waits.select(POLL_KEYS).distinct(),
        ["server"],
        "collected_at",
        previous_at=previous_non_null("collected_at"),
    )
    previous_waits = waits.select(
        "server",
        col("collected_at").alias("previous_at"),
        "wait_type",
        struct("wait_time_ms", "waiting_tasks_count").alias("before"),
    )
    with_previous = waits.join(snapshots.dropna(subset="previous_at"), POLL_KEYS).join(
        previous_waits, ["server", "previous_at", "wait_type"], "left"
    )

    def has_decreased(counter: str) -> Column:
        return is_true(col(counter) < col("before")[counter])

    def compute_delta(counter: str) -> Column:
        baseline = when(~col("restarted"), col("before")[counter])
        return col(counter) - coalesce(baseline, lit(0))

    restarted = bool_or(
        has_decreased("wait_time_ms") | has_decreased("waiting_tasks_count")
    )
    deltas = (
        with_previous.withColumn(
            "restarted", restarted.over(Window.partitionBy(POLL_KEYS))
        )
        .withColumns(
            {
                "wait_ms": compute_delta("wait_time_ms"),
                "waits": compute_delta("waiting_tasks_count"),
            }
        )
        .filter((col("wait_ms") > 0) & (col("waits") > 0))
    )
    percentage = percent_of("wait_ms", "total_ms").alias("percentage")
    return filter_dominant_waits(deltas, "wait_ms", threshold).select(
        *POLL_KEYS,
        "previous_at",
        "wait_type",
        "wait_ms",
        "waits",
        percentage,
        "restarted"
    )


def fleet_wait_rollup(
    wait_stats: DataFrame, servers: DataFrame, ignore: WaitTypes = BENIGN_WAITS
) -> DataFrame:
    """Roll up the latest wait times by product within data centre, by data centre and fleet-wide."""
    tagged_waits = (
        filter_nonzero_waits(get_latest_polls(wait_stats), ignore)
        .join(tag_columns(servers, "dc", "product"), "server", "left")
        .fillna("unknown", ["dc", "product"])
    )
    grouping_sets = [["dc", "product", "wait_type"], ["dc", "wait_type"], ["wait_type"]]
    level = when(grouping("dc") == 1, "fleet").when(grouping("product") == 1, "dc")
    rollup = tagged_waits.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        level.otherwise("product").alias("level"),
        count("*").alias("server_count"),
        F.sum("wait_time_ms").alias("wait_ms"),
    )
    total = F.sum("wait_ms").over(Window.partitionBy("dc", "product"))
    percentage = percent_of("wait_ms", total).alias("percentage")
    return rollup.select(
        "level", *grouping_sets[0], "server_count", "wait_ms", percentage
    )
