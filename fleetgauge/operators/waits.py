"""Rank and summarize server wait statistics.

Each window partition holds one deduplicated snapshot, so it has one row per wait type.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from fleetgauge.defaults import BENIGN_WAITS, METRIC_PREFIX
from fleetgauge.functions.numbers import to_decimal, percent_of, rounded_ratio
from fleetgauge.functions.tags import tag_list
from fleetgauge.operators.joins import join_dimension
from fleetgauge.operators.points import to_points
from fleetgauge.operators.polls import POLL_KEYS

DOMINANT_PERCENT = 95
WAIT_METRIC_PREFIX = "waits."

# Wait type names, as a sequence or a single-column DataFrame.
WaitTypes = Sequence[str] | DataFrame


def exclude_ignored_waits(
    wait_stats: DataFrame, ignore: WaitTypes = BENIGN_WAITS
) -> DataFrame:
    """Drop ignored wait types and deduplicate by snapshot and wait type."""
    if isinstance(ignore, DataFrame):
        included_waits = join_dimension(
            wait_stats, ignore.toDF("wait_type"), ["wait_type"], "left_anti"
        )
    else:
        included_waits = wait_stats.filter(~col("wait_type").isin(*ignore))
    return included_waits.dropDuplicates([*POLL_KEYS, "wait_type"])


def filter_nonzero_waits(
    wait_stats: DataFrame, ignore: WaitTypes = BENIGN_WAITS
) -> DataFrame:
    """Return the non-ignored waits with a positive waiting task count."""
    return exclude_ignored_waits(
        wait_stats.filter(col("waiting_tasks_count") > 0), ignore
    )


def _rank_waits(waits: DataFrame, wait_ms_col: str) -> DataFrame:
    """Add each wait's rank, the cumulative time of higher-ranked waits and the snapshot total."""
    rank_window = Window.partitionBy(POLL_KEYS).orderBy(desc(wait_ms_col), "wait_type")
    cumulative_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    snapshot_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return waits.withColumns(
        {
            "wait_rank": row_number().over(rank_window),
            "ahead_ms": F.sum(wait_ms_col).over(cumulative_window) - col(wait_ms_col),
            "total_ms": F.sum(wait_ms_col).over(snapshot_window),
        }
    )


def filter_dominant_waits(
    waits: DataFrame, wait_ms_col: str, threshold: float = DOMINANT_PERCENT
) -> DataFrame:
    """Keep each snapshot's longest waits until their cumulative share reaches ``threshold`` percent.

    Includes the wait that reaches the threshold and adds ``total_ms``. A snapshot with no wait time
    produces no rows.
    """
    below_threshold = to_decimal("ahead_ms") * 100 < to_decimal("total_ms") * Decimal(
        str(threshold)
    )
    return _rank_waits(waits, wait_ms_col).filter(
        (col("total_ms") > 0) & below_threshold
    )


def wait_shares(wait_stats: DataFrame, ignore: WaitTypes = BENIGN_WAITS) -> DataFrame:
    """Return each nonzero, non-ignored wait with its seconds, rank and share of the snapshot's wait time."""
    wait_ms = col("wait_time_ms")
    signal_ms = col("signal_wait_time_ms")
    return _rank_waits(filter_nonzero_waits(wait_stats, ignore), "wait_time_ms").select(
        *POLL_KEYS,
        "wait_type",
        (wait_ms / 1000).alias("wait_s"),
        ((wait_ms - signal_ms) / 1000).alias("resource_s"),
        (signal_ms / 1000).alias("signal_s"),
        col("waiting_tasks_count").alias("wait_count"),
        percent_of(wait_ms, "total_ms").alias("percentage"),
        "wait_rank",
    )


def top_waits(
    wait_stats: DataFrame,
    ignore: WaitTypes = BENIGN_WAITS,
    threshold: float = DOMINANT_PERCENT,
) -> DataFrame:
    """Return each snapshot's dominant waits, with total and average wait times in seconds."""
    wait_ms = to_decimal("wait_time_ms")
    signal_ms = to_decimal("signal_wait_time_ms")
    resource_ms = wait_ms - signal_ms
    avg_divisor = to_decimal("waiting_tasks_count") * 1000
    return filter_dominant_waits(
        filter_nonzero_waits(wait_stats, ignore), "wait_time_ms", threshold
    ).select(
        *POLL_KEYS,
        "wait_type",
        rounded_ratio(wait_ms, 1000, 2).alias("wait_s"),
        rounded_ratio(resource_ms, 1000, 2).alias("resource_s"),
        rounded_ratio(signal_ms, 1000, 2).alias("signal_s"),
        col("waiting_tasks_count").alias("wait_count"),
        rounded_ratio(wait_ms * 100, to_decimal("total_ms"), 2).alias("percentage"),
        rounded_ratio(wait_ms, avg_divisor, 4).alias("avg_wait_s"),
        rounded_ratio(resource_ms, avg_divisor, 4).alias("avg_res_s"),
        rounded_ratio(signal_ms, avg_divisor, 4).alias("avg_sig_s"),
    )


def wait_metrics(
    dominant_waits: DataFrame, prefix: str = METRIC_PREFIX, keep: Sequence[str] = ()
) -> DataFrame:
    """Build average resource and CPU wait metrics, in seconds, for each row of ``top_waits``."""
    measures = {"resourcewait": "avg_res_s", "cpuwait": "avg_sig_s"}
    tags = tag_list(sqlserver="server", WaitType="wait_type")
    return to_points(
        dominant_waits, measures, tags, prefix + WAIT_METRIC_PREFIX, keep=keep
    )
