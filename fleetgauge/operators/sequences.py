"""Skew-resistant running aggregates that avoid processing a key's whole history in a single task.

``Window.partitionBy("server")`` sorts all rows of a hot server on one core. ``scan`` computes the same
results using windows over small blocks of each key. Every block is first aggregated to one summary row.
A window over those summaries computes the aggregate of the preceding or following blocks, which is
prepended to each block as a carry-in row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    last,
    max_by,
    min_by,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from fleetgauge.functions.columns import ColumnOrName, as_column
from fleetgauge.functions.times import time_bucket
from fleetgauge.runtime import materialize

TIME_BLOCK = timedelta(hours=6)
ID_BLOCK_BITS = 12


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows before (or, if ``backward``, after) each row. Nulls are skipped.

    ``combine`` is an order-independent aggregate such as ``F.sum``. If omitted, the nearest value is used.
    """

    value: ColumnOrName
    combine: Callable[[str], Column] | None = None
    inclusive: bool = False
    backward: bool = False

    def of_block(self, name: str) -> Column:
        if self.combine:
            return self.combine(name)
        boundary_agg = min_by if self.backward else max_by
        return boundary_agg(name, when(col(name).isNotNull(), col("_position")))

    def over(
        self, name: str, partition_cols: Sequence[str], position: str, inclusive: bool
    ) -> Column:
        sort_order = (
            desc_nulls_first(position) if self.backward else asc_nulls_first(position)
        )
        window = Window.partitionBy(*partition_cols).orderBy(sort_order)
        frame = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        return (
            self.combine(name) if self.combine else last(name, ignorenulls=True)
        ).over(frame)


def previous_non_null(
    value: ColumnOrName, *, inclusive: bool = False
) -> RunningAggregate:
    """Build an aggregate for the previous non-null value, including the current row if ``inclusive``."""
    return RunningAggregate(value, inclusive=inclusive)


def next_non_null(value: ColumnOrName, *, inclusive: bool = False) -> RunningAggregate:
    """Build an aggregate for the next non-null value, including the current row if ``inclusive``."""
    return RunningAggregate(value, inclusive=inclusive, backward=True)


def running_sum(value: ColumnOrName, *, inclusive: bool = True) -> RunningAggregate:
    return RunningAggregate(value, F.sum, inclusive)


def running_max(value: ColumnOrName, *, inclusive: bool = True) -> RunningAggregate:
    return RunningAggregate(value, F.max, inclusive)


def scan(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    block: Column,
    **aggs: RunningAggregate
) -> DataFrame:
    """Add a running aggregate column for each keyword argument, computed per key in ``position`` order.

    ``position`` must not be null, and ties are ordered nondeterministically. ``block`` must be
    non-decreasing in ``position``. Null keys are grouped together.
    """
    block_keys = [*keys, "_block"]
    input_cols = {name: as_column(agg.value) for name, agg in aggs.items()}
    bucketed = df.withColumns({"_position": position, "_block": block, **input_cols})
    block_summaries = bucketed.groupBy(block_keys).agg(
        *(agg.of_block(name).alias(name) for name, agg in aggs.items())
    )
    carry_in = block_summaries.withColumns(
        {name: agg.over(name, keys, "_block", False) for name, agg in aggs.items()}
    )
    # Carry-in rows have a null position, so they sort first in either direction.
    scanned = bucketed.unionByName(carry_in, allowMissingColumns=True).withColumns(
        {
            name: agg.over(name, block_keys, "_position", agg.inclusive)
            for name, agg in aggs.items()
        }
    )
    return scanned.filter(col("_position").isNotNull()).drop("_position", "_block")


def scan_by_time(
    df: DataFrame, keys: Sequence[str], time_col: str, **aggs: RunningAggregate
) -> DataFrame:
    """Run ``scan`` ordered by a timestamp column, in blocks of ``TIME_BLOCK``."""
    return scan(df, keys, col(time_col), time_bucket(time_col, TIME_BLOCK), **aggs)


def scan_by_id(
    df: DataFrame, keys: Sequence[str], id_col: str, **aggs: RunningAggregate
) -> DataFrame:
    """Run ``scan`` ordered by a unique integer id, so a block has at most 2**ID_BLOCK_BITS rows."""
    return scan(df, keys, col(id_col), shiftright(id_col, ID_BLOCK_BITS), **aggs)


def scan_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    **aggs: RunningAggregate
) -> DataFrame:
    """Run ``scan`` ordered by arbitrary columns, using range partitions as evenly sized blocks.

    The partitioned rows are materialized because Spark resamples the range bounds on every execution.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    return scan(partitioned, keys, struct(*order_cols), col("_range"), **aggs).drop(
        "_range"
    )
