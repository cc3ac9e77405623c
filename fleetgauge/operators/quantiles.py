"""Exact per-key quantiles, computed without sorting or buffering a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, greatest, least, percentile_approx

from fleetgauge.operators.joins import join_large_dimension

SKETCH_ACCURACY = 10_000


def discrete_quantile(column: str, q: float) -> Column:
    """Return the ceil(q * n)-th smallest of n values. The aggregate keeps a count per distinct value."""
    return expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY `{column}`)")


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    spread_by: str,
    accuracy: int = SKETCH_ACCURACY,
    **probabilities: float,
) -> DataFrame:
    """Return, per non-null key, the value count ``n`` and the ceil(q * n)-th smallest value for each ``name=q``.

    A sketch with a guaranteed rank error first gives lower and upper bounds for each quantile. Clamping
    values to these bounds preserves the quantile, but leaves the exact aggregate only a few in every
    ``accuracy`` distinct values to count. Both steps use map-side aggregation, and the join between
    them salts hot keys by the ``spread_by`` column.
    """
    margin = 3 / accuracy
    bound_probs = [
        p
        for q in probabilities.values()
        for p in (max(q - margin, 0.0), min(q + margin, 1.0))
    ]
    non_null_df = df.filter(col(value_col).isNotNull())
    bounds = non_null_df.groupBy(*keys).agg(
        percentile_approx(value_col, bound_probs, accuracy).alias("_ends")
    )
    clamped = join_large_dimension(
        non_null_df, bounds, keys, spread_by=spread_by
    ).withColumns(
        {
            name: least(
                greatest(value_col, col("_ends")[2 * i]), col("_ends")[2 * i + 1]
            )
            for i, name in enumerate(probabilities)
        }
    )
    quantiles = (
        discrete_quantile(name, q).cast(df.schema[value_col].dataType).alias(name)
        for name, q in probabilities.items()
    )
    return clamped.groupBy(*keys).agg(count("*").alias("n"), *quantiles)
