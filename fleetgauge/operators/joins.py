"""Joins that handle key skew on the large side, such as any join on ``server``.

A plain shuffle join sends a hot key to a single task. Adaptive query execution does not always fix this:
it is disabled in stateful streams, and it keeps the skewed partition when the next step groups by that key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from fleetgauge.runtime import materialize, get_shuffle_partitions

LOOKUP_SALT_BUCKETS = 32
ROWS_PER_SALT_BUCKET = 200
# Any key below this rank has less than a thousandth of the rows, and is joined without a salt.
MAX_SALTED_KEYS = 1000
BROADCAST_ROW_LIMIT = 200_000


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "collected_at",
) -> DataFrame:
    """Join ``df`` (inner, left, semi or anti) to a much smaller ``dimension``, such as the catalog.

    A dimension under the session's broadcast threshold is broadcast; ``df`` never is. For a larger dimension,
    every key is salted, which needs no second pass over ``df`` and so also works on streams.
    """
    if _is_broadcast_automatically(dimension):
        return df.join(broadcast(dimension), list(keys), how)
    return _join_with_uniform_salt(df, dimension, keys, how, spread_by)


def join_exploded_dimension(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "collected_at",
) -> DataFrame:
    """Like ``join_dimension``, but for exploded arrays: also check the row count before broadcasting.

    Spark estimates their size from the compressed files, where a few megabytes can hold millions of entries.
    """
    if (
        _is_broadcast_automatically(dimension)
        and dimension.count() <= BROADCAST_ROW_LIMIT
    ):
        return df.join(broadcast(dimension), list(keys), how)
    return _join_with_uniform_salt(df, dimension, keys, how, spread_by)


def join_large_dimension(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join a ``dimension`` that grows with ``df``, replicating its rows for hot keys only."""
    if _is_broadcast_automatically(dimension):
        return df.join(dimension, list(keys))
    return salted_join(df, dimension, keys, "inner", spread_by)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    sizes: str | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``left`` and replicates ``right`` for those keys only.

    The salt is derived from the ``spread_by`` column and the input partition id, so even exact duplicates
    can be spread out. It is a hash rather than a random number, so a retried task sends every row to the
    same partition. If ``right`` has one row per key and a column with that key's row count in ``left``,
    pass the column name as ``sizes`` to skip the count.
    """
    counts = (
        right.select(*keys, col(sizes).alias("count"))
        if sizes
        else left.groupBy(*keys).count()
    )
    skewed = (
        counts.filter(col("count") > ROWS_PER_SALT_BUCKET)
        .orderBy(desc("count"), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = least(
        ceil(col("count") / ROWS_PER_SALT_BUCKET),
        lit(get_shuffle_partitions(left.sparkSession)),
    )
    hot_keys = broadcast(skewed.select(*keys, num_salts.cast("int").alias("_salts")))
    sides = (
        side.join(hot_keys, list(keys), "left").fillna(1, "_salts")
        for side in (left, right)
    )
    return _join_with_salts(*sides, keys, how, spread_by)


def join_small_table(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Join a narrow, computed ``table``, using a broadcast join if its row count is small, else a salted join."""
    materialized = materialize(table)
    if materialized.count() <= BROADCAST_ROW_LIMIT:
        return df.join(broadcast(materialized), list(keys), how)
    return salted_join(df, materialized, keys, how, spread_by)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Without the hint, Spark detects that an aggregate is small only after shuffling the join's other side.
    """
    materialized = materialize(df)
    return (
        materialized.hint("broadcast")
        if materialized.count() <= max_rows
        else materialized
    )


def _join_with_uniform_salt(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    sides = (
        side.withColumn("_salts", lit(LOOKUP_SALT_BUCKETS)) for side in (left, right)
    )
    return _join_with_salts(*sides, keys, how, spread_by)


def _join_with_salts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Join on ``keys`` plus a salt. On both sides, ``_salts`` must hold each key's number of salt buckets."""
    salted = left.withColumn("_salt", _salt(spread_by)).drop("_salts")
    replicated = right.withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    ).drop("_salts")
    # Force a sort-merge join: the size estimate ignores the replication and could trigger a broadcast.
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _salt(spread_by: str) -> Column:
    return pmod(xxhash64(spread_by, spark_partition_id()), "_salts").cast("int")


def _is_broadcast_automatically(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
