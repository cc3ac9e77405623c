"""Flatten nested poll rows into snapshot rows, deduplicating polls delivered more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, nullif
from pyspark.sql.types import StringType

from fleetgauge.operators.joins import broadcast_if_small

POLL_KEYS = ["server", "collected_at"]


def deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Return one row per poll. Duplicates are dropped both before and after the shuffle."""
    return polls.dropDuplicates(POLL_KEYS)


def entries(polls: DataFrame, array_col: str) -> DataFrame:
    """Explode ``array_col`` to one row per poll and entry, keeping duplicate entries within a poll."""
    return deduplicate_polls(polls.select(*POLL_KEYS, array_col)).select(
        *POLL_KEYS, inline(array_col)
    )


def explode_keyed_entries(
    polls: DataFrame, array_col: str, keys: Sequence[str]
) -> DataFrame:
    """Explode ``array_col`` and drop entries with a null in ``keys``, the unique key within a poll.

    Rows are deduplicated by poll and key, so a join on those columns needs no further shuffle and a
    very large array is spread over many tasks.
    """
    return (
        polls.select(*POLL_KEYS, inline(array_col))
        .dropna(subset=keys)
        .dropDuplicates([*POLL_KEYS, *keys])
    )


def join_entries(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two exploded arrays on the poll keys and ``keys``.

    Neither side is broadcast. Spark would estimate their size from their share of the compressed poll
    files, then send many times that much data through the driver.
    """
    return left.join(right.hint("merge"), [*POLL_KEYS, *keys], how)


def get_latest_polls(df: DataFrame) -> DataFrame:
    """Return the rows of each server's latest poll, including duplicates."""
    latest_polls = df.groupBy("server").agg(F.max("collected_at").alias("collected_at"))
    return df.join(broadcast_if_small(latest_polls), POLL_KEYS, "left_semi")


def to_history_rows(snapshot: DataFrame, server_col: str = "server") -> DataFrame:
    """Convert a snapshot to history rows, with the poll time as ``createddate`` and empty strings as null."""
    fields = [
        (
            nullif(field.name, lit("")).alias(field.name)
            if isinstance(field.dataType, StringType)
            else field.name
        )
        for field in snapshot.schema
        if field.name not in POLL_KEYS
    ]
    return snapshot.select(
        col("server").alias(server_col),
        col("collected_at").alias("createddate"),
        *fields
    )
