"""Ledgers: tables of log entries with a ``sent`` flag that ensures each entry is reported once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit


def filter_unsent(ledger: DataFrame) -> DataFrame:
    return ledger.filter(col("sent") == 0)


def mark_sent(
    ledger: DataFrame, entries: DataFrame, keys: Sequence[str], sent: int = 1
) -> DataFrame:
    """Return the ledger with ``sent`` set to the given value for rows that match ``entries`` on ``keys``."""
    updates = entries.select(*keys).distinct().withColumn("_mark", lit(sent))
    updated_ledger = ledger.join(updates, list(keys), "left").withColumn(
        "sent", coalesce("_mark", "sent")
    )
    return updated_ledger.select(ledger.columns)
