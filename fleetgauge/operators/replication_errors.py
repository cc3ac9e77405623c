"""Replication error log processing: new error detection, error gauges and the no-error heartbeat."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, rtrim, struct

from fleetgauge.defaults import METRIC_PREFIX
from fleetgauge.functions.columns import is_true
from fleetgauge.functions.tags import tag_list
from fleetgauge.operators.catalog import filter_to_distributors
from fleetgauge.operators.ledgers import filter_unsent
from fleetgauge.operators.points import to_gauge_points
from fleetgauge.operators.polls import POLL_KEYS
from fleetgauge.operators.sequences import running_max, scan_by_time

ERROR_METRIC = "repl.errortext"


def _has_message() -> Column:
    return is_true(rtrim("error_text") != "")


def _is_blank() -> Column:
    """Return whether ``error_text`` is empty or all spaces. Null counts as neither blank nor a message."""
    return is_true(rtrim("error_text") == "")


def _error_sort_key() -> Column:
    """Return a struct that orders a server's errors and includes a ``blank`` flag."""
    return struct("error_time", "id", _is_blank().alias("blank"))


def find_new_repl_errors(
    errors: DataFrame,
    servers: DataFrame,
    ledger: DataFrame | None = None,
    keys: Sequence[str] = ("error_time",),
) -> DataFrame:
    """Return new errors on distributors as unsent ledger rows.

    Errors are identified by server and ``keys``. Only distinct rows from the first poll containing a key
    count as new. Add ``id`` to the keys to keep a later error with the same time as an existing one.
    """
    dedup_keys = ["server", *keys]
    candidates = filter_to_distributors(errors.dropna(subset=dedup_keys), servers)
    first_polls = candidates.groupBy(dedup_keys).agg(
        F.min("collected_at").alias("collected_at")
    )
    if ledger is not None:
        first_polls = first_polls.join(ledger, dedup_keys, "left_anti")
    new_errors = candidates.distinct().join(
        first_polls, [*dedup_keys, "collected_at"], "left_semi"
    )
    return new_errors.select(*errors.columns, lit(0).alias("sent"))


def get_error_polls(
    errors: DataFrame, io_polls: DataFrame, servers: DataFrame
) -> DataFrame:
    """Return each distributor's error log poll times. The log is read on every I/O poll, even if empty."""
    return filter_to_distributors(
        errors.select(POLL_KEYS).union(io_polls.select(POLL_KEYS)).distinct(), servers
    )


def repl_error_metrics(
    ledger: DataFrame, prefix: str = METRIC_PREFIX, keep: Sequence[str] = ()
) -> DataFrame:
    """Build a gauge of 1 for each unsent error that has a message, tagged with the full text."""
    tags = tag_list(sqlserver="server", message="error_text")
    reportable = filter_unsent(ledger).filter(_has_message())
    return to_gauge_points(reportable, prefix + ERROR_METRIC, lit(1), tags, keep=keep)


def newest_errors(errors: DataFrame) -> DataFrame:
    """Return each server's latest error, with the maximum ``last_poll`` across that server's rows."""
    fields = [name for name in errors.columns if name not in ("server", "last_poll")]
    latest_errors = errors.groupBy("server").agg(
        max_by(struct(fields), _error_sort_key()).alias("error"),
        F.max("last_poll").alias("last_poll"),
    )
    return latest_errors.select("server", "error.*", "last_poll")


def repl_error_heartbeat(
    ledger: DataFrame, polls: DataFrame, prefix: str = METRIC_PREFIX
) -> DataFrame:
    """Build a gauge of 0 for each poll that found no new message, or whose latest known error is blank."""
    errors = ledger.select(
        *POLL_KEYS,
        _has_message().alias("reported"),
        _error_sort_key().alias("error"),
    )
    poll_markers = polls.select(*POLL_KEYS, lit(True).alias("asked"))
    per_poll = (
        errors.unionByName(poll_markers, allowMissingColumns=True)
        .groupBy(POLL_KEYS)
        .agg(*(F.max(name).alias(name) for name in ("asked", "reported", "error")))
    )
    with_latest_error = scan_by_time(
        per_poll, ["server"], "collected_at", newest=running_max("error")
    )
    healthy_polls = with_latest_error.filter(
        col("asked") & (~is_true("reported") | col("newest.blank"))
    )
    return to_gauge_points(
        healthy_polls, prefix + ERROR_METRIC, lit(0), tag_list(sqlserver="server")
    )
