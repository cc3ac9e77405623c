"""Publications and subscriptions: history rows, status gauges and alert flags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from fleetgauge.defaults import METRIC_PREFIX
from fleetgauge.functions.columns import flag
from fleetgauge.functions.tags import tag_list
from fleetgauge.operators.points import to_points
from fleetgauge.operators.polls import (
    to_history_rows,
    entries,
    join_entries,
    explode_keyed_entries,
)

SUBSCRIPTION_KEYS = [
    "publisher_db",
    "publication",
    "subscriber",
    "subscriber_db",
    "subtype",
]
TRANSACTIONAL = 0
MIN_FAILED_STATUS = 4

# The monitor ranking that raises each alert.
ALERT_RANKINGS = {"error": 60, "warning.perf": 56, "warning.exp": 52}


def is_failing(subscription: Column) -> Column:
    """Return whether an entry in a poll's ``subscriptions`` array is transactional and has failed."""
    is_transactional = subscription["publication_type"] == TRANSACTIONAL
    return is_transactional & (subscription["status"] >= MIN_FAILED_STATUS)


def filter_transactional(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.filter(col("publication_type") == TRANSACTIONAL)


def alert_flags(min_failed_status: int = MIN_FAILED_STATUS) -> dict[str, Column]:
    """Return a 0/1 expression over a subscription row for each alert. Null input yields 0."""
    ranking_flags = {
        name: flag(col("monitorranking") == code)
        for name, code in ALERT_RANKINGS.items()
    }
    return {"failed": flag(col("status") >= min_failed_status), **ranking_flags}


def _database_tags(extra_tags: Sequence[str]) -> Column:
    database = concat("server", lit("."), "publisher_db")
    return tag_list(database=database, **{name: name for name in extra_tags})


def publication_history(publications: DataFrame) -> DataFrame:
    """Return a history row for each ``publications`` entry."""
    return to_history_rows(publications, "publisher")


def publication_metrics(
    publications: DataFrame,
    prefix: str = METRIC_PREFIX,
    min_failed_status: int = MIN_FAILED_STATUS,
    extra_tags: Sequence[str] = (),
) -> DataFrame:
    """Build status and failure gauges for each publication.

    Points are tagged by database only; pass column names in ``extra_tags`` to distinguish publications.
    """
    measures = {"status": "status", "failed": flag(col("status") >= min_failed_status)}
    return to_points(
        publications, measures, _database_tags(extra_tags), f"{prefix}repl.pub."
    )


def subscription_backlog(replication_polls: DataFrame) -> DataFrame:
    """Join transactional subscriptions to pending commands from the same poll, with nulls if unmatched."""
    subscriptions = filter_transactional(entries(replication_polls, "subscriptions"))
    pending_commands = explode_keyed_entries(
        replication_polls, "pending_commands", SUBSCRIPTION_KEYS
    )
    return join_entries(subscriptions, pending_commands, SUBSCRIPTION_KEYS, "left")


def subscription_history(backlog: DataFrame) -> DataFrame:
    """Return a history row for each subscription. The two agent job ids are reserved and always null."""
    renamed = backlog.withColumnsRenamed(
        {
            "pendingcmdcount": "pendingtransactions",
            "estimatedprocesstime": "pendingtransactiontime",
        }
    )
    reserved_cols = [
        lit(None).cast("string").alias(name)
        for name in ("distributionagentjobid", "mergeagentjobid")
    ]
    columns = renamed.columns
    insert_at = columns.index("distributionagentid")
    return to_history_rows(
        renamed.select(*columns[:insert_at], *reserved_cols, *columns[insert_at:]),
        "publisher",
    )


def subscription_metrics(
    backlog: DataFrame, prefix: str = METRIC_PREFIX, extra_tags: Sequence[str] = ()
) -> DataFrame:
    """Build status, warning, latency, backlog and ranking gauges for each subscription."""
    measures = {
        "status": "status",
        "warning": "warning",
        "latency": "latency",
        "pendingtran": "pendingcmdcount",
        "pendingtrantime": "estimatedprocesstime",
        "monitorranking": "monitorranking",
    }
    return to_points(
        backlog, measures, _database_tags(extra_tags), f"{prefix}repl.sub."
    )


def subscription_alerts(
    backlog: DataFrame,
    prefix: str = METRIC_PREFIX,
    min_failed_status: int = MIN_FAILED_STATUS,
    extra_tags: Sequence[str] = (),
) -> DataFrame:
    """Return each subscription's four alert flags as 0/1 gauges."""
    tags = _database_tags(extra_tags)
    return to_points(
        backlog, alert_flags(min_failed_status), tags, f"{prefix}repl.sub."
    )
