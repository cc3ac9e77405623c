"""Extract running requests and maintain the state table that tracks them across polls.

At each poll of a server, finished rows past their retention period are purged. Running requests
are then upserted with their elapsed time, and the elapsed time of all other rows is set to 0.

Polls are not applied sequentially. A row's state depends only on when its own request was
observed, so all polls are processed in one batch, with each request handled independently.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from fleetgauge.defaults import DATABASE_TIER_TAGS, METRIC_PREFIX
from fleetgauge.functions.columns import is_true
from fleetgauge.functions.numbers import truncated_ratio
from fleetgauge.functions.tags import tag_list
from fleetgauge.functions.times import time_bucket
from fleetgauge.operators import catalog
from fleetgauge.operators.joins import join_large_dimension, join_dimension
from fleetgauge.operators.points import to_gauge_points
from fleetgauge.operators.polls import POLL_KEYS, entries, explode_keyed_entries
from fleetgauge.operators.sequences import TIME_BLOCK, next_non_null, scan_by_time
from fleetgauge.runtime import materialize

REQUEST_FIELDS = ["session_id", "command", "source_host", "login_name", "db"]
REQUEST_KEYS = ["server", *REQUEST_FIELDS]
STATE_COLUMNS = [*REQUEST_KEYS, "elapsedtime_sec", "createdate", "updatedate"]
MAX_SYSTEM_SESSION_ID = 50
UNTRACKED_COMMAND = "BACKUP DATABASE"
RETENTION = timedelta(hours=48)


@dataclass(frozen=True)
class SessionUpdate:
    """The final state after the last poll, and the history of state rows after every poll."""

    state: DataFrame
    history: DataFrame


def is_tracked(session_id: Column, command: Column) -> Column:
    """Return whether this is a user request, excluding backups, which are expected to run long."""
    return (session_id > MAX_SYSTEM_SESSION_ID) & (command != UNTRACKED_COMMAND)


def get_user_requests(session_polls: DataFrame) -> DataFrame:
    """Return all user session requests, with ``source_host`` and ``login_name`` where available."""
    requests = entries(session_polls, "requests").filter(
        col("session_id") > MAX_SYSTEM_SESSION_ID
    )
    sessions = explode_keyed_entries(session_polls, "sessions", ["session_id"])
    joined = requests.join(sessions, [*POLL_KEYS, "session_id"], "left")
    return joined.withColumnRenamed("host_name", "source_host")


def get_tracked_requests(session_polls: DataFrame) -> DataFrame:
    return get_user_requests(session_polls).filter(
        is_tracked(col("session_id"), col("command"))
    )


def get_active_requests(session_polls: DataFrame, servers: DataFrame) -> DataFrame:
    """Return the tracked requests at each poll, with client, database and whole elapsed seconds."""
    elapsed_sec = coalesce(truncated_ratio("total_elapsed_time", 1000), lit(0))
    requests = catalog.with_database_name(
        get_tracked_requests(session_polls), servers, "db"
    )
    return requests.select(
        *POLL_KEYS, *REQUEST_FIELDS, elapsed_sec.alias("elapsedtime_sec")
    )


def build_poll_sequence(polls: DataFrame) -> DataFrame:
    """Return each distinct poll with its server's ``next_poll`` time, which is null for the last poll."""
    poll_times = polls.select(POLL_KEYS).distinct()
    return scan_by_time(
        poll_times, ["server"], "collected_at", next_poll=next_non_null("collected_at")
    )


def get_request_observations(
    active_requests: DataFrame, poll_sequence: DataFrame
) -> DataFrame:
    """Return one row per poll and running request, with its maximum elapsed time and ``next_poll``."""
    max_elapsed = active_requests.groupBy("collected_at", *REQUEST_KEYS).agg(
        F.max("elapsedtime_sec").alias("elapsedtime_sec")
    )
    return max_elapsed.join(poll_sequence, POLL_KEYS)


def purge_sessions(
    state: DataFrame, now: Column, retention: timedelta = RETENTION
) -> DataFrame:
    """Remove finished state rows that were created more than ``retention`` before ``now``."""
    is_finished = col("elapsedtime_sec") == 0
    return state.filter(~is_true(is_finished & (col("createdate") < now - retention)))


def reconcile_sessions(
    state: DataFrame | None,
    active_requests: DataFrame,
    polls: DataFrame,
    retention: timedelta = RETENTION,
) -> SessionUpdate:
    """Apply ``polls`` and their ``active_requests`` to ``state``, which may be None on the first run.

    The polls must be newer than those already applied to their server. Key comparison is null-safe,
    a request that reappears keeps its ``createdate``, and servers with no poll pass through unchanged.
    """
    poll_times = polls.select(POLL_KEYS).distinct()
    poll_bounds = poll_times.groupBy("server").agg(
        F.min("collected_at").alias("next_poll"),
        F.max("collected_at").alias("last_poll"),
    )
    observations = get_request_observations(
        active_requests, build_poll_sequence(poll_times)
    ).withColumnRenamed("collected_at", "updatedate")
    observations = observations.withColumn("createdate", lit(None).cast("timestamp"))
    if state is not None:
        prior_state = join_dimension(
            state,
            poll_bounds.drop("last_poll"),
            ["server"],
            "left",
            spread_by="session_id",
        )
        observations = observations.unionByName(prior_state)
    dated_observations = materialize(_add_observation_dates(observations, retention))
    running_rows = dated_observations.filter(~col("stored")).select(STATE_COLUMNS)
    return SessionUpdate(
        state=_build_final_state(
            dated_observations, poll_bounds.drop("next_poll"), retention
        ),
        history=running_rows.union(
            _fill_finished_rows(dated_observations, poll_times, retention)
        ),
    )


def _add_observation_dates(observations: DataFrame, retention: timedelta) -> DataFrame:
    """Add ``createdate`` and ``next_seen`` timestamps to each observation or ``stored`` state row.

    Each window partition holds one request on one server, so it has at most one row per poll.
    """
    # Pack the join key into a struct so that null fields compare as equal.
    keyed = observations.withColumn("request", struct(REQUEST_KEYS)).drop(*REQUEST_KEYS)
    request_window = Window.partitionBy("request").orderBy("updatedate")
    updated_at = col("updatedate")
    previous = lag(struct("next_poll", "elapsedtime_sec")).over(request_window)
    was_running = (previous["next_poll"] == updated_at) & (
        previous["elapsedtime_sec"] != 0
    )
    flagged = keyed.withColumns(
        {
            "stored": col("createdate").isNotNull(),
            "createdate": first(coalesce("createdate", updated_at)).over(
                request_window
            ),
            "came_back": previous.isNotNull() & ~is_true(was_running),
            "next_seen": lead(updated_at).over(request_window),
        }
    )
    with_renewals = flagged.join(
        _find_renewal_dates(flagged, retention).hint("merge"), "request", "left"
    )
    created_at = coalesce(
        array_max(F.filter("renewals", lambda date: date <= updated_at)), "createdate"
    )
    dated_observations = with_renewals.withColumn("createdate", created_at).select(
        "request.*", "*"
    )
    return dated_observations.drop("request", "came_back", "renewals")


def _find_renewal_dates(observations: DataFrame, retention: timedelta) -> DataFrame:
    """Find the dates on which a request reappeared after being purged, for the few requests that did.

    Each new date depends on the previous result, which a window function cannot express.
    """

    def append_if_purged(dates: Column, reappeared_at: Column) -> Column:
        was_purged = element_at(dates, -1) < reappeared_at - retention
        return when(was_purged, array_append(dates, reappeared_at)).otherwise(dates)

    candidates = observations.filter(
        col("came_back") & (col("createdate") < col("updatedate") - retention)
    )
    reappearances = sort_array(collect_list("updatedate"))
    return candidates.groupBy("request").agg(
        aggregate(reappearances, array(F.min("createdate")), append_if_purged).alias(
            "renewals"
        )
    )


def _build_final_state(
    observations: DataFrame, last_polls: DataFrame, retention: timedelta
) -> DataFrame:
    """Return the state rows that remain after applying each server's ``last_poll``."""
    latest_rows = observations.filter(col("next_seen").isNull())
    current_rows = latest_rows.filter(col("next_poll").isNull())
    ended_rows = join_dimension(
        latest_rows.dropna(subset="next_poll"),
        last_polls,
        ["server"],
        spread_by="session_id",
    )
    ended_at_last_poll = col("next_poll") == col("last_poll")
    previous_elapsed = when(ended_at_last_poll, col("elapsedtime_sec")).otherwise(0)
    state_before_last_poll = ended_rows.withColumn("elapsedtime_sec", previous_elapsed)
    retained_rows = purge_sessions(state_before_last_poll, col("last_poll"), retention)
    return current_rows.select(STATE_COLUMNS).union(
        _mark_finished(retained_rows, "last_poll")
    )


def _fill_finished_rows(
    observations: DataFrame, poll_times: DataFrame, retention: timedelta
) -> DataFrame:
    """Emit a row with zero elapsed time at every poll from a request's end until it reappears or is purged."""
    # A request is never purged by the poll that marks it finished, regardless of its age.
    finished_at = when(col("elapsedtime_sec") != 0, col("next_poll"))
    retained_until = greatest(col("createdate") + retention, finished_at)
    gap_end = least(retained_until, col("next_seen") - timedelta(microseconds=1))
    gaps = observations.withColumn("until", gap_end).filter(
        col("next_poll") <= col("until")
    )
    # Add the time block to the join key so that each gap is compared only with nearby polls.
    time_blocks = sequence(
        time_bucket("next_poll", TIME_BLOCK), time_bucket("until", TIME_BLOCK)
    )
    candidate_polls = join_large_dimension(
        gaps.withColumn("block", explode(time_blocks)),
        poll_times.withColumn("block", time_bucket("collected_at", TIME_BLOCK)),
        ["server", "block"],
        spread_by="session_id",
    )
    gap_polls = candidate_polls.filter(
        col("collected_at").between(col("next_poll"), col("until"))
    )
    return _mark_finished(gap_polls, "collected_at")


def _mark_finished(df: DataFrame, poll_time_col: str) -> DataFrame:
    updates = {
        "elapsedtime_sec": lit(0).cast("bigint"),
        "updatedate": col(poll_time_col),
    }
    return df.withColumns(updates).select(STATE_COLUMNS)


def session_metrics(state: DataFrame, prefix: str = METRIC_PREFIX) -> DataFrame:
    """Build an elapsed-seconds gauge for every state row. Finished rows report 0 so alerts can recover."""
    tag_columns = [
        "elapsedtime_sec",
        "db",
        "command",
        "source_host",
        "login_name",
        "session_id",
    ]
    tags = tag_list(*DATABASE_TIER_TAGS, **{name: name for name in tag_columns})
    metric = f"{prefix}queryduration"
    return to_gauge_points(
        state, metric, "elapsedtime_sec", tags, time="updatedate", keep=REQUEST_FIELDS
    )
