"""Track active requests across job runs in a persistent state table."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetgauge.functions.columns import is_true
from fleetgauge.jobs.workspace import POLL_POINTS, Workspace
from fleetgauge.operators.extents import Extent
from fleetgauge.operators.joins import join_dimension
from fleetgauge.operators.polls import POLL_KEYS
from fleetgauge.operators.sessions import (
    get_active_requests,
    reconcile_sessions,
    session_metrics,
)
from fleetgauge.runtime import run_in_parallel, materialize
from fleetgauge.sinks.restatement import RestatedPoints
from fleetgauge.sources.telemetry import Telemetry

SESSION_STATE = "session_state"


class SessionState:
    """The session state table and the log of polls ``applied`` to it.

    In addition to the requests, the table has one cursor row per server with a null ``session_id``. Its
    ``updatedate`` records the last applied poll, which would otherwise be lost for a server with no requests.
    """

    def __init__(self, out: Workspace):
        self.table = out.snapshot(SESSION_STATE)
        self.applied = out.history("applied_polls", "collected_at")

    def read(self) -> DataFrame:
        return self.table.read().dropna(subset="session_id")

    def apply(
        self,
        polls: DataFrame,
        servers: DataFrame,
        report: Callable[[DataFrame], object] = lambda history: None,
    ) -> None:
        """Apply the polls that are newer than their server's cursor and write the new state.

        ``report`` receives the state rows as of each poll. It is called before the new state
        is committed, so a retry after an interruption passes it the same rows again.
        """
        state = None
        poll_times = polls.select("server", col("collected_at").alias("updatedate"))
        if self.table.exists():
            state = self.read()
            poll_times = poll_times.union(self._cursors())
            polls = self._with_age(polls).filter(~col("is_old"))
        update = reconcile_sessions(state, get_active_requests(polls, servers), polls)
        run_in_parallel(
            self.table.spark,
            lambda: report(update.history),
            lambda: self.applied.append_new(
                polls.select(POLL_KEYS).distinct(), POLL_KEYS
            ),
        )
        cursors = poll_times.groupBy("server").agg(
            F.max("updatedate").alias("updatedate")
        )
        self.table.write(update.state.unionByName(cursors, allowMissingColumns=True))

    def missed(self, polls: DataFrame) -> DataFrame | None:
        """Return unapplied polls that are older than their server's cursor, or None if there are none."""
        if not self.table.exists():
            return None
        old_polls = self._with_age(polls).filter("is_old").drop("is_old")
        late_polls = materialize(
            old_polls.join(
                self.applied.read(Extent(polls).days), POLL_KEYS, "left_anti"
            )
        )
        return None if late_polls.isEmpty() else late_polls

    def replay(
        self,
        late_polls: DataFrame,
        polls: DataFrame,
        servers: DataFrame,
        report: Callable[[RestatedPoints], object],
    ) -> None:
        """Rebuild the state from scratch for servers with ``late_polls``. ``polls`` must hold their full history."""
        stale_servers = late_polls.select("server").distinct()
        applied_keys = join_dimension(
            self.applied.read(), stale_servers, ["server"], "left_semi"
        )
        replay_keys = materialize(
            applied_keys.union(late_polls.select(POLL_KEYS)).distinct()
        )
        if not replay_keys.join(polls, POLL_KEYS, "left_anti").isEmpty():
            raise ValueError(
                "older session polls cannot be fitted in, as the input lacks polls applied since"
            )
        polls = polls.join(replay_keys, POLL_KEYS, "left_semi")
        update = reconcile_sessions(None, get_active_requests(polls, servers), polls)

        def filter_replaced_points(points: DataFrame) -> DataFrame:
            return join_dimension(
                points, stale_servers, ["server"], "left_semi", spread_by="ts"
            )

        report(
            RestatedPoints(
                session_metrics(update.history),
                filter_replaced_points,
                replay_keys.select("collected_at"),
            )
        )
        unaffected = join_dimension(
            self.read(), stale_servers, ["server"], "left_anti", spread_by="session_id"
        )
        self.table.write(
            update.state.unionByName(unaffected).unionByName(
                self._cursors(), allowMissingColumns=True
            )
        )
        self.applied.append_new(late_polls.select(POLL_KEYS).distinct(), POLL_KEYS)

    def _cursors(self) -> DataFrame:
        return (
            self.table.read()
            .filter(col("session_id").isNull())
            .select("server", "updatedate")
        )

    def _with_age(self, polls: DataFrame) -> DataFrame:
        is_old = is_true(col("collected_at") <= col("updatedate"))
        return (
            join_dimension(polls, self._cursors(), ["server"], "left")
            .withColumn("is_old", is_old)
            .drop("updatedate")
        )


def record_session_polls(polls: DataFrame, servers: DataFrame, out: Workspace) -> None:
    """Emit every tracked request's elapsed seconds at each new poll, and 0 once it has finished."""

    def append_metrics(history: DataFrame) -> None:
        out.points.append_new(session_metrics(history), POLL_POINTS, Extent(polls))

    SessionState(out).apply(polls, servers, append_metrics)
    out.deliver(out.results)


def track_sessions(source: Telemetry, out: Workspace) -> None:
    """Run ``record_session_polls``, then replay backfilled or late polls so the points match a single full run."""
    polls = source["session_polls"]
    servers = source["servers"]
    state = SessionState(out)
    late_polls = state.missed(polls)
    record_session_polls(
        polls, servers, out if late_polls is None else replace(out, transport=None)
    )
    if late_polls is not None:
        history = replace(source, since=None, until=None)["session_polls"]
        state.replay(
            late_polls, history, servers, lambda points: out.points.restate([points])
        )
        out.deliver(out.results)
