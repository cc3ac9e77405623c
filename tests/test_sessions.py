"""Compare session tracking with a reference model that processes polls sequentially."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from fleetgauge.jobs.sessions import SessionState, record_session_polls
from fleetgauge.operators.sessions import get_active_requests, purge_sessions
from tests.build import at, make_poll, rows, make_session_poll, table, values


def process_polls_sequentially(polls):
    state, points = {}, []
    for now, running, server in sorted(polls, key=lambda poll: poll[0]):
        retained = {
            session: (running.get(session, 0), created, now)
            for session, (elapsed, created, _) in state.get(server, {}).items()
            if elapsed != 0 or created >= now - timedelta(hours=48)
        }
        state[server] = {
            session: (elapsed, now, now) for session, elapsed in running.items()
        } | retained
        points += [
            (server, now, session, row[0]) for session, row in state[server].items()
        ]
    final_state = [
        (server, session, *row)
        for server in state
        for session, row in state[server].items()
    ]
    return sorted(points), sorted(final_state)


@pytest.mark.parametrize("run_ends", [[240], [31, 130, 130, 240]])
def test_results_match_reference_model_regardless_of_run_boundaries(out, run_ends):
    rng = random.Random(len(run_ends))
    active_probability = {51: 0.05, 52: 0.3, 53: 0.6, 54: 0.95, 55: 1}
    polls = [
        (
            at(hours=hour),
            {
                s: rng.choice([0, 5, 5, 70])
                for s, p in active_probability.items()
                if rng.random() < p
            },
            server,
        )
        for server, last_hour, count in (
            ("a", 240, 35),
            ("b", 240, 6),
            ("quiet", 60, 8),
        )
        for hour in rng.sample(range(0, last_hour, 6), count)
    ]
    polls_df = table("session_polls", *(make_session_poll(*poll) for poll in polls * 2))
    for end_hour in run_ends:
        record_session_polls(
            polls_df.filter(col("collected_at") < at(hours=end_hour)),
            table("servers"),
            out,
        )

    expected_points, expected_state = process_polls_sequentially(polls)
    assert (
        rows(out.results.read(), "server", "ts", "session_id", "value")
        == expected_points
    )
    stored_state = SessionState(out).read()
    assert (
        rows(
            stored_state,
            "server",
            "session_id",
            "elapsedtime_sec",
            "createdate",
            "updatedate",
        )
        == expected_state
    )


def test_active_requests_exclude_system_sessions_and_backups():
    requests = [
        {"session_id": 50, "command": "SELECT"},
        {"session_id": 51, "command": "SELECT", "total_elapsed_time": 1999},
        {"session_id": 52, "command": "BACKUP DATABASE"},
        {"session_id": 53},
    ]
    active = get_active_requests(
        table("session_polls", make_poll(requests=requests)), table("servers")
    )
    assert rows(active, "session_id", "elapsedtime_sec") == [(51, 1)]


def test_only_finished_sessions_older_than_two_days_are_purged(spark):
    state = spark.createDataFrame(
        [(1, 0, at(hours=-49)), (2, 0, at(hours=-48)), (3, 7, at(hours=-72))],
        "session_id int, elapsedtime_sec int, createdate timestamp",
    )
    assert values(purge_sessions(state, lit(at())), "session_id") == [2, 3]
