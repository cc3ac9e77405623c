"""Report tests using small inputs with hand-calculated expected results."""

from fleetgauge.analytics import fleet, replication, scheduler, storage, waits
from fleetgauge.sources.schemas import MEASUREMENT_TABLES
from tests.build import (
    SERVER_WITH_JOB,
    at,
    error,
    make_log_entry,
    make_poll,
    make_reading,
    rows,
    sample,
    make_subscription,
    table,
    values,
    make_wait,
)


def make_replica_poll(when, role, server="a", **array_fields):
    """Build a poll in which ``server`` has a replica of the same name with the given role in group "g"."""
    replica = {"replica_id": server, "replica_server_name": server}
    state = {"replica_id": server, "group_id": "g", "role_desc": role}
    return make_poll(
        when, server, replicas=[replica], replica_states=[state], **array_fields
    )


def make_schedule(**overrides):
    """Build a schedule row that defaults to running job "j" every hour."""
    return {
        "server": "a",
        "job_id": "j",
        "enabled": True,
        "starts_at": at(days=-9),
        "every_s": 3600,
        **overrides,
    }


def missed_runs(log, *schedules):
    return scheduler.missed_job_runs(
        table("job_history", *log), table("job_schedules", *schedules)
    )


def test_logged_start_is_not_a_missed_run_regardless_of_outcome():
    overrides = {3: {"run_duration": -5}, 6: {"step_id": 1, "run_status": 4}}
    hours = [hour for hour in range(16) if hour != 12]
    log = [
        make_log_entry(
            hour, at(hours=19), run_time=hour * 10_000, **overrides.get(hour, {})
        )
        for hour in hours
    ]
    missed = missed_runs(
        [make_log_entry(0), *log], make_schedule(), make_schedule(every_s=7200)
    )
    assert rows(
        missed, "last_start", "next_start", "first_due", "last_due", "missed_runs"
    ) == [
        (at(hours=11), at(hours=13), at(hours=12), at(hours=12), 1),
        (at(hours=15), None, at(hours=16), at(hours=18), 3),
    ]


def test_missed_runs_allow_one_minute_grace_period():
    log = [
        make_log_entry(0),
        make_log_entry(1, run_time=10_100),
        make_log_entry(2, at(hours=3), run_time=20_101),
    ]
    assert values(missed_runs(log, make_schedule()), "first_due") == [at(hours=2)]


def test_job_is_due_only_within_active_schedule_and_log_coverage():
    cases = {
        "always": {},
        "disabled": {"enabled": False},
        "ends": {"ends_at": at(hours=2)},
        "ends first": {"starts_at": at(hours=5), "ends_at": at(hours=2)},
        "no start": {"starts_at": None},
        "once": {"starts_at": at(hours=30), "every_s": None},
        "once, long ago": {"every_s": 0},
        "silent server": {"server": "b"},
    }
    schedules = (make_schedule(job_id=name, **fields) for name, fields in cases.items())
    missed = missed_runs([make_log_entry(0), make_log_entry(0, at(days=2))], *schedules)
    assert rows(missed, "job_id", "first_due", "missed_runs") == [
        ("always", at(), 48),
        ("ends", at(), 3),
        ("once", at(hours=30), 1),
    ]


def test_run_is_slow_when_duration_exceeds_three_times_median():
    log = [
        make_log_entry(n, run_duration=seconds)
        for n, seconds in enumerate([2, 2, 2, 6, 7])
    ]
    slow_runs = scheduler.slow_job_runs(
        table("job_history", *log, make_log_entry(9, run_duration=59, run_status=0))
    )
    assert rows(slow_runs, "seconds", "median_s") == [(7, 2)]


def test_uncataloged_entities_are_found_across_all_tables():
    rows_by_table = {
        "counter_samples": [
            sample(at(), 1, server="new"),
            sample(at(hours=1), 1, server="new"),
        ],
        "session_polls": [
            make_poll(requests=[{"database_id": 1}, {"database_id": 7}, {}])
        ],
        "replica_polls": [make_poll(db_replica_states=[{"database_id": 8}])],
        "replication_polls": [
            make_poll(job_activity=[{"job_id": "j"}, {"job_id": "agent"}])
        ],
    }
    servers = table("servers", {**SERVER_WITH_JOB, "databases": [{"database_id": 1}]})
    uncataloged = fleet.find_uncataloged_entities(
        servers,
        {
            name: table(name, *rows_by_table.get(name, []))
            for name in MEASUREMENT_TABLES
        },
    )
    assert rows(uncataloged, "kind", "id", "last_seen") == [
        ("database", "7", at()),
        ("database", "8", at()),
        ("job", "agent", at()),
        ("server", "new", at(hours=1)),
    ]


def test_collection_gap_must_exceed_150_percent_of_median_interval():
    polls = table(
        "io_polls",
        *(make_poll(at(minutes=minute)) for minute in (0, 10, 10, 20, 30, 45, 61)),
    )
    gaps = fleet.find_collection_gaps({"io_polls": polls})
    assert rows(gaps, "last_seen", "gap_s", "usual_s") == [(at(minutes=45), 960, 600)]


def test_restart_is_detected_only_when_most_counters_reset():
    totals = {"x": [5, 1, 2], "y": [5, 6, 0], "z": [5, 6, 0]}
    readings = [
        make_reading(at(hours=h), v, instance_name=name)
        for name in totals
        for h, v in enumerate(totals[name])
    ]
    restarts = fleet.detect_server_restarts(table("perf_counters", *readings))
    assert rows(restarts, "last_up_at", "noticed_at", "counters_reset") == [
        (at(hours=1), at(hours=2), 2)
    ]


def test_wait_deltas_start_from_zero_after_restart():
    totals = {"old": [9000, 9001, 30], "new": [10, 109, 10]}
    stats = [
        make_wait(name, ms, tasks=ms, when=at(hours=h))
        for name in totals
        for h, ms in enumerate(totals[name])
    ]
    result = waits.interval_top_waits(table("wait_stats", *stats))
    assert rows(
        result, "collected_at", "wait_type", "wait_ms", "percentage", "restarted"
    ) == [
        (at(hours=1), "new", 99, 99, False),
        (at(hours=2), "new", 10, 25, True),
        (at(hours=2), "old", 30, 75, True),
    ]


def test_interval_file_latency_is_null_across_restart():
    def make_io_poll(hour, reads, stall_ms):
        base_stats = {
            "database_id": 1,
            "file_id": 1,
            "num_of_writes": 0,
            "io_stall_write_ms": 0,
        }
        return make_poll(
            at(hours=hour),
            file_stats=[
                {**base_stats, "num_of_reads": reads, "io_stall_read_ms": stall_ms}
            ],
        )

    latency = storage.interval_file_latency(
        table(
            "io_polls",
            make_io_poll(0, 10, 100),
            make_io_poll(7, 14, 110),
            make_io_poll(8, 1, 1),
        )
    )
    assert rows(
        latency, "restarted", "reads", "read_latency_ms", "write_latency_ms"
    ) == [
        (False, 4, 2.5, None),
        (True, None, None, None),
    ]


def test_subscription_outages_and_service_levels():
    states = [(6, 1, 5), (4, 1, 50), (3, 99, 7), (3, 1, 0), (5, 1, 2)]
    polls = table(
        "replication_polls",
        *(
            make_poll(
                at(hours=hour),
                subscriptions=[
                    make_subscription(
                        status=status, latency=latency, latencythreshold=30
                    )
                ],
                pending_commands=[make_subscription(pendingcmdcount=pending)],
            )
            for hour, (status, latency, pending) in enumerate(states)
        ),
    )
    assert rows(
        replication.replication_outages(polls),
        "started_at",
        "recovered_at",
        "polls",
        "peak_pending",
    ) == [
        (at(), at(hours=2), 2, 50),
        (at(hours=4), None, 1, 2),
    ]
    levels = replication.subscription_service_levels(polls)
    assert rows(
        levels, "failed_polls", "slow_polls", "good_percent", "worst_latency_s"
    ) == [(3, 1, 20, 99)]


def test_errors_at_most_five_minutes_apart_form_one_burst():
    codes = {0: "b", 300: "a", 600: "b", 901: None}
    errors = [
        {**error(second, at(seconds=second), at(hours=1)), "error_code": codes[second]}
        for second in codes
    ]
    bursts = replication.repl_error_bursts(
        table("repl_errors", *errors, {**errors[1], "collected_at": at(hours=2)})
    )
    assert rows(bursts, "started_at", "ended_at", "errors", "top_code") == [
        (at(), at(minutes=10), 3, "b"),
        (at(seconds=901), at(seconds=901), 1, None),
    ]


def test_error_joins_to_latest_poll_within_two_hour_lookback():
    poll = make_poll(
        subscriptions=[make_subscription(status=6)],
        pending_commands=[{"pendingcmdcount": n} for n in (3, 4)],
    )
    errors = (
        error(second, at(seconds=second), at(days=1)) for second in (-1, 0, 7200, 7201)
    )
    result = replication.backlog_at_error(
        table("repl_errors", *errors), table("replication_polls", poll)
    )
    assert rows(result, "id", "pending_commands", "failed_subscriptions") == [
        (-1, None, None),
        (0, 7, 1),
        (7200, 7, 1),
        (7201, None, None),
    ]


def test_failure_streak_requires_at_least_two_consecutive_failures():
    log = (
        make_log_entry(n, run_status=status)
        for n, status in enumerate([0, 1, 0, 0, 0, 3, 0, 0])
    )
    streaks = scheduler.job_failure_streaks(table("job_history", *log))
    assert rows(streaks, "first_instance_id", "failures", "next_status") == [
        (2, 3, 3),
        (6, 2, None),
    ]


def test_failure_is_attributed_to_last_failed_step_of_same_run():
    steps = [(1, 0), (0, 1), (1, 2), (1, 0), (2, 0), (0, 0), (0, 0)]
    log = (
        make_log_entry(n, step_id=step, run_status=status, message=str(n))
        for n, (step, status) in enumerate(steps)
    )
    causes = scheduler.job_failure_causes(table("job_history", *log))
    assert rows(
        causes, "instance_id", "step_entries", "retries", "failed_step_id", "message"
    ) == [
        (5, 3, 1, 2, "4"),
        (6, 0, 0, None, None),
    ]


def test_back_to_back_runs_are_not_concurrent():
    runs = [(0, 10), (10, 20), (15, 5), (20, 5), (21, 0)]
    log = (
        make_log_entry(n, run_time=start, run_duration=seconds)
        for n, (start, seconds) in enumerate(runs)
    )
    peaks = scheduler.job_peak_concurrency(table("job_history", *log))
    assert rows(peaks, "runs_started", "peak", "peak_at") == [(4, 2, at(seconds=15))]
