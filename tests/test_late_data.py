"""Late-arriving data: a rerun must produce the same result as a single run over all the data."""

from dataclasses import replace

import pytest

from fleetgauge.jobs.feed import collect_io, collect_metric_feed
from fleetgauge.jobs.sessions import SessionState, track_sessions
from fleetgauge.jobs.transactions import current_deviation, measure_transactions
from tests.build import (
    at,
    make_reading,
    rows,
    sample,
    make_session_poll,
    write_tables,
    table,
    values,
    make_wait,
)
from tests.compare import assert_same_rows
from tests.services import read_delivered_series


def get_wait_types(points):
    return sorted(
        tags[1].removeprefix("WaitType:")
        for tags in values(points.filter("metric LIKE '%cpuwait'"), "tags")
    )


@pytest.mark.parametrize("job", [collect_metric_feed, collect_io])
def test_partial_wait_snapshot_is_restated_without_resending_others(tmp_path, out, job):
    partial = [make_wait("small", 1), make_wait("other", 5, server="b")]
    complete = [*partial, make_wait("large", 999)]
    for run_index, waits in enumerate((partial, complete, complete)):
        job(write_tables(tmp_path / str(run_index), wait_stats=waits), out)
    assert get_wait_types(out.results.read()) == ["large", "other"]
    assert get_wait_types(read_delivered_series(out)) == ["large", "other", "small"]


def test_late_reading_corrects_hourly_total_and_next_day_baseline(tmp_path, out):
    on_time = [
        make_reading(at(hours=hour, minutes=m), value)
        for hour in (23, 30)
        for m, value in ((0, 0), (15, 100))
    ]
    measure_transactions(write_tables(tmp_path / "early", perf_counters=on_time), out)
    late_source = write_tables(
        tmp_path / "late",
        perf_counters=[*on_time, make_reading(at(hours=23, minutes=45), 900)],
    )
    measure_transactions(late_source.before(at(days=1)), out)
    assert rows(out.results.read(), "ts", "total") == [(at(hours=23, minutes=45), 900)]
    assert rows(current_deviation(out).read(), "total", "mean_24h", "deviation") == [
        (100, 500, -400)
    ]


@pytest.fixture
def two_days(tmp_path):
    polls = [
        make_session_poll(at(), {51: 10}),
        make_session_poll(at(days=1), {52: 20}),
        make_session_poll(at(days=1), {60: 1}, "b"),
    ]
    return write_tables(tmp_path / "in", session_polls=polls)


def test_session_backfill_matches_single_run_points_and_state(two_days, out):
    for source in (
        replace(two_days, since=at(days=1)),
        two_days.before(at(days=1)),
        two_days,
    ):
        track_sessions(source, out)
    single_run_out = replace(out / "at_once", transport=None)
    track_sessions(two_days, single_run_out)
    assert_same_rows(
        out.results.read().drop("revision"),
        single_run_out.results.read().drop("revision"),
    )
    assert_same_rows(SessionState(out).read(), SessionState(single_run_out).read())
    assert values(read_delivered_series(out), "value") == [0, 1, 10, 20]


def test_session_backfill_fails_when_later_polls_are_missing(two_days, tmp_path, out):
    track_sessions(replace(two_days, since=at(days=1)), out)
    with pytest.raises(ValueError, match="cannot be fitted in"):
        track_sessions(
            write_tables(
                tmp_path / "old", session_polls=[make_session_poll(at(), {51: 10})]
            ),
            out,
        )
