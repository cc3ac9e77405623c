"""Tests for jobs whose stored results are updated by later runs."""

from dataclasses import replace
from fleetgauge.jobs.transactions import current_deviation, measure_transactions
from tests.build import (
    at,
    make_hourly_readings,
    rows,
    sample,
    write_tables,
    table,
    values,
)
from tests.services import read_delivered_series


def test_incremental_run_computes_baseline_from_stored_hourly_totals(tmp_path, out):
    source = write_tables(
        tmp_path / "in",
        perf_counters=make_hourly_readings(100, 101, 200, first_hour=22),
    )
    mid_hour = at(days=1, minutes=30)
    measure_transactions(source.before(mid_hour), out)
    measure_transactions(replace(source, since=mid_hour), out)
    assert rows(current_deviation(out).read(), "total", "mean_24h", "deviation") == [
        (200, 133, 33)
    ]
    assert values(read_delivered_series(out), "value") == [0, 0, 33]
