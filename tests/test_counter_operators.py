"""Test the counter sample and transaction volume operators against hand-calculated results."""

import random

import pytest
from fleetgauge.functions.paths import matches_counters
from fleetgauge.operators import counters, transactions
from tests.build import (
    at,
    make_hourly_readings,
    make_reading,
    rows,
    sample,
    table,
    values,
)
from tests.compare import assert_same_rows


def test_averages_exclude_system_databases_invalid_values_and_unwatched_paths():
    path = r"\SQLServer:Databases(x)\Transactions/sec"
    readings = [
        ("App", 1),
        ("app", 2),
        ("app", 6),
        ("app", float("nan")),
        ("Master", 9),
        (None, 4),
    ]
    samples_df = table(
        "counter_samples",
        *(
            sample(at(seconds=59), value, path=path, instance_name=name)
            for name, value in readings
        ),
        sample(at(seconds=60), 7, path=path.upper()),
        sample(at(), 8, path=r"\Memory\Pages/sec"),
    )
    averages_df = counters.watched_averages(samples_df)
    assert rows(averages_df, "ts", "instance", "value") == [
        (at(), "_total", 4),
        (at(), "app", 3),
        (at(minutes=1), "_total", 7),
    ]
    assert_same_rows(
        averages_df, counters.counter_averages(counters.select_counters(samples_df))
    )


@pytest.mark.parametrize(
    ("path", "pattern", "expected"),
    [
        (r"\\HOST\Disk(0 C:)\Avg. Read", r"\disk(*)\avg. read", True),
        (r"\Disk(a(1))\Avg. Read", r"\*(*)\avg. *", True),
        (r"\Disk()\Avgx Read", r"\disk(*)\avg. read", False),
        (r"\\disk\other\read", r"*disk*", False),
        ("\\disk\\read\n", r"\disk\read", False),
    ],
)
def test_counter_path_pattern_matching(spark, path, pattern, expected):
    paths_df = spark.createDataFrame([(path,)], "path string")
    assert paths_df.select(matches_counters("path", [pattern])).first()[0] is expected


def test_metric_names_are_derived_from_counter_names():
    names = ["Avg. Disk sec/Read", "Dist:Delivery Latency", "% Free Space"]
    samples_df = table(
        "counter_samples",
        *(sample(at(), 1, path=f"\\object\\{name}") for name in names),
    )
    assert values(counters.sample_points(samples_df, "db."), "metric") == [
        "db.avg_disk_sec_read",
        "db.dist:delivery_latency",
        "db.pct_free_space",
    ]


def test_hourly_delta_ends_at_minute_58_and_is_null_after_counter_reset():
    values_by_minute = {0: 1000, 58: 1600, 59: 1700, 60: 1800, 118: 20, 120: 30}
    readings_df = table(
        "perf_counters",
        *(make_reading(at(minutes=m), v) for m, v in values_by_minute.items()),
    )
    assert rows(transactions.hourly_counter_delta(readings_df), "ts", "delta") == [
        (at(minutes=58), 600),
        (at(minutes=118), None),
    ]


@pytest.mark.parametrize(
    ("totals", "mean", "deviation"),
    [
        ((100, 101, 200), 133, 33),
        ((200, 200, 70), 156, -122),
        ((100, -5, 0), 50, None),
        ((9999, 350, *[100] * 24), 110, -10),
    ],
)
def test_latest_hour_is_scored_against_24_hour_mean(totals, mean, deviation):
    readings_df = transactions.filter_transaction_readings(
        table("perf_counters", *make_hourly_readings(*totals))
    )
    scored_df = transactions.transaction_deviation(
        transactions.hourly_totals(readings_df)
    )
    latest_ts, *stats = rows(scored_df, "ts", "mean_24h", "deviation")[-1]
    assert stats == [mean, deviation]
    is_emitted = latest_ts in values(transactions.transaction_metrics(scored_df), "ts")
    assert is_emitted == (deviation is not None and deviation >= 0)
