"""Tests for history, snapshot and daily tables."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from fleetgauge.sinks.tables import (
    DailyTable,
    HistoryTable,
    SnapshotTable,
    Table,
    upsert_latest_rows,
)
from tests.build import at, rows, sample, table, values


def samples(*days_and_values):
    return table(
        "counter_samples",
        *(sample(at(days=day), value) for day, value in days_and_values),
    )


def test_history_skips_existing_keys_and_is_readable_as_plain_parquet(spark, out):
    history = out.history("t", "ts")
    history.append_new(samples((0, 1), (0, 1)), ["server", "ts"])
    history.append_new(samples(), ["server", "ts"])
    history.append_new(samples((0, 9), (1, 2)), ["server", "ts"])
    assert values(history.read(), "cooked_value") == [1, 1, 2]
    assert values(history.read([date(2024, 3, 29)]), "cooked_value") == [2]
    assert rows(spark.read.parquet(out.path("t")), "day", "cooked_value")[-1] == (
        date(2024, 3, 29),
        2,
    )


def test_write_is_idempotent_per_batch_id(out):
    history = out.history("t")
    history.write(samples((0, 1)), 4)
    history.write(samples((0, 2)), 4)
    assert values(history.read(), "cooked_value") == [1]
    history.write(samples((0, 3)), 5)
    with pytest.raises(ValueError, match="checkpoint lost"):
        history.write(samples((0, 4)), 4)


def test_failed_write_leaves_data_and_metadata_unchanged(spark, out):
    snapshot = out.snapshot("t")
    snapshot.write(spark.range(2), through=1)
    with pytest.raises(PySparkException):
        snapshot.write(
            spark.range(100).filter(assert_true(col("id") < 99).isNull()), through=2
        )
    assert (values(snapshot.read(), "id"), snapshot.note("through")) == ([0, 1], 1)


def test_existing_reader_keeps_its_version_after_overwrite(out):
    snapshot = out.snapshot("t")
    snapshot.write(samples((0, 1)))
    first_version = snapshot.read()
    snapshot.write(samples((0, 2)))
    assert (
        values(first_version, "cooked_value"),
        values(snapshot.read(), "cooked_value"),
    ) == ([1], [2])


def test_read_is_consistent_during_concurrent_overwrite(out, monkeypatch):
    writer = out.snapshot("t")
    reader = out.snapshot("t")
    writer.write(samples((0, 1)))

    def list_loads_then_overwrite():
        loads = writer.loads()
        writer.write(samples((0, 2)))
        return loads

    monkeypatch.setattr(reader, "loads", list_loads_then_overwrite)
    assert values(reader.read(), "cooked_value") == [1]


def test_daily_table_overwrites_and_merges_only_affected_partitions(out):
    daily = out.daily("t", "ts")
    daily.write(samples((0, 1), (1, 2), (2, 3)))
    daily.write(samples((1, 20)))
    daily.merge(samples((2, 30)), lambda combined: combined)
    assert values(daily.read(), "cooked_value") == [1, 3, 20, 30]
    assert values(daily.read_loads([2]), "cooked_value") == [3, 30]


def test_non_overlapping_merge_does_not_rewrite_existing_data(out):
    daily = out.daily("t", "ts")
    daily.write(samples((0, 1), (0.9, 3)))
    daily.merge(samples((0.5, 2)), pytest.fail)
    assert values(daily.read(), "cooked_value") == [1, 2, 3]
    assert values(daily.read(after=0), "cooked_value") == [2]
    assert daily.read([date(2030, 1, 1)]).isEmpty()


@pytest.mark.parametrize(
    ("kind", "current", "unneeded"),
    [
        (HistoryTable, [1, 2, 3], []),
        (DailyTable, [1, 3], ["load=0/day=2024-03-29"]),
        (SnapshotTable, [3], ["load=0"]),
    ],
)
def test_generic_reader_resolves_current_data_for_each_table_type(
    spark, tmp_path, kind, current, unneeded
):
    writer = kind(spark, str(tmp_path), "ts")
    writer.write(samples((0, 1), (1, 2)))
    writer.write(samples((1, 3)))
    reader = Table(spark, str(tmp_path))
    assert values(reader.read(), "cooked_value") == current
    assert reader.superseded() == [f"{tmp_path}/{name}" for name in unneeded]
    files_read = " ".join(
        values(reader.read().select("_metadata.file_path"), "file_path")
    )
    assert not any(name in files_read for name in unneeded)


def test_upsert_ignores_older_rows(out):
    snapshot = out.snapshot("t")
    upsert_latest_rows(snapshot, samples((1, 5), (1, 6)), ["server"])
    upsert_latest_rows(snapshot, samples((0, 9)), ["server"])
    assert rows(snapshot.read(), "ts", "cooked_value") == [(at(days=1), 6)]


def test_reading_unwritten_table_raises_file_not_found(out):
    with pytest.raises(FileNotFoundError, match="nothing has been written"):
        out.results.read()
