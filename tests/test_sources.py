"""Tests for reading from stored tables, exported files and live servers."""

import json
import sqlite3
from datetime import date
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from fleetgauge.defaults import BENIGN_WAITS, WATCHED_COUNTERS
from fleetgauge.jobs.extract import extract_live, get_extract_table, publish_catalog
from fleetgauge.jobs.ingest import CounterIngest, PollIngest
from fleetgauge.operators.waits import exclude_ignored_waits
from fleetgauge.runtime import get_scratch_dir
from fleetgauge.sources.live import (
    REPLICATION_VIEWS,
    SYSTEM_VIEWS,
    Polling,
    poll_servers,
)
from fleetgauge.sources.rules import Rules
from fleetgauge.sources.schemas import get_schema
from fleetgauge.sources.telemetry import Telemetry, read_telemetry
from tests import servers
from tests.build import make_arrow_table, at, rows, sample, table, values, make_wait
from tests.compare import assert_same_rows


def write_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def test_defaults_match_sample_fleet_rules(spark, data_root):
    rules = Telemetry(spark, str(data_root / "sf0.001")).rules
    assert sorted(rules.ignored_waits()) == sorted(BENIGN_WAITS)
    assert sorted(rules.watched_paths()) == sorted(WATCHED_COUNTERS)


def test_exceeding_max_rules_raises_instead_of_truncating():
    rules = table("check_rules", *({"rule_id": n, "kind": "disk"} for n in range(3)))
    with pytest.raises(ValueError, match="more than 2 rules"):
        Rules(rules, max_rules=2).disks()


def test_ignored_waits_fall_back_to_join_above_max_rules():
    rules = table(
        "check_rules",
        *({"rule_id": n, "kind": "ignored_wait", "name": str(n)} for n in range(3)),
    )
    waits = table("wait_stats", *(make_wait(str(n), 1) for n in range(4)))
    assert values(
        exclude_ignored_waits(waits, Rules(rules, max_rules=1).ignored_waits()),
        "wait_type",
    ) == ["3"]


def test_cluster_requires_configured_scratch_dir():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///scratch"
    assert get_scratch_dir(mock_spark) == "hdfs:///scratch"


@pytest.mark.parametrize("fmt", ["csv", "json", "orc"])
def test_declared_schema_is_preserved_across_formats(spark, tmp_path, fmt):
    waits = table("wait_stats", make_wait("LCK", 2**40, when=at(milliseconds=5)))
    waits.write.format(fmt).save(str(tmp_path / fmt))
    assert_same_rows(
        read_telemetry(spark, "wait_stats", str(tmp_path / fmt), fmt), waits
    )


def test_jdbc_read_is_partitioned(spark, tmp_path):
    # Use an embedded in-memory Derby database.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:telemetry;create=true"
    waits = table("wait_stats", *(make_wait("LCK", ms) for ms in (1, 50, 99)))
    waits.coalesce(1).write.jdbc(url, "wait_stats")
    partition_options = {
        "partitionColumn": "wait_time_ms",
        "lowerBound": "0",
        "upperBound": "99",
    }
    result = read_telemetry(
        spark, "wait_stats", url, "jdbc", numPartitions="3", **partition_options
    )
    assert result.rdd.getNumPartitions() == 3
    assert_same_rows(result, waits)


def test_counter_ingest_deduplicates_across_formats_and_runs(tmp_path, out):
    export_dir = tmp_path / "exports"
    timestamp = "2024-03-28T00:00:00.000001Z"
    # The malformed rows are synthetic.
    write_lines(
        export_dir / "a.csv",
        "server,ts,path,instance_name,cooked_value,received_at",
        rf'a,{timestamp},\o\c," x,""y"" ",1.5,{timestamp}',
        rf'a,{timestamp},\o\c,"",2.5,2024-03-28T01:00:00Z',
        rf"a,{timestamp},\o(cut,,NaN,{timestamp}",
        rf"a,{timestamp},\o\c,,NaN,{timestamp}",
        rf"a,{timestamp},\o\c,,high,{timestamp}",
    )
    duplicate = sample(at(microseconds=1), 2.5, path=r"\o\c")
    write_lines(export_dir / "b.json", json.dumps(duplicate, default=str), '{"server":')
    ingest = CounterIngest(out)
    ingest.run(str(export_dir))
    pq.write_table(
        make_arrow_table("counter_samples", [duplicate]), export_dir / "c.parquet"
    )
    for _ in range(2):
        ingest.run(str(export_dir))

    assert rows(ingest.report().groupBy("outcome").sum("row_count")) == [
        ("bad_path", 1),
        ("bad_value", 1),
        ("repeat", 2),
        ("stored", 2),
        ("unreadable", 2),
    ]
    stored = Telemetry(out.spark, out.root, since=at(), until=at(days=1))[
        "counter_samples"
    ]
    assert rows(stored, "cooked_value", "instance_name", "received_at") == [
        (1.5, ' x,"y" ', at(microseconds=1)),
        (2.5, None, at(microseconds=1)),
    ]


def test_poll_ingest_keeps_empty_polls_and_quarantines_truncated_lines(tmp_path, out):
    export_dir = tmp_path / "exports"
    day_dir = export_dir / "session_polls" / "2024-03-28"
    empty_poll = '{"server":"a","collected_at":"2024-03-28T00:00:00Z","requests":[]}'
    full_poll = '{"server":"b","collected_at":"2024-03-28T00:00:00Z","requests":[{}],"sessions":[{},{}]}'
    # The truncated line and the misplaced line are synthetic.
    write_lines(day_dir / "first.json", empty_poll, empty_poll, full_poll[:70])
    write_lines(export_dir / "stray.json", empty_poll)
    ingest = PollIngest(out)
    ingest.run(str(export_dir))
    write_lines(day_dir / "second.json", empty_poll, full_poll)
    for _ in range(2):
        ingest.run(str(export_dir))

    assert rows(ingest.report()) == [
        (None, None, 1, 1, 0, 0, 0),
        ("session_polls", date(2024, 3, 28), 5, 1, 2, 2, 3),
    ]
    files = [
        file.rpartition("/")[2] for file in values(ingest.quarantine.read(), "file")
    ]
    assert files == ["first.json", "stray.json"]
    assert rows(ingest.register.read(), "server", "entries") == [("a", 0), ("b", 3)]
    assert rows(Telemetry(out.spark, out.root)["session_polls"])[0] == (
        "a",
        at(),
        [],
        None,
    )


@pytest.mark.parametrize("kind", [CounterIngest, PollIngest])
def test_empty_directory_produces_empty_report(tmp_path, out, kind):
    (tmp_path / "exports").mkdir()
    kind(out).run(str(tmp_path / "exports"))
    assert kind(out).report().isEmpty()


def connect_in_memory(target):
    """Connect to a fake server that exposes the first ``target["views"]`` of three system views."""
    definitions = [
        "dm_os_wait_stats AS SELECT 'LCK' wait_type, 1 waiting_tasks_count, 9 wait_time_ms,"
        " 2 signal_wait_time_ms",
        "dm_exec_requests (session_id, database_id, command, total_elapsed_time)",
        "dm_exec_sessions AS SELECT 51 session_id, 'web' host_name, NULL login_name",
    ]
    if not target["views"]:
        raise ConnectionRefusedError
    connection = sqlite3.connect(":memory:")
    connection.execute("ATTACH ':memory:' AS sys")
    for definition in definitions[: target["views"]]:
        connection.execute(f"CREATE TABLE sys.{definition}")
    return connection


def test_view_failure_affects_only_its_own_table(spark, out):
    def extract(minute, **view_counts):
        inventory = spark.createDataFrame(
            list(view_counts.items()), "server string, views int"
        )
        views = {name: SYSTEM_VIEWS[name] for name in ("wait_stats", "session_polls")}
        polling = Polling(connect_in_memory, clock=lambda: at(minutes=minute))
        return extract_live(inventory, polling, at(), out, views)

    telemetry = Telemetry(spark, out.root)
    assert rows(
        extract(0, a=3, b=0, c=2).filter("status != 'ok'"), "server", "view", "status"
    ) == [
        *(
            ("b", view, "ConnectionRefusedError")
            for view in ("requests", "sessions", "wait_stats")
        ),
        ("c", "sessions", "OperationalError"),
    ]
    assert rows(telemetry["wait_stats"]) == [
        (server, at(), "LCK", 1, 9, 2) for server in "ac"
    ]
    session = {"session_id": 51, "host_name": "web", "login_name": None}
    assert rows(telemetry["session_polls"]) == [("a", at(), [], [session])]

    extract(5, a=3, b=3, c=3)
    assert (
        values(telemetry["wait_stats"], "server")
        == values(telemetry["session_polls"], "server")
        == ["a", "b", "c"]
    )


def test_polling_uses_per_server_timestamp_and_time_zone_and_fetches_only_recent_errors(
    spark,
):
    inventory = spark.createDataFrame(
        [
            ("east", "Asia/Tokyo", None, {"database": ""}),
            ("west", None, -300, {"database": ""}),
        ],
        "server string, time_zone string, utc_offset_minutes int, settings map<string,string>",
    )
    poll_times = [at(minutes=1), at()]
    polling = Polling(servers.connect, connections=1, clock=lambda: poll_times.pop())
    polls = poll_servers(
        inventory, polling, {"repl_errors": REPLICATION_VIEWS["repl_errors"]}
    )
    errors = polls.dropna(subset="repl_errors").select("repl_errors.*")
    assert values(errors, "collected_at") == [at(), at(minutes=1)]
    assert rows(errors, "server", "error_time") == [
        ("east", at(hours=-9, minutes=-5)),
        ("west", at(hours=5, minutes=-5)),
    ]


def test_catalog_uses_latest_poll_per_server(out):
    inventory = table(
        "servers", {"server": "a", "tags": ["dc:x"]}, {"server": "b"}, {"server": "c"}
    )
    for day, (db_name, polled_servers) in enumerate({"old": "ac", "new": "a"}.items()):
        databases = [{"database_id": 1, "name": db_name}]
        polls = table(
            "servers",
            *({"server": server, "databases": databases} for server in polled_servers),
        )
        timestamped_polls = polls.drop("tags").withColumn(
            "collected_at", lit(at(days=day))
        )
        get_extract_table(out, "catalog_polls").write(timestamped_polls)
        catalog = publish_catalog(inventory, out)
    assert catalog.columns == get_schema("servers").names
    assert rows(catalog, "server", "tags", "databases.name") == [
        ("a", ["dc:x"], ["new"]),
        ("b", None, None),
        ("c", None, ["old"]),
    ]
