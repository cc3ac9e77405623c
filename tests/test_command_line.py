"""End-to-end tests of each CLI command, from its arguments to its stored or printed output."""

import json
from functools import partial
from pathlib import Path
from unittest import mock

import pytest

from fleetgauge import cli
from fleetgauge.defaults import BENIGN_WAITS
from fleetgauge.jobs.export import read_export
from fleetgauge.sources.live import Polling
from fleetgauge.sources.telemetry import Telemetry
from fleetgauge.streaming.feed import Feed
from tests.build import (
    SERVER_WITH_JOB,
    at,
    write_feed_file,
    make_log_entry,
    make_reading,
    rows,
    sample,
    write_tables,
    values,
    make_wait,
)
from tests.services import read_delivered_series

EXAMPLE_RULES_PATH = Path(__file__).parents[1] / "examples" / "rules.json"


def run(command, *flags, **options):
    option_args = (
        str(arg)
        for name, value in options.items()
        for arg in (f"--{name.replace('_', '-')}", value)
    )
    cli.main([command, *flags, *option_args])


def test_run_without_end_time_defers_current_hour_to_next_run(tmp_path, out):
    readings = [make_reading(at(minutes=minute), 10 * minute) for minute in (0, 15, 58)]
    for minute in (20, 70):
        available_readings = [
            row for row in readings if row["collected_at"] < at(minutes=minute)
        ]
        source = write_tables(tmp_path / str(minute), perf_counters=available_readings)
        with mock.patch.object(cli, "datetime") as mock_datetime:
            mock_datetime.now.return_value = at(minutes=minute)
            run(
                "run", jobs="transaction_volume_job", input=source.root, output=out.root
            )
    assert values((out / "transaction_volume_job").results.read(), "total") == [580]


def test_stream_continues_from_backfill(tmp_path, out):
    history = [make_log_entry(1), make_log_entry(2, at(days=2), run_status=0)]
    feed = Feed(
        write_tables(tmp_path / "in", servers=[SERVER_WITH_JOB], job_history=history),
        str(tmp_path / "landing"),
    )
    write_feed_file(feed, "job_history", *history)
    paths = {"input": feed.static.root, "landing": feed.landing, "output": out.root}
    run(
        "stream",
        jobs="job_status",
        backfill_until="2024-03-29",
        deliver_to=out.transport.folder,
        **paths,
    )
    assert values(read_delivered_series(out), "value") == [0, 1]


def test_query_prints_results(tmp_path, capsys):
    run(
        "query",
        "top_waits",
        input=write_tables(tmp_path, wait_stats=[make_wait("PAGEIOLATCH_SH", 5)]).root,
    )
    assert "PAGEIOLATCH_SH" in capsys.readouterr().out


def test_export_filters_samples_by_date_range(spark, tmp_path):
    source = write_tables(
        tmp_path / "in", counter_samples=[sample(at(days=day), day) for day in range(3)]
    )
    run(
        "export",
        input=source.root,
        output=tmp_path / "out",
        since="2024-03-29",
        until="2024-03-30",
    )
    assert values(read_export(spark, str(tmp_path / "out")), "value") == [1]


def test_streams_backlog_one_file_per_batch_and_keeps_superseded_loads(
    tmp_path, out, capsys
):
    feed = Feed(write_tables(tmp_path / "in"), str(tmp_path / "landing"))
    for value in (41.5, 42.5):
        write_feed_file(feed, "counter_samples", sample(at(seconds=value), value))
    paths = {"input": feed.static.root, "landing": feed.landing, "output": out.root}
    run("stream", jobs="current_counters", batch_files=1, **paths)

    table_path = out.path("current_counters/current_counters")
    run("table", input=table_path)
    stdout = capsys.readouterr().out
    assert "|42.5" in stdout and "|41.5" not in stdout
    run("table", "--superseded", input=table_path)
    assert capsys.readouterr().out == f"{table_path}/load=0\n"
    for grace, expected_stdout in ((1, ""), (0, f"{table_path}/load=0\n")):
        run("retain", input=out.root, grace=grace)
        assert capsys.readouterr().out == expected_stdout
    assert Path(table_path, "load=0").exists()


def test_published_rules_overwrite_previous_rules_and_include_defaults(tmp_path, out):
    source = Telemetry(out.spark, out.root)
    run("rules", input=EXAMPLE_RULES_PATH, output=out.root)
    source.check_schemas(["check_rules"])
    assert [rule.name for rule in source.rules.processes()] == [
        "database engine",
        "backup scripts",
    ]

    custom_rules_path = tmp_path / "rules.json"
    custom_rules_path.write_text(
        json.dumps([{"rule_id": 1, "kind": "counter_path", "name": r"\Memory\*"}])
    )
    run("rules", input=custom_rules_path, output=out.root)
    assert (source.rules.processes(), source.rules.watched_paths()) == (
        [],
        [r"\Memory\*"],
    )
    assert sorted(source.rules.ignored_waits()) == sorted(BENIGN_WAITS)


# The invalid rules are synthetic test data.
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('[{"rule_id": 1, "kind": "disk"', "not JSON"),
        (
            '[{"rule_id": 1, "kind": "disk", "use_mount": "yes"}]',
            "rule 1: not JSON, or a setting",
        ),
        (
            '[{"rule_id": 1, "kind": "disk", "use_mounts": true}]',
            "unknown setting use_mounts",
        ),
        (
            '[{"rule_id": 1, "kind": "disk"}, {"rule_id": 1, "kind": "process"}]',
            "rule_id of its own",
        ),
        ('[{"rule_id": 1, "kind": "disks"}]', "kind must be one of"),
        ('[{"rule_id": 1, "kind": "custom_counter"}]', "no metric name"),
        (
            '[{"rule_id": 1, "kind": "disk", "excluded_disk_re": "(?P<n>x)"}]',
            "(?P<n>x)",
        ),
    ],
)
def test_invalid_rules_file_publishes_nothing(tmp_path, out, capsys, text, complaint):
    (tmp_path / "rules.json").write_text(text)
    with pytest.raises(SystemExit):
        run("rules", input=tmp_path / "rules.json", output=out.root)
    assert complaint in capsys.readouterr().err
    assert not Path(out.root).exists()


def test_live_servers_are_polled_and_monitored(tmp_path, out):
    inventory_path = tmp_path / "servers.json"
    telemetry_dir = str(tmp_path / "telemetry")
    servers = [
        {"server": "a", "tags": ["dc:x"], "settings": {"database": "distribution"}},
        {"server": "b", "settings": {"database": "shop"}},
    ]
    inventory_path.write_text("\n".join(map(json.dumps, servers)))
    with mock.patch.object(cli, "Polling", partial(Polling, clock=at)):
        run(
            "extract",
            input=inventory_path,
            output=telemetry_dir,
            connect="tests.servers:connect",
        )

    source = Telemetry(out.spark, telemetry_dir)
    assert rows(source["servers"], "server", "tags") == [("a", ["dc:x"]), ("b", None)]
    assert rows(source["repl_errors"], "server", "error_time") == [
        ("a", at(minutes=-5))
    ]
    paths = {
        "input": telemetry_dir,
        "output": out.root,
        "deliver_to": out.transport.folder,
    }
    run("run", jobs="replication_monitor_job", **paths)
    backlog_df = read_delivered_series(out).filter(
        "metric = 'sqlserver.repl.sub.pendingtran'"
    )
    assert rows(backlog_df, "value", "tags") == [
        (5, ["database:a.shop"]),
        (70, ["database:a.shop"]),
    ]
