"""Hand-calculated test cases for single-poll operators: files, waits, replication, replicas and hosts."""

from pyspark.sql.functions import col

from fleetgauge.functions.tags import tag_list
from fleetgauge.operators import availability, file_io, replication, waits
from fleetgauge.operators.points import POINT_COLUMNS, add_static_tags, to_points
from fleetgauge.operators.polls import entries
from tests.build import at, make_poll, rows, make_subscription, table, values, make_wait


def test_null_drops_only_the_affected_tag_or_point():
    disks = [{"name": None, "current_disk_queue_length": 3}, {"name": "C:"}]
    snapshot = entries(
        table("io_polls", make_poll(logical_disks=disks)), "logical_disks"
    )
    tags = tag_list("fixed", disk="name", host="server")
    points = to_points(
        snapshot, {"queue.length": "current_disk_queue_length"}, tags, "os."
    )
    assert points.columns == POINT_COLUMNS
    assert rows(points) == [
        ("a", at(), "os.queue.length", "gauge", 3.0, ["fixed", "host:a"])
    ]


def test_static_tags_fall_back_to_default_environment(spark):
    points = spark.createDataFrame(
        [(s, ["dc:x"]) for s in "abc"], "server string, tags array<string>"
    )
    servers = table(
        "servers",
        {"server": "a", "tags": ["env:test", None, "dc:x"]},
        {"server": "b", "tags": None},
    )
    assert rows(add_static_tags(points, servers)) == [
        ("a", ["dc:x", "env:test"]),
        ("b", ["dc:x", "env:prod"]),
        ("c", ["dc:x", "env:prod"]),
    ]


def compute_single_file_stats(path, **counters):
    file_key = {"database_id": 1, "file_id": 1}
    master_file = {**file_key, "physical_name": path, "size": 1000}
    poll = make_poll(file_stats=[{**file_key, **counters}], master_files=[master_file])
    return file_io.file_io_stats(table("io_polls", poll, poll), table("servers"))


def test_average_stall_divides_by_operation_count_plus_one():
    stats = compute_single_file_stats(
        "D:\\data\\a.mdf",
        io_stall_read_ms=100,
        num_of_reads=9,
        io_stall_write_ms=5,
        num_of_writes=0,
    )
    avg_columns = ["avg_read_stall_ms", "avg_write_stall_ms", "avg_io_stall_ms"]
    assert rows(stats, *avg_columns, "file_size_mb", "device", "file_name") == [
        (10.0, 5.0, 10.5, 7.81, "D", "a.mdf")
    ]


def test_average_stall_rounds_half_up_and_bare_file_name_is_preserved():
    stats = compute_single_file_stats("a.mdf", io_stall_read_ms=29, num_of_reads=19)
    assert rows(stats, "avg_read_stall_ms", "avg_io_stall_ms", "file_name") == [
        (1.5, None, "a.mdf")
    ]


def test_disk_queues_are_tagged_by_drive_letter_or_total():
    queues = [
        {"name": name, "current_disk_queue_length": 1} for name in ("C:", "_Total", "")
    ]
    points = file_io.disk_queue_metrics(
        table("io_polls", make_poll(logical_disks=queues))
    )
    assert values(points, "tags") == [
        ["hostname:a"],
        ["instance:C", "hostname:a"],
        ["instance:Total", "hostname:a"],
    ]


def compute_top_waits(**wait_times):
    return waits.top_waits(
        table("wait_stats", *(make_wait(name, ms) for name, ms in wait_times.items()))
    )


def test_top_waits_include_wait_crossing_threshold():
    result = compute_top_waits(A=600, B=300, C=60, D=40, WAITFOR=9000)
    assert rows(result, "wait_type", "percentage") == [("A", 60), ("B", 30), ("C", 6)]


def test_top_waits_exclude_wait_starting_at_threshold_and_break_ties_by_name():
    assert values(compute_top_waits(A=600, B=350, C=50), "wait_type") == ["A", "B"]
    assert values(compute_top_waits(A=900, C=50, B=50), "wait_type") == ["A", "B"]


def test_wait_shares_are_null_when_total_wait_time_is_zero():
    zero_waits = table("wait_stats", make_wait("A", 0))
    assert rows(waits.wait_shares(zero_waits), "percentage", "wait_rank") == [(None, 1)]
    assert waits.top_waits(zero_waits).isEmpty()


def test_wait_seconds_round_half_up_without_float_error():
    result = waits.top_waits(
        table("wait_stats", make_wait("A", 1005, signal=5, tasks=4))
    )
    assert rows(result, "wait_s", "avg_wait_s", "avg_res_s", "avg_sig_s") == [
        (1.01, 0.2513, 0.25, 0.0013)
    ]


def test_publication_history_converts_only_empty_strings_to_null():
    names = ["", " ", "O'Neil", "a ,b"]
    polls = table(
        "replication_polls",
        make_poll(publications=[{"publication": name} for name in names]),
    )
    history = replication.publication_history(entries(polls, "publications"))
    assert values(history, "publication") == [None, *names[1:]]


def test_subscription_alerts_reflect_status_and_ranking():
    states = {"x": (3, 60), "y": (4, 56), "z": (None, 52)}
    subscriptions = [
        make_subscription(subscriber=n, status=s, monitorranking=r)
        for n, (s, r) in states.items()
    ]
    backlog = replication.subscription_backlog(
        table("replication_polls", make_poll(subscriptions=subscriptions))
    )
    alerts = replication.subscription_alerts(
        backlog, prefix="", extra_tags=["subscriber"]
    )
    assert alerts.count() == 12
    assert rows(
        alerts.filter("value = 1").select(col("tags")[1].alias("who"), "metric")
    ) == [
        ("subscriber:x", "repl.sub.error"),
        ("subscriber:y", "repl.sub.failed"),
        ("subscriber:y", "repl.sub.warning.perf"),
        ("subscriber:z", "repl.sub.warning.exp"),
    ]


def make_replica_poll(states, db_states=()):
    hosts = {"r1": "A", "r2": "a", "r3": "a", "r4": "a", "elsewhere": "b"}
    replicas = [
        {"replica_id": name, "replica_server_name": host}
        for name, host in hosts.items()
    ]
    poll = make_poll(
        replicas=replicas, replica_states=states, db_replica_states=list(db_states)
    )
    return table("replica_polls", poll)


def test_online_metric_covers_only_local_replicas_with_a_state_row():
    codes = {"r1": 2, "r2": 1, "r3": None, "elsewhere": 2}
    polls = make_replica_poll(
        [{"replica_id": r, "operational_state": code} for r, code in codes.items()]
    )
    assert values(
        availability.replica_metrics(availability.replica_status(polls)), "value"
    ) == [0, 0, 1]


def test_commit_lag_rounds_half_even_and_missing_role_defaults_to_disconnected():
    commit_times = [at(seconds=-2.5), at(seconds=-3.5), at(seconds=1), None]
    polls = make_replica_poll(
        [{"replica_id": "r1"}],
        (
            {"replica_id": "r1", "database_id": 1, "last_commit_time": time}
            for time in commit_times
        ),
    )
    servers = table(
        "servers", {"server": "a", "databases": [{"database_id": 1, "name": "shop"}]}
    )
    status = availability.db_replica_status(polls, servers)
    assert set(rows(status, "replica_role", "is_local_desc")) == {
        ("DISCONNECTED", "REMOTE")
    }
    assert values(availability.db_replica_metrics(status), "value") == [-1, 2, 4]


def make_agent_catalog(category, *job_ids):
    jobs = [{"job_id": job, "name": job, "category_id": 1} for job in job_ids]
    categories = [{"category_id": 1, "name": category}]
    return table("servers", {"server": "a", "jobs": jobs, "job_categories": categories})
