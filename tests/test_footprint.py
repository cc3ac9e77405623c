"""Storage, per-task and driver resource usage of jobs. All test data is synthetic."""

import gzip
import json
import random
import re
import uuid
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence, when
from fleetgauge.jobs.export import export_series
from fleetgauge.jobs.ingest import CounterIngest, PollIngest
from fleetgauge.jobs.scheduler import JobLogOutbox
from fleetgauge.operators.availability import db_replica_status, replica_status
from fleetgauge.operators.catalog import with_database_name
from fleetgauge.operators.counters import sample_points, watched_averages
from fleetgauge.operators.file_io import file_activity
from fleetgauge.operators.joins import BROADCAST_ROW_LIMIT, join_dimension
from fleetgauge.operators.replication import subscription_backlog
from fleetgauge.operators.scheduler import get_job_runs
from fleetgauge.runtime import temporary_setting
from fleetgauge.sinks.outbox import RetryPolicy, _send_with_retries
from fleetgauge.sinks.restatement import PointTable, RestatedPoints
from tests.build import (
    make_arrow_table,
    at,
    make_poll,
    rows,
    sample,
    write_tables,
    table,
    values,
)


def test_ingest_writes_one_day_of_a_series_to_a_single_file(out, tmp_path):
    samples = [sample(at(seconds=second), 1.0) for second in range(50)]
    (tmp_path / "exports").mkdir()
    pq.write_table(
        make_arrow_table("counter_samples", samples + samples[:5]),
        tmp_path / "exports/samples.parquet",
    )
    with temporary_setting(
        out.spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        CounterIngest(out).run(str(tmp_path / "exports"))
    assert len(CounterIngest(out).samples.read().inputFiles()) == 1
    assert rows(CounterIngest(out).report(), "outcome", "row_count") == [
        ("repeat", 5),
        ("stored", 50),
    ]


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def ingest_resent_polls(out, export_dir):
    """Ingest one unique poll and three copies of another from two folders, and return the written DataFrame."""
    unique, resent = (
        json.dumps(make_poll(at().isoformat(), server, requests=requests))
        for server, requests in (("a", []), ("b", [{"session_id": 51}]))
    )
    for day, lines in (
        ("2024-03-28", [resent, unique, resent]),
        ("2024-03-29", [resent]),
    ):
        (export_dir / "session_polls" / day).mkdir(parents=True)
        (export_dir / "session_polls" / day / "polls.json").write_text("\n".join(lines))
    ingest = PollIngest(out)
    poll_table = ingest.tables["session_polls"]
    with patch.object(poll_table, "write", wraps=poll_table.write) as write_spy:
        ingest.run(str(export_dir))
    assert rows(poll_table.read(), "server", "requests.session_id") == [
        ("a", []),
        ("b", [51]),
    ]
    assert rows(ingest.report(), "lines", "repeats", "polls") == [(1, 1, 0), (3, 1, 2)]
    return write_spy.call_args.args[0]


def test_ingest_writes_polls_without_sort_or_shuffle(out, tmp_path, plan_of):
    assert not re.search(
        r"Sort|\bExchange", plan_of(ingest_resent_polls(out, tmp_path / "exports"))
    )


def test_ingest_uses_sort_merge_join_when_duplicates_exceed_broadcast_limit(
    out, tmp_path, plan_of, monkeypatch
):
    monkeypatch.setattr("fleetgauge.operators.joins.BROADCAST_ROW_LIMIT", 0)
    assert "SortMergeJoin" in plan_of(ingest_resent_polls(out, tmp_path / "exports"))


def make_agent_tables(folder, category, activity):
    """Return a duplicated replication poll and a catalog with jobs "j" and "k" in the given category."""
    jobs = [{"job_id": job, "name": job, "category_id": 1} for job in "jk"]
    server = {
        "server": "a",
        "jobs": jobs,
        "job_categories": [{"category_id": 1, "name": category}],
    }
    source = write_tables(
        folder,
        servers=[server],
        replication_polls=[make_poll(job_activity=activity)] * 2,
    )
    return source["replication_polls"], source["servers"]


def test_dimension_is_broadcast_even_when_fact_size_estimate_is_smaller(spark, plan_of):
    exploded = spark.range(1).select(
        explode(sequence("id", col("id") + 9_999)).alias("id")
    )
    assert "BuildRight" in plan_of(join_dimension(exploded, spark.range(100), ["id"]))


def test_file_activity_does_not_broadcast(tmp_path, plan_of):
    assert "Broadcast" not in plan_of(
        file_activity(write_tables(tmp_path, io_polls=[make_poll()])["io_polls"])
    )


def test_job_log_receipts_use_small_row_groups_only_for_large_bodies(out):
    def get_row_group_sizes(body):
        receipts = JobLogOutbox(out)._outbox.receipts
        load_id = receipts.write(
            out.spark.range(3_000, numPartitions=1).select("id", body.alias("body"))
        )
        (file,) = Path(receipts.folder.path).glob(f"load={load_id}/part-*")
        return [
            group["num_rows"]
            for group in pq.read_metadata(file).to_dict()["row_groups"]
        ]

    large_body = expr(
        "array_join(transform(sequence(1, 1000), n -> md5(concat(id, '/', n))), '')"
    )
    assert get_row_group_sizes(lit(None).cast("string")) == [3_000]
    before_outage, *during_outage = get_row_group_sizes(
        when(col("id") >= 2_000, large_body)
    )
    assert before_outage <= 2_200 and max(during_outage) <= 200


def test_received_documents_are_shuffled_only_when_duplicates_exist(out, plan_of):
    with out.transport.connect() as send:
        send("a", "first")
        send("b", "second")
    assert "Exchange" not in plan_of(out.transport.received(out.spark))

    with out.transport.connect() as send:
        send("b", "second")
        send("c", "third")
        send("c", "third")
    assert rows(out.transport.received(out.spark)) == [
        ("a", "first"),
        ("b", "second"),
        ("c", "third"),
    ]


def test_rejected_document_is_parsed_once_across_repeated_splits():
    series = [{"host": f"hôte {i}", "points": [[i, 0.5]]} for i in range(16)]
    document = {"document_id": "d", "body": json.dumps({"series": series})}
    accepted = []

    def send(_, body):
        if "[[5," in body:
            return 400
        accepted.append(body)
        return 202

    with patch("json.loads", wraps=json.loads) as loads_spy:
        receipts = list(
            _send_with_retries(send, document, pa.array(range(16)), RetryPolicy())
        )
    assert loads_spy.call_count == 1
    assert [
        receipt["entries"] for receipt in receipts if receipt["outcome"] == "dead"
    ] == [[5]]
    assert [
        entry for body in accepted for entry in json.loads(body)["series"]
    ] == series[:5] + series[6:]


def test_export_writes_gzipped_json_with_high_compression_ratio(tmp_path):
    samples = table(
        "counter_samples",
        *(sample(at(seconds=second), second) for second in range(1_000)),
    )
    export_series(sample_points(samples).coalesce(1), str(tmp_path))
    (file,) = tmp_path.glob("load=0/part-*")
    text = gzip.decompress(file.read_bytes())
    assert [len(json.loads(line)["series"]) for line in text.splitlines()] == [500, 500]
    assert file.stat().st_size * 10 < len(text)


def test_health_monitors_broadcast_only_the_catalog(tmp_path, plan_of):
    source = write_tables(
        tmp_path,
        replication_polls=[make_poll()],
        replica_polls=[make_poll()],
        servers=[{"server": "a"}],
    )
    assert "Broadcast" not in plan_of(subscription_backlog(source["replication_polls"]))
    assert "Broadcast" not in plan_of(replica_status(source["replica_polls"]))
    assert (
        plan_of(db_replica_status(source["replica_polls"], source["servers"])).count(
            "BroadcastExchange"
        )
        == 1
    )


@pytest.fixture
def bulky_source(spark, tmp_path):
    """Yield 20 MB of samples padded with random data, with the session set to default to a single task."""
    rng = random.Random(1)
    samples = [
        sample(at(), 1.0, instance_name=rng.randbytes(5_000).hex())
        for _ in range(2_000)
    ]
    source = write_tables(tmp_path / "bulky")
    pq.write_table(
        make_arrow_table("counter_samples", samples),
        source.path("counter_samples"),
        100,
        compression="none",
    )
    with (
        temporary_setting(spark, "spark.sql.files.minPartitionNum", "1"),
        temporary_setting(spark, "spark.sql.shuffle.partitions", "1"),
    ):
        yield source


def max_tasks_per_stage(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def test_large_sample_file_is_averaged_by_multiple_tasks(spark, bulky_source):
    averages = watched_averages(bulky_source["counter_samples"], ["*"])
    assert max_tasks_per_stage(spark, averages.count) == 3
    assert values(averages, "samples") == [1] * 2_000


@pytest.mark.parametrize(
    ("one_split", "partitions"),
    [(True, 200), (False, 1)],
    ids=["large split", "few partitions"],
)
def test_averaging_parallelism_scales_with_sample_count(
    spark, monkeypatch, plan_of, one_split, partitions
):
    num_tasks = 2 * max(spark.sparkContext.defaultParallelism, 4)
    edge_cases = [
        sample(at(), None),
        sample(at(), float("nan")),
        sample(None, 1.0),
        sample(at(), 1.0, instance_name="MSDB"),
    ]
    edge_cases += [
        sample(at(), 3.0, server=None),
        sample(at(days=-30_000, seconds=59), 5.0),
    ]
    duplicates = [sample(at(), 2.0, server="b")] * 34
    regular = [
        sample(at(seconds=15 * step), step) for step in range(20 * num_tasks - 40)
    ]
    samples = table("counter_samples", *edge_cases, *duplicates, *regular).repartition(
        1 if one_split else num_tasks
    )
    expected = rows(watched_averages(samples, ["*"]))
    assert [row[-2:] for row in (*expected[:3], expected[-1])] == [
        (3.0, 1),
        (5.0, 1),
        (1.5, 4),
        (2.0, 34),
    ]

    monkeypatch.setattr(
        "fleetgauge.operators.counters.AVERAGED_PER_TASK", 40, raising=False
    )
    with (
        temporary_setting(spark, "spark.sql.shuffle.partitions", str(partitions)),
        temporary_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"),
    ):
        averages = watched_averages(samples, ["*"])
        _, shuffle, upstream_plan = re.split(
            r"(Exchange .*)", plan_of(averages), maxsplit=1
        )
        assert f", {num_tasks})" in shuffle and "Aggregate" not in upstream_plan
        assert rows(averages) == expected


def test_corrections_are_applied_without_broadcast(out, plan_of):
    def publish(value):
        points = sample_points(
            table("counter_samples", sample(at(), value), sample(at(seconds=1), 5.0))
        )
        restated = RestatedPoints(points, lambda stored: stored, points.select("ts"))
        out.points.restate([restated], out.history("corrections", "ts"))

    publish(1.0)
    with patch.object(
        PointTable, "write", autospec=True, side_effect=PointTable.write
    ) as write_spy:
        publish(2.0)
    assert "Broadcast" not in plan_of(write_spy.call_args.args[1])
    assert values(out.points.read(), "value") == [2.0, 5.0]
