"""Tests for series documents, transports and the outbox."""

import gzip
import http.client
import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from fleetgauge.jobs.export import export_series, read_export
from fleetgauge.operators.counters import sample_points
from fleetgauge.runtime import temporary_setting
from fleetgauge.sinks.outbox import Outbox, RetryPolicy, deliver_series
from fleetgauge.sinks.series import parse_series, series_payloads
from fleetgauge.sinks.transports import NO_RESPONSE, HttpTransport
from tests.build import at, rows, sample, table, count_values, values
from tests.services import (
    FailOnceTransport,
    ThrottlingTransport,
    read_delivered_series,
    with_rejecting_transport,
)


def points(*metric_values, **fields):
    samples = (sample(at(seconds=0.9), value, **fields) for value in metric_values)
    return sample_points(table("counter_samples", *samples))


def test_document_matches_expected_json_and_omits_non_finite_values():
    path = 'a\\"é,\t😀\\x'
    (body,) = values(
        series_payloads(points(1.5, None, float("nan"), float("inf"), path=path)),
        "body",
    )
    assert '"points":[[1711584000,1.5]]' in body
    series = {"metric": "sqlserver.x", "points": [[1711584000, 1.5]], "host": "a"}
    assert json.loads(body) == {"series": [{**series, "tags": [f"path:{path}"]}]}


def test_documents_respect_batch_size_and_duplicates_get_unique_ids():
    documents = series_payloads(points(*[1.0] * 7).coalesce(1), batch_size=3).collect()
    assert [len(json.loads(row.body)["series"]) for row in documents] == [3, 3, 1]
    assert len({row.document_id for row in documents}) == 3


def test_oversized_series_gets_separate_document():
    samples = [
        sample(at(), 1.0, path="x" * length) for length in (1, 1, 900, 1, 100, 100, 100)
    ]
    documents_df = series_payloads(
        sample_points(table("counter_samples", *samples).coalesce(1)), max_bytes=700
    )
    bodies = [row.body for row in documents_df.collect()]
    assert [len(json.loads(body)["series"]) for body in bodies] == [2, 1, 3, 1]
    assert [len(body) > 700 for body in bodies] == [False, True, False, False]


def test_export_overwrites_previous_output(spark, tmp_path):
    export_series(points(1.0, 2.0), str(tmp_path))
    export_series(points(3.0), str(tmp_path))
    assert values(read_export(spark, str(tmp_path)), "value") == [3.0]


def test_only_rejected_documents_are_retried(out):
    with_rejecting_transport(out, '"host":"b"').emit(points(1.0))
    with_rejecting_transport(out, '"host":"b"').emit(points(2.0, server="b"))
    with_rejecting_transport(out, '"host":"b"').emit(points(3.0, server="c"))
    assert values(read_delivered_series(out), "host") == ["a", "c"]

    out.deliver(out.results)
    assert values(read_delivered_series(out), "host") == ["a", "b", "c"]
    assert count_values(out.outbox.receipts.read(), "status") == {202: 3, 503: 2}
    assert out.outbox.pending(out.results) is None


@pytest.mark.parametrize("status", [400, 413])
def test_only_invalid_points_are_dead_lettered_and_none_are_retried(out, status):
    mixed_df = (
        points(1.0, 2.0)
        .union(points(3.0, path="bad"))
        .union(points(4.0, 5.0))
        .coalesce(1)
    )
    for _ in range(2):
        with_rejecting_transport(out, "bad", status).emit(mixed_df)
    assert values(read_delivered_series(out), "value") == [1, 2, 4, 5]
    dead_letters_df = out.outbox.dead_letters.read()
    assert (
        values(parse_series(dead_letters_df), "value"),
        values(dead_letters_df, "status"),
    ) == ([3], [status])
    assert count_values(out.outbox.receipts.read(), "outcome") == {
        "split": 2,
        "accepted": 2,
        "dead": 1,
    }


def test_dead_letters_are_written_once_after_interrupted_run(out, monkeypatch):
    with monkeypatch.context() as patched:
        patched.setattr(Outbox, "_file_dead_letters", lambda _: None)
        with_rejecting_transport(out, status=400).emit(points(1.0))
    for _ in range(2):
        out.deliver(out.results)
    assert out.outbox.dead_letters.read().count() == 1


@pytest.mark.parametrize(("wait_s", "outcome"), [(0.25, "accepted"), (600, "pending")])
def test_throttled_document_is_retried_with_backoff(out, wait_s, outcome):
    policy = RetryPolicy(backoff=timedelta(seconds=0.1), retries=2)
    replace(
        out, transport=ThrottlingTransport(out.transport, wait_s), policy=policy
    ).emit(points(1.0))
    outcome_counts = count_values(out.outbox.receipts.read(), "outcome")
    assert outcome_counts.pop("throttled") in (1, 2) and outcome_counts == {outcome: 1}


def test_points_stored_without_transport_are_delivered_later(out):
    replace(out, transport=None).emit(points(1.0, 1.0))
    assert read_delivered_series(out).isEmpty()
    out.emit(points(1.0, 1.0))
    assert values(read_delivered_series(out), "value") == [1.0, 1.0]


def test_document_resent_by_retried_task_is_deduplicated(spark, out):
    replace(out, transport=FailOnceTransport(out.transport)).emit(points(1.0))
    assert spark.read.text(out.transport.folder).count() == 2
    assert values(out.outbox.receipts.read(), "status") == [202]
    assert values(read_delivered_series(out), "value") == [1.0]


def test_restart_sends_same_documents_regardless_of_arrow_batch_size(spark, out):
    metric_values = [float(value) for value in range(1300)]
    out.results.write(points(*metric_values).repartition(2))
    for outbox_dir, batch_size in (("lost", 10_000), ("kept", 7)):
        with temporary_setting(
            spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_size)
        ):
            Outbox(spark, out.path(outbox_dir)).flush(out.results, out.transport)
    assert (
        spark.read.text(out.transport.folder).count()
        == 2 * out.transport.received(spark).count()
    )
    assert values(read_delivered_series(out), "value") == metric_values


def test_receipts_store_body_only_for_rejected_documents(out):
    with_rejecting_transport(out).emit(points(1.0))
    out.deliver(out.results)
    receipts_df = out.outbox.receipts.read().withColumn("kept", col("body").isNotNull())
    assert rows(receipts_df, "status", "kept") == [(202, False), (503, True)]
    assert len(set(values(receipts_df, "document_id"))) == 1


def test_receipts_are_written_in_small_row_groups(out):
    documents_df = series_payloads(points(*[1.0] * 450).coalesce(1), batch_size=1)
    out.outbox.receipts.write(
        deliver_series(documents_df, with_rejecting_transport(out).transport)
    )
    (parquet_file,) = Path(out.outbox.receipts.folder.path).rglob("*.parquet")
    assert pq.read_metadata(parquet_file).num_row_groups == 3


def test_http_transport_supports_gzip_compression():
    with mock.patch("http.client.HTTPConnection") as connection_class:
        with HttpTransport("http://metrics.invalid", compress=True).connect() as send:
            send("d1", '"é"')
    _, _, content, headers = connection_class.return_value.request.call_args.args
    assert (gzip.decompress(content).decode(), headers["Content-Encoding"]) == (
        '"é"',
        "gzip",
    )


def test_http_transport_posts_and_reports_connection_errors():
    # The URL and API key are dummy values.
    transport = HttpTransport(
        "https://metrics.invalid/series?v=1", {"X-Key": "made-up"}
    )
    with mock.patch("http.client.HTTPSConnection") as connection_class:
        connection = connection_class.return_value
        connection.getresponse.side_effect = [
            mock.Mock(status=202),
            http.client.RemoteDisconnected(),
        ]
        with transport.connect() as send:
            assert [send("d1", "{}"), send("d2", '"é"')] == [202, NO_RESPONSE]

    connection_class.assert_called_once_with("metrics.invalid", timeout=30.0)
    headers = {
        "Content-Type": "application/json",
        "X-Key": "made-up",
        "Idempotency-Key": "d2",
    }
    connection.request.assert_called_with(
        "POST", "/series?v=1", '"é"'.encode(), headers
    )
    assert "made-up" not in repr(transport)


def test_http_transport_fails_fast_after_repeated_timeouts():
    with mock.patch("http.client.HTTPConnection") as connection_class:
        request = connection_class.return_value.request
        request.side_effect = TimeoutError
        with HttpTransport("http://metrics.invalid", patience=2).connect() as send:
            assert {send(str(i), "{}") for i in range(5)} == {NO_RESPONSE}
    assert request.call_count == 2


def test_http_transport_rejects_non_http_urls():
    with pytest.raises(ValueError, match="http"):
        HttpTransport("metrics.invalid/series")
