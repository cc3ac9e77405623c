"""At-least-once delivery: batch stored points into documents, send them from executors and record receipts."""

import time
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from http import HTTPStatus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline
from pyspark.sql.pandas.types import to_arrow_schema

from fleetgauge.sinks.series import (
    FILE_ORIGIN_EXPRS,
    build_body,
    series_payloads,
    split_body,
)
from fleetgauge.sinks.tables import HistoryTable, Table, Transform
from fleetgauge.sinks.transports import SendFn, Transport

SUCCESS_STATUS_CODES = range(200, 300)

# Limit rows per row group: after an outage every receipt has a body, and readers may decode a whole group at once.
_ROW_GROUP_ROW_LIMIT_OPTIONS = {"parquet.block.row.count.limit": 200}
# Each row group costs several seeks to read, so limit groups by size instead when there is one receipt per point.
_ROW_GROUP_SIZE_LIMIT_OPTIONS = {
    "parquet.block.size": 2 << 20,
    "parquet.page.size.row.check.max": 100,
}


@dataclass(frozen=True)
class RetryPolicy:
    """Handling of throttling and permanent failures. Other failures are retried on the next flush.

    A throttled document is retried up to ``retries`` times, with a ``backoff`` that doubles each time. A
    document with a ``permanent`` status is bisected to isolate the failing series, which are dead-lettered.
    """

    backoff: timedelta = timedelta(seconds=1)
    retries: int = 5
    permanent: Collection[int] = (
        HTTPStatus.BAD_REQUEST,
        HTTPStatus.REQUEST_ENTITY_TOO_LARGE,
    )


def has_outcome(*outcomes: str) -> Column:
    return col("outcome").isin(*outcomes)


def deliver_series(
    documents_df: DataFrame, transport: Transport, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Send documents and return one receipt per attempt: the document's columns, ``status`` and ``outcome``.

    The outcome is ``accepted``, ``throttled`` (then retried), ``split`` (then resent in halves), ``pending`` or
    ``dead``. Only the last two retain ``body`` and ``entries``. Sending is a side effect of evaluating the
    result, so write it once and read back the stored receipts.
    """
    schema = (
        documents_df.schema.toNullable()
        .add("status", "integer")
        .add("outcome", "string")
    )
    send = partial(
        _send_batches,
        transport=transport,
        policy=policy,
        schema=to_arrow_schema(schema),
    )
    return documents_df.mapInArrow(send, schema)


def _send_batches(
    batches: Iterator[pa.RecordBatch],
    transport: Transport,
    policy: RetryPolicy,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    with transport.connect() as send:
        for batch in batches:
            # Leave entries in Arrow, since only the few failed documents need them converted.
            document_columns = [
                name for name in batch.schema.names if name != "entries"
            ]
            receipts = []
            for row_index, document in enumerate(
                batch.select(document_columns).to_pylist()
            ):
                entries = (
                    batch["entries"][row_index].values
                    if "entries" in schema.names
                    else pa.nulls(0)
                )
                receipts += _send_with_retries(send, document, entries, policy)
            yield pa.RecordBatch.from_pylist(receipts, schema)


def _send_with_retries(
    send: SendFn,
    document: dict,
    entries: pa.Array,
    policy: RetryPolicy,
    series: Sequence[str] = (),
) -> Iterator[dict]:
    """Send a document and yield one receipt per attempt. Recursive calls pass ``series`` to avoid reparsing."""

    def build_receipt(outcome: str) -> dict:
        retain_payload = outcome in ("pending", "dead")
        payload_fields = (
            {"entries": entries.to_pylist()} if retain_payload else {"body": None}
        )
        return {**document, **payload_fields, "status": status, "outcome": outcome}

    status = send(document["document_id"], document["body"])
    for retry in range(policy.retries):
        if status != HTTPStatus.TOO_MANY_REQUESTS:
            break
        yield build_receipt("throttled")
        time.sleep(policy.backoff.total_seconds() * 2**retry)
        status = send(document["document_id"], document["body"])

    if status not in policy.permanent:
        yield build_receipt("accepted" if status in SUCCESS_STATUS_CODES else "pending")
    elif len(series := series or split_body(document["body"])) == 1:
        yield build_receipt("dead")
    else:
        yield build_receipt("split")
        for part_index, half in enumerate(
            (slice(len(series) // 2), slice(len(series) // 2, None))
        ):
            body = build_body(series[half])
            part = {
                **document,
                "document_id": f"{document['document_id']}.{part_index}",
                "body": body,
            }
            yield from _send_with_retries(
                send, part, entries[half], policy, series[half]
            )


class Outbox:
    """Delivers a table of points as documents and records a receipt for every attempt.

    Documents are much larger than their points, so they are built at send time. Their IDs are derived
    from the points' storage location, so a retried task or restarted run resends the same documents.
    Every flush sends everything pending, so only the latest receipts and the loads written since then
    need to be read, regardless of history size. Permanently rejected points go to ``dead_letters``,
    one per row, and are not retried. Set ``single_series`` if each point is sent as a separate
    document.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        policy: RetryPolicy = RetryPolicy(),
        single_series: bool = False,
    ):
        row_group_options = (
            _ROW_GROUP_SIZE_LIMIT_OPTIONS
            if single_series
            else _ROW_GROUP_ROW_LIMIT_OPTIONS
        )
        self.receipts = HistoryTable(
            spark, f"{path}/receipts", write_options=row_group_options
        )
        self.dead_letters = HistoryTable(spark, f"{path}/dead_letters")
        self.policy = policy

    def offered_through(self) -> int:
        """Return the high-water mark: the latest load of points processed by a flush, or -1."""
        return self.receipts.note("offered_through", -1)

    def pending(
        self,
        points_table: Table,
        transform: Transform | None = None,
        pack: Transform = series_payloads,
    ) -> DataFrame | None:
        """Return the documents that are neither accepted nor dead-lettered, or None if there is nothing to send.

        ``transform`` may change the points' columns before ``pack`` builds documents, but must not shuffle rows.
        """
        retry_df = (
            self.refused().drop("status", "outcome") if self.receipts.exists() else None
        )
        if points_table.newest_load() <= self.offered_through():
            return None if retry_df is None or retry_df.isEmpty() else retry_df
        unsent_df = self._unoffered(points_table)
        new_documents_df = pack(transform(unsent_df) if transform else unsent_df)
        return (
            new_documents_df
            if retry_df is None
            else retry_df.unionByName(new_documents_df)
        )

    def flush(
        self,
        points_table: Table,
        transport: Transport,
        transform: Transform | None = None,
        pack: Transform = series_payloads,
    ) -> None:
        """Send all pending documents and store their receipts."""
        self._file_dead_letters()
        pending_df = self.pending(points_table, transform, pack)
        if pending_df is not None:
            receipts_df = deliver_series(pending_df, transport, self.policy)
            self.receipts.write(receipts_df, offered_through=points_table.newest_load())
            self._file_dead_letters()

    def refused(self) -> DataFrame:
        """Return the receipts of documents that the next flush will retry."""
        return self._newest_receipts().where(has_outcome("pending"))

    def compact(self) -> None:
        """Compact the receipts and drop those with a body, unless a document is still awaiting a retry."""
        self._file_dead_letters()
        if self.refused().isEmpty():
            self.receipts.compact(
                lambda receipts_df: receipts_df.where(~has_outcome("pending", "dead"))
            )

    def unacknowledged_entries(
        self, points_table: Table, transform: Transform
    ) -> DataFrame:
        """Return ledger entries with a point the service has not accepted. ``transform`` must supply ``entry``."""
        entries_df = (
            transform(self._unoffered(points_table))
            .dropna(subset="entry")
            .select("entry.*")
        )
        if self.receipts.exists():
            failed_df = self._newest_receipts().where(has_outcome("pending", "dead"))
            entries_df = entries_df.union(failed_df.select(inline("entries")))
        if self.dead_letters.exists():
            entries_df = entries_df.union(
                self.dead_letters.read().select(inline("entries"))
            )
        return entries_df

    def _unoffered(self, points_table: Table) -> DataFrame:
        """Return unsent points, using ``revision`` (if present) to skip rows that were rewritten unchanged."""
        last_flushed_load = self.offered_through()
        df = points_table.read(after=last_flushed_load).selectExpr(
            "*", *FILE_ORIGIN_EXPRS
        )
        return (
            df.where(col("revision") > last_flushed_load)
            if "revision" in df.columns
            else df
        )

    def _newest_receipts(self) -> DataFrame:
        return self.receipts.read_loads(self.receipts.loads()[-1:])

    def _file_dead_letters(self) -> None:
        """Write the latest flush's dead letters. Also runs before a flush, in case the last one was interrupted."""
        receipts_load = self.receipts.newest_load()
        if receipts_load > self.dead_letters.last_batch():
            dead_letters_df = (
                self._newest_receipts().where(has_outcome("dead")).drop("outcome")
            )
            if not dead_letters_df.isEmpty():
                self.dead_letters.write(dead_letters_df, batch=receipts_load)
