"""Streaming file sources and micro-batch table writers."""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fleetgauge.files import Location
from fleetgauge.functions.times import format_interval
from fleetgauge.jobs.workspace import Workspace
from fleetgauge.runtime import materialize, create_empty_df
from fleetgauge.sinks.tables import HistoryTable, Transform
from fleetgauge.sources.telemetry import Telemetry, stream_telemetry


@dataclass(frozen=True)
class Feed:
    """A landing directory where files arrive under ``<table>/``, plus the ``static`` tables.

    ``disorder`` is the allowed lateness of a row relative to newer rows from the same server.
    ``batch_files`` limits the files per micro-batch, so a backlog is processed in chunks, oldest first.
    """

    static: Telemetry
    landing: str
    fmt: str = "parquet"
    disorder: timedelta = timedelta(minutes=1)
    batch_files: int | None = None

    def __getitem__(self, table: str) -> DataFrame:
        options = (
            {"maxFilesPerTrigger": str(self.batch_files)} if self.batch_files else {}
        )
        return stream_telemetry(
            self.static.spark, table, self.folder(table).path, self.fmt, **options
        )

    def folder(self, name: str) -> Location:
        folder = Location(self.static.spark, f"{self.landing}/{name}")
        folder.create_folder()
        return folder

    def ticks(self) -> DataFrame:
        """Return a stream of the heartbeat timestamps written by ``advance_clock``."""
        return self.static.spark.readStream.schema("at timestamp").json(
            self.folder("clock").path
        )

    def advance_clock(self, now: datetime) -> None:
        """Write a heartbeat at ``now`` to close the windows that an idle feed would leave open."""
        heartbeat_file = self.folder("clock") / f"{uuid.uuid4().hex}.json"
        heartbeat_file.write_text(json.dumps({"at": now.isoformat()}))


StreamJob = Callable[[Feed, Workspace], Sequence[DataStreamWriter]]


def foreach_batch_writer(
    stream_df: DataFrame,
    workspace: Workspace,
    batch_fn: Callable[[DataFrame, int], object],
    *,
    condense: Transform | None = None,
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch and its ID to ``batch_fn``, checkpointing in ``workspace``.

    The batch is materialized, after ``condense`` if given, so ``batch_fn`` can reuse it without recomputation.
    Spark can replay the last batch on restart, so ``batch_fn`` must be idempotent. Empty batches are skipped,
    except for batch 0, which creates the tables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams run without adaptive query execution (AQE). A union uses the session of its
        # left side, which restores AQE skew join handling for the batch.
        batch_df = create_empty_df(workspace.spark, batch_df.schema).union(batch_df)
        materialized_df = materialize(condense(batch_df) if condense else batch_df)
        if batch_id == 0 or not materialized_df.isEmpty():
            batch_fn(materialized_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", workspace.path("checkpoint")
    )


def append_batch_writer(
    stream_df: DataFrame, workspace: Workspace, table: HistoryTable
) -> DataStreamWriter:
    """Return a writer that appends each micro-batch directly to ``table`` as one load."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_batch() == batch_id:
            # A replayed batch is not written again, but it must be evaluated for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        table.write(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(append_batch).option(
        "checkpointLocation", workspace.path("checkpoint")
    )


def run_streams(
    writers: Sequence[DataStreamWriter], interval: timedelta | None = None
) -> None:
    """Trigger the streams every ``interval`` until one fails; if unset, process the available data and stop."""
    trigger = (
        {"processingTime": format_interval(interval)}
        if interval
        else {"availableNow": True}
    )
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(**trigger).start())
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
