"""The per-job folder that stores a job's results, state and outbox."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.columns import ColumnOrName
from fleetgauge.operators.extents import Extent
from fleetgauge.runtime import new_scratch_path
from fleetgauge.sinks.outbox import Outbox, RetryPolicy
from fleetgauge.sinks.restatement import PointTable
from fleetgauge.sinks.tables import (
    DailyTable,
    HistoryTable,
    SnapshotTable,
    Table,
    Transform,
)
from fleetgauge.sinks.transports import FolderTransport, Transport

RESULTS = "results"
POLL_POINTS = ("server", "ts")


@dataclass(frozen=True)
class Workspace:
    """Provide access to a job's tables and outbox under ``root``.

    Without a ``transport``, points are only stored; a later run with a transport delivers them.
    """

    spark: SparkSession
    root: str
    transport: Transport | None = None
    policy: RetryPolicy = RetryPolicy()

    @classmethod
    def scratch(
        cls, spark: SparkSession, label: str, deliver: bool = True
    ) -> "Workspace":
        """Create a workspace in the shared scratch folder. With ``deliver``, points are sent to a subfolder."""
        root = new_scratch_path(spark, label)
        return cls(
            spark,
            root,
            FolderTransport(spark, f"{root}/delivered") if deliver else None,
        )

    def __truediv__(self, name: str) -> "Workspace":
        return replace(self, root=self.path(name))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def history(self, name: str, time_col: str | None = None) -> HistoryTable:
        return HistoryTable(self.spark, self.path(name), time_col)

    def snapshot(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(name))

    def daily(
        self, name: str, time_col: str, partition_by: Sequence[str] = ()
    ) -> DailyTable:
        return DailyTable(self.spark, self.path(name), time_col, partition_by)

    @property
    def results(self) -> HistoryTable:
        """The job's main output table. Most jobs append points to it, but it can read any job's output."""
        return self.history(RESULTS, "ts")

    @property
    def points(self) -> PointTable:
        """The results table for a job that restates its points when late data arrives."""
        return PointTable(self.spark, self.path(RESULTS), "ts")

    @property
    def outbox(self) -> Outbox:
        return Outbox(self.spark, self.path("outbox"), self.policy)

    def append_history(
        self, name: str, rows: DataFrame, extent: Extent | None = None
    ) -> HistoryTable:
        """Append ``to_history_rows`` output to the table ``name``, skipping the polls it already contains."""
        server_col, time_col = rows.columns[:2]
        table = self.history(name, time_col)
        table.append_new(rows, [server_col, time_col], extent)
        return table

    def deliver(self, points: Table, transform: Transform | None = None) -> None:
        """Send the stored points that have not been acknowledged, applying ``transform`` first if given."""
        if self.transport:
            self.outbox.flush(points, self.transport, transform)

    def emit(
        self,
        points: DataFrame,
        keys: Sequence[ColumnOrName] = POLL_POINTS,
        extent: Extent | None = None,
        transform: Transform | None = None,
    ) -> None:
        """Append the points whose ``keys`` are not yet in the results, then deliver all pending points."""
        self.results.append_new(points, keys, extent)
        self.deliver(self.results, transform)
