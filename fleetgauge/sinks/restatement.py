"""Restatement of stored points affected by late-arriving data."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from fleetgauge.operators.extents import Extent
from fleetgauge.runtime import materialize
from fleetgauge.sinks.tables import HistoryTable, Transform

POINT_KEYS = ["server", "ts", "metric", "tags"]


@dataclass(frozen=True)
class RestatedPoints:
    """Recomputed ``points`` for a set of snapshots or hours, unique on ``POINT_KEYS``.

    ``replaces`` filters stored points to the same snapshots or hours. ``times`` has a single column
    that spans the timestamps those points can have.
    """

    points: DataFrame
    replaces: Transform
    times: DataFrame


class PointTable(HistoryTable):
    """Points partitioned by day. ``revision`` is the load that last changed a point, so only changes are resent."""

    def write(self, df: DataFrame, batch: int | None = None, **options: Any) -> int:
        return super().write(
            df if "revision" in df.columns else self._revised(df), batch, **options
        )

    def restate(
        self, parts: Sequence[RestatedPoints], corrections: HistoryTable | None = None
    ) -> None:
        """Insert, update and delete points in one write. Only days with updates or deletes are rewritten.

        If ``corrections`` is given and this table already exists, the changes are first appended there, as the
        ``POINT_KEYS`` columns, the ``change`` type, and ``old`` and ``new`` structs of the non-key columns.
        """
        points_df = reduce(DataFrame.unionByName, (part.points for part in parts))
        if not self.exists():
            if corrections and not corrections.exists():
                corrections.write(_diff_points(points_df.limit(0), points_df.limit(0)))
            self.write(
                points_df,
                corrected_through=corrections.newest_load() if corrections else -1,
            )
            return

        extent = Extent(
            reduce(DataFrame.union, (part.times.toDF("ts") for part in parts)), "ts"
        )
        if corrections:
            self._catch_up(corrections)
        existing_df = self.overlapping(extent)
        if existing_df is None and not corrections:
            self.write(points_df)
            return

        replaced_dfs = (
            part.replaces(points_df.limit(0) if existing_df is None else existing_df)
            for part in parts
        )
        changes_df = materialize(
            _diff_points(reduce(DataFrame.unionByName, replaced_dfs), points_df)
        )
        if changes_df.isEmpty():
            return
        if corrections:
            corrections.write(changes_df)
            self._catch_up(corrections)
        else:
            self._apply(changes_df)

    def _revised(self, points_df: DataFrame) -> DataFrame:
        return points_df.withColumn("revision", lit(self.newest_load() + 1))

    def _catch_up(self, corrections: HistoryTable) -> None:
        """Apply pending corrections, including any recorded by an interrupted run."""
        applied_load = self.note("corrected_through", -1)
        latest_load = corrections.newest_load()
        if applied_load < latest_load:
            self._apply(
                corrections.read(after=applied_load), corrected_through=latest_load
            )

    def _apply(self, changes_df: DataFrame, **metadata: int) -> None:
        days = Extent(changes_df.dropna(subset="old"), "ts").days
        existing_df = self.read(days)
        upserts_df = self._revised(
            changes_df.dropna(subset="new").select(*POINT_KEYS, "new.*")
        )
        # Use a sort-merge join: changes grow with the fleet and are far larger in memory than compressed on disk.
        merged_df = existing_df.join(
            changes_df.hint("merge"), POINT_KEYS, "left_anti"
        ).unionByName(upserts_df)
        self.write(merged_df.select(existing_df.columns), replacing=days, **metadata)


def _diff_points(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return added, changed and withdrawn points, ignoring differences in ``static_tags``."""
    value_columns = [name for name in new_df.columns if name not in POINT_KEYS]
    joined_df = old_df.select(*POINT_KEYS, struct(value_columns).alias("old")).join(
        new_df.select(*POINT_KEYS, struct(value_columns).alias("new")),
        POINT_KEYS,
        "full",
    )
    before, after = (col(side).dropFields("static_tags") for side in ("old", "new"))
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "withdrawn")
        .otherwise("changed")
    )
    return joined_df.filter(~before.eqNullSafe(after)).select(
        *POINT_KEYS, change_type.alias("change"), "old", "new"
    )
