"""Parquet tables with atomic writes.

Every write is a numbered *load*. Spark writes it to a hidden staging directory, which is then renamed
to ``<table>/load=<n>``. Nothing is overwritten or deleted, so readers of older loads are unaffected.
The three table types differ only in what a load supersedes. Each load records this in its manifest,
so ``Table(spark, path).read()`` can read any of them. Like a streaming checkpoint, a table requires
atomic directory renames and a single writer at a time.
"""

import json
import uuid
from bisect import bisect_right
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime, timedelta
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, struct, to_date, zeroifnull
from pyspark.sql.types import StructType

from fleetgauge.files import Location
from fleetgauge.functions.columns import ColumnOrName, as_column
from fleetgauge.operators.extents import Extent

Transform = Callable[[DataFrame], DataFrame]
OverwriteScope = Literal["nothing", "its days", "everything"]

# Points compress so well that a typical-sized file would contain far too many rows for one downstream task.
MAX_ROWS_PER_FILE = 2_000_000

# Write options for text formats. Telemetry is repetitive enough that the fastest compression level is sufficient.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_MANIFEST_FILE = "_load.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class _Manifest:
    """Table metadata stored with each load. ``days`` maps each day to its first and last active load."""

    format: str = "parquet"
    time: str | None = None
    partition_by: list[str] = field(default_factory=list)
    schema: dict | None = None
    written_at: float = 0
    batch: int = -1
    first_load: int = 0
    days: dict[str, list[int]] = field(default_factory=dict)
    replaced_days: dict[str, int] = field(default_factory=dict)
    compactions: list[int] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)

    def add(
        self,
        load: int,
        days: Sequence[str],
        supersedes: OverwriteScope,
        replacing: Collection[date],
    ) -> None:
        if supersedes == "everything":
            self.first_load, self.days = load, {}
        for day in [*map(str, replacing), *(days if supersedes == "its days" else ())]:
            if self.days.pop(day, None):
                self.replaced_days[day] = load
        for day in days:
            first, _ = self.days.get(day, (load, load))
            self.days[day] = [first, load]


class Table:
    """A directory of loads, partitioned by the UTC ``day`` of the ``time`` column if one is given."""

    supersedes: OverwriteScope = "nothing"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time: str | None = None,
        partition_by: Sequence[str] = (),
        fmt: str = "parquet",
        write_options: Mapping[str, int | str] | None = None,
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.time = time
        self.partition_by = ["day", *partition_by] if time else list(partition_by)
        self.fmt = fmt
        self.write_options = {
            "maxRecordsPerFile": MAX_ROWS_PER_FILE,
            **(write_options or {}),
        }

    def loads(self) -> list[int]:
        return sorted(
            int(name.removeprefix("load=")) for name in self.folder.children("load=")
        )

    def exists(self) -> bool:
        return bool(self.loads())

    def newest_load(self) -> int:
        return max(self.loads(), default=-1)

    def last_batch(self) -> int:
        """Return the latest committed ``batch`` ID, or -1 if there is none."""
        return self._manifest(self.loads()).batch

    def days(self) -> list[date]:
        days = self._manifest(self.loads()).days
        return sorted(date.fromisoformat(day) for day in days if day != _NULL_PARTITION)

    def note(self, key: str, default: Any = None) -> Any:
        """Return the latest metadata value committed under ``key``."""
        return self._manifest(self.loads()).notes.get(key, default)

    def read(self, days: Collection[date] | None = None, after: int = -1) -> DataFrame:
        """Read the current rows, optionally limited to the given ``days`` or to loads newer than ``after``.

        Irrelevant loads are pruned before file listing. An incremental read skips a compaction if the reader
        has already consumed all the loads before it.
        """
        all_loads = self.loads()
        manifest = self._manifest(all_loads)
        while after + 1 in manifest.compactions:
            after += 1
        loads = [
            load for load in all_loads if load > after and load >= manifest.first_load
        ]
        if manifest.time:
            requested_days = manifest.days if days is None else set(map(str, days))
            load_ranges = [
                load_range
                for day, load_range in manifest.days.items()
                if day in requested_days
            ]
            loads = [
                load
                for load in loads
                if any(first <= load <= last for first, last in load_ranges)
            ]
        return self._read(manifest, loads, days, manifest.replaced_days)

    def read_if_any(self) -> DataFrame | None:
        return self.read() if self.exists() else None

    def read_loads(
        self, loads: Sequence[int], days: Collection[date] | None = None
    ) -> DataFrame:
        """Read the given loads, including superseded rows."""
        return self._read(self._manifest(self.loads()), loads, days, replaced_days={})

    def overlapping(self, extent: Extent) -> DataFrame | None:
        """Return the current rows within ``extent``, or None if there are none (typical for runs in time order)."""
        existing_days = set(self.days())
        days = existing_days.intersection(extent.days) if existing_days else None
        df = self.read(days).filter(extent.covers(self.time)) if days else None
        return None if df is None or df.isEmpty() else df

    def superseded(self, grace_period: timedelta = timedelta(0)) -> list[str]:
        """List directories the caller can delete without affecting reads started within ``grace_period``."""
        all_loads, paths = self.loads(), []
        cutoff = (datetime.now(UTC) - grace_period).timestamp()
        cutoff_index = bisect_right(
            all_loads, cutoff, key=lambda load: self._manifest([load]).written_at
        )
        manifest = self._manifest(all_loads[:cutoff_index])
        for load in all_loads[:cutoff_index][:-1]:
            load_dir = self.folder / f"load={load}"
            day_dirs = load_dir.children("day=")
            stale_dirs = [
                name
                for name in day_dirs
                if manifest.replaced_days.get(name.removeprefix("day="), 0) > load
            ]
            if load < manifest.first_load or (manifest.time and stale_dirs == day_dirs):
                paths.append(load_dir.path)
            else:
                paths += [f"{load_dir.path}/{name}" for name in stale_dirs]
        return paths

    def write(
        self,
        df: DataFrame,
        batch: int | None = None,
        *,
        append: bool = False,
        replacing: Collection[date] = (),
        **metadata: Any,
    ) -> int:
        """Commit ``df`` and ``metadata`` atomically as one load and return its number.

        With ``append``, the load supersedes only the days in ``replacing``, even if it has no rows for
        them. Writing the latest ``batch`` ID again is a no-op, which makes replays idempotent.
        There is no shuffle, so each task writes a file per day in its partition; see ``rebalance_by_day``.
        """
        all_loads = self.loads()
        manifest = self._manifest(all_loads)
        if batch is not None:
            if batch < manifest.batch:
                raise ValueError(
                    f"{self.folder.path} is past batch {batch}; was a stream's checkpoint lost?"
                )
            if batch == manifest.batch:
                return all_loads[-1]
            manifest.batch = batch
        manifest.notes |= metadata
        load = max(all_loads, default=-1) + 1
        self._commit(
            df, load, manifest, "nothing" if append else self.supersedes, replacing
        )
        return load

    def compact(self, row_filter: Transform | None = None) -> None:
        """Compact data from multiple loads into one, keeping only the rows that pass ``row_filter``.

        If partitioned by day, only affected days are rewritten. Does nothing if there is nothing to merge or drop.
        """
        all_loads = self.loads()
        manifest = self._manifest(all_loads)
        df = self.read()
        dropped_df = df.exceptAll(row_filter(df)) if row_filter else df.limit(0)
        days = set()
        if manifest.time:
            fragmented = (
                day
                for day, (start, end) in manifest.days.items()
                if start < end and day != _NULL_PARTITION
            )
            if not (
                days := {
                    *map(date.fromisoformat, fragmented),
                    *Extent(dropped_df, manifest.time).days,
                }
            ):
                return
            df = rebalance_by_day(self.read(days), manifest.time)
        elif manifest.first_load < all_loads[-1] or not dropped_df.isEmpty():
            df = df.hint("rebalance")
        else:
            return
        manifest.compactions.append(all_loads[-1] + 1)
        supersedes = "nothing" if manifest.time else "everything"
        self._commit(
            row_filter(df) if row_filter else df,
            all_loads[-1] + 1,
            manifest,
            supersedes,
            days,
        )

    def _commit(
        self,
        df: DataFrame,
        load: int,
        manifest: _Manifest,
        supersedes: OverwriteScope,
        replacing: Collection[date],
    ) -> None:
        staging = self.folder / f"_staging-{uuid.uuid4().hex}"
        output_df = (
            df.withColumn("day", to_date(manifest.time)) if manifest.time else df
        )
        writer = output_df.write.format(manifest.format).options(**self.write_options)
        writer.partitionBy(*manifest.partition_by).save(staging.path)

        manifest.schema, manifest.written_at = (
            df.schema.jsonValue(),
            datetime.now(UTC).timestamp(),
        )
        manifest.add(
            load,
            [name.removeprefix("day=") for name in staging.children("day=")],
            supersedes,
            replacing,
        )
        (staging / _MANIFEST_FILE).write_text(json.dumps(asdict(manifest)))
        staging.rename_to(self.folder / f"load={load}")

    def _manifest(self, loads: Sequence[int]) -> _Manifest:
        """Read the manifest of the last load in ``loads``, ignoring any committed since by another writer."""
        if not loads:
            return _Manifest(self.fmt, self.time, self.partition_by)
        return _Manifest(
            **json.loads(
                (self.folder / f"load={loads[-1]}/{_MANIFEST_FILE}").read_text()
            )
        )

    def _read(
        self,
        manifest: _Manifest,
        loads: Sequence[int],
        days: Collection[date] | None,
        replaced_days: dict[str, int],
    ) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        schema = StructType.fromJson(manifest.schema).toNullable()
        columns = schema.fieldNames()
        schema.add("load", "integer")
        if manifest.time and "day" not in columns:
            schema.add("day", "date")
        reader = self.spark.read.format(manifest.format).schema(schema)
        paths = [f"{self.folder.path}/load={load}" for load in loads]
        df = reader.option("basePath", self.folder.path).load(paths)
        # Both filters use only partition columns, so partition pruning skips whole files.
        if days is not None:
            df = df.filter(col("day").isin(list(days)))
        if replaced_days:
            min_load_by_day = from_json(
                lit(json.dumps(replaced_days)), "map<string,int>"
            )
            df = df.filter(
                col("load") >= zeroifnull(min_load_by_day[col("day").cast("string")])
            )
        return df.select(columns)


class HistoryTable(Table):
    """A table whose writes append. Without superseded directories, it is plain partitioned Parquet."""

    def append_new(
        self, df: DataFrame, keys: Sequence[ColumnOrName], extent: Extent | None = None
    ) -> int:
        """Append rows whose ``keys`` are not in the table yet. Reruns are idempotent if the keys are non-null.

        Only the rows' ``extent`` is scanned. Pass the extent of the upstream input to avoid computing ``df``
        twice. Usually there are no existing rows in that range, so the anti join is skipped.
        """
        existing_df = self.overlapping(extent or Extent(df, self.time))
        if existing_df is not None:
            join_keys = {
                f"_key{index}": as_column(key) for index, key in enumerate(keys)
            }
            existing_keys_df = (
                existing_df.withColumns(join_keys).select(*join_keys).distinct()
            )
            df = (
                df.withColumns(join_keys)
                .join(existing_keys_df, list(join_keys), "left_anti")
                .drop(*join_keys)
            )
        return self.write(df)


class SnapshotTable(Table):
    """A table with full-overwrite semantics: only the latest load is current."""

    supersedes = "everything"

    def merge(
        self, df: DataFrame, combine: Transform | None = None, **options: Any
    ) -> int:
        """Union the existing rows with ``df``, apply ``combine`` and overwrite. Options are passed to ``write``."""
        if self.exists():
            df = self.read().unionByName(df)
        return self.write(combine(df) if combine else df, **options)


class DailyTable(Table):
    """A table with dynamic partition overwrite semantics: a write replaces only the days it has rows for."""

    supersedes = "its days"

    def merge(
        self,
        df: DataFrame,
        combine: Transform,
        extent: Extent | None = None,
        **options: Any,
    ) -> int:
        """Upsert ``df``, using ``combine`` to resolve existing and new rows with the same key and time.

        Day partitions are rewritten only if existing rows fall within the new rows' ``extent``. Options are
        passed to ``write``.
        """
        extent = extent or Extent(df, self.time)
        if self.overlapping(extent) is None:
            return self.write(df, append=True, **options)
        return self.write(combine(self.read(extent.days).unionByName(df)), **options)


def rebalance_by_day(df: DataFrame, time: str) -> DataFrame:
    """Rebalance rows by day to reduce the number of output files. Large days are still split."""
    return df.withColumn("_day", to_date(time)).hint("rebalance", "_day").drop("_day")


def get_latest_rows(df: DataFrame, keys: Sequence[str], time: str = "ts") -> DataFrame:
    """Return the latest row per key, breaking ties by the greatest values in the remaining columns."""
    value_columns = [time, *(name for name in df.columns if name not in (*keys, time))]
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(value_columns)).alias("newest"))
        .select(*keys, "newest.*")
    )


def upsert_latest_rows(
    table: SnapshotTable, df: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert the latest row per key into ``table``. Older or duplicate rows never replace a newer one."""
    table.merge(df, lambda combined_df: get_latest_rows(combined_df, keys))
