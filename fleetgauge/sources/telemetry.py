"""Read telemetry tables with explicit schemas, from files or over JDBC."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import ArrayType, DataType, StructType

from fleetgauge.operators.extents import Extent
from fleetgauge.runtime import configure_session
from fleetgauge.sinks.tables import Table
from fleetgauge.sources.rules import Rules
from fleetgauge.sources.schemas import STATIC_TABLES, get_event_time_column, get_schema

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class SchemaMismatch(ValueError):
    """A stored table is missing or does not match its declared schema."""


def read_telemetry(
    spark: SparkSession, table: str, source: str, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Read one table with its declared schema from a path, or from a URL if ``fmt`` is ``jdbc``.

    ``options`` are passed to Spark's reader; for JDBC, ``partitionColumn`` and its bounds partition the read.
    """
    configure_session(spark)
    schema = get_schema(table)
    if fmt == "jdbc":
        df = (
            spark.read.format(fmt)
            .options(**{"url": source, "dbtable": table, **options})
            .load()
        )
        return df.select([col(f.name).cast(f.dataType).alias(f.name) for f in schema])
    return spark.read.format(fmt).schema(schema).options(**options).load(source)


def stream_telemetry(
    spark: SparkSession, table: str, folder: str, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Stream files from ``folder`` and its subdirectories, using the table's declared schema."""
    configure_session(spark)
    reader = spark.readStream.format(fmt).schema(get_schema(table))
    return reader.options(recursiveFileLookup="true", **options).load(folder)


@dataclass(frozen=True)
class Telemetry:
    """A directory with one ``<table>.parquet`` file or subdirectory per table.

    ``since`` (inclusive) and ``until`` (exclusive) are timezone-aware event-time bounds. They do not
    apply to the catalog, rules and schedules. For tables ingested by this library, file listing is
    pruned to the loads with day partitions in that range.
    """

    spark: SparkSession
    root: str
    since: datetime | None = None
    until: datetime | None = None

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        configure_session(self.spark)
        has_time_filter = table not in STATIC_TABLES and (self.since or self.until)
        ingested = Table(self.spark, self.path(table))
        if ingested.exists():
            df = ingested.read(
                [*filter(self._touches, ingested.days())] if has_time_filter else None
            )
        else:
            df = read_telemetry(self.spark, table, self.path(table))
        if has_time_filter:
            df = self._in_period(df, get_event_time_column(table))
        return df.select(get_schema(table).names)

    @property
    def rules(self) -> Rules:
        return Rules(self["check_rules"])

    def extent(self, table: str) -> Extent:
        """Return the table's event-time extent."""
        return Extent(self[table], get_event_time_column(table))

    def before(self, until: datetime | None) -> "Telemetry":
        """Return a copy with ``until`` as the exclusive upper bound on event time."""
        return replace(self, until=until)

    def aligned(self, interval: timedelta) -> "Telemetry":
        """Round both bounds down to a multiple of ``interval``.

        Consecutive runs then process each full hour or day exactly once, regardless of their original bounds.
        """
        since, until = (
            ts and ts - (ts - _EPOCH) % interval for ts in (self.since, self.until)
        )
        return replace(self, since=since, until=until)

    def periods(self, interval: timedelta) -> Iterator["Telemetry"]:
        """Yield consecutive periods of at most ``interval`` from ``since`` to ``until``."""
        if not (self.since and self.until) or interval <= timedelta(0):
            raise ValueError("stepping needs a start, an end and a positive length")
        start = self.since
        while start < self.until:
            yield replace(self, since=start, until=min(start + interval, self.until))
            start += interval

    def check_schemas(self, tables: list[str]) -> None:
        """Raise ``SchemaMismatch`` unless the tables have every declared field with the expected type.

        Reading with a declared schema would otherwise turn a renamed column into nulls.
        """
        mismatches = []
        for table in tables:
            try:
                actual_types = _flatten_schema(self._stored_schema(table), table)
            except AnalysisException as error:
                mismatches.append(f"{table} cannot be read ({error.getCondition()})")
                continue
            mismatches += [
                f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
                for name, expected_type in _flatten_schema(
                    get_schema(table), table
                ).items()
                if actual_types.get(name) != expected_type
            ]
        if mismatches:
            raise SchemaMismatch("; ".join(mismatches))

    def _stored_schema(self, table: str) -> StructType:
        ingested = Table(self.spark, self.path(table))
        df = (
            ingested.read_loads([])
            if ingested.exists()
            else self.spark.read.parquet(self.path(table))
        )
        return df.schema

    def _touches(self, day: date) -> bool:
        day_start = datetime(day.year, day.month, day.day, tzinfo=UTC)
        before_range = self.since and self.since - day_start >= timedelta(days=1)
        after_range = self.until and day_start >= self.until
        return not (before_range or after_range)

    def _in_period(self, df: DataFrame, time_col: str) -> DataFrame:
        """Filter by event time, and prune ``day`` partitions if the table has them."""
        if self.since:
            df = df.filter(col(time_col) >= self.since)
            if "day" in df.columns:
                df = df.filter(col("day") >= self.since.astimezone(UTC).date())
        if self.until:
            df = df.filter(col(time_col) < self.until)
            if "day" in df.columns:
                df = df.filter(col("day") <= self.until.astimezone(UTC).date())
        return df


def compute_period_ends(
    df: DataFrame, time_col: str, num_periods: int
) -> list[datetime]:
    """Split the range of ``time_col`` into equal periods and return the inclusive end of each."""
    min_micros, max_micros = df.agg(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    ).first()
    if min_micros is None:
        min_micros = max_micros = 0
    offsets = (
        min_micros + (max_micros - min_micros) * i // num_periods
        for i in range(1, num_periods + 1)
    )
    return [_EPOCH + timedelta(microseconds=offset) for offset in offsets]


def _flatten_schema(data_type: DataType, path: str) -> dict[str, str]:
    """Flatten a nested type, for example to ``{"servers.jobs[].job_id": "string"}``."""
    if isinstance(data_type, ArrayType):
        return _flatten_schema(data_type.elementType, f"{path}[]")
    if isinstance(data_type, StructType):
        return {
            leaf_path: leaf_type
            for field in data_type
            for leaf_path, leaf_type in _flatten_schema(
                field.dataType, f"{path}.{field.name}"
            ).items()
        }
    return {path: data_type.simpleString()}
