"""Poll live database servers from the executors.

Spark's JDBC source takes one URL per read and fails the job if a server is down. Instead, this module
partitions the server inventory and each task polls its servers through any DB-API connection, so a
failure to read one view does not affect the others.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, suppress
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta, timezone, tzinfo
from functools import partial
from itertools import batched
from typing import Any
from uuid import UUID
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.sources.schemas import get_schema

ConnectionFactory = Callable[[dict[str, Any]], Any]


@dataclass(frozen=True)
class Procedure:
    """A statement that populates an array column, with ``?`` placeholders bound to the ``arguments`` fields.

    With ``for_each``, it runs once per element of that previously read array, whose fields can also be arguments.
    """

    statement: str
    arguments: Sequence[str] = ("server",)
    for_each: str | None = None


@dataclass(frozen=True)
class LogView:
    """An append-only view, queried for recent rows only. ``dated_by`` names a timestamp or yyyymmdd column."""

    view: str
    dated_by: str
    as_number: bool = False


ListSources = Mapping[str, str | Procedure]
Views = Mapping[str, str | LogView | ListSources]
Clock = Callable[[], datetime]

# The source system view for each flat table and for each array column of a poll table.
SYSTEM_VIEWS: Views = {
    "catalog_polls": {
        "databases": "sys.databases",
        "jobs": "msdb.dbo.sysjobs",
        "job_categories": "msdb.dbo.syscategories",
    },
    "io_polls": {
        "file_stats": "sys.dm_io_virtual_file_stats(NULL, NULL)",
        "master_files": "sys.master_files",
    },
    "session_polls": {
        "requests": "sys.dm_exec_requests",
        "sessions": "sys.dm_exec_sessions",
    },
    "replica_polls": {
        "replicas": "sys.availability_replicas",
        "replica_states": "sys.dm_hadr_availability_replica_states",
        "db_replica_states": "sys.dm_hadr_database_replica_states",
    },
    "wait_stats": "sys.dm_os_wait_stats",
    "perf_counters": "sys.dm_os_performance_counters",
    "job_history": LogView("msdb.dbo.sysjobhistory", "run_date", as_number=True),
}

# Only available on a publisher that is its own distributor.
REPLICATION_VIEWS: Views = {
    "replication_polls": {
        "publications": Procedure(
            "EXEC distribution.sys.sp_replmonitorhelppublication @publisher = ?"
        ),
        "subscriptions": Procedure(
            "EXEC distribution.sys.sp_replmonitorhelpsubscription @publisher = ?, @publication_type = 0"
        ),
        "pending_commands": Procedure(
            "EXEC distribution.sys.sp_replmonitorsubscriptionpendingcmds ?, ?, ?, ?, ?, ?",
            [
                "server",
                "publisher_db",
                "publication",
                "subscriber",
                "subscriber_db",
                "subtype",
            ],
            for_each="subscriptions",
        ),
        "job_activity": "msdb.dbo.sysjobactivity",
    },
    "repl_errors": LogView(
        "(SELECT *, [time] AS error_time FROM distribution.dbo.MSrepl_errors) AS errors",
        "error_time",
    ),
}

STATUS_OK = "ok"
FETCH_SIZE = 5_000
# Covers the calendar month during which a log entry is reportable, in any time zone.
LOG_LOOKBACK = timedelta(days=33)

_POLL_KEYS = ("server", "collected_at")
_REPORT_SCHEMA = (
    "server string, collected_at timestamp, table string, view string, status string"
)


@dataclass(frozen=True)
class Polling:
    """Polling configuration. ``connect`` opens a DB-API connection from an inventory row dict.

    At most ``connections`` servers are polled concurrently. ``clock`` timestamps the start of each poll.
    """

    connect: ConnectionFactory
    connections: int | None = None
    log_reach: timedelta = LOG_LOOKBACK
    clock: Clock = partial(datetime.now, UTC)


def read_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Read each server's static tags, time zone and connection settings from JSON Lines, one row per server."""
    schema = """
        server string, tags array<string>, time_zone string, utc_offset_minutes int,
        settings map<string,string>"""
    return spark.read.json(path, schema, mode="FAILFAST").dropDuplicates(["server"])


def poll_servers(
    inventory: DataFrame, polling: Polling, views: Views = SYSTEM_VIEWS
) -> DataFrame:
    """Read ``views`` from every server in ``inventory``, excluding the tables in its ``skip`` column.

    Naive timestamps use the server's ``time_zone``, falling back to ``utc_offset_minutes`` and then UTC.
    The result has ``server`` and one struct column per table; each data row populates one struct. The other
    rows report the ``status`` of each ``view`` of a ``table``: ``ok``, or the exception type if the read
    failed. Every evaluation of the result polls the servers, so materialize it before reusing it.
    """
    schema = StructType.fromDDL(_REPORT_SCHEMA)
    for table in views:
        schema.add(table, _table_schema(table))
    num_partitions = (
        polling.connections or inventory.sparkSession.sparkContext.defaultParallelism
    )
    poll_fn = partial(_poll_partition, polling=polling, views=views, schema=schema)
    return inventory.repartition(num_partitions, "server").mapInArrow(poll_fn, schema)


def _table_schema(table: str) -> StructType:
    if table != "catalog_polls":
        return get_schema(table)
    array_fields = [get_schema("servers")[name] for name in SYSTEM_VIEWS[table]]
    return StructType(
        [*StructType.fromDDL("server string, collected_at timestamp"), *array_fields]
    )


def _poll_partition(
    batches: Iterator[pa.RecordBatch],
    polling: Polling,
    views: Views,
    schema: StructType,
) -> Iterator[pa.RecordBatch]:
    for target in (
        row for batch in batches for row in batch.to_pylist(maps_as_pydicts="lossy")
    ):
        enabled_views = {
            table: view
            for table, view in views.items()
            if table not in (target.get("skip") or ())
        }
        for rows in batched(
            _ServerPoll(target, polling).rows(enabled_views, schema), FETCH_SIZE
        ):
            yield pa.RecordBatch.from_pylist(list(rows), to_arrow_schema(schema))


class _ServerPoll:
    """A single poll of one server. DB-API drivers share no base exception, so any exception fails the view.

    Only the exception type is reported, because the message may contain the connection string.
    """

    def __init__(self, target: dict, polling: Polling):
        self._target, self._polling = target, polling
        self._stamp = {"server": target["server"], "collected_at": polling.clock()}

    def rows(self, views: Views, schema: StructType) -> Iterator[dict]:
        if not views:
            return
        try:
            self._zone = _get_timezone(self._target)
            self._connection = self._polling.connect(self._target)
        except Exception as error:
            for table, view in views.items():
                view_names = view if isinstance(view, Mapping) else [table]
                yield from (self._report(table, name, error) for name in view_names)
            return
        try:
            for table, view in views.items():
                read_fn = (
                    self._poll_row if isinstance(view, Mapping) else self._flat_rows
                )
                yield from read_fn(table, view, schema[table].dataType)
        finally:
            # Closing a broken connection can also fail; the view statuses already report the failure.
            with suppress(Exception):
                self._connection.close()

    def _flat_rows(
        self, table: str, view: str | LogView, schema: StructType
    ) -> Iterator[dict]:
        try:
            for row in self._select(
                view, [name for name in schema.names if name not in _POLL_KEYS]
            ):
                yield {**self._stamp, table: {**self._stamp, **row}}
        except Exception as error:
            yield self._report(table, table, error)
        else:
            yield self._report(table, table)

    def _poll_row(
        self, table: str, sources: ListSources, schema: StructType
    ) -> Iterator[dict]:
        poll = {}
        for name, source in sources.items():
            try:
                if isinstance(source, Procedure):
                    parents = poll[source.for_each] if source.for_each else [{}]
                    poll[name] = [
                        row
                        for parent in parents
                        for row in self._call(source, parent | self._stamp)
                    ]
                else:
                    poll[name] = list(
                        self._select(source, schema[name].dataType.elementType.names)
                    )
            except Exception as error:
                yield self._report(table, name, error)
            else:
                yield self._report(table, name)
        yield {**self._stamp, table: {**self._stamp, **poll}}

    def _report(self, table: str, view: str, error: Exception | None = None) -> dict:
        return {
            **self._stamp,
            "table": table,
            "view": view,
            "status": type(error).__name__ if error else STATUS_OK,
        }

    def _select(self, view: str | LogView, columns: list[str]) -> Iterator[dict]:
        select_clause = f"SELECT {', '.join(f'[{name}]' for name in columns)} FROM"
        if not isinstance(view, LogView):
            return self._fetch(f"{select_clause} {view}")
        since = (self._stamp["collected_at"] - self._polling.log_reach).astimezone(
            self._zone
        )
        cutoff = (
            int(f"{since:%Y%m%d}") if view.as_number else since.replace(tzinfo=None)
        )
        return self._fetch(
            f"{select_clause} {view.view} WHERE [{view.dated_by}] >= ?", cutoff
        )

    def _call(self, procedure: Procedure, fields: dict) -> Iterator[dict]:
        """Execute the procedure and add its arguments to each row, since the result set omits them."""
        arguments = {name: fields[name] for name in procedure.arguments}
        return (
            arguments | row
            for row in self._fetch(procedure.statement, *arguments.values())
        )

    def _fetch(self, statement: str, *parameters: Any) -> Iterator[dict]:
        with closing(self._connection.cursor()) as cursor:
            cursor.execute(statement, parameters)
            columns = [column[0].lower() for column in cursor.description or []]
            while columns and (records := cursor.fetchmany(FETCH_SIZE)):
                yield from (
                    dict(zip(columns, map(self._plain, record))) for record in records
                )

    def _plain(self, value: Any) -> Any:
        """Normalize a value for storage: booleans to integers, UUIDs to strings and timestamps to UTC."""
        if isinstance(value, bool):
            return int(value)
        if isinstance(value, datetime):
            return value.replace(tzinfo=value.tzinfo or self._zone).astimezone(UTC)
        return str(value) if isinstance(value, UUID) else value


def _get_timezone(target: dict) -> tzinfo:
    if target.get("time_zone"):
        return ZoneInfo(target["time_zone"])
    return timezone(timedelta(minutes=target.get("utc_offset_minutes") or 0))
