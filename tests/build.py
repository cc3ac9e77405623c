"""Build small telemetry tables from dicts. Omitted fields are null."""

import uuid
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fleetgauge.sources.schemas import TABLES, get_schema
from fleetgauge.sources.telemetry import Telemetry
from fleetgauge.streaming.feed import Feed

START = datetime(2024, 3, 28, tzinfo=UTC)
CPU = r"\\host\Processor Information(_Total)\% Processor Time"

DISTRIBUTOR_SERVER = {
    "server": "a",
    "databases": [{"database_id": 5, "name": "distribution"}],
}
SERVER_WITH_JOB = {"server": "a", "jobs": [{"job_id": "j", "name": "nightly"}]}


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def make_poll(when: datetime = START, server: str = "a", **fields: object) -> dict:
    return {"server": server, "collected_at": when, **fields}


def make_wait(
    wait_type: str,
    wait_ms: int,
    *,
    signal: int = 0,
    tasks: int = 1,
    **poll_kwargs: object,
) -> dict:
    counters = {
        "waiting_tasks_count": tasks,
        "wait_time_ms": wait_ms,
        "signal_wait_time_ms": signal,
    }
    return make_poll(wait_type=wait_type, **counters, **poll_kwargs)


def sample(ts: datetime, value: float | None, **fields: object) -> dict:
    return {
        "server": "a",
        "ts": ts,
        "path": CPU,
        "cooked_value": value,
        "received_at": ts,
        **fields,
    }


def make_reading(when: datetime, value: int, **fields: object) -> dict:
    defaults = {"counter_name": "Transactions/sec  ", "instance_name": "appdb "}
    return make_poll(when, cntr_value=value, **{**defaults, **fields})


def make_hourly_readings(*deltas: int, first_hour: int = 0) -> list[dict]:
    """Build counter readings at minutes 0 and 58 of consecutive hours, with the given delta in each hour."""
    return [
        make_reading(at(hours=hour, minutes=minute), 10_000 + increment)
        for hour, delta in enumerate(deltas, first_hour)
        for minute, increment in ((0, 0), (58, delta))
    ]


def make_log_entry(instance_id: int, when: datetime = START, **fields: object) -> dict:
    defaults = {"job_id": "j", "step_id": 0, "run_status": 1, "run_date": 20240328}
    return make_poll(
        when,
        instance_id=instance_id,
        **{**defaults, "run_time": 0, "run_duration": 1, **fields},
    )


def error(
    error_id: int,
    error_time: datetime | None,
    when: datetime,
    text: str | None = "disk full",
) -> dict:
    return make_poll(when, id=error_id, error_time=error_time, error_text=text)


def make_session_poll(
    when: datetime, elapsed_s: dict[int, int], server: str = "a"
) -> dict:
    """Build a poll with one request per session ID and no host, login or database."""
    requests = [
        {
            "session_id": session_id,
            "command": "SELECT",
            "total_elapsed_time": seconds * 1000,
        }
        for session_id, seconds in elapsed_s.items()
    ]
    return make_poll(when, server, requests=requests)


def make_subscription(**fields: object) -> dict:
    defaults = {
        "publisher_db": "shop",
        "publication": "p",
        "subscriber": "b",
        "subscriber_db": "copy",
    }
    return {**defaults, "subtype": 0, "publication_type": 0, **fields}


def make_arrow_table(name: str, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(get_schema(name)))


def table(name: str, *records: dict) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(name, list(records)))


def write_tables(folder: Path, **records: list[dict]) -> Telemetry:
    """Write all telemetry tables to ``folder``; tables without records are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, records.get(name, [])), folder / f"{name}.parquet"
        )
    return Telemetry(SparkSession.active(), str(folder))


def write_feed_file(feed: Feed, name: str, *records: dict) -> None:
    """Write one Parquet file to the table's landing directory."""
    path = Path(feed.folder(name).path, f"{uuid.uuid4().hex}.parquet")
    pq.write_table(make_arrow_table(name, list(records)), path)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first, with timestamps in UTC."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in selected_df.orderBy(selected_df.columns).toArrow().to_pylist()
    ]


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def count_values(df: DataFrame, column: str) -> Counter:
    return Counter(values(df, column))
