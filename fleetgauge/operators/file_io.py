"""Database file latency and disk queue gauges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring, try_add, when

from fleetgauge.defaults import METRIC_PREFIX
from fleetgauge.functions.numbers import to_decimal, rounded_ratio
from fleetgauge.functions.paths import last_segment
from fleetgauge.functions.tags import tag_list
from fleetgauge.operators import catalog
from fleetgauge.operators.points import to_gauge_points, to_points
from fleetgauge.operators.polls import (
    POLL_KEYS,
    entries,
    join_entries,
    explode_keyed_entries,
)

FILE_KEY = ["database_id", "file_id"]
PAGES_PER_MB = 128
DISK_QUEUE_METRIC = "SQLServer.FileIO.CurrentDiskQueueLength"

# Maps each gauge name, spelled as dashboards expect it, to its file_io_stats column.
FILE_GAUGES = {
    "avg_read_stall_ms": "avg_read_stall_ms",
    "avg_write_stall_ms": "avg_write_stall_ms",
    "avg_io_stall_ms": "avg_io_stall_ms",
    "File_Size_MB": "file_size_mb",
    "io_stall_read_ms": "io_stall_read_ms",
    "num_of_reads": "num_of_reads",
    "io_stall_write_ms": "io_stall_write_ms",
    "num_of_writes": "num_of_writes",
    "io_stalls": "io_stalls",
    "total_io": "total_io",
    "Resource_Governor_Total_Read_IO_Latency_ms": "io_stall_queued_read_ms",
    "Resource_Governor_Total_Write_IO_Latency_ms": "io_stall_queued_write_ms",
}


def file_activity(io_polls: DataFrame) -> DataFrame:
    """Return each file's counters, catalog metadata and average stall times per poll.

    Averages divide by the operation count plus one, which avoids division by zero for idle files.
    """
    stats, master_files = (
        explode_keyed_entries(io_polls, view, FILE_KEY)
        for view in ("file_stats", "master_files")
    )
    files = join_entries(stats, master_files, FILE_KEY)
    read_ms = to_decimal("io_stall_read_ms")
    write_ms = to_decimal("io_stall_write_ms")
    reads = to_decimal("num_of_reads")
    writes = to_decimal("num_of_writes")
    return files.withColumns(
        {
            "avg_read_stall_ms": rounded_ratio(read_ms, reads + 1, 1),
            "avg_write_stall_ms": rounded_ratio(write_ms, writes + 1, 1),
            "avg_io_stall_ms": rounded_ratio(read_ms + write_ms, reads + writes + 1, 1),
        }
    )


def file_io_stats(io_polls: DataFrame, servers: DataFrame) -> DataFrame:
    """Return the location, average stall times, size and I/O totals of each database file per poll."""
    files = catalog.with_database_name(
        file_activity(io_polls), servers, "database_name"
    )
    return files.select(
        *POLL_KEYS,
        *FILE_KEY,
        substring("physical_name", 1, 1).alias("device"),
        "database_name",
        last_segment("physical_name").alias("file_name"),
        "type_desc",
        "avg_read_stall_ms",
        "avg_write_stall_ms",
        "avg_io_stall_ms",
        rounded_ratio(to_decimal("size"), PAGES_PER_MB, 2).alias("file_size_mb"),
        "io_stall_read_ms",
        "num_of_reads",
        "io_stall_write_ms",
        "num_of_writes",
        try_add("io_stall_read_ms", "io_stall_write_ms").alias("io_stalls"),
        try_add("num_of_reads", "num_of_writes").alias("total_io"),
        "io_stall_queued_read_ms",
        "io_stall_queued_write_ms",
    )


def file_io_metrics(
    stats: DataFrame, prefix: str = METRIC_PREFIX, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the twelve file gauges for each row of ``file_io_stats``."""
    tags = tag_list(
        sqlserver="server",
        device="device",
        file_type="type_desc",
        database="database_name",
        file="file_name",
    )
    return to_points(stats, FILE_GAUGES, tags, f"{prefix}fileio.", keep=keep)


def disk_queue_metrics(
    io_polls: DataFrame, metric: str = DISK_QUEUE_METRIC
) -> DataFrame:
    """Build a queue length gauge for each logical disk, tagged with its drive letter or ``Total``."""
    disks = entries(io_polls, "logical_disks").dropna(
        subset="current_disk_queue_length"
    )
    drive_letter = substring("name", 1, 1)
    instance = when(drive_letter == "_", "Total").when(drive_letter != "", drive_letter)
    tags = tag_list(instance=instance, hostname="server")
    return to_gauge_points(disks, metric, "current_disk_queue_length", tags)
