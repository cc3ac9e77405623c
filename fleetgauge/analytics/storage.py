"""Storage reports: file latency between polls, slowest files and database growth."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    inline,
    lag,
    max_by,
    row_number,
    struct,
    to_date,
    try_divide,
    when,
)

from fleetgauge.operators import catalog
from fleetgauge.operators.file_io import FILE_KEY, PAGES_PER_MB, file_activity
from fleetgauge.operators.polls import (
    POLL_KEYS,
    explode_keyed_entries,
    get_latest_polls,
)
from fleetgauge.operators.sequences import previous_non_null, scan_by_time
from fleetgauge.runtime import materialize

_IO_COUNTERS = [
    "num_of_reads",
    "num_of_writes",
    "io_stall_read_ms",
    "io_stall_write_ms",
]


def interval_file_latency(io_polls: DataFrame) -> DataFrame:
    """Compute each file's I/O counts and latency since its previous poll; both are null across a restart."""
    readings = explode_keyed_entries(io_polls, "file_stats", FILE_KEY).dropna(
        subset=_IO_COUNTERS
    )
    previous = previous_non_null(struct("collected_at", *_IO_COUNTERS))
    readings = materialize(readings.select(*POLL_KEYS, *FILE_KEY, *_IO_COUNTERS))
    with_previous = scan_by_time(
        readings, ["server", *FILE_KEY], "collected_at", before=previous
    )
    restarted = reduce(or_, (col(name) < col("before")[name] for name in _IO_COUNTERS))

    def compute_delta(counter: str) -> Column:
        return when(~restarted, col(counter) - col("before")[counter])

    reads = compute_delta("num_of_reads")
    writes = compute_delta("num_of_writes")
    return with_previous.filter(col("before").isNotNull()).select(
        "server",
        *FILE_KEY,
        "collected_at",
        col("before.collected_at").alias("previous_at"),
        restarted.alias("restarted"),
        reads.alias("reads"),
        writes.alias("writes"),
        try_divide(compute_delta("io_stall_read_ms"), reads).alias("read_latency_ms"),
        try_divide(compute_delta("io_stall_write_ms"), writes).alias(
            "write_latency_ms"
        ),
    )


def slowest_files(io_polls: DataFrame, servers: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` files per data centre by average I/O stall, as of each server's latest poll.

    Spark applies the rank limit in every task before the shuffle, so a large data centre does not cause skew.
    """
    files = file_activity(get_latest_polls(io_polls)).dropna(subset="avg_io_stall_ms")
    window = Window.partitionBy("dc").orderBy(
        desc("avg_io_stall_ms"), "server", *FILE_KEY
    )
    return (
        files.join(catalog.tag_columns(servers, "dc"), "server", "left")
        .withColumn("file_rank", row_number().over(window))
        .filter(col("file_rank") <= top)
        .select(
            "dc", "file_rank", "server", *FILE_KEY, "physical_name", "avg_io_stall_ms"
        )
    )


def database_growth(io_polls: DataFrame, servers: DataFrame) -> DataFrame:
    """Compute each database's end-of-day size and its growth since the previous day with data."""
    database_keys = ["server", "database_id"]
    files = (
        io_polls.select(*POLL_KEYS, inline("master_files"))
        .dropna(subset=[*FILE_KEY, "size"])
        .groupBy("server", *FILE_KEY, to_date("collected_at").alias("day"))
        .agg(
            max_by("size", "collected_at").alias("size"),
            max_by(col("type_desc") == "LOG", "collected_at").alias("is_log"),
        )
    )
    daily_sizes = files.groupBy(*database_keys, "day").agg(
        count("*").alias("files"),
        (F.sum("size") / PAGES_PER_MB).alias("total_mb"),
        (F.sum(when(col("is_log"), col("size")).otherwise(0)) / PAGES_PER_MB).alias(
            "log_mb"
        ),
    )
    growth = col("total_mb") - lag("total_mb").over(
        Window.partitionBy(database_keys).orderBy("day")
    )
    return (
        daily_sizes.withColumn("growth_mb", growth)
        .join(catalog.get_databases(servers, "database_name"), database_keys, "left")
        .select(
            *database_keys,
            "day",
            "database_name",
            "files",
            "total_mb",
            "log_mb",
            "growth_mb",
        )
    )
