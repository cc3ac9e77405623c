"""DuckDB SQL equivalents of ``plans.storage``."""

from fleetgauge.plans.common_sql import (
    DATABASES,
    entries,
    latest,
    points,
    rounded,
    tag_value,
)

_FILES = f"""
{entries("io_polls", "file_stats")}
JOIN {entries("io_polls", "master_files")} USING (server, collected_at, database_id, file_id)
"""
_AVERAGE_STALL = rounded(
    "io_stall_read_ms + io_stall_write_ms", "1 + num_of_reads + num_of_writes", 1
)

FILE_IO_STATS = rf"""
SELECT server, collected_at, database_id, file_id, left(physical_name, 1) AS device,
       name AS database_name, string_split(physical_name, '\')[-1] AS file_name, type_desc,
       {rounded("io_stall_read_ms", "1 + num_of_reads", 1)} AS avg_read_stall_ms,
       {rounded("io_stall_write_ms", "1 + num_of_writes", 1)} AS avg_write_stall_ms,
       {_AVERAGE_STALL} AS avg_io_stall_ms,
       {rounded("size", "128", 2)} AS file_size_mb,
       io_stall_read_ms, num_of_reads, io_stall_write_ms, num_of_writes,
       io_stall_read_ms + io_stall_write_ms AS io_stalls, num_of_reads + num_of_writes AS total_io,
       io_stall_queued_read_ms, io_stall_queued_write_ms
FROM {_FILES} LEFT JOIN ({DATABASES}) USING (server, database_id)
"""

_PASSTHROUGH_MEASURES = """
    avg_read_stall_ms avg_write_stall_ms avg_io_stall_ms File_Size_MB io_stall_read_ms num_of_reads
    io_stall_write_ms num_of_writes io_stalls total_io
""".split()

FILE_TAGS = """[
    'sqlserver:' || server, 'device:' || device, 'file_type:' || type_desc, 'database:' || database_name,
    'file:' || file_name]"""
FILE_MEASURES = {
    **{name: name for name in _PASSTHROUGH_MEASURES},
    "Resource_Governor_Total_Read_IO_Latency_ms": "io_stall_queued_read_ms",
    "Resource_Governor_Total_Write_IO_Latency_ms": "io_stall_queued_write_ms",
}

FILE_IO_METRICS = points(
    FILE_IO_STATS,
    "sqlserver.fileio.",
    f"array_to_string({FILE_TAGS}, ',')",
    FILE_MEASURES,
)

DISK_QUEUE_METRICS = points(
    f"FROM {entries('io_polls', 'logical_disks')}",
    "SQLServer.FileIO.",
    """concat_ws(',', 'instance:' || replace(nullif(left(name, 1), ''), '_', 'Total'),
                 'hostname:' || server)""",
    {"CurrentDiskQueueLength": "current_disk_queue_length"},
)

INTERVAL_FILE_LATENCY = f"""
WITH changes AS (
    SELECT server, database_id, file_id, collected_at, lag(collected_at) OVER w AS previous_at,
           num_of_reads - lag(num_of_reads) OVER w AS r,
           num_of_writes - lag(num_of_writes) OVER w AS wr,
           io_stall_read_ms - lag(io_stall_read_ms) OVER w AS r_ms,
           io_stall_write_ms - lag(io_stall_write_ms) OVER w AS wr_ms
    FROM {entries("io_polls", "file_stats")}
    WHERE database_id::HUGEINT + file_id + num_of_reads + num_of_writes + io_stall_read_ms
          + io_stall_write_ms IS NOT NULL
    WINDOW w AS (PARTITION BY server, database_id, file_id ORDER BY collected_at))
SELECT server, database_id, file_id, collected_at, previous_at,
       least(r, wr, r_ms, wr_ms) < 0 AS restarted,
       if(restarted, NULL, r) AS reads, if(restarted, NULL, wr) AS writes,
       r_ms / nullif(reads, 0) AS read_latency_ms, wr_ms / nullif(writes, 0) AS write_latency_ms
FROM changes WHERE previous_at IS NOT NULL
"""

SLOWEST_FILES = f"""
WITH files AS (
    SELECT {tag_value("dc")} AS dc, server, database_id, file_id, physical_name,
           {_AVERAGE_STALL} AS avg_io_stall_ms
    FROM {_FILES} SEMI JOIN {latest("io_polls")} USING (server, collected_at)
    LEFT JOIN servers USING (server))
SELECT dc, (row_number() OVER (
           PARTITION BY dc ORDER BY avg_io_stall_ms DESC, server, database_id, file_id
       ))::INT AS file_rank, * EXCLUDE (dc)
FROM files WHERE avg_io_stall_ms IS NOT NULL QUALIFY file_rank <= 10
"""

DATABASE_GROWTH = f"""
WITH files AS (
    SELECT *, collected_at::DATE AS day FROM {entries("io_polls", "master_files")}
    WHERE database_id IS NOT NULL AND file_id IS NOT NULL AND size IS NOT NULL
    QUALIFY collected_at = max(collected_at) OVER (PARTITION BY server, database_id, file_id, day)),
days AS (
    SELECT server, database_id, day, name AS database_name, count(*) AS files,
           sum(size) / 128 AS total_mb,
           coalesce(sum(size) FILTER (type_desc = 'LOG'), 0) / 128 AS log_mb
    FROM files LEFT JOIN ({DATABASES}) USING (server, database_id) GROUP BY ALL)
SELECT *, total_mb - lag(total_mb) OVER (PARTITION BY server, database_id ORDER BY day) AS growth_mb
FROM days
"""
