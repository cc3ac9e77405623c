"""DuckDB SQL equivalents of ``plans.waits``."""

from fleetgauge.plans.common_sql import latest, points, rounded, tag_value

_NOT_IGNORED = (
    """NOT EXISTS (FROM check_rules WHERE kind = 'ignored_wait' AND name = wait_type)"""
)
_NONZERO_WAITS = f"SELECT DISTINCT * FROM wait_stats WHERE waiting_tasks_count > 0 AND {_NOT_IGNORED}"

WAIT_SHARES = f"""
SELECT server, collected_at, wait_type, wait_time_ms / 1000 AS wait_s,
       (wait_time_ms - signal_wait_time_ms) / 1000 AS resource_s,
       signal_wait_time_ms / 1000 AS signal_s, waiting_tasks_count AS wait_count,
       100 * wait_time_ms / nullif(sum(wait_time_ms) OVER snapshot, 0) AS percentage,
       (row_number() OVER (snapshot ORDER BY wait_time_ms DESC, wait_type))::INT AS wait_rank
FROM ({_NONZERO_WAITS}) WINDOW snapshot AS (PARTITION BY server, collected_at)
"""

TOP_WAITS = f"""
WITH waits(server, collected_at, wait_type, n, ms, signal) AS ({_NONZERO_WAITS}),
compared AS (
    SELECT a.*, sum(b.ms) AS total,
           coalesce(sum(b.ms) FILTER ((-b.ms, b.wait_type) < (-a.ms, a.wait_type)), 0) AS ahead
    FROM waits a JOIN waits b USING (server, collected_at) GROUP BY ALL)
SELECT server, collected_at, wait_type,
       {rounded("ms", "1000", 2)} AS wait_s,
       {rounded("ms - signal", "1000", 2)} AS resource_s,
       {rounded("signal", "1000", 2)} AS signal_s,
       n AS wait_count,
       {rounded("100 * ms", "total", 2)} AS percentage,
       {rounded("ms", "1000 * n", 4)} AS avg_wait_s,
       {rounded("ms - signal", "1000 * n", 4)} AS avg_res_s,
       {rounded("signal", "1000 * n", 4)} AS avg_sig_s
FROM compared WHERE total > 0 AND 100 * ahead < 95 * total
"""

WAIT_TAGS = "['sqlserver:' || server, 'WaitType:' || wait_type]"
WAIT_MEASURES = {"resourcewait": "avg_res_s", "cpuwait": "avg_sig_s"}

WAIT_METRICS = points(
    TOP_WAITS, "sqlserver.waits.", f"array_to_string({WAIT_TAGS}, ',')", WAIT_MEASURES
)

INTERVAL_TOP_WAITS = f"""
WITH waits(server, collected_at, wait_type, n, ms) AS (
    SELECT DISTINCT * EXCLUDE (signal_wait_time_ms) FROM wait_stats WHERE {_NOT_IGNORED}),
snapshots AS (
    SELECT *, lag(collected_at) OVER (PARTITION BY server ORDER BY collected_at) AS previous_at
    FROM (SELECT DISTINCT server, collected_at FROM waits)),
paired AS (
    SELECT a.*, previous_at, coalesce(b.n, 0) AS n0, coalesce(b.ms, 0) AS ms0,
           bool_or(coalesce(a.n < b.n OR a.ms < b.ms, false))
               OVER (PARTITION BY a.server, a.collected_at) AS restarted
    FROM waits a JOIN snapshots USING (server, collected_at)
    LEFT JOIN waits b
        ON b.server = a.server AND b.collected_at = previous_at AND b.wait_type = a.wait_type
    WHERE previous_at IS NOT NULL),
grown AS (
    SELECT *, if(restarted, ms, ms - ms0) AS wait_ms, if(restarted, n, n - n0) AS waits FROM paired)
SELECT server, collected_at, previous_at, wait_type, wait_ms, waits,
       100 * wait_ms / sum(wait_ms) OVER snapshot AS percentage, restarted
FROM grown WHERE wait_ms > 0 AND waits > 0
WINDOW snapshot AS (PARTITION BY server, collected_at)
QUALIFY 100 * (sum(wait_ms) OVER (snapshot ORDER BY wait_ms DESC, wait_type) - wait_ms)
        < 95 * sum(wait_ms) OVER snapshot
"""

LATEST_WAITS = f"""
SELECT DISTINCT * FROM {latest("wait_stats")} WHERE waiting_tasks_count > 0 AND {_NOT_IGNORED}
"""

FLEET_WAIT_ROLLUP = f"""
WITH placed AS (
    SELECT coalesce({tag_value("dc")}, 'unknown') AS dc,
           coalesce({tag_value("product")}, 'unknown') AS product, wait_type, wait_time_ms
    FROM ({LATEST_WAITS}) LEFT JOIN servers USING (server)),
levels AS (
    SELECT 'product' AS level, * FROM placed
    UNION ALL SELECT 'dc', dc, NULL, wait_type, wait_time_ms FROM placed
    UNION ALL SELECT 'fleet', NULL, NULL, wait_type, wait_time_ms FROM placed)
SELECT *, 100 * wait_ms / nullif(sum(wait_ms) OVER (PARTITION BY level, dc, product), 0) AS percentage
FROM (SELECT level, dc, product, wait_type, count(*) AS server_count,
             sum(wait_time_ms)::BIGINT AS wait_ms
      FROM levels GROUP BY ALL)
"""
