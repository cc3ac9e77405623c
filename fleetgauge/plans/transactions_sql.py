"""DuckDB SQL equivalents of ``plans.transactions``."""

READINGS = """
SELECT DISTINCT server, collected_at, rtrim(counter_name, ' ') AS counter_name,
       coalesce(rtrim(instance_name, ' '), '') AS instance_name, cntr_value
FROM perf_counters
"""

HOURLY_COUNTER_DELTA = f"""
WITH instants AS (
    SELECT server, counter_name, instance_name, collected_at,
           date_trunc('hour', collected_at) AS hour_start, max(cntr_value) AS value
    FROM ({READINGS}) WHERE ends_with(counter_name, '/sec') GROUP BY ALL)
SELECT * REPLACE (if(delta < 0, NULL, delta) AS delta)
FROM (
    SELECT server, counter_name, instance_name, hour_start, max(collected_at) AS ts,
           count(*) AS readings, arg_max(value, collected_at) - arg_min(value, collected_at) AS delta
    FROM instants WHERE collected_at <= hour_start + INTERVAL 58 MINUTE
    GROUP BY ALL HAVING readings >= 2)
"""

TRANSACTION_DEVIATION = f"""
WITH hours AS (FROM ({HOURLY_COUNTER_DELTA}) WHERE counter_name = 'Transactions/sec')
SELECT *, ((total - mean_24h)::HUGEINT * 100 // nullif(total, 0))::BIGINT AS deviation
FROM (
    SELECT a.server, a.instance_name, a.ts, a.delta AS total,
           (sum(b.delta) // nullif(count(b.delta), 0))::BIGINT AS mean_24h
    FROM hours a JOIN hours b ON b.server = a.server AND b.instance_name = a.instance_name
        AND b.ts BETWEEN a.ts - INTERVAL 24 HOUR AND a.ts
    GROUP BY ALL)
"""

_MAIN_DATABASE = f"""
SELECT * EXCLUDE (instance_name) FROM ({TRANSACTION_DEVIATION}) WHERE instance_name = 'appdb'
"""

CURRENT_DEVIATION = (
    f"FROM ({_MAIN_DATABASE}) QUALIFY ts = max(ts) OVER (PARTITION BY server)"
)

HOURS_AT_OR_ABOVE_BASELINE = f"""
SELECT server, ts, total, mean_24h, 'sqlserver.TransactioCountThreshold' AS metric,
       deviation::DOUBLE AS value
FROM ({_MAIN_DATABASE}) WHERE deviation >= 0
"""

TRANSACTION_GAUGES = f"SELECT server, ts, metric, value, 'host:' || server AS tags FROM ({HOURS_AT_OR_ABOVE_BASELINE})"

CUSTOM_COUNTER_GAUGES = f"""
SELECT server, collected_at AS ts, rule_id, name AS metric, cntr_value::DOUBLE AS value,
       if(r.instance_name = 'ALL', tag_by || ':' || c.instance_name, '') AS tags
FROM ({READINGS}) c JOIN check_rules r USING (counter_name)
WHERE kind = 'custom_counter' AND name IS NOT NULL
  AND if(r.instance_name = 'ALL', tag_by IS NOT NULL, coalesce(r.instance_name, '') = c.instance_name)
"""
