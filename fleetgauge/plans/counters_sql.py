"""DuckDB reference queries for ``plans.counters``, including exact values for its approximate results."""

from fleetgauge.plans.common_sql import CPU_SAMPLES, FINITE_SAMPLES, IS_CPU

_COUNTER = r"string_split(lower(path), '\')[-1]"
_INSTANCE = "coalesce(nullif(lower(instance_name), ''), '_total')"
_NOT_SYSTEM = f"{_INSTANCE} NOT IN ('model', 'master', 'msdb', 'mssqlsystemresource')"

METRIC_NAME = f"""'sqlserver.' ||
    replace(replace(replace(replace({_COUNTER}, '.', ''), ' ', '_'), '/', '_'), '%', 'pct')"""

_WATCHED_PATHS = r"""
SELECT path, rule_id
FROM (SELECT DISTINCT lower(path) AS path FROM counter_samples) JOIN check_rules
    ON kind = 'counter_path' AND regexp_full_match(
        regexp_replace(path, '^\\\\[^\\]+', ''), replace(regexp_escape(lower(name)), '\*', '.*'), 's')
"""

SELECTED_SAMPLES = f"""
SELECT *, {_INSTANCE} AS instance
FROM ({FINITE_SAMPLES}) SEMI JOIN ({_WATCHED_PATHS}) USING (path) WHERE {_NOT_SYSTEM}
"""

COUNTER_AVERAGES = f"""
SELECT server, path, instance, date_trunc('minute', ts) AS ts, avg(cooked_value) AS value,
       count(*) AS samples
FROM ({SELECTED_SAMPLES}) GROUP BY ALL
"""

COUNTER_METRICS = f"""
SELECT server, path, instance, ts, {METRIC_NAME} AS metric, value, samples,
       'role:database,app:sqlserver,instance:' || instance AS tags
FROM ({COUNTER_AVERAGES})
"""

EXPORTED_SERIES = f"""
SELECT server AS host, {METRIC_NAME} AS metric, floor(epoch(ts))::BIGINT AS epoch_s,
       cooked_value AS value, concat_ws(',', 'path:' || path, 'instance:' || instance_name) AS tags
FROM counter_samples WHERE isfinite(cooked_value)
"""

COUNTER_COVERAGE = f"""
WITH expected AS (
    SELECT server, unnest((SELECT list({{rule_id: rule_id, watched_path: name}}) FROM check_rules
                           WHERE kind = 'counter_path'), max_depth := 2)
    FROM (SELECT server FROM servers UNION SELECT server FROM counter_samples)),
matched AS (
    SELECT server, rule_id, ts, {_INSTANCE} AS instance, isfinite(cooked_value) IS NOT TRUE AS bad
    FROM counter_samples s JOIN ({_WATCHED_PATHS}) w ON w.path = lower(s.path) WHERE {_NOT_SYSTEM})
SELECT server, rule_id, watched_path, count(ts) AS samples, count(*) FILTER (bad) AS bad_values,
       count(DISTINCT instance) AS instances, max(ts) AS last_ts
FROM expected LEFT JOIN matched USING (server, rule_id) GROUP BY ALL
"""

COUNTER_ROLLUPS = " UNION ALL ".join(f"""
    SELECT server, path, '{grain}' AS grain, date_trunc('{grain}', ts) AS period_start,
           count(*) AS samples, min(cooked_value) AS min_value, max(cooked_value) AS max_value,
           avg(cooked_value) AS mean_value
    FROM ({FINITE_SAMPLES}) GROUP BY ALL""" for grain in ("hour", "day"))

SUSTAINED_CPU_ALERTS = f"""
WITH cpu AS (SELECT server, date_trunc('minute', ts) AS minute, cooked_value FROM ({CPU_SAMPLES})),
hot AS (
    SELECT server, minute,
           minute - to_minutes(row_number() OVER (PARTITION BY server ORDER BY minute)) AS run
    FROM cpu GROUP BY server, minute HAVING 2 * count(*) FILTER (cooked_value > 80) > count(*))
SELECT server, min(minute) AS started_at, max(minute) + INTERVAL 1 MINUTE AS ended_at,
       count(DISTINCT minute) AS minutes, avg(cooked_value) AS mean_cpu
FROM hot JOIN cpu USING (server, minute) GROUP BY server, run HAVING minutes >= 3
"""

COUNTER_CORRELATIONS = f"""
WITH peaks AS (
    SELECT server, path, date_trunc('minute', ts) AS minute, max(cooked_value) AS value
    FROM ({FINITE_SAMPLES}) GROUP BY ALL),
load AS (SELECT server, minute, max(value) AS cpu FROM peaks WHERE {IS_CPU} GROUP BY ALL)
SELECT server, path, count(*) AS minutes,
       if(count(DISTINCT value) > 1 AND count(DISTINCT cpu) > 1, corr(value, cpu), NULL) AS correlation
FROM peaks JOIN load USING (server, minute) WHERE NOT {IS_CPU}
GROUP BY server, path HAVING minutes >= 10
"""

COUNTER_ANOMALIES = f"""
WITH samples AS (SELECT DISTINCT server, path, ts, cooked_value AS value FROM ({FINITE_SAMPLES})),
centred AS (
    FROM samples JOIN (
        SELECT server, path, quantile_disc(value, 0.5) AS median_value
        FROM samples GROUP BY ALL HAVING count(*) >= 30) USING (server, path))
FROM centred JOIN (
    SELECT server, path, quantile_disc(abs(value - median_value), 0.5) AS mad
    FROM centred GROUP BY ALL) USING (server, path)
WHERE mad > 0 AND abs(value - median_value) > 10 * mad
"""

HOURLY_COUNTER_VALUES = f"""
SELECT {_COUNTER} AS counter, date_trunc('hour', ts) AS hour_start,
       list_sort(list(cooked_value)) AS sorted_values
FROM ({FINITE_SAMPLES}) GROUP BY ALL
"""

EXACT_SERIES_COUNTS = f"""
SELECT {_COUNTER} AS counter, ts::DATE AS day, count(*) AS samples,
       count(DISTINCT (server, lower(path))) AS series_count, count(DISTINCT server) AS server_count
FROM counter_samples GROUP BY ALL
"""

SAMPLE_ARRIVAL_DELAYS = """
SELECT server, ts::DATE AS day, count(*) AS samples, count(*) FILTER (delay < 0) AS from_the_future,
       count(*) FILTER (delay > 30) AS over_30_s, count(*) FILTER (delay > 120) AS over_120_s,
       count(*) FILTER (delay > 600) AS over_600_s, count(*) FILTER (delay > 3600) AS over_3600_s,
       max(delay) AS max_delay_s
FROM (SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM counter_samples)
GROUP BY ALL
"""

DISK_FULL_FORECAST = rf"""
WITH instants AS (
    SELECT server, lower(instance_name) AS volume, ts, min(cooked_value) AS free
    FROM ({FINITE_SAMPLES}) WHERE ends_with(path, '\free megabytes') AND instance_name <> ''
    GROUP BY ALL),
aged AS (
    SELECT *, (epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY server, volume)) / 864e8 AS days
    FROM instants)
SELECT server, volume, count(*) AS samples, max(ts) AS last_ts, arg_max(free, ts) AS free_mb,
       if(count(DISTINCT free) = 1, 0, regr_slope(free, days)) AS mb_per_day,
       if(mb_per_day < -1, free_mb / -mb_per_day, NULL) AS days_left
FROM aged GROUP BY server, volume HAVING samples >= 10
"""
