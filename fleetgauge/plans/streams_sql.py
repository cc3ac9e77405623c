"""DuckDB SQL equivalents of ``plans.streams``, for results that differ from the batch jobs."""

from fleetgauge.plans.availability_sql import AVAILABILITY_GAUGES
from fleetgauge.plans.common_sql import FINITE_SAMPLES
from fleetgauge.plans.counters_sql import METRIC_NAME, SELECTED_SAMPLES
from fleetgauge.plans.replication_sql import (
    ALERT_FLAGS,
    ERROR_LEDGER,
    SUBSCRIPTION_KEYS_NOT_NULL,
    REPLICATION_GAUGES,
    SUBSCRIPTION,
    SUBSCRIPTION_BACKLOG,
)
from fleetgauge.plans.scheduler_sql import NEW_OR_RENEWED_ENTRIES, STARTED_AT
from fleetgauge.plans.storage_sql import FILE_IO_METRICS
from fleetgauge.plans.waits_sql import WAIT_METRICS

ON_TIME_COUNTER_METRICS = f"""
SELECT server, path, instance, date_trunc('minute', ts) AS ts, {METRIC_NAME} AS metric,
       avg(cooked_value) AS value, count(*) AS samples
FROM ({SELECTED_SAMPLES}) WHERE received_at <= ts + INTERVAL 2 MINUTE GROUP BY ALL
"""

CURRENT_COUNTERS = f"""
SELECT server, path, ts, cooked_value AS value FROM ({FINITE_SAMPLES})
QUALIFY row_number() OVER (PARTITION BY server, path ORDER BY ts DESC, cooked_value DESC) = 1
"""

JOB_STATUS_EVENTS = f"""
SELECT server, instance_id, collected_at AS ts, job_id, job_name, step_id, run_date,
       'sqlserver.job.status' AS metric, run_status::DOUBLE AS value
FROM ({NEW_OR_RENEWED_ENTRIES})
"""

ON_TIME_NEW_ERRORS = f"""
SELECT server, collected_at AS ts, id, error_time, error_text,
       'sqlserver.repl.errortext' AS metric, 1::DOUBLE AS value
FROM ({ERROR_LEDGER})
WHERE collected_at <= error_time + INTERVAL 24 HOUR AND trim(error_text, ' ') <> ''
"""

FAILURES_WITH_ERRORS = f"""
WITH failures AS (
    SELECT DISTINCT server, instance_id, job_id, {STARTED_AT} AS started_at FROM job_history
    WHERE step_id = 0 AND run_status = 0
      AND collected_at BETWEEN started_at AND started_at + INTERVAL 24 HOUR),
errors AS (
    SELECT DISTINCT server, id, error_time FROM repl_errors
    WHERE collected_at BETWEEN error_time AND error_time + INTERVAL 24 HOUR)
SELECT f.*, count(*) AS errors, min(error_time) AS first_error_time
FROM failures f JOIN errors e ON e.server = f.server
    AND error_time BETWEEN started_at - INTERVAL 10 MINUTE AND started_at + INTERVAL 10 MINUTE
GROUP BY ALL
"""

SNAPSHOT_GAUGES = f"{FILE_IO_METRICS} UNION ALL {WAIT_METRICS}"

HEALTH_GAUGES = f"{REPLICATION_GAUGES} UNION ALL {AVAILABILITY_GAUGES}"

ALERT_TRANSITIONS = " UNION ALL ".join(
    f"""
    SELECT server, {SUBSCRIPTION}, '{alert}' AS alert, collected_at AS ts,
           if({is_active}, 'raised', 'cleared') AS transition
    FROM ({SUBSCRIPTION_BACKLOG}) WHERE {SUBSCRIPTION_KEYS_NOT_NULL}
    QUALIFY {is_active} <> lag({is_active}, 1, false)
        OVER (PARTITION BY server, {SUBSCRIPTION} ORDER BY collected_at)"""
    for alert, is_active in ALERT_FLAGS.items()
)

NO_DATA_ALERTS = """
SELECT server, collected_at AS last_seen, collected_at + INTERVAL 2 HOUR AS alert_at,
       lead(collected_at) OVER (PARTITION BY server ORDER BY collected_at) AS resumed_at
FROM (SELECT DISTINCT server, collected_at FROM perf_counters)
QUALIFY coalesce(resumed_at, max(collected_at) OVER ()) > alert_at
"""
