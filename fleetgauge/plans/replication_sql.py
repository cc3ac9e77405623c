"""DuckDB SQL equivalents of ``plans.replication``."""

from fleetgauge.plans.common_sql import (
    DATABASES,
    JOBS,
    entries,
    latest,
    points,
    without_blanks,
)

SUBSCRIPTION = "publisher_db, publication, subscriber, subscriber_db, subtype"
SUBSCRIPTION_KEYS_NOT_NULL = (
    "publisher_db || publication || subscriber || subscriber_db || subtype IS NOT NULL"
)
ALERT_FLAGS = {
    "failed": "coalesce(status >= 4, false)",
    "error": "coalesce(monitorranking = 60, false)",
    "warning.perf": "coalesce(monitorranking = 56, false)",
    "warning.exp": "coalesce(monitorranking = 52, false)",
}
_DATABASE_TAG = "coalesce('database:' || server || '.' || publisher_db, '')"
_PUBLICATIONS = f"FROM {entries('replication_polls', 'publications')}"

PUBLICATION_HISTORY = f"""
SELECT server AS publisher, collected_at AS createddate, * EXCLUDE (server, collected_at) REPLACE (
    {without_blanks("publisher_db publication")},
    {without_blanks("snapshot_agentname logreader_agentname qreader_agentname")})
{_PUBLICATIONS}
"""

PUBLICATION_METRICS = points(
    _PUBLICATIONS,
    "sqlserver.repl.pub.",
    _DATABASE_TAG,
    {"status": "status", "failed": ALERT_FLAGS["failed"]},
)

SUBSCRIPTION_BACKLOG = f"""
SELECT server, collected_at, {SUBSCRIPTION}, * EXCLUDE (server, collected_at, {SUBSCRIPTION})
FROM {entries("replication_polls", "subscriptions")}
LEFT JOIN {entries("replication_polls", "pending_commands")}
    USING (server, collected_at, {SUBSCRIPTION})
WHERE publication_type = 0
"""

SUBSCRIPTION_HISTORY = f"""
SELECT server AS publisher, collected_at AS createddate,
       {without_blanks("publisher_db publication subscriber subscriber_db")},
       subtype, publication_type, status, warning, latency, latencythreshold, agentnotrunning,
       agentnotrunningthreshold, timetoexpiration, expirationthreshold, last_distsync,
       {without_blanks("distribution_agentname mergeagentname")},
       {without_blanks("mergesubscriptionfriendlyname mergeagentlocation")},
       mergeconnectiontype, mergeperformance, mergerunspeed, mergerunduration, monitorranking,
       NULL::VARCHAR AS distributionagentjobid, NULL::VARCHAR AS mergeagentjobid,
       distributionagentid, distributionagentprofileid, mergeagentid, mergeagentprofileid,
       {without_blanks("logreaderagentname")},
       pendingcmdcount AS pendingtransactions, estimatedprocesstime AS pendingtransactiontime
FROM ({SUBSCRIPTION_BACKLOG})
"""

SUBSCRIPTION_METRICS = points(
    SUBSCRIPTION_BACKLOG,
    "sqlserver.repl.sub.",
    _DATABASE_TAG,
    {
        **{name: name for name in ("status", "warning", "latency", "monitorranking")},
        "pendingtran": "pendingcmdcount",
        "pendingtrantime": "estimatedprocesstime",
    },
)

SUBSCRIPTION_ALERTS = points(
    SUBSCRIPTION_BACKLOG, "sqlserver.repl.sub.", _DATABASE_TAG, ALERT_FLAGS
)

REPLICATION_GAUGES = " UNION ALL ".join(
    [PUBLICATION_METRICS, SUBSCRIPTION_METRICS, SUBSCRIPTION_ALERTS]
)

_AGENT_ACTIVITY = f"{entries('replication_polls', 'job_activity')} JOIN ({JOBS}) USING (server, job_id)"

STOPPED_AGENTS = f"""
SELECT server, collected_at AS ts, job_id, job_name, category, run_requested_date,
       if(run_requested_date IS NULL, NULL, stop_execution_date) AS stop_execution_date,
       'sqlserver.repl.job_stop' AS metric,
       (run_requested_date IS NOT NULL AND stop_execution_date IS NOT NULL)::DOUBLE AS value
FROM {_AGENT_ACTIVITY} WHERE category IN ('REPL-LogReader', 'REPL-Distribution')
WINDOW w AS (PARTITION BY server, collected_at, job_id ORDER BY run_requested_date DESC NULLS LAST)
QUALIFY if(run_requested_date IS NULL, row_number() OVER w, rank() OVER w) = 1
"""

RUNNING_SNAPSHOT_AGENTS = f"""
SELECT *, 'sqlserver.REPL_Snapshot_Started' AS metric,
       (start_execution_date IS NOT NULL AND stop_execution_date IS NULL)::DOUBLE AS value
FROM (
    SELECT server, collected_at AS ts, job_id, job_name, session_id,
           if(session_id IS NULL, NULL, start_execution_date) AS start_execution_date,
           if(session_id IS NULL, NULL, stop_execution_date) AS stop_execution_date,
           if(session_id IS NULL, NULL, next_scheduled_run_date) AS next_scheduled_run_date
    FROM {_AGENT_ACTIVITY} WHERE category = 'REPL-Snapshot'
    QUALIFY row_number() OVER (
        PARTITION BY server, collected_at, job_id ORDER BY session_id DESC NULLS LAST) = 1)
"""

_ON_DISTRIBUTOR = f"""
server IN (SELECT server FROM ({DATABASES}) WHERE name = 'distribution' AND database_id > 1)
"""

ERROR_LEDGER = f"""
SELECT DISTINCT *, 0 AS sent FROM repl_errors e
WHERE error_time IS NOT NULL AND {_ON_DISTRIBUTOR} AND NOT EXISTS (
    FROM repl_errors p
    WHERE p.server = e.server AND p.error_time = e.error_time AND p.collected_at < e.collected_at)
"""

ERROR_METRICS = f"""
WITH ledger AS ({ERROR_LEDGER}),
messages AS (FROM ledger WHERE trim(error_text, ' ') <> ''),
polls AS (
    FROM (SELECT server, collected_at FROM io_polls
          UNION SELECT server, collected_at FROM repl_errors)
    WHERE {_ON_DISTRIBUTOR}),
newest AS (
    SELECT p.*, error_text
    FROM polls p JOIN ledger l ON l.server = p.server AND l.collected_at <= p.collected_at
    QUALIFY rank() OVER (PARTITION BY p.server, p.collected_at ORDER BY error_time DESC, id DESC) = 1),
heartbeats AS (
    FROM polls ANTI JOIN messages USING (server, collected_at)
    UNION SELECT server, collected_at FROM newest WHERE trim(error_text, ' ') = '')
SELECT server, collected_at AS ts, 'sqlserver.repl.errortext' AS metric, 1::DOUBLE AS value,
       'sqlserver:' || server || ',message:' || error_text AS tags
FROM messages
UNION ALL SELECT *, 'sqlserver.repl.errortext', 0, 'sqlserver:' || server FROM heartbeats
"""

REPLICATION_OUTAGES = f"""
WITH polls AS (
    SELECT *, lead(collected_at) OVER w AS next_at,
           count(*) FILTER (NOT {ALERT_FLAGS["failed"]}) OVER w AS healthy_so_far
    FROM ({SUBSCRIPTION_BACKLOG}) WHERE {SUBSCRIPTION_KEYS_NOT_NULL}
    WINDOW w AS (PARTITION BY server, {SUBSCRIPTION} ORDER BY collected_at))
SELECT server, {SUBSCRIPTION}, min(collected_at) AS started_at, max(collected_at) AS last_failed_at,
       last(next_at ORDER BY collected_at) AS recovered_at, count(*) AS polls,
       max(pendingcmdcount) AS peak_pending
FROM polls WHERE status >= 4 GROUP BY server, {SUBSCRIPTION}, healthy_so_far
"""

_ERRORS = "SELECT DISTINCT * EXCLUDE (collected_at) FROM repl_errors"

SUBSCRIPTION_SERVICE_LEVELS = f"""
SELECT server, {SUBSCRIPTION}, collected_at::DATE AS day, count(*) AS polls,
       count(*) FILTER (status >= 4) AS failed_polls,
       count(*) FILTER (latency > latencythreshold) AS slow_polls,
       100 - 100 * count(*) FILTER (status >= 4 OR latency > latencythreshold) / count(*) AS good_percent,
       max(latency) AS worst_latency_s
FROM {entries("replication_polls", "subscriptions")}
WHERE publication_type = 0 AND {SUBSCRIPTION_KEYS_NOT_NULL} GROUP BY ALL
"""

ERROR_BURSTS = f"""
WITH marked AS (
    SELECT *, error_time > lag(error_time) OVER (PARTITION BY server ORDER BY error_time)
                           + INTERVAL 5 MINUTE AS opens
    FROM ({_ERRORS}) WHERE error_time IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY server ORDER BY error_time) AS burst
    FROM marked),
counted AS (
    SELECT *, count(error_code) OVER (PARTITION BY server, burst, error_code) AS n FROM numbered)
SELECT server, min(error_time) AS started_at, max(error_time) AS ended_at, count(*) AS errors,
       first(error_code ORDER BY n DESC, error_code) AS top_code
FROM counted GROUP BY server, burst
"""

ERROR_SIGNATURES = rf"""
SELECT error_text.regexp_replace($$'[^']*'$$, '?', 'g').regexp_replace('[0-9]+', '#', 'g')
           .regexp_replace('[ \t\r\n]+', ' ', 'g').trim(' ').lower() AS signature,
       count(*) AS errors, count(DISTINCT server) AS server_count,
       min(error_time) AS first_seen, max(error_time) AS last_seen
FROM ({_ERRORS}) WHERE signature <> '' GROUP BY signature
"""

BACKLOG_AT_ERROR = """
WITH errors AS (SELECT DISTINCT server, id, error_time FROM repl_errors WHERE error_time IS NOT NULL),
polls AS (
    SELECT server, collected_at AS polled_at,
           coalesce(list_sum([p.pendingcmdcount FOR p IN pending_commands]), 0)::BIGINT AS pending,
           coalesce(len([1 FOR s IN subscriptions IF s.publication_type = 0 AND s.status >= 4]), 0)
               AS failed_subscriptions
    FROM replication_polls)
SELECT e.*, polled_at, pending AS pending_commands, failed_subscriptions
FROM errors e LEFT JOIN polls p
    ON p.server = e.server AND polled_at BETWEEN error_time - INTERVAL 2 HOUR AND error_time
QUALIFY row_number() OVER (PARTITION BY e.server, id, error_time ORDER BY polled_at DESC) = 1
"""

REPLICATION_REACH = f"""
WITH RECURSIVE edges AS (
    SELECT [lower(server), publisher_db] AS a, [lower(subscriber), subscriber_db] AS b,
           min(greatest(coalesce(latency, 0), 0))::BIGINT AS cost
    FROM {entries(latest("replication_polls"), "subscriptions")}
    WHERE publication_type = 0 AND publisher_db || subscriber || subscriber_db IS NOT NULL
    GROUP BY ALL),
paths AS (
    SELECT a, b, cost, [a, b] AS visited FROM edges WHERE a <> b
    UNION ALL
    SELECT p.a, e.b, p.cost + e.cost, list_append(visited, e.b)
    FROM paths p JOIN edges e ON e.a = p.b WHERE NOT list_contains(visited, e.b))
SELECT a[1] AS source_server, a[2] AS source_db, b[1] AS target_server, b[2] AS target_db,
       min(len(visited) - 1)::INT AS hops, min(cost) AS latency_s
FROM paths GROUP BY ALL
"""
