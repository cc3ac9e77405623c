"""DuckDB reference queries for ``plans.availability``."""

from fleetgauge.plans.common_sql import (
    DATABASES,
    STATIC_TAGS,
    entries,
    points,
    without_blanks,
)

_LOCAL_REPLICAS = f"""
FROM {entries("replica_polls", "replicas")}
WHERE lower(replica_server_name) = lower(server) AND replica_id IS NOT NULL
"""

REPLICA_STATUS = f"""
SELECT s.*, replica_metadata_id, replica_server_name, owner_sid, endpoint_url, availability_mode,
       availability_mode_desc, failover_mode, failover_mode_desc, session_timeout,
       primary_role_allow_connections, primary_role_allow_connections_desc,
       secondary_role_allow_connections, secondary_role_allow_connections_desc,
       create_date, modify_date, backup_priority, read_only_routing_url
FROM {entries("replica_polls", "replica_states")} s
JOIN ({_LOCAL_REPLICAS}) USING (server, collected_at, replica_id)
"""

_REPLICA_STRING_COLUMNS = """
    replica_id group_id role_desc operational_state_desc connected_state_desc recovery_health_desc
    synchronization_health_desc last_connect_error_description replica_server_name endpoint_url
    availability_mode_desc failover_mode_desc primary_role_allow_connections_desc
    secondary_role_allow_connections_desc read_only_routing_url
"""

REPLICA_HISTORY = f"""
SELECT * EXCLUDE (owner_sid) REPLACE ({without_blanks(_REPLICA_STRING_COLUMNS)})
         RENAME (collected_at AS createddate)
FROM ({REPLICA_STATUS})
"""

REPLICA_METRICS = points(
    REPLICA_STATUS,
    "sqlserver.hadr.",
    "''",
    {
        "operstate": "coalesce(operational_state = 2, false)",
        "sync_health": "synchronization_health",
        "connected_state": "connected_state",
    },
)

DB_REPLICA_STATUS = f"""
SELECT server, collected_at, replica_server_name, replica_role, is_local_desc, name AS dbname,
       database_id, group_id, replica_id, group_database_id, is_local, synchronization_state,
       synchronization_state_desc, is_commit_participant, synchronization_health,
       synchronization_health_desc, database_state, database_state_desc, is_suspended, suspend_reason,
       suspend_reason_desc, recovery_lsn, truncation_lsn, last_sent_lsn, last_sent_time,
       last_received_lsn, last_received_time, last_hardened_lsn, last_hardened_time, last_redone_lsn,
       last_redone_time, log_send_queue_size, log_send_rate, redo_queue_size, redo_rate,
       filestream_send_rate, end_of_log_lsn, last_commit_lsn, last_commit_time,
       low_water_mark_for_ghosts
FROM {entries("replica_polls", "db_replica_states")}
JOIN (SELECT server, collected_at, replica_id, replica_server_name,
             coalesce(role_desc, 'DISCONNECTED') AS replica_role,
             if(is_local = 1, 'LOCAL', 'REMOTE') AS is_local_desc
      FROM ({REPLICA_STATUS})) USING (server, collected_at, replica_id)
JOIN ({DATABASES}) USING (server, database_id)
"""

_DATABASE_STRING_COLUMNS = """
    replica_server_name replica_role dbname group_id replica_id group_database_id
    synchronization_state_desc synchronization_health_desc database_state_desc suspend_reason_desc
"""

DB_REPLICA_HISTORY = f"""
SELECT * REPLACE ({without_blanks(_DATABASE_STRING_COLUMNS)}) RENAME (collected_at AS createddate)
FROM ({DB_REPLICA_STATUS})
"""

DB_REPLICA_METRICS = points(
    DB_REPLICA_STATUS,
    "sqlserver.hadr.",
    "coalesce('database:' || server || '.' || dbname, '')",
    {
        "last_commit_time": "round_even((epoch_us(collected_at) - epoch_us(last_commit_time)) / 1e6, 0)",
        "db_synchronization_state": "synchronization_state",
        "db_synchronization_health": "synchronization_health",
        "database_state": "database_state",
    },
)

AVAILABILITY_GAUGES = f"{REPLICA_METRICS} UNION ALL {DB_REPLICA_METRICS}"

_QUEUE_POINTS = points(
    f"""
    SELECT e.*, {STATIC_TAGS} || ['replica_id:' || replica_id, 'database_id:' || database_id,
                                  'state:' || database_state_desc] AS all_tags
    FROM {entries("replica_polls", "db_replica_states")} e LEFT JOIN servers USING (server)""",
    "sqlserver.hadr.",
    "array_to_string(list_sort(list_distinct(all_tags)), ',')",
    {
        name: name
        for name in (
            "log_send_queue_size",
            "log_send_rate",
            "redo_queue_size",
            "redo_rate",
        )
    },
)

QUEUE_GAUGES = (
    f"SELECT server, ts, metric, 'gauge' AS type, value, tags FROM ({_QUEUE_POINTS})"
)

REPLICA_FAILOVERS = f"""
SELECT server, replica_id, group_id, lag(collected_at) OVER w AS previous_at,
       collected_at AS changed_at, lag(role_desc) OVER w AS from_role, role_desc AS to_role
FROM ({REPLICA_STATUS}) WHERE role_desc IS NOT NULL
WINDOW w AS (PARTITION BY server, replica_id ORDER BY collected_at)
QUALIFY from_role <> to_role
"""

PRIMARY_CONFLICTS = f"""
WITH claims AS (
    SELECT group_id, date_trunc('hour', collected_at) AS hour_start, server,
           role_desc = 'PRIMARY' AS leads
    FROM ({REPLICA_STATUS}) WHERE role_desc IS NOT NULL AND group_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY group_id, server, replica_id, hour_start ORDER BY collected_at DESC) = 1)
SELECT group_id, hour_start, count(*) AS reporting, count(*) FILTER (leads) AS primaries,
       coalesce(string_agg(DISTINCT server, ',' ORDER BY server) FILTER (leads), '') AS primary_servers
FROM claims GROUP BY ALL HAVING primaries <> 1
"""

REPLICA_RECOVERY_TIMES = f"""
SELECT server, replica_id, database_id, dbname, collected_at::DATE AS day, count(*) AS polls,
       count(*) FILTER (log_send_queue_size > 0 AND log_send_rate = 0
                        OR redo_queue_size > 0 AND redo_rate = 0) AS stalled_polls,
       max(log_send_queue_size / nullif(log_send_rate, 0)) AS worst_send_s,
       max(redo_queue_size / nullif(redo_rate, 0)) AS worst_redo_s
FROM ({DB_REPLICA_STATUS}) WHERE replica_role = 'SECONDARY' GROUP BY ALL
"""

FAILOVER_DATA_LOSS = f"""
WITH commits AS (FROM {entries("replica_polls", "db_replica_states")} WHERE last_commit_time IS NOT NULL),
primaries AS (
    FROM commits SEMI JOIN (FROM ({REPLICA_STATUS}) WHERE role_desc = 'PRIMARY')
        USING (server, collected_at, replica_id)
    QUALIFY 1 = row_number() OVER (PARTITION BY server, collected_at, group_id, group_database_id
                                   ORDER BY last_commit_time DESC, replica_id DESC)),
losses AS (
    SELECT s.*, greatest(epoch_us(p.last_commit_time) - epoch_us(s.last_commit_time), 0) / 1e6 AS loss
    FROM commits s JOIN primaries p USING (server, collected_at, group_id, group_database_id)
    WHERE s.replica_id <> p.replica_id)
SELECT group_id, group_database_id, replica_id, collected_at::DATE AS day, count(*) AS polls,
       count(*) FILTER (loss > 60) AS polls_over_objective, max(loss) AS worst_loss_s,
       first(collected_at ORDER BY loss DESC, collected_at) AS worst_at
FROM losses GROUP BY ALL
"""

REPLICA_CONFIG_VERSIONS = f"""
WITH changes AS (
    SELECT *, (availability_mode, failover_mode, session_timeout, backup_priority)::VARCHAR AS config
    FROM ({_LOCAL_REPLICAS})
    QUALIFY config IS DISTINCT FROM
            lag(config) OVER (PARTITION BY server, replica_id ORDER BY collected_at))
SELECT server, replica_id, (row_number() OVER w)::INT AS version, availability_mode, failover_mode,
       session_timeout, backup_priority, collected_at AS valid_from,
       lead(collected_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY server, replica_id ORDER BY collected_at)
"""
