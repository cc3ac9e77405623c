"""Explicit schemas for all telemetry tables. Readers never use schema inference.

A ``*_polls`` row is one completed poll of one server, with an array column for each view that was read.
"""

from pyspark.sql.types import StructType

_POLL_KEYS_DDL = "server string, collected_at timestamp"

_TABLE_DDL = {
    "servers": """
        server string, tags array<string>,
        databases array<struct<database_id int, name string>>,
        jobs array<struct<job_id string, name string, description string, category_id int>>,
        job_categories array<struct<category_id int, name string>>""",
    "check_rules": """
        rule_id bigint, kind string, name string, tags array<string>,
        counter_name string, instance_name string, tag_by string,
        search_string array<string>, exact_match boolean, pid int, user_name string,
        collect_children boolean, warning array<int>, critical array<int>,
        use_mount boolean, all_partitions boolean, tag_by_filesystem boolean,
        excluded_filesystems array<string>, excluded_disks array<string>,
        excluded_disk_re string, excluded_mountpoint_re string,
        device_tag_re array<struct<pattern string, tags string>>""",
    "job_schedules": """
        server string, schedule_id bigint, job_id string, name string, enabled boolean,
        starts_at timestamp, every_s bigint, ends_at timestamp""",
    "counter_samples": """
        server string, ts timestamp, path string, instance_name string, cooked_value double,
        received_at timestamp""",
    "perf_counters": f"{_POLL_KEYS_DDL}, counter_name string, instance_name string, cntr_value bigint",
    "wait_stats": f"""{_POLL_KEYS_DDL},
        wait_type string, waiting_tasks_count bigint, wait_time_ms bigint,
        signal_wait_time_ms bigint""",
    "job_history": f"""{_POLL_KEYS_DDL},
        instance_id bigint, job_id string, step_id int, step_name string, message string,
        sql_message_id int, run_status int, run_date int, run_time int, run_duration int""",
    "repl_errors": f"""{_POLL_KEYS_DDL},
        id bigint, error_time timestamp, error_code string, error_text string, xact_seqno binary""",
    "io_polls": f"""{_POLL_KEYS_DDL},
        file_stats array<struct<
            database_id int, file_id int, num_of_reads bigint, num_of_writes bigint,
            io_stall_read_ms bigint, io_stall_write_ms bigint,
            io_stall_queued_read_ms bigint, io_stall_queued_write_ms bigint>>,
        master_files array<struct<
            database_id int, file_id int, physical_name string, type_desc string, size bigint>>,
        logical_disks array<struct<name string, current_disk_queue_length bigint>>""",
    "session_polls": f"""{_POLL_KEYS_DDL},
        requests array<struct<
            session_id int, database_id int, command string, total_elapsed_time bigint>>,
        sessions array<struct<session_id int, host_name string, login_name string>>""",
    "replication_polls": f"""{_POLL_KEYS_DDL},
        publications array<struct<
            publisher_db string, publication string, publication_id int, publication_type int,
            status int, warning int, worst_latency int, best_latency int, average_latency int,
            last_distsync timestamp, retention int, latencythreshold int, expirationthreshold int,
            agentnotrunningthreshold int, subscriptioncount int, runningdistagentcount int,
            snapshot_agentname string, logreader_agentname string, qreader_agentname string,
            worst_runspeedperf int, best_runspeedperf int, average_runspeedperf int,
            retention_period_unit int>>,
        subscriptions array<struct<
            publisher_db string, publication string, subscriber string, subscriber_db string,
            subtype int, publication_type int, status int, warning int, latency int,
            latencythreshold int, agentnotrunning int, agentnotrunningthreshold int,
            timetoexpiration int, expirationthreshold int, last_distsync timestamp,
            distribution_agentname string, mergeagentname string,
            mergesubscriptionfriendlyname string, mergeagentlocation string,
            mergeconnectiontype int, mergeperformance int, mergerunspeed double,
            mergerunduration int, monitorranking int, distributionagentid int,
            distributionagentprofileid int, mergeagentid int, mergeagentprofileid int,
            logreaderagentname string>>,
        pending_commands array<struct<
            publisher_db string, publication string, subscriber string, subscriber_db string,
            subtype int, pendingcmdcount bigint, estimatedprocesstime bigint>>,
        job_activity array<struct<
            session_id int, job_id string, run_requested_date timestamp,
            start_execution_date timestamp, stop_execution_date timestamp,
            next_scheduled_run_date timestamp>>""",
    "replica_polls": f"""{_POLL_KEYS_DDL},
        replicas array<struct<
            replica_id string, replica_server_name string, endpoint_url string,
            read_only_routing_url string, owner_sid binary, replica_metadata_id int,
            session_timeout int, backup_priority int, create_date timestamp, modify_date timestamp,
            availability_mode int, availability_mode_desc string,
            failover_mode int, failover_mode_desc string,
            primary_role_allow_connections int, primary_role_allow_connections_desc string,
            secondary_role_allow_connections int, secondary_role_allow_connections_desc string>>,
        replica_states array<struct<
            replica_id string, group_id string, is_local int, role int, role_desc string,
            operational_state int, operational_state_desc string,
            connected_state int, connected_state_desc string,
            recovery_health int, recovery_health_desc string,
            synchronization_health int, synchronization_health_desc string,
            last_connect_error_number int, last_connect_error_description string,
            last_connect_error_timestamp timestamp>>,
        db_replica_states array<struct<
            replica_id string, group_id string, group_database_id string, database_id int,
            is_local int, is_commit_participant int, is_suspended int,
            synchronization_state int, synchronization_state_desc string,
            synchronization_health int, synchronization_health_desc string,
            database_state int, database_state_desc string,
            suspend_reason int, suspend_reason_desc string,
            recovery_lsn decimal(25,0), truncation_lsn decimal(25,0), last_sent_lsn decimal(25,0),
            last_received_lsn decimal(25,0), last_hardened_lsn decimal(25,0),
            last_redone_lsn decimal(25,0), end_of_log_lsn decimal(25,0),
            last_commit_lsn decimal(25,0), last_sent_time timestamp, last_received_time timestamp,
            last_hardened_time timestamp, last_redone_time timestamp, last_commit_time timestamp,
            log_send_queue_size bigint, log_send_rate bigint, redo_queue_size bigint,
            redo_rate bigint, filestream_send_rate bigint, low_water_mark_for_ghosts bigint>>""",
    "host_polls": f"""{_POLL_KEYS_DDL},
        processes array<struct<pid int, ppid int, name string, cmdline string, user_name string>>,
        disks array<struct<
            device string, mountpoint string, filesystem string, is_physical boolean,
            options array<string>>>""",
}

TABLES = tuple(_TABLE_DDL)
POLL_TABLES = tuple(name for name in TABLES if name.endswith("_polls"))
STATIC_TABLES = ("servers", "check_rules", "job_schedules")
MEASUREMENT_TABLES = tuple(name for name in TABLES if name not in STATIC_TABLES)


def get_schema(table: str) -> StructType:
    return StructType.fromDDL(_TABLE_DDL[table])


def get_event_time_column(table: str) -> str:
    """Return the name of the event-time column, which records when a row was measured."""
    return "ts" if table == "counter_samples" else "collected_at"


def get_arrival_time_column(table: str) -> str:
    """Return the name of the arrival-time column, which records when a row reached the collector."""
    return "received_at" if table == "counter_samples" else "collected_at"
