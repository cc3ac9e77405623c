"""Map each built-in query with an exact result to its reference SQL."""

from fleetgauge.plans import (
    availability,
    availability_sql,
    hosts,
    hosts_sql,
    replication,
    replication_sql,
    storage,
    storage_sql,
    transactions,
    transactions_sql,
    waits,
    waits_sql,
)

EXPECTED_SQL = {
    storage.file_io_stats: storage_sql.FILE_IO_STATS,
    storage.file_io_metrics: storage_sql.FILE_IO_METRICS,
    storage.disk_queue_metrics: storage_sql.DISK_QUEUE_METRICS,
    storage.interval_file_latency: storage_sql.INTERVAL_FILE_LATENCY,
    storage.slowest_files: storage_sql.SLOWEST_FILES,
    storage.database_growth: storage_sql.DATABASE_GROWTH,
    waits.wait_shares: waits_sql.WAIT_SHARES,
    waits.top_waits: waits_sql.TOP_WAITS,
    waits.wait_metrics: waits_sql.WAIT_METRICS,
    waits.interval_top_waits: waits_sql.INTERVAL_TOP_WAITS,
    waits.fleet_wait_rollup: waits_sql.FLEET_WAIT_ROLLUP,
    replication.replication_monitor_job: replication_sql.REPLICATION_GAUGES,
    replication.publication_history: replication_sql.PUBLICATION_HISTORY,
    replication.publication_metrics: replication_sql.PUBLICATION_METRICS,
    replication.subscription_backlog: replication_sql.SUBSCRIPTION_BACKLOG,
    replication.subscription_history: replication_sql.SUBSCRIPTION_HISTORY,
    replication.subscription_metrics: replication_sql.SUBSCRIPTION_METRICS,
    replication.subscription_alerts: replication_sql.SUBSCRIPTION_ALERTS,
    replication.stopped_repl_agents_job: replication_sql.STOPPED_AGENTS,
    replication.snapshot_agents_job: replication_sql.RUNNING_SNAPSHOT_AGENTS,
    replication.repl_error_ledger: replication_sql.ERROR_LEDGER,
    replication.repl_error_metrics: replication_sql.ERROR_METRICS,
    replication.replication_outages: replication_sql.REPLICATION_OUTAGES,
    replication.subscription_service_levels: replication_sql.SUBSCRIPTION_SERVICE_LEVELS,
    replication.repl_error_bursts: replication_sql.ERROR_BURSTS,
    replication.repl_error_signatures: replication_sql.ERROR_SIGNATURES,
    replication.backlog_at_error: replication_sql.BACKLOG_AT_ERROR,
    replication.replication_reach: replication_sql.REPLICATION_REACH,
    availability.availability_group_job: availability_sql.AVAILABILITY_GAUGES,
    availability.replica_status: availability_sql.REPLICA_STATUS,
    availability.replica_history: availability_sql.REPLICA_HISTORY,
    availability.replica_metrics: availability_sql.REPLICA_METRICS,
    availability.db_replica_status: availability_sql.DB_REPLICA_STATUS,
    availability.db_replica_history: availability_sql.DB_REPLICA_HISTORY,
    availability.db_replica_metrics: availability_sql.DB_REPLICA_METRICS,
    availability.wide_rows_to_points: availability_sql.QUEUE_GAUGES,
    availability.replica_failovers: availability_sql.REPLICA_FAILOVERS,
    availability.primary_conflicts: availability_sql.PRIMARY_CONFLICTS,
    availability.replica_recovery_times: availability_sql.REPLICA_RECOVERY_TIMES,
    availability.failover_data_loss: availability_sql.FAILOVER_DATA_LOSS,
    availability.replica_config_versions: availability_sql.REPLICA_CONFIG_VERSIONS,
    transactions.hourly_counter_delta: transactions_sql.HOURLY_COUNTER_DELTA,
    transactions.transaction_deviation: transactions_sql.TRANSACTION_DEVIATION,
    transactions.current_transaction_deviation: transactions_sql.CURRENT_DEVIATION,
    transactions.transaction_volume_job: transactions_sql.TRANSACTION_GAUGES,
    transactions.custom_counter_job: transactions_sql.CUSTOM_COUNTER_GAUGES,
    hosts.process_check_job: hosts_sql.PROCESS_CHECKS,
    hosts.disk_check_job: hosts_sql.DISK_CHECKS,
    hosts.host_check_delivery_job: hosts_sql.DELIVERED_HOST_CHECKS,
    hosts.process_descendants: hosts_sql.PROCESS_DESCENDANTS,
    hosts.process_incidents: hosts_sql.PROCESS_INCIDENTS,
    hosts.read_only_disks: hosts_sql.READ_ONLY_DISKS,
}
