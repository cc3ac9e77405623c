"""Availability group transforms. Each member reports all replicas but is authoritative only for its own."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, concat, lit, lower, when

from fleetgauge.defaults import METRIC_PREFIX
from fleetgauge.functions.columns import flag
from fleetgauge.functions.numbers import to_decimal
from fleetgauge.functions.tags import tag_list
from fleetgauge.functions.times import MICROS_PER_SECOND, micros_between
from fleetgauge.operators import catalog
from fleetgauge.operators.points import to_points
from fleetgauge.operators.polls import (
    POLL_KEYS,
    to_history_rows,
    entries,
    join_entries,
    explode_keyed_entries,
)

REPLICA_KEY = [*POLL_KEYS, "replica_id"]
ONLINE = 2

# Replica settings and database fields stored in the history tables, in column order.
_REPLICA_SETTINGS = """
    replica_metadata_id replica_server_name owner_sid endpoint_url availability_mode
    availability_mode_desc failover_mode failover_mode_desc session_timeout
    primary_role_allow_connections primary_role_allow_connections_desc
    secondary_role_allow_connections secondary_role_allow_connections_desc create_date modify_date
    backup_priority read_only_routing_url
""".split()
_DATABASE_FIELDS = """
    database_id group_id replica_id group_database_id is_local synchronization_state
    synchronization_state_desc is_commit_participant synchronization_health
    synchronization_health_desc database_state database_state_desc is_suspended suspend_reason
    suspend_reason_desc recovery_lsn truncation_lsn last_sent_lsn last_sent_time last_received_lsn
    last_received_time last_hardened_lsn last_hardened_time last_redone_lsn last_redone_time
    log_send_queue_size log_send_rate redo_queue_size redo_rate filestream_send_rate end_of_log_lsn
    last_commit_lsn last_commit_time low_water_mark_for_ghosts
""".split()


def get_local_replicas(replica_polls: DataFrame) -> DataFrame:
    """Return the settings of the replicas hosted on the polled server."""
    local_replicas = F.filter(
        "replicas", lambda r: lower(r["replica_server_name"]) == lower("server")
    )
    return explode_keyed_entries(
        replica_polls.withColumn("replicas", local_replicas), "replicas", ["replica_id"]
    )


def replica_status(replica_polls: DataFrame) -> DataFrame:
    """Return the state and settings of each server's local replicas, omitting replicas with no state."""
    states = explode_keyed_entries(replica_polls, "replica_states", ["replica_id"])
    return join_entries(
        states,
        get_local_replicas(replica_polls).select(*REPLICA_KEY, *_REPLICA_SETTINGS),
        ["replica_id"],
    )


def replica_history(status: DataFrame) -> DataFrame:
    """Build a history row for each replica. The owner's security identifier (SID) is never stored."""
    return to_history_rows(status.drop("owner_sid"))


def replica_metrics(status: DataFrame, prefix: str = METRIC_PREFIX) -> DataFrame:
    """Build metric points for each replica's online status, synchronization health and connection state."""
    measures = {
        "operstate": flag(col("operational_state") == ONLINE),
        "sync_health": "synchronization_health",
        "connected_state": "connected_state",
    }
    return to_points(status, measures, tag_list(), f"{prefix}hadr.")


def db_replica_status(replica_polls: DataFrame, servers: DataFrame) -> DataFrame:
    """Return the state, log positions and queues of each cataloged database on a server's local replicas."""
    replicas = replica_status(replica_polls).select(
        *REPLICA_KEY,
        "replica_server_name",
        coalesce("role_desc", lit("DISCONNECTED")).alias("replica_role"),
        when(col("is_local") == 1, "LOCAL").otherwise("REMOTE").alias("is_local_desc"),
    )
    descriptive_columns = [
        "replica_server_name",
        "replica_role",
        "is_local_desc",
        "dbname",
    ]
    db_states = join_entries(
        entries(replica_polls, "db_replica_states"), replicas, ["replica_id"]
    )
    enriched = catalog.with_database_name(db_states, servers, "dbname", "inner")
    return enriched.select(*POLL_KEYS, *descriptive_columns, *_DATABASE_FIELDS)


def db_replica_history(status: DataFrame) -> DataFrame:
    """Build a history row for each database replica."""
    return to_history_rows(status)


def db_replica_metrics(status: DataFrame, prefix: str = METRIC_PREFIX) -> DataFrame:
    """Build metric points for each database's states and commit lag at poll time (seconds, rounded half to even)."""
    lag_seconds = (
        to_decimal(micros_between("last_commit_time", "collected_at"))
        / MICROS_PER_SECOND
    )
    measures = {
        "last_commit_time": bround(lag_seconds),
        "db_synchronization_state": "synchronization_state",
        "db_synchronization_health": "synchronization_health",
        "database_state": "database_state",
    }
    tags = tag_list(database=concat("server", lit("."), "dbname"))
    return to_points(status, measures, tags, f"{prefix}hadr.")
