"""Poll the live fleet once and write the results to the tables that ``Telemetry`` reads."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, collect_set, lit

from fleetgauge.jobs.workspace import Workspace
from fleetgauge.operators.catalog import get_distributors
from fleetgauge.operators.extents import Extent
from fleetgauge.operators.polls import POLL_KEYS, get_latest_polls
from fleetgauge.runtime import run_in_parallel, materialize
from fleetgauge.sinks.tables import HistoryTable
from fleetgauge.sources.live import (
    STATUS_OK,
    REPLICATION_VIEWS,
    SYSTEM_VIEWS,
    Polling,
    Views,
    poll_servers,
)


def get_extract_table(out: Workspace, table: str) -> HistoryTable:
    return out.history(f"{table}.parquet", "collected_at")


def extract_live(
    inventory: DataFrame,
    polling: Polling,
    started_at: datetime,
    out: Workspace,
    views: Views = SYSTEM_VIEWS,
) -> DataFrame:
    """Poll every server once and return the ``status`` of each ``view``, also recording it in ``extract_log``.

    If a view fails, only its target table is skipped for that server, since missing rows in a partial poll would
    look like an empty result. Rerunning with the same ``started_at`` polls only the tables still missing.
    """
    log = out.history("extract_log", "started_at")
    if log.exists():
        previous_statuses = log.read([started_at.astimezone(UTC).date()]).filter(
            col("started_at") == started_at
        )
        loaded_tables = (
            _get_complete_tables(previous_statuses)
            .groupBy("server")
            .agg(collect_set("table").alias("skip"))
        )
        inventory = inventory.join(loaded_tables, "server", "left")
    poll_results = materialize(poll_servers(inventory, polling, views))
    statuses = (
        poll_results.dropna(subset="status")
        .drop(*views)
        .withColumn("started_at", lit(started_at))
    )
    extent = Extent(statuses)

    def write_table(table: str) -> None:
        complete_polls = _get_complete_tables(statuses).filter(col("table") == table)
        df = (
            poll_results.filter(col(table).isNotNull())
            .select(f"{table}.*")
            .join(complete_polls, POLL_KEYS, "left_semi")
        )
        get_extract_table(out, table).append_new(df, POLL_KEYS, extent)

    run_in_parallel(out.spark, *(partial(write_table, table) for table in views))
    log.write(statuses)
    return statuses


def _get_complete_tables(statuses: DataFrame) -> DataFrame:
    """Return the tables in each poll whose views were all read successfully."""
    return (
        statuses.groupBy(*POLL_KEYS, "table")
        .agg(bool_and(col("status") == STATUS_OK).alias("is_whole"))
        .filter("is_whole")
    )


def publish_catalog(inventory: DataFrame, out: Workspace) -> DataFrame:
    """Overwrite and return ``servers``: the inventory's ``tags`` joined to each server's latest catalog poll."""
    polls = get_extract_table(out, "catalog_polls")
    catalog = out.snapshot("servers.parquet")
    candidate_polls = polls.read(after=catalog.note("polls_through", -1))
    if catalog.exists():
        candidate_polls = candidate_polls.unionByName(catalog.read().drop("tags"))
    updated_catalog = inventory.select("server", "tags").join(
        get_latest_polls(candidate_polls), "server", "left"
    )
    catalog.write(updated_catalog, polls_through=polls.loads()[-1])
    return catalog.read().drop("collected_at")


def extract_fleet(
    inventory: DataFrame, polling: Polling, started_at: datetime, out: Workspace
) -> DataFrame:
    """Poll every server, publish the ``servers`` catalog, then poll the distributors' replication views."""
    system_statuses = extract_live(inventory, polling, started_at, out, SYSTEM_VIEWS)
    distributors = inventory.join(
        get_distributors(publish_catalog(inventory, out)), "server", "left_semi"
    )
    return system_statuses.union(
        extract_live(distributors, polling, started_at, out, REPLICATION_VIEWS)
    )
