"""Server dependency graphs built from replication and availability groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    greatest,
    inline,
    lit,
    lower,
    struct,
)

from fleetgauge.operators.graphs import (
    symmetrize_edges,
    find_component_roots,
    deduplicate_edges,
    shortest_paths,
)
from fleetgauge.operators.polls import get_latest_polls
from fleetgauge.operators.replication import filter_transactional
from fleetgauge.runtime import materialize


def _database_key(server_col: str, database_col: str) -> Column:
    return struct(lower(server_col).alias("server"), col(database_col).alias("db"))


def replication_reach(replication_polls: DataFrame) -> DataFrame:
    """Find all databases currently downstream of each published database, with minimum hops and latency."""
    subscriptions = get_latest_polls(replication_polls).select(
        "server", inline("subscriptions")
    )
    edges = (
        filter_transactional(subscriptions)
        .dropna(subset=["publisher_db", "subscriber", "subscriber_db"])
        .select(
            _database_key("server", "publisher_db").alias("source"),
            _database_key("subscriber", "subscriber_db").alias("target"),
            greatest("latency", lit(0)).alias("cost"),
        )
    )
    endpoint_cols = (
        col(f"{endpoint}.{field}").alias(f"{endpoint}_{field}")
        for endpoint in ("source", "target")
        for field in ("server", "db")
    )
    return shortest_paths(edges).select(
        *endpoint_cols, "hops", col("cost").alias("latency_s")
    )


def server_dependency_groups(
    servers: DataFrame, replication_polls: DataFrame, replica_polls: DataFrame
) -> DataFrame:
    """Assign each lowercased server name to its connected component, using all historical dependencies."""
    edges = (
        replication_polls.select(
            "server", explode_outer("subscriptions.subscriber").alias("peer")
        )
        .union(
            replica_polls.select(
                "server", explode_outer("replicas.replica_server_name")
            )
        )
        .union(servers.select("server", lit(None)))
        .select(lower("server").alias("node"), lower("peer").alias("other"))
    )
    edges = materialize(edges.distinct())
    nodes = (
        symmetrize_edges(deduplicate_edges(edges))
        .unionByName(edges.select("node"), allowMissingColumns=True)
        .groupBy("node")
        .agg(count("other").alias("neighbours"))
    )
    members = nodes.join(find_component_roots(edges), "node", "left").select(
        col("node").alias("server"),
        coalesce("root", "node").alias("group_name"),
        "neighbours",
    )
    sizes = members.groupBy("group_name").agg(count("*").alias("group_size"))
    return members.join(sizes, "group_name").select(
        "server", "group_name", "group_size", "neighbours"
    )
