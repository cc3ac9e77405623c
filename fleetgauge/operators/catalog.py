"""Dimension tables derived from the ``servers`` catalog. Ids are scoped to their server.

The catalog grows with the fleet, so it is joined with ``join_dimension`` and a broadcast is never forced.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, get, inline

from fleetgauge.functions.tags import tag_value
from fleetgauge.operators.joins import join_dimension, join_exploded_dimension


def get_databases(servers: DataFrame, name_column: str) -> DataFrame:
    """Return one row per database with ``server``, ``database_id`` and its name as ``name_column``."""
    return servers.select("server", inline("databases")).withColumnRenamed(
        "name", name_column
    )


def with_database_name(
    snapshot: DataFrame, servers: DataFrame, name_column: str, how: str = "left"
) -> DataFrame:
    """Add the database name for each snapshot row's ``database_id``."""
    return join_exploded_dimension(
        snapshot, get_databases(servers, name_column), ["server", "database_id"], how
    )


def jobs(servers: DataFrame) -> DataFrame:
    """Return all scheduled jobs. ``category`` and ``category_id`` are null if the category is not in the catalog."""
    # Look up the category within the row: a join would inflate even a small catalog's size estimate and
    # prevent a broadcast.
    matches = F.filter(
        "job_categories", lambda category: category["category_id"] == col("category_id")
    )
    exploded_jobs = servers.select("server", "job_categories", inline("jobs"))
    return exploded_jobs.withColumn("category", get(matches, 0)).select(
        "server",
        "job_id",
        col("name").alias("job_name"),
        "description",
        col("category.name").alias("category"),
        "category.category_id",
    )


def get_distributors(servers: DataFrame) -> DataFrame:
    """Return each ``server`` that hosts a ``distribution`` database."""
    is_distributor = exists(
        "databases", lambda db: (db["name"] == "distribution") & (db["database_id"] > 1)
    )
    return servers.filter(is_distributor).select("server")


def filter_to_distributors(df: DataFrame, servers: DataFrame) -> DataFrame:
    return join_dimension(df, get_distributors(servers), ["server"], "left_semi")


def tag_columns(servers: DataFrame, *keys: str) -> DataFrame:
    """Return ``server`` and one column per key, holding the value of the first static tag with that key."""
    return servers.select(
        "server", *(tag_value("tags", key).alias(key) for key in keys)
    )
