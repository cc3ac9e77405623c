"""The metric point schema that every ``*_metrics`` operator returns.

``server string, ts timestamp, metric string, type string, value double, tags array<string>``
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_union, coalesce, col, concat, lit, when

from fleetgauge.defaults import DATABASE_TIER_TAGS
from fleetgauge.functions.columns import ColumnOrName, as_column
from fleetgauge.functions.tags import tag_list, tag_set, tag_value
from fleetgauge.operators.joins import join_dimension

POINT_COLUMNS = ["server", "ts", "metric", "type", "value", "tags"]


def to_gauge_points(
    df: DataFrame,
    metric: Column | str,
    value: ColumnOrName,
    tags: Column,
    *,
    time: str = "collected_at",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one gauge point per row, followed by the ``keep`` columns. A string ``metric`` is a literal name."""
    return df.select(
        "server",
        col(time).alias("ts"),
        lit(metric).alias("metric"),
        lit("gauge").alias("type"),
        as_column(value).cast("double").alias("value"),
        tags.alias("tags"),
        *keep,
    )


def to_points(
    df: DataFrame,
    measures: Mapping[str, ColumnOrName] | Sequence[str],
    tags: Column,
    prefix: str,
    *,
    time: str = "collected_at",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one point per row and non-null measure, named ``prefix`` plus the measure name.

    ``measures`` lists column names or maps names to expressions. Build ``tags`` with ``tag_list``.
    """
    if not isinstance(measures, Mapping):
        measures = {name: name for name in measures}
    measure_cols = [
        as_column(expr).cast("double").alias(prefix + name)
        for name, expr in measures.items()
    ]
    wide_df = df.select("server", time, tags.alias("tags"), *keep, *measure_cols)
    long_df = wide_df.unpivot(["server", time, "tags", *keep], None, "metric", "value")
    non_null_df = long_df.filter(col("value").isNotNull())
    return to_gauge_points(
        non_null_df, col("metric"), "value", col("tags"), time=time, keep=keep
    )


def with_static_tags(
    df: DataFrame, servers: DataFrame, default_env: str = "prod", time: str = "ts"
) -> DataFrame:
    """Add ``static_tags``: the server's distinct, sorted catalog tags, with a default ``env`` if missing."""
    default_tags = array(lit(f"env:{default_env}"))
    server_tags = tag_set("tags", when(tag_value("tags", "env").isNull(), default_tags))
    joined = join_dimension(
        df,
        servers.select("server", server_tags.alias("static_tags")),
        ["server"],
        "left",
        time,
    )
    return joined.withColumn("static_tags", coalesce("static_tags", default_tags))


def merge_static_tags(points: DataFrame) -> DataFrame:
    """Append ``static_tags`` to each point's tags, deduplicate them and drop the ``static_tags`` column."""
    return points.withColumn("tags", array_union("tags", "static_tags")).drop(
        "static_tags"
    )


def as_database_tier(points: DataFrame) -> DataFrame:
    """Append the database tier tags, then apply ``merge_static_tags``."""
    return merge_static_tags(
        points.withColumn("tags", concat("tags", tag_list(*DATABASE_TIER_TAGS)))
    )


def add_static_tags(
    points: DataFrame, servers: DataFrame, default_env: str = "prod"
) -> DataFrame:
    """Append the server's static tags to each point's own tags."""
    return merge_static_tags(with_static_tags(points, servers, default_env))


def build_snapshot_points(
    snapshot: DataFrame,
    servers: DataFrame,
    measures: Mapping[str, ColumnOrName] | Sequence[str],
    tag_columns: Mapping[str, ColumnOrName],
    prefix: str,
) -> DataFrame:
    """Build gauges from a snapshot, merging row tags (tag key to column) and static tags into one sorted set."""
    tagged = with_static_tags(snapshot, servers, time="collected_at")
    return to_points(
        tagged, measures, tag_set(tag_list(**tag_columns), "static_tags"), prefix
    )


def union_points(*points: DataFrame) -> DataFrame:
    """Union several DataFrames of points, keeping duplicates."""
    return reduce(DataFrame.unionByName, (df.select(POINT_COLUMNS) for df in points))
