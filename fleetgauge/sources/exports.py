"""Readers for the files that collectors export.

These use Structured Streaming so that Spark tracks which files have been processed. Malformed records
are kept, with their raw text in the ``unreadable`` column.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    nullif,
    regexp_extract,
    when,
)

from fleetgauge.runtime import configure_session
from fleetgauge.sources.schemas import POLL_TABLES, get_schema

_PERMISSIVE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unreadable"}

# CSV follows RFC 4180, with a header. The null sentinel never occurs in the data, so "" stays distinct from null.
_COUNTER_FORMATS = {
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "nullValue": "\0",
        **_PERMISSIVE_OPTIONS,
    },
    "json": _PERMISSIVE_OPTIONS,
    "parquet": {},
}


def read_counter_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream samples from all CSV, JSON Lines and Parquet files under ``path``, each with its source ``file``."""
    configure_session(spark)
    schema = get_schema("counter_samples").add("unreadable", "string")
    streams = (
        spark.readStream.format(fmt)
        .schema(schema)
        .options(recursiveFileLookup=True, pathGlobFilter=f"*.{fmt}{{,.gz}}", **options)
        .load(path)
        .withColumn("file", col("_metadata.file_path"))
        for fmt, options in _COUNTER_FORMATS.items()
    )
    return reduce(DataFrame.union, streams)


def read_poll_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream one row per line under ``path/<poll table>/<yyyy-mm-dd>/``, with ``source``, ``day`` and ``file``.

    Each line is parsed into a struct column named after its table. The date directory may also be named
    ``day=<yyyy-mm-dd>``. Lines from files outside this layout go to ``unreadable``.
    """
    configure_session(spark)
    file_path = col("_metadata.file_path")
    path_pattern = rf"/({'|'.join(POLL_TABLES)})/(?:day=)?(\d{{4}}-\d\d-\d\d)/[^/]+$"
    lines_df = (
        spark.readStream.option("recursiveFileLookup", True)
        .text(path)
        .select(
            nullif(regexp_extract(file_path, path_pattern, 1), lit("")).alias("source"),
            regexp_extract(file_path, path_pattern, 2).try_cast("date").alias("day"),
            file_path.alias("file"),
            "value",
        )
    )
    parsed_df = lines_df.withColumns(
        {table: _parse_poll(table) for table in POLL_TABLES}
    )
    polls_df = parsed_df.withColumns(
        {table: _null_if_malformed(col(table)) for table in POLL_TABLES}
    )
    server = coalesce(*(col(table)["server"] for table in POLL_TABLES))
    return polls_df.withColumn("unreadable", when(server.isNull(), col("value"))).drop(
        "value"
    )


def _parse_poll(table: str) -> Column:
    schema = get_schema(table).add("unreadable", "string")
    return when(col("source") == table, from_json("value", schema, _PERMISSIVE_OPTIONS))


def _null_if_malformed(poll: Column) -> Column:
    has_required_fields = poll["server"].isNotNull() & poll["collected_at"].isNotNull()
    return when(
        poll["unreadable"].isNull() & has_required_fields, poll.dropFields("unreadable")
    )
