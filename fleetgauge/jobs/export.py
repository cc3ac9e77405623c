"""Export points as files of JSON series documents that other tools can load into a metrics service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, monotonically_increasing_id

from fleetgauge.sinks.series import (
    MAX_SERIES_PER_DOCUMENT,
    parse_series,
    series_payloads,
)
from fleetgauge.sinks.tables import GZIP_OPTIONS, MAX_ROWS_PER_FILE, SnapshotTable


def export_series(
    points: DataFrame, folder: str, batch_size: int = MAX_SERIES_PER_DOCUMENT
) -> None:
    """Write gzip files with one UTF-8 JSON document per line, replacing any previous export."""
    documents = series_payloads(points, batch_size).select("body")
    # Gzip files are not splittable, so cap the points per file at the row limit for table files.
    options = {
        **GZIP_OPTIONS,
        "maxRecordsPerFile": max(MAX_ROWS_PER_FILE // batch_size, 1),
    }
    SnapshotTable(points.sparkSession, folder, fmt="text", write_options=options).write(
        documents
    )


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the current export back into one row per series."""
    lines = SnapshotTable(spark, folder, fmt="text").read()
    document_id = concat_ws("#", "_metadata.file_name", monotonically_increasing_id())
    return parse_series(lines.withColumn("document_id", document_id))
