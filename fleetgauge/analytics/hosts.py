"""Host checks over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from fleetgauge.operators.sequences import next_non_null, scan_by_time
from fleetgauge.runtime import materialize


def process_incidents(check_results: DataFrame) -> DataFrame:
    """Group consecutive non-OK polls of a ``process_status`` check into incidents, with recovery times."""
    check_keys = ["server", "rule_id", "rule_name"]
    healthy = col("status") == "OK"
    recovered_at = next_non_null(when(healthy, col("collected_at")))
    polls = scan_by_time(
        materialize(check_results.drop("tags")),
        check_keys,
        "collected_at",
        recovered_at=recovered_at,
    )
    return (
        polls.filter(~healthy)
        .groupBy(*check_keys, "recovered_at")
        .agg(
            F.min("collected_at").alias("started_at"),
            count("*").alias("polls"),
            count_if(col("status") == "CRITICAL").alias("critical_polls"),
            F.min("process_count").alias("fewest_processes"),
            F.max("process_count").alias("most_processes"),
        )
    )
