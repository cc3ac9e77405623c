"""Validate a hand-written rules file and publish it as the ``check_rules`` table."""

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    from_json,
    json_object_keys,
    lit,
    regexp_count,
    size,
    when,
)

from fleetgauge.defaults import BENIGN_WAITS, WATCHED_COUNTERS
from fleetgauge.functions.columns import is_true
from fleetgauge.jobs.workspace import Workspace
from fleetgauge.operators.custom_counters import counter_rule_problem
from fleetgauge.sources.schemas import get_schema

KINDS = ("ignored_wait", "counter_path", "custom_counter", "process", "disk")
DEFAULT_NAMES = {"ignored_wait": BENIGN_WAITS, "counter_path": WATCHED_COUNTERS}
MAX_REPORTED_ERRORS = 20


class InvalidRules(ValueError):
    """Raised when a rules file fails validation. None of its rules are published."""


def publish_rules(path: str, out: Workspace) -> None:
    """Overwrite ``check_rules`` with the JSON array of rules at ``path``, if they are all valid.

    If the file has no ignored waits or no counter paths, the defaults for that kind are added with negative ids.
    """
    rules = _read(out.spark, path)
    _validate_settings(rules)
    _validate_patterns(rules)
    defaults = _default_rules(out.spark).join(rules, "kind", "left_anti")
    all_rules = rules.unionByName(defaults, allowMissingColumns=True)
    out.snapshot("check_rules.parquet").write(
        all_rules.select(get_schema("check_rules").names)
    )


def _read(spark: SparkSession, path: str) -> DataFrame:
    """Parse each rule into the schema columns, its ``unknown`` keys and the corrupt-record column ``mistyped``."""
    schema = get_schema("check_rules")
    files = spark.read.text(path, wholetext=True)
    # A file that is not a JSON array yields a single unparseable rule.
    rule_json = explode(coalesce(from_json("value", "array<string>"), array(lit("?"))))
    unknown_keys = array_except(json_object_keys("text"), lit(schema.names))
    options = {"columnNameOfCorruptRecord": "mistyped"}
    rule = from_json("text", schema.add("mistyped", "string"), options)
    parsed = files.select(rule_json.alias("text")).select(
        rule.alias("rule"), unknown_keys.alias("unknown")
    )
    return parsed.select("rule.*", "unknown")


def _validate_settings(rules: DataFrame) -> None:
    error_message = (
        when(col("mistyped").isNotNull(), "not JSON, or a setting of the wrong type")
        .when(size("unknown") > 0, concat_ws(" ", lit("unknown setting"), "unknown"))
        .when(
            col("rule_id").isNull() | (col("count") > 1), "needs a rule_id of its own"
        )
        .when(col("rule_id") < 0, "negative ids belong to the default rules")
        .when(
            ~is_true(col("kind").isin(*KINDS)),
            f"kind must be one of {', '.join(KINDS)}",
        )
        .when(col("kind") == "custom_counter", counter_rule_problem())
    )
    with_id_counts = rules.join(rules.groupBy("rule_id").count(), "rule_id", "left")
    errors = with_id_counts.select("rule_id", error_message.alias("problem")).dropna(
        subset="problem"
    )
    if error_rows := errors.distinct().orderBy("rule_id").take(MAX_REPORTED_ERRORS):
        raise InvalidRules(
            "; ".join(f"rule {rule_id}: {message}" for rule_id, message in error_rows)
        )


def _validate_patterns(rules: DataFrame) -> None:
    """Validate every regex by compiling it in Spark, which uses Java regex syntax rather than Python's."""
    pattern_arrays = array(
        when(~col("exact_match"), col("search_string")),
        array("excluded_disk_re", "excluded_mountpoint_re"),
        "device_tag_re.pattern",
    )
    patterns = rules.select(
        explode(flatten(array_compact(pattern_arrays))).alias("pattern")
    )
    try:
        patterns.filter(regexp_count(lit(""), "pattern") > 0).count()
    except PySparkException as error:
        raise InvalidRules(str(error)) from error


def _default_rules(spark: SparkSession) -> DataFrame:
    kind_name_pairs = [
        (kind, name) for kind, names in DEFAULT_NAMES.items() for name in names
    ]
    rules = [(-index, *rule) for index, rule in enumerate(kind_name_pairs, 1)]
    return spark.createDataFrame(
        rules, "rule_id bigint, kind string, name string"
    ).coalesce(1)
