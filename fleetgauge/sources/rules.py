"""Fleet-wide configuration from the ``check_rules`` table.

Rules are maintained manually and do not grow with fleet size. They are compiled into column expressions,
so their patterns are parsed once per task and applying them requires no join.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

MAX_RULES_PER_KIND = 5_000


@dataclass(frozen=True)
class CounterPathRule:
    """A monitored counter; ``name`` is its path, with ``*`` as a wildcard."""

    rule_id: int
    name: str | None = None


@dataclass(frozen=True)
class ProcessRule:
    """Process match criteria and the inclusive ``[low, high]`` ranges for a healthy process count."""

    rule_id: int
    name: str | None = None
    tags: Sequence[str | None] = ()
    search_string: Sequence[str | None] = ()
    exact_match: bool = True
    pid: int | None = None
    user_name: str | None = None
    collect_children: bool = False
    warning: Sequence[int | None] = ()
    critical: Sequence[int | None] = ()


@dataclass(frozen=True)
class DiskRule:
    """Disk filtering and naming options; ``device_tag_re`` holds (pattern, tags) pairs."""

    rule_id: int
    tags: Sequence[str | None] = ()
    use_mount: bool = False
    all_partitions: bool = False
    tag_by_filesystem: bool = False
    excluded_filesystems: Sequence[str | None] = ()
    excluded_disks: Sequence[str | None] = ()
    excluded_disk_re: str | None = None
    excluded_mountpoint_re: str | None = None
    device_tag_re: Sequence[tuple[str | None, str | None]] = ()


class Rules:
    """Typed access to a ``check_rules`` table. Null settings fall back to the rule class's defaults."""

    def __init__(self, table: DataFrame, max_rules: int = MAX_RULES_PER_KIND):
        self._table = table
        self._max_rules = max_rules

    def ignored_waits(self) -> list[str] | DataFrame:
        """Return the ignored wait types as a list, or as a DataFrame to join if there are too many to inline."""
        names_df = self._of_kind("ignored_wait").select("name").dropna()
        rows = names_df.take(self._max_rules + 1)
        return names_df if len(rows) > self._max_rules else [row.name for row in rows]

    def watched_paths(self) -> list[str]:
        return [rule.name for rule in self.counter_paths() if rule.name is not None]

    def counter_paths(self) -> list[CounterPathRule]:
        return self._typed("counter_path", CounterPathRule)

    def processes(self) -> list[ProcessRule]:
        return self._typed("process", ProcessRule)

    def disks(self) -> list[DiskRule]:
        return self._typed("disk", DiskRule)

    def custom_counters(self) -> DataFrame:
        """Return the custom counter rules as a DataFrame, since they can be applied with an equi-join."""
        return self._of_kind("custom_counter").select(
            "rule_id", "name", "counter_name", "instance_name", "tag_by"
        )

    def _of_kind(self, kind: str) -> DataFrame:
        return self._table.filter(col("kind") == kind)

    def _load(self, kind: str, columns: list[str]) -> list[Row]:
        rows = self._of_kind(kind).select(columns).take(self._max_rules + 1)
        if len(rows) > self._max_rules:
            raise ValueError(
                f"check_rules has more than {self._max_rules} rules of kind {kind}"
            )
        return rows

    def _typed(self, kind: str, rule_class: type) -> list:
        rows = self._load(kind, [field.name for field in fields(rule_class)])
        return [
            rule_class(
                **{
                    key: value
                    for key, value in row.asDict().items()
                    if value is not None
                }
            )
            for row in rows
        ]
