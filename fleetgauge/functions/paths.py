r"""Column expressions for file paths and counter paths (``\\host\object(instance)\counter``)."""

import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, replace, substring_index

from fleetgauge.functions.columns import ColumnOrName, as_column

# The possessive quantifier prevents a wildcard from matching part of the host.
_OPTIONAL_HOST = r"(?:\\\\[^\\]+)?+"

# Character replacements for converting a counter name to a metric name.
_METRIC_NAME_REPLACEMENTS = {".": "", " ": "_", "/": "_", "%": "pct"}


def last_segment(path: ColumnOrName) -> Column:
    """Return the text after the last backslash, or the whole path if there is none."""
    return substring_index(path, "\\", -1)


def is_counter_path(path: ColumnOrName) -> Column:
    """Check that the path consists of an optional host, an object and a counter, all non-empty."""
    return as_column(path).rlike(rf"\A{_OPTIONAL_HOST}\\[^\\]+\\[^\\]+\z")


def matches_counters(path: ColumnOrName, patterns: Iterable[str]) -> Column:
    """Check whether the path matches any pattern, ignoring host and case. ``*`` matches any text."""
    # Patterns that differ only after their last wildcard share one regex branch to reduce backtracking.
    suffixes_by_prefix = defaultdict(list)
    for pattern in patterns:
        *prefix_parts, suffix = map(re.escape, pattern.lower().split("*"))
        suffixes_by_prefix["".join(f"{part}.*?" for part in prefix_parts)].append(
            suffix
        )
    if not suffixes_by_prefix:
        return lit(False)
    branches = "|".join(
        f"{prefix}(?:{'|'.join(suffixes)})"
        for prefix, suffixes in suffixes_by_prefix.items()
    )
    return lower(path).rlike(rf"(?s)\A{_OPTIONAL_HOST}(?:{branches})\z")


def counter_name(path: ColumnOrName) -> Column:
    """Extract the lowercase counter name from a path, without the host, object or instance."""
    return lower(last_segment(path))


def counter_metric_name(path: ColumnOrName, prefix: str) -> Column:
    """Build a counter's metric name, e.g. ``Avg. Disk sec/Read`` becomes ``<prefix>avg_disk_sec_read``."""
    name = counter_name(path)
    for character, replacement in _METRIC_NAME_REPLACEMENTS.items():
        name = replace(name, lit(character), lit(replacement))
    return concat(lit(prefix), name)
