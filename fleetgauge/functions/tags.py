"""Column expressions for ``key:value`` tags, stored as arrays rather than maps because keys may repeat."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    sort_array,
    substr,
)

from fleetgauge.functions.columns import ColumnOrName, as_column


def tag(key: str, value: ColumnOrName) -> Column:
    """Return a ``key:value`` tag, or null if the value is null."""
    return concat(lit(f"{key}:"), as_column(value).cast("string"))


def tag_list(*literal_tags: str | None, **values: ColumnOrName) -> Column:
    """Build an array of the literal tags followed by one tag per keyword argument, skipping null values."""
    literal_array = lit([text for text in literal_tags if text is not None]).cast(
        "array<string>"
    )
    if not values:
        return literal_array
    # Use array_remove because array_compact would disable whole-stage codegen for the projection.
    tags_or_empty = (
        coalesce(tag(key, value), lit("")) for key, value in values.items()
    )
    keyword_tags = array_remove(array(*tags_or_empty), "")
    return concat(literal_array, keyword_tags) if literal_tags else keyword_tags


def tag_value(tags: ColumnOrName, key: str) -> Column:
    """Return the value of the first tag with this key, or null if there is none."""
    first_match = get(F.filter(tags, lambda text: text.startswith(f"{key}:")), 0)
    return substr(first_match, lit(len(key) + 2))


def tag_set(*tag_arrays: ColumnOrName) -> Column:
    """Merge tag arrays, deduplicate and sort by code point. Null arrays and tags are skipped."""
    merged = flatten(array_compact(array(*tag_arrays)))
    return sort_array(array_distinct(array_compact(merged)))
