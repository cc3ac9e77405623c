"""General-purpose Column helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return is_true(condition).cast("int")


def explode_structs(structs: list[Column], schema: str) -> Column:
    """Explode the structs into one row each, casting their fields to the DDL ``schema`` by position."""
    typed_structs = [struct.cast(f"struct<{schema}>") for struct in structs]
    return inline(array(*typed_structs).cast(f"array<struct<{schema}>>"))
