"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "identity",
    "key",
    "draw",
    "size",
    "digest",
    "fingerprint",
    "spans",
    "found",
    "odd.name",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "ÄÖÜ äöü İstanbul ΣΑΣ straße",
    "non\u00a0breaking\u2003spaces\u0085and\x1fcontrols\x00",
    "日本語のテキスト 🙂🙂 e\u0301 J\u030c",
    "it's  <|endoftext|>  they'll\n\n\n  <|startoftext|><|ENDOFTEXT|> 12345 ...!?  ",
]


def prose(seed: int, words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def documents(rows: Iterable[Sequence], num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from rows of ``doc_id``, ``text`` and optionally ``source``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return SparkSession.active().createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(df: DataFrame) -> bool:
    """Return whether each of ``CONFLICTING_COLUMNS`` appears exactly once with its values unchanged."""
    table = df.toArrow()
    return all(set(table[name].to_pylist()) == {name} for name in CONFLICTING_COLUMNS)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())
