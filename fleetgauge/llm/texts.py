"""Shared text, word and row identity definitions for the corpus operators, plus Python UDF helpers."""

import os
import struct
from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import partial
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, regexp_count, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_digest

# Words are delimited by ASCII whitespace, matching the behaviour of ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def word_count() -> Column:
    """Return the number of words in the ``text`` column, or 0 for null."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")


def normalize_text(text: bytes) -> bytes:
    """Lowercase A-Z and replace each non-alphanumeric ASCII character with a space."""
    return text.translate(_NORMALIZATION_TABLE)


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.frombuffer(b"".join(map(xxh3_64_digest, words)), np.uint64)


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every n-gram, given the output of ``hash_words``. The multiplier is 2**64 divided by the golden ratio."""
    return sliding_reduce(
        word_hashes,
        n,
        lambda left, right: (left ^ left >> 29) * np.uint64(0x9E3779B97F4A7C15) + right,
    )


def make_row_udf(
    function: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to each row of a batch.

    The UDF is marked non-deterministic only to stop the optimizer from evaluating it twice for a row.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(column.to_pylist() for column in columns))), arrow_type
        )

    return arrow_udf(apply, spark_type).asNondeterministic()


def make_chunked_row_udf(
    function: Callable[[Any], Any], return_type: str, chunk_size: int = 128
) -> Callable[..., Column]:
    """Create a single-column UDF like ``make_row_udf`` that yields large results ``chunk_size`` rows at a time."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                yield pa.array(
                    list(map(function, batch.slice(start, chunk_size).to_pylist())),
                    arrow_type,
                )

    return arrow_udf(apply, spark_type).asNondeterministic()


def make_worker_singleton[T](
    spark: SparkSession, factory: Callable[..., T], *args: Any
) -> Callable[[], T]:
    """Broadcast ``args`` and return a getter that lazily calls ``factory(*args)`` once per Python worker.

    The instance outlives the task that created it, so later tasks can reuse anything it has cached.
    """
    # Unlike the default broadcast pickler, cloudpickle can serialize classes that executors cannot import.
    broadcast = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(partial(factory, *args))}
    )

    def get_instance() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]

    return get_instance


class Memo(dict):
    """A bounded memoization cache for ``function`` with the lookup speed of a plain dict.

    The cache is cleared when it reaches ``limit`` entries. Keys longer than ``LONGEST_KEY`` are never cached.
    """

    LONGEST_KEY = 48

    def __init__(self, function: Callable[[Any], Any], limit: int):
        super().__init__()
        self.function = function
        self.limit = limit

    def __missing__(self, key: Hashable) -> Any:
        value = self.function(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


class PackedMemo:
    """A direct-mapped cache for a bytes-to-bytes ``function``, stored in a fixed-size buffer rather than as objects.

    Each slot holds the key length, value length, key and value, and is overwritten on a hash collision.
    """

    SLOT_BYTES = 40

    def __init__(self, function: Callable[[bytes], bytes], slots: int):
        self._function = function
        self._slots = slots
        self._buffer = bytearray(slots * self.SLOT_BYTES)

    def __getitem__(self, key: bytes) -> bytes:
        buffer = self._buffer
        offset = hash(key) % self._slots * self.SLOT_BYTES
        key_end = offset + 2 + buffer[offset]
        if key and buffer[offset + 2 : key_end] == key:
            return bytes(buffer[key_end : key_end + buffer[offset + 1]])
        value = self._function(key)
        if (size := 2 + len(key) + len(value)) <= self.SLOT_BYTES:
            buffer[offset : offset + size] = bytes((len(key), len(value))) + key + value
        return value


def pack_token_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def row_identity() -> Column:
    """Return a composite key that distinguishes documents even when ``doc_id`` is null or shared by several texts."""
    return F.struct("doc_id", xxhash64(text_bytes()).alias("text_hash")).alias(
        "identity"
    )


def select_by_identity(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``identity`` in ``identities``."""
    rows = docs.select(row_identity(), F.struct("*").alias("row")).dropDuplicates(
        ["identity"]
    )
    return rows.join(
        identities.select("identity").hint("merge"), "identity", "left_semi"
    ).select("row.*")
