"""The metrics service's wire format.

``{"series":[{"metric":"m","points":[[epoch_s,value]],"host":"h","tags":["k:v"]}, ...]}``
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.times import time_bucket

MAX_SERIES_PER_DOCUMENT = 500
MAX_BYTES_PER_DOCUMENT = 1_000_000

# SQL expressions that identify a point's source file and row index.
FILE_ORIGIN_EXPRS = (
    "xxhash64(_metadata.file_path) AS origin",
    "_metadata.row_index AS position",
)

_OPENING, _CLOSING = '{"series":[', "]}"
_BODY_SCHEMA = """
    series array<struct<
        metric string, points array<array<double>>, host string, tags array<string>>>"""


def _series_json() -> Column:
    """Serialize a point as one JSON series. Variant casts keep the timestamp an integer next to the double value."""
    epoch_s = time_bucket("ts", timedelta(seconds=1))
    pair = array(epoch_s.cast("variant"), col("value").cast("variant"))
    host = col("server").alias("host")
    return to_json(struct("metric", array(pair).alias("points"), host, "tags"))


def single_series_body() -> Column:
    """Build a document body containing only the current row's point."""
    return concat(lit(_OPENING), _series_json(), lit(_CLOSING))


def split_body(body: str) -> list[str]:
    """Split a document body into one JSON string per series."""
    encoder = json.JSONEncoder(ensure_ascii=False, separators=(",", ":"))
    return [encoder.encode(series) for series in json.loads(body)["series"]]


def build_body(series: Sequence[str]) -> str:
    """Build a document body from serialized series, as returned by ``split_body``."""
    return _OPENING + ",".join(series) + _CLOSING


def series_payloads(
    points: DataFrame,
    batch_size: int = MAX_SERIES_PER_DOCUMENT,
    max_bytes: int = MAX_BYTES_PER_DOCUMENT,
) -> DataFrame:
    """Pack points into documents (``document_id``, ``body``) of at most ``batch_size`` series.

    A document exceeds ``max_bytes`` only if it contains a single series, so a rejected oversized
    document does not block other points. Null and non-finite values are dropped because they are not
    valid JSON numbers. Points are packed within each partition, without a shuffle.

    Document IDs are derived from the points' ``origin`` and first and last ``position``. For stored points,
    add these columns with ``FILE_ORIGIN_EXPRS``. Without them, IDs are unique to this call. If an ``entry``
    column identifies each point's source ledger row, every document lists those rows in ``entries``.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    if "origin" not in points.columns:
        call_id = xxhash64(lit(uuid.uuid4().hex))
        points = points.withColumns(
            {"origin": call_id, "position": monotonically_increasing_id()}
        )
    columns = ["origin", "position", _series_json().alias("series")]
    schema = StructType().add("document_id", "string").add("body", "string")
    if "entry" in points.columns:
        columns.append("entry")
        schema.add("entries", ArrayType(points.schema["entry"].dataType))
    series_df = points.filter(is_finite("value")).select(columns)
    return series_df.mapInArrow(
        partial(_pack_documents, size=batch_size, max_bytes=max_bytes), schema
    )


def _pack_documents(
    batches: Iterator[pa.RecordBatch], size: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack series into documents, producing the same documents regardless of Arrow batch boundaries."""
    remainder = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*remainder, batch])
        offsets = list(_find_document_offsets(rows, size, max_bytes))
        remainder = [rows.slice(offsets[-1])]
        if len(offsets) > 1:
            yield _build_documents(rows, offsets)
    for rows in remainder:
        yield _build_documents(rows, [0, len(rows)])


def _find_document_offsets(
    batch: pa.RecordBatch, size: int, max_bytes: int
) -> Iterator[int]:
    """Yield each document's start offset, splitting at the series or byte limit and when ``origin`` changes."""
    origins = batch["origin"].to_numpy()
    origin_ends = [*np.flatnonzero(origins[1:] != origins[:-1]) + 1, len(batch)]
    byte_offsets = np.append(
        0, np.cumsum(pc.binary_length(batch["series"]).to_numpy() + len(","))
    )
    available_bytes = max_bytes - len(_OPENING + _CLOSING)
    start = 0
    for end in origin_ends:
        while start < end:
            yield start
            overflow_index = (
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + available_bytes, "right"
                )
                - 1
            )
            start = min(end, start + size, max(overflow_index, start + 1))


def _build_documents(batch: pa.RecordBatch, boundaries: list[int]) -> pa.RecordBatch:
    """Build one document from the rows between each pair of consecutive ``boundaries``."""
    origins = batch["origin"].to_numpy().view(np.uint64)
    positions = batch["position"].to_numpy()
    ids = [
        f"{origins[start]:016x}-{positions[start]}-{positions[end - 1]}"
        for start, end in pairwise(boundaries)
    ]
    offsets = pa.array(boundaries, pa.int32())
    joined_series = pc.binary_join(
        pa.ListArray.from_arrays(offsets, batch["series"]), ","
    )
    documents = {
        "document_id": ids,
        "body": pc.binary_join_element_wise(_OPENING, joined_series, _CLOSING, ""),
    }
    if "entry" in batch.schema.names:
        documents["entries"] = pa.ListArray.from_arrays(offsets, batch["entry"])
    return pa.record_batch(documents)


def parse_series(documents_df: DataFrame) -> DataFrame:
    """Parse documents into one row per series, as the service would see them."""
    parsed = from_json("body", _BODY_SCHEMA, {"mode": "FAILFAST"})
    return documents_df.select("document_id", inline(parsed["series"])).select(
        "document_id",
        "host",
        "metric",
        col("points")[0][0].cast("bigint").alias("epoch_s"),
        col("points")[0][1].alias("value"),
        "tags",
    )
