"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Candidates and queries are sorted along several Hilbert curves by range partitioning. On each curve, a query
is scored against the candidate blocks within a window around its own key. The results from all curves are
merged and ranked by exact inner product.

The required window size depends on the data: small for clustered vectors, and a sizeable fraction of the
table for unstructured ones. It is therefore calibrated to reach the target recall against the exact
neighbours of a small sample of probe queries.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    percentile,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    xxhash64,
)

from fleetgauge.functions.numbers import is_finite
from fleetgauge.llm.hilbert import Curve
from fleetgauge.operators.joins import salted_join
from fleetgauge.operators.sequences import running_sum, scan_by_range
from fleetgauge.runtime import materialize, create_empty_df, materialize_as_parquet

SCORED_SCHEMA = "query_id bigint, vec_id bigint, score double"
NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
MAX_BLOCK_ROWS = 4096
QUERIES_PER_BLOCK = 1024


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. ``recall`` is the target recall, ignored if ``window`` (rows on each side) is set.

    The curves are fitted on ``sample_rows`` candidates, and the window is calibrated on ``probes`` queries.
    """

    k: int = 20
    curves: int = 12
    recall: float = 0.94
    window: int | None = None
    sample_rows: int = 4096
    probes: int = 256
    seed: int = 42


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the approximate top ``k`` of ``vectors`` by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, ``rank``
    (1-based, ties broken by smaller id), ``vec_id`` and a double-precision ``score``. A query never matches its
    own id. Rows are dropped if the id is null or the vector is null, all zeros or has a non-finite element.
    Duplicate ids are deduplicated to their greatest vector, and short vectors are zero-padded. The result is
    empty if there are no candidates or no queries.
    """
    candidates = materialize(_limit_duplicates(_clean_vectors(vectors), config.k + 1))
    queries = materialize(_clean_vectors(queries))
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    dimension, max_norm = candidates.agg(
        F.max(size("embedding")), sqrt(F.max(squared_norm))
    ).first()
    if not dimension or queries.isEmpty():
        return create_empty_df(vectors.sparkSession, NEIGHBOURS_SCHEMA)
    candidates = _resize_embeddings(candidates, dimension)
    queries = _resize_embeddings(queries, dimension)

    positions = materialize_as_parquet(
        _compute_curve_positions(candidates, queries, max_norm, config), "curve_places"
    )
    window = config.window or _calibrate_window(candidates, queries, positions, config)
    return _rank_top_k(
        _score_windows(candidates, queries, positions, window, config.k), config.k
    )


def exact_neighbours(candidates: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact neighbours of a few ``queries`` by brute force. Vectors must be valid and of equal dimension."""
    query_arrays = _to_numpy(queries.to_struct_array().combine_chunks())

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _top_k_in_block(*query_arrays, *_to_numpy(batch.to_struct_array()), k)

    return _rank_top_k(
        candidates.select("vec_id", "embedding").mapInArrow(
            score_batches, SCORED_SCHEMA
        ),
        k,
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = forall("embedding", is_finite) & exists("embedding", lambda x: x != 0)
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_valid)
    return valid_vectors.groupBy(col("vec_id").cast("bigint")).agg(
        F.max("embedding").alias("embedding")
    )


def _limit_duplicates(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep at most ``max_copies`` of each vector. Ties go to the smaller id, so the rest never reach the top k."""
    copy_number = row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("copy", copy_number)
        .filter(col("copy") <= max_copies)
        .drop("copy")
    )


def _resize_embeddings(vectors: DataFrame, dimension: int) -> DataFrame:
    padding = array_repeat(lit(0).cast("float"), dimension - size("embedding"))
    return vectors.withColumn(
        "embedding", F.slice(concat("embedding", padding), 1, dimension)
    )


def _sample(vectors: DataFrame, n_rows: int, seed: int) -> pa.Table:
    return vectors.orderBy(xxhash64(lit(seed), "vec_id")).limit(n_rows).toArrow()


def _to_numpy(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and a matrix with one vector per row."""
    values = rows.field("embedding").flatten().to_numpy()
    return rows.field("vec_id").to_numpy(), values.astype(np.float64).reshape(
        len(rows), -1
    )


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float | np.ndarray) -> np.ndarray:
    """Map vectors onto the unit sphere one dimension higher, where maximum inner product is minimum distance."""
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    )


def _safe_norms(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _compute_curve_positions(
    candidates: DataFrame, queries: DataFrame, max_norm: float, config: SearchConfig
) -> DataFrame:
    """Count the candidates (``place``) and queries (``turn``) that precede each row on each ``curve``."""
    _, sample = _to_numpy(
        _sample(candidates, config.sample_rows, config.seed)
        .to_struct_array()
        .combine_chunks()
    )
    rng = np.random.default_rng(config.seed)
    curves = [
        Curve.fit(_lift_to_unit_sphere(sample, max_norm), rng)
        for _ in range(config.curves)
    ]

    def compute_curve_keys(
        vectors: DataFrame, radius_fn: Callable[[np.ndarray], float | np.ndarray]
    ) -> DataFrame:
        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, matrix = _to_numpy(batch.to_struct_array())
                points = _lift_to_unit_sphere(matrix, radius_fn(matrix))
                for curve_id, curve in enumerate(curves):
                    columns = {
                        "vec_id": ids,
                        "curve": np.full(len(ids), curve_id),
                        "key": curve.keys(points),
                    }
                    yield pa.record_batch(columns)

        return vectors.mapInArrow(
            encode_batches, "vec_id bigint, curve bigint, key bigint"
        )

    entries = compute_curve_keys(candidates, lambda _: max_norm).withColumn(
        "is_candidate", lit(True)
    )
    entries = entries.union(
        compute_curve_keys(queries, _safe_norms).withColumn("is_candidate", lit(False))
    )
    return scan_by_range(
        entries,
        ["curve"],
        ["key", "is_candidate", "vec_id"],
        place=running_sum(col("is_candidate").cast("int")),
        turn=running_sum((~col("is_candidate")).cast("int")),
    ).drop("key")


def _calibrate_window(
    candidates: DataFrame,
    queries: DataFrame,
    positions: DataFrame,
    config: SearchConfig,
) -> int:
    """Return the window size at which the probe queries reach the target recall across all curves combined."""
    ground_truth = exact_neighbours(
        candidates, _sample(queries, config.probes, config.seed), config.k
    )
    query_positions = positions.filter(~col("is_candidate")).select(
        col("vec_id").alias("query_id"), "curve", col("place").alias("origin")
    )
    # The config bounds both broadcasts: probes * k rows and probes * k * curves rows.
    expected_pairs = query_positions.join(broadcast(ground_truth), "query_id")
    pairs = positions.filter("is_candidate").join(
        broadcast(expected_pairs), ["curve", "vec_id"]
    )
    gaps = pairs.groupBy("query_id", "vec_id").agg(
        F.min(F.abs(col("place") - col("origin"))).alias("gap")
    )
    return max(
        math.ceil(gaps.agg(percentile("gap", config.recall)).first()[0] or 0),
        4 * config.k,
    )


def _score_windows(
    candidates: DataFrame, queries: DataFrame, positions: DataFrame, window: int, k: int
) -> DataFrame:
    """Return each query's top ``k`` from every candidate block that overlaps its window."""
    block_rows = min(math.ceil(window / 2), MAX_BLOCK_ROWS)
    block_radius = math.ceil(window / block_rows)
    block_assignments = positions.withColumn("block", floor(col("place") / block_rows))
    vector_list = collect_list(struct("vec_id", "embedding"))
    candidate_blocks = (
        block_assignments.filter("is_candidate")
        .join(candidates.hint("merge"), "vec_id")
        .groupBy("curve", "block")
        .agg(vector_list.alias("candidates"))
    )
    query_blocks = (
        block_assignments.filter(~col("is_candidate"))
        .join(queries.hint("merge"), "vec_id")
        .groupBy(
            "curve", "block", floor(col("turn") / QUERIES_PER_BLOCK).alias("party")
        )
        .agg(vector_list.alias("queries"))
        .withColumn(
            "block",
            explode(sequence(col("block") - block_radius, col("block") + block_radius)),
        )
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_block, candidate_block in zip(
                batch["queries"], batch["candidates"]
            ):
                yield _top_k_in_block(
                    *_to_numpy(query_block.values),
                    *_to_numpy(candidate_block.values),
                    k
                )

    block_pairs = salted_join(
        query_blocks, candidate_blocks, ["curve", "block"], "inner", spread_by="party"
    )
    return block_pairs.select("queries", "candidates").mapInArrow(
        score_batches, SCORED_SCHEMA
    )


def _top_k_in_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` candidates within one block.

    The matrix product is only used to shortlist, because its rounding depends on the block shape. Final scores
    are summed in component order, so that a pair gets the same score in every block.
    """
    is_not_self = query_ids[:, None] != vec_ids
    approx_scores = np.where(is_not_self, queries @ vectors.T, -np.inf)
    kth = max(len(vec_ids) - k, 0)
    tolerance = 1e-10 * _safe_norms(queries) * _safe_norms(vectors).max()
    rows, columns = np.nonzero(
        is_not_self
        & (approx_scores >= np.partition(approx_scores, kth)[:, [kth]] - tolerance)
    )
    scores = np.zeros(len(rows))
    for query_component, vector_component in zip(queries.T, vectors.T):
        scores += query_component[rows] * vector_component[columns]
    order = np.lexsort((vec_ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return pa.record_batch(
        {
            "query_id": query_ids[rows[top_k]],
            "vec_id": vec_ids[columns[top_k]],
            "score": scores[top_k],
        }
    )


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = scored.distinct().select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)
