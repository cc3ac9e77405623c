from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.llm.hilbert import hilbert_keys
from fleetgauge.llm.neighbours import SearchConfig, nearest_neighbours
from tests.llm.corpus import with_conflicting_columns


def make_embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def exact_nearest_neighbours(matrix, k):
    scores = matrix[::20].astype(float) @ matrix.T.astype(float)
    scores[np.arange(len(scores)), np.arange(0, len(matrix), 20)] = -np.inf
    top_k = np.argsort(-scores)[:, :k]
    return {
        (20 * row, vec_id): scores[row, vec_id]
        for row in range(len(scores))
        for vec_id in top_k[row]
    }


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    "clusters, search",
    [(0, SearchConfig()), (80, SearchConfig(window=40))],
    ids=["no structure", "clusters, narrow window"],
)
def test_recall_against_brute_force(spark, clusters, search):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(4000, 32)) * rng.uniform(0.7, 1.3, size=(4000, 1))
    if clusters:
        centroids = rng.normal(size=(clusters, 32))
        matrix += (40 * centroids / np.linalg.norm(centroids, axis=1, keepdims=True))[
            rng.integers(clusters, size=4000)
        ]
    matrix = matrix.astype(np.float32)
    vectors_df = make_embeddings(spark, enumerate(matrix.tolist()))
    neighbours = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), search
    ).collect()
    ground_truth = exact_nearest_neighbours(matrix, 20)
    hits = [row for row in neighbours if (row.query_id, row.vec_id) in ground_truth]
    assert len(neighbours) == len(ground_truth) and len(hits) >= 0.9 * len(ground_truth)
    assert all(
        row.score == pytest.approx(ground_truth[row.query_id, row.vec_id], rel=1e-12)
        for row in hits
    )


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    noise = np.random.default_rng(2).normal(size=(600, 4)) / 10
    vectors_df = make_embeddings(
        spark, [(n, [1, 2, 3, 4] if n % 2 else list(noise[n])) for n in range(600)]
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (3, 599)"), SearchConfig(k=3, curves=3)
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        *((3, rank, vec_id, 30.0) for rank, vec_id in enumerate([1, 5, 7], 1)),
        *((599, rank, vec_id, 30.0) for rank, vec_id in enumerate([1, 3, 5], 1)),
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ]
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (3, [-1, 0, 5]),
        (None, [9, 9]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(make_embeddings(spark, rows))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3)"), SearchConfig(curves=2)
    )
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no vector", "one vector"])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    vectors_df = make_embeddings(spark, rows)
    assert (
        nearest_neighbours(vectors_df, vectors_df, SearchConfig(curves=2)).count() == 0
    )
