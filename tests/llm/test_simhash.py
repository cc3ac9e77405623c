import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, xxhash64
from xxhash import xxh64_intdigest

from fleetgauge.llm.covering import assign_anchors, find_spanning_edges
from fleetgauge.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, 1 if words else 0))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return components


def make_clustered_fingerprints(count, seed):
    """Generate signed 64-bit fingerprints, most at Hamming distance 1 to 4 from an earlier one."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(8)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return list({value - 2**64 * (value >> 63) for value in fingerprints})


@pytest.mark.parametrize(
    "distance, parts, tile_size, count",
    [(3, 2, 500, 600), (3, 2, 4, 600), (3, 1, 500, 40), (5, 4, 50, 300)],
)
def test_spanning_edges_preserve_connected_components(
    spark, distance, parts, tile_size, count
):
    nodes = make_clustered_fingerprints(count, seed=tile_size)
    edges_df = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": nodes})),
        distance,
        parts,
        tile_size,
    )
    assert connected_components(nodes, edges_df.collect()) == connected_components(
        nodes, pairs_within_distance(nodes, distance)
    )


def test_assigns_one_home_anchor_per_half_with_bounded_fanout(spark):
    assignments_df = assign_anchors(
        spark.range(500).select(xxhash64("id").alias("fingerprint")), max_distance=3
    )
    counts_df = assignments_df.groupBy("fingerprint").agg(
        count_if("is_home").alias("homes"), F.count("*").alias("all")
    )
    assert counts_df.filter("homes = 2 AND all <= 32").count() == 500


def test_rejects_oversized_covering(spark):
    with pytest.raises(ValueError, match="more parts"):
        assign_anchors(spark.range(1).toDF("fingerprint"), max_distance=6, parts=1)


def test_near_duplicate_groups_match_brute_force():
    base_words = prose(0, 600).split()
    variants = [
        " ".join([*base_words[:pos], "EDIT", *base_words[pos + pos % 9 :]])
        for pos in range(0, 600, 10)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        *(prose(seed % 10, 40) for seed in range(1, 30)),
        prose(99, 20_000),
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    components = connected_components(
        fingerprints, pairs_within_distance(fingerprints, 3)
    )
    component_ids = [
        min(map(fingerprints.index, components[fingerprint]))
        for fingerprint in fingerprints
    ]
    assert len(set(component_ids)) < len(set(fingerprints))
    result_df = find_near_duplicates(documents(enumerate(texts)))
    assert collect_row_counts(
        result_df, "doc_id", "fingerprint", "component_id", "component_size"
    ) == Counter(
        (doc_id, f"{fingerprint:016x}", component_id, component_ids.count(component_id))
        for doc_id, (fingerprint, component_id) in enumerate(
            zip(fingerprints, component_ids)
        )
    )


def test_dedup_handles_identical_rows_and_null_or_duplicate_ids():
    a, b, c = (prose(seed, 30) for seed in range(3))
    rows = [
        *[(5, a)] * 500,
        (None, a),
        (9, a.upper()),
        (5, b),
        (None, c),
        (None, c),
        (2, None),
        (3, " "),
    ]
    deduped_df = drop_near_duplicates(with_conflicting_columns(documents(rows)))
    assert collect_row_counts(deduped_df, "doc_id", "text") == {
        (5, a): 1,
        (5, b): 1,
        (None, c): 1,
        (2, None): 1,
    }
    assert preserves_conflicting_columns(deduped_df)


def test_handles_empty_input():
    assert drop_near_duplicates(documents([])).count() == 0
