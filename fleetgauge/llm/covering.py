"""Hamming-distance similarity join on 64-bit fingerprints using anchor-point covering.

Implements the method of Afrati et al., "Fuzzy Joins Using MapReduce" (2012). The anchors are the codewords
of a Hamming code, a perfect covering code of radius 1: every bit string has exactly one *home* anchor at
most one bit away. Each fingerprint is replicated to every anchor within the covering radius plus the
distance threshold, so it is co-located with each of its neighbours at that neighbour's home anchor.

Covering all 64 bits at once would need about 10,000 replicas per fingerprint for a distance of 3. Instead,
the fingerprint is split into parts, each covered independently with its share of the threshold: of two
halves, one differs in at most one bit. That needs 31 replicas across 2**27 anchors, with no false negatives.
"""

import math
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetgauge.llm.texts import make_row_udf
from fleetgauge.operators.joins import salted_join
from fleetgauge.runtime import materialize

BITS = 64
COVERING_RADIUS = 1
MAX_OFFSETS = 1_000_000


def assign_anchors(
    fingerprints: DataFrame, max_distance: int, parts: int = 2
) -> DataFrame:
    """Return one row per ``fingerprint`` and assigned ``anchor``, with ``is_home`` marking home anchors.

    Two fingerprints within ``max_distance`` share an anchor that is the home anchor of either one.
    """
    if parts not in (1, 2, 4, 8):
        raise ValueError("a fingerprint is cut into 1, 2, 4 or 8 parts")
    part_width = BITS // parts
    # A Hamming code has length 2**m - 1, so the lowest bit of each part is ignored.
    code_length = part_width - 1
    words = array(
        *(
            shiftrightunsigned("fingerprint", part * part_width + 1).bitwiseAND(
                2**code_length - 1
            )
            for part in range(parts)
        )
    )
    words_df = fingerprints.select(
        "fingerprint", posexplode(words).alias("part", "word")
    )
    offsets = _offsets(
        fingerprints.sparkSession, code_length, COVERING_RADIUS + max_distance // parts
    )
    assignments = words_df.withColumn("syndrome", _syndrome("word", code_length)).join(
        broadcast(offsets), "syndrome"
    )
    return assignments.select(
        "fingerprint",
        (col("word").bitwiseXOR(col("offset")) * parts + col("part")).alias("anchor"),
        (bit_count("offset") <= COVERING_RADIUS).alias("is_home"),
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, parts: int = 2, tile_size: int = 500
) -> DataFrame:
    """Return edges (``node``, ``other``) between distinct fingerprints that span each connected component.

    The components are the same as for all pairs within ``max_distance``. Each anchor compares its home
    fingerprints with all fingerprints assigned to it, and emits only a spanning forest. Skewed anchors are
    split into tiles of about ``tile_size`` by ``tile_size``, which are distributed across tasks.
    """
    assignments = assign_anchors(fingerprints, max_distance, parts)
    anchor_counts = assignments.groupBy("anchor").agg(
        count_if("is_home").alias("homes"), F.count("*").alias("visitors")
    )
    candidate_anchors = materialize(
        anchor_counts.filter((col("homes") > 0) & (col("visitors") > 1))
    )
    candidates = salted_join(
        assignments,
        candidate_anchors,
        ["anchor"],
        "inner",
        spread_by="fingerprint",
        sizes="visitors",
    )

    num_rows = ceil(col("homes") / tile_size)
    num_cols = ceil(col("visitors") / tile_size)
    tile_hash = xxhash64("fingerprint")
    home_tiles = transform(
        _index_range(num_cols),
        lambda column: _tile_assignment(pmod(tile_hash, num_rows), column, hosts=True),
    )
    probe_tiles = transform(
        _index_range(num_rows),
        lambda row: _tile_assignment(row, pmod(tile_hash, num_cols), hosts=False),
    )
    tile_assignments = when(col("is_home"), concat(home_tiles, probe_tiles)).otherwise(
        probe_tiles
    )
    replicated_df = candidates.select("anchor", "fingerprint", inline(tile_assignments))
    tiles = replicated_df.groupBy("anchor", "row", "column").agg(
        collect_list(when(col("hosts"), col("fingerprint"))).alias("homes"),
        collect_list(when(~col("hosts"), col("fingerprint"))).alias("visitors"),
    )
    edges_udf = make_row_udf(
        lambda home_fingerprints, probe_fingerprints: _link_tile_components(
            home_fingerprints, probe_fingerprints, max_distance
        ),
        "array<struct<node bigint, other bigint>>",
    )
    return tiles.select(inline(edges_udf("homes", "visitors")))


def _syndrome(word_col: str, code_length: int) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based set-bit positions, which is 0 only for codewords."""
    parity_masks = (
        sum(1 << bit for bit in range(code_length) if (bit + 1) >> i & 1)
        for i in range(code_length.bit_length())
    )
    return sum(
        bit_count(col(word_col).bitwiseAND(mask)) % 2 * 2**i
        for i, mask in enumerate(parity_masks)
    )


def _offsets(spark: SparkSession, code_length: int, radius: int) -> DataFrame:
    """Build a lookup table of every XOR mask (``offset``) with at most ``radius`` set bits.

    Applying a mask to a word with the same ``syndrome`` yields an anchor.
    """
    if (
        sum(math.comb(code_length, weight) for weight in range(radius + 1))
        > MAX_OFFSETS
    ):
        raise ValueError(
            "this distance needs too many anchors per fingerprint; use more parts"
        )
    bit_flips = [
        bits
        for weight in range(radius + 1)
        for bits in combinations(range(code_length), weight)
    ]
    table = {
        "offset": [sum(1 << bit for bit in bits) for bits in bit_flips],
        "syndrome": [reduce(xor, (bit + 1 for bit in bits), 0) for bits in bit_flips],
    }
    return spark.createDataFrame(pa.table(table))


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _tile_assignment(row: Column, column: Column, hosts: bool) -> Column:
    return struct(row.alias("row"), column.alias("column"), lit(hosts).alias("hosts"))


def _link_tile_components(
    home_fingerprints: list[int], probe_fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    """Link each fingerprint to the smallest fingerprint in its connected component within the tile."""
    home_array = np.array(home_fingerprints, np.int64)
    probe_array = np.array(probe_fingerprints, np.int64)
    distances = np.bitwise_count((home_array[:, None] ^ probe_array).view(np.uint64))
    home_idx, probe_idx = np.nonzero((distances <= max_distance) & (distances > 0))
    if not len(home_idx):
        return []
    nodes, edges = np.unique(
        np.concatenate([home_array[home_idx], probe_array[probe_idx]]),
        return_inverse=True,
    )
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return [
        (node, other)
        for node, other in zip(nodes.tolist(), nodes[root].tolist())
        if node != other
    ]
