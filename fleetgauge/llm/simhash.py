"""Near-duplicate detection with SimHash fingerprints of word shingles (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, lpad, struct
from xxhash import xxh64_digest

from fleetgauge.llm.covering import find_spanning_edges
from fleetgauge.llm.texts import (
    select_by_identity,
    make_row_udf,
    row_identity,
    text_bytes,
)
from fleetgauge.operators.graphs import find_component_roots
from fleetgauge.operators.joins import salted_join
from fleetgauge.runtime import materialize

HASH_SEED = 42
SHINGLES_PER_STEP = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are lowercased, space-joined word n-grams, including duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while chunk := b"".join(islice(hashes, SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        n_shingles += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), signed=True)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, parts: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row (none for empty input): ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id`` (the group's smallest ``doc_id``), ``component_size`` (its row count), the row's ``identity``
    and ``keeper`` (the identity of the group's canonical row). Null texts and texts with no words share
    fingerprint 0. Null ids sort last, so ``component_id`` is null only if every id in the group is null. Rows
    with the same id are each grouped by their own text. Other input columns are ignored.

    Only distinct fingerprints are compared; see ``covering`` for the algorithm and the meaning of ``parts``.
    """
    simhash_udf = make_row_udf(lambda text: fingerprint(text, shingle_words), "bigint")
    hashed_docs = materialize(
        docs.select(
            "doc_id", row_identity(), simhash_udf(text_bytes()).alias("fingerprint")
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), "identity")
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("copies")
        )
    )
    roots = find_component_roots(
        find_spanning_edges(fingerprints.select("fingerprint"), max_distance, parts)
    )
    with_roots = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint").hint("merge"),
        "fingerprint",
        "left",
    )
    members = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    components = members.groupBy("root").agg(
        F.min("first")["identity"].alias("keeper"),
        F.sum("copies").alias("component_size"),
        count("*").alias("members"),
    )
    assignments = materialize(
        salted_join(
            members.drop("first"),
            components,
            ["root"],
            "inner",
            "fingerprint",
            sizes="members",
        )
    )
    return salted_join(
        hashed_docs,
        assignments,
        ["fingerprint"],
        "inner",
        spread_by="doc_id",
        sizes="copies",
    ).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
        "component_size",
        "identity",
        "keeper",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, parts: int = 2
) -> DataFrame:
    """Keep one row with the smallest id from each ``find_near_duplicates`` group, preserving all columns."""
    groups = find_near_duplicates(docs, shingle_words, max_distance, parts)
    return select_by_identity(docs, groups.filter(col("identity") == col("keeper")))
