"""Weighted source mixing using capped water-filling.

Each source is allocated a share of the word budget proportional to its weight, capped at ``max_epochs``
repetitions. The excess from capped sources is redistributed by weight until every target is feasible. Each
source is then repeated for its full epochs, and the remainder of its target is sampled in seeded random order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fleetgauge.llm.texts import word_count
from fleetgauge.operators.joins import join_small_table
from fleetgauge.operators.sequences import running_sum, scan_by_range
from fleetgauge.runtime import materialize

DRAW_BITS = 62
# Refine the cutoff over progressively longer prefixes of the random sort key to avoid sorting an entire source.
SEARCH_BITS = (8, 16)


@dataclass(frozen=True)
class MixConfig:
    """Source mixing configuration.

    ``weights`` has one ``weight`` per ``source``; sources without a positive weight are excluded.
    The budget is ``share`` times the total word count of all documents.
    """

    weights: DataFrame
    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 42


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("is_null", col("source").isNull())
    )
    ranked_df = scan_by_range(
        sources, [], ["is_null", "source"], rank=running_sum(lit(1))
    )
    return ranked_df.select(
        "source", lit(list(weights))[(col("rank") - 1) % len(weights)].alias("weight")
    )


def water_fill(sources: DataFrame, budget: float) -> DataFrame:
    """Add a ``target`` column that allocates the budget by ``weight``, up to each source's ``cap``.

    The targets sum to ``budget``, or to less if every weighted source reaches its cap.
    """
    level = 0.0
    while True:
        is_capped = col("cap") <= col("weight") * level
        capped_total, uncapped_weight = sources.agg(
            F.sum(when(is_capped, col("cap"))), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_level = (
            (budget - (capped_total or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least("cap", col("weight") * level))
        level = next_level


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    Returns one row per input row (none for empty input): ``doc_id``, ``source``, ``size`` (word count; 0
    for null text), the ``source_size`` and ``target`` of its source, and ``copies``. Null is treated as a
    regular source. Each source is within half a document of its target, and sources with no words are excluded.
    Rows of a source that share a ``doc_id``, including null, are sampled together. The result depends on the
    seed but not on row order or partitioning. Other input columns are not read.
    """
    doc_sizes = _compute_document_sizes(docs, config)
    plan_df = join_small_table(
        doc_sizes,
        _compute_source_quotas(doc_sizes, config),
        ["key"],
        "inner",
        spread_by="draw",
    )
    return plan_df.select(
        "doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        _copy_count().alias("copies"),
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of ``docs`` by its ``plan_mix`` copy count, preserving all columns."""
    keyed_df = docs.select(
        _source_key(), _random_sort_key(config), struct("*").alias("row")
    )
    plan_df = join_small_table(
        keyed_df,
        _compute_source_quotas(_compute_document_sizes(docs, config), config),
        ["key"],
        "inner",
        spread_by="draw",
    )
    return plan_df.select("row", explode(array_repeat(lit(0), _copy_count()))).select(
        "row.*"
    )


def _source_key() -> Column:
    """Build a null-safe join key. Unlike bare nulls, structs containing null compare equal in a join."""
    return struct("source").alias("key")


def _random_sort_key(config: MixConfig) -> Column:
    """Hash the seed and ``doc_id`` into a deterministic pseudorandom sort key, ``draw``."""
    return shiftrightunsigned(
        xxhash64(lit(config.seed), "doc_id"), 64 - DRAW_BITS
    ).alias("draw")


def _copy_count() -> Column:
    return (col("epochs") + (col("draw") < col("cutoff")).cast("int")).cast("int")


def _compute_document_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    return materialize(
        docs.select(
            "doc_id",
            _source_key(),
            _random_sort_key(config),
            word_count().alias("size"),
        )
    )


def _compute_source_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full ``epochs`` and ``cutoff``. Documents with ``draw < cutoff`` get one extra copy."""
    weights = config.weights.select(_source_key(), col("weight").cast("double"))
    source_totals = (
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "key", "left")
    )
    limit_cols = {
        "weight": greatest("weight", lit(0.0)),
        "cap": col("source_size") * float(config.max_epochs),
    }
    sources = materialize(source_totals.withColumns(limit_cols))
    budget = config.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = water_fill(sources, budget).select(
        "key", "source_size", "target", epochs.alias("epochs")
    )

    remaining_quotas = targets.select(
        "key", (col("target") - col("epochs") * col("source_size")).alias("wanted")
    )
    for prefix_bits in SEARCH_BITS:
        doc_sizes = doc_sizes.withColumn(
            "bucket", shiftright("draw", DRAW_BITS - prefix_bits)
        )
        cutoff_buckets = materialize(
            _find_cutoff_units(doc_sizes, "bucket", remaining_quotas)
        )
        doc_sizes = join_small_table(
            doc_sizes, cutoff_buckets, ["key", "bucket"], "left_semi", spread_by="draw"
        )
        remaining_quotas = cutoff_buckets.select("key", "wanted")
    cutoff_draws = _find_cutoff_units(doc_sizes, "draw", remaining_quotas)
    cutoff = col("draw") + (col("wanted") > col("size") / 2).cast("int")
    return targets.join(
        cutoff_draws.select("key", cutoff.alias("cutoff")), "key", "left"
    ).fillna(0, "cutoff")


def _find_cutoff_units(
    doc_sizes: DataFrame, unit_col: str, remaining_quotas: DataFrame
) -> DataFrame:
    """Find the ``unit_col`` group at which each source's cumulative word count reaches its remaining quota.

    Returns that group with its ``size`` and the number of words still needed from it (``wanted``).
    """
    unit_sizes = (
        doc_sizes.groupBy("key", unit_col)
        .agg(F.sum("size").alias("size"))
        .join(remaining_quotas, "key")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy(unit_col)
    ) - col("size")
    remaining_df = unit_sizes.withColumn("wanted", col("wanted") - preceding_size)
    return remaining_df.filter((col("wanted") > 0) & (col("wanted") <= col("size")))
