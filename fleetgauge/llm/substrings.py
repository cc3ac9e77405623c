"""Substring deduplication with suffix automata: remove long word spans that occur in an earlier document.

The reference text is split into shards of bounded size, with one suffix automaton per shard. Documents are
streamed through the automata to compute matching statistics, and maximal matches that meet the length
threshold are removed.

Streaming every document through every shard would be quadratic, so *anchors* (minimizers) first identify the
candidate passages and their target shards. A window's anchor is the minimum hash of its short word n-grams, so
equal windows have equal anchors. If an anchor occurs exactly twice, the later occurrence is routed to the shard
of the earlier one. For more frequent anchors, each window uses its full hash as its anchor and is routed to the
shard of its first occurrence. In both cases a repeated window is compared with an earlier occurrence, and only
the automaton determines what matches.

The hottest shards are broadcast, up to a limit on their total word count. The other automata are built in the
tasks that their passages are shuffled to.
"""

import math
import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fleetgauge.files import ScratchFolder
from fleetgauge.llm.suffix_automaton import SuffixAutomaton
from fleetgauge.llm.texts import (
    WORD_PATTERN,
    make_row_udf,
    make_worker_singleton,
    row_identity,
    hash_ngrams,
    sliding_reduce,
    text_bytes,
    hash_words,
)
from fleetgauge.operators.joins import join_small_table, salted_join
from fleetgauge.runtime import materialize, materialize_as_parquet

SPANS_SCHEMA = "array<struct<first bigint, stop bigint>>"
ANCHOR_WORDS = 12
WINDOWS_PER_PASSAGE = 4000
# Approximate limit on the words a task streams through its automaton, as a multiple of the shard size.
DEMAND_PER_TASK = 8


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    shard_words: int = 100_000,
    broadcast_words: int = 1_000_000,
) -> DataFrame:
    """Return the repeated ``spans`` of each document that has any, keyed by ``identity``.

    The spans cover every window of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.
    They are 0-based word ranges from ``first`` to ``stop`` (exclusive) and may overlap. ``shard_words`` and
    ``broadcast_words`` affect only the execution plan, never the result.
    """
    with ScratchFolder(docs.sparkSession, "substrings") as scratch:
        passages = scratch.table(
            _candidate_passages(docs, min_words, scratch), "passages"
        )
        sources = scratch.table(_find_source_passages(passages, scratch), "sources")
        sharded = scratch.table(
            _assign_shards(passages.drop("anchors"), sources, shard_words), "dealt"
        )
        reference = sharded.dropna(subset="shard").drop("route")
        probes = sharded.withColumn("shard", explode("route")).drop("route")
        probe_sizes = probes.groupBy("shard").agg(F.sum("size").alias("demand"))
        shard_stats = materialize(
            probe_sizes.join(
                reference.groupBy("shard").agg(F.sum("size").alias("size")), "shard"
            )
        )

        is_broadcast = col("shard").isin(
            _select_hot_shards(shard_stats, broadcast_words, shard_words)
        )
        task_counts = shard_stats.select(
            "shard",
            ceil(col("demand") / (DEMAND_PER_TASK * shard_words)).alias("tasks"),
        )
        matches = _match_by_broadcast(
            probes.filter(is_broadcast), reference.filter(is_broadcast), min_words
        ).union(
            _match_by_shuffle(
                probes.filter(~is_broadcast),
                reference.filter(~is_broadcast),
                task_counts,
                min_words,
            )
        )
        span = struct(
            *((col("start") + col(bound)).alias(bound) for bound in ("first", "stop"))
        )
        spans = matches.select("identity", "start", inline("spans")).groupBy("identity")
        return materialize_as_parquet(
            spans.agg(array_sort(collect_set(span)).alias("spans")), "repeated_spans"
        )


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    shard_words: int = 100_000,
    broadcast_words: int = 1_000_000,
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans``, adding ``n_words`` (before removal) and ``n_removed``.

    Each word is removed with its trailing whitespace; the rest of the text is unchanged. A null text stays null
    and has 0 words. Repeats within a document or between rows with the same id are kept. Rows with a null id
    are excluded from matching on both sides. Every input row is returned once, including duplicates, and other
    columns are preserved unless they share a name with an output column. Empty input gives an empty result.
    """
    spans = find_repeated_spans(docs, min_words, shard_words, broadcast_words)
    rows = docs.drop("n_words", "n_removed").select(
        row_identity(), struct("*").alias("row")
    )
    remove_spans_udf = make_row_udf(
        _remove_spans, "struct<text binary, n_words bigint, n_removed bigint>"
    )
    # Force a sort-merge join: spans grow with the corpus, and compressed file size poorly predicts broadcast size.
    results = rows.join(spans.hint("merge"), "identity", "left").select(
        "row", remove_spans_udf(col("row.text").cast("binary"), "spans").alias("cut")
    )
    row = col("row").withField(
        "text", coalesce(col("cut.text").cast("string"), "row.text")
    )
    return results.withColumn("row", row).select(
        "row.*", "cut.n_words", "cut.n_removed"
    )


def _window_anchors(word_hashes: np.ndarray, min_words: int) -> np.ndarray:
    ngram_size = min(ANCHOR_WORDS, min_words)
    return sliding_reduce(
        hash_ngrams(word_hashes, ngram_size), min_words - ngram_size + 1, np.minimum
    ).view(np.int64)


def _extract_anchors(text: bytes, min_words: int) -> np.ndarray:
    """Return the anchors of a text, one per run of consecutive windows with the same anchor."""
    anchors = _window_anchors(hash_words(text.split()), min_words)
    is_run_start = np.ones(len(anchors), bool)
    is_run_start[1:] = anchors[1:] != anchors[:-1]
    # Break runs at passage boundaries, or an anchor counted twice could have two earlier passages.
    is_run_start[::WINDOWS_PER_PASSAGE] = True
    return anchors[is_run_start]


def _extract_passages(
    text: bytes, paired_anchors: list[int], frequent_anchors: list[int], min_words: int
) -> list[tuple]:
    """Return (start word, word count, words, anchors) for each run of windows whose anchors are shared."""
    words = text.split()
    word_hashes = hash_words(words)
    anchors = _window_anchors(word_hashes, min_words)
    is_frequent = np.isin(anchors, np.array(frequent_anchors, np.int64))
    windows = np.flatnonzero(
        is_frequent | np.isin(anchors, np.array(paired_anchors, np.int64))
    )
    if frequent_anchors:
        anchors = np.where(
            is_frequent, hash_ngrams(word_hashes, min_words).view(np.int64), anchors
        )
    split_points = (
        np.flatnonzero(
            (np.diff(windows) > 1) | (windows[1:] % WINDOWS_PER_PASSAGE == 0)
        )
        + 1
    )
    return [
        (
            run[0],
            len(run) + min_words - 1,
            b" ".join(words[run[0] : run[-1] + min_words]),
            np.unique(anchors[run]),
        )
        for run in np.split(windows, split_points)
        if len(run)
    ]


def _candidate_passages(
    docs: DataFrame, min_words: int, scratch: ScratchFolder
) -> DataFrame:
    """Return every ``passage`` whose window ``anchors`` also occur in another document."""
    texts = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", row_identity(), text_bytes().alias("text")
    )
    anchors_udf = make_row_udf(
        lambda text: _extract_anchors(text, min_words), "array<bigint>"
    )
    occurrences = scratch.table(
        texts.select("doc_id", explode(anchors_udf("text")).alias("anchor")), "anchors"
    )
    anchor_counts = occurrences.groupBy("anchor").agg(
        count("*").alias("places"),
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
    )
    shared_anchors = materialize(anchor_counts.filter("is_shared").drop("is_shared"))
    matched = salted_join(
        occurrences,
        shared_anchors,
        ["anchor"],
        "inner",
        spread_by="doc_id",
        sizes="places",
    )
    anchors_by_doc = matched.groupBy("doc_id").agg(
        collect_set(when(col("places") == 2, col("anchor"))).alias("paired"),
        collect_set(when(col("places") > 2, col("anchor"))).alias("crowded"),
    )
    passages_udf = make_row_udf(
        lambda text, paired, frequent: _extract_passages(
            text, paired, frequent, min_words
        ),
        "array<struct<start bigint, size bigint, words binary, anchors array<bigint>>>",
    )
    candidates = texts.join(anchors_by_doc.hint("merge"), "doc_id")
    passages = candidates.select(
        "doc_id", "identity", inline(passages_udf("text", "paired", "crowded"))
    )
    return passages.withColumn("passage", monotonically_increasing_id())


def _find_source_passages(passages: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Map each ``passage`` to the ``source`` passages in earlier documents where its anchors first occur."""
    occurrences = passages.select(
        "passage", "doc_id", explode("anchors").alias("anchor")
    )
    first_occurrences = occurrences.groupBy("anchor").agg(
        min_by("passage", "doc_id").alias("source"),
        F.min("doc_id").alias("first_doc"),
        count("*").alias("holders"),
    )
    shared_anchors = scratch.table(
        first_occurrences.filter(col("holders") > 1), "first_holders"
    )
    matched = salted_join(
        occurrences,
        shared_anchors,
        ["anchor"],
        "inner",
        spread_by="passage",
        sizes="holders",
    )
    return (
        matched.filter(col("first_doc") < col("doc_id"))
        .select("passage", "source")
        .distinct()
    )


def _assign_shards(
    passages: DataFrame, sources: DataFrame, shard_words: int
) -> DataFrame:
    """Add each passage's own ``shard`` (source passages only) and its ``route``, the shards it must probe."""
    reference = sources.select(col("source").alias("passage")).distinct()
    (total_words,) = (
        passages.join(reference, "passage", "left_semi").agg(F.sum("size")).first()
    )
    n_shards = max(1, math.ceil((total_words or 0) / shard_words))
    source_shards = reference.withColumn("shard", pmod(xxhash64("passage"), n_shards))
    routes = sources.groupBy("passage").agg(
        collect_set(pmod(xxhash64("source"), n_shards)).alias("route")
    )
    return passages.join(source_shards.join(routes, "passage", "full"), "passage")


def _select_hot_shards(
    shard_stats: DataFrame, word_budget: int, shard_words: int
) -> list[int]:
    """Select the most heavily probed shards whose combined size fits within ``word_budget``."""
    hot_shards = []
    for row in shard_stats.orderBy(desc("demand"), "shard").take(
        math.ceil(word_budget / shard_words)
    ):
        if row["size"] <= word_budget:
            hot_shards.append(row["shard"])
            word_budget -= row["size"]
    return hot_shards


def _build_automaton(reference: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton(
        zip(reference["doc_id"].to_pylist(), reference["words"].to_pylist())
    )


def _match_by_broadcast(
    probes: DataFrame, reference: DataFrame, min_words: int
) -> DataFrame:
    """Match ``probes`` against automata that are built on the executors and broadcast in compressed form."""

    def build_serialized_automaton(shard: pa.Table) -> pa.Table:
        payload = zstandard.compress(cloudpickle.dumps(_build_automaton(shard)))
        return pa.table({"shard": shard["shard"][:1], "automaton": [payload]})

    def deserialize_automata(payloads: dict[int, bytes]) -> dict[int, SuffixAutomaton]:
        return {
            shard: cloudpickle.loads(zstandard.decompress(payload))
            for shard, payload in payloads.items()
        }

    serialized = reference.groupBy("shard").applyInArrow(
        build_serialized_automaton, "shard bigint, automaton binary"
    )
    get_automata = make_worker_singleton(
        probes.sparkSession, deserialize_automata, dict(serialized.collect())
    )
    match_udf = make_row_udf(
        lambda shard, words, doc_id: get_automata()[shard].repeated_spans(
            words, doc_id, min_words
        ),
        SPANS_SCHEMA,
    )
    return probes.select(
        "identity", "start", match_udf("shard", "words", "doc_id").alias("spans")
    )


def _match_by_shuffle(
    probes: DataFrame, reference: DataFrame, task_counts: DataFrame, min_words: int
) -> DataFrame:
    """Match ``probes`` with a cogroup. A skewed shard is replicated to several tasks, which split its probes."""
    salted = join_small_table(
        probes, task_counts, ["shard"], "inner", spread_by="passage"
    )
    salted = salted.withColumn("task", pmod(xxhash64("passage", "shard"), "tasks"))
    replicated = join_small_table(
        reference, task_counts, ["shard"], "inner", spread_by="passage"
    )
    replicated = replicated.select(
        "shard", explode(sequence(lit(0), col("tasks") - 1)), "doc_id", "words"
    )
    # Both sides derive from the same table, so re-alias the columns to avoid ambiguous references in the cogroup.
    replicated = replicated.toDF("shard", "task", "doc_id", "words")

    def match_passages(passages: pa.Table, shard: pa.Table) -> pa.Table:
        automaton = _build_automaton(shard)
        probe_rows = zip(passages["words"].to_pylist(), passages["doc_id"].to_pylist())
        spans = [
            automaton.repeated_spans(words, doc_id, min_words)
            for words, doc_id in probe_rows
        ]
        span_type = pa.struct({"first": pa.int64(), "stop": pa.int64()})
        return passages.select(["identity", "start"]).append_column(
            "spans", pa.array(spans, pa.list_(span_type))
        )

    schema = salted.select(
        "identity", "start", lit(None).cast(SPANS_SCHEMA).alias("spans")
    ).schema
    return (
        salted.groupBy("shard", "task")
        .cogroup(replicated.groupBy("shard", "task"))
        .applyInArrow(match_passages, schema)
    )


def _remove_spans(
    text: bytes | None, spans: list[dict] | None
) -> tuple[bytes | None, int, int]:
    """Remove the sorted ``spans`` and return (text or None if unchanged, original word count, words removed)."""
    if not spans:
        return None, len((text or b"").split()), 0
    offsets = [
        *(word.start() for word in re.finditer(WORD_PATTERN.encode(), text)),
        len(text),
    ]
    segments = [text[: offsets[0]]]
    n_removed = 0
    cursor = 0
    for span in spans:
        first = max(span["first"], cursor)
        stop = max(span["stop"], cursor)
        segments.append(text[offsets[cursor] : offsets[first]])
        n_removed += stop - first
        cursor = stop
    return b"".join([*segments, text[offsets[cursor] :]]), len(offsets) - 1, n_removed
