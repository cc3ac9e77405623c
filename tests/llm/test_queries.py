"""Test the corpus audit queries and pipeline against a sample corpus."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetgauge.llm import queries, queries_sql
from fleetgauge.llm.texts import pack_token_ids, tokenizer_file
from fleetgauge.runtime import materialize_as_parquet
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


def reference_token_ids(tokenizer, texts):
    encodings = Tokenizer.from_file(tokenizer_file(tokenizer)).encode_batch(
        list(texts.values()), False, False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=["exact duplicates", "repeated passages"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), sql, folder)


def test_bpe_digests_match_reference_tokenizer(spark, folder, texts):
    assert collect_row_counts(queries.bpe_round_trip(spark, folder), "*") == Counter(
        (
            doc_id,
            len(ids),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, ids in reference_token_ids(queries.BYTE_TOKENIZER, texts).items()
    )


def test_stored_tokens_match_reference_tokenizer(spark, folder, texts):
    expected, offset = Counter(), 0
    for doc_id, ids in reference_token_ids(queries.WORD_TOKENIZER, texts).items():
        expected[
            doc_id, offset, len(ids) + 1, zlib.crc32(pack_token_ids([*ids, 2]))
        ] += 1
        offset += len(ids) + 1
    assert collect_row_counts(queries.stored_tokens(spark, folder), "*") == expected


def test_exact_license_mentions_match_naive_search(spark, folder, texts):
    phrase_labels = {
        b"mit license": "mit",
        b"apache license": "apache",
        b"general public license": "gpl",
    }
    rows = queries.license_notices(spark, folder).collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        words = re.findall(rb"[0-9a-z\x80-\xff]+", texts[row.doc_id].encode().lower())
        ngrams = (
            (start, b" ".join(words[start : start + n]))
            for start in range(len(words))
            for n in (2, 3)
        )
        matches = {
            start: phrase_labels[ngram]
            for start, ngram in ngrams
            if ngram in phrase_labels
        }
        match_stats = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row[1:6] == (
            len(words),
            *match_stats,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row.labels.split(","))


def test_embedding_search_recall(spark, folder):
    table = pq.read_table(f"{folder}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    matrix = np.array(table["embedding"].to_pylist())
    scores = np.where(np.eye(len(ids)), -np.inf, matrix @ matrix.T)
    ground_truth = {
        (ids[row], vec_id)
        for row in np.flatnonzero(ids % 20 == 0)
        for vec_id in ids[np.argsort(-scores[row])[:20]]
    }
    actual = collect_row_counts(
        queries.embedding_neighbours(spark, folder), "query_id", "vec_id"
    )
    assert actual.total() == len(ground_truth) and len(
        ground_truth & actual.keys()
    ) >= 0.9 * len(ground_truth)


def test_toxicity_model_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    confusion = collect_row_counts(
        scores_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert (
        confusion[0, 1] <= 0.05 * confusion[1, 1]
        and confusion[1, 0] <= 0.12 * confusion[1, 1]
    )


@pytest.mark.parametrize(
    "query, table, condition",
    [
        (
            queries.near_duplicate_groups,
            "documents",
            "component_id <= doc_id AND fingerprint RLIKE '^[0-9a-f]{16}$'",
        ),
        (
            queries.url_verdicts,
            "pages",
            "verdict IN ('allow', 'block') AND (rule IS NULL OR mined_rule IS NULL)",
        ),
        (
            queries.source_mix,
            "documents",
            "taken <= 3 * size AND target <= 3 * source_size",
        ),
    ],
    ids=["near duplicates", "urls", "mix"],
)
def test_valid_output_count_matches_input_count(spark, folder, query, table, condition):
    assert (
        query(spark, folder).filter(condition).count()
        == queries.read_table(spark, folder, table).count()
    )


def test_each_stage_processes_previous_stage_output(spark, folder):
    edge_cases_df = documents(
        [*enumerate(EDGE_CASE_TEXTS, 10**6), *[(None, "A nameless row")] * 2]
    )
    docs_df = queries.read_table(spark, folder, "documents").unionByName(
        edge_cases_df, allowMissingColumns=True
    )
    docs_df = with_conflicting_columns(docs_df)
    *row_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in row_stages:
        output_df = materialize_as_parquet(stage(spark, docs_df, folder), name)
        input_counts = collect_row_counts(docs_df, "*")
        output_counts = collect_row_counts(output_df, "*")
        assert (
            output_df.dtypes == docs_df.dtypes
            and output_counts.keys() < input_counts.keys()
        )
        assert max(output_counts.values()) == {"toxicity": 2, "mixing": 3}.get(name, 1)
        docs_df = output_df
    assert collect_row_counts(
        tokenize(spark, docs_df, folder), "doc_id", "decoded_sha256"
    ) == Counter(
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in docs_df.collect()
    )


def test_pipeline_handles_empty_corpus(spark, folder, tmp_path):
    for filename in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(f"{folder}/{filename}").slice(0, 0), tmp_path / filename
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
