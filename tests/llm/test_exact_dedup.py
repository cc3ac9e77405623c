import hashlib
import re

import pyarrow.parquet as pq
import pytest

from fleetgauge.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "digest's index"), buckets=3)


def test_keeps_largest_id_and_ignores_only_ascii_case(index):
    long_text = prose(1, 200_000)
    rows = [
        (1, "Ab É"),
        (7, "aB É"),
        (3, "ab é"),
        (4, None),
        (2, ""),
        (5, long_text),
        (6, long_text + "!"),
        (8, "ab  é"),
    ]
    result_df = find_exact_duplicates(documents(rows), index, "first")
    assert collect_row_counts(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ).keys() == {
        *[(1, 7, 2, False), (7, 7, 2, True), (4, 4, 2, True), (2, 4, 2, False)],
        *((doc_id, doc_id, 1, True) for doc_id in (3, 5, 6, 8)),
    }
    assert (
        result_df.filter("doc_id = 1").first().text_sha256
        == hashlib.sha256("ab É".encode()).hexdigest()
    )


def test_incremental_dedup_uses_persisted_index_and_is_idempotent(
    spark, index, tmp_path
):
    find_exact_duplicates(documents([(1, "old"), (2, "older")]), index, "monday")
    index.close()
    reopened = DigestIndex(spark, str(tmp_path / "digest's index"))
    for _ in range(2):
        result_df = find_exact_duplicates(
            documents([(9, "OLD"), (2, "older"), (5, "new")]), reopened, "tuesday"
        )
        assert collect_row_counts(result_df, "doc_id", "keep_id", "kept").keys() == {
            (9, 1, False),
            (2, 2, False),
            (5, 5, True),
        }
        assert (reopened.buckets, reopened.entries().count()) == (3, 3)


def test_index_is_sorted_on_disk_and_not_shuffled_in_join(spark, index, tmp_path):
    find_exact_duplicates(documents(enumerate(map(str, range(200)))), index, "first")
    file_digests = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert len(file_digests) == 3 and all(
        digests == sorted(digests) for digests in file_digests
    )
    incoming_df = spark.range(9).selectExpr("binary(string(id)) AS digest")
    plan = (
        index.merge_join(incoming_df, "left_anti")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search("SortMergeJoin.*LeftAnti", plan) and plan.count("Exchange") == 1


def test_dedup_handles_identical_rows_and_null_or_duplicate_ids(index):
    rows = [
        *[(1, "same")] * 500,
        (None, "same"),
        (None, "nameless"),
        (None, "Nameless"),
        (1, "other"),
    ]
    deduped_df = drop_exact_duplicates(
        with_conflicting_columns(documents(rows)), index, "first"
    )
    assert collect_row_counts(
        deduped_df.selectExpr("doc_id", "lower(text) AS text"), "doc_id", "text"
    ) == {
        (1, "same"): 1,
        (None, "nameless"): 1,
        (1, "other"): 1,
    }
    assert preserves_conflicting_columns(deduped_df)


def test_handles_empty_input(index):
    assert drop_exact_duplicates(documents([]), index, "first").count() == 0
