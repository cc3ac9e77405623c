import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm.substrings import remove_repeated_spans
from fleetgauge.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)

TEXT_STRATEGY = st.text("abc", max_size=12)


def brute_force_deduplicate(rows, size):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_id_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - size + 1):
            min_id_by_ngram.setdefault(tuple(words[start : start + size]), doc_id)
    for doc_id, words in tokenized:
        starts = range(len(words) - size + 1) if doc_id is not None else []
        duplicate_starts = [
            start
            for start in starts
            if min_id_by_ngram[tuple(words[start : start + size])] < doc_id
        ]
        removed = {
            pos for start in duplicate_starts for pos in range(start, start + size)
        }
        yield doc_id, len(words), len(removed), tuple(
            word for pos, word in enumerate(words) if pos not in removed
        )


def assert_equals_brute_force(rows, size, **kwargs):
    cleaned = remove_repeated_spans(documents(rows), size, **kwargs).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple((row.text or "").encode().split()),
        )
        for row in cleaned
    ]
    assert Counter(actual) == Counter(brute_force_deduplicate(rows, size))
    assert (
        0 < sum(row.n_removed for row in cleaned) < sum(row.n_words for row in cleaned)
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.tuples(st.integers(-2, 3), TEXT_STRATEGY), max_size=5),
    st.text("abcd", max_size=15),
    st.integers(-2, 4),
)
def test_matching_statistics_count_only_earlier_documents(passages, text, cutoff_id):
    automaton = SuffixAutomaton(
        (doc_id, " ".join(letters).encode()) for doc_id, letters in passages
    )
    earlier_text = "|".join(
        letters for doc_id, letters in passages if doc_id < cutoff_id
    )
    expected = [
        max(n for n in range(end + 1) if text[end - n : end] in earlier_text)
        for end in range(1, len(text) + 1)
    ]
    assert (
        list(automaton.matching_statistics(" ".join(text).encode(), cutoff_id))
        == expected
    )


@pytest.mark.parametrize(
    "broadcast_words", [0, 2000, 10**6], ids=["shuffled", "mixed", "broadcast"]
)
def test_shared_passage_removal_matches_brute_force(broadcast_words):
    rng = random.Random(5)
    shared_words = prose(1, 1500).split()
    long_text = prose(2, 9000)

    def sample_passage():
        start = rng.randrange(len(shared_words))
        return " ".join(shared_words[start : start + rng.choice([30, 49, 50, 51, 120])])

    texts = [
        " ".join(
            rng.choice([sample_passage(), prose(rng.random(), 9)]) for _ in range(6)
        )
        for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        long_text,
        f"before {long_text[:30_000]} between {long_text[30_000:]}",
        *[prose(3, 70)] * 300,
    ]
    rng.shuffle(texts)
    assert_equals_brute_force(
        list(enumerate(texts, -100)),
        50,
        shard_words=500,
        broadcast_words=broadcast_words,
    )


def test_handles_periodic_texts_identical_rows_and_null_or_duplicate_ids():
    rng = random.Random(6)
    rows = [
        (rng.choice([None, *range(25)]), prose(seed % 50, 90, vocabulary=2))
        for seed in range(70)
    ]
    assert_equals_brute_force(
        [*rows, *rows[:9], (30, "a " * 9000), (31, "a " * 20)], 14, shard_words=300
    )


def test_preserves_remaining_text_and_other_columns():
    rows = [
        (1, "a b c a b c"),
        (2, "  x\ty\n\na  b\nc\n\nz \n"),
        (3, "A B C"),
        (4, None),
        (5, "b c a"),
    ]
    docs_df = with_conflicting_columns(documents(rows)).selectExpr(
        "*", "'old' AS n_words"
    )
    cleaned_df = remove_repeated_spans(docs_df, min_words=3)
    assert collect_row_counts(cleaned_df, "text", "n_words", "n_removed").keys() == {
        ("a b c a b c", 6, 0),
        ("  x\ty\n\nz \n", 6, 3),
        ("A B C", 3, 0),
        (None, 0, 0),
        ("", 3, 3),
    }
    assert preserves_conflicting_columns(cleaned_df)


def test_handles_empty_input():
    assert remove_repeated_spans(documents([])).collect() == []
