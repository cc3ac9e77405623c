import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm.licenses import NOTICES, Notice, NoticeScanner, scan_licenses
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


# The misspellings are synthetic test data.
@pytest.mark.parametrize(
    "text, expected",
    [
        ("Über: the MIT -- License!", [(2, "MIT -- License", "mit", 0)]),
        (
            "mit license mit_license",
            [(0, "mit license", "mit", 0), (2, "mit_license", "mit", 0)],
        ),
        ("an Apachee Licence", [(1, "Apachee Licence", "apache", 2)]),
        ("GeneralPublic Licénse", [(0, "GeneralPublic Licénse", "gpl", 2)]),
        ("a apache license 2", [(1, "apache license", "apache", 0)]),
        ("permit license, mitt licence", []),
    ],
)
def test_scan_reports_word_index_span_and_edit_distance(text, expected):
    _, matches = NoticeScanner(NOTICES).scan(text.encode())
    assert [
        (m.word, text[m.start : m.end], m.label, m.edits) for m in matches
    ] == expected


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(st.text("abc", min_size=1, max_size=4), max_size=8), st.integers(0, 2))
def test_min_edit_distance_matches_brute_force(words, max_edits):
    phrase = "abc cab"
    ngrams = [
        " ".join(words[start:end])
        for end in range(len(words) + 1)
        for start in range(end)
    ]
    distances = [
        edits
        for ngram in ngrams
        if (edits := edit_distance(phrase, ngram)) <= max_edits
    ]
    _, matches = NoticeScanner([Notice("x", phrase, max_edits)]).scan(
        " ".join(words).encode()
    )
    assert min((match.edits for match in matches), default=None) == min(
        distances, default=None
    )
    assert sum(match.edits == 0 for match in matches) == distances.count(0)


def test_handles_edge_case_documents():
    rows = [
        (1, None),
        (2, " .,; "),
        *[(None, "All rights reserved. CC BY-NC")] * 2,
        (3, prose(1, 100_000) + " MIT licence"),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(rows)).selectExpr("*", "0 AS labels")
    )
    assert collect_row_counts(
        scanned_df.selectExpr("n_words", "array_join(labels, ',') AS labels", "score"),
        "*",
    ) == {
        (0, "", 0.0): 2,
        (6, "all-rights-reserved,cc-by-nc", 1.0): 2,
        (100_002, "mit", 1 - 1 / 11): 1,
    }
    assert preserves_conflicting_columns(scanned_df)
    assert scan_licenses(documents([])).collect() == []


def test_rejects_notice_that_would_match_any_text():
    with pytest.raises(ValueError, match="more characters than edits"):
        scan_licenses(documents([]), [Notice("x", "a-", 1)])
