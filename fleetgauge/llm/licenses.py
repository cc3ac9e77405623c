"""Fuzzy matching of short license notices in text.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly. A single
Aho-Corasick pass finds all seeds, and only the words around a seed are verified by bounded edit distance.
Texts and notices are normalized by lowercasing and collapsing ASCII punctuation and whitespace to one space.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    col,
    length,
    lit,
    struct,
    transform,
)

from fleetgauge.llm.texts import (
    normalize_text,
    make_row_udf,
    make_worker_singleton,
    text_bytes,
)


class Notice(NamedTuple):
    label: str
    phrase: str
    max_edits: int


class Match(NamedTuple):
    """A notice match, with its 0-based ``word`` index and ``start``/``end`` character offsets in the original text."""

    word: int
    start: int
    end: int
    label: str
    phrase: str
    edits: int


MATCHES_SCHEMA = "array<struct<word bigint, start bigint, end bigint, label string, phrase string, edits int>>"

# The names of the three most common software licenses.
CORE_NOTICES = (
    Notice("mit", "mit license", 1),
    Notice("apache", "apache license", 2),
    Notice("gpl", "general public license", 2),
)
# The core notices, plus names and well-known phrases of other license terms.
NOTICES = (
    *CORE_NOTICES,
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("gpl", "gnu gpl", 0),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
)


class NoticeScanner:
    def __init__(self, notices: Sequence[Notice]):
        seeds = defaultdict(list)
        self._verifiers = {}
        for notice in notices:
            num_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(notice.phrase) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seeds[notice.phrase[start:end]].append((notice, end))
            phrase = regex.escape(notice.phrase)
            self._verifiers[notice] = [
                regex.compile(f"(?:{phrase}){{e<={edits}}}")
                for edits in range(num_seeds)
            ]
        self._seeds = ahocorasick.Automaton()
        for seed, postings in seeds.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[Match]]:
        """Return the word count of ``text`` and its matches sorted by position."""
        normalized = normalize_text(text)
        words = normalized.split()
        search_text = b" ".join([b"", *words, b""]).decode(errors="replace")
        candidates = {
            (notice, last_char + 1 - end)
            for last_char, postings in self._seeds.iter(search_text)
            for notice, end in postings
        }
        hits = _resolve_overlaps(
            {
                hit
                for candidate in candidates
                for hit in self._verify(search_text, *candidate)
            }
        )
        if not hits:
            return len(words), []
        spans = [
            word.span()
            for word in re.finditer("[^ ]+", normalized.decode(errors="replace"))
        ]
        word_offsets = accumulate((end - start + 1 for start, end in spans), initial=1)
        offset_to_word_idx = {
            start: word_idx for word_idx, start in enumerate(word_offsets)
        }
        matches = []
        for edits, start, end, notice in hits:
            first_word = offset_to_word_idx[start]
            last_word = offset_to_word_idx[end + 1] - 1
            matches.append(
                Match(
                    first_word,
                    spans[first_word][0],
                    spans[last_word][1],
                    notice.label,
                    notice.phrase,
                    edits,
                )
            )
        return len(words), sorted(matches)

    def _verify(
        self, search_text: str, notice: Notice, expected_start: int
    ) -> Iterator[tuple[int, int, int, Notice]]:
        """Yield ``(edits, start, end, notice)`` for each whole-word match near ``expected_start``."""

        def find_word_boundaries(offset: int) -> list[int]:
            window = range(
                max(offset - notice.max_edits, 0),
                min(offset + notice.max_edits + 1, len(search_text)),
            )
            return [position for position in window if search_text[position] == " "]

        for left_boundary in find_word_boundaries(expected_start - 1):
            for end in find_word_boundaries(expected_start + len(notice.phrase)):
                for edits, verifier in enumerate(self._verifiers[notice]):
                    if verifier.fullmatch(search_text[left_boundary + 1 : end]):
                        yield edits, left_boundary + 1, end, notice
                        break


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Scan ``docs`` for license notices, adding ``n_words``, ``matches``, ``labels`` and ``score`` columns.

    Matches span whole words. Exact matches are always reported. A fuzzy match is dropped if it overlaps a
    better match of the same notice, with ties going to the earliest. The score is the highest
    ``1 - edits / phrase length`` of any match, or 0 if there is none.

    Null text is treated as empty, and texts are scanned in full. Duplicate rows get the same result, and
    empty input returns an empty DataFrame. The new columns replace any existing columns of the same name.
    """
    normalized_notices = [
        notice._replace(
            phrase=b" ".join(normalize_text(notice.phrase.encode()).split()).decode()
        )
        for notice in notices
    ]
    if not normalized_notices or any(
        not 0 <= notice.max_edits < len(notice.phrase) for notice in normalized_notices
    ):
        raise ValueError(
            "give at least one notice, each with more characters than edits"
        )
    get_scanner = make_worker_singleton(
        docs.sparkSession, NoticeScanner, normalized_notices
    )
    scan_udf = make_row_udf(
        lambda text: get_scanner().scan(text),
        f"struct<n_words bigint, matches {MATCHES_SCHEMA}>",
    )
    input_df = docs.drop("n_words", "matches", "labels", "score")
    scanned_df = input_df.select(
        struct("*").alias("row"), scan_udf(text_bytes()).alias("found")
    )
    matches = col("found.matches")
    similarities = transform(
        matches, lambda match: 1 - match["edits"] / length(match["phrase"])
    )
    score = coalesce(array_max(similarities), lit(0.0))
    return scanned_df.select(
        "row.*",
        "found.*",
        distinct_labels(matches).alias("labels"),
        score.alias("score"),
    )


def distinct_labels(matches: Column) -> Column:
    """Return the sorted distinct labels in ``matches``."""
    return array_sort(array_distinct(matches["label"]))


def _resolve_overlaps(
    hits: set[tuple[int, int, int, Notice]],
) -> list[tuple[int, int, int, Notice]]:
    selected_hits = []
    covered_offsets = defaultdict(set)
    for edits, start, end, notice in sorted(hits):
        if not edits or covered_offsets[notice].isdisjoint(range(start, end)):
            covered_offsets[notice].update(range(start, end))
            selected_hits.append((edits, start, end, notice))
    return selected_hits
