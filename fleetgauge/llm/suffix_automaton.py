"""A word-level suffix automaton that tracks the first document in which each substring occurs."""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np

SEPARATOR = 0
UNKNOWN = -1


class SuffixAutomaton:
    """Accepts every contiguous word sequence in the passages, given as (``doc_id``, text) pairs.

    Built in linear time (Blumer et al., 1985), then stored in flat arrays at about 50 bytes per word.
    """

    def __init__(self, passages: Iterable[tuple[int, bytes]]):
        self._symbols: dict[bytes, int] = {}
        edges: list[dict[int, int]] = [{}]
        link, length, first_doc = [-1], [0], [0]
        last = 0
        # Sort by doc_id so that each state is created by the occurrence with the smallest id.
        for doc_id, text in sorted(passages):
            symbols = [
                self._symbols.setdefault(word, len(self._symbols) + 1)
                for word in text.split()
            ]
            for symbol in [*symbols, SEPARATOR]:
                state, last = last, len(edges)
                edges.append({})
                link.append(0)
                length.append(length[state] + 1)
                first_doc.append(doc_id)
                while state >= 0 and symbol not in edges[state]:
                    edges[state][symbol] = last
                    state = link[state]
                if state < 0:
                    continue
                target = link[last] = edges[state][symbol]
                if length[target] > length[state] + 1:
                    clone = len(edges)
                    edges.append(edges[target].copy())
                    link.append(link[target])
                    length.append(length[state] + 1)
                    first_doc.append(first_doc[target])
                    link[target] = link[last] = clone
                    while state >= 0 and edges[state][symbol] == target:
                        edges[state][symbol] = clone
                        state = link[state]
        self._link = array("i", link)
        self._length = array("i", length)
        self._first_doc = array("q", first_doc)
        self._flatten(edges)

    def _flatten(self, edges: list[dict[int, int]]) -> None:
        """Store the edges in CSR format: sorted by state and label, with a start offset for each state."""
        degrees = list(map(len, edges))
        labels = np.fromiter(chain.from_iterable(edges), np.intc)
        targets = np.fromiter(chain.from_iterable(map(dict.values, edges)), np.intc)
        order = np.lexsort((labels, np.repeat(np.arange(len(edges)), degrees)))
        self._starts = array("i", accumulate(degrees, initial=0))
        self._labels, self._targets = array("i", labels[order].tobytes()), array(
            "i", targets[order].tobytes()
        )

    def matching_statistics(self, text: bytes, before_doc_id: int) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among ids below ``before_doc_id``."""
        starts = self._starts
        labels = self._labels
        targets = self._targets
        first_doc = self._first_doc
        state = match_length = 0
        for word in text.split():
            symbol = self._symbols.get(word, UNKNOWN)
            while True:
                end = starts[state + 1]
                edge = bisect_left(labels, symbol, starts[state], end)
                if (
                    edge < end
                    and labels[edge] == symbol
                    and first_doc[targets[edge]] < before_doc_id
                ):
                    state = targets[edge]
                    match_length = match_length + 1
                    break
                if not state:
                    break
                state = self._link[state]
                match_length = self._length[state]
            yield match_length

    def repeated_spans(
        self, text: bytes, before_doc_id: int, min_words: int
    ) -> list[tuple[int, int]]:
        """Return the maximal matches of at least ``min_words`` words as half-open word ranges."""
        lengths = np.fromiter(self.matching_statistics(text, before_doc_id), np.int64)
        is_maximal = np.append(lengths[1:], 0) <= lengths
        ends = np.flatnonzero(is_maximal & (lengths >= min_words))
        return list(zip((ends + 1 - lengths[ends]).tolist(), (ends + 1).tolist()))
