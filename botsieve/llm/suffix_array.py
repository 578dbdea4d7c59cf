"""A word-level suffix array over one shard of documents, with vectorized search for many patterns at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from botsieve.llm.arrays import TokenizedTexts, changes, find_segment_indices

NO_WORD = -1


class Matches(NamedTuple):
    """Matches of one length.

    The pattern suffix at ``starts[i]`` shares a prefix of exactly ``length`` words with the suffix array
    entries ``low[i]:high[i]``.
    """

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """All suffixes in sorted order. Each document ends in a unique sentinel, so no match spans documents."""

    def __init__(self, words: TokenizedTexts):
        doc_indices = np.arange(len(words.bounds))
        self.symbols = np.insert(
            words.codes.astype(np.int64),
            words.bounds[1:],
            len(words.vocabulary) + doc_indices[:-1],
        )
        self.order = _sort_suffixes(self.symbols)
        self._document_starts = words.bounds + doc_indices

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's document index and its word offset within that document."""
        doc_indices = find_segment_indices(self._document_starts, positions)
        return doc_indices, positions - self._document_starts[doc_indices]

    def search(self, pattern: np.ndarray) -> Iterator[Matches]:
        """Binary-search every suffix of a pattern that ends in ``NO_WORD``, and yield its matches, shortest first.

        Each additional word narrows a suffix's range in the array. Entries that drop out have no longer match.
        """
        starts = np.flatnonzero(pattern != NO_WORD)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        length = 0
        while len(starts):
            word = pattern[starts + length]
            next_low = self._first_from(word, length, low, high)
            next_high = self._first_from(word + 1, length, next_low, high)
            for range_start, range_stop in ((low, next_low), (next_high, high)):
                match_ended = range_start < range_stop
                if length and match_ended.any():
                    yield Matches(
                        length,
                        starts[match_ended],
                        range_start[match_ended],
                        range_stop[match_ended],
                    )
            is_active = next_low < next_high
            starts = starts[is_active]
            low = next_low[is_active]
            high = next_high[is_active]
            length += 1

    def _first_from(
        self, word: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound in each range: the first index whose symbol at ``depth`` is at least ``word``."""
        low, high = low.copy(), high.copy()
        while len(active_ranges := np.flatnonzero(low < high)):
            middle = (low[active_ranges] + high[active_ranges]) // 2
            is_below = self.symbols[self.order[middle] + depth] < word[active_ranges]
            low[active_ranges[is_below]] = middle[is_below] + 1
            high[active_ranges[~is_below]] = middle[~is_below]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007)."""
    order = np.empty_like(symbols)
    rank = np.empty_like(symbols)
    indices = suffixes = np.arange(len(symbols))
    keys = symbols << 32 | np.roll(symbols, -1)
    depth = 2
    while len(indices):
        key_order = np.argsort(keys)
        order[indices] = suffixes = suffixes[key_order]
        is_group_start = changes(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(indices * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        indices, suffixes = indices[tied], suffixes[tied]
        keys = rank[suffixes] << 32 | rank[suffixes + depth]
        depth = 2 * depth
    return order
