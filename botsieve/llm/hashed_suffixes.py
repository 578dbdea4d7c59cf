"""Suffix sorting by merge sort, where each comparison takes a logarithmic number of hash lookups.

Polynomial prefix hashes give the hash of any substring in constant time, so a binary search finds the longest
common prefix (LCP) of two suffixes, and the next byte determines their order. Every step is vectorized.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Any odd number is invertible modulo 2 ** 64. This one is 2 ** 64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15

CommonPrefixFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class PrefixHashes:
    """Polynomial hashes, modulo 2 ** 64, of every prefix of a byte array."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE):
        self._base = base
        self._powers = _powers(base, len(data).bit_length())
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=self._sums[1:])

    def of_all_substrings(self, length: int) -> np.ndarray:
        """Return a position-independent hash of every substring of ``length`` bytes."""
        hashes = self._sums[length:] - self._sums[:-length]
        hashes *= _powers(pow(self._base, -1, 1 << 64), len(hashes).bit_length())[
            : len(hashes)
        ]
        hashes *= np.uint64(self._base)
        return hashes

    def extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the LCP length for each pair of positions, capped at ``limit``. Assumes no hash collisions."""
        lcp = limit.copy()
        mismatched = np.flatnonzero(~self._agree(left, right, limit))
        left = left[mismatched]
        right = right[mismatched]
        low = np.zeros_like(mismatched)
        high = limit[mismatched] - 1
        while (low < high).any():
            middle = (low + high + 1) // 2
            is_match = self._agree(left, right, middle)
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle - 1)
        lcp[mismatched] = low
        return lcp

    def _agree(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        sums, powers = self._sums, self._powers
        return (sums[left + length] - sums[left]) * powers[right] == (
            sums[right + length] - sums[right]
        ) * powers[left]


@dataclass(frozen=True)
class SortedSuffixes:
    """``slots[i]`` is the rank of suffix ``i``. ``common`` is each rank's LCP with the previous one, or -1 at bucket starts."""

    slots: np.ndarray
    common: np.ndarray

    def classes(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return equivalence class ids that group suffixes by bucket and by their first ``length`` bytes."""
        return np.cumsum(self.common < length)[self.slots[suffixes]]


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    is_bucket_start: np.ndarray,
    base: int = HASH_BASE,
) -> SortedSuffixes:
    """Stable-sort the suffixes ``data[start:start + length]`` within each bucket of consecutive suffixes.

    The result is verified by comparing adjacent suffixes byte by byte. If a hash collision has corrupted the
    order or dropped a suffix, the sort falls back to byte comparisons, so the result is always exact.
    """
    width = int(lengths.max(initial=0)) + 1
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    windows = sliding_window_view(padded, width)

    def compute_exact_lcp(
        left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        is_mismatch = windows[left] != windows[right]
        is_mismatch[:, -1] = True
        return np.minimum(is_mismatch.argmax(axis=1), limit)

    def compare(
        lcp_fn: CommonPrefixFn, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lcp = lcp_fn(
            starts[left], starts[right], np.minimum(lengths[left], lengths[right])
        )
        left_bytes, right_bytes = (
            np.where(
                lcp < lengths[side], padded[starts[side] + lcp].astype(np.int16), -1
            )
            for side in (left, right)
        )
        return left_bytes - right_bytes, lcp

    def sort_and_verify(lcp_fn: CommonPrefixFn) -> SortedSuffixes | None:
        order = _merge_sort(
            lambda left, right: compare(lcp_fn, left, right)[0], is_bucket_start
        )
        inner_ranks = np.flatnonzero(~is_bucket_start)
        ranks, lcp = np.full((2, len(order)), -1)
        ranks[order] = np.arange(len(order))
        comparisons, lcp[inner_ranks] = compare(
            compute_exact_lcp, order[inner_ranks - 1], order[inner_ranks]
        )
        return (
            SortedSuffixes(ranks, lcp)
            if (ranks >= 0).all() and (comparisons <= 0).all()
            else None
        )

    return sort_and_verify(PrefixHashes(data, base).extension) or sort_and_verify(
        compute_exact_lcp
    )


def _merge_sort(
    compare: Callable[[np.ndarray, np.ndarray], np.ndarray], is_bucket_start: np.ndarray
) -> np.ndarray:
    """Sort all buckets by bottom-up merge sort. Runs are merged by binary-searching for each element in the other run."""
    count = len(is_bucket_start)
    bucket_offsets = np.append(np.flatnonzero(is_bucket_start), count)
    sizes = np.diff(bucket_offsets)
    order = np.arange(count)
    positions = np.arange(count)
    bucket_starts = np.repeat(bucket_offsets[:-1], sizes)
    bucket_stops = np.repeat(bucket_offsets[1:], sizes)
    run_length = 1
    while (is_active := bucket_stops - bucket_starts > run_length).any():
        positions = positions[is_active]
        bucket_starts = bucket_starts[is_active]
        bucket_stops = bucket_stops[is_active]
        midpoints = np.minimum(
            positions - (positions - bucket_starts) % (2 * run_length) + run_length,
            bucket_stops,
        )
        run_boundaries = positions[positions == midpoints]
        out_of_order = np.zeros(count + 1, bool)
        out_of_order[run_boundaries] = (
            compare(order[run_boundaries - 1], order[run_boundaries]) > 0
        )
        needs_merge = out_of_order[midpoints] & (midpoints < bucket_stops)

        merge_positions = positions[needs_merge]
        midpoints = midpoints[needs_merge]
        is_left = merge_positions < midpoints
        low = np.where(is_left, midpoints, midpoints - run_length)
        high = np.where(
            is_left,
            np.minimum(midpoints + run_length, bucket_stops[needs_merge]),
            midpoints,
        )
        while len(pending := np.flatnonzero(low < high)):
            probes = (low[pending] + high[pending]) // 2
            comparisons = compare(order[probes], order[merge_positions[pending]])
            precedes = np.where(is_left[pending], comparisons < 0, comparisons <= 0)
            low[pending[precedes]] = probes[precedes] + 1
            high[pending[~precedes]] = probes[~precedes]
        order[merge_positions + low - midpoints] = order[merge_positions]
        run_length *= 2
    return order


@lru_cache(maxsize=6)
def _powers(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.full(1 << bits, base, np.uint64))
