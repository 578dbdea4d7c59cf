"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent symbol pairs.

Leaf ``i`` of a word's tree holds the rank and position of the pair starting at symbol ``i``. Each internal node
holds the minimum of its children, so the root is the leftmost pair with the lowest rank. A merge updates three
leaves and their paths to the root, giving ``O(n log n)`` total time for a word of ``n`` symbols.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from botsieve.llm.arrays import sizes_to_offsets, concat_ranges

# Marks the end of a word, or a symbol that was merged into its left neighbour.
_GAP_SENTINEL = (1 << 31) - 1
# Below this word count, NumPy's per-call overhead outweighs the benefit of vectorization.
_MIN_VECTORIZED_WORDS = 24


class MergeTable:
    """BPE merge rules, where row ``rank`` holds the left, right and merged symbols."""

    def __init__(self, table: np.ndarray):
        pairs = np.append(
            table[:, 0] << 32 | table[:, 1], _GAP_SENTINEL << 32 | _GAP_SENTINEL
        )
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]
        self._products = table[:, 2]

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs within each word of a flat array until no rule applies. Return the tokens and new offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        heights = np.frexp(lengths)[1]
        for height in np.unique(heights[lengths > 1]).tolist():
            starts = offsets[:-1][heights == height]
            stops = offsets[1:][heights == height]
            if len(starts) < _MIN_VECTORIZED_WORDS:
                for start, stop in zip(starts, stops, strict=True):
                    symbols[start:stop] = self._merge_alone(
                        symbols[start:stop].tolist(), height
                    )
            else:
                indices = concat_ranges(starts, stops)
                has_symbol = np.arange(1 << height) < (stops - starts)[:, None]
                words = np.full(has_symbol.shape, _GAP_SENTINEL)
                words[has_symbol] = symbols[indices]
                symbols[indices] = self._merge_in_step(words, height)[has_symbol]
        return (
            symbols[symbols != _GAP_SENTINEL],
            sizes_to_offsets(symbols != _GAP_SENTINEL)[offsets],
        )

    def _merge_alone(self, word: list[int], height: int) -> list[int]:
        width, no_rank = 1 << height, len(self._products)
        symbols = [*word, _GAP_SENTINEL, _GAP_SENTINEL]
        tree = [no_rank << height] * (2 * width)
        next_pos = list(range(1, width + 1))
        prev_pos = [0, *range(width)]

        def update_tree(position: int) -> None:
            rank = self._rank_by_pair.get(
                symbols[position] << 32 | symbols[next_pos[position]], no_rank
            )
            node = width + position
            min_key = rank << height | position
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        for position in range(len(word) - 1):
            update_tree(position)
        while (rank := tree[1] >> height) < no_rank:
            position = tree[1] % width
            right_pos = next_pos[position]
            next_pos[position], prev_pos[next_pos[right_pos]] = (
                next_pos[right_pos],
                position,
            )
            symbols[position], symbols[right_pos] = (
                int(self._products[rank]),
                _GAP_SENTINEL,
            )
            for changed in (right_pos, position, prev_pos[position]):
                update_tree(changed)
        return symbols[:-2]

    def _merge_in_step(self, words: np.ndarray, height: int) -> np.ndarray:
        """Vectorized :meth:`_merge_alone` over matrix rows. Each iteration applies one merge per unfinished word."""
        (n_words, width), no_rank = words.shape, len(self._products)
        symbols = words.ravel()
        indices = np.arange(words.size)
        next_pos = indices + 1
        prev_pos = indices - (indices % width > 0)

        def compute_leaf_keys(pair_starts: np.ndarray) -> np.ndarray:
            pairs = symbols[pair_starts] << 32 | symbols[next_pos[pair_starts]]
            rows = self._pairs.searchsorted(pairs)
            return (
                np.where(self._pairs[rows] == pairs, self._ranks[rows], no_rank)
                << height
                | pair_starts % width
            )

        # All trees share one array in binary heap layout, with the root of word ``i`` at ``n_words + i``.
        tree = np.full(2 * words.size, no_rank << height)
        occupied = np.flatnonzero(symbols != _GAP_SENTINEL)
        tree[words.size + occupied] = compute_leaf_keys(occupied)
        for start in (words.size >> level for level in range(1, height + 1)):
            tree[start : 2 * start] = np.minimum(
                tree[2 * start : 4 * start : 2], tree[2 * start + 1 : 4 * start : 2]
            )

        roots = tree[n_words : 2 * n_words]
        while len(active_words := np.flatnonzero(roots < no_rank << height)):
            positions = active_words * width + roots[active_words] % width
            right_pos = next_pos[positions]
            next_pos[positions], prev_pos[next_pos[right_pos]] = (
                next_pos[right_pos],
                positions,
            )
            symbols[positions], symbols[right_pos] = (
                self._products[roots[active_words] >> height],
                _GAP_SENTINEL,
            )
            changed = np.concatenate([right_pos, positions, prev_pos[positions]])
            nodes = words.size + changed
            tree[nodes] = compute_leaf_keys(changed)
            for _ in range(height):
                tree[nodes >> 1] = np.minimum(tree[nodes], tree[nodes ^ 1])
                nodes >>= 1
        return words

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist(), strict=True))
