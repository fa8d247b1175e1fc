"""Apply BPE merges using a segment tree over the ranks of adjacent pairs.

Each piece has a min segment tree whose leaf i holds ``rank * width + i`` for the pair starting at
symbol i, so the root identifies the leftmost lowest-ranked pair. A merge updates three leaves and
propagates each change towards the root, so a piece of n symbols takes O(n log n).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Sentinel that terminates a piece and replaces each symbol removed by a merge.
GAP = -1

# Bucket widths. Short pieces are padded to the next larger width and merged as a vectorized batch.
_WIDTHS = (8, 16, 32, 64)


class MergeTable:
    """A vocabulary's BPE merges, given as (left id, right id, merged id) in priority order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._products = np.array([merged_id for _, _, merged_id in merges], np.int64)
        self._unranked = len(merges)
        pairs = sorted(self._ranks)
        self._pairs = np.array([*pairs, np.iinfo(np.int64).max])
        self._pair_ranks = np.array([*map(self._ranks.get, pairs), self._unranked])

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges within each of the concatenated pieces until no mergeable pair remains."""
        merged = symbols.copy()
        starts = np.cumsum(lengths) - lengths
        for min_length, width in zip((2, *_WIDTHS), _WIDTHS):
            in_bucket = (lengths >= min_length) & (lengths < width)
            mask = np.arange(width) < lengths[in_bucket, None]
            indices = (starts[in_bucket, None] + np.arange(width))[mask]
            rows = np.full(mask.shape, GAP)
            rows[mask] = symbols[indices]
            merged[indices] = self._merge_rows(rows)[mask]
        is_long = lengths >= _WIDTHS[-1]
        for start, stop in zip(starts[is_long], (starts + lengths)[is_long]):
            merged[start:stop] = self._merge_one([*symbols[start:stop].tolist(), GAP])[
                :-1
            ]
        return merged

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        ranks = np.full(pairs.shape, self._unranked)
        valid = pairs >= 0
        indices = np.searchsorted(self._pairs, pairs[valid])
        ranks[valid] = self._pair_ranks[
            np.where(self._pairs[indices] == pairs[valid], indices, -1)
        ]
        return ranks

    def _merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Merge a padded batch with one tree per row, one merge per unfinished row per step."""
        width, symbols = rows.shape[1], rows.ravel()
        indices = np.arange(rows.size).reshape(rows.shape)
        next_index = np.roll(indices, -1, 1).ravel()
        prev_index = np.roll(indices, 1, 1).ravel()
        levels = [self._rank_of(rows, np.roll(rows, -1, 1)) * width + np.arange(width)]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        trees = np.hstack([levels[0], *levels], dtype=np.int32).ravel()

        starts = indices[:, 0]
        while len(starts := starts[trees[2 * starts + 1] < self._unranked * width]):
            rank, leaf = np.divmod(trees[2 * starts + 1], width)
            left = starts + leaf
            right = next_index[left]
            symbols[left], symbols[right] = self._products[rank], GAP
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left
            changed = np.stack([left, right, prev_index[left]])
            ranks = self._rank_of(symbols[changed], symbols[next_index[changed]])
            nodes = starts + width + changed
            trees[nodes] = ranks * width + changed - starts
            for _ in levels[1:]:
                min_values = np.minimum(trees[nodes], trees[nodes ^ 1])
                nodes = starts + (nodes >> 1)
                trees[nodes] = min_values
        return symbols.reshape(rows.shape)

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """Merge one long piece in plain Python, since array operations would only add overhead."""
        width = len(symbols)
        ranks = self._ranks
        unranked = self._unranked
        next_index = [*range(1, width), 0]
        prev_index = [width - 1, *range(width - 1)]

        def leaf_value(index: int) -> int:
            pair = symbols[index] << 32 | symbols[next_index[index]]
            return ranks.get(pair, unranked) * width + index

        tree = [0] * width + list(map(leaf_value, range(width)))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < unranked * width:
            rank, left = divmod(tree[1], width)
            right = next_index[left]
            symbols[left], symbols[right] = int(self._products[rank]), GAP
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left
            for index in (left, right, prev_index[left]):
                node, min_value = width + index, leaf_value(index)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return symbols
