"""A bitmap signature tree for set similarity self-joins within a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pricelake.llm.arrays import offsets_to_row_ids, reduce_rows

_FAN_OUT = 4
_BITS_PER_TOKEN = 16
# Node pairs are compared in chunks of about this many bitmap words.
_CHUNK_WORDS = 1 << 18


class _Level(NamedTuple):
    """The nodes at one tree level. Each field is a bound over all sets in a node's subtree.

    Only tokens that occur in multiple sets are assigned a bit. `shared` is the maximum number of
    such tokens in any one set, and `hidden` is the maximum number lost to bit collisions in a set.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    shared: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.maximum)
        return _Level(
            *(reducer.reduceat(field, starts) for reducer, field in zip(reducers, self))
        )

    def may_link(
        self, left: np.ndarray, right: np.ndarray, threshold_pct: int
    ) -> np.ndarray:
        """Flag node pairs whose size and overlap bounds could meet the Jaccard threshold."""
        overlap = np.bitwise_count(self.bitmaps[left] & self.bitmaps[right]).sum(
            1, dtype=np.int64
        )
        overlap += np.minimum(self.hidden[left], self.hidden[right])
        overlap = np.minimum(overlap, np.minimum(self.shared[left], self.shared[right]))
        left_min = self.smallest[left]
        right_min = self.smallest[right]
        size_bound = np.minimum(self.largest[left], self.largest[right])
        sizes_compatible = 100 * size_bound >= threshold_pct * np.maximum(
            left_min, right_min
        )
        return sizes_compatible & (
            (100 + threshold_pct) * overlap >= threshold_pct * (left_min + right_min)
        )


class SignatureTree:
    """An index with similar sets in adjacent leaves. Parents hold OR-ed bitmaps and size ranges."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        """Index one or more non-empty sets of distinct tokens."""
        sizes = np.diff(offsets)
        _, token_ids, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = (counts > 1)[token_ids]
        shared_ids = np.cumsum(counts > 1)[token_ids]
        n_words = (
            min(shared_ids.max(), _BITS_PER_TOKEN * len(tokens) // len(sizes)) // 64 + 1
        )
        bits = shared_ids[is_shared] % (64 * n_words)
        bitmaps = np.zeros((len(sizes), n_words), np.uint64)
        masks = np.uint64(1) << (bits % 64).astype(np.uint64)
        np.bitwise_or.at(
            bitmaps, (offsets_to_row_ids(offsets)[is_shared], bits // 64), masks
        )
        n_shared = reduce_rows(np.add, is_shared, offsets, dtype=np.int64)
        n_collisions = n_shared - np.bitwise_count(bitmaps).sum(1, dtype=np.int64)

        min_hash = reduce_rows(
            np.minimum, np.where(is_shared, shared_ids, len(tokens)), offsets
        )
        self._order = np.lexsort((sizes, min_hash))
        self._sets = [tokens[offsets[row] : offsets[row + 1]] for row in self._order]
        leaves = (bitmaps, sizes, sizes, n_shared, n_collisions)
        self._levels = [_Level(*(field[self._order] for field in leaves))]
        while len(self._levels[-1].bitmaps) > 1:
            self._levels.append(self._levels[-1].parents())

    def components(self, labels: np.ndarray, threshold_pct: int) -> np.ndarray:
        """Return the minimum label in each set's connected component.

        Two sets are connected if they already share a label or their Jaccard similarity is at
        least `threshold_pct` percent. Every new edge is verified exactly.
        """
        labels = labels[self._order]
        for left, right in self._candidates(labels, threshold_pct):
            if labels[left] != labels[right] and self._links(
                left, right, threshold_pct
            ):
                min_label, max_label = sorted((labels[left], labels[right]))
                labels[labels == max_label] = min_label
        return labels[np.argsort(self._order)]

    def _links(self, left: int, right: int, threshold_pct: int) -> bool:
        left_set = self._sets[left]
        right_set = self._sets[right]
        overlap = len(np.intersect1d(left_set, right_set, assume_unique=True))
        return 100 * overlap >= threshold_pct * (
            len(left_set) + len(right_set) - overlap
        )

    def _candidates(
        self, labels: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate leaf pairs from a depth-first self-join of the tree.

        The caller merges `labels` in place during iteration. Node pairs entirely within one
        component are pruned, which avoids enumerating every pair in a near-duplicate cluster.
        """
        chunk_size = max(1, _CHUNK_WORDS // self._levels[0].bitmaps.shape[1])
        left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
        stack = [(len(self._levels) - 1, np.zeros(1, int), np.zeros(1, int))]
        while stack:
            height, left, right = stack.pop()
            starts = np.arange(0, len(labels), _FAN_OUT**height)
            low = np.minimum.reduceat(labels, starts)
            high = np.maximum.reduceat(labels, starts)
            spans_components = (low[left] != high[right]) | (high[left] != low[right])
            left = left[spans_components]
            right = right[spans_components]
            is_candidate = self._levels[height].may_link(left, right, threshold_pct)
            left = left[is_candidate]
            right = right[is_candidate]
            if height == 0:
                yield from zip(left.tolist(), right.tolist())
                continue
            left = (_FAN_OUT * left[:, None] + left_child).ravel()
            right = (_FAN_OUT * right[:, None] + right_child).ravel()
            is_valid = (left <= right) & (right < len(self._levels[height - 1].bitmaps))
            left, right = left[is_valid], right[is_valid]
            for start in range(0, len(left), chunk_size):
                stack.append(
                    (height - 1, left[start:][:chunk_size], right[start:][:chunk_size])
                )
