"""A word-level suffix array for one corpus shard."""

import numpy as np

from pricelake.llm.arrays import flag_run_starts

# Terminates each text and replaces words that appear in no query. Matches never span it.
SENTINEL = 0


class SuffixArray:
    """Suffix positions of a symbol sequence, sorted lexicographically up to the next `SENTINEL`."""

    def __init__(self, symbols: np.ndarray):
        """Build the array by prefix doubling; each pass sorts only suffixes that are still tied.

        The last symbol must be `SENTINEL`.
        """
        self.symbols = symbols
        self.positions = np.flatnonzero(symbols != SENTINEL)
        sentinel_idx = np.flatnonzero(symbols == SENTINEL)
        suffix_lengths = np.repeat(
            sentinel_idx, np.diff(sentinel_idx, prepend=-1)
        ) - np.arange(len(symbols))
        ranks = np.zeros(len(symbols), np.int64)

        slots = np.arange(len(self.positions))
        keys = symbols[self.positions]
        depth = 1
        while len(slots):
            order = np.argsort(keys)
            tied = self.positions[slots] = self.positions[slots[order]]
            is_first = flag_run_starts(keys[order])
            ranks[tied] = np.maximum.accumulate(np.where(is_first, slots + 1, 0))
            still_tied = ~(is_first & np.append(is_first[1:], True)) & (
                suffix_lengths[tied] >= depth
            )
            slots, tied = slots[still_tied], tied[still_tied]
            keys = ranks[tied] * len(symbols) + ranks[tied + depth]
            depth = 2 * depth

    def narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each range to the suffixes whose symbol at offset `depth` equals its target.

        The suffixes in each range must share their first `depth` symbols.
        """
        low = self._bisect(low, high, depth, targets)
        return low, self._bisect(low, high, depth, targets + 1)

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ):
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_less = self.symbols[self.positions[mid] + depth] < targets[active]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
            active = active[low[active] < high[active]]
        return low
