"""Re-Pair grammar compression (Larsson and Moffat, 2000): replace frequent id pairs with rules."""

from dataclasses import dataclass

import numpy as np

from pricelake.llm.arrays import (
    flag_run_starts,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# Storing a rule costs about three symbols, so replacing rarer pairs saves no space.
_MIN_PAIR_COUNT = 4
# Each pass selects pairs whose count is at least this fraction of the highest pair count.
_FREQUENT_PAIR_RATIO = 1 / 64
# Keep iterating while each pass shortens the sequence by at least this fraction.
_MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of ids.

    Symbols below `n_terminals` are ids; symbol `n_terminals + r` expands to the pair `rules[r]`.
    `lengths[r]` is the number of ids that rule r expands to, and `sequence` expands to all ids.
    """

    n_terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "Grammar":
        """Compress ids, which must be non-negative. Each pass replaces many pairs at once."""
        sequence = ids.astype(np.int64)
        n_terminals = int(ids.max(initial=0)) + 1
        rules = [np.zeros((0, 2), np.int64)]
        lengths = np.ones(n_terminals, np.int64)
        while len(sequence) > _MIN_PAIR_COUNT:
            positions, frequencies, is_exhaustive = _find_frequent_pairs(
                sequence, len(lengths)
            )
            positions = positions[
                _drop_overlapping_pairs(positions, frequencies, len(sequence))
            ]
            counts = np.diff(
                run_offsets(
                    flag_run_starts(sequence[positions], sequence[positions + 1])
                )
            )
            is_frequent = counts >= _MIN_PAIR_COUNT - 1
            positions = positions[np.repeat(is_frequent, counts)]
            counts = counts[is_frequent]

            first_positions = positions[lengths_to_offsets(counts)[:-1]]
            rules.append(
                np.stack([sequence[first_positions], sequence[first_positions + 1]], 1)
            )
            sequence[positions] = np.repeat(
                len(lengths) + np.arange(len(counts)), counts
            )
            lengths = np.append(lengths, lengths[rules[-1]].sum(1))
            sequence = np.delete(sequence, positions + 1)
            if not len(positions) or (
                is_exhaustive and len(positions) < _MIN_GAIN * len(sequence)
            ):
                break
        return cls(n_terminals, np.concatenate(rules), lengths[n_terminals:], sequence)

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in [`start`, `stop`), expanding only symbols that overlap the range."""
        symbol_lengths = np.append(np.ones(self.n_terminals, np.int64), self.lengths)
        offsets = lengths_to_offsets(symbol_lengths[self.sequence])
        stop = int(offsets[-1] if stop is None else min(stop, offsets[-1]))
        if start >= stop:
            return np.zeros(0, np.uint32)
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        ids = np.empty(offsets[last] - offsets[first], np.uint32)
        left_symbols, right_symbols = self.rules.T.astype(np.int64)
        while len(symbols):
            ids[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.n_terminals)
            rule_ids = symbols[nonterminal_idx] - np.int64(self.n_terminals)
            positions = positions[nonterminal_idx]
            symbols = np.concatenate([left_symbols[rule_ids], right_symbols[rule_ids]])
            positions = np.concatenate(
                [positions, positions + symbol_lengths[symbols[: len(rule_ids)]]]
            )
        return ids[start - offsets[first] : stop - offsets[first]]


def _find_frequent_pairs(
    sequence: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Find the frequent pairs of adjacent symbols.

    Returns their positions grouped by pair, the pair count for each position, and whether every
    pair that reaches `_MIN_PAIR_COUNT` is included.
    """
    pairs = sequence[:-1] * n_symbols + sequence[1:]
    position_bits = len(pairs).bit_length()
    if n_symbols**2 << position_bits < 1 << 63:
        # Sorting with the position packed into the low bits is several times faster than argsort.
        pairs <<= position_bits
        pairs |= np.arange(len(pairs))
        pairs.sort()
        pairs, order = pairs >> position_bits, pairs & ((1 << position_bits) - 1)
    else:
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
    offsets = run_offsets(flag_run_starts(pairs))
    counts = np.diff(offsets)
    min_count = max(_MIN_PAIR_COUNT, int(counts.max() * _FREQUENT_PAIR_RATIO))
    frequent = np.flatnonzero(counts >= min_count)
    counts = counts[frequent]
    return (
        order[concat_ranges(offsets[frequent], counts)],
        np.repeat(counts, counts),
        min_count == _MIN_PAIR_COUNT,
    )


def _drop_overlapping_pairs(
    positions: np.ndarray, frequencies: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask keeping the more frequent of overlapping pairs, or alternate pairs on ties."""
    priorities = (2 * frequencies + (positions & 1)).astype(np.int32)
    padded = np.zeros(length + 1, np.int32)
    padded[positions + 1] = priorities
    return ((padded[1:-1] > padded[:-2]) & (padded[1:-1] > padded[2:]))[positions]
