"""Poisson bootstrap sampling for each tree of a forest, aggregated per cell within a partition."""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa

# Probability that a row is sampled at most 0, 1, 2, ... times; the last is within 1e-10 of 1.
_POISSON_CDF = tuple(accumulate(1 / (math.e * math.factorial(k)) for k in range(13)))
_HASH_THRESHOLDS = np.array(
    [int((probability - 0.5) * 2**64) for probability in _POISSON_CDF]
)
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P5 = 0x27D4EB2F165667C5


def poisson_bootstrap_counts(row_hashes: np.ndarray, seed: int) -> np.ndarray:
    """Return a Poisson(1) count per row, from the XXH64 of `seed` keyed by the 64-bit row hash."""
    bits = (row_hashes.view(np.uint64) + np.uint64(_P5 + 4)) ^ np.uint64(
        seed % 2**32 * _P1 % 2**64
    )
    bits = (bits << 23 | bits >> 41) * np.uint64(_P2) + np.uint64(_P3)
    for shift, factor in ((33, _P2), (29, _P3), (32, 1)):
        bits ^= bits >> shift
        bits *= np.uint64(factor)
    return (
        (bits.view(np.int64) >= _HASH_THRESHOLDS[:, None])
        .sum(axis=0, dtype=np.int8)
        .astype(np.int64)
    )


def cell_totals(
    batches: Iterable[pa.RecordBatch], cell: Sequence[str], seeds: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield per-cell bootstrap row counts (`rows_<seed>`) and price sums (`cents_<seed>`).

    The partition must already be sorted by the `cell` columns.
    """
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    cell_keys = np.column_stack([table[name].to_numpy() for name in cell])
    cell_starts = np.flatnonzero(
        np.r_[True, (cell_keys[1:] != cell_keys[:-1]).any(axis=1)]
    )
    row_hashes = table["lot"].to_numpy()
    cents = table["cents"].to_numpy()
    totals = {name: table[name].take(cell_starts) for name in cell}
    for seed in seeds:
        counts = poisson_bootstrap_counts(row_hashes, seed)
        totals[f"rows_{seed}"] = np.add.reduceat(counts, cell_starts)
        totals[f"cents_{seed}"] = np.add.reduceat(counts * cents, cell_starts)
    yield from pa.table(totals).to_batches(max_chunksize=10_000)
