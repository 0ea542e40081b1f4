"""Convert texts to sets of hashed word n-grams (shingles)."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from pricelake.llm.arrays import (
    GOLDEN_GAMMA,
    flag_run_starts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
)
from pricelake.llm.texts import NON_SPACE, Words


def shingle_sets(
    texts: pa.StringArray,
    width: int,
    remap_hashes: Callable[[np.ndarray], np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    `remap_hashes` is a one-to-one mapping applied before sorting to change the order within sets.
    """
    words = Words.of(texts, NON_SPACE)
    n_words = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()

    hashes = padded[: padded_offsets[-1]].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : padded_offsets[-1] + shift]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    hashes = mix64(hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    if remap_hashes:
        hashes = remap_hashes(hashes)

    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = flag_run_starts(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(
        reduce_rows(np.add, is_first, offsets, dtype=np.int64)
    )
