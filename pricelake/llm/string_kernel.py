"""A gap-weighted subsequence kernel for words, and a landmark-based support vector machine.

Word similarity is based on shared subsequences of three and four characters, with a decay applied
for each skipped character (Lodhi et al., 2002). Word boundaries count as characters. Subsequences
that skip more than two characters are pruned (Seewald and Kleedorfer, 2007), which makes the cost
linear in word length. Subsequences are identified by their hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricelake.llm.arrays import (
    flag_run_starts,
    from_string_array,
    matches,
    mix64,
    lengths_to_offsets,
)
from pricelake.llm.learning import minimise

DECAY = 0.7

_MAX_SKIPPED = 2
_SUBSEQUENCE_PATTERNS = [
    (0, *rest)
    for size in (3, 4)
    for rest in combinations(range(1, size + _MAX_SKIPPED), size - 1)
]
_HASH_BITS = 22
_WORD_BOUNDARY = 0
_CHUNK_CHARACTERS = 8192
_KERNEL_ROWS = 256


class _SparseFeatures(NamedTuple):
    """L2-normalised word feature vectors as a sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    keys: np.ndarray
    values: np.ndarray


def _iter_subsequences(
    words: pa.StringArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, subsequence hashes and skip counts for chunks of equal-length words.

    The hashes form a matrix with one column per word.
    """
    text = from_string_array(words)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    alphabet = np.arange(4 * (int(code_points.max(initial=0)) + 1), dtype=np.uint64)
    position_hashes = (
        mix64(alphabet + np.uint64(1)) >> np.uint64(64 - _HASH_BITS)
    ).astype(np.int32)
    position_hashes = position_hashes.reshape(-1, 4).T.copy()

    lengths = pc.utf8_length(words).to_numpy()
    starts = lengths_to_offsets(lengths)
    for length in np.flatnonzero(np.bincount(lengths)[1:]) + 1:
        width, bucket_rows = length + 2, np.flatnonzero(lengths == length)
        patterns = [
            (pattern, width - pattern[-1])
            for pattern in _SUBSEQUENCE_PATTERNS
            if pattern[-1] < width
        ]
        skip_counts = np.concatenate(
            [
                [pattern[-1] + 1 - len(pattern)] * n_windows
                for pattern, n_windows in patterns
            ]
        )
        for rows in np.array_split(
            bucket_rows, -(-len(bucket_rows) * width // _CHUNK_CHARACTERS)
        ):
            padded = np.full((width, len(rows)), _WORD_BOUNDARY)
            padded[1:-1] = code_points[starts[rows] + np.arange(length)[:, None]]
            char_hashes = position_hashes.take(padded, 1)
            keys = np.zeros((len(skip_counts), len(rows)), np.int32)
            offset = 0
            for pattern, n_windows in patterns:
                for position, shift in enumerate(pattern):
                    keys[offset : offset + n_windows] ^= char_hashes[
                        position, shift : shift + n_windows
                    ]
                offset += n_windows
            yield rows, keys, skip_counts


def _build_unit_vectors(
    rows: np.ndarray, keys: np.ndarray, skip_counts: np.ndarray
) -> _SparseFeatures:
    """Sum the gap-weighted occurrences of each subsequence per word, then L2-normalise."""
    packed = np.sort((keys.T << 2 | skip_counts.astype(np.int32)), axis=1).ravel()
    word_ids = np.repeat(np.arange(len(rows)), len(skip_counts))
    starts = np.flatnonzero(flag_run_starts(packed >> 2, word_ids))
    values = np.add.reduceat((DECAY ** np.arange(4))[packed & 3], starts)
    norms = np.sqrt(np.bincount(word_ids[starts], values**2))
    return _SparseFeatures(
        rows[word_ids[starts]], packed[starts] >> 2, values / norms[word_ids[starts]]
    )


def _extract_features(words: pa.StringArray) -> _SparseFeatures:
    empty = _SparseFeatures(np.zeros(0, int), np.zeros(0, np.int32), np.zeros(0))
    chunks = [_build_unit_vectors(*chunk) for chunk in _iter_subsequences(words)]
    return _SparseFeatures(*map(np.concatenate, zip(empty, *chunks)))


def kernel(left_words: pa.StringArray, right_words: pa.StringArray) -> np.ndarray:
    """Compute the normalised kernel matrix: 1 for equal words, 0 if no subsequence is shared."""
    right = _extract_features(right_words)
    order = np.argsort(right.keys)
    right = _SparseFeatures(*(field[order] for field in right))
    result = np.zeros((len(left_words), len(right_words)), np.float32)
    for start in range(0, len(left_words), _KERNEL_ROWS):
        left = _extract_features(left_words.slice(start, _KERNEL_ROWS))
        block = result[start:][:_KERNEL_ROWS]
        left_idx, right_idx = matches(right.keys, left.keys)
        flat_idx = left.rows[left_idx] * len(right_words) + right.rows[right_idx]
        block.flat = np.bincount(
            flat_idx, left.values[left_idx] * right.values[right_idx], block.size
        )
    return result


def subsequence_totals(words: pa.StringArray, weights: np.ndarray) -> np.ndarray:
    """Sum the word weights over all occurrences of each subsequence, indexed by hash."""
    totals = np.zeros(1 << _HASH_BITS, np.float32)
    for rows, keys, _ in _iter_subsequences(words):
        np.add.at(
            totals, keys.ravel(), np.tile(weights[rows].astype(np.float32), len(keys))
        )
    return totals


def subsequence_means(words: pa.StringArray, values: np.ndarray) -> np.ndarray:
    """Return the mean of `values` over each word's subsequences."""
    means = np.zeros(len(words))
    for rows, keys, _ in _iter_subsequences(words):
        means[rows] = values.take(keys).mean(0)
    return means


@dataclass(frozen=True)
class KernelSvm:
    """An SVM with the decision function `bias + sum(coefficient * kernel(word, landmark))`."""

    landmarks: pa.StringArray
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        words: pa.StringArray,
        is_positive: np.ndarray,
        costs: np.ndarray,
        landmarks: pa.StringArray,
    ) -> "KernelSvm":
        """Minimise the squared hinge loss, weighted by `costs`, in the Nystrom feature space."""
        eigvals, eigvecs = np.linalg.eigh(kernel(landmarks, landmarks))
        whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        features = np.pad(
            kernel(words, landmarks) @ whitening, ((0, 0), (0, 1)), constant_values=1
        )
        signs = np.where(is_positive, 1, -1).astype(np.float32)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            slack = np.maximum(0, 1 - signs * (features @ weights.astype(np.float32)))
            loss = weights @ weights / 2 + costs @ slack**2
            return (
                loss,
                weights - 2 * (costs * signs * slack).astype(np.float32) @ features,
            )

        weights = minimise(objective, features.shape[1], tolerance=1e-4)
        return cls(landmarks, whitening @ weights[:-1], weights[-1])

    def margins(self, words: pa.StringArray) -> np.ndarray:
        """Evaluate the decision function, clipped below at `bias` (the empty word's margin).

        Landmarks are pre-aggregated into one weight per subsequence, so the per-word cost does not
        depend on their number. Only words with a positive dot product need to be normalised.
        """
        landmark_features = _extract_features(self.landmarks)
        weights = np.zeros(1 << _HASH_BITS, np.float32)
        contributions = (
            landmark_features.values * self.coefficients[landmark_features.rows]
        )
        np.add.at(weights, landmark_features.keys, contributions.astype(np.float32))
        margins = np.full(len(words), self.bias, np.float64)
        for rows, keys, skip_counts in _iter_subsequences(words):
            is_positive = (DECAY**skip_counts).astype(np.float32) @ weights.take(
                keys
            ) > 0
            features = _build_unit_vectors(
                rows[is_positive], keys[:, is_positive], skip_counts
            )
            np.add.at(margins, features.rows, features.values * weights[features.keys])
        return margins
