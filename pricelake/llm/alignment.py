"""Alignment of two integer sequences using row-vectorized dynamic programming."""

import numpy as np

_MATCH, _MISMATCH, _GAP = 3, -1, -1


def banded_alignment(
    pattern: np.ndarray, text: np.ndarray, min_diagonal: int, max_diagonal: int
) -> tuple[int, np.ndarray]:
    """Compute the best local alignment (Smith-Waterman) within a band of diagonals.

    On diagonal d, `pattern[i]` is compared with `text[i + d]`. Returns the score and, for each
    pattern element, the index of the matching text element it is aligned with, or -1.
    """
    band = np.arange(max_diagonal - min_diagonal + 1)
    text_idx = np.arange(len(pattern))[:, None] + min_diagonal + band
    is_match = (
        (text.take(text_idx, mode="clip") == pattern[:, None])
        & (0 <= text_idx)
        & (text_idx < len(text))
    )
    match_scores = np.where(is_match, _MATCH, _MISMATCH)
    gap_scores = _GAP * band
    scores = np.zeros((len(pattern) + 1, len(band) + 1), np.int64)
    for prev_row, row, match_row in zip(scores, scores[1:], match_scores):
        candidate_scores = np.maximum(
            np.maximum(prev_row[:-1] + match_row, prev_row[1:] + _GAP), 0
        )
        row[:-1] = np.maximum.accumulate(candidate_scores - gap_scores) + gap_scores

    aligned_positions = np.full(len(pattern), -1)
    row, column = divmod(int(scores.argmax()), scores.shape[1])
    while scores[row, column] > 0:
        if (
            scores[row, column]
            == scores[row - 1, column] + match_scores[row - 1, column]
        ):
            row -= 1
            if is_match[row, column]:
                aligned_positions[row] = text_idx[row, column]
        elif scores[row, column] == scores[row - 1, column + 1] + _GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return int(scores.max()), aligned_positions


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Find the indices in `left` of a longest common subsequence, in linear space (Hirschberg)."""
    min_len = min(len(left), len(right))
    prefix_len = _common_prefix_length(left[:min_len], right[:min_len])
    suffix_len = _common_prefix_length(
        left[::-1][: min_len - prefix_len], right[::-1][: min_len - prefix_len]
    )
    left_inner = left[prefix_len : len(left) - suffix_len]
    right_inner = right[prefix_len : len(right) - suffix_len]
    if len(left_inner) <= 1 or not len(right_inner):
        inner_lcs = np.flatnonzero(np.isin(left_inner, right_inner))
    else:
        mid = len(left_inner) // 2
        forward = _lcs_lengths(left_inner[:mid], right_inner)
        backward = _lcs_lengths(left_inner[mid:][::-1], right_inner[::-1])
        split = np.argmax(forward + backward[::-1])
        first_lcs = longest_common_subsequence(left_inner[:mid], right_inner[:split])
        inner_lcs = np.concatenate(
            [
                first_lcs,
                mid + longest_common_subsequence(left_inner[mid:], right_inner[split:]),
            ]
        )
    return np.concatenate(
        [
            np.arange(prefix_len),
            prefix_len + inner_lcs,
            np.arange(len(left) - suffix_len, len(left)),
        ]
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    return int(np.argmin(np.append(left == right, False)))


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of `left` and each prefix of `right`."""
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return row
