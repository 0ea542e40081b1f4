"""Detect license texts and notices in documents.

Templates and documents are reduced to winnowed fingerprints (Schleimer, Wilkerson and Aiken, 2003).
An inverted index of template fingerprints yields candidate templates and positions, and word
alignment runs only on those candidates. No shuffle is required.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.alignment import banded_alignment
from pricelake.llm.arrays import GOLDEN_GAMMA, flag_run_starts, matches, run_offsets
from pricelake.llm.license_templates import TEMPLATES, LicenseTemplate
from pricelake.llm.texts import ALPHANUMERIC, Words, sliding_uint64, map_texts

_NGRAM_SIZE = 8
_WINDOW_SIZE = 8
# Texts that share a run of this many letters and digits always share a fingerprint.
GUARANTEED_MATCH_LENGTH = _NGRAM_SIZE + _WINDOW_SIZE - 1

_BAND_WORDS = 12
_HALF_BITS = np.uint64(32)
_FILTER_BITS = 18
_MATCH_SCHEMA = "struct<license: string, coverage: double, start: long, stop: long>"
_SLICE_BYTES = 1 << 19


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return `doc_id`, `matches` and sorted, distinct `licenses` for each (`doc_id`, `text`) row.

    Each match holds the `license`, its `coverage` (the fraction of template words matched in order,
    at least `min_coverage`) and its character span, `text[start:stop]`. Matching ignores ASCII
    case, punctuation and line breaks. Overlaps are resolved by alignment score, then by template
    order. Every row is returned; null and empty texts have no matches.
    """
    index = _TemplateIndex(templates, min_coverage)
    matches_df = map_texts(
        documents, index.scan, f"matches array<{_MATCH_SCHEMA}>", _SLICE_BYTES
    )
    return matches_df.withColumn(
        "licenses", F.sort_array(F.array_distinct("matches.license"))
    )


def winnow(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum n-gram hash in each window and its position, leftmost on ties."""
    keys = (
        sliding_uint64(letters)[: max(0, len(letters) - _NGRAM_SIZE + 1)] * GOLDEN_GAMMA
    )
    keys >>= _HALF_BITS
    keys <<= _HALF_BITS
    keys |= np.arange(len(keys), dtype=np.uint64)
    width = 1
    while width < _WINDOW_SIZE:
        keys = np.minimum(keys[:-width], keys[width:])
        width = 2 * width
    keys = keys[flag_run_starts(keys)]
    return (keys >> _HALF_BITS).view(np.int64), keys.astype(np.uint32)


class _LicenseMatch(NamedTuple):
    """An alignment spanning word indices `first` to `last`. Better matches sort first."""

    loss: int
    template: int
    first: int
    last: int
    coverage: float


class _TemplateIndex:
    """Template word hashes and an inverted index of template fingerprints, sorted by hash."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self.licenses = [template.license for template in templates]
        self.min_coverage = min_coverage
        self.words = []
        self.phrases = []
        postings = [np.zeros((3, 0), np.int64)]
        for template_id, template in enumerate(templates):
            words = Words.of(pa.array([template.text]), ALPHANUMERIC)
            letters, word_offsets = words.letters()
            if len(letters) < GUARANTEED_MATCH_LENGTH:
                raise ValueError(
                    f"{template.text!r} has fewer than {GUARANTEED_MATCH_LENGTH} letters"
                )
            hashes, positions = winnow(letters)
            word_indices = np.searchsorted(word_offsets, positions, "right") - 1
            postings.append(
                np.stack([hashes, np.full(len(hashes), template_id), word_indices])
            )
            required = re.finditer(rb"\{.*?\}", words.raw.tobytes(), re.DOTALL)
            self.phrases.append(
                [slice(*np.searchsorted(words.starts, m.span())) for m in required]
            )
            self.words.append(words.hashes())
        postings = np.hstack(postings)
        self.hashes, self.template_of, self.place_of = postings[
            :, np.argsort(postings[0])
        ]
        self.n_fingerprints = np.bincount(self.template_of)
        self.may_be_known = np.zeros(1 << _FILTER_BITS, bool)
        self.may_be_known[self.hashes % len(self.may_be_known)] = True

    def scan(self, texts: pa.StringArray) -> list:
        """Return the matches for each text, ordered by start position."""
        words = Words.of(texts, ALPHANUMERIC)
        hashes = words.hashes()
        row_hits = [[] for _ in texts]
        for row, template_id, min_diag, max_diag in self._candidates(words):
            row_hashes = hashes[words.offsets[row] : words.offsets[row + 1]]
            row_hits[row] += self._alignments(
                template_id, row_hashes, min_diag, max_diag
            )
        return [
            [
                hits and self._report(hits, words, row)
                for row, hits in enumerate(row_hits)
            ]
        ]

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield (row, template id, min diagonal, max diagonal) for each candidate match.

        A candidate is a run of nearby diagonals with enough matching fingerprints.
        """
        letters, word_offsets = words.letters()
        hashes, positions = winnow(letters)
        prefiltered = np.flatnonzero(
            self.may_be_known[hashes & (len(self.may_be_known) - 1)]
        )
        hits, postings = matches(self.hashes, hashes[prefiltered])
        word_indices = (
            np.searchsorted(word_offsets, positions[prefiltered[hits]], "right") - 1
        )
        rows = np.searchsorted(words.offsets, word_indices, "right") - 1
        diagonals = word_indices - words.offsets[rows] - self.place_of[postings]
        order = np.lexsort((diagonals, self.template_of[postings], rows))
        rows = rows[order]
        postings = postings[order]
        diagonals = diagonals[order]
        templates = self.template_of[postings]

        is_start = flag_run_starts(rows, templates) | (
            np.diff(diagonals, prepend=0) > _BAND_WORDS
        )
        runs = run_offsets(is_start)
        # A missing word also invalidates the fingerprints on either side of it.
        min_hits = (
            self.n_fingerprints[templates[is_start]] * self.min_coverage**_NGRAM_SIZE
        )
        for run in np.flatnonzero(np.diff(runs) >= np.maximum(min_hits, 1)):
            first, last = runs[run], runs[run + 1] - 1
            yield rows[first], templates[first], diagonals[first], diagonals[last]

    def _alignments(
        self, template_id: int, text: np.ndarray, min_diag: int, max_diag: int
    ) -> list:
        """Align in bands no wider than the template so that every repeated occurrence is found."""
        pattern, hits = self.words[template_id], []
        margin = min(_BAND_WORDS, len(pattern) // 4)
        band_edges = [
            *range(min_diag, max_diag + 1, len(pattern) - 2 * margin),
            max_diag + 1,
        ]
        for low, high in pairwise(band_edges):
            window = text[max(0, low - margin) : max(0, high + margin + len(pattern))]
            if (pattern[:, None] == window).any(1).sum() < self.min_coverage * len(
                pattern
            ):
                continue
            score, positions = banded_alignment(
                pattern, text, low - margin, high - 1 + margin
            )
            matched = positions[positions >= 0]
            has_phrases = all(
                _is_contiguous(positions[span]) for span in self.phrases[template_id]
            )
            if (
                has_phrases
                and (coverage := len(matched) / len(pattern)) >= self.min_coverage
            ):
                hits.append(
                    _LicenseMatch(
                        -score, template_id, matched[0], matched[-1], coverage
                    )
                )
        return hits

    def _report(self, hits: list[_LicenseMatch], words: Words, row: int) -> list[dict]:
        start, stop = words.text_starts[row : row + 2]
        char_starts = start + np.flatnonzero(words.raw[start:stop] & 0xC0 != 0x80)
        word_slice = slice(*words.offsets[row : row + 2])
        is_covered = np.zeros(word_slice.stop - word_slice.start, bool)
        results = []
        for hit in sorted(hits):
            if not is_covered[hit.first : hit.last + 1].any():
                is_covered[hit.first : hit.last + 1] = True
                byte_span = (
                    words.starts[word_slice][hit.first],
                    words.ends[word_slice][hit.last],
                )
                start, stop = np.searchsorted(char_starts, byte_span)
                name = self.licenses[hit.template]
                results.append(
                    dict(license=name, coverage=hit.coverage, start=start, stop=stop)
                )
        return sorted(results, key=lambda match: match["start"])


def _is_contiguous(positions: np.ndarray) -> bool:
    return bool((positions >= 0).all() and (np.diff(positions) == 1).all())
