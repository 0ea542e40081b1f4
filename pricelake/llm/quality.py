"""Quality classifier that labels each line good or bad with a conditional random field (CRF)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.arrays import (
    flag_run_starts,
    mix64,
    lengths_to_offsets,
    offsets_to_row_ids,
    reduce_rows,
    to_list_array,
)
from pricelake.llm.crf import ChainCrf
from pricelake.llm.learning import sample_labelled_documents
from pricelake.llm.texts import (
    NON_SPACE,
    Words,
    filter_texts,
    map_texts,
    slice_batches,
    get_text_array,
)

_SENTENCE_TERMINATORS = b".!?"
_PROSE_PUNCTUATION = b".,;:?'\"()-"
_SHORT_WORD_BYTES = 3
# Training memory used by one line's features, expressed in equivalent bytes of text.
_LINE_COST = 100
# Mean number of lines per run when shuffling runs across training texts.
_RUN_LINES = 3

_LETTER, _CAPITAL, _DIGIT, _PROSE_MARK, _SYMBOL, _UNCOUNTED = range(6)


def _classify_byte(byte: bytes) -> int:
    """Return a byte's character class. Whitespace and UTF-8 continuation bytes are not counted."""
    if byte.isspace() or b"\x80" <= byte < b"\xc0":
        return _UNCOUNTED
    if byte.islower() or not byte.isascii():
        return _LETTER
    if byte.isalnum():
        return _CAPITAL if byte.isupper() else _DIGIT
    return _PROSE_MARK if byte in _PROSE_PUNCTUATION else _SYMBOL


_BYTE_CLASSES = bytes(_classify_byte(bytes([value])) for value in range(256))


@dataclass(frozen=True)
class QualityClassifier:
    """Scores texts from 0 to 1 by the fraction of their characters in good lines.

    Only surface features are used, so one model covers all languages with space-delimited words.
    Blank lines are skipped; null, empty and blank texts have no good lines and score 0.
    """

    crf: ChainCrf

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` and `line_scores` (each line's probability of being good)."""
        return map_texts(
            documents, self.score_texts, "score double, line_scores array<double>"
        )

    def keep_good(self, documents: DataFrame, min_score: float = 0.3) -> DataFrame:
        """Filter to rows that score at least `min_score`, preserving all columns."""
        return filter_texts(
            documents, lambda texts: self.score_texts(texts)[0] >= min_score
        )

    def score_texts(self, texts: pa.StringArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's length-weighted mean marginal and its per-line marginals."""
        lines = _Lines.of(texts)
        marginals = self.crf.posterior(lines.features(), lines.offsets)[0].clip(0, 1)
        text_lengths = reduce_rows(np.add, lines.lengths, lines.offsets, empty=1)
        scores = (
            reduce_rows(np.add, marginals * lines.lengths, lines.offsets) / text_lengths
        )
        return scores, to_list_array(marginals, lines.offsets)


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_bytes: int = 10_000_000,
) -> QualityClassifier:
    """Train on a sample of labelled documents, capped at `max_documents` and `max_bytes`.

    `labels` has `doc_id` and `label` (1 for good). Lines inherit their document's label, so no
    document contains a label transition. The CRF is therefore trained on synthetic texts built from
    shuffled runs of lines. With no labelled text, every line gets probability 0.5.
    """
    size = F.octet_length("text") + _LINE_COST * F.regexp_count("text", F.lit("\n"))
    sample = sample_labelled_documents(
        documents, labels, max_documents, size, max_bytes
    )
    return QualityClassifier(_fit_crf(sample))


def _fit_crf(sample: pa.Table) -> ChainCrf:
    lines = _Lines.joined(
        [
            _Lines.of(get_text_array(batch))
            for batch in slice_batches(sample.to_batches())
        ]
    )
    line_labels = np.repeat(sample["label"].to_numpy(), np.diff(lines.offsets))
    order = _shuffle_line_runs(lines.offsets)
    return ChainCrf.fit(
        lines.reordered(order).features(), line_labels[order], lines.offsets
    )


def _shuffle_line_runs(offsets: np.ndarray) -> np.ndarray:
    """Return a deterministic line permutation that keeps only short runs of each text together."""
    rng = np.random.default_rng(0)
    n_lines = offsets[-1]
    is_start = flag_run_starts(offsets_to_row_ids(offsets)) | (
        rng.random(n_lines) < 1 / _RUN_LINES
    )
    return np.argsort(rng.permutation(n_lines)[np.cumsum(is_start) - 1], kind="stable")


class _Lines(NamedTuple):
    """Per-line surface features, word counts and non-whitespace lengths, with per-text offsets."""

    form: np.ndarray
    n_words: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "_Lines":
        words = Words.of(texts, NON_SPACE)
        line_breaks = np.searchsorted(
            words.starts, np.flatnonzero(words.raw == ord("\n"))
        )
        word_offsets = np.unique(np.append(0, line_breaks))
        offsets = np.searchsorted(word_offsets, words.offsets)

        byte_offsets = np.append(words.starts[word_offsets[:-1]], len(words.raw))
        byte_classes = np.frombuffer(
            words.raw.tobytes().translate(_BYTE_CLASSES), np.uint8
        )
        classes = (_CAPITAL, _DIGIT, _PROSE_MARK, _SYMBOL, _UNCOUNTED)
        *counts, uncounted = (
            _count_flags_per_row(byte_classes == c, byte_offsets) for c in classes
        )
        lengths = np.diff(byte_offsets) - uncounted

        ratios = [count / lengths for count in counts] + _compute_word_features(
            words, word_offsets, offsets
        )
        surface_features = np.sqrt(np.stack([np.ones(len(lengths)), *ratios], 1))
        return cls(surface_features, np.diff(word_offsets), lengths, offsets)

    @classmethod
    def joined(cls, batches: list["_Lines"]) -> "_Lines":
        *columns, offsets = zip(cls.of(pa.array([], pa.string())), *batches)
        line_counts = np.concatenate(
            [np.diff(batch_offsets) for batch_offsets in offsets]
        )
        return cls(*map(np.concatenate, columns), lengths_to_offsets(line_counts))

    def reordered(self, order: np.ndarray) -> "_Lines":
        return _Lines(
            self.form[order], self.n_words[order], self.lengths[order], self.offsets
        )

    def features(self) -> np.ndarray:
        """Build the feature matrix from the surface features of each line and its neighbours.

        Ratios are more informative on longer lines, so they are weighted by log word count.
        """
        weighted = self.form * np.log1p(self.n_words)[:, None] / 2
        prev_features = np.roll(weighted, 1, 0)
        next_features = np.roll(weighted, -1, 0)
        is_first = flag_run_starts(offsets_to_row_ids(self.offsets))
        prev_features[is_first], next_features[np.roll(is_first, -1)] = 0, 0
        return np.hstack([self.form, weighted, prev_features / 4, next_features / 4])


def _count_flags_per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _compute_word_features(
    words: Words, word_offsets: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Compute per-line word ratios, a duplicate-line score and an end-of-sentence flag.

    The ratios cover words that are short, start or end with a symbol, are capitalised or repeat.
    """
    hashes = words.hashes()
    line_ids = offsets_to_row_ids(word_offsets).view(np.uint64)
    class_lookup = np.frombuffer(_BYTE_CLASSES, np.uint8)
    first_bytes = words.raw[words.starts]
    last_bytes = words.raw[words.ends - 1]
    line_word_keys = line_ids << np.uint64(32) | hashes >> np.uint64(32)
    flags = [
        words.ends - words.starts <= _SHORT_WORD_BYTES,
        class_lookup[first_bytes] == _SYMBOL,
        class_lookup[last_bytes] == _SYMBOL,
        class_lookup[first_bytes] == _CAPITAL,
        ~flag_run_starts(line_word_keys),
        ~flag_run_starts(np.sort(line_word_keys)),
    ]
    line_hashes = reduce_rows(np.add, hashes, word_offsets) + mix64(
        offsets_to_row_ids(offsets).view(np.uint64)
    )
    _, inverse, counts = np.unique(line_hashes, return_inverse=True, return_counts=True)
    ends_sentence = np.isin(
        last_bytes[word_offsets[1:] - 1], list(_SENTENCE_TERMINATORS)
    )
    ratios = [
        _count_flags_per_row(flag, word_offsets) / np.diff(word_offsets)
        for flag in flags
    ]
    return [*ratios, 1 - 1 / counts[inverse], ends_sentence]
