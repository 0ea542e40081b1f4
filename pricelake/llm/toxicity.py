"""A toxicity classifier based on a support vector machine with a subsequence string kernel.

One toxic word makes a sentence toxic, and one toxic sentence makes a document toxic, regardless of
length. A sentence's margin is therefore its maximum word margin, and training uses multiple-instance
learning (Andrews et al., 2003). All sentences in a clean document are labelled clean. Sentence
labels in toxic documents are initialised from counts, then re-estimated by each pass's SVM.

A long clean text may contain a word that resembles a toxic one by chance. If the labels show this,
the score also takes the number and density of positive-margin words into account.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.arrays import (
    argmax_rows,
    flag_run_starts,
    offsets_to_row_ids,
    reduce_rows,
)
from pricelake.llm.learning import sample_labelled_documents, minimise, sigmoid
from pricelake.llm.sentences import Sentences
from pricelake.llm.shingles import shingle_sets
from pricelake.llm.string_kernel import KernelSvm, subsequence_means, subsequence_totals
from pricelake.llm.texts import filter_texts, map_texts

_PASSES = 3
_COST = 10.0
_WORDS_ADDED_PER_PASS = 1500
_MAX_TOXIC_WORDS = 1000
_OBFUSCATIONS_PER_WORD = 4
# Per column of `_compute_margin_features`: the minimal feature mask and the ridge penalties.
_MAX_MARGIN_ONLY_MASK = np.array([1, 1, 0, 0])
_PENALTIES = np.array([0, 0, 1, 1])
# Each distinct word is scored once per slice, so larger slices avoid more repeated work.
_SLICE_BYTES = 6 << 20


@dataclass(frozen=True)
class ToxicityClassifier:
    """Scores texts from 0 to 1 with a logistic function of word margins, mainly the maximum.

    Texts that are null, empty or contain no letters get the minimum possible score.
    """

    svm: KernelSvm
    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `score`, the `toxic_sentences` count and `worst_word` for each row."""
        fields_ddl = "score double, toxic_sentences long, worst_word string"
        return map_texts(documents, self.score_texts, fields_ddl, _SLICE_BYTES)

    def keep_clean(self, documents: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the rows that score below `threshold`, preserving all columns."""
        return filter_texts(
            documents,
            lambda texts: self.score_texts(texts)[0] < threshold,
            _SLICE_BYTES,
        )

    def score_texts(
        self, texts: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
        """Return each text's score, toxic sentence count and highest-margin word."""
        vocabulary, word_ids, offsets, text_offsets = Sentences.of(texts)
        word_margins = self.svm.margins(vocabulary)[word_ids]
        sentence_margins = reduce_rows(np.maximum, word_margins, offsets)
        top_word_idx = argmax_rows(word_margins, offsets[text_offsets])
        return (
            sigmoid(
                _compute_margin_features(
                    word_margins, offsets[text_offsets], self.svm.bias
                )
                @ self.weights
            ),
            reduce_rows(np.add, sentence_margins > 0, text_offsets, dtype=np.int64),
            vocabulary.take(
                pa.array(np.append(word_ids, 0)[top_word_idx], mask=top_word_idx < 0)
            ),
        )


def train_toxicity_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 3500,
    max_bytes: int = 10_000_000,
    n_landmarks: int = 600,
) -> ToxicityClassifier:
    """Train on a sample of at most `max_documents` labelled texts and `max_bytes` of text.

    `labels` has the columns `doc_id` and `label` (1 for toxic). Texts may be single sentences. If
    the sample has no candidate toxic words, the classifier scores every text as clean.
    """
    sample = sample_labelled_documents(
        documents, labels, max_documents, F.octet_length("text"), max_bytes
    )
    texts = sample["text"].cast(pa.string()).combine_chunks()
    is_unique = _flag_non_duplicates(texts)
    sentences = Sentences.of(texts.filter(is_unique))
    is_toxic = sample["label"].to_numpy()[is_unique]
    training_set = _TrainingSet(sentences, is_toxic)
    svm = KernelSvm(pa.array([], pa.string()), np.zeros(0), bias=-1.0)
    if not training_set.is_suspect.any():
        return ToxicityClassifier(svm, np.array([0.0, 10.0, 0.0, 0.0]))

    margins = training_set.first_guess()
    for _ in range(_PASSES):
        svm = training_set.fit(margins, n_landmarks)
        margins = svm.margins(sentences.vocabulary)
    features = _compute_margin_features(
        margins[sentences.words], training_set.by_text, svm.bias
    )
    # Add obfuscated toxic examples, or calibration would learn to score them as clean.
    obfuscated = features[is_toxic]
    obfuscated[:, 1] = training_set.random.choice(
        svm.margins(training_set.positives), is_toxic.sum()
    )
    augmented = np.vstack([features, obfuscated])
    targets = np.append(is_toxic, is_toxic[is_toxic])
    # Use only the maximum margin, unless the full feature set makes fewer training errors.
    candidates = _calibrate(augmented * _MAX_MARGIN_ONLY_MASK, targets), _calibrate(
        augmented, targets
    )
    error_counts = [
        np.sum((features @ weights > 0) != is_toxic) for weights in candidates
    ]
    return ToxicityClassifier(svm, candidates[np.argmin(error_counts)])


class _TrainingSet:
    """Labelled sentences and the words selected so far as positive and negative examples."""

    def __init__(self, sentences: Sentences, is_toxic: np.ndarray):
        self.sentences, self.toxic = sentences, is_toxic
        self.by_text = sentences.offsets[sentences.by_text]
        self.random = np.random.default_rng(0)

        vocab_size = len(sentences.vocabulary)
        pair_keys = np.sort(
            offsets_to_row_ids(self.by_text) * vocab_size + sentences.words
        )
        text_ids, word_ids = np.divmod(
            pair_keys[flag_run_starts(pair_keys)], max(vocab_size, 1)
        )
        self.in_toxic = np.bincount(word_ids[is_toxic[text_ids]], minlength=vocab_size)
        self.in_clean = np.bincount(word_ids[~is_toxic[text_ids]], minlength=vocab_size)
        # Tolerate label noise: a word remains a candidate even if a few clean documents contain it.
        self.is_suspect = self.in_toxic > 4 * self.in_clean
        self.harmless = np.flatnonzero(~self.is_suspect & (self.in_clean > 0))
        self.negatives = self.random.permutation(self.harmless)[:_WORDS_ADDED_PER_PASS]
        self.positives = pa.array([], pa.string())

    def first_guess(self) -> np.ndarray:
        """Initialise margins from how overrepresented words and subsequences are in toxic texts.

        A candidate word gets a positive margin if no word in the vocabulary would be expected to
        appear in that many toxic texts by chance.
        """
        vocabulary = self.sentences.vocabulary
        odds = (self.in_toxic.sum() + 1) / (self.in_clean.sum() + 1)
        expected = subsequence_totals(vocabulary, odds * self.in_clean)
        log_ratios = np.log(
            (subsequence_totals(vocabulary, self.in_toxic) + 2) / (expected + 2)
        )
        subsequence_scores = subsequence_means(vocabulary, np.maximum(log_ratios, 0))
        frequency_scores = (
            self.in_toxic * np.log1p(1 / odds) / np.log(len(vocabulary) + 1)
        )
        return (
            subsequence_scores / 2 + np.where(self.is_suspect, frequency_scores, 0) - 1
        )

    def fit(self, margins: np.ndarray, n_landmarks: int) -> KernelSvm:
        """Relabel sentences using `margins` and fit an SVM.

        The positives are the highest-margin candidate words of the toxic sentences. Each call adds
        hard negatives to the negative examples.
        """
        vocabulary, word_ids, offsets, text_offsets = self.sentences
        candidate_margins = np.where(self.is_suspect, margins, -np.inf)
        witnesses = word_ids[argmax_rows(candidate_margins[word_ids], offsets)]
        is_toxic = candidate_margins[witnesses] > 0
        top_sentence_idx = argmax_rows(candidate_margins[witnesses], text_offsets)
        is_toxic[top_sentence_idx[top_sentence_idx >= 0]] = True
        is_toxic &= (
            self.toxic[offsets_to_row_ids(text_offsets)] & self.is_suspect[witnesses]
        )
        toxic_ids, counts = np.unique(witnesses[is_toxic], return_counts=True)
        most_frequent = np.argsort(-counts, kind="stable")[:_MAX_TOXIC_WORDS]
        toxic_ids = toxic_ids[most_frequent]
        counts = counts[most_frequent]

        hard_negatives = self.harmless[
            np.argsort(-margins[self.harmless], kind="stable")
        ]
        self.negatives = np.union1d(
            self.negatives, hard_negatives[:_WORDS_ADDED_PER_PASS]
        )
        landmark_ids = np.concatenate([toxic_ids[: n_landmarks // 2], hard_negatives])[
            :n_landmarks
        ]
        self.positives = self._with_disguises(vocabulary.take(toxic_ids).to_pylist())
        examples = pa.concat_arrays([self.positives, vocabulary.take(self.negatives)])
        is_positive = np.arange(len(examples)) < len(self.positives)
        costs = _COST * np.append(np.sqrt(counts), np.ones(len(examples) - len(counts)))
        return KernelSvm.fit(
            examples, is_positive, costs, vocabulary.take(landmark_ids)
        )

    def _with_disguises(self, toxic_words: list[str]) -> pa.StringArray:
        """Append variants with an inserted character to make the SVM robust to obfuscation."""
        obfuscated = [
            f"{word[:position]}*{word[position:]}"
            for word in toxic_words
            for position in self.random.permutation(range(1, len(word)))[
                :_OBFUSCATIONS_PER_WORD
            ]
        ]
        return pa.array(toxic_words + obfuscated, pa.string())


def _flag_non_duplicates(texts: pa.StringArray) -> np.ndarray:
    """Return a mask that is False for texts whose shingles mostly occur in earlier texts.

    Near-duplicates would inflate the counts of rare words and make them look toxic.
    """
    hashes, offsets = shingle_sets(texts, width=5)
    is_new = np.zeros(len(hashes), bool)
    is_new[np.unique(hashes, return_index=True)[1]] = True
    return 2 * reduce_rows(np.add, is_new, offsets, dtype=np.int64) >= np.diff(offsets)


def _compute_margin_features(
    margins: np.ndarray, offsets: np.ndarray, min_margin: float
) -> np.ndarray:
    """Return one row of features per text.

    The columns are an intercept, the maximum margin, log1p of the sum of positive margins, and
    log1p of that sum per thousand words.
    """
    max_margin = reduce_rows(np.maximum, margins, offsets, empty=min_margin)
    positive_sum = reduce_rows(np.add, np.maximum(margins, 0), offsets)
    per_thousand = 1000 * positive_sum / np.maximum(np.diff(offsets), 1)
    return np.stack(
        [
            np.ones(len(max_margin)),
            max_margin,
            np.log1p(positive_sum),
            np.log1p(per_thousand),
        ],
        1,
    )


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit weights that map features to probabilities using Platt scaling (Platt, 1999).

    More toxic words must never lower a score, so features with negative weights (other than the
    intercept) are dropped and the model is refitted.
    """
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + _PENALTIES @ weights**2 / 2
        )
        return loss, (sigmoid(logits) - targets) @ features + _PENALTIES * weights

    weights = minimise(objective, len(_PENALTIES))
    feature_mask = np.append(True, weights[1:] >= 0)
    return (
        weights if feature_mask.all() else _calibrate(features * feature_mask, is_toxic)
    )
