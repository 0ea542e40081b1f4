"""Tests for the toxicity classifier. The insults and their obfuscated variants are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricelake.llm.queries import read_table, toxicity_scores
from pricelake.llm.sentences import Sentences
from pricelake.llm.string_kernel import DECAY, KernelSvm, kernel
from pricelake.llm.toxicity import train_toxicity_classifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"
INSULTS = ["nitwit", "dullard", "buffoon", "numbskull"]
NON_TOXIC_WORDS = """the a you are such what and of river morning garden window bright slowly number buffet
    skill dollar knitting witness balloon standard water friend letter village music""".split()


def subsequences(word):
    padded, weights = f"\0{word}\0", Counter()
    for size in (3, 4):
        for positions in combinations(range(len(padded)), size):
            if (n_skipped := positions[-1] - positions[0] + 1 - size) <= 2:
                weights[tuple(padded[position] for position in positions)] += (
                    DECAY**n_skipped
                )
    norm = math.hypot(*weights.values())
    return {key: weight / norm for key, weight in weights.items()}


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(0)
    sentences = [
        rng.choices(NON_TOXIC_WORDS, k=9) + rng.choices(INSULTS, k=i % 4 == 0)
        for i in range(600)
    ]
    documents = make_documents_df(
        spark, [" ".join(rng.sample(words, len(words))) for words in sentences]
    )
    labels = spark.createDataFrame(
        [(i, int(i % 4 == 0)) for i in range(600)], LABELS_SCHEMA
    )
    return train_toxicity_classifier(documents, labels)


def test_kernel_matches_brute_force():
    words = ["nitwit", "nixtwit", "wit", "a", "aaaaaa", "größe", "große", ""]
    vectors = list(map(subsequences, words))
    expected = [
        [sum(x[key] * y[key] for key in x.keys() & y) for y in vectors] for x in vectors
    ]
    np.testing.assert_allclose(
        kernel(pa.array(words), pa.array(words)), expected, atol=1e-6
    )


def test_svm_margins_match_kernel_expansion_over_landmarks(classifier):
    svm: KernelSvm = classifier.svm
    words = pa.array([*INSULTS, *NON_TOXIC_WORDS, "nixtwit", ""])
    expected = svm.bias + np.maximum(kernel(words, svm.landmarks) @ svm.coefficients, 0)
    np.testing.assert_allclose(svm.margins(words), expected, atol=1e-4)


@pytest.mark.parametrize(
    "insult",
    [
        *INSULTS,
        "NITWIT!",
        "n i t w i t",
        "b.u.f.f.o.o.n",
        "dulxlard",
        "buffooon",
        "numb-skull",
    ],
)
def test_detects_obfuscated_insults_in_long_text(classifier, insult):
    clean_text = " ".join(random.Random(1).choices(NON_TOXIC_WORDS, k=5000))
    scores, sentences, _ = classifier.score_texts(
        pa.array([f"{clean_text}. Such {insult} {clean_text}", clean_text])
    )
    assert scores[0] >= 0.7 and scores[1] < 0.1
    assert sentences.tolist() == [1, 0]


def test_single_insult_is_not_flagged_when_labelled_non_toxic(spark):
    rng = random.Random(2)

    def make_text(n_insults):
        words = rng.choices(NON_TOXIC_WORDS, k=200) + rng.choices(INSULTS, k=n_insults)
        return " ".join(rng.sample(words, len(words)))

    insult_counts = [8, 6, 1, 0, 0] * 60
    labels = spark.createDataFrame(
        [(i, int(n > 1)) for i, n in enumerate(insult_counts)], LABELS_SCHEMA
    )
    classifier = train_toxicity_classifier(
        make_documents_df(spark, list(map(make_text, insult_counts))), labels
    )
    scores = classifier.score_texts(pa.array(map(make_text, (0, 1, 6, 40))))[0]
    assert (np.diff(scores) > 0).all() and scores[1] < 0.7 <= scores[2]


def test_splits_sentences_on_punctuation_and_newlines():
    vocabulary, word_ids, sentence_offsets, text_offsets = Sentences.of(
        pa.array(["Ab, É1. c\nd", "", "e " + "x" * 40])
    )
    words = vocabulary.take(word_ids).to_pylist()
    assert words == ["ab", "écd", "c", "d", "e", "x" * 32, "x" * 24]
    assert (sentence_offsets.tolist(), text_offsets.tolist()) == (
        [0, 2, 3, 4, 7],
        [0, 3, 3, 4],
    )


def test_predicts_held_out_labels_without_leakage(spark, corpus_dir, tmp_path):
    labels = read_table(spark, corpus_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped_labels = labels.withColumn(
        "toxic", F.when(held_out, 1 - labels.toxic).otherwise(labels.toxic)
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")

    scores, scores_after_flip = (
        toxicity_scores(spark, str(d)).toPandas() for d in (corpus_dir, tmp_path)
    )
    assert scores.equals(scores_after_flip)
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.7)).all()
    )
    eval_set = scores[scores.held_out].merge(labels.toPandas())
    assert eval_set[eval_set.toxic == 1].predicted.mean() > 0.85
    assert eval_set[eval_set.toxic == 0].predicted.mean() < 0.03


def test_edge_case_texts_are_non_toxic(spark, classifier):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "what a dullard"]
    documents = with_conflicting_columns(make_documents_df(spark, texts), "score")
    *clean_rows, toxic_row = sorted(classifier.score(documents).collect())
    assert all(clean_rows[0].score <= row.score < 0.7 for row in clean_rows)
    assert (clean_rows[0].worst_word, toxic_row.worst_word) == (None, "dullard")
    expected = [(i, text, "other") for i, text in enumerate(texts[:-1])]
    assert sorted(classifier.keep_clean(documents).collect()) == expected


@pytest.mark.parametrize("labels", [[], [(3, 0), (4, 0)], [(0, 1), (1, 0)], [(3, 1)]])
def test_returns_valid_scores_with_insufficient_labels(spark, labels):
    documents = make_documents_df(spark, EDGE_CASE_TEXTS, 1)
    classifier = train_toxicity_classifier(
        documents, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert all(
        0 <= score <= 1 for score in classifier.score_texts(pa.array(["one", ""]))[0]
    )
    assert classifier.score(documents.limit(0)).collect() == []
