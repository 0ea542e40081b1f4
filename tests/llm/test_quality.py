from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricelake.llm.crf import ChainCrf
from pricelake.llm.learning import sample_labelled_documents, minimise
from pricelake.llm.quality import train_quality_classifier
from pricelake.llm.queries import quality_classifier, quality_scores, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"
GOOD_LINE = (
    "The river rose in the night, and by morning the road to the mill was under water."
)
# Synthetic spam.
BAD_LINE = (
    "buy$$$ now&&& cheap### deals*** click%%% here$$$ free&&& offer### win*** today%%%"
)


@pytest.fixture(scope="module")
def classifier(spark, corpus_dir):
    return quality_classifier(spark, corpus_dir)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(13, 3))
    offsets = np.array([0, 1, 1, 4, 13, 13])
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for start, stop in pairwise(np.unique(offsets)):
        paths = np.array(list(product((0, 1), repeat=stop - start)))
        transition_scores = crf.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        potentials = np.exp(
            paths @ features[start:stop] @ crf.weights + transition_scores
        )
        marginals += list(potentials @ paths / potentials.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            (potentials / potentials.sum())[:, None],
        )
        log_partition += np.log(potentials.sum())
    for actual, expected in zip(
        crf.posterior(features, offsets), (marginals, transition_counts, log_partition)
    ):
        np.testing.assert_allclose(actual, expected)


def test_crf_infers_state_from_neighbours_when_features_are_zero():
    states = np.repeat(np.arange(200) % 2, 10)
    features = (2.0 * states - 1) * (np.arange(2000) % 2)
    crf = ChainCrf.fit(features[:, None], states, np.arange(0, 2001, 20))
    marginals = crf.posterior(
        np.array([[1.0], [0], [1], [-1], [0], [-1]]), np.array([0, 3, 6])
    )[0]
    assert marginals[1] > 0.9 and marginals[4] < 0.1


def test_predicts_held_out_labels_without_leakage(spark, corpus_dir, tmp_path):
    labels = read_table(spark, corpus_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_labels = labels.withColumn(
        "quality", F.when(held_out, 1 - labels.quality).otherwise(labels.quality)
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")

    scores, scores_after_flip = (
        quality_scores(spark, str(d)).toPandas() for d in (corpus_dir, tmp_path)
    )
    assert scores.equals(scores_after_flip)
    assert list(scores) == ["doc_id", "held_out", "score", "predicted"]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    eval_set = scores[scores.held_out].merge(labels.toPandas())
    assert (eval_set.predicted == eval_set.quality).mean() > 0.97


def test_score_is_length_weighted_mean_of_line_scores(spark, corpus_dir, classifier):
    items = read_table(spark, corpus_dir, "benchmark").orderBy("item_id").take(3)
    prose = " ".join(word for item in items for word in item.text.split())
    scores, line_scores = classifier.score_texts(pa.array([f"{prose}\n\n{BAD_LINE}"]))
    good_score, bad_score = line_scores[0].as_py()
    lengths = [len(line.replace(" ", "")) for line in (prose, BAD_LINE)]
    assert good_score > 0.5 > bad_score
    assert scores[0] == pytest.approx(
        np.average([good_score, bad_score], weights=lengths)
    )


def test_classifies_lines_within_mixed_quality_document(spark, corpus_dir, classifier):
    labels = read_table(spark, corpus_dir, "labels").where(
        "crc32(string(doc_id)) % 5 = 0"
    )
    held_out_docs = read_table(spark, corpus_dir, "documents").join(
        labels.where("quality = 1"), "doc_id"
    )
    lines = {line for row in held_out_docs.collect() for line in row.text.split("\n")}
    prose = sorted(line for line in lines if len(line.split()) >= 20)
    _, line_scores = classifier.score_texts(
        pa.array([f"{BAD_LINE}\n{p}\n{BAD_LINE}!" for p in prose])
    )
    is_good = np.array(line_scores.to_pylist()) > 0.5
    assert is_good[:, 1].mean() > 0.9 and not is_good[:, ::2].any()


def test_scores_edge_case_texts(spark, classifier):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{GOOD_LINE}\n" * 20_000,
        GOOD_LINE,
        GOOD_LINE,
        BAD_LINE,
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, texts), "score", "label"
    )
    scores = [row.score for row in sorted(classifier.score(documents).collect())]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert (
        scores[-3] == pytest.approx(scores[-2]) and scores[-2] > 0.9 > 0.1 > scores[-1]
    )
    expected = [
        (i, text, "other", "other") for i, text in enumerate(texts) if scores[i] >= 0.3
    ]
    assert sorted(classifier.keep_good(documents).collect()) == expected


def test_training_and_scoring_handle_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    untrained_classifier = train_quality_classifier(
        empty_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert untrained_classifier.score_texts(pa.array([GOOD_LINE]))[0] == pytest.approx(
        [0.5]
    )
    assert untrained_classifier.score(empty_df).collect() == []


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    documents = make_documents_df(spark, ["ten bytes!"] * 100)
    rows = [
        (0, None),
        (1, 0),
        (1, 1),
        (2, 7),
        (None, 1),
        (500, 1),
        *((i, 1) for i in range(3, 30)),
    ]
    labels = spark.createDataFrame(rows + rows, LABELS_SCHEMA)
    size = F.length("text")
    assert sample_labelled_documents(documents, labels, 50, size, 1000)[
        "doc_id"
    ].to_pylist() == [*range(3, 30)]
    assert len(sample_labelled_documents(documents, labels, 20, size, 1000)) == 20
    assert len(sample_labelled_documents(documents, labels, 20, size, 125)) == 12


def test_minimise_solves_least_squares():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(50, 8))
    targets = rng.normal(size=50)

    def objective(weights):
        residuals = features @ weights - targets
        return residuals @ residuals, 2 * residuals @ features

    expected = np.linalg.lstsq(features, targets)[0]
    np.testing.assert_allclose(
        minimise(objective, 8, tolerance=1e-12), expected, atol=1e-4
    )
