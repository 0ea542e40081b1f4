import math

import numpy as np
import pytest

from pricelake.llm.embeddings import embedding_near_duplicates
from pricelake.llm.quantiser import Quantiser
from pricelake.llm.queries import near_duplicate_vectors
from tests.llm.corpus import union_find_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosines(rng, vectors, cosines):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def brute_force(vectors, labels):
    normalized = l2_normalize(vectors.astype(np.float64))
    adjacency = (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return adjacency


def test_high_recall_and_no_false_positives_near_threshold(spark, tmp_path):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [base, 3 * rotate_to_cosines(rng, base, rng.uniform(0.925, 0.94, 2000))]
    )
    vectors = vectors.astype(np.float32)
    labels = np.arange(4000) % 2
    df = spark.createDataFrame(
        zip(range(4000), vectors.tolist(), labels.tolist()), SCHEMA
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))

    actual = (
        near_duplicate_vectors(spark, str(tmp_path)).toPandas().sort_values("vec_id")
    )
    expected = brute_force(vectors, labels).sum(1)
    assert (actual.n_links <= expected).all()
    assert actual.n_links.sum() / expected.sum() > 0.97
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_tiled_inverted_lists_count_each_edge_once(spark):
    rng = np.random.default_rng(1)
    centroids = np.repeat(l2_normalize(rng.normal(size=(3, 18))), [150, 40, 10], 0)
    clustered = rotate_to_cosines(rng, centroids, rng.uniform(0.95, 1, 200))
    vectors = np.vstack(
        [clustered, clustered[:20], clustered[:5], rng.normal(size=(50, 18))]
    ).astype(np.float32)
    adjacency = brute_force(vectors, np.zeros(len(vectors)))
    roots = union_find_components(range(len(vectors)), np.argwhere(adjacency).tolist())

    df = spark.createDataFrame(
        [(i, v, 0) for i, v in enumerate(vectors.tolist())], SCHEMA
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Quantiser, "sufficient_probes", lambda self, *_: len(self.centroids)
        )
        actual = embedding_near_duplicates(df, tile_rows=16).collect()
    assert sorted(actual) == [
        (i, adjacency[i].sum(), root, i == root) for i, root in roots.items()
    ]


def test_invalid_vectors_have_no_near_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        (i, vector, 0) for i, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 1)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1.0, 0.0], 0),
        (30, [1.0, 0.0], 0),
        (31, [1e-30, 1e-31], 0),
        (None, [1.0, 0.0], 0),
    ]
    rows += [(40, [1.0] + [0.0] * 8, 0), (41, [1e30] + [1e28] * 8, 0)]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "node", "kept", "scope"
    )
    expected_duplicates = [(30, 1, 30, True)] * 2 + [
        (31, 1, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    actual = embedding_near_duplicates(df).orderBy("vec_id").collect()
    assert actual == [(None, 0, None, True), *expected_singletons, *expected_duplicates]


def test_empty_input_returns_no_rows(spark):
    assert embedding_near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_quantised_range_search_has_full_recall_and_few_false_positives():
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=(3000, 64))).astype(np.float32)
    quantiser = Quantiser.fit(vectors, n_lists=1)
    codes, errors = quantiser.encode(vectors, np.zeros(3000, int))
    queries = rotate_to_cosines(rng, vectors[:300], np.full(300, 0.93))
    is_candidate = quantiser.within(queries, 0, codes, math.sqrt(2 - 2 * 0.93) + errors)
    assert codes.shape == (3000, 16)
    assert is_candidate.diagonal().all()
    assert is_candidate.mean() < 0.001
