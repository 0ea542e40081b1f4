import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from pricelake.llm.arrays import lengths_to_offsets
from pricelake.llm.components import connected_components
from pricelake.llm.jaccard import (
    _build_remaining_tiles,
    drop_near_duplicates,
    jaccard_components,
)
from pricelake.llm.queries import near_duplicate_documents
from pricelake.llm.queries_sql import JACCARD_COMPONENTS
from pricelake.llm.signature_tree import SignatureTree
from pricelake.llm.texts import NON_SPACE, Words
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    union_find_components,
    random_words,
    with_conflicting_columns,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(sets, threshold_percent=80):
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    return union_find_components(range(len(sets)), edges)


def make_near_duplicate_texts(rng):
    """Generate texts by successive random edits, so many pairs are near the Jaccard threshold."""
    shared_passage, texts = random_words(rng, 60), []
    for length in (6, 9, 14, 40, 45, 70, 130, 400):
        variants = [random_words(rng, length) + (shared_passage if length % 2 else [])]
        for _ in range(35):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + len(words) // 30)):
                position = rng.choice([rng.randint(0, len(words)), len(words)])
                words[position : position + rng.randint(0, 1)] = random_words(
                    rng, rng.randint(0, 2)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        " ".join(shared_passage + random_words(rng, rng.randint(0, 25)))
        for _ in range(60)
    ]
    return rng.sample(texts, len(texts))


def test_tiled_blocks_match_brute_force_components(spark):
    texts = (
        make_near_duplicate_texts(random.Random(1)) + EDGE_CASE_TEXTS + EDGE_CASE_TEXTS
    )
    sets = list(map(shingles, texts))
    expected = [(i, len(sets[i]), root) for i, root in brute_force(sets).items()]
    documents = with_conflicting_columns(
        make_documents_df(spark, texts), "node", "n_shingles", "root"
    )
    assert (
        sorted(jaccard_components(documents, tile_shingles=900).collect()) == expected
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    expected = sorted(connection.sql(JACCARD_COMPONENTS).fetchall())
    assert any(doc_id != component for doc_id, _, component in expected)
    assert sorted(near_duplicate_documents(spark, corpus_dir).collect()) == expected


def test_deduplication_keeps_one_row_per_component(spark):
    # Sharing 4 of 5 shingles is exactly at the Jaccard threshold; 3 of 4 is below it.
    rows = [
        (1, "a b c d e f g h"),
        (2, "A b c d e f g h i"),
        (3, "a b c d e f g"),
        (4, None),
        (5, ""),
    ]
    documents = spark.createDataFrame([*rows, rows[0], (None, "x")], DOCUMENTS_SCHEMA)
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents, "component_id")
    )
    assert sorted(deduplicated.collect()) == [
        (*row, "other") for row in rows if row[0] != 2
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("seed", range(40))
def test_signature_tree_pruning_preserves_components(seed):
    rng = random.Random(seed)
    threshold_percent = rng.choice([30, 50, 80, 100])
    universe = range(rng.choice([25, 400, 100_000]))
    sets = [
        set(rng.sample(universe, rng.randint(1, 20))) for _ in range(rng.randint(1, 90))
    ]
    sets += [
        token_set | set(rng.sample(universe, rng.randint(0, 4)))
        for token_set in sets * 2
    ]
    tokens = np.array([token for token_set in sets for token in token_set])
    tree = SignatureTree(
        tokens, lengths_to_offsets([len(token_set) for token_set in sets])
    )
    actual = tree.components(np.arange(len(sets)), threshold_percent)
    assert actual.tolist() == list(brute_force(sets, threshold_percent).values())


def test_near_duplicate_cluster_avoids_all_pairs_comparison(monkeypatch):
    calls, original_method = [], SignatureTree._links
    monkeypatch.setattr(
        SignatureTree, "_links", lambda *args: calls.append(1) or original_method(*args)
    )
    tokens = np.concatenate([[*range(50), 1000 + i] for i in range(2000)])
    tree = SignatureTree(tokens, 51 * np.arange(2001))
    assert not tree.components(np.arange(2000), 80).any()
    assert len(calls) == 1999


def test_largest_component_of_skewed_block_is_not_replicated(spark):
    members = spark.range(1000).selectExpr(
        "0 AS block",
        "id AS node",
        "10 AS weight",
        "10000 AS block_weight",
        "if(id < 995, 0, id) AS root",
    )
    tiles = _build_remaining_tiles(members, tile_shingles=500).toPandas()
    assert (tiles.root == 0).sum() == 995
    assert tiles.tile.value_counts().max() < 100


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, node) for node in range(100, 400)),
        (700, 700),
    ]
    roots = union_find_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(spark.createDataFrame(edges, "node long, root long"))
    assert sorted(actual.collect()) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_word_hashes_depend_on_every_byte():
    words = [
        "a" * 40,
        *("a" * i + "b" + "a" * (39 - i) for i in range(40)),
        "a",
        "a\0",
        "a\0\0",
    ]
    hashes = Words.of(
        pa.array([" ".join(words), " ".join(words).upper()]), NON_SPACE
    ).hashes()
    assert len(set(hashes)) == len(words)
