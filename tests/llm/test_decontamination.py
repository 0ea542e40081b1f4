import hashlib
import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricelake.llm.decontamination import _Block, benchmark_overlap, decontaminate
from pricelake.llm.queries import contamination_report
from pricelake.llm.queries_sql import BENCHMARK_OVERLAP
from pricelake.llm.suffix_array import SENTINEL, SuffixArray
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(texts, items, ngram_size=10):
    """Yield each text's word count, matched word positions and sorted matching item IDs."""
    ngram_index = {}
    for item_id, text in items:
        item_words = words(text)
        for start in range(max(len(item_words) - ngram_size + 1, bool(item_words))):
            ngram_index.setdefault(
                tuple(item_words[start : start + ngram_size]), set()
            ).add(item_id)
    for text in map(words, texts):
        matched_positions, matched_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(text) - size + 1):
                if item_ids := ngram_index.get(tuple(text[start : start + size])):
                    matched_positions |= set(range(start, start + size))
                    matched_ids |= item_ids
        yield len(text), matched_positions, sorted(map(str, matched_ids - {None}))


def longest_overlap(text, item, ngram_size):
    lengths = np.zeros((len(text) + 1, len(item) + 1), int)
    for i, j in np.ndindex(len(text), len(item)):
        lengths[i + 1, j + 1] = (lengths[i, j] + 1) * (text[i] == item[j])
    return lengths.max() if lengths.max() >= min(ngram_size, len(item)) else 0


def covered(spans):
    return {
        position for span in spans for position in range(span["start"], span["stop"])
    }


@pytest.mark.parametrize("seed", range(60))
def test_block_search_matches_brute_force(seed):
    rng = random.Random(seed)
    ngram_size = rng.choice([1, 3, 6])
    vocab_size = rng.choice([1, 2, 3, 8])
    texts = [
        " ".join(random_words(rng, rng.randint(0, 40), vocab_size + 1))
        for _ in range(8)
    ]
    items = [
        " ".join(random_words(rng, rng.randint(0, 20), vocab_size)) for _ in range(4)
    ]
    texts += [f"{texts[0]} {items[0]} {items[1]}", items[2]]
    block = _Block.of(pa.table({"item_id": range(4), "text": items}), ngram_size)
    n_words, spans, ids, longest = block.search(pa.array(texts))

    actual = zip(n_words, map(covered, spans.to_pylist()), ids.to_pylist())
    assert list(actual) == list(brute_force(texts, enumerate(items), ngram_size))
    assert longest.tolist() == [
        max(longest_overlap(words(text), words(item), ngram_size) for item in items)
        for text in texts
    ]


def test_suffixes_are_sorted_up_to_next_sentinel():
    symbols = [
        *random.Random(0).choices([SENTINEL, 1, 2], [1, 20, 5], k=3000),
        SENTINEL,
    ]
    positions = SuffixArray(np.array(symbols)).positions
    suffixes = [symbols[start : symbols.index(SENTINEL, start)] for start in positions]
    assert suffixes == sorted(suffixes)
    assert sorted(positions) == np.flatnonzero(symbols).tolist()


def test_overlap_handles_multiple_blocks_and_edge_cases(spark):
    rng = random.Random(0)
    passage = random_words(rng, 120)
    items = [
        (start, " ".join(passage[start : start + 14])) for start in range(2, 100, 9)
    ]
    items += [
        (200, None),
        (201, "?!"),
        (None, "one"),
        (202, "two, three"),
        (202, "école"),
        items[0],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(passage).upper(),
        "-".join(passage[:11] + passage[50:70]),
    ]
    documents = make_documents_df(spark, texts, 1)
    documents = with_conflicting_columns(documents.union(documents), "spans", "n_hit")
    actual = benchmark_overlap(
        documents, spark.createDataFrame(items, ITEMS_SCHEMA), block_bytes=700
    )
    actual = [
        (r.n_words, covered(r.spans), r.item_ids, r.n_hit)
        for r in sorted(actual.collect())
    ]
    assert actual == [(*row, len(row[1])) for row in brute_force(texts, items)]


def test_distinct_texts_with_null_ids_are_reported_separately(spark):
    rows = [
        (None, "the red fox"),
        (None, "red fox and a hen"),
        (None, None),
        (1, "red fox"),
    ] * 50
    benchmark = spark.createDataFrame([(7, "Red fox.")], ITEMS_SCHEMA)
    actual = benchmark_overlap(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), benchmark
    ).orderBy("n_words")
    assert [(r.doc_id, r.n_words, covered(r.spans)) for r in actual.collect()] == [
        (None, 0, set()),
        (1, 2, {0, 1}),
        (None, 3, {1, 2}),
        (None, 5, {0, 1}),
    ]


def test_contamination_report_matches_brute_force(spark, corpus_dir):
    documents = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    items = zip(*pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pydict().values())
    expected = [
        (
            doc_id,
            n,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, (n, hits, ids) in zip(
            documents["doc_id"], brute_force(documents["text"], items)
        )
    ]
    assert any(row[-1] for row in expected)
    assert [
        row[:6] for row in sorted(contamination_report(spark, corpus_dir).collect())
    ] == expected


def test_contamination_report_matches_reference_sql(spark, corpus_dir):
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
    expected = conn.sql(BENCHMARK_OVERLAP)
    actual = contamination_report(spark, corpus_dir).select(expected.columns)
    assert sorted(actual.collect()) == sorted(expected.fetchall())


@pytest.mark.parametrize("broadcast_ids", [0, 10])
def test_decontaminate_drops_contaminated_and_null_id_documents(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr("pricelake.llm.joins.MAX_BROADCAST_VALUES", broadcast_ids)
    rows = [(1, "the red fox"), (2, "red hen"), (3, None), (None, "no id")]
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    benchmark = spark.createDataFrame([(7, "Red fox.")], ITEMS_SCHEMA)
    assert {row.doc_id for row in decontaminate(documents, benchmark).collect()} == {
        2,
        3,
    }
    assert decontaminate(documents, benchmark.limit(0)).count() == 3
    assert decontaminate(documents.limit(0), benchmark).count() == 0
