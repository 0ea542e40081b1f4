import random
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from pricelake.llm import byte_bpe
from pricelake.llm.grammar import Grammar
from pricelake.llm.queries import token_store_round_trip
from pricelake.llm.token_store import Shard, TokenStore
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, with_conflicting_columns


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return str(tokenizer_dir / "byte_bpe_50k.json")


def brute_force(rows, tokenizer_file):
    tokenizer, rows = Tokenizer.from_file(tokenizer_file), sorted(
        (i, t or "") for i, t in rows
    )
    sequences = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for _, text in rows
    ]
    for (doc_id, _), start, ids in zip(
        rows, accumulate(map(len, sequences), initial=0), sequences
    ):
        yield doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids


@pytest.mark.parametrize("seed", range(40))
def test_deserialized_grammar_expands_any_range_to_original_ids(seed):
    rng = np.random.default_rng(seed)
    alphabet = rng.integers(0, rng.choice([5, 70_000]), rng.choice([1, 2, 5, 300]))
    ids = np.tile(rng.choice(alphabet, rng.choice([0, 1, 5, 700])), rng.integers(1, 9))
    serialized = Shard(np.array([-7]), np.array([len(ids)]), Grammar.of(ids)).to_bytes()
    grammar = Shard.from_bytes(serialized).grammar
    assert grammar.expand().tolist() == ids.tolist()
    for start, stop in rng.integers(0, len(ids) + 3, (20, 2)):
        assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("period", [1, 2, 3, 7, 100])
def test_grammar_compresses_periodic_sequences(period):
    grammar = Grammar.of(np.tile(np.arange(period), 30_000 // period))
    assert len(grammar.sequence) + 3 * len(grammar.rules) < 3000


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_caching_encoder_matches_full_text_tokenization(
    tokenizer_dir, monkeypatch, name
):
    monkeypatch.setattr(byte_bpe, "_MAX_REMEMBERED_BYTES", 30_000)
    rng = random.Random(0)
    tokenizer_json = (tokenizer_dir / name).read_text()
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    parts = [
        *whitespace,
        *" " * 25,
        *".,!?#$'\0éàß漢😀×7",
        "'s",
        "'re",
        "the",
        "In",
        "a",
        "<|endoftext|>",
    ]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = byte_bpe.WordCachingEncoder(tokenizer_json)
    for count in [0, 1, 1, 1, *[200] * 20]:
        texts = [
            "",
            *("".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(count)),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected


def test_edge_case_rows_round_trip_across_files_and_shards(
    spark, tmp_path, tokenizer_file
):
    rng = random.Random(0)
    rows = list(zip(rng.sample(range(-500, 500), 40), EDGE_CASE_TEXTS * 4))
    rows += rows[3:5]
    documents = spark.createDataFrame([*rows, (None, "left out")], DOCUMENTS_SCHEMA)
    store = TokenStore(spark, str(tmp_path / "a store"))
    store.write(
        with_conflicting_columns(documents, "start"),
        tokenizer_file,
        2,
        500,
        file_documents=15,
    )
    # Simulate a partial file left by a failed task.
    (tmp_path / "a store" / "data" / "unfinished.rpg").write_bytes(b"RPG1")

    expected = list(brute_force(rows, tokenizer_file))
    assert sorted(store.read().collect()) == expected
    token_stream = [token for *_, ids in expected for token in ids]
    parts = sorted(store.read_range(1234, 9876).collect())
    assert (
        len(parts) > 1
        and [token for part in parts for token in part.ids] == token_stream[1234:9876]
    )
    with pytest.raises(FileExistsError):
        store.write(documents, tokenizer_file, 2)


def test_long_texts_are_partitioned_into_files_by_size(spark, tmp_path, tokenizer_file):
    rows = [(doc_id, "again " * 1000) for doc_id in range(6)]
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        tokenizer_file,
        2,
        file_bytes=12_000,
    )
    assert store.shards().select("file").distinct().count() == 3
    assert sorted(store.read().collect()) == list(brute_force(rows, tokenizer_file))


def test_long_texts_with_adjacent_ids_do_not_skew_file_sizes(
    spark, tmp_path, tokenizer_file
):
    rows = [(doc_id, "again " * (2000 if doc_id < 20 else 1)) for doc_id in range(1000)]
    store = TokenStore(spark, str(tmp_path / "store"))
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    store.write(documents, tokenizer_file, 2, file_documents=1000, file_bytes=48_000)
    tokens_per_file = store.shards().groupBy("file").sum("n_tokens").collect()
    assert max(n_tokens for _, n_tokens in tokens_per_file) < 2 * 48_000 / len("again ")
    assert sorted(store.read().collect()) == list(brute_force(rows, tokenizer_file))


def test_empty_input_returns_no_rows(spark, tmp_path, tokenizer_file):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(spark.createDataFrame([], DOCUMENTS_SCHEMA), tokenizer_file, 2)
    assert store.read().collect() == []


def test_query_matches_reference_tokenizer(spark, corpus_dir, tokenizer_file):
    documents = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    expected = brute_force(zip(documents["doc_id"], documents["text"]), tokenizer_file)
    assert sorted(token_store_round_trip(spark, corpus_dir).collect()) == [
        r[:4] for r in expected
    ]
