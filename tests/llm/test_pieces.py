import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from pricelake.llm.pieces import PieceModel
from pricelake.llm.queries import piece_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return PieceModel.load(tokenizer_dir / "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return SentencePieceProcessor(model_file=str(tokenizer_dir / "piece_bpe_32k.model"))


def test_encoding_random_texts_matches_sentencepiece(model, library):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(len(library))
    ]
    edge_cases = [
        " ",
        " ",
        "  ",
        "▁",
        "\n",
        "\r",
        "\0",
        "a",
        "aa",
        "=",
        "-",
        "<s>",
        "�",
        "\U0010ffff",
    ]
    texts = [
        "".join(rng.choices(pool, k=rng.randint(0, 40)))
        for pool in [pieces, edge_cases] * 1000
    ]
    texts += [
        unit * count
        for unit in (" ", "a", "ab", "=", "漢", "\1")
        for count in (2, 17, 255, 256, 999)
    ]
    texts += ["".join(rng.choices(pieces, k=400)).replace(" ", "") for _ in range(10)]
    ids = model.encode_texts(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode_ids(ids).to_pylist() == [
        library.decode(sequence) for sequence in ids.to_pylist()
    ]


@pytest.mark.parametrize("texts", [[], [""], ["", ""], ["a"], ["\1"], ["x" * 300]])
def test_minimal_batches_round_trip(model, library, texts):
    ids = model.encode_texts(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode_ids(ids).to_pylist() == texts


def test_decoding_random_ids_matches_sentencepiece(model, library):
    rng = random.Random(1)
    sequences = [
        [1, *rng.choices([0, *range(3, 330), 28705], k=rng.randint(0, 12)), 2]
        for _ in range(2000)
    ]
    assert model.decode_ids(pa.array(sequences)).to_pylist() == library.decode(
        sequences
    )
    with pytest.raises(ValueError, match="ids must be"):
        model.decode_ids(pa.array([[32_000]]))


def test_edge_case_rows_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "long text " * 500_000]
    documents = with_conflicting_columns(make_documents_df(spark, texts), "ids")
    decoded = model.decode(model.encode(documents))
    assert sorted(decoded.collect()) == [
        (i, text or "") for i, text in enumerate(texts)
    ]
    assert model.encode(documents.limit(0)).collect() == []


def test_query_digests_match_sentencepiece(spark, corpus_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    documents = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in zip(documents["doc_id"], library.encode(documents["text"]))
    ]
    assert sorted(piece_round_trip(spark, corpus_dir).collect()) == expected


def test_rejects_model_that_removes_extra_whitespace(tokenizer_dir, tmp_path):
    remove_whitespace_spec = b"\x1a\x02\x20\x01"
    (tmp_path / "model").write_bytes(
        (tokenizer_dir / "piece_bpe_32k.model").read_bytes() + remove_whitespace_spec
    )
    with pytest.raises(ValueError, match="keep all spaces"):
        PieceModel.load(tmp_path / "model")
