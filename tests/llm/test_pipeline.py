import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from pricelake.llm.queries import read_table
from pricelake.storage.scratch import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA, with_conflicting_columns


def test_each_stage_removes_only_its_target_rows(spark, corpus_dir, tokenizer_dir):
    # The low-quality, toxic and duplicate documents are synthetic test data.
    benchmark_text, *other_texts = pq.read_table(f"{corpus_dir}/benchmark.parquet")[
        "text"
    ].to_pylist()
    a, b, c, d = (
        " ".join(" ".join(other_texts[i : i + 5]).split()[::-1]) + "."
        for i in (0, 5, 10, 15)
    )
    rejected_by_stage = {
        "quality": [(10, None), (11, ""), (12, a.upper().replace(" ", "!! "))],
        "toxicity": [(20, f"{c} Of the worthless idiot.")],
        "near_duplicates": [(30, a), (31, f"{a} And so on."), (None, c)],
        "decontamination": [(40, f"{d} {benchmark_text}")],
    }
    clean_rows = [(1, a), (2, b)]
    rows = clean_rows + [
        row for rejected_rows in rejected_by_stage.values() for row in rejected_rows
    ]
    docs = spark.createDataFrame(rows + clean_rows[:1], DOCUMENTS_SCHEMA).coalesce(2)
    docs = with_conflicting_columns(docs, "score", "component_id", "n_hit", "ids")
    columns, expected = docs.columns, set(rows)

    *filters, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, corpus_dir))
        expected -= set(rejected_by_stage[name])
        assert docs.columns == columns
        assert {row[:2] for row in docs.collect()} == expected

    tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )
    encoded = encode(spark, docs, corpus_dir).select("doc_id", "ids")
    assert sorted(encoded.collect()) == [
        (doc_id, tokenizer.encode(text)) for doc_id, text in clean_rows
    ]


def test_empty_input_returns_no_rows(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, corpus_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
