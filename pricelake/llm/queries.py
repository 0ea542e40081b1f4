"""Queries that run each operator on a full table, as functions of (spark, data_dir).

`data_dir` holds the Parquet tables `documents`, `labels`, `benchmark`, `embeddings` and `pages`.
Tokenizers are loaded from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.decontamination import benchmark_overlap
from pricelake.llm.embeddings import embedding_near_duplicates
from pricelake.llm.extraction import extract_main_text
from pricelake.llm.jaccard import jaccard_components
from pricelake.llm.licenses import scan_licenses
from pricelake.llm.pieces import PieceModel
from pricelake.llm.quality import QualityClassifier, train_quality_classifier
from pricelake.llm.token_store import TokenStore
from pricelake.llm.toxicity import ToxicityClassifier, train_toxicity_classifier
from pricelake.llm.warc import read_warc, resolve_revisits, write_warc
from pricelake.storage.scratch import new_scratch_folder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate cluster (5-gram Jaccard >= 0.8)."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine >= 0.93), cluster and keep flag."""
    return embedding_near_duplicates(read_table(spark, data_dir, "embeddings"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return benchmark_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        "spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a fifth of the labels held out from training."""
    scores = quality_classifier(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return _apply_threshold(scores, _held_out_for_quality(), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a third of the labels held out from training."""
    scores = toxicity_classifier(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return _apply_threshold(scores, _held_out_for_toxicity(), TOXICITY_THRESHOLD)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    return encode_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads and read the records back."""
    archive_dir = new_scratch_folder(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(read_warc(spark, archive_dir))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes, with coverage and spans."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def token_store_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a compressed token store and read back each document's position and checksum."""
    store = TokenStore(spark, new_scratch_folder(spark, "tokens"))
    tokenizer_path = _get_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    store.write(read_table(spark, data_dir, "documents"), tokenizer_path, EOS_TOKEN_ID)
    return store.read(with_ids=False)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "shared_lines")


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a classifier on the training split of the quality labels."""
    labels = _read_training_labels(spark, data_dir, "quality", _held_out_for_quality())
    return train_quality_classifier(read_table(spark, data_dir, "documents"), labels)


def toxicity_classifier(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    """Train a classifier on the training split of the toxicity labels."""
    labels = _read_training_labels(spark, data_dir, "toxic", _held_out_for_toxicity())
    return train_toxicity_classifier(read_table(spark, data_dir, "documents"), labels)


def encode_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's SentencePiece `ids`, token count, and id and decoded-text digests."""
    model = PieceModel.load(_get_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model"))
    return model.encode(documents, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _held_out_for_quality() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _held_out_for_toxicity() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _apply_threshold(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
