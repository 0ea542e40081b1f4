"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents`,
`labels` and `benchmark` tables. Every stage except the last filters `docs` and preserves its
schema. The classifiers are trained on the labelled documents in `sf_dir`, independently of `docs`.

The first stage drops null and blank texts. The third removes duplicate rows and rows with a null
id. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from pricelake.llm import queries
from pricelake.llm.decontamination import decontaminate
from pricelake.llm.jaccard import drop_near_duplicates
from pricelake.storage.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return queries.quality_classifier(spark, sf_dir).keep_good(
        docs, queries.QUALITY_THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    return queries.toxicity_classifier(spark, sf_dir).keep_clean(
        docs, queries.TOXICITY_THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap with the benchmark."""
    return decontaminate(docs, queries.read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with digests of the ids and the decoded text."""
    return queries.encode_pieces(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
