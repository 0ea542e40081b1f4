"""Join helpers that handle key skew and avoid shuffling text columns where possible."""

from pyspark.sql import DataFrame

from pricelake.storage.scratch import materialize

# This many integers take about 30 MB, and a few times that as a hash table.
MAX_BROADCAST_VALUES = 4_000_000


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping key, letting skewed keys be split across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    Without the rebalance hint, Spark would run the final aggregation in the join stage, which
    prevents the split.
    """
    return df.join(aggregate_df.hint("rebalance"), on, how)


def join_ids(df: DataFrame, ids: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join a wide DataFrame to `ids`, a narrow DataFrame of integer columns.

    `ids` is counted first and broadcast if it is within `MAX_BROADCAST_VALUES`; otherwise both
    sides are shuffled for a sort-merge join.
    """
    ids = materialize(ids)
    can_broadcast = ids.count() * len(ids.columns) <= MAX_BROADCAST_VALUES
    joined = df.join(
        ids.hint("broadcast" if can_broadcast else "merge"), df[on] == ids[on], how
    )
    return joined.drop(ids[on])


def semi_join_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in the single-column DataFrame `ids`."""
    return join_ids(documents, ids.toDF("doc_id"), "doc_id", "left_semi")


def anti_join_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is neither null nor in the single-column DataFrame `ids`."""
    return join_ids(
        documents.dropna(subset="doc_id"), ids.toDF("doc_id"), "doc_id", "left_anti"
    )
