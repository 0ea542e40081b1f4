"""Global row numbering without shuffling the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.storage.scratch import materialize


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str = "row_no", start: int = 1
) -> DataFrame:
    """Prepend a global row number column, ordered by `order_by` and starting at `start`.

    Rows are range-partitioned, sorted and numbered within each partition. The result is materialized
    so that executor loss cannot change it, then each partition is offset by the number of preceding
    rows. Only one summary row per partition is collected to the driver.
    """
    indexed_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("_part").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = start
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += row_count
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_part")]
    return indexed_df.select((F.col("_serial") + offset).alias(name), *df.columns)


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows with their `row_no`; each task emits only its local top rows."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )
