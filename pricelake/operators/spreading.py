"""Repartition rows into tasks of bounded size, so the task count scales with data volume.

Prices and JSON compress by 10x or more, so a shuffle partition that looks small to Spark may take
gigabytes to sort. The task count is therefore based on row count instead of size in bytes.
"""

import math
from collections import Counter
from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.selection import count_rows_by_date

ROWS_PER_TASK = 400_000
TASK_COLUMN = "_task"

# A task below this fraction of the target size is not worth scheduling just to use an idle core.
_MIN_FILL_RATIO = 0.02


def estimate_task_count(
    spark: SparkSession, rows: int, rows_per_task: int | None = None
) -> int:
    """Estimate the number of tasks needed for at most `rows_per_task` rows each.

    Rounds up to a multiple of the core count when there are enough rows to justify it.
    """
    full_tasks = rows / (rows_per_task or ROWS_PER_TASK)
    cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(
            cores * math.ceil(full_tasks / cores),
            math.ceil(full_tasks / _MIN_FILL_RATIO),
        ),
    )


def spread(
    rows: DataFrame,
    *key: str,
    rows_per_task: int | None = None,
    size: int | None = None,
) -> DataFrame:
    """Repartition `rows` by `key`. Triggers a count unless `size` gives an estimated row count."""
    size = rows.count() if size is None else size
    return rows.repartition(
        estimate_task_count(rows.sparkSession, size, rows_per_task), *key
    )


def rows_per_day(rows: DataFrame, date_column: str) -> Counter[date]:
    """Count rows per date. The result is bounded by the number of dates, not the table size."""
    return Counter(count_rows_by_date(rows, date_column))


def repartition_by_day(
    rows: DataFrame, date_column: str, hash_column: str, sizes: Mapping[date, int]
) -> DataFrame:
    """Repartition rows evenly in date order and add the partition id as `TASK_COLUMN`.

    `sizes` holds the estimated row count per day. Small days share a partition, and large days are
    split by a hash of `hash_column`.
    """
    sizes = {day: size for day, size in sorted(sizes.items()) if size} or {date.min: 1}
    total_rows = sum(sizes.values())
    num_partitions = estimate_task_count(rows.sparkSession, total_rows)
    row_ranges_sql = ", ".join(
        f"DATE'{day.isoformat()}', named_struct('start', {start}L, 'size', {size}L)"
        for (day, size), start in zip(
            sizes.items(), accumulate(sizes.values(), initial=0)
        )
    )
    row_range = F.try_element_at(F.expr(f"map({row_ranges_sql})"), F.col(date_column))
    row_offset = row_range["start"] + F.pmod(F.xxhash64(hash_column), row_range["size"])
    partition_id = F.coalesce(
        (row_offset / math.ceil(total_rows / num_partitions)).cast("int"), F.lit(0)
    )
    return rows.withColumn(TASK_COLUMN, partition_id).repartitionById(
        num_partitions, TASK_COLUMN
    )
