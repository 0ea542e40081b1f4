"""Detect price revisions between deliveries, which an upsert silently overwrites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.items import filter_valid
from pricelake.operators.quotes import parse_delivered_quotes
from pricelake.schemas import PRICE_KEY


def _merge_version_ranges(
    version_ranges: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Merge consecutive version ranges into one range per key.

    Each range carries its own revision count. Merging adds one revision wherever a range's first
    price differs from the previous range's last price.
    """
    version_window = Window.partitionBy(*key_columns).orderBy("opened")
    previous = F.lag(F.struct("last_price")).over(version_window)
    flagged_ranges = version_ranges.withColumn(
        "revised",
        previous.isNotNull() & ~F.col("first_price").eqNullSafe(previous["last_price"]),
    )
    is_revised = F.col("revised")
    revised_at = F.coalesce(
        "last_revised_at", F.when(is_revised, F.col("opened.fetched_at"))
    )
    return flagged_ranges.groupBy(*key_columns).agg(
        F.sum("version_count").alias("version_count"),
        (F.sum("revision_count") + F.count_if(is_revised)).alias("revision_count"),
        F.min_by("first_price", "opened").alias("first_price"),
        F.max_by("last_price", "opened").alias("last_price"),
        F.max(revised_at).alias("last_revised_at"),
        F.min("opened").alias("opened"),
    )


def price_revisions(
    responses: DataFrame, window_duration: str = "10 minutes"
) -> DataFrame:
    """Summarize revisions for each city, day and fuel whose delivered price ever changed.

    Returns the version and revision counts, the first and last price, and the last revision time.

    A frequently polled city can have an unbounded number of versions. Versions are compared within
    tumbling windows first and the results then merged, so no task sorts more than one window of a
    key.
    """
    versions = filter_valid(parse_delivered_quotes(responses))
    single_version_ranges = versions.select(
        *PRICE_KEY,
        F.window("delivery.fetched_at", window_duration)["start"].alias("slice"),
        F.col("delivery").alias("opened"),
        F.lit(1).alias("version_count"),
        F.lit(0).alias("revision_count"),
        F.col("retail_price").alias("first_price"),
        F.col("retail_price").alias("last_price"),
        F.lit(None).cast("timestamp_ntz").alias("last_revised_at"),
    )
    window_ranges = _merge_version_ranges(single_version_ranges, [*PRICE_KEY, "slice"])
    return (
        _merge_version_ranges(window_ranges, PRICE_KEY)
        .filter(F.col("revision_count") > 0)
        .drop("opened")
    )
