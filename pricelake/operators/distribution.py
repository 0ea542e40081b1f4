"""Quartiles, whiskers and outliers of each fuel's prices.

Spark's exact `percentile` processes a whole group in one task, and one fuel is a third of the table.
To avoid that, prices are first counted by value, and quartiles are derived from cumulative counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.selection import filter_priced
from pricelake.schemas import PRICE_KEY
from pricelake.storage.scratch import materialize

# Prices are ranked within bands of this width. A band holds at most 100,000 distinct values and the
# price type spans at most 200,000 bands, so both windows below are bounded for any input.
_BAND_WIDTH = 1000
_QUARTILES = {"q1": 1, "median": 2, "q3": 3}


def _count_by_price(prices: DataFrame) -> DataFrame:
    counts = (
        filter_priced(prices)
        .groupBy("fuel_type", "retail_price")
        .agg(F.count("*").alias("rows"))
    )
    return materialize(counts)


def _with_cumulative_counts(counts: DataFrame) -> DataFrame:
    """Add each fuel's total `price_count` and its cumulative count of lower prices (`rows_below`)."""
    banded_df = counts.withColumn("band", F.floor(F.col("retail_price") / _BAND_WIDTH))
    fuel_window = Window.partitionBy("fuel_type")
    band_offsets = (
        banded_df.groupBy("fuel_type", "band")
        .agg(F.sum("rows").alias("rows"))
        .select(
            "fuel_type",
            "band",
            (F.sum("rows").over(fuel_window.orderBy("band")) - F.col("rows")).alias(
                "below_band"
            ),
            F.sum("rows").over(fuel_window).alias("price_count"),
        )
    )
    band_window = Window.partitionBy("fuel_type", "band").orderBy("retail_price")
    return banded_df.join(band_offsets, ["fuel_type", "band"]).withColumn(
        "rows_below",
        F.col("below_band") + F.sum("rows").over(band_window) - F.col("rows"),
    )


def _quartile(quartile: int) -> Column:
    """Build an aggregate for the linearly interpolated price at position (n - 1) * quartile / 4."""
    position = F.expr(f"(price_count - 1) * {quartile} div 4")
    fraction = F.expr(f"max((price_count - 1) * {quartile} % 4) * 0.25")

    def price_at(rank: Column) -> Column:
        return F.max(F.when(F.col("rows_below") <= rank, F.col("retail_price")))

    lower = price_at(position)
    upper = price_at(position + 1)
    return (lower + (upper - lower) * fraction).cast("decimal(12,4)")


def _compute_iqr_fences(counts: DataFrame) -> DataFrame:
    """Compute each fuel's quartiles and outlier fences, 1.5 * IQR below Q1 and above Q3."""
    quartiles = (
        _with_cumulative_counts(counts)
        .groupBy("fuel_type", "price_count")
        .agg(
            *[_quartile(quartile).alias(name) for name, quartile in _QUARTILES.items()]
        )
    )
    fence_offset = F.expr("1.5 * (q3 - q1)")
    return quartiles.withColumns(
        {
            "low_fence": F.col("q1") - fence_offset,
            "high_fence": F.col("q3") + fence_offset,
        }
    )


def _inside_fences() -> Column:
    return F.col("retail_price").between(F.col("low_fence"), F.col("high_fence"))


def box_plot(prices: DataFrame) -> DataFrame:
    """Compute exact quartiles, whiskers (min and max within the fences) and outlier count per fuel."""
    counts = _count_by_price(prices)
    inlier_price = F.when(_inside_fences(), F.col("retail_price"))
    return (
        counts.join(_compute_iqr_fences(counts), "fuel_type")
        .groupBy("fuel_type", "price_count", *_QUARTILES)
        .agg(
            F.min(inlier_price).alias("lower_whisker"),
            F.max(inlier_price).alias("upper_whisker"),
            F.sum(F.when(_inside_fences(), 0).otherwise(F.col("rows"))).alias(
                "outlier_count"
            ),
        )
    )


def outliers(prices: DataFrame) -> DataFrame:
    """Return prices strictly outside their fuel's IQR fences, with `side` set to low or high."""
    fences = materialize(_compute_iqr_fences(_count_by_price(prices)))
    side = F.when(F.col("retail_price") < F.col("low_fence"), "low").otherwise("high")
    return (
        filter_priced(prices)
        .join(fences, "fuel_type")
        .filter(~_inside_fences())
        .select(*PRICE_KEY, "state_id", "retail_price", side.alias("side"))
    )


def approximate_quartiles(prices: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate quartiles per state and fuel from mergeable sketches; count, min and max are exact."""
    quantiles = [quartile / 4 for quartile in _QUARTILES.values()]
    estimates = F.percentile_approx("retail_price", quantiles, round(1 / rank_error))
    return (
        filter_priced(prices)
        .groupBy("state_id", "fuel_type")
        .agg(
            F.count("*").alias("price_count"),
            F.min("retail_price").alias("min_price"),
            *[estimates[index].alias(name) for index, name in enumerate(_QUARTILES)],
            F.max("retail_price").alias("max_price"),
        )
    )
