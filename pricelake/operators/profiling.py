"""Data profiling and summary statistics for the silver layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.money import safe_divide, rounded_mean, sample_stddev
from pricelake.operators.selection import filter_priced
from pricelake.schemas import PRICE, QUOTE_AMOUNTS


def fuel_statistics(prices: DataFrame) -> DataFrame:
    """Compute the all-time mean, min and max price per fuel; all are null for a fuel with no prices."""
    return prices.groupBy("fuel_type").agg(
        rounded_mean("retail_price").cast(PRICE).alias("avg_price"),
        F.min("retail_price").alias("min_price"),
        F.max("retail_price").alias("max_price"),
    )


def _explode_key_values(**values: Column) -> Column:
    """Unpivot the keyword arguments into (item, value) rows of strings."""
    stack_args = [
        expr
        for name, value in values.items()
        for expr in (F.lit(name), value.cast("string"))
    ]
    return F.stack(F.lit(len(values)), *stack_args).alias("item", "value")


def profile_prices(prices: DataFrame) -> DataFrame:
    """Return the shape, date range, and distinct cities and fuels as (item, value) rows."""
    summary_df = prices.agg(
        F.count("*").alias("rows"),
        F.min("applicable_on").alias("first"),
        F.max("applicable_on").alias("last"),
    ).select(
        _explode_key_values(
            row_count=F.col("rows"),
            column_count=F.lit(len(prices.columns)),
            first_date=F.col("first"),
            last_date=F.col("last"),
        )
    )
    distinct_values = prices.select(
        _explode_key_values(city=F.col("city_id"), fuel=F.col("fuel_type"))
    ).distinct()
    return summary_df.unionByName(distinct_values)


def describe_amounts(prices: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min and max of price and price change, rounding half to even."""

    def summarize_column(name: str) -> Column:
        amount = F.col(name)
        count, total = F.count(amount), F.sum(amount)
        stats = {
            "mean_value": F.bround(safe_divide(total, count), 2),
            "std_value": F.bround(
                sample_stddev(count, total, F.sum(amount * amount)), 2
            ),
            "min_value": F.min(amount),
            "max_value": F.max(amount),
        }
        return F.struct(
            F.lit(name).alias("column_name"),
            count.alias("value_count"),
            *[
                stat.cast("double").alias(stat_name)
                for stat_name, stat in stats.items()
            ],
        )

    summaries = prices.agg(
        F.array(*map(summarize_column, QUOTE_AMOUNTS)).alias("summaries")
    )
    return summaries.select(F.inline_outer("summaries"))


def approximate_coverage(prices: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct cities with a price for each fuel, per month and over `all` dates.

    The monthly HyperLogLog sketches are merged for the overall estimate, so prices are scanned once.
    With 14 bits the standard error is about 0.8%.
    """
    monthly_sketches = (
        filter_priced(prices)
        .groupBy("fuel_type", F.trunc("applicable_on", "month").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("city_id"), sketch_bits).alias("cities"),
        )
    )
    periods = F.array(F.col("month").cast("string").substr(1, 7), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("fuel_type", "period")
        .agg(
            F.sum("rows").alias("price_count"),
            F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("city_estimate"),
        )
    )
