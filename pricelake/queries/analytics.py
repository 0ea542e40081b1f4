"""Statistics, trends, previews and extracts of the stored prices."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import (
    distribution,
    previews,
    profiling,
    regions,
    series,
    trends,
)
from pricelake.operators.selection import filter_by_fuels
from pricelake.plans.showcase import inspect_layers
from pricelake.sources.inputs import Inputs
from pricelake.storage.scratch import cached, new_scratch_folder


def state_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price mean, range and standard deviation per state, day and fuel."""
    return regions.state_statistics(Inputs(spark, data_dir).silver)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state statistics for the latest date with prices."""
    return regions.latest_state_statistics(Inputs(spark, data_dir).silver)


def national_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national statistics per fuel for the latest date with prices."""
    national_stats = regions.national_statistics(latest_snapshot(spark, data_dir))
    return national_stats.select("fuel_type", *regions.NATIONAL_MEASURES)


def national_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily national statistics with the day-over-day change."""
    return regions.national_history(state_analytics(spark, data_dir))


def state_price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest- and highest-priced city per state, day and fuel."""
    return regions.state_extremes(Inputs(spark, data_dir).silver)


def city_state_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often and by how much each city is above or below its state's average price."""
    return regions.city_premiums(Inputs(spark, data_dir).silver)


def price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' 30-day slope, mean change, range, and first and last price."""
    return trends.price_trends(Inputs(spark, data_dir).silver)


def trend_line_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each 30-day trend one year ahead as a baseline, as tree models cannot extrapolate."""
    return trends.project_trends(Inputs(spark, data_dir).silver)


def top_price_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities per state and fuel by absolute 30-day price change."""
    return trends.top_movers(Inputs(spark, data_dir).silver)


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known price per city and fuel."""
    return trends.current_prices(Inputs(spark, data_dir).silver)


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily petrol prices per city for a line chart."""
    petrol_prices = filter_by_fuels(Inputs(spark, data_dir).silver, ["petrol"])
    return petrol_prices.select(
        "city_id", "city_name", "applicable_on", "fuel_type", "retail_price"
    )


def daily_price_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective price per city, fuel and day, forward-filling gaps."""
    return series.price_calendar(Inputs(spark, data_dir).numbered_silver)


def moving_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' rolling mean and standard deviation (current and preceding 30 days)."""
    return series.moving_statistics(Inputs(spark, data_dir).numbered_silver)


def fuel_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time mean, minimum and maximum price per fuel."""
    return profiling.fuel_statistics(Inputs(spark, data_dir).silver)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, date range, cities and fuels of the training data."""
    return profiling.profile_prices(
        Inputs(spark, data_dir).silver.select(*previews.TRAINING_COLUMNS)
    )


def describe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of prices and reported changes."""
    return profiling.describe_amounts(Inputs(spark, data_dir).silver)


def approx_city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of cities with prices for each fuel, per month and overall."""
    return profiling.approximate_coverage(Inputs(spark, data_dir).silver)


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics per fuel."""
    return distribution.box_plot(Inputs(spark, data_dir).silver)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IQR price outliers per fuel, such as zeros and misplaced decimal points."""
    return distribution.outliers(Inputs(spark, data_dir).silver)


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per state and fuel in a single pass."""
    return distribution.approximate_quartiles(Inputs(spark, data_dir).silver)


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest bronze records with their petrol price."""
    return previews.bronze_preview(Inputs(spark, data_dir).bronze)


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve latest silver price rows."""
    return previews.silver_preview(Inputs(spark, data_dir).silver)


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twelve rows of state statistics, ordered by state name and fuel."""
    return previews.gold_preview(state_analytics(spark, data_dir))


def training_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input columns for all prices, with deterministic row numbers."""
    return previews.training_extract(Inputs(spark, data_dir).silver)


def gold_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all state statistics with row numbers in date order."""
    return previews.gold_extract(state_analytics(spark, data_dir))


def layer_showcase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inspection job to write all previews, and return the row count per layer."""
    inputs = Inputs(spark, data_dir)
    output_folder = new_scratch_folder(spark, "showcase")
    with cached(state_analytics(spark, data_dir)) as state_stats:
        return inspect_layers(inputs.bronze, inputs.silver, state_stats, output_folder)[
            "layer_counts"
        ]
