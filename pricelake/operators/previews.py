"""Previews, ordered extracts and row counts for the bronze, silver and gold layers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.json_values import to_price
from pricelake.operators.ordering import top_n_rows, add_row_numbers
from pricelake.operators.quotes import with_fuel
from pricelake.schemas import PLACE, QUOTE_AMOUNTS, STATE_COLUMNS

TRAINING_COLUMNS = (*PLACE, "applicable_on", "fuel_type", *QUOTE_AMOUNTS)
_GOLD_COLUMNS = [name for name in STATE_COLUMNS if name != "price_std_dev"]


def bronze_preview(bronze: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest raw records with their petrol price, parsing only the returned rows."""
    latest_df = top_n_rows(bronze, [F.desc("applicable_on"), "city_id"], limit)
    petrol_price = to_price(F.try_variant_get("fuel", "$.petrol.retailPrice", "string"))
    preview_cols = ["row_no", "city_id", "city_name", "state_name", "applicable_on"]
    return with_fuel(latest_df).select(
        *preview_cols, petrol_price.alias("petrol_price")
    )


def silver_preview(prices: DataFrame, limit: int = 12) -> DataFrame:
    """Return the latest silver price rows."""
    preview_df = prices.select(
        "city_id", "city_name", "applicable_on", "fuel_type", *QUOTE_AMOUNTS
    )
    return top_n_rows(
        preview_df, [F.desc("applicable_on"), "city_id", "fuel_type"], limit
    )


def gold_preview(state_stats: DataFrame, limit: int = 12) -> DataFrame:
    """Return the first state statistics rows, ordered by state name (nulls last) and fuel."""
    order_by = [F.asc_nulls_last("state_name"), "fuel_type", "report_date", "state_id"]
    return top_n_rows(state_stats.select(_GOLD_COLUMNS), order_by, limit)


def training_extract(prices: DataFrame) -> DataFrame:
    """Return the model's input columns for all rows, numbered in date, city and fuel order."""
    return add_row_numbers(
        prices.select(*TRAINING_COLUMNS), ["applicable_on", "city_id", "fuel_type"]
    )


def gold_extract(state_stats: DataFrame) -> DataFrame:
    """Return all state statistics, numbered in date, state and fuel order."""
    return add_row_numbers(
        state_stats.select(_GOLD_COLUMNS), ["report_date", "state_id", "fuel_type"]
    )


def layer_counts(
    bronze: DataFrame, silver: DataFrame, state_stats: DataFrame
) -> DataFrame:
    """Return the record count and a short description of each layer."""
    layers = [
        ("Bronze", bronze, "Raw documents, one per city and day"),
        ("Silver", silver, "Typed prices, one per city, day and fuel"),
        ("Gold", state_stats, "Price statistics, one per state, day and fuel"),
    ]
    counts = [
        df.select(
            F.lit(layer).alias("layer"),
            F.count("*").alias("records"),
            F.lit(description).alias("description"),
        )
        for layer, df, description in layers
    ]
    return reduce(DataFrame.unionByName, counts)
