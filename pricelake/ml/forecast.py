"""Forecast next year's prices and compare them with current prices.

Tree models cannot extrapolate beyond price levels seen in training; use `project_trends` for that.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.ml.models import PriceModel
from pricelake.operators.selection import filter_by_fuels
from pricelake.operators.trends import HORIZON_DAYS, current_prices
from pricelake.schemas import SERIES_KEY
from pricelake.storage.scratch import materialize

REPORT_FUELS = ("petrol", "diesel")


def _build_deduplicated_grid(model: PriceModel, horizon_days: int) -> DataFrame:
    """Build the future grid for the distinct representative city codes."""
    codes = model.stand_ins.cities.select("city_encoded").distinct()
    return replace(model.stand_ins, cities=codes).future_grid(horizon_days)


def daily_forecast(
    model: PriceModel,
    horizon_days: int = HORIZON_DAYS,
    fuels: Sequence[str] | None = None,
) -> DataFrame:
    """Predict daily prices per city and fuel over the horizon, optionally limited to `fuels`."""
    grid = _build_deduplicated_grid(model, horizon_days)
    scored = model.predict_encoded(
        grid if fuels is None else filter_by_fuels(grid, fuels)
    )
    # The join fans out, so base the partition count on its output size.
    num_tasks = model.encoding.grid_tasks(horizon_days)
    cities = model.stand_ins.cities.repartition(num_tasks, "city_encoded")
    by_city = scored.repartition(num_tasks, "city_encoded").join(cities, "city_encoded")
    return by_city.select(*SERIES_KEY, "forecast_date", "predicted_price")


def mean_forecast(
    model: PriceModel, series: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Add `predicted_avg`, the mean of the daily forecast, to each city-fuel row."""
    join_keys = ["city_encoded", "fuel_type"]
    encoded = materialize(series.join(model.stand_ins.cities, "city_id", "left"))
    grid = _build_deduplicated_grid(model, horizon_days).join(
        encoded, join_keys, "left_semi"
    )
    mean = F.avg("predicted_price").alias("predicted_avg")
    means = encoded.join(
        model.predict_encoded(grid).groupBy(join_keys).agg(mean), join_keys, "left"
    )
    return means.select(*SERIES_KEY, *series.drop(*SERIES_KEY).columns, "predicted_avg")


def with_price_change(comparison: DataFrame) -> DataFrame:
    """Add the difference and percent change from `current_price` to `predicted_avg`.

    The percent change is null when the current price is zero.
    """
    difference = F.col("predicted_avg") - F.col("current_price")
    percent = F.bround(F.try_divide(difference, "current_price") * 100, 2)
    return comparison.withColumns(
        {"price_difference": difference, "percent_change": percent}
    )


def compare_with_current(
    model: PriceModel, prices: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compare the mean forecast with the latest price for each observed city-fuel pair."""
    current = current_prices(prices).drop("price_date")
    return with_price_change(mean_forecast(model, current, horizon_days))


def _format_signed(value: Column, text: Column) -> Column:
    return F.when(value > 0, F.concat(F.lit("+"), text)).when(value <= 0, text)


def forecast_report(
    comparison: DataFrame, fuels: Sequence[str] = REPORT_FUELS, limit: int = 10
) -> DataFrame:
    """Format the first `limit` comparison rows for display, with changes like +1.74 and -1.5%."""
    difference = F.col("price_difference")
    percent = F.col("percent_change")
    percent_text = F.regexp_replace(F.format_string("%.2f%%", percent), "0%", "%")
    return (
        filter_by_fuels(comparison, fuels)
        .orderBy(*SERIES_KEY)
        .limit(limit)
        .select(
            F.col("city_id").alias("city"),
            "fuel_type",
            "current_price",
            F.bround("predicted_avg", 2).alias("predicted_avg"),
            _format_signed(difference, F.format_string("%.2f", difference)).alias(
                "price_change"
            ),
            _format_signed(percent, percent_text).alias("change_percent"),
        )
    )
