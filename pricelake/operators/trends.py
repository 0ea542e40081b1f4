"""Price trends per series, where a series is one fuel in one city."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.money import safe_divide
from pricelake.operators.selection import (
    LOOKBACK_DAYS,
    date_literal,
    get_latest_date,
    filter_recent_priced,
)
from pricelake.schemas import PRICE, RATE, SERIES_KEY

MIN_POINTS = 5
HORIZON_DAYS = 365
SECONDS_PER_DAY = 86_400


def current_prices(prices: DataFrame) -> DataFrame:
    """Return each series' latest price and its date; both are null if it never had a price."""
    price_date = F.when(F.isnotnull("retail_price"), F.col("applicable_on"))
    return prices.groupBy(*SERIES_KEY).agg(
        F.max_by("retail_price", price_date).alias("current_price"),
        F.max(price_date).alias("price_date"),
    )


def _aggregate_recent_series(
    prices: DataFrame,
    as_of: date | None,
    lookback_days: int,
    min_points: int,
    *string_columns: str,
    is_sorted: bool = False,
) -> DataFrame:
    """Aggregate each series with at least `min_points` recent prices into one row.

    The least-squares slope per day is `rise / run`. Both are exact, with days counted from `as_of`.
    Each of `string_columns` is aggregated with max(). Column pruning removes any aggregates that
    the caller does not use.
    """
    as_of = as_of or get_latest_date(prices)
    price = F.col("retail_price")
    day_offset = F.datediff("applicable_on", date_literal(as_of)).cast("long")
    # max() on a string column forces a sort aggregate. Grouping by the string columns first keeps
    # the pass over the prices a hash aggregate and leaves about one row per series to sort.
    # Pre-sorted input needs neither hashing nor sorting and is aggregated in a single pass.
    max_exprs = [F.max(name).alias(name) for name in string_columns]
    extra_keys, extra_aggs = ([], max_exprs) if is_sorted else (string_columns, [])
    partial_totals = (
        filter_recent_priced(prices, as_of, lookback_days)
        .groupBy(*SERIES_KEY, *extra_keys)
        .agg(
            *extra_aggs,
            F.count("*").alias("rows"),
            F.sum(day_offset).alias("days"),
            F.sum(day_offset * day_offset).alias("squares"),
            F.sum(price).alias("total"),
            F.sum(day_offset.cast("decimal(7,0)") * price).alias("moment"),
            F.count("price_change").alias("changes"),
            F.sum("price_change").alias("change"),
            F.min(price).alias("lowest"),
            F.max(price).alias("highest"),
            F.min("applicable_on").alias("first_day"),
            F.max("applicable_on").alias("last_day"),
            F.min_by(price, "applicable_on").alias("first_price"),
            F.max_by(price, "applicable_on").alias("last_price"),
        )
    )
    row_count, sum_days = F.sum("rows"), F.sum("days")
    sum_prices, sum_products = (
        F.sum(name).cast("decimal(24,2)") for name in ("total", "moment")
    )
    mean_change = F.round(safe_divide(F.sum("change"), F.sum("changes")), 4)
    return (
        partial_totals.groupBy(*SERIES_KEY)
        .agg(
            *max_exprs,
            F.min("first_day").alias("trend_start_date"),
            F.max("last_day").alias("trend_end_date"),
            row_count.cast("int").alias("days_count"),
            mean_change.try_cast(RATE).alias("avg_daily_change"),
            (F.max("highest") - F.min("lowest")).try_cast(PRICE).alias("total_change"),
            F.min_by("first_price", "first_day").alias("start_price"),
            F.max_by("last_price", "last_day").alias("end_price"),
            (row_count * sum_products - sum_days * sum_prices)
            .cast("decimal(22,2)")
            .alias("rise"),
            (row_count * F.sum("squares") - sum_days * sum_days).alias("run"),
            (sum_days / row_count).alias("mean_day"),
            (sum_prices.cast("double") / row_count).alias("mean_price"),
        )
        .filter(F.col("days_count") >= min_points)
    )


def _slope_per_day() -> Column:
    return F.try_divide(F.col("rise").cast("double"), "run")


def price_trends(
    prices: DataFrame,
    as_of: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    min_points: int = MIN_POINTS,
    is_sorted: bool = False,
) -> DataFrame:
    """Compute the slope, mean reported change, range, and first and last price per recent series.

    `price_trend_slope` is per second and is kept for existing reports. At four decimal places it
    rounds to zero for all but extreme trends, so prefer `slope_per_day`. `total_change` is the
    maximum minus the minimum price, not the last minus the first. A value that overflows its column
    becomes null. `is_sorted` selects the plan for input already partitioned and sorted by series.
    """
    slope_per_second = F.try_divide("rise", F.col("run") * SECONDS_PER_DAY)
    series = _aggregate_recent_series(
        prices,
        as_of,
        lookback_days,
        min_points,
        "city_name",
        "state_id",
        is_sorted=is_sorted,
    )
    return series.select(
        "city_id",
        "city_name",
        "state_id",
        "fuel_type",
        "trend_start_date",
        "trend_end_date",
        "days_count",
        F.round(F.round(slope_per_second, 6), 4).cast(RATE).alias("price_trend_slope"),
        _slope_per_day().alias("slope_per_day"),
        "avg_daily_change",
        "total_change",
        "start_price",
        "end_price",
    )


def project_trends(
    prices: DataFrame, as_of: date | None = None, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Extrapolate each recent series' least-squares fit to the horizon's start, end and midpoint."""

    def predict_price(day_offset: float) -> Column:
        return F.col("mean_price") + _slope_per_day() * (day_offset - F.col("mean_day"))

    return _aggregate_recent_series(prices, as_of, LOOKBACK_DAYS, MIN_POINTS).select(
        *SERIES_KEY,
        F.col("end_price").alias("current_price"),
        predict_price(1).alias("predicted_first"),
        predict_price(horizon_days).alias("predicted_last"),
        predict_price((1 + horizon_days) / 2).alias("predicted_avg"),
    )


def top_movers(
    prices: DataFrame, as_of: date | None = None, per_group: int = 5
) -> DataFrame:
    """Return the top cities per state and fuel by absolute net change over the lookback window.

    Spark applies the rank limit in every task before the shuffle, so large states cause no skew.
    """
    price_changes = _aggregate_recent_series(
        prices, as_of, LOOKBACK_DAYS, MIN_POINTS, "state_id"
    ).withColumn("net_change", F.col("end_price") - F.col("start_price"))
    rank_window = Window.partitionBy("state_id", "fuel_type").orderBy(
        F.abs("net_change").desc(), "city_id"
    )
    return price_changes.select(
        "state_id",
        "fuel_type",
        F.row_number().over(rank_window).alias("mover_rank"),
        "city_id",
        "start_price",
        "end_price",
        "net_change",
    ).filter(F.col("mover_rank") <= per_group)
