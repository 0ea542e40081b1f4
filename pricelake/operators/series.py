"""Daily time series: forward-filled prices and moving statistics.

Rows are shuffled once, by city and fuel. Each series is bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.money import safe_divide, sample_stddev
from pricelake.operators.selection import (
    LOOKBACK_DAYS,
    date_literal,
    get_latest_date,
    filter_priced,
)
from pricelake.operators.spreading import spread
from pricelake.schemas import PRICE, PRICE_KEY, SERIES_KEY


def _daily_prices(prices: DataFrame) -> DataFrame:
    """Deduplicate priced rows per series and day, keeping the highest `id`, and add `next_day`."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day", "id")
    priced_df = spread(filter_priced(prices), *SERIES_KEY).withColumn(
        "day", F.unix_date("applicable_on")
    )
    df = priced_df.withColumn("next_day", F.lead("applicable_on").over(series_window))
    return df.filter(~F.col("next_day").eqNullSafe(F.col("applicable_on")))


def price_calendar(prices: DataFrame) -> DataFrame:
    """Forward-fill each series daily, from its first price to the table's latest date.

    A day without a price uses the most recent earlier one, with that row's state and `price_date`.
    """
    end_date = F.coalesce(
        F.date_sub("next_day", 1), date_literal(get_latest_date(prices))
    )
    day_offset = F.explode(F.sequence(F.lit(0), F.datediff(end_date, "applicable_on")))
    filled_df = _daily_prices(prices).withColumn("days_carried", day_offset)
    return filled_df.select(
        *SERIES_KEY,
        F.date_add("applicable_on", "days_carried").alias("calendar_date"),
        "state_id",
        "retail_price",
        F.col("applicable_on").alias("price_date"),
        "days_carried",
    )


def moving_statistics(
    prices: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute the moving count, mean and sample standard deviation for each price.

    The window covers the price's date and the preceding `lookback_days` calendar days. Window sums
    are differences of exact cumulative sums, so their cost does not grow with the window size.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day")

    def compute_moving_total(agg_expr: Column) -> Column:
        running_total, total_before_window = (
            agg_expr.over(
                series_window.rangeBetween(Window.unboundedPreceding, upper_bound)
            )
            for upper_bound in (0, -lookback_days - 1)
        )
        return running_total - F.coalesce(total_before_window, F.lit(0))

    price = F.col("retail_price")
    agg_exprs = {
        "rows": F.count("*"),
        "total": F.sum(price),
        "squares": F.sum(price * price),
    }
    row_count, total, sum_squares = map(F.col, agg_exprs)
    daily_df = _daily_prices(prices)
    stddev = F.round(sample_stddev(row_count, total, sum_squares), 4)
    return daily_df.withColumns(
        {name: compute_moving_total(expr) for name, expr in agg_exprs.items()}
    ).select(
        *PRICE_KEY,
        "retail_price",
        row_count.cast("int").alias("days_count"),
        F.round(safe_divide(total, row_count), 2).cast(PRICE).alias("moving_avg"),
        stddev.cast("decimal(13,4)").alias("moving_std_dev"),
    )
