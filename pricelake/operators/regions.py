"""State-level and national price aggregations.

Skew from a large state or a common fuel is not a concern: sums, minimums and maximums are partially
aggregated on the map side, so each task shuffles one row per state, day and fuel.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.money import safe_divide, rounded_mean, sample_stddev
from pricelake.operators.selection import filter_latest_date, filter_priced
from pricelake.schemas import PRICE, RATE, SERIES_KEY, STATE_KEY
from pricelake.storage.scratch import materialize

NATIONAL_MEASURES = ("national_avg", "national_min", "national_max", "total_cities")


def _priced_with_report_date(prices: DataFrame) -> DataFrame:
    return filter_priced(prices).withColumnRenamed("applicable_on", "report_date")


def _state_totals(prices: DataFrame, unique_keys: bool, tasks: int | None) -> DataFrame:
    df = _priced_with_report_date(prices)
    price = F.col("retail_price")
    if tasks and not unique_keys:
        df = df.repartition(tasks, *SERIES_KEY)
    key_window = Window.partitionBy("city_id", *STATE_KEY).orderBy("city_id")
    is_first = F.lit(True) if unique_keys else F.row_number().over(key_window) == 1
    df = df.withColumn("is_first", is_first)
    state_name = F.max("state_name").alias("state_name")
    agg_exprs = [
        F.count("*").alias("rows"),
        F.count_if("is_first").alias("cities"),
        F.sum(price).alias("total"),
        F.sum(price * price).alias("squares"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    ]
    if prices.isStreaming:
        return df.groupBy(*STATE_KEY).agg(state_name, *agg_exprs)
    # max() on a string column forces a sort aggregate. Grouping by name first keeps the pass over
    # the prices a hash aggregate. Streams skip this because they cannot chain two aggregations.
    partial_totals = df.groupBy(*STATE_KEY, "state_name").agg(*agg_exprs)
    return partial_totals.groupBy(*STATE_KEY).agg(
        state_name,
        *[
            F.sum(column).alias(column)
            for column in ("rows", "cities", "total", "squares")
        ],
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def state_statistics(
    prices: DataFrame, *, unique_keys: bool = False, tasks: int | None = None
) -> DataFrame:
    """Compute mean, min, max, sample standard deviation and city count per state, day and fuel.

    Null prices are excluded. Counting distinct cities shuffles and sorts every row, using `tasks`
    partitions if given. If keys are unique, pass `unique_keys` to count rows instead; streaming
    input requires it. A standard deviation that overflows its column becomes null instead of
    failing the job.
    """
    totals = _state_totals(prices, unique_keys, tasks)
    row_count = F.col("rows")
    total = F.col("total")
    stddev = sample_stddev(row_count, total, F.col("squares"))
    return totals.select(
        "state_id",
        "state_name",
        "report_date",
        "fuel_type",
        F.round(safe_divide(total, row_count), 2).cast(PRICE).alias("avg_price"),
        "min_price",
        "max_price",
        F.round(stddev, 4).try_cast(RATE).alias("price_std_dev"),
        F.col("cities").cast("int").alias("city_count"),
    )


def latest_state_statistics(prices: DataFrame) -> DataFrame:
    """Compute state statistics for the latest priced date, omitting states with no price on it."""
    return state_statistics(filter_latest_date(filter_priced(prices)))


def national_statistics(states: DataFrame) -> DataFrame:
    """Roll up state statistics per day and fuel, weighting states equally in the mean."""
    return states.groupBy("report_date", "fuel_type").agg(
        rounded_mean("avg_price").cast(PRICE).alias("national_avg"),
        F.min("min_price").alias("national_min"),
        F.max("max_price").alias("national_max"),
        F.sum("city_count").alias("total_cities"),
        F.count("*").cast("int").alias("state_count"),
    )


def national_history(states: DataFrame) -> DataFrame:
    """Return national statistics with daily `avg_change`, null if the previous day is missing."""
    date_window = Window.partitionBy("fuel_type").orderBy("report_date")
    is_consecutive = (
        F.datediff("report_date", F.lag("report_date").over(date_window)) == 1
    )
    change = F.col("national_avg") - F.lag("national_avg").over(date_window)
    return national_statistics(states).withColumn(
        "avg_change", F.when(is_consecutive, change)
    )


def state_extremes(prices: DataFrame) -> DataFrame:
    """Find the cheapest and most expensive city per state, day and fuel.

    Ties are broken by the smallest city id.
    """
    price = F.col("retail_price")

    def get_min_city(sort_key: Column) -> Column:
        return F.min(F.struct(sort_key, "city_id"))["city_id"]

    return (
        _priced_with_report_date(prices)
        .groupBy(*STATE_KEY)
        .agg(
            get_min_city(price).alias("cheapest_city"),
            F.min(price).alias("min_price"),
            get_min_city(-price).alias("dearest_city"),
            F.max(price).alias("max_price"),
            (F.max(price) - F.min(price)).alias("spread"),
        )
    )


def city_premiums(prices: DataFrame) -> DataFrame:
    """Summarize each city's price premium over its same-day state average, across all days."""
    df = _priced_with_report_date(prices)
    # Materialize the averages so Spark knows their size. If they are small enough to broadcast,
    # the join does not shuffle the prices.
    averages = materialize(
        df.groupBy(*STATE_KEY).agg(
            rounded_mean("retail_price").cast(PRICE).alias("state_avg")
        )
    )
    premium = F.col("retail_price") - F.col("state_avg")
    return (
        df.join(averages, list(STATE_KEY))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("days_count"),
            F.count_if(premium > 0).cast("int").alias("days_above"),
            F.count_if(premium < 0).cast("int").alias("days_below"),
            rounded_mean(premium, 4).cast("decimal(13,4)").alias("avg_premium"),
        )
    )
