"""Data quality checks on prices: completeness, consistency and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.json_values import (
    JSON_OBJECT_SCHEMA,
    json_type,
    with_json_object,
)
from pricelake.operators.quotes import flatten_quotes
from pricelake.operators.selection import (
    date_literal,
    count_rows_by_date,
    get_latest_date,
    is_in_dates,
    filter_priced,
)
from pricelake.schemas import PRICE_KEY, QUOTE_AMOUNTS, SERIES_KEY


def _with_previous_price(prices: DataFrame) -> DataFrame:
    """Return priced rows with the series' `previous_price` and the days elapsed (`days_since`).

    A series has at most one row per calendar day, so no window partition can grow large.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("applicable_on")
    return filter_priced(prices).withColumns(
        {
            "previous_price": F.lag("retail_price").over(series_window),
            "days_since": F.datediff(
                "applicable_on", F.lag("applicable_on").over(series_window)
            ),
        }
    )


def find_misreported_changes(prices: DataFrame) -> DataFrame:
    """Return rows whose reported daily change differs from the actual day-over-day change."""
    actual_change = F.col("retail_price") - F.col("previous_price")
    return (
        _with_previous_price(prices)
        .filter((F.col("change_interval") == "day") & (F.col("days_since") == 1))
        .filter(F.col("price_change") != actual_change)
        .select(
            *PRICE_KEY,
            "previous_price",
            "retail_price",
            F.col("price_change").alias("reported_change"),
            actual_change.alias("actual_change"),
        )
    )


def find_series_gaps(prices: DataFrame) -> DataFrame:
    """Return each date range with no prices between two priced days of a series."""
    missing_days = F.col("days_since") - 1
    return (
        _with_previous_price(prices)
        .filter(missing_days > 0)
        .select(
            *SERIES_KEY,
            F.date_sub("applicable_on", missing_days).alias("gap_start"),
            F.date_sub("applicable_on", 1).alias("gap_end"),
            missing_days.alias("missing_days"),
            F.col("previous_price").alias("price_before"),
            F.col("retail_price").alias("price_after"),
        )
    )


def find_price_spikes(prices: DataFrame, factor: int = 3) -> DataFrame:
    """Return prices more than `factor` times higher or lower than both adjacent prices in the series.

    Per-fuel IQR fences also flag every day of a consistently expensive city. This check finds one-day
    errors, such as a zero or a misplaced decimal point, that distort trends and models.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("applicable_on")
    price = F.col("retail_price")
    previous_price = F.col("previous_price")
    next_price = F.col("next_price")
    is_spike = (price > previous_price * factor) & (price > next_price * factor)
    is_dip = (price * factor < previous_price) & (price * factor < next_price)
    return (
        _with_previous_price(prices)
        .withColumn("next_price", F.lead(price).over(series_window))
        .filter((previous_price > 0) & (next_price > 0) & (is_spike | is_dip))
        .select(*PRICE_KEY, previous_price, price, next_price)
    )


def find_identity_changes(prices: DataFrame) -> DataFrame:
    """Return each (name, state) pair and its date range for cities that have more than one.

    Rows with a null city name are excluded because they are not evidence of a rename.
    """
    identities = (
        prices.filter(F.isnotnull("city_name"))
        .groupBy("city_id", "city_name", "state_id")
        .agg(
            F.min("applicable_on").alias("first_seen"),
            F.max("applicable_on").alias("last_seen"),
            F.count("*").alias("row_count"),
        )
    )
    identity_counts = identities.withColumn(
        "identities", F.count("*").over(Window.partitionBy("city_id"))
    )
    return identity_counts.filter(F.col("identities") > 1).drop("identities")


def city_freshness(cities: DataFrame, prices: DataFrame) -> DataFrame:
    """Classify each city in `cities` as current, stale or never loaded, joining on `city_id` only."""
    city_days = filter_priced(prices).select("city_id", "applicable_on").distinct()
    city_coverage = city_days.groupBy("city_id").agg(
        F.max("applicable_on").alias("last_priced_on"), F.count("*").alias("days")
    )
    days_behind = F.datediff(date_literal(get_latest_date(prices)), "last_priced_on")
    status = (
        F.when(days_behind.isNull(), "never_loaded")
        .when(days_behind == 0, "current")
        .otherwise("stale")
    )
    expected_cities = cities.select("state_id", "city_id").dropna().distinct()
    return expected_cities.join(city_coverage, "city_id", "left").select(
        "state_id",
        "city_id",
        "last_priced_on",
        F.coalesce("days", F.lit(0)).cast("int").alias("priced_days"),
        days_behind.alias("days_behind"),
        status.alias("status"),
    )


def reconcile_layers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the matching, differing, bronze-only and silver-only records per day and fuel.

    Bronze usually covers far fewer days than silver, so silver-only days are counted without a join.
    """
    is_bronze_date = is_in_dates("applicable_on", count_rows_by_date(bronze))
    amounts = F.struct(*QUOTE_AMOUNTS)
    bronze_amounts = flatten_quotes(bronze).select(*PRICE_KEY, amounts.alias("quoted"))
    silver_amounts = silver.select(*PRICE_KEY, amounts.alias("stored"))
    comparison_df = (
        silver_amounts.filter(is_bronze_date)
        .join(bronze_amounts, list(PRICE_KEY), "full")
        .unionByName(silver_amounts.filter(~is_bronze_date), allowMissingColumns=True)
    )
    # Struct equality compares field by field and treats two null fields as equal.
    return comparison_df.groupBy("applicable_on", "fuel_type").agg(
        F.count_if(F.col("quoted") == F.col("stored")).alias("matching"),
        F.count_if(F.col("quoted") != F.col("stored")).alias("differing"),
        F.count_if(F.isnull("stored")).alias("bronze_only"),
        F.count_if(F.isnull("quoted")).alias("silver_only"),
    )


def profile_json_fields(bronze: DataFrame) -> DataFrame:
    """Return the count and date range of each JSON field and type at item, fuel and quote level."""

    def as_object(value: Column) -> Column:
        return F.try_variant_get(value, "$", JSON_OBJECT_SCHEMA)

    def tag_with_level(level: str, fields: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), fields.alias("members"))

    item, fuels = F.col("item"), F.col("fuels")
    documents = with_json_object(
        bronze, "item", F.col("raw_data"), JSON_OBJECT_SCHEMA
    ).withColumn(
        "fuels",
        F.coalesce(as_object(item["fuel"]), F.create_map().cast(JSON_OBJECT_SCHEMA)),
    )
    objects = F.concat(
        F.array(tag_with_level("item", item), tag_with_level("fuel", fuels)),
        F.transform(
            F.map_values(fuels), lambda quote: tag_with_level("quote", as_object(quote))
        ),
    )
    fields_df = documents.select("applicable_on", F.inline(objects)).select(
        "applicable_on", "level", F.explode("members").alias("member_name", "value")
    )
    field_type = json_type(F.col("value")).alias("json_type")
    return fields_df.groupBy("level", "member_name", field_type).agg(
        F.count("*").alias("occurrences"),
        F.min("applicable_on").alias("first_seen"),
        F.max("applicable_on").alias("last_seen"),
    )
