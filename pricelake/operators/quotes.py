"""Parse raw documents into quotes: one typed row per city, day and fuel.

Fuel names are not a fixed set: every field of a document's `fuel` object is a quote.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.json_values import (
    restore_field_numbers,
    shield_numerals,
    to_price,
    with_json_object,
)
from pricelake.operators.items import (
    filter_valid,
    deduplicate_with_rejects,
    item_to_json,
    parse_items,
)
from pricelake.operators.merge import exceeds_max_length
from pricelake.schemas import (
    PLACE_DETAILS,
    PRICE_COLUMNS,
    PRICE_KEY,
    QUOTE_AMOUNTS,
    QUOTE_MAX_LENGTHS,
    QUOTE_TERMS,
)

# Maps each quote column to its JSON field.
_QUOTE_FIELD_MAPPING = {
    "retail_price": "retailPrice",
    "price_change": "retailPriceChange",
    "change_interval": "retailPriceChangeInterval",
    "retail_unit": "retailUnit",
    "currency": "currency",
}
# Amounts are also read as strings: a direct cast would convert `true` to a price of 1.
_QUOTE_FIELDS_DDL = ", ".join(
    f"{field}: string" for field in _QUOTE_FIELD_MAPPING.values()
)
_QUOTES_BY_FUEL_SCHEMA = f"map<string, struct<{_QUOTE_FIELDS_DDL}>>"


def with_fuel(bronze: DataFrame, json_col: str = "raw_data") -> DataFrame:
    """Extract the `fuel` field of `json_col` as a variant column, null only if the field is absent."""
    parsed_df = with_json_object(
        bronze, "fuel", F.col(json_col), "struct<fuel: variant>"
    )
    return parsed_df.withColumn("fuel", F.col("fuel.fuel"))


def _explode_quotes(documents: DataFrame, raw_text: Column) -> DataFrame:
    def restore_quote_numbers(_: Column, quote: Column) -> Column:
        return F.struct(
            *[
                restore_field_numbers(quote[field]).alias(field)
                for field in _QUOTE_FIELD_MAPPING.values()
            ]
        )

    quotes_by_fuel = F.transform_values(
        F.try_variant_get("fuel", "$", _QUOTES_BY_FUEL_SCHEMA), restore_quote_numbers
    )
    parsed_df = documents.withColumns(
        {"_has_fuel": F.isnotnull("fuel"), "_quotes": quotes_by_fuel}
    )
    # Filter after an outer explode so the optimizer does not duplicate the parsing in a filter.
    quotes = parsed_df.select(
        "*", F.explode_outer("_quotes").alias("fuel_type", "_quote")
    ).filter(F.isnotnull("fuel_type") | (F.col("_has_fuel") & F.isnull("_quotes")))
    raw_values = {
        name: F.col("_quote")[field] for name, field in _QUOTE_FIELD_MAPPING.items()
    }
    amounts = {name: to_price(raw_values[name]) for name in QUOTE_AMOUNTS}
    is_invalid_price, is_invalid_change = (
        raw_values[name].isNotNull() & F.isnull(name) for name in QUOTE_AMOUNTS
    )
    reason = (
        F.when(F.isnull("fuel_type"), "fuel_not_object")
        .when(is_invalid_price | is_invalid_change, "bad_number")
        .when(exceeds_max_length(QUOTE_MAX_LENGTHS), "too_long")
    )
    return (
        quotes.withColumns({**raw_values, **amounts})
        .withColumn("reason", reason)
        .withColumn("raw_text", F.when(F.isnotnull("reason"), raw_text))
        .drop("fuel", "_has_fuel", "_quotes", "_quote")
    )


def parse_quotes(bronze: DataFrame) -> DataFrame:
    """Parse bronze rows into one row per quote, plus one per `fuel` field that is not an object.

    `reason` is null for valid quotes. Otherwise it holds the rejection reason, and `raw_text` holds
    the full document. Other bronze columns are passed through.
    """
    documents = with_fuel(
        bronze.withColumn("fuel", shield_numerals(F.col("raw_data"))), "fuel"
    )
    return _explode_quotes(documents, F.col("raw_data")).drop("raw_data")


def parse_delivered_quotes(delivered: DataFrame) -> DataFrame:
    """Like `parse_quotes`, but parse every valid item and keep its `delivery` column.

    `delivered` is either raw responses or the output of `parse_items`.
    """
    parsed_df = delivered if "item" in delivered.columns else parse_items(delivered)
    items = filter_valid(parsed_df).drop("endpoint", "raw_data")
    documents = items.withColumn("fuel", F.try_variant_get("item", "$.fuel", "variant"))
    return _explode_quotes(documents, item_to_json()).drop("item")


def flatten_quotes(bronze: DataFrame) -> DataFrame:
    """Flatten bronze rows into valid quotes with the silver layer's columns."""
    return filter_valid(parse_quotes(bronze)).select(*PRICE_COLUMNS)


def get_latest_quotes(quotes: DataFrame, num_tasks: int) -> DataFrame:
    """Deduplicate quotes into silver rows: latest amounts, earliest location details and terms.

    The quotes must already be partitioned across `num_tasks` tasks. See `deduplicate_with_rejects`
    for reject handling and version counts.
    """
    first_cols = (*PLACE_DETAILS, *QUOTE_TERMS)
    return deduplicate_with_rejects(
        quotes, PRICE_KEY, first_cols, QUOTE_AMOUNTS, num_tasks
    )
