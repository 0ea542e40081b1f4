"""Queries that fetch and parse API responses."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators.items import filter_valid, parse_items
from pricelake.operators.quotes import flatten_quotes, parse_quotes
from pricelake.plans.runs import Run
from pricelake.plans.stages import quarantine
from pricelake.schemas import PLACE, PRICE_KEY
from pricelake.sources import service
from pricelake.sources.inputs import Inputs
from pricelake.storage.lake import Lake


def fetch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest history response for each tracked city, including failures."""
    inputs = Inputs(spark, data_dir)
    replay_service = service.ReplayPriceService(inputs.history_responses)
    return service.fetch_history(replay_service, inputs.tracked_cities)


def fetch_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest `today` response for the country and each tracked state and city."""
    inputs = Inputs(spark, data_dir)
    return service.fetch_today(
        service.ReplayPriceService(inputs.today_responses), inputs.tracked_cities
    )


def explode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode saved responses into one row per valid history item, with its raw JSON."""
    items = filter_valid(parse_items(Inputs(spark, data_dir).history_responses))
    return items.select(
        "response_id", "item_index", *PLACE, "applicable_on", "raw_data"
    )


def flatten_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten bronze into typed rows per city, day and fuel, dropping invalid quotes."""
    return flatten_quotes(Inputs(spark, data_dir).bronze)


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine responses and items that fail bronze validation and return the reject reasons."""
    rejects_table = Lake.scratch(spark).item_rejects
    quarantine(
        rejects_table, Run(), parse_items(Inputs(spark, data_dir).history_responses)
    )
    return rejects_table.read().select(
        "response_id", "item_index", "endpoint", "reason"
    )


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine quotes that fail silver validation and return the reject reasons."""
    rejects_table = Lake.scratch(spark).quote_rejects
    quarantine(rejects_table, Run(), parse_quotes(Inputs(spark, data_dir).bronze))
    return rejects_table.read().select(*PRICE_KEY, "reason")
