"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.plans.daily import bootstrap_tables
from pricelake.schemas import PLACE, PRICE_COLUMNS, STATE_COLUMNS
from pricelake.sources.inputs import Inputs
from pricelake.storage.lake import Lake
from pricelake.streaming import layers, monitors


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into an empty bronze table and return it with lineage columns."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    layers.ingest_bronze(inputs.stream("history_responses"), lake).awaitTermination()
    lineage_columns = ["last_delivery.response_id", "last_delivery.item_index"]
    return lake.bronze.read().select(
        *PLACE, "country_id", "applicable_on", "raw_data", *lineage_columns
    )


def stream_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap silver from existing data, stream responses into all layers and return silver."""
    inputs = Inputs(spark, data_dir)
    lake = bootstrap_tables(Lake.scratch(spark), inputs, "silver_prices")
    layers.refresh_layers(inputs.stream("history_responses"), lake).awaitTermination()
    return lake.silver.read().select(*PRICE_COLUMNS)


def stream_state_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of silver prices and return the state-level statistics."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    layers.track_state_statistics(
        inputs.stream("silver_prices"), lake
    ).awaitTermination()
    return lake.state_analytics.read().select(*STATE_COLUMNS)


def stream_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into `price_board` and return the latest price per city and fuel type."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    monitors.track_current_prices(
        inputs.stream("history_responses"), lake
    ).awaitTermination()
    return lake.price_board.read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of responses and return hourly success and failure counts."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    monitors.track_fetch_health(
        inputs.stream("history_responses"), lake
    ).awaitTermination()
    return lake.fetch_health.read()
