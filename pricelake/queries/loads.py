"""Queries that run ETL stages or entire pipelines in a scratch lake and read back the output."""

from contextlib import suppress
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.clock import utc_now
from pricelake.operators.merge import upsert_action
from pricelake.operators.metrics import published_figures
from pricelake.operators.regions import latest_state_statistics
from pricelake.operators.selection import date_literal, filter_recent_priced
from pricelake.plans import daily, stages
from pricelake.plans.runs import Run
from pricelake.schemas import PLACE, PRICE_COLUMNS, SERIES_KEY, STATE_COLUMNS
from pricelake.sources.inputs import Inputs
from pricelake.sources.service import (
    LiveService,
    ReplayPriceService,
    city_list,
    filter_tracked_responses,
)
from pricelake.storage.lake import Lake
from pricelake.storage.scratch import new_scratch_folder


def _bootstrap_scratch_lake(spark: SparkSession, data_dir: str, *tables: str) -> Lake:
    return daily.bootstrap_tables(Lake.scratch(spark), Inputs(spark, data_dir), *tables)


def _tracked_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return filter_tracked_responses(inputs.history_responses, inputs.tracked_cities)


def daily_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job on top of the existing layers and return the state statistics."""
    lake = daily.run_daily(
        spark, data_dir, new_scratch_folder(spark, "lake"), run_id="daily"
    )
    return lake.state_analytics.read().select(*STATE_COLUMNS)


def second_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a lake, load only the latest day's responses and return that run's counts."""
    lake = _bootstrap_scratch_lake(spark, data_dir, "bronze_prices", "silver_prices")
    responses = _tracked_responses(spark, data_dir)
    fetched_on = F.col("fetched_at").cast("date")
    (latest_date,) = (
        Inputs(spark, data_dir).history_responses.agg(F.max(fetched_on)).first()
    )
    backfill_run = Run(run_date=latest_date and latest_date - timedelta(days=1))
    incremental_run = Run(run_date=latest_date)
    daily.load_delivery(
        lake, backfill_run, responses.filter(fetched_on < date_literal(latest_date))
    )
    daily.load_delivery(
        lake, incremental_run, responses.filter(fetched_on == date_literal(latest_date))
    )

    layers = [
        ("bronze", lake.bronze, F.lit(None)),
        ("silver", lake.silver, F.sum("retail_price")),
        ("gold", lake.state_analytics, F.sum("avg_price")),
    ]
    layer_totals = [
        table.read().select(
            F.lit(layer).alias("layer"),
            F.count("*").alias("stored_rows"),
            price_sum.cast("decimal(20,2)").alias("price_sum"),
        )
        for layer, table, price_sum in layers
    ]
    audit_df = lake.run_log.read(incremental_run.entry).select(
        "layer", "records_processed"
    )
    return audit_df.join(reduce(DataFrame.union, layer_totals), "layer")


def live_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live bronze stage with no API key, then on saved responses; return both attempts."""
    inputs = Inputs(spark, data_dir)
    lake = _bootstrap_scratch_lake(spark, data_dir, "bronze_prices")
    run = Run()
    city_lists = city_list(spark, []), inputs.tracked_cities
    with suppress(ValueError):
        stages.fetch_to_bronze(
            lake, run, LiveService(spark, base_url="", access_key=""), *city_lists
        )
    row_counts = [lake.bronze.read().count()]
    stages.fetch_to_bronze(
        lake, run, ReplayPriceService(inputs.history_responses), *city_lists
    )
    row_counts.append(lake.bronze.read().count())

    bronze_rows = (
        F.element_at(F.lit(row_counts), F.col("attempt"))
        .cast("long")
        .alias("bronze_rows")
    )
    attempts = lake.run_log.read(run.entry)
    return attempts.select(
        "attempt", "status", "records_processed", bronze_rows, "error_message"
    )


def extract_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert tracked cities' responses into bronze and return it with source response IDs."""
    lake = _bootstrap_scratch_lake(spark, data_dir, "bronze_prices")
    stages.load_bronze(lake, Run(), _tracked_responses(spark, data_dir))
    return lake.bronze.read().select(
        *PLACE, "country_id", "applicable_on", "raw_data", "last_delivery.response_id"
    )


def transform_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze quotes into silver and return it with each row's upsert action."""
    lake = _bootstrap_scratch_lake(spark, data_dir, "bronze_prices", "silver_prices")
    attempt = stages.load_silver(lake, Run())
    action = upsert_action("processed_timestamp", attempt.started_at)
    return lake.silver.read().select(*PRICE_COLUMNS, action.alias("action"))


def aggregate_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write state statistics and trends from silver and return the state statistics."""
    lake = _bootstrap_scratch_lake(spark, data_dir, "silver_prices")
    stages.load_gold(lake, Run())
    return lake.state_analytics.read().select(*STATE_COLUMNS)


def publish_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest day's national statistics as run metrics and return them."""
    lake = Lake.scratch(spark)
    lake.state_analytics.upsert(latest_state_statistics(Inputs(spark, data_dir).silver))
    stages.publish_metrics(lake, Run())
    return lake.metrics.read().select("metric", "value")


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-layer row counts as run metrics and return them."""
    lake = _bootstrap_scratch_lake(spark, data_dir, "bronze_prices", "silver_prices")
    stages.refresh_state_analytics(lake, Run(), utc_now())
    stages.publish_size_metrics(lake, Run())
    return lake.metrics.read().select("metric", "value")


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all saved responses into an empty lake and return the silver table."""
    lake = Lake.scratch(spark)
    daily.load_archive(lake, Run(), Inputs(spark, data_dir).history_responses)
    return lake.silver.read().select(*PRICE_COLUMNS)


def daily_etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the daily job in the silver stage, restart it and return the run's audit rows."""
    lake = _bootstrap_scratch_lake(
        spark, data_dir, "bronze_prices", "silver_prices", "etl_run_log"
    )
    run = Run()
    daily.simulate_restart(lake, run, _tracked_responses(spark, data_dir))
    attempts = lake.run_log.read(run.entry)
    return attempts.select(
        "layer", "attempt", "status", "records_processed", "error_message"
    )


def daily_runs_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily job for each fetch date and return the metrics each run published."""
    lake = _bootstrap_scratch_lake(spark, data_dir, "bronze_prices", "silver_prices")
    daily.replay_days(lake, Inputs(spark, data_dir).history_responses)
    return published_figures(lake.metrics.read()).drop("run_name")


def strict_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an all-or-nothing silver load and return one row with its outcome and silver totals."""
    lake = _bootstrap_scratch_lake(spark, data_dir, "bronze_prices", "silver_prices")
    run = Run()
    with suppress(stages.InvalidDocumentsError):
        stages.load_silver(lake, run, strict=True)
    audit_row = lake.run_log.read(run.entry).first()
    return lake.silver.read().select(
        F.lit(audit_row.status).alias("status"),
        F.lit(audit_row.records_failed).cast("long").alias("faults"),
        F.lit(audit_row.records_processed).cast("long").alias("records_processed"),
        F.count("*").alias("silver_rows"),
        F.coalesce(F.sum("retail_price"), F.lit(0))
        .cast("decimal(20,2)")
        .alias("price_sum"),
        F.lit(audit_row.error_message).cast("string").alias("error_message"),
    )


def upsert_state_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate bronze corrections to existing state statistics; return them with upsert actions."""
    lake = _bootstrap_scratch_lake(spark, data_dir, "bronze_prices", "silver_prices")
    lake.state_analytics.upsert(
        stages.compute_state_analytics(lake, lake.silver.read())
    )
    corrected_at = stages.load_silver(lake, Run()).started_at
    lake.state_analytics.upsert(
        stages.compute_state_analytics(lake, lake.silver.read()), corrected_at
    )
    action = upsert_action("computed_timestamp", corrected_at)
    return lake.state_analytics.read().select(*STATE_COLUMNS, action.alias("action"))


def replace_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trends from silver, load newer bronze prices, then overwrite and return the trends."""
    lake = _bootstrap_scratch_lake(spark, data_dir, "bronze_prices", "silver_prices")
    stages.refresh_trends(lake, utc_now())
    stages.load_silver(lake, Run())
    stages.refresh_trends(lake, utc_now())
    return lake.price_trends.read().select(
        *SERIES_KEY,
        "trend_start_date",
        "trend_end_date",
        "days_count",
        "total_change",
        "start_price",
        "end_price",
    )


def rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from bronze alone and return the state statistics."""
    lake = _bootstrap_scratch_lake(spark, data_dir, "bronze_prices")
    daily.rebuild_layers(lake, Run())
    return lake.state_analytics.read().select(*STATE_COLUMNS)


def scan_recent_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite silver by date, then read only the non-null prices in the trend window."""
    silver = _bootstrap_scratch_lake(spark, data_dir, "silver_prices").silver
    silver.rewrite()
    return filter_recent_priced(silver.read()).select(
        *PRICE_COLUMNS, "processed_timestamp"
    )
