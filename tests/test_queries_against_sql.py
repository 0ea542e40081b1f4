"""Compare each deterministic query with an independent SQL reference implementation."""

import pytest

from pricelake.queries import (
    analytics,
    analytics_sql,
    ingest,
    ingest_sql,
    loads,
    loads_sql,
    models,
    models_sql,
    monitoring,
    monitoring_sql,
    streams,
    streams_sql,
)
from pricelake.sources.inputs import SCHEMAS
from tests.random_tables import write_random_tables
from tests.sql_comparison import assert_matches_sql

SQL_BY_QUERY = {
    ingest.fetch_history: ingest_sql.HISTORY_RESPONSES,
    ingest.fetch_today: ingest_sql.TODAY_RESPONSES,
    ingest.explode_history: ingest_sql.HISTORY_ITEMS,
    ingest.flatten_fuel: ingest_sql.FLAT_QUOTES,
    ingest.bronze_rejects: ingest_sql.REJECTED_ITEMS,
    ingest.silver_rejects: ingest_sql.REJECTED_QUOTES,
    loads.daily_etl_run: loads_sql.STATES_AFTER_DAILY_RUN,
    loads.second_daily_run: loads_sql.SECOND_RUN_COUNTS,
    loads.extract_to_bronze: loads_sql.MERGED_BRONZE,
    loads.transform_to_silver: loads_sql.MERGED_SILVER,
    loads.aggregate_to_gold: analytics_sql.STATE_STATISTICS,
    loads.publish_run_metrics: loads_sql.NATIONAL_METRICS,
    loads.quality_metrics: loads_sql.SIZE_METRICS,
    loads.first_load: loads_sql.SILVER_FROM_ARCHIVE,
    loads.daily_runs_replay: loads_sql.DAILY_RUN_METRICS,
    loads.upsert_state_analytics: loads_sql.UPSERTED_STATES,
    loads.replace_trends: loads_sql.REPLACED_TRENDS,
    loads.rebuild_from_bronze: loads_sql.STATES_FROM_BRONZE,
    loads.scan_recent_priced: loads_sql.RECENT_PRICED,
    analytics.state_analytics: analytics_sql.STATE_STATISTICS,
    analytics.latest_snapshot: analytics_sql.LATEST_STATE_STATISTICS,
    analytics.national_summary: analytics_sql.NATIONAL_SUMMARY,
    analytics.national_daily_history: analytics_sql.NATIONAL_HISTORY,
    analytics.state_price_extremes: analytics_sql.STATE_EXTREMES,
    analytics.city_state_premium: analytics_sql.CITY_PREMIUMS,
    analytics.price_trends: analytics_sql.PRICE_TRENDS,
    analytics.trend_line_forecast: analytics_sql.TREND_LINES,
    analytics.top_price_movers: analytics_sql.TOP_MOVERS,
    analytics.current_prices: analytics_sql.CURRENT_PRICES,
    analytics.price_series: analytics_sql.PETROL_SERIES,
    analytics.daily_price_calendar: analytics_sql.PRICE_CALENDAR,
    analytics.moving_price_stats: analytics_sql.MOVING_STATISTICS,
    analytics.fuel_price_stats: analytics_sql.FUEL_STATISTICS,
    analytics.dataset_profile: analytics_sql.PROFILE,
    analytics.describe_prices: analytics_sql.AMOUNT_SUMMARIES,
    analytics.price_distribution: analytics_sql.BOX_PLOT,
    analytics.price_outliers: analytics_sql.OUTLIERS,
    analytics.bronze_preview: analytics_sql.LATEST_DOCUMENTS,
    analytics.silver_preview: analytics_sql.LATEST_PRICES,
    analytics.gold_preview: analytics_sql.FIRST_STATE_STATISTICS,
    analytics.training_extract: analytics_sql.NUMBERED_PRICES,
    analytics.gold_extract: analytics_sql.NUMBERED_STATE_STATISTICS,
    analytics.layer_showcase: analytics_sql.LAYER_COUNTS,
    monitoring.price_revisions: monitoring_sql.REVISED_PRICES,
    monitoring.layer_reconciliation: monitoring_sql.LAYER_DIFFERENCES,
    monitoring.reported_change_audit: monitoring_sql.MISREPORTED_CHANGES,
    monitoring.series_gaps: monitoring_sql.SERIES_GAPS,
    monitoring.price_spikes: monitoring_sql.PRICE_SPIKES,
    monitoring.city_identity_changes: monitoring_sql.CITY_IDENTITIES,
    monitoring.tracked_city_freshness: monitoring_sql.CITY_FRESHNESS,
    monitoring.payload_schema_drift: monitoring_sql.DOCUMENT_MEMBERS,
    monitoring.stage_run_summary: monitoring_sql.STAGE_SUMMARY,
    monitoring.unfinished_runs: monitoring_sql.UNFINISHED_RUNS,
    models.label_encode: models_sql.LABEL_CODES,
    models.feature_matrix: models_sql.FEATURE_MATRIX,
    models.encode_new_prices: models_sql.ENCODED_QUOTES,
    models.future_grid: models_sql.FUTURE_GRID,
    streams.stream_bronze_ingest: streams_sql.INGESTED_BRONZE,
    streams.stream_incremental_refresh: streams_sql.REFRESHED_SILVER,
    streams.stream_state_analytics: analytics_sql.STATE_STATISTICS,
    streams.stream_current_prices: streams_sql.PRICE_BOARD,
    streams.stream_fetch_health: streams_sql.HOURLY_HEALTH,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def empty_tables(spark, data_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        sample_df = spark.read.parquet(str(data_root / "sf0.001" / f"{table}.parquet"))
        sample_df.limit(0).write.parquet(str(data_dir / f"{table}.parquet"))
    return data_dir


@pytest.fixture(scope="module")
def random_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("random")
    write_random_tables(data_dir, seed=1)
    return data_dir


@parametrize_queries
def test_matches_sql_on_random_tables(spark, random_tables, query):
    assert_matches_sql(
        query(spark, str(random_tables)), SQL_BY_QUERY[query], random_tables
    )


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, data_root, query):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(query(spark, str(data_dir)), SQL_BY_QUERY[query], data_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_tables, query):
    assert_matches_sql(
        query(spark, str(empty_tables)), SQL_BY_QUERY[query], empty_tables
    )
