"""Data quality checks and pipeline run monitoring."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import quality, revisions, run_log
from pricelake.sources.inputs import Inputs


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that the service revised between deliveries."""
    return revisions.price_revisions(Inputs(spark, data_dir).history_responses)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching, differing, bronze-only and silver-only rows per day and fuel type."""
    inputs = Inputs(spark, data_dir)
    return quality.reconcile_layers(inputs.bronze, inputs.silver)


def reported_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose reported daily change differs from the actual day-over-day change."""
    return quality.find_misreported_changes(Inputs(spark, data_dir).silver)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with missing prices for each city and fuel type."""
    return quality.find_series_gaps(Inputs(spark, data_dir).silver)


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-day outliers: prices over three times, or under a third of, both neighbours."""
    return quality.find_price_spikes(Inputs(spark, data_dir).silver)


def city_identity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities whose name or state changed, which affects state aggregates and splits charts."""
    return quality.find_identity_changes(Inputs(spark, data_dir).silver)


def tracked_city_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tracked city as current, stale or never loaded."""
    inputs = Inputs(spark, data_dir)
    return quality.city_freshness(inputs.tracked_cities, inputs.silver)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and value types in raw documents, with first and last seen dates."""
    return quality.profile_json_fields(Inputs(spark, data_dir).bronze)


def stage_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts, failures, record counts and duration per day and layer."""
    return run_log.stage_summary(Inputs(spark, data_dir).run_log)


def unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unfinished runs and the stage each must resume from."""
    return run_log.find_unfinished_runs(Inputs(spark, data_dir).run_log)
