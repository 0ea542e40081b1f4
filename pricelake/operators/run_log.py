"""Audit log queries: stage statistics and unfinished runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")
SUCCESS = "success"
FAILED = "failed"
MAX_ATTEMPTS = 3


def _deduplicate_attempts(run_log: DataFrame) -> DataFrame:
    """Deduplicate attempts that differ only by `id`, keeping the highest `id`."""
    return run_log.groupBy(*run_log.drop("id").columns).agg(F.max("id").alias("id"))


def stage_summary(run_log: DataFrame) -> DataFrame:
    """Summarize attempts, outcomes, records and duration per day and layer, across workflows."""
    succeeded = F.col("status") == SUCCESS
    failed = F.col("status") == FAILED
    duration_micros = F.timestamp_diff("microsecond", "start_time", "end_time")
    valid_duration_micros = F.when(duration_micros >= 0, duration_micros)
    records_processed = F.when(succeeded, F.col("records_processed"))
    return (
        _deduplicate_attempts(run_log)
        .groupBy(F.col("start_time").cast("date").alias("run_date"), "layer")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(succeeded).alias("successes"),
            F.count_if(failed).alias("failures"),
            F.coalesce(F.sum(records_processed), F.lit(0)).alias("records_processed"),
            (F.avg(valid_duration_micros) / 1e6).alias("avg_seconds"),
            (F.max(valid_duration_micros) / 1e6).alias("max_seconds"),
        )
    )


def find_unfinished_runs(
    run_log: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each unfinished run's first incomplete stage, its failure count and last error."""

    def get_pending_stage(layer: str) -> Column:
        in_layer = F.col("layer") == layer
        failed = in_layer & (F.col("status") == FAILED)
        stage = F.struct(
            F.lit(layer).alias("resume_layer"),
            F.count_if(failed).cast("int").alias("failed_attempts"),
            (F.count_if(failed) >= max_attempts).alias("retries_exhausted"),
            F.max_by("error_message", F.when(failed, F.col("id"))).alias("last_error"),
        )
        return F.when(F.count_if(in_layer & (F.col("status") == SUCCESS)) == 0, stage)

    run_key = ["dag_id", "run_id"]
    return (
        _deduplicate_attempts(run_log.dropna(subset=run_key))
        .groupBy(*run_key)
        .agg(F.coalesce(*map(get_pending_stage, LAYERS)).alias("open_stage"))
        .filter(F.isnotnull("open_stage"))
        .select(*run_key, "open_stage.*")
    )
