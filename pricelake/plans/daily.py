"""End-to-end pipelines: daily run, initial load, day-by-day backfill and rebuild."""

from collections.abc import Callable
from contextlib import suppress
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.clock import timestamp_ntz_literal
from pricelake.operators.run_log import MAX_ATTEMPTS
from pricelake.operators.selection import count_rows_by_date
from pricelake.plans.runs import Run, run_pending_stages
from pricelake.plans.stages import (
    fetch_to_bronze,
    load_bronze,
    load_gold,
    load_silver,
    publish_metrics,
)
from pricelake.sources.inputs import Inputs
from pricelake.sources.service import PriceService, city_list, filter_tracked_responses
from pricelake.storage.lake import Lake
from pricelake.storage.tables import KeyedTable, Version

BOOTSTRAP_TABLES = ("bronze_prices", "silver_prices", "etl_run_log")


def bootstrap_tables(lake: Lake, inputs: Inputs, *table_names: str) -> Lake:
    """Initialize the lake's tables from the named input tables, leaving existing ones unchanged.

    Bronze and silver are read in place rather than copied, and only changes are written.
    """
    if "bronze_prices" in table_names:
        lake.bronze.create(adopt=inputs.path("bronze_prices"))
    if "silver_prices" in table_names:
        lake.silver.create(adopt=inputs.path("silver_prices"))
    if "etl_run_log" in table_names:
        lake.run_log.append(inputs.run_log, "adopted")
    return lake


def load_delivery(
    lake: Lake,
    run: Run,
    responses: DataFrame,
    *,
    strict: bool = False,
    max_attempts: int = MAX_ATTEMPTS,
) -> None:
    """Load responses through bronze, silver and gold, then publish the national metrics.

    A failed stage aborts the run. Calling again with the same run resumes from that stage, up to
    `max_attempts` attempts in total.
    """
    _run_stages(
        lake, run, partial(load_bronze, lake, run, responses), strict, max_attempts
    )


def _run_stages(
    lake: Lake,
    run: Run,
    bronze_stage: Callable[[], object],
    strict: bool,
    max_attempts: int,
) -> None:
    stages = {
        "bronze": bronze_stage,
        "silver": lambda: load_silver(lake, run, strict=strict),
        "gold": lambda: load_gold(lake, run),
    }
    run_pending_stages(lake, run, stages, max_attempts)
    publish_metrics(lake, run)


def extract_tracked(
    lake: Lake, run: Run, inputs: Inputs, service: PriceService | None
) -> None:
    """Load bronze for the tracked cities from `service`, or from saved responses if it is None."""
    cities = (
        inputs.tracked_cities if inputs.has("tracked_cities") else city_list(lake.spark)
    )
    if service is None:
        load_bronze(
            lake, run, filter_tracked_responses(inputs.history_responses, cities)
        )
    else:
        fetch_to_bronze(lake, run, service, cities)


def run_daily(
    spark: SparkSession,
    input_folder: str,
    lake_root: str,
    run_id: str,
    run_date: date | None = None,
    *,
    service: PriceService | None = None,
    strict: bool = False,
) -> Lake:
    """Run the daily load of the tracked cities' price histories into the lake at `lake_root`.

    Responses are read from `input_folder` unless a `service` is given. Fetched responses are
    persisted in the lake, so a restart does not refetch them. A new lake is bootstrapped from the
    folder's bronze and silver tables, if present.
    """
    inputs = Inputs(spark, input_folder)
    lake = Lake(spark, lake_root)
    run = Run(run_id, run_date)
    bootstrap_tables(
        lake, inputs, *filter(inputs.has, ["bronze_prices", "silver_prices"])
    )
    bronze_stage = partial(extract_tracked, lake, run, inputs, service)
    _run_stages(lake, run, bronze_stage, strict, MAX_ATTEMPTS)
    return lake


def load_archive(lake: Lake, run: Run, responses: DataFrame) -> None:
    """Create the lake's tables and load all saved responses, regardless of what was requested."""
    lake.create()
    load_delivery(lake, run, responses)


def replay_days(
    lake: Lake, responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> None:
    """Backfill with one run per fetch date, oldest first, skipping completed runs."""
    for day in count_rows_by_date(responses, "fetched_at"):
        start, end = (
            timestamp_ntz_literal(datetime.combine(day, bound))
            for bound in (time.min, time.max)
        )
        delivery = responses.filter(F.col("fetched_at").between(start, end))
        load_delivery(
            lake, Run(f"daily-{day}", day), delivery, max_attempts=max_attempts
        )


def rebuild_layers(lake: Lake, run: Run) -> None:
    """Fully rebuild silver and gold from bronze, without fetching new data."""
    stages = {
        "silver": lambda: load_silver(lake, run, rebuild=True),
        "gold": lambda: load_gold(lake, run, rebuild=True),
    }
    run_pending_stages(lake, run, stages)


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a crash when testing recovery."""


class _FailBeforeCommit(KeyedTable):
    def commit(self, version: Version) -> None:
        raise InjectedFailure(
            f"restart drill: {self.spec.name} was written but not committed"
        )


def simulate_restart(lake: Lake, run: Run, responses: DataFrame) -> None:
    """Load a delivery with a worst-case injected failure to verify recovery on the real storage.

    The first silver attempt writes all its files and fails before the commit. The run is then
    resumed and produces the same layers as an uninterrupted run.
    """
    failing_lake = Lake(lake.spark, lake.root)
    failing_lake.silver = _FailBeforeCommit(
        lake.spark, lake.silver.folder.path, lake.silver.spec
    )
    with suppress(InjectedFailure):
        load_delivery(failing_lake, run, responses)
    load_delivery(lake, run, responses)
