"""Pipeline stages. Each runs independently, reads only persisted tables and is idempotent."""

import logging
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.clock import timestamp_ntz_literal, utc_now
from pricelake.operators.items import (
    filter_valid,
    get_latest_documents,
    deduplicate_documents,
    parse_items,
    rejected,
    estimate_parse_tasks,
    repartition_documents,
    repartition_responses,
)
from pricelake.operators.merge import get_latest_rows
from pricelake.operators.metrics import national_metrics, size_metrics
from pricelake.operators.previews import layer_counts
from pricelake.operators.quotes import (
    get_latest_quotes,
    parse_delivered_quotes,
    parse_quotes,
)
from pricelake.operators.regions import national_statistics, state_statistics
from pricelake.operators.selection import (
    LOOKBACK_DAYS,
    date_literal,
    filter_latest_date,
)
from pricelake.operators.spreading import estimate_task_count
from pricelake.operators.trends import MIN_POINTS, price_trends
from pricelake.plans.runs import Attempt, Run, audited
from pricelake.session import run_in_parallel
from pricelake.sources.service import (
    PriceService,
    city_list,
    history_requests,
    filter_tracked_responses,
)
from pricelake.storage.lake import Lake
from pricelake.storage.scratch import cached, materialize
from pricelake.storage.tables import KeyedTable, LogTable

DATA_SOURCE = "price_service"

log = logging.getLogger(__name__)


class InvalidDocumentsError(ValueError):
    """Raised when a strict load finds quotes that fail validation for the silver layer."""


class ParsedResponses(NamedTuple):
    """Parsed response `items`, split into `tasks` partitions."""

    items: DataFrame
    tasks: int


def parse_responses(responses: DataFrame, tasks: int) -> ParsedResponses:
    """Lazily repartition and parse responses. The parsed items can be shared between stages."""
    return ParsedResponses(
        parse_items(repartition_responses(responses, tasks)).drop("raw_data"), tasks
    )


def _ensure_parsed(responses: DataFrame | ParsedResponses) -> ParsedResponses:
    if isinstance(responses, ParsedResponses):
        return responses
    return parse_responses(responses, estimate_parse_tasks(responses))


def quarantine(table: LogTable, run: Run, parsed_df: DataFrame) -> None:
    """Append the rejected items or quotes in `parsed_df` to `table`, once per run."""
    table.append(rejected(parsed_df).withColumn("run_id", F.lit(run.run_id)), run.entry)


def _record_row_counts(parsed_df: DataFrame, attempt: Attempt) -> dict[date, int]:
    """Record accepted and rejected row counts on `attempt`, and return accepted counts per day."""
    accepted_day = F.when(F.isnull("reason"), F.col("applicable_on"))
    counts_by_day = dict(parsed_df.groupBy(accepted_day).count().collect())
    attempt.rejected = counts_by_day.pop(None, 0)
    attempt.processed = sum(counts_by_day.values())
    return counts_by_day


def _upsert_deduplicated(
    table: KeyedTable,
    rejects_table: LogTable,
    run: Run,
    deduplicated_df: DataFrame,
    attempt: Attempt,
) -> None:
    """Record counts of all versions on `attempt`, quarantine rejects and upsert the valid rows."""
    df = materialize(deduplicated_df)
    accepted_day = F.when(F.isnull("reason"), F.col("applicable_on"))
    counts = df.groupBy(accepted_day).agg(F.count("*"), F.sum("versions")).collect()
    attempt.rejected = sum(version_count for day, _, version_count in counts if not day)
    attempt.processed = sum(version_count for day, _, version_count in counts if day)
    if attempt.rejected:
        quarantine(rejects_table, run, rejected(df).select("reject.*"))
    counts_by_day = {day: row_count for day, row_count, _ in counts if day}
    table.upsert(filter_valid(df), attempt.started_at, days=counts_by_day)


def _upsert_bronze(
    lake: Lake, run: Run, responses: DataFrame | ParsedResponses, attempt: Attempt
) -> None:
    items, tasks = _ensure_parsed(responses)
    _upsert_deduplicated(
        lake.bronze, lake.item_rejects, run, get_latest_documents(items, tasks), attempt
    )


def load_bronze(
    lake: Lake, run: Run, responses: DataFrame | ParsedResponses
) -> Attempt:
    """Upsert the valid items in `responses` into bronze and quarantine the rest."""
    with audited(lake, run, "bronze") as attempt:
        _upsert_bronze(lake, run, responses, attempt)
    return attempt


def fetch_to_bronze(
    lake: Lake,
    run: Run,
    service: PriceService,
    cities: DataFrame | None = None,
    default_cities: DataFrame | None = None,
) -> Attempt:
    """Fetch the cities' price histories and load them into bronze within one audited stage.

    If `cities` is None or empty, falls back to `default_cities`, then to six major cities.
    Responses, including failed ones, are persisted in the lake, so a retry does not refetch them.
    """
    with audited(lake, run, "bronze") as attempt:
        if not lake.responses.has(run.entry):
            if cities is None or cities.isEmpty():
                cities = (
                    city_list(lake.spark) if default_cities is None else default_cities
                )
            responses = service.responses(history_requests(cities))
            lake.responses.append(
                filter_tracked_responses(responses, cities), run.entry
            )
        _upsert_bronze(lake, run, lake.responses.read(run.entry), attempt)
    return attempt


def _count_and_quarantine_quotes(
    lake: Lake, run: Run, quotes: DataFrame, attempt: Attempt
) -> dict[date, int]:
    counts_by_day = _record_row_counts(quotes, attempt)
    if attempt.rejected:
        quarantine(lake.quote_rejects, run, quotes)
    return counts_by_day


def _parse_bronze_quotes(
    lake: Lake, documents: DataFrame, size: int | None = None
) -> DataFrame:
    documents = repartition_documents(documents.drop("first_delivery"), size)
    return parse_quotes(
        documents if lake.bronze.has_unique_keys() else deduplicate_documents(documents)
    )


def _raise_on_rejects(lake: Lake, run: Run, attempt: Attempt) -> None:
    with cached(
        rejected(_parse_bronze_quotes(lake, lake.bronze.read()))
    ) as invalid_quotes:
        _count_and_quarantine_quotes(lake, run, invalid_quotes, attempt)
    if attempt.rejected:
        raise InvalidDocumentsError(
            f"{attempt.rejected} faults, listed in quote_rejects"
        )


def load_silver(
    lake: Lake, run: Run, *, strict: bool = False, rebuild: bool = False
) -> Attempt:
    """Flatten bronze into silver, updating only the price and price change of existing rows.

    The load is incremental: only documents written since the last load are flattened, as the others
    would change nothing. With `strict`, an invalid quote anywhere in bronze fails the stage and
    leaves silver unchanged. With `rebuild`, all of bronze is read and silver is overwritten.

    If the run's previous attempt wrote its upsert but failed to commit, and neither layer has
    changed since, only the commit is retried.
    """
    with audited(lake, run, "silver") as attempt:
        if strict:
            _raise_on_rejects(lake, run, attempt)
        target = None if rebuild else lake.silver
        _, documents, watermark, sources, size = lake.bronze.changes_for(
            target, run.entry
        )
        if not rebuild and (counts := lake.silver.commit_prepared(sources)):
            attempt.processed, attempt.rejected = (
                counts["processed"],
                counts["rejected"],
            )
            return attempt
        if watermark:
            documents = documents.filter(
                F.col("ingestion_timestamp") >= timestamp_ntz_literal(watermark)
            )
        with cached(_parse_bronze_quotes(lake, documents, size)) as quotes:
            counts_by_day = _count_and_quarantine_quotes(lake, run, quotes, attempt)
            if rebuild:
                lake.silver.replace(
                    filter_valid(quotes), attempt.started_at, sources=sources
                )
            else:
                counts = {"processed": attempt.processed, "rejected": attempt.rejected}
                lake.silver.upsert(
                    filter_valid(quotes),
                    attempt.started_at,
                    days=counts_by_day,
                    sources=sources,
                    counts=counts,
                )
    return attempt


def load_silver_from_responses(
    lake: Lake, run: Run, responses: DataFrame | ParsedResponses
) -> Attempt:
    """Upsert quotes from every delivered item, including items that bronze does not retain.

    A fuel missing from a later item is still loaded, whether or not both items arrive in the same
    batch. This makes silver independent of a stream's micro-batch boundaries.
    """
    with audited(lake, run, "silver") as attempt:
        items, tasks = _ensure_parsed(responses)
        quotes = get_latest_quotes(parse_delivered_quotes(items), tasks)
        _upsert_deduplicated(lake.silver, lake.quote_rejects, run, quotes, attempt)
    return attempt


def compute_state_analytics(lake: Lake, prices: DataFrame) -> DataFrame:
    """Compute state statistics for some or all silver `prices` in one pass of bounded-size tasks."""
    version, tasks = lake.silver.version(), None
    if version.repeated_keys:
        partition_dates = list(map(date.fromisoformat, version.folders))
        tasks = estimate_task_count(
            lake.spark, lake.silver.rows_in_files(partition_dates, version)
        )
    states = state_statistics(
        prices, unique_keys=not version.repeated_keys, tasks=tasks
    )
    # Materialize because an upsert into a non-empty table reads its input twice.
    return materialize(states) if lake.state_analytics.version().folders else states


def refresh_state_analytics(
    lake: Lake, run: Run, written_at: datetime, *, rebuild: bool = False
) -> None:
    """Upsert statistics for the groups with silver rows written since the last refresh.

    Published rows are never deleted: a group with no remaining prices keeps its previous values.
    """
    table = lake.state_analytics
    target = None if rebuild else table
    prices, changed_df, watermark, sources, _ = lake.silver.changes_for(
        target, run.entry
    )
    if watermark:
        group_key = ["state_id", "applicable_on", "fuel_type"]
        changed_df = changed_df.filter(
            F.col("processed_timestamp") >= timestamp_ntz_literal(watermark)
        )
        prices = prices.join(
            materialize(changed_df.select(group_key).distinct()), group_key, "left_semi"
        )
    write = table.replace if rebuild else table.upsert
    write(compute_state_analytics(lake, prices), written_at, sources=sources)


def refresh_trends(lake: Lake, written_at: datetime, as_of: date | None = None) -> None:
    """Overwrite the trend snapshot, removing series that no longer qualify."""
    version = lake.silver.version()
    as_of = as_of or version.last_day
    partition_dates = map(date.fromisoformat, version.folders)
    recent_dates = [
        day for day in partition_dates if (as_of - day).days <= LOOKBACK_DAYS
    ]
    # Each file holds one day of many series, so map-side aggregation would not reduce the shuffle.
    tasks = estimate_task_count(
        lake.spark, lake.silver.rows_in_files(recent_dates, version)
    )
    prices = lake.silver.read_unresolved(recent_dates, version).repartition(
        tasks, "city_id"
    )
    has_patches = any(version.patches.get(str(day)) for day in recent_dates)
    if has_patches:
        # Deduplication also sorts by series, so the trend aggregation needs no hash tables.
        prices = get_latest_rows(prices, lake.silver.spec)
    trends = price_trends(prices, as_of, LOOKBACK_DAYS, MIN_POINTS, has_patches)
    lake.price_trends.replace(trends, written_at)


def load_gold(lake: Lake, run: Run, *, rebuild: bool = False) -> Attempt:
    """Refresh state statistics and trends. The audit row counts the rows written to both."""
    with audited(lake, run, "gold") as attempt:
        run_in_parallel(
            lake.spark,
            lambda: refresh_state_analytics(
                lake, run, attempt.started_at, rebuild=rebuild
            ),
            lambda: refresh_trends(lake, attempt.started_at, run.run_date),
        )
        states, trends = (
            table.last_written().select("computed_timestamp")
            for table in (lake.state_analytics, lake.price_trends)
        )
        is_new = F.col("computed_timestamp") == timestamp_ntz_literal(
            attempt.started_at
        )
        attempt.processed = states.union(trends).filter(is_new).count()
    return attempt


def _append_metrics(lake: Lake, run: Run, kind: str, metrics: DataFrame) -> None:
    tags = {"pipeline": run.workflow, "data_source": DATA_SOURCE, "run_id": run.run_id}
    metadata_columns = {
        "run_name": F.lit(f"{kind}_{run.run_id}"),
        "run_date": date_literal(run.run_date),
        "tags": F.create_map(*[F.lit(text) for tag in tags.items() for text in tag]),
        "logged_at": timestamp_ntz_literal(utc_now()),
    }
    lake.metrics.append(metrics.withColumns(metadata_columns), f"{run.entry}/{kind}")


def publish_metrics(lake: Lake, run: Run) -> bool:
    """Append the latest national statistics from gold to the metrics table, once per run.

    The data is already loaded at this point, so on failure this logs the error and returns False
    instead of raising.
    """
    try:
        latest_states = filter_latest_date(lake.state_analytics.read(), "report_date")
        _append_metrics(
            lake, run, "national", national_metrics(national_statistics(latest_states))
        )
    except Exception:
        log.exception("could not publish the metrics of run %s", run.run_id)
        return False
    return True


def publish_size_metrics(lake: Lake, run: Run) -> None:
    """Append the size of each layer to the metrics table, once per run."""
    counts = layer_counts(
        lake.bronze.read(), lake.silver.read(), lake.state_analytics.read()
    )
    _append_metrics(lake, run, "sizes", size_metrics(counts))
