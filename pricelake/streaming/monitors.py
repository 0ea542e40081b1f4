"""Streaming monitors for the price service: latest prices and fetch health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators.items import (
    filter_valid,
    deduplicate_deliveries,
    repartition_responses,
    with_outcome,
)
from pricelake.operators.quotes import parse_delivered_quotes
from pricelake.operators.trends import current_prices
from pricelake.plans.runs import Run
from pricelake.schemas import PRICE_KEY, SERIES_KEY
from pricelake.storage.lake import Lake
from pricelake.storage.scratch import cached, materialize
from pricelake.streaming.sink import start_stream, scale_shuffle_partitions


def board_changes(board: DataFrame, updated_quotes_df: DataFrame) -> DataFrame:
    """Compute price board updates from the effective daily prices in `updated_quotes_df`.

    A row is flagged `withdrawn` if the board's price was retracted and no later price arrived.
    The caller must resolve these rows from the price history.
    """
    board_dates_df = board.select(*SERIES_KEY, F.col("price_date").alias("shown_date"))
    quote_date = F.col("applicable_on")
    has_price = F.isnotnull("retail_price")
    return (
        updated_quotes_df.join(board_dates_df, list(SERIES_KEY), "left")
        .filter(F.isnull("shown_date") | (quote_date >= F.col("shown_date")))
        .filter(
            F.isnull("shown_date") | (quote_date == F.col("shown_date")) | has_price
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.max_by("retail_price", F.when(has_price, quote_date)).alias(
                "current_price"
            ),
            F.max(F.when(has_price, quote_date)).alias("price_date"),
            F.bool_and(F.isnotnull("shown_date") & ~has_price).alias("withdrawn"),
        )
    )


def _refresh_price_board(lake: Lake) -> None:
    changes_df = materialize(
        board_changes(lake.price_board.read(), lake.board_quotes.last_written())
    )
    updates_df = changes_df.filter("NOT withdrawn").drop("withdrawn")
    withdrawn_df = changes_df.filter("withdrawn")
    if not withdrawn_df.isEmpty():
        history_df = lake.board_quotes.read().join(
            withdrawn_df, list(SERIES_KEY), "left_semi"
        )
        updates_df = updates_df.unionByName(current_prices(history_df))
    lake.price_board.upsert(updates_df)


def track_current_prices(
    responses: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Update `price_board` with the latest price per city and fuel from a stream of responses.

    A withdrawn price falls back to an earlier day's price, however old, so each day's effective
    price is stored in a separate narrow table. That history is searched only after a withdrawal.
    """

    def write_batch(lake: Lake, _: Run, batch_df: DataFrame) -> None:
        scale_shuffle_partitions(batch_df)
        quotes_df = filter_valid(
            parse_delivered_quotes(repartition_responses(batch_df))
        )
        with cached(
            deduplicate_deliveries(quotes_df, PRICE_KEY, [], ["retail_price"])
        ) as deduped_df:
            lake.board_quotes.upsert(deduped_df)
        _refresh_price_board(lake)

    return start_stream(responses, lake, "price_board", write_batch, every)


def hourly_health(responses: DataFrame) -> DataFrame:
    """Count distinct responses per clock hour by outcome. Supports batch and streaming input.

    Responses are classified before deduplication to keep bodies out of the shuffle and state store.
    """
    outcome = F.when(F.isnull("http_status"), "timeout").otherwise(F.col("outcome"))
    classified_df = with_outcome(responses).select(
        "response_id", "fetched_at", outcome.alias("outcome")
    )
    metric_outcomes = {
        "good_responses": "ok",
        "timeouts": "timeout",
        "http_errors": "http_error",
        "bad_bodies": "bad_body",
    }
    return (
        classified_df.dropDuplicates(["response_id"])
        .groupBy(F.window("fetched_at", "1 hour"))
        .agg(
            F.count("*").alias("responses"),
            *[
                F.count_if(F.col("outcome") == value).alias(name)
                for name, value in metric_outcomes.items()
            ],
        )
        .select(
            F.col("window.start").alias("hour_start"), "responses", *metric_outcomes
        )
    )


def track_fetch_health(
    responses: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Update `fetch_health`. All response IDs stay in state, as duplicates can arrive any time."""

    def write_batch(lake: Lake, _: Run, updates_df: DataFrame) -> None:
        lake.fetch_health.upsert(updates_df)

    return start_stream(
        hourly_health(responses), lake, "fetch_health", write_batch, every
    )
