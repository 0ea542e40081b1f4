"""Test that streams produce the same tables regardless of batching, ordering, redelivery or restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.plans.daily import bootstrap_tables
from pricelake.queries import analytics_sql, streams_sql
from pricelake.sources.inputs import Inputs
from pricelake.storage.tables import KeyedTable
from pricelake.streaming import layers, monitors
from tests.builders import day, make_item, make_response, responses, values
from tests.sql_comparison import assert_matches_sql


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.001"


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Append rows to the source directory as one file and run a stream until it has caught up."""
    inputs = Inputs(spark, str(tmp_path / "inbox"))

    def deliver(start_stream, table, df=None):
        if df is not None:
            df.coalesce(1).write.parquet(inputs.path(table), mode="append")
        start_stream(inputs.stream(table), lake).awaitTermination()

    return deliver


@pytest.fixture
def deliver_roughly(spark, data_dir, deliver, monkeypatch):
    """Stream a sample table in three hash buckets, injecting one failure right after a table commit."""

    def deliver_with_failure(start_stream, table, fail_after_spec):
        df = Inputs(spark, str(data_dir)).read(table)
        bucket = F.pmod(F.xxhash64(*df.columns), F.lit(3))
        original_commit = KeyedTable.commit

        def commit_then_fail(self, version):
            original_commit(self, version)
            if self.spec is fail_after_spec:
                raise OSError("stopped on purpose")

        deliver(start_stream, table, df.filter(bucket == 0))
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "commit", commit_then_fail)
            deliver(start_stream, table, df.filter(bucket == 1))
        deliver(start_stream, table)
        allows_redelivery = table == "history_responses"
        deliver(
            start_stream,
            table,
            df.filter(bucket.isin([0, 2] if allows_redelivery else [2])),
        )

    return deliver_with_failure


def test_bronze_ingest(lake, data_dir, deliver_roughly):
    deliver_roughly(layers.ingest_bronze, "history_responses", schemas.BRONZE)
    lineage_columns = ["last_delivery.response_id", "last_delivery.item_index"]
    columns = [
        *schemas.PLACE,
        "country_id",
        "applicable_on",
        "raw_data",
        *lineage_columns,
    ]
    assert_matches_sql(
        lake.bronze.read().select(columns), streams_sql.INGESTED_BRONZE, data_dir
    )


def test_layer_refresh(spark, lake, data_dir, deliver_roughly):
    bootstrap_tables(lake, Inputs(spark, str(data_dir)), "silver_prices")
    deliver_roughly(layers.refresh_layers, "history_responses", schemas.SILVER)

    silver_df = lake.silver.read().select(*schemas.PRICE_COLUMNS)
    assert_matches_sql(silver_df, streams_sql.REFRESHED_SILVER, data_dir)
    assert values(lake.run_log.read().groupBy("layer", "status").count()) == [
        ("bronze", "success", 3),
        ("gold", "success", 3),
        ("silver", "failed", 1),
        ("silver", "success", 3),
    ]
    assert lake.metrics.read().filter("metric = 'petrol_national_avg'").count() == 3


def test_state_statistics(lake, data_dir, deliver_roughly):
    deliver_roughly(
        layers.track_state_statistics, "silver_prices", schemas.RUNNING_STATE_ANALYTICS
    )
    state_stats_df = lake.state_analytics.read().select(*schemas.STATE_COLUMNS)
    assert_matches_sql(state_stats_df, analytics_sql.STATE_STATISTICS, data_dir)


def test_price_board(lake, data_dir, deliver_roughly):
    deliver_roughly(
        monitors.track_current_prices, "history_responses", schemas.BOARD_QUOTES
    )
    assert_matches_sql(lake.price_board.read(), streams_sql.PRICE_BOARD, data_dir)


def test_fetch_health(lake, data_dir, deliver_roughly):
    deliver_roughly(
        monitors.track_fetch_health, "history_responses", schemas.FETCH_HEALTH
    )
    assert_matches_sql(lake.fetch_health.read(), streams_sql.HOURLY_HEALTH, data_dir)


def test_price_board_applies_corrections_and_retractions(spark, lake, deliver):
    steps = [
        (
            make_response(
                5,
                make_item(-99, petrol=7),
                make_item(0, petrol=0),
                make_item(1, petrol=11),
            ),
            (day(1), 11),
        ),
        (make_response(1, make_item(1, petrol=99)), (day(1), 11)),
        (make_response(6, make_item(1, petrol=None)), (day(0), 0)),
        (make_response(7, make_item(0, petrol=None)), (day(-99), 7)),
        (make_response(8, make_item(-99, petrol=None)), (None, None)),
    ]
    for response, expected in steps:
        deliver(
            monitors.track_current_prices,
            "history_responses",
            responses(spark, [response]),
        )
        board_df = lake.price_board.read()
        assert values(board_df, "price_date", "current_price") == [expected]


def test_batch_without_retractions_skips_history_scan(
    spark, lake, deliver, monkeypatch
):
    monkeypatch.delattr(monitors, "current_prices")
    first = make_response(
        1, make_item(0, petrol=1, lpg=1, cng=1), make_item(1, petrol=2, lpg=2, cng=2)
    )
    second = make_response(
        2,
        make_item(0, petrol=None),
        make_item(1, lpg=3, cng=None),
        make_item(2, petrol=None, cng=4),
    )
    for response in (first, second):
        deliver(
            monitors.track_current_prices,
            "history_responses",
            responses(spark, [response]),
        )
    board_rows = values(
        lake.price_board.read(), "fuel_type", "price_date", "current_price"
    )
    assert board_rows == [("cng", day(2), 4), ("lpg", day(1), 3), ("petrol", day(1), 2)]
