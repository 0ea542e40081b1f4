"""Test that task sizes stay bounded as data grows and that small batches shuffle few existing rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators import items, merge, series, spreading
from pricelake.plans import stages
from pricelake.plans.runs import Run
from pricelake.sources.inputs import Inputs
from pricelake.storage import tables
from pricelake.streaming import monitors
from tests.builders import (
    day,
    make_item,
    minute,
    make_price,
    make_prices_df,
    make_response,
    responses,
    values,
)

ROWS_PER_TASK = 100


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def shuffled(monkeypatch):
    """Record how many existing rows each `tables.sift` call selects for a shuffle."""
    row_counts = []

    def sift_spy(*args):
        candidate_df, unmatched_df = merge.sift(*args)
        row_counts.append(candidate_df.count())
        return candidate_df, unmatched_df

    monkeypatch.setattr(tables, "sift", sift_spy)
    return row_counts


def make_price_grid(spark, num_cities, num_days):
    return make_prices_df(
        spark,
        [
            make_price(str(city), offset, 1)
            for city in range(num_cities)
            for offset in range(num_days)
        ],
    )


def get_file_row_counts(table):
    files = Path(table.folder.path.removeprefix("file:")).rglob("*.parquet")
    return [pq.read_metadata(path).num_rows for path in files]


def get_max_partition_rows(df):
    return max(
        row_count for _, row_count in values(df.groupBy(F.spark_partition_id()).count())
    )


def test_repeated_upserts_shuffle_only_affected_rows(spark, lake, shuffled):
    lake.silver.upsert(make_price_grid(spark, 100, 3))
    for city in "12":
        lake.silver.upsert(
            make_prices_df(spark, [make_price(city, offset, 2) for offset in range(3)])
        )
    assert values(lake.silver.read().groupBy("retail_price").count()) == [
        (1, 294),
        (2, 6),
    ]
    assert max(shuffled) == 6


def test_mask_hash_collisions_do_not_affect_other_cities(spark, lake, monkeypatch):
    monkeypatch.setattr(merge, "MASK_SLOTS", 1)
    lake.silver.upsert(make_price_grid(spark, 3, 1))
    lake.silver.upsert(make_prices_df(spark, [make_price("1", 0, 2)]))
    assert values(lake.silver.read(), "city_id", "retail_price") == [
        ("0", 1),
        ("1", 2),
        ("2", 1),
    ]
    assert lake.silver.last_written().count() == 1


def test_change_detection_reads_only_new_files(spark, lake):
    lake.silver.upsert(make_price_grid(spark, 20, 2))
    stages.refresh_state_analytics(lake, Run(), minute(0))
    for amount in (2, 3):
        lake.silver.upsert(make_prices_df(spark, [make_price("7", 1, amount)]))
    changes = lake.silver.changes_for(lake.state_analytics, "next")
    assert values(changes.written, "city_id", "retail_price") == [("7", 3)]
    assert changes.rows.count() == 20


def test_response_batch_does_not_shuffle_unaffected_external_rows(
    spark, lake, tmp_path, shuffled
):
    make_price_grid(spark, 100, 2).write.parquet(str(tmp_path / "export"))
    lake.silver.create(adopt=str(tmp_path / "export"))
    batch_df = responses(
        spark,
        [make_response(1, make_item(0, petrol=5), make_item(1, petrol=5), city="7")],
    )
    stages.load_silver_from_responses(lake, Run(), batch_df)
    assert values(lake.silver.read().groupBy("retail_price").count()) == [
        (1, 198),
        (5, 2),
    ]
    assert max(shuffled) == 2


def test_merge_by_day_shuffles_and_sorts_once(spark, capsys):
    df = merge.conform_to_spec(make_price_grid(spark, 5, 2), schemas.SILVER, minute(0))
    merged_df = merge.merge(df, df, schemas.SILVER, {day(0): 10**6, day(1): 10**6})
    merged_df.sortWithinPartitions(schemas.SILVER.storage_order).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)


def test_price_board_repartitions_large_response_file(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(items, "RESPONSES_PER_TASK", 5)
    original_parse = monitors.parse_delivered_quotes
    row_counts = []

    def parse_spy(batch_df):
        row_counts.append(get_max_partition_rows(batch_df))
        return original_parse(batch_df)

    monkeypatch.setattr(monitors, "parse_delivered_quotes", parse_spy)
    inputs = Inputs(spark, str(tmp_path / "inbox"))
    response_rows = [
        make_response(n, make_item(0, petrol=n), city=str(n)) for n in range(60)
    ]
    responses(spark, response_rows).coalesce(1).write.parquet(
        inputs.path("history_responses")
    )
    monitors.track_current_prices(
        inputs.stream("history_responses"), lake
    ).awaitTermination()
    assert values(lake.price_board.read(), "current_price") == [(n,) for n in range(60)]
    assert max(row_counts) <= 15


def test_bronze_load_limits_rows_per_task(spark, lake, small_tasks):
    response_rows = [
        make_response(n, make_item(0, petrol=1), city=str(n)) for n in range(600)
    ]
    stages.load_bronze(lake, Run(), responses(spark, response_rows))
    row_counts = get_file_row_counts(lake.bronze)
    assert sum(row_counts) == 600 and max(row_counts) <= 1.5 * ROWS_PER_TASK


def test_large_partition_rewrite_limits_rows_per_task(
    spark, lake, tmp_path, small_tasks
):
    make_price_grid(spark, 1500, 1).write.parquet(str(tmp_path / "export"))
    lake.silver.create(adopt=str(tmp_path / "export"))
    lake.silver.rewrite()
    row_counts = get_file_row_counts(lake.silver)
    assert sum(row_counts) == 1500 and max(row_counts) <= 1.5 * ROWS_PER_TASK


def test_quote_merge_limits_rows_per_task(spark, lake, small_tasks):
    response_rows = [
        make_response(n, make_item(0, petrol=1, lpg=2), city=str(n)) for n in range(300)
    ]
    stages.load_bronze(lake, Run(), responses(spark, response_rows))
    stages.load_silver(lake, Run())
    row_counts = get_file_row_counts(lake.silver)
    assert sum(row_counts) == 600 and max(row_counts) <= 1.5 * ROWS_PER_TASK


def test_trends_skip_patches_before_lookback_window(spark, lake, shuffled):
    lake.silver.upsert(
        make_prices_df(
            spark, [make_price("a", offset, 1) for offset in (0, 10, 37, 38, 39, 40)]
        )
    )
    lake.silver.upsert(make_prices_df(spark, [make_price("a", 0, 2)]))
    shuffled.clear()
    stages.refresh_trends(lake, minute(0))
    assert values(lake.price_trends.read(), "trend_start_date", "days_count") == [
        (day(10), 5)
    ]
    assert shuffled == []


def test_state_statistics_shuffle_only_corrected_prices(spark, lake, shuffled):
    lake.silver.upsert(make_price_grid(spark, 100, 1))
    lake.silver.upsert(make_prices_df(spark, [make_price("7", 0, 101)]))
    stages.refresh_state_analytics(lake, Run(), minute(0))
    assert values(lake.state_analytics.read(), "avg_price", "city_count") == [(2, 100)]
    assert max(shuffled) == 1


def test_moving_statistics_limit_rows_per_task(spark, small_tasks):
    moving_stats_df = series.moving_statistics(
        make_price_grid(spark, 1000, 2).withColumn("id", F.lit(0))
    )
    assert get_max_partition_rows(moving_stats_df) <= 1.5 * ROWS_PER_TASK


def test_initial_write_splits_only_large_partitions(spark, lake, small_tasks):
    small_partitions_df = make_prices_df(
        spark, [make_price("a", offset, 1) for offset in range(1, 6)]
    )
    lake.silver.upsert(make_price_grid(spark, 700, 1).union(small_partitions_df))
    row_counts = get_file_row_counts(lake.silver)
    assert (sum(row_counts), row_counts.count(1)) == (705, 5) and max(
        row_counts
    ) <= 1.5 * ROWS_PER_TASK
