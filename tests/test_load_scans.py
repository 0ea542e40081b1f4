"""Test that loads avoid redundant table scans and repeated parsing of responses."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pricelake.operators import items
from pricelake.operators.trends import price_trends
from pricelake.plans import daily, stages
from pricelake.plans.runs import Run
from pricelake.sources.inputs import Inputs
from pricelake.streaming import layers
from tests.builders import (
    day,
    make_document,
    make_documents_df,
    make_item,
    minute,
    make_price,
    make_prices_df,
    make_response,
    responses,
    values,
)
from tests.test_loads import fail


@pytest.fixture
def silver(spark, lake, tmp_path):
    """Create silver from a six-day export with every city b row duplicated, then upsert two patches."""
    export_path = str(tmp_path / "export")
    make_prices_df(
        spark, [make_price(city, offset, 1) for city in "abb" for offset in range(6)]
    ).write.parquet(export_path)
    lake.silver.create(adopt=export_path)
    lake.silver.upsert(
        make_prices_df(
            spark, [make_price("a", 0, 9), make_price("a", 5, 9), make_price("b", 5, 2)]
        )
    )
    lake.silver.upsert(
        make_prices_df(spark, [make_price("a", 0, None), make_price("a", 5, 3)])
    )
    return lake.silver


@pytest.fixture
def explain_writes(monkeypatch):
    def explain_writes(table):
        original_write = table._write
        monkeypatch.setattr(
            table, "_write", lambda df, n: df.explain() or original_write(df, n)
        )

    return explain_writes


def test_upsert_scans_base_files_and_patches_once(
    spark, silver, explain_writes, capsys
):
    explain_writes(silver)
    silver.upsert(make_prices_df(spark, [make_price("a", 5, 4), make_price("b", 0, 5)]))
    assert capsys.readouterr().out.count("FileScan") == 2
    assert values(silver.read([day(0), day(5)]), "city_id", "retail_price") == [
        ("a", 4),
        ("a", None),
        ("b", 2),
        ("b", 5),
    ]


def test_upsert_merges_with_latest_patch_instead_of_max_row(spark, lake):
    for minute_offset, amount in [(1, 9), (2, 8), (4, None), (3, 7)]:
        delivery_expr = f"struct(TIMESTAMP_NTZ'{minute(minute_offset)}', {minute_offset}L, 0) AS last_delivery"
        lake.silver.upsert(
            make_prices_df(spark, [make_price("a", 0, amount)]).selectExpr(
                "*", delivery_expr
            )
        )
    assert values(lake.silver.read(), "retail_price", "last_delivery.response_id") == [
        (None, 4)
    ]


def test_refresh_trends_scans_base_files_and_patches_once(
    lake, silver, explain_writes, capsys
):
    explain_writes(lake.price_trends)
    stages.refresh_trends(lake, minute(0))
    plan = capsys.readouterr().out
    assert [
        plan.count(node) for node in ("FileScan", "Exchange ", "HashAggregate")
    ] == [2, 1, 0]

    actual_df = lake.price_trends.read()
    expected_df = price_trends(silver.read())
    assert values(actual_df, *expected_df.columns) == values(expected_df)
    assert values(actual_df, "city_id", "days_count", "end_price") == [
        ("a", 5, 3),
        ("b", 11, 2),
    ]


def test_reading_multiple_patches_prunes_unused_columns(silver, capsys):
    silver.read().select("retail_price").explain("formatted")
    assert "city_name" not in capsys.readouterr().out


def test_tasks_are_sized_without_counting_stored_rows(spark, lake, silver, monkeypatch):
    for amount in (6, 7):
        lake.bronze.upsert(
            make_documents_df(
                spark, [make_document("a", 5, make_item(5, petrol=amount))]
            )
        )
    monkeypatch.setattr(
        type(silver.read()), "count", lambda _: pytest.fail("rows were counted")
    )
    stages.load_silver(lake, Run())
    stages.refresh_trends(lake, minute(0))
    assert values(lake.price_trends.read(), "city_id", "end_price") == [
        ("a", 7),
        ("b", 2),
    ]
    assert silver.rows_in_files([day(5), day(99)], silver.version()) == 3 + 2 + 1 + 1
    silver.rewrite()
    assert silver.rows_in_files([day(5)], silver.version()) == 2
    assert silver.rows_in_files([], silver.version()) == 0


def test_missing_size_metadata_falls_back_to_counting_rows(spark, silver):
    manifest_path = Path(
        silver.folder.path.removeprefix("file:"), "versions", "0000000003.json"
    )
    manifest = json.loads(manifest_path.read_text()) | {"number": 4}
    manifest.pop("sizes", None)
    manifest_path.with_name("0000000004.json").write_text(json.dumps(manifest))

    silver.upsert(make_prices_df(spark, [make_price("a", 5, 4)]))
    assert silver.rows_in_files([day(5)], silver.version()) == 3 + 2 + 1 + 1
    assert values(silver.read([day(5)]), "city_id", "retail_price") == [
        ("a", 4),
        ("b", 2),
    ]


def test_restart_commits_staged_write_without_reparsing(spark, lake, monkeypatch):
    original_parse = stages.parse_quotes
    parse_calls = []
    monkeypatch.setattr(
        stages, "parse_quotes", lambda df: parse_calls.append(df) or original_parse(df)
    )
    # Synthetic test data: a non-numeric price in a duplicated response.
    response = make_response(1, make_item(0, petrol=1, cng=None, lpg="dear"))
    daily.simulate_restart(lake, Run(), responses(spark, [response, response]))

    assert (len(parse_calls), len(lake.silver.folder.subfolders("data"))) == (1, 1)
    attempts_df = lake.run_log.read().filter("layer = 'silver'")
    assert values(attempts_df, "status", "records_processed", "records_failed") == [
        ("failed", 0, 1),
        ("success", 2, 1),
    ]
    assert values(lake.silver.read(), "fuel_type", "retail_price") == [
        ("cng", None),
        ("petrol", 1),
    ]
    assert values(lake.quote_rejects.read(), "fuel_type") == [("lpg",)]


def test_restart_succeeds_with_empty_input(spark, lake):
    daily.simulate_restart(lake, Run(), responses(spark, []))
    assert values(lake.run_log.read(), "status", "records_processed") == [
        ("failed", 0),
        *[("success", 0)] * 3,
    ]


@pytest.fixture
def stopped_run(spark, lake, monkeypatch):
    """Return a run whose silver stage wrote city a's price but failed to commit."""
    run = Run()
    lake.bronze.upsert(
        make_documents_df(spark, [make_document("a", 0, make_item(0, petrol=1))])
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(lake.silver, "commit", fail)
        stages.load_silver(lake, run)
    assert lake.silver.read().count() == 0
    return run


def test_restart_loads_documents_written_after_failure(spark, lake, stopped_run):
    lake.bronze.upsert(
        make_documents_df(spark, [make_document("a", 0, make_item(0, petrol=2, lpg=3))])
    )
    assert stages.load_silver(lake, stopped_run).processed == 2
    assert values(lake.silver.read(), "retail_price") == [(2,), (3,)]


def test_restart_preserves_prices_written_after_failure(spark, lake, stopped_run):
    assert lake.silver.unused_folders() == []
    lake.silver.upsert(make_prices_df(spark, [make_price("b", 0, 2)]))
    assert len(lake.silver.unused_folders()) == 1
    stages.load_silver(lake, stopped_run)
    assert values(lake.silver.read(), "city_id", "retail_price") == [("a", 1), ("b", 2)]


def test_restart_rewrites_truncated_staged_files(lake, stopped_run):
    (staged_file,) = Path(lake.root, "silver").rglob("*.parquet")
    # Simulate a file being truncated between attempts.
    staged_file.write_bytes(b"")
    assert stages.load_silver(lake, stopped_run).processed == 1
    assert values(lake.silver.read(), "retail_price") == [(1,)]


@pytest.fixture
def stream_batch(spark, lake, tmp_path):
    def stream_batch(rows):
        inputs = Inputs(spark, str(tmp_path / "inbox"))
        responses(spark, rows).write.parquet(inputs.path("history_responses"))
        layers.refresh_layers(
            inputs.stream("history_responses"), lake
        ).awaitTermination()

    return stream_batch


def test_batch_is_parsed_once_for_bronze_and_silver(
    spark, lake, stream_batch, monkeypatch
):
    parse_count = spark.sparkContext.accumulator(0)
    original_fn = items.shield_numerals
    counting_udf = F.udf(lambda body: parse_count.add(1) or body).asNondeterministic()
    monkeypatch.setattr(
        items, "shield_numerals", lambda body: original_fn(counting_udf(body))
    )
    # Synthetic test data: a non-numeric price, an item without a date and invalid responses.
    earlier = make_response(1, make_item(0, petrol=1, lpg=2, cng=3), {"fuel": {}})
    later = make_response(2, make_item(0, petrol=None, lpg="dear"))
    invalid = [
        make_response(3, status=None, body=None),
        make_response(4, make_item(0, petrol=4), cityId=None),
    ]
    stream_batch([earlier, later, later, *invalid])

    assert parse_count.value == 4
    assert values(lake.bronze.read(), "last_delivery.response_id") == [(2,)]
    assert values(lake.silver.read(), "fuel_type", "retail_price") == [
        ("cng", 3),
        ("lpg", 2),
        ("petrol", None),
    ]
    assert values(
        lake.run_log.read(), "layer", "records_processed", "records_failed"
    ) == [
        ("bronze", 2, 3),
        ("gold", 2, 0),
        ("silver", 4, 1),
    ]


def test_empty_batch_is_recorded_in_run_log(lake, stream_batch):
    stream_batch([])
    assert (
        values(lake.run_log.read(), "status", "records_processed")
        == [("success", 0)] * 3
    )
