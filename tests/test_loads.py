import json

import pytest
from pricelake.operators.run_log import find_unfinished_runs
from pricelake.plans import daily, stages
from pricelake.plans.runs import RetriesExhausted, Run
from pricelake.queries import ingest, loads, loads_sql
from pricelake.schemas import PRICE_COLUMNS, STATE_COLUMNS
from pricelake.sources.service import DEFAULT_CITIES, LiveService, city_list
from pricelake.storage.lake import Lake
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
from tests.sql_comparison import run_sql

WEEK_RESPONSE = make_response(
    1,
    *[make_item(offset, petrol=100 + offset, diesel=90) for offset in range(5)],
    stateName="North",
)


def get_run_log_entries(lake):
    rows = lake.run_log.read().orderBy("id").collect()
    return [(row.layer, row.attempt, row.status, row.records_processed) for row in rows]


def load(lake, *response_rows, run=None, **options):
    daily.load_delivery(
        lake, run or Run(), responses(lake.spark, response_rows), **options
    )


def fail(*_):
    raise OSError("the disk is gone")


def test_run_loads_all_layers_and_logs_row_counts(lake):
    invalid_response = make_response(
        2, make_item(4, petrol="N/A", lpg=800), {"applicableOn": "soon"}, city="b"
    )
    load(
        lake,
        WEEK_RESPONSE,
        WEEK_RESPONSE,
        invalid_response,
        make_response(3, status=503),
        run=Run("first", day(4)),
    )

    assert get_run_log_entries(lake) == [
        ("bronze", 1, "success", 6),
        ("silver", 1, "success", 11),
        ("gold", 1, "success", 11 + 2),
    ]
    assert values(lake.run_log.read(), "task_id", "records_failed") == [
        ("aggregate_to_gold", 0),
        ("extract_to_bronze", 2),
        ("transform_to_silver", 1),
    ]
    assert values(lake.item_rejects.read(), "reason") == [
        ("bad_date",),
        ("http_error",),
    ]
    assert "N/A" in lake.quote_rejects.read().first().raw_text
    metrics = {row.metric: row for row in lake.metrics.read().collect()}
    petrol_avg = metrics["petrol_national_avg"]
    assert (len(metrics), petrol_avg.value, petrol_avg.run_name) == (
        12,
        104,
        "national_first",
    )
    assert petrol_avg.tags["pipeline"] == "daily_prices"


def test_corrections_are_upserted_without_deleting_published_rows(lake):
    load(lake, WEEK_RESPONSE)
    load(
        lake,
        make_response(
            2, make_item(0, petrol=None), make_item(1, petrol=50), stateName="Renamed"
        ),
    )

    silver_df = lake.silver.read([day(0), day(1)])
    assert values(silver_df, "fuel_type", "retail_price", "state_name") == [
        ("diesel", 90, "North"),
        ("diesel", 90, "North"),
        ("petrol", 50, "North"),
        ("petrol", None, "North"),
    ]
    petrol_df = lake.state_analytics.read().filter("fuel_type = 'petrol'")
    assert values(petrol_df, "report_date", "avg_price")[:2] == [
        (day(0), 100),
        (day(1), 50),
    ]
    assert values(lake.price_trends.read(), "fuel_type") == [("diesel",)]
    # The second run processed only its two prices; one of their groups still has a non-null price.
    assert [count for *_, count in get_run_log_entries(lake)[3:]] == [2, 2, 1 + 1]
    assert lake.metrics.read().select("run_name").distinct().count() == 2


def test_silver_load_is_incremental(spark, lake):
    load(lake, WEEK_RESPONSE)
    for response_id, city in enumerate("bc", start=2):
        response = make_response(response_id, make_item(0, lpg=1), city=city)
        stages.load_bronze(lake, Run(), responses(spark, [response]))
    assert stages.load_silver(lake, Run()).processed == 2
    lake.bronze.rewrite()
    assert stages.load_silver(lake, Run()).processed == 0
    assert lake.silver.read().count() == 12


def test_imported_documents_are_deduplicated_by_latest_ingestion_time(
    spark, lake, tmp_path
):
    timestamps = {1: None, 2: minute(9), 3: minute(5)}
    rows = [
        make_document("a", 0, make_item(0, lpg=price), ingestion_timestamp=ts)
        for price, ts in timestamps.items()
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "export"))
    lake.bronze.create(adopt=str(tmp_path / "export"))
    stages.load_silver(lake, Run())
    assert values(lake.silver.read(), "retail_price") == [(2,)]


def test_rerunning_completed_run_is_noop(lake):
    run = Run()
    load(lake, WEEK_RESPONSE, run=run)
    version = lake.silver.version()
    load(lake, WEEK_RESPONSE, run=run)
    assert lake.silver.version() == version
    assert (len(get_run_log_entries(lake)), lake.metrics.read().count()) == (3, 8)


def test_trend_window_ends_on_run_date(lake):
    load(lake, WEEK_RESPONSE, run=Run(run_date=day(30)))
    assert lake.price_trends.read().count() == 2
    stages.load_gold(lake, Run(run_date=day(31)))
    assert lake.price_trends.read().count() == 0


def test_restart_resumes_and_matches_uninterrupted_run(spark, lake, tmp_path):
    daily.simulate_restart(lake, Run(), responses(spark, [WEEK_RESPONSE]))
    baseline_lake = Lake(spark, str(tmp_path / "calm"))
    load(baseline_lake, WEEK_RESPONSE)

    assert get_run_log_entries(lake) == [
        ("bronze", 1, "success", 5),
        ("silver", 1, "failed", 0),
        ("silver", 2, "success", 10),
        ("gold", 1, "success", 12),
    ]
    for name, columns in [
        ("silver", PRICE_COLUMNS),
        ("state_analytics", STATE_COLUMNS),
    ]:
        resumed_df = lake.tables()[name].read()
        baseline_df = baseline_lake.tables()[name].read()
        assert values(resumed_df, *columns) == values(baseline_df, *columns)


def test_strict_load_is_atomic_and_retried_at_most_twice(lake):
    run = Run()
    invalid_response = make_response(2, make_item(0, petrol=True, lpg=1), city="b")
    for _ in range(3):
        with pytest.raises(stages.InvalidDocumentsError):
            load(lake, WEEK_RESPONSE, invalid_response, run=run, strict=True)
    with pytest.raises(RetriesExhausted):
        load(lake, WEEK_RESPONSE, invalid_response, run=run, strict=True)

    assert (lake.silver.read().count(), lake.metrics.read().count()) == (0, 0)
    unfinished_df = find_unfinished_runs(lake.run_log.read())
    assert values(
        unfinished_df, "resume_layer", "failed_attempts", "retries_exhausted"
    ) == [("silver", 3, True)]
    # The next run corrects the document and also loads the days the failed run left unprocessed.
    load(lake, make_response(3, make_item(0, petrol=1), city="b"), strict=True)
    assert lake.silver.read().count() == 11


def test_strict_load_detects_invalid_records_skipped_by_lenient_load(spark, lake):
    stages.load_bronze(
        lake,
        Run(),
        responses(spark, [make_response(1, make_item(0, petrol="N/A", lpg=1))]),
    )
    stages.load_silver(lake, Run())
    with pytest.raises(stages.InvalidDocumentsError, match="1 faults"):
        stages.load_silver(lake, Run(), strict=True)


def test_retry_logs_correct_count_after_failure_between_commit_and_run_log_write(
    spark, lake, monkeypatch
):
    run = Run()
    stages.load_bronze(lake, run, responses(spark, [WEEK_RESPONSE]))
    for stage in (stages.load_silver, stages.load_gold):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(lake.run_log, "append", fail)
            stage(lake, run)
        stage(lake, run)
    assert get_run_log_entries(lake)[1:] == [
        ("silver", 1, "success", 10),
        ("gold", 1, "success", 12),
    ]


def test_failed_fetch_is_logged_and_aborts_run(spark, lake, tmp_path):
    with pytest.raises(ValueError, match="access key"):
        daily.run_daily(
            spark, str(tmp_path), lake.root, "live", service=LiveService(spark, "", "")
        )
    assert get_run_log_entries(lake) == [("bronze", 1, "failed", 0)]


def test_live_attempt_counts_match_sql_on_sample_tables(spark, data_root):
    data_dir = data_root / "sf0.01"
    first, second = values(loads.live_bronze_load(spark, str(data_dir)))
    _, expected = run_sql(loads_sql.LIVE_ATTEMPT_COUNTS, data_dir)
    assert [first[:-1], second[:-1]] == sorted(expected)
    assert "access key" in first[-1] and second[-1] is None


def test_metrics_publish_failure_does_not_fail_run(lake, monkeypatch, caplog):
    monkeypatch.setattr(lake.metrics, "append", fail)
    load(lake, WEEK_RESPONSE)
    assert "could not publish" in caplog.text
    assert len(get_run_log_entries(lake)) == 3


def test_rebuild_drops_rows_not_in_bronze(spark, lake):
    lake.silver.upsert(make_prices_df(spark, [make_price("stray", 99, 1)]))
    load(lake, WEEK_RESPONSE)
    bronze_version = lake.bronze.version()
    daily.rebuild_layers(lake, Run())
    assert (lake.silver.read().count(), lake.state_analytics.read().count()) == (10, 10)
    assert (lake.price_trends.read().count(), lake.bronze.version()) == (
        2,
        bronze_version,
    )


def test_live_run_with_no_tracked_cities_fetches_default_cities_once(spark, tmp_path):
    city_list(spark, []).write.parquet(str(tmp_path / "tracked_cities.parquet"))
    history = [make_item(0, petrol=1)]

    def fake_transport(url, headers, timeout):
        state, city = url.split("/")[-2:]
        return 200, json.dumps({"cityId": city, "stateId": state, "history": history})

    for transport in (fake_transport, None):
        # The URL and access key are test placeholders.
        service = LiveService(
            spark, "https://prices.example", "no-key", transport=transport
        )
        lake = daily.run_daily(
            spark, str(tmp_path), f"{tmp_path}/lake", "live", service=service
        )
    assert values(lake.silver.read(), "state_id", "city_id") == sorted(DEFAULT_CITIES)
    assert lake.responses.read().count() == len(DEFAULT_CITIES)


def test_restart_counts_match_sql_on_sample_tables(spark, data_root):
    data_dir = data_root / "sf0.001"
    attempts_df = loads.daily_etl_restart(spark, str(data_dir))
    _, expected = run_sql(loads_sql.RECORDS_PER_STAGE, data_dir)
    succeeded_df = attempts_df.filter("status = 'success' AND error_message IS NULL")
    assert values(succeeded_df, "layer", "records_processed") == sorted(expected)
    assert values(
        attempts_df.filter("error_message IS NOT NULL"), "layer", "attempt", "status"
    ) == [("silver", 1, "failed")]


def test_strict_load_of_sample_tables_leaves_silver_unchanged(spark, data_root):
    data_dir = data_root / "sf0.001"
    (row,) = loads.strict_silver_load(spark, str(data_dir)).collect()
    _, expected = run_sql(
        "SELECT count(*), sum(retail_price) FROM silver_prices", data_dir
    )
    assert (row.status, row.records_processed) == ("failed", 0)
    assert row.faults == ingest.silver_rejects(spark, str(data_dir)).count()
    assert [(row.silver_rows, row.price_sum)] == expected
