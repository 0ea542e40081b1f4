import random
from itertools import pairwise

import pytest

from pricelake import schemas
from pricelake.operators import quality, run_log
from pricelake.operators.revisions import price_revisions
from pricelake.sources.service import city_list
from tests.builders import (
    day,
    make_document,
    make_documents_df,
    make_df,
    make_item,
    minute,
    make_price,
    make_prices_df,
    make_response,
    responses,
    values,
)


@pytest.mark.parametrize("slice_length", ["1 minute", "10 minutes", "1 day"])
def test_revisions_match_python_reference_for_any_slice_length(spark, slice_length):
    rng = random.Random(5)
    polls = [
        (rng.randrange(60), n, rng.choice([1, 1, 1, 2, None, "N/A"]))
        for n in range(200)
    ]
    rows = [
        make_response(n, make_item(0, petrol=amount, lpg=7), at=offset)
        for offset, n, amount in polls
    ]

    versions = [
        (offset, amount) for offset, _, amount in sorted(polls) if amount != "N/A"
    ]
    revised_at = [
        offset for (_, before), (offset, after) in pairwise(versions) if before != after
    ]
    counts = (len(versions), len(revised_at))
    first_and_last = (versions[0][1], versions[-1][1])
    assert values(
        price_revisions(responses(spark, rows + rows[:50]), slice_length)
    ) == [("a", day(0), "petrol", *counts, *first_and_last, minute(revised_at[-1]))]


def test_gaps_are_reported_only_between_non_null_prices(spark):
    amounts = {0: None, 1: 5, 2: None, 5: 0, 6: 7, 9: None}
    gaps_df = quality.find_series_gaps(
        make_prices_df(spark, [make_price("a", *point) for point in amounts.items()])
    )
    assert values(gaps_df) == [("a", "petrol", day(2), day(4), 3, 5, 0)]


def test_change_audit_checks_only_daily_changes_with_previous_day_price(spark):
    rows = [
        make_price("a", 0, 10, change=9, change_interval="day"),
        make_price("a", 1, 11, change=9, change_interval="month"),
        make_price("a", 2, 13, change=9, change_interval="day"),
        make_price("a", 3, 14, change=1, change_interval="day"),
        make_price("a", 5, 20, change=9, change_interval="day"),
    ]
    assert values(quality.find_misreported_changes(make_prices_df(spark, rows))) == [
        ("a", day(2), "petrol", 11, 13, 9, 2)
    ]


def test_detects_spikes_but_not_step_changes(spark):
    amounts = [900, 90, 901, None, 91, 0, 92, 400, 401]
    spikes_df = quality.find_price_spikes(
        make_prices_df(spark, [make_price("a", *point) for point in enumerate(amounts)])
    )
    assert values(spikes_df, "retail_price") == [(0,), (90,), (901,)]


def test_identity_changes_ignore_null_city_names(spark):
    names = {"a": ["Old", "Old", "New"], "b": ["Same", None, "Same"]}
    rows = [
        make_price(city, offset, 1, city_name=names[city][offset])
        for city in names
        for offset in range(3)
    ]
    assert values(quality.find_identity_changes(make_prices_df(spark, rows))) == [
        ("a", "New", "north", day(2), day(2), 1),
        ("a", "Old", "north", day(0), day(1), 2),
    ]


def test_freshness_matches_cities_regardless_of_state(spark):
    rows = [
        make_price("a", 3, 1),
        make_price("a", 3, 1, "lpg"),
        make_price("b", 1, 1),
        make_price("c", 3, None),
    ]
    cities_df = city_list(
        spark, [("old", "a"), ("north", "b"), ("north", "c"), (None, "a")]
    )
    freshness_df = quality.city_freshness(cities_df, make_prices_df(spark, rows))
    assert values(freshness_df, "city_id", "priced_days", "days_behind", "status") == [
        ("a", 1, 0, "current"),
        ("b", 1, 2, "stale"),
        ("c", 0, None, "never_loaded"),
    ]


def test_reconciliation_uses_null_safe_equality(spark):
    bronze_prices = {"both null": None, "withdrawn": None, "spoiled": "N/A", "new": 1}
    bronze = [
        make_document(city, 0, make_item(0, petrol=amount))
        for city, amount in bronze_prices.items()
    ]
    silver = [
        make_price("both null", 0, None),
        make_price("withdrawn", 0, 1),
        make_price("spoiled", 0, 1),
    ]
    result_df = quality.reconcile_layers(
        make_documents_df(spark, bronze),
        make_prices_df(spark, [*silver, make_price("old", -9, None)]),
    )
    assert values(result_df) == [
        (day(-9), "petrol", 0, 0, 0, 1),
        (day(0), "petrol", 1, 1, 1, 1),
    ]


def test_json_fields_are_profiled_three_levels_deep(spark):
    payloads = [
        '{"x": 1, "x": "1",'
        ' "fuel": {"a": {"p": 1e3, "t": {"deep": 1}}, "b": {"p": null}, "c": []}}',
        '{"x": "", "fuel": false}',
        '[{"x": 1}]',
    ]
    bronze_df = make_documents_df(
        spark,
        [make_document("a", offset, text) for offset, text in enumerate(payloads)],
    )
    fields = values(quality.profile_json_fields(bronze_df))
    assert ("item", "x", "string", 2, day(0), day(1)) in fields
    assert [row[:3] for row in fields] == [
        ("fuel", "a", "object"),
        ("fuel", "b", "object"),
        ("fuel", "c", "array"),
        ("item", "fuel", "boolean"),
        ("item", "fuel", "object"),
        ("item", "x", "string"),
        ("quote", "p", "null"),
        ("quote", "p", "number"),
        ("quote", "t", "object"),
    ]


def make_run_log_df(spark, *attempts):
    rows = [
        {"id": n, "dag_id": "w", "run_id": "r", **row} for n, row in enumerate(attempts)
    ]
    return make_df(spark, schemas.RUN_LOG, rows)


def test_unfinished_run_resumes_at_first_incomplete_stage(spark):
    failed_attempt = {"layer": "silver", "status": "failed"}
    log_df = make_run_log_df(
        spark,
        {"layer": "bronze", "status": "success"},
        failed_attempt,
        {**failed_attempt, "error_message": "disk full"},
        failed_attempt,
        {"layer": "silver", "status": "SUCCESS"},
        {"layer": "gold", "status": "success"},
        {"dag_id": "other"},
        {"run_id": None},
    )
    assert values(run_log.find_unfinished_runs(log_df)) == [
        ("other", "r", "bronze", 0, False, None),
        ("w", "r", "silver", 2, False, None),
    ]


def test_stage_summary_ignores_negative_durations(spark):
    base_attempt = {
        "status": "success",
        "records_processed": 5,
        "start_time": minute(1),
    }
    log_df = make_run_log_df(
        spark,
        {**base_attempt, "end_time": minute(1.025)},
        {**base_attempt, "end_time": minute(1.025)},
        {**base_attempt, "end_time": minute(0), "status": "failed"},
        {},
    )
    assert values(run_log.stage_summary(log_df)) == [
        (day(0), None, 2, 1, 1, 5, 1.5, 1.5),
        (None, None, 1, 0, 0, 0, None, None),
    ]
