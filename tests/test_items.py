import json

from pricelake.operators.items import (
    filter_valid,
    get_latest_documents,
    parse_items,
    rejected,
    with_outcome,
)
from pricelake.operators.quotes import parse_delivered_quotes, parse_quotes
from tests.builders import day, make_item, make_response, responses, values

# Synthetic test data: intentionally malformed response bodies.
MALFORMED_BODIES = [
    None,
    "",
    "  ",
    "<html>Bad gateway</html>",
    '{"cityId": "a", "history": [',
    '{"a": 1} trailing',
    '{"a": 1}{"a": 2}',
    '{"a": 1}, {"a": 2}',
    '{"a": 1}]',
    '{"a": 1}, "0"] ',
    '{"a": 1,}',
    "{'a': 1}",
    "{a: 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1.}',
    '{"a": 1 2}',
    "{1: 2}",
    '{"a": "tab\there"}',
    '{"a": 1} // note',
    "[]",
    "null",
    '"{}"',
]
VALID_BODIES = [
    "{}",
    ' \r\n\t{"a": 1}\n',
    '{"a": 1, "a": 2}',
    '{"a": "\\u20b9 ] } \\""}',
]


def test_body_must_be_single_complete_json_object(spark):
    bodies = MALFORMED_BODIES + VALID_BODIES
    responses_df = responses(
        spark, [make_response(n, body=body) for n, body in enumerate(bodies)]
    )
    expected = dict.fromkeys(MALFORMED_BODIES, "bad_body") | dict.fromkeys(
        VALID_BODIES, "ok"
    )
    for schema in (None, "struct<a: string>"):
        assert (
            dict(values(with_outcome(responses_df, schema), "body", "outcome"))
            == expected
        )


def test_failed_responses_are_deduplicated_and_rejected_with_raw_body(spark):
    error_response = make_response(1, make_item(0, petrol=1), status=400)
    rows = [
        error_response,
        error_response,
        make_response(2, status=None, body=None),
        make_response(3, body="oops"),
    ]
    items_df = parse_items(
        responses(spark, [*rows, make_response(4, make_item(0), status=399)])
    )
    assert values(
        rejected(items_df), "response_id", "item_index", "reason", "raw_text"
    ) == [
        (1, -1, "http_error", error_response["body"]),
        (2, -1, "http_error", None),
        (3, -1, "bad_body", "oops"),
    ]
    assert values(filter_valid(items_df), "response_id") == [(4,)]


def test_missing_empty_or_non_array_history_yields_no_items(spark):
    histories = [None, [], "none", json.dumps([make_item(0)]), {"0": make_item(0)}]
    rows = [make_response(n, history=history) for n, history in enumerate(histories)]
    rows.append(
        make_response(9, body=json.dumps({"cityId": "a", "History": [make_item(0)]}))
    )
    assert parse_items(responses(spark, rows)).count() == 0


def test_dates_must_be_valid_and_in_strict_iso_format(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-1-01",
        "2024-01-01 ",
        "2024-01-01\n",
        "2024-01-01T00:00",
        "",
    ]
    invalid_dates += ["0000-01-01", "２０２４-01-01", 20240101, None, ["2024-01-01"]]
    invalid_items = [{"applicableOn": value} for value in invalid_dates] + [
        None,
        7,
        json.dumps(make_item(0)),
        {},
    ]
    items_df = parse_items(
        responses(
            spark, [make_response(1, *invalid_items, {"applicableOn": "2024-02-29"})]
        )
    )
    assert values(rejected(items_df), "item_index", "reason") == [
        (index, "bad_date") for index in range(len(invalid_items))
    ]
    assert values(filter_valid(items_df), "item_index", "applicable_on") == [
        (len(invalid_items), day(59))
    ]


def test_reports_first_matching_reject_reason(spark):
    rows = [
        make_response(1, {}, cityId=None, cityName="x" * 101),
        make_response(2, {}, stateName="x" * 101),
        make_response(3, make_item(0), cityName="𝔵" * 100),
        make_response(4, make_item(0), stateId=None),
    ]
    assert values(parse_items(responses(spark, rows)), "response_id", "reason") == [
        (1, "missing_id"),
        (2, "too_long"),
        (3, None),
        (4, "missing_id"),
    ]


def test_preserves_strings_and_unknown_fields(spark):
    item = {
        **make_item(0, petrol=1.25),
        "notice": {"text": 'ä "b"\n', "flags": [True, None]},
    }
    body = (
        '{"cityId": "old", "cityId": " A ", "cityName": 12, "stateId": "", "stateName": [true],'
        f' "history": [{json.dumps(item, indent=2)}]}}'
    )
    row = (
        filter_valid(parse_items(responses(spark, [make_response(1, body=body)])))
        .drop("item")
        .first()
    )
    assert (row.city_id, row.city_name, row.state_id, row.state_name) == (
        " A ",
        "12",
        "",
        "[true]",
    )
    assert json.loads(row.raw_data) == item


def test_raw_data_preserves_numeric_precision(spark):
    numbers = [
        "0.0",
        "12345678901234567890123",
        "1.00499999999999999999",
        "-0",
        "9" * 60,
    ]
    numbers += ["1e400", "1E-400", "100.499999999999999999e-2"]
    raw_items = [f'{{"applicableOn":"2024-01-01","n":{number}}}' for number in numbers]
    bodies = [
        f'{{"cityId": "a", "stateId": "b", "history": [{raw_item}]}}'
        for raw_item in raw_items
    ]
    items_df = parse_items(
        responses(spark, [make_response(n, body=body) for n, body in enumerate(bodies)])
    )
    assert values(items_df, "response_id", "raw_data") == list(enumerate(raw_items))


def test_numeric_literals_in_string_fields_and_prices_are_read_verbatim(spark):
    quote_json = '{"retailPrice": 100.499999999999999999e-2, "currency": 1.0, "retailUnit": "\\" 1,"}'
    item_json = f'{{"applicableOn": "2024-01-01", "fuel": {{"lpg": {quote_json}}}}}'
    padding = json.dumps(["\n"] * 50_000)
    body = f'{{"x": {padding}, "cityId": 1e2, "stateId": [1.50], "history": [{item_json}]}}'
    responses_df = responses(spark, [make_response(1, body=body)])
    documents_df = filter_valid(parse_items(responses_df)).drop("item")
    for quotes_df in (parse_delivered_quotes(responses_df), parse_quotes(documents_df)):
        actual = values(
            quotes_df, "city_id", "state_id", "retail_price", "currency", "retail_unit"
        )
        assert actual == [("1e2", "[1.50]", 1, "1.0", '" 1,')]


def test_latest_document_is_selected_by_time_then_response_id_then_item_index(spark):
    rows = [
        make_response(9, make_item(0, petrol=1), at=0, cityName=None),
        make_response(2, make_item(0, petrol=2), at=5, cityName="Second"),
        make_response(
            3, make_item(0, petrol=3), make_item(0, petrol=4), at=5, cityName="Third"
        ),
    ]
    (row,) = get_latest_documents(
        filter_valid(parse_items(responses(spark, rows)))
    ).collect()
    assert row.city_name is None
    assert json.loads(row.raw_data) == make_item(0, petrol=4)
