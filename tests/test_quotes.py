from pricelake.operators.items import rejected
from pricelake.operators.previews import bronze_preview
from pricelake.operators.quotes import flatten_quotes, parse_quotes
from tests.builders import make_document, make_documents_df, make_item, money, values

# JSON price literals mapped to their expected parsed values.
VALID_AMOUNTS = {
    "1.005": "1.01",
    "-1.005": "-1.01",
    "1.00499999999999999999": "1.00",
    "1.005e0": "1.01",
    "10349E-2": "103.49",
    '" 2.50 "': "2.50",
    '"1e2"': "100",
    '"0e99"': "0",
    '"1e-999999999"': "0",
    "-0.001": "0",
    "99999999.994": "99999999.99",
    "null": None,
}
INVALID_AMOUNTS = [
    *[
        "99999999.995",
        "-100000000",
        "1e8",
        "1e999",
        '"1e999999999"',
        "true",
        "[1]",
        "{}",
    ],
    *[
        '"N/A"',
        '""',
        '"1,000.5"',
        '"+1"',
        '"01"',
        '".5"',
        '"5."',
        '"1\\n"',
        '"NaN"',
        '"1d"',
    ],
]


def priced_at(spelling):
    return make_document(
        spelling, 0, f'{{"fuel": {{"petrol": {{"retailPrice": {spelling}}}}}}}'
    )


def test_prices_parse_from_json_numbers_or_numeric_strings(spark):
    bronze_df = make_documents_df(
        spark, map(priced_at, [*VALID_AMOUNTS, *INVALID_AMOUNTS])
    )
    expected = {literal: money(amount) for literal, amount in VALID_AMOUNTS.items()}
    assert (
        dict(values(flatten_quotes(bronze_df), "city_id", "retail_price")) == expected
    )
    assert dict(
        values(rejected(parse_quotes(bronze_df)), "city_id", "reason")
    ) == dict.fromkeys(INVALID_AMOUNTS, "bad_number")
    preview_prices = dict(
        values(bronze_preview(bronze_df, limit=99), "city_id", "petrol_price")
    )
    assert preview_prices == expected | dict.fromkeys(INVALID_AMOUNTS)


def test_invalid_quote_does_not_affect_other_quotes_in_document(spark):
    fuels = {
        "hydrogen": {"retailPrice": 5, "currency": "₹" * 10, "retailUnit": 7},
        "bare": 7,
        "absent": None,
        "": {},
        "change": {"retailPrice": 5, "retailPriceChange": "--", "currency": "x" * 11},
        "currency": {"currency": "x" * 11},
        "n" * 21: 7,
    }
    bronze_df = make_documents_df(spark, [make_document("a", 0, {"fuel": fuels})])
    assert values(
        flatten_quotes(bronze_df), "fuel_type", "retail_price", "retail_unit"
    ) == [
        ("", None, None),
        ("absent", None, None),
        ("bare", None, None),
        ("hydrogen", 5, "7"),
    ]
    assert values(rejected(parse_quotes(bronze_df)), "fuel_type", "reason") == [
        ("change", "bad_number"),
        ("currency", "too_long"),
        ("n" * 21, "too_long"),
    ]


def test_non_object_fuel_field_produces_one_rejected_row(spark):
    # Synthetic test data: these documents are intentionally malformed.
    invalid = [
        '{"fuel": null}',
        '{"fuel": [{"a": 1}]}',
        '{"fuel": "{}"}',
        '{"fuel": {}, "fuel": 1}',
    ]
    ignored = [
        "{}",
        '{"fuel": {}}',
        '{"Fuel": 1}',
        '[{"fuel": 1}]',
        '{"fuel": 1} x',
        "",
        "null",
    ]
    bronze_df = make_documents_df(
        spark, [make_document("a", n, text) for n, text in enumerate(invalid + ignored)]
    )
    assert values(parse_quotes(bronze_df), "raw_text", "fuel_type", "reason") == [
        (text, None, "fuel_not_object") for text in sorted(invalid)
    ]


def test_duplicate_json_keys_use_last_value(spark):
    text = """{"fuel": {"petrol": {"retailPrice": "N/A"}, "Petrol": {"retailprice": 9},
                        "petrol": {"retailPrice": 1, "retailPrice": 2}}}"""
    quotes_df = flatten_quotes(make_documents_df(spark, [make_document("a", 0, text)]))
    assert values(quotes_df, "fuel_type", "retail_price") == [
        ("Petrol", None),
        ("petrol", 2),
    ]


def test_location_and_date_come_from_bronze_row_and_missing_fields_stay_null(spark):
    document = make_document("a", 3, make_item(99, petrol=1), city_name="A")
    row = flatten_quotes(make_documents_df(spark, [document])).first()
    assert (row.city_name, row.applicable_on, row.currency) == (
        "A",
        document["applicable_on"],
        None,
    )
