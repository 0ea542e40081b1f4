"""Fuzz quote parsing against a Python reference parser using random, partly malformed responses."""

import json
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pricelake.operators.items import filter_valid, parse_items
from pricelake.operators.quotes import parse_delivered_quotes, parse_quotes
from tests.builders import make_response, responses, values

# Synthetic test data: JSON literals for valid and invalid values, used to build response bodies.
AMOUNTS = [
    "1",
    "-0.005",
    "12.345",
    "1.5E2",
    '" 7.5"',
    '"1e-1"',
    "null",
    "true",
    '"x"',
    "1e8",
    "[]",
]
TEXTS = [
    '"INR"',
    '"\\u20b9"',
    '"\\ud835\\udd35"',
    '"far too long a text"',
    '""',
    "null",
    "7",
]
DATES = ['"2024-02-29"', '"2024-01-31"', '"2024-01-\\u00301"', '"2024-02-30"', "null"]
MALFORMED_VALUES = ["null", "3", '"{}"', "[]", "{}"]


def generate_random_body(rng):
    def generate_object(**field_generators):
        names = [
            name
            for name in field_generators
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2]))
        ]
        rng.shuffle(names)
        text = ",\n".join(f'"{name}": {field_generators[name]()}' for name in names)
        return rng.choice(MALFORMED_VALUES) if rng.random() < 0.05 else f"{{{text}}}"

    def one_of(options):
        return lambda: rng.choice(options)

    def generate_quote():
        amount = one_of(AMOUNTS)
        return generate_object(
            retailPrice=amount, retailPriceChange=amount, currency=one_of(TEXTS)
        )

    def generate_item():
        fuels = dict.fromkeys(
            ["petrol", "Petrol", "\\u0070etrol", "a.b c", "f" * 21], generate_quote
        )
        return generate_object(
            applicableOn=one_of(DATES), fuel=lambda: generate_object(**fuels)
        )

    def generate_history():
        return (
            f"[{generate_item()}, {generate_item()}]"
            if rng.random() < 0.9
            else rng.choice(MALFORMED_VALUES)
        )

    body = generate_object(
        cityId=one_of(TEXTS), stateId=one_of(TEXTS), history=generate_history
    )
    if rng.random() < 0.25:
        insert_at = rng.choice([0, len(body), rng.randrange(len(body))])
        body = body[:insert_at] + rng.choice('{}[],:" ') + body[insert_at:]
    return body


def parse_amount_reference(value):
    """Return the rounded amount, None if it is missing, or False if it is invalid."""
    if value is None:
        return None
    if not re.fullmatch(r" *-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)? *", str(value)):
        return False
    rounded = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**8 else False


def members(value):
    return value if isinstance(value, dict) else {}


def parse_quotes_reference(response_id, body):
    try:
        payload = members(json.loads(body, parse_float=Decimal))
    except ValueError:
        return
    history = payload.get("history")
    if None in (payload.get("cityId"), payload.get("stateId")) or not isinstance(
        history, list
    ):
        return
    for item_index, item in enumerate(map(members, history)):
        try:
            applicable_on = date.fromisoformat(str(item.get("applicableOn")))
        except ValueError:
            continue
        for fuel, quote in members(item.get("fuel")).items():
            price = parse_amount_reference(members(quote).get("retailPrice"))
            change = parse_amount_reference(members(quote).get("retailPriceChange"))
            currency = members(quote).get("currency")
            currency = None if currency is None else str(currency)
            within_length_limits = len(fuel) <= 20 and len(currency or "") <= 10
            if within_length_limits and price is not False and change is not False:
                yield response_id, item_index, fuel, str(
                    payload["cityId"]
                ), applicable_on, price, change, currency


def test_parsed_quotes_match_reference_on_random_responses(spark):
    rng = random.Random(11)
    bodies = dict(enumerate(generate_random_body(rng) for _ in range(6000)))
    expected = sorted(
        quote for entry in bodies.items() for quote in parse_quotes_reference(*entry)
    )
    responses_df = responses(
        spark,
        [make_response(response_id, body=body) for response_id, body in bodies.items()],
    )

    columns = ["response_id", "item_index", "fuel_type", "city_id", "applicable_on"]
    columns += ["retail_price", "price_change", "currency"]
    assert len(expected) > 1000
    assert (
        values(filter_valid(parse_delivered_quotes(responses_df)), *columns) == expected
    )
    valid_items_df = filter_valid(parse_items(responses_df))
    assert values(filter_valid(parse_quotes(valid_items_df)), *columns) == expected
