"""Builders for small test datasets. Days are given as offsets from 2024-01-01, a Monday."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from pricelake import schemas

START = datetime(2024, 1, 1)


def day(offset) -> date:
    return START.date() + timedelta(days=offset)


def minute(offset) -> datetime:
    return START + timedelta(minutes=offset)


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_price(city, day_offset, price, fuel="petrol", change=None, **overrides):
    return {
        "city_id": city,
        "state_id": "north",
        "applicable_on": day(day_offset),
        "fuel_type": fuel,
        "retail_price": money(price),
        "price_change": money(change),
        **overrides,
    }


def make_prices_df(spark, rows):
    return make_df(spark, schemas.SILVER_EXPORT, rows)


def make_item(day_offset, **fuels):
    """Build a history item. Each fuel takes either a full quote dict or a retail price."""
    quotes = {
        name: quote if isinstance(quote, dict) else {"retailPrice": quote}
        for name, quote in fuels.items()
    }
    return {"applicableOn": day(day_offset).isoformat(), "fuel": quotes}


def make_document(city, day_offset, raw_data, **overrides):
    text = raw_data if isinstance(raw_data, str) else json.dumps(raw_data)
    return {
        "city_id": city,
        "state_id": "north",
        "applicable_on": day(day_offset),
        "raw_data": text,
        **overrides,
    }


def make_documents_df(spark, rows):
    return make_df(spark, schemas.BRONZE_EXPORT, rows)


def make_response(
    response_id, *items, city="a", at=None, status=200, body=..., **payload_fields
):
    """Build a history API response fetched at minute `at`, which defaults to `response_id`."""
    payload = {
        "cityId": city,
        "stateId": "north",
        "history": list(items),
        **payload_fields,
    }
    return {
        "response_id": response_id,
        "endpoint": f"history/india/north/{city}",
        "fetched_at": minute(response_id if at is None else at),
        "http_status": status,
        "body": json.dumps(payload) if body is ... else body,
    }


def responses(spark, rows):
    return make_df(spark, schemas.RESPONSES, rows)


def values(df, *columns):
    """Collect the selected columns as a sorted list of tuples, nulls last."""
    tuples = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])
