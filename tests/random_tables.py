"""Generate small random input tables with low-cardinality values to force ties and key collisions."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pricelake.sources.inputs import SCHEMAS
from tests.builders import day, make_document, minute, make_price, make_response

CITIES = ["", "a", "A", "a ", "a/b", "é", "￿", "𝔵"]
STATES = ["north", "North", ""]
NAMES = [None, "", "Name", "name", "ñ" * 100]
FUELS = ["petrol", "Petrol", "diesel", "", "x_national_avg"]
AMOUNTS = [None, 0, -0.01, 0.01, 0.02, 1, 1, 1.01, 999.99, 1000, -2500.5, 100_000]


def write_random_tables(output_dir, seed):
    rng = random.Random(seed)
    choice = rng.choice

    def sample(population, fraction):
        return [element for element in population if rng.random() < fraction]

    def random_location():
        return {
            "city_name": choice(NAMES),
            "state_id": choice(STATES),
            "state_name": choice(NAMES),
        }

    def random_quote():
        fields = {
            "retailPrice": choice([*AMOUNTS, "1.005", "N/A"]),
            "retailPriceChange": choice(AMOUNTS),
            "currency": choice([None, "INR", "INR", "USD", "x" * 11]),
        }
        return choice([fields] * 9 + [7])

    def random_item(offset):
        fuel = choice(
            [{name: random_quote() for name in sample(FUELS, 0.7)}] * 9 + [None, []]
        )
        return {"applicableOn": choice([str(day(offset))] * 9 + ["soon"]), "fuel": fuel}

    def random_response(response_id, endpoint_type):
        items = [random_item(rng.randrange(-3, 12)) for _ in range(6)]
        names = {"cityName": choice(NAMES), "stateName": choice([*NAMES, "x" * 101])}
        metadata = {
            "at": choice([0, 0, 59, 60, 1439, 1440]),
            "status": choice([200] * 6 + [None, 500]),
        }
        row = make_response(
            response_id,
            *items,
            city=choice(CITIES),
            stateId=choice(STATES),
            **names,
            **metadata,
        )
        return {
            **row,
            "endpoint": f"{endpoint_type}/india/{choice(STATES)}/{choice(CITIES)}",
        }

    def random_run_log_entry(entry_id):
        return {
            "id": entry_id,
            "dag_id": choice([None, "one", "two"]),
            "run_id": choice([None, *"abcdefg"]),
            "layer": choice([None, "bronze", "silver", "gold"]),
            "status": choice([None, "success", "failed", "failed", "FAILED"]),
            "records_processed": choice([None, 2**31 - 1]),
            "start_time": choice([None, minute(1)]),
            "end_time": choice([minute(0), minute(1.01)]),
            "error_message": choice([None, "", "lost"]),
        }

    def random_price(city, offset, fuel):
        interval = choice([None, "day", "day", "Day"])
        amount, change = choice(AMOUNTS), choice(AMOUNTS)
        return make_price(
            city,
            offset,
            amount,
            fuel,
            change,
            change_interval=interval,
            **random_location(),
        )

    price_keys = [
        (city, offset, fuel)
        for city in CITIES
        for offset in range(-33, 3)
        for fuel in FUELS
    ]
    document_keys = [(city, offset) for city in CITIES for offset in range(-1, 6)]
    history = [random_response(response_id, "history") for response_id in range(150)]
    tables = {
        "tracked_cities": [
            {"state_id": choice([None, *STATES]), "city_id": choice([None, *CITIES])}
            for _ in range(40)
        ],
        "history_responses": history + sample(history, 0.3),
        "today_responses": [
            random_response(response_id, "today") for response_id in range(30)
        ],
        "bronze_prices": [
            make_document(city, offset, random_item(offset), **random_location())
            for city, offset in sample(document_keys, 0.8)
        ],
        "silver_prices": [random_price(*key) for key in sample(price_keys, 0.3)],
        "etl_run_log": [random_run_log_entry(entry_id) for entry_id in range(900)],
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))
        if name == "silver_prices":
            table = table.append_column("id", pa.array(range(len(rows))))
        pq.write_table(table, output_dir / f"{name}.parquet")
