"""Schemas and table specs for the input and lake tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
PRICE = DecimalType(10, 2)
RATE = DecimalType(10, 4)

DEFAULT_COUNTRY = "india"

PLACE_DETAILS = ("city_name", "state_id", "state_name")
PLACE = ("city_id", *PLACE_DETAILS)
SERIES_KEY = ("city_id", "fuel_type")
DOCUMENT_KEY = ("city_id", "applicable_on")
PRICE_KEY = ("city_id", "applicable_on", "fuel_type")
STATE_KEY = ("state_id", "report_date", "fuel_type")

QUOTE_AMOUNTS = ("retail_price", "price_change")
QUOTE_TERMS = ("change_interval", "retail_unit", "currency")
PRICE_COLUMNS = (*PLACE, "applicable_on", "fuel_type", *QUOTE_AMOUNTS, *QUOTE_TERMS)
STATE_MEASURES = ("avg_price", "min_price", "max_price", "price_std_dev", "city_count")
STATE_COLUMNS = ("state_id", "state_name", "report_date", "fuel_type", *STATE_MEASURES)

# Maximum string lengths, in code points. Each column is validated in the layer that introduces it.
PLACE_MAX_LENGTHS = dict.fromkeys(PLACE, 100)
QUOTE_MAX_LENGTHS = {
    "fuel_type": 20,
    "change_interval": 20,
    "retail_unit": 20,
    "currency": 10,
}


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Overwrite:
    """Upsert rule listing the columns to update when an incoming row matches a stored row's key.

    `when` is a SQL condition that refers to the two rows by the aliases `incoming` and `stored`.
    """

    columns: tuple[str, ...]
    when: str = "true"


@dataclass(frozen=True)
class TableSpec:
    """Schema, constraints and upsert rules for a keyed table.

    `defaults` fill missing columns, and `stamps` are audit columns set to the write timestamp.
    If `day_column` is set, it must be part of the key and the table is partitioned by day.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    stamps: tuple[str, ...] = ()
    on_conflict: tuple[Overwrite, ...] = ()
    day_column: str | None = None

    @property
    def storage_order(self) -> list[str]:
        """The on-disk sort order: the key columns, with the partition column first."""
        return sorted(self.key, key=lambda name: name != self.day_column)


_PLACE_TYPES = dict.fromkeys(PLACE, TEXT)
_DOCUMENT_TYPES = dict(
    **_PLACE_TYPES,
    country_id=TEXT,
    applicable_on=DATE,
    raw_data=TEXT,
    ingestion_timestamp=TIME,
)
_PRICE_TYPES = dict(
    **_PLACE_TYPES,
    applicable_on=DATE,
    fuel_type=TEXT,
    **dict.fromkeys(QUOTE_AMOUNTS, PRICE),
    **dict.fromkeys(QUOTE_TERMS, TEXT),
    processed_timestamp=TIME,
)

CITY_LIST = struct_of(state_id=TEXT, city_id=TEXT)
RESPONSES = struct_of(
    response_id=LONG, endpoint=TEXT, fetched_at=TIME, http_status=INT, body=TEXT
)
BRONZE_EXPORT = struct_of(**_DOCUMENT_TYPES)
SILVER_EXPORT = struct_of(**_PRICE_TYPES)

# Sort key for an item's delivery order; structs compare field by field. Each row tracks its first
# and last delivery, so loading responses is idempotent and order-independent. Bootstrapped rows
# have neither: their names are preserved and any delivered price overwrites theirs.
DELIVERY = struct_of(fetched_at=TIME, response_id=LONG, item_index=INT)
_INCOMING_NOT_OLDER = "(incoming.last_delivery < stored.last_delivery) IS NOT TRUE"
_INCOMING_IS_EARLIER = "incoming.first_delivery < stored.first_delivery"

BRONZE = TableSpec(
    name="bronze",
    schema=struct_of(
        **_DOCUMENT_TYPES, first_delivery=DELIVERY, last_delivery=DELIVERY
    ),
    key=DOCUMENT_KEY,
    required=("state_id", "raw_data"),
    max_lengths={**PLACE_MAX_LENGTHS, "country_id": 50},
    defaults={"country_id": DEFAULT_COUNTRY},
    stamps=("ingestion_timestamp",),
    on_conflict=(
        Overwrite(("raw_data", "last_delivery"), when=_INCOMING_NOT_OLDER),
        Overwrite((*PLACE_DETAILS, "first_delivery"), when=_INCOMING_IS_EARLIER),
        Overwrite(("ingestion_timestamp",)),
    ),
    day_column="applicable_on",
)

SILVER = TableSpec(
    name="silver",
    schema=struct_of(
        **_PRICE_TYPES,
        created_timestamp=TIME,
        first_delivery=DELIVERY,
        last_delivery=DELIVERY,
    ),
    key=PRICE_KEY,
    required=("state_id",),
    max_lengths=QUOTE_MAX_LENGTHS,
    defaults={"currency": "INR"},
    stamps=("created_timestamp", "processed_timestamp"),
    on_conflict=(
        Overwrite((*QUOTE_AMOUNTS, "last_delivery"), when=_INCOMING_NOT_OLDER),
        Overwrite(
            (*PLACE_DETAILS, *QUOTE_TERMS, "first_delivery"), when=_INCOMING_IS_EARLIER
        ),
        Overwrite(("processed_timestamp",)),
    ),
    day_column="applicable_on",
)

STATE_ANALYTICS = TableSpec(
    name="state_analytics",
    schema=struct_of(
        state_id=TEXT,
        state_name=TEXT,
        report_date=DATE,
        fuel_type=TEXT,
        avg_price=PRICE,
        min_price=PRICE,
        max_price=PRICE,
        price_std_dev=RATE,
        city_count=INT,
        computed_timestamp=TIME,
        created_timestamp=TIME,
    ),
    key=STATE_KEY,
    stamps=("created_timestamp", "computed_timestamp"),
    on_conflict=(Overwrite((*STATE_MEASURES, "computed_timestamp")),),
)

# Streaming variant of the same table: each update replaces the whole row, including `state_name`.
RUNNING_STATE_ANALYTICS = replace(
    STATE_ANALYTICS,
    on_conflict=(*STATE_ANALYTICS.on_conflict, Overwrite(("state_name",))),
)

PRICE_TRENDS = TableSpec(
    name="price_trends",
    schema=struct_of(
        city_id=TEXT,
        city_name=TEXT,
        state_id=TEXT,
        fuel_type=TEXT,
        trend_start_date=DATE,
        trend_end_date=DATE,
        days_count=INT,
        price_trend_slope=RATE,
        slope_per_day=DOUBLE,
        avg_daily_change=RATE,
        total_change=PRICE,
        start_price=PRICE,
        end_price=PRICE,
        computed_timestamp=TIME,
    ),
    key=SERIES_KEY,
    stamps=("computed_timestamp",),
)

PRICE_BOARD = TableSpec(
    name="price_board",
    schema=struct_of(
        city_id=TEXT, fuel_type=TEXT, price_date=DATE, current_price=PRICE
    ),
    key=SERIES_KEY,
    on_conflict=(Overwrite(("price_date", "current_price")),),
)

BOARD_QUOTES = TableSpec(
    name="board_quotes",
    schema=struct_of(
        city_id=TEXT,
        applicable_on=DATE,
        fuel_type=TEXT,
        retail_price=PRICE,
        last_delivery=DELIVERY,
    ),
    key=PRICE_KEY,
    on_conflict=(
        Overwrite(("retail_price", "last_delivery"), when=_INCOMING_NOT_OLDER),
    ),
    day_column="applicable_on",
)

_HEALTH_COUNTS = (
    "responses",
    "good_responses",
    "timeouts",
    "http_errors",
    "bad_bodies",
)
FETCH_HEALTH = TableSpec(
    name="fetch_health",
    schema=struct_of(hour_start=TIME, **dict.fromkeys(_HEALTH_COUNTS, LONG)),
    key=("hour_start",),
    on_conflict=(Overwrite(_HEALTH_COUNTS),),
)

RUN_LOG = struct_of(
    id=LONG,
    run_id=TEXT,
    dag_id=TEXT,
    task_id=TEXT,
    layer=TEXT,
    records_processed=LONG,
    records_failed=LONG,
    start_time=TIME,
    end_time=TIME,
    status=TEXT,
    error_message=TEXT,
    attempt=INT,
)

METRICS = struct_of(
    run_name=TEXT,
    run_date=DATE,
    metric=TEXT,
    value=DOUBLE,
    fuel_type=TEXT,
    report_date=DATE,
    tags=MapType(TEXT, TEXT),
    logged_at=TIME,
)

ITEM_REJECTS = struct_of(
    run_id=TEXT,
    response_id=LONG,
    item_index=INT,
    endpoint=TEXT,
    reason=TEXT,
    raw_text=TEXT,
)

QUOTE_REJECTS = struct_of(
    run_id=TEXT,
    city_id=TEXT,
    applicable_on=DATE,
    fuel_type=TEXT,
    reason=TEXT,
    raw_text=TEXT,
)
