import pytest

from pricelake.operators.series import moving_statistics, price_calendar
from pricelake.schemas import DATE, LONG, PRICE, TEXT, struct_of
from tests.builders import day, make_df, money, make_price, values

SCHEMA = struct_of(
    id=LONG,
    city_id=TEXT,
    state_id=TEXT,
    applicable_on=DATE,
    fuel_type=TEXT,
    retail_price=PRICE,
)


@pytest.fixture
def history(spark):
    rows = [
        make_price("a", 0, None),
        make_price("a", 1, 99),
        make_price("a", 1, 0),
        make_price("a", 1, None),
    ]
    rows += [
        make_price("a", 3, -0.01, state_id="south"),
        make_price("a", 4, -0.01),
        make_price("b", 5, None),
    ]
    return make_df(
        spark, SCHEMA, [{**row, "id": row_id} for row_id, row in enumerate(rows)]
    )


def test_prices_are_forward_filled_to_latest_date_in_table(history):
    columns = [
        "calendar_date",
        "state_id",
        "retail_price",
        "price_date",
        "days_carried",
    ]
    assert values(price_calendar(history), *columns) == [
        (day(1), "north", 0, day(1), 0),
        (day(2), "north", 0, day(1), 1),
        (day(3), "south", money(-0.01), day(3), 0),
        (day(4), "north", money(-0.01), day(4), 0),
        (day(5), "north", money(-0.01), day(4), 1),
    ]


def test_moving_window_spans_calendar_days_with_inclusive_bounds(history):
    moving_stats_df = moving_statistics(history, lookback_days=2)
    assert values(
        moving_stats_df, "applicable_on", "days_count", "moving_avg", "moving_std_dev"
    ) == [
        (day(1), 1, 0, None),
        (day(3), 2, money(-0.01), money(0.0071)),
        (day(4), 2, money(-0.01), 0),
    ]
