import pytest

from pricelake.operators import trends
from tests.builders import day, money, make_price, make_prices_df, values


def make_price_series(city, amounts, days=range(-4, 1), changes=None):
    changes = changes or [None] * len(amounts)
    return [
        make_price(city, *point[:2], change=point[2])
        for point in zip(days, amounts, changes)
    ]


def test_price_trends_match_manually_computed_values(spark):
    rows = [
        *make_price_series(
            "gentle", [100, 101, 102, 103, 104], changes=[0, 1, 1, 1, 1]
        ),
        *make_price_series(
            "steep", [140, 130, 120, 110, 100], changes=[None, -10, -10, -10, -10]
        ),
        *make_price_series("hump", [100, 105, 110, 105, 100]),
        *make_price_series(
            "boundary", [50, 100, 100, 100, 100, 100], days=[-31, -30, -2, -1, 0, 1]
        ),
        *make_price_series("short", [100, 100, None, 100, 100]),
    ]
    columns = [
        "city_id",
        "days_count",
        "price_trend_slope",
        "slope_per_day",
        "avg_daily_change",
    ]
    trends_df = trends.price_trends(make_prices_df(spark, rows), as_of=day(0))
    assert values(trends_df, *columns, "total_change", "start_price", "end_price") == [
        ("boundary", 5, 0, 0.0, None, 0, 100, 100),
        ("gentle", 5, 0, 1.0, money(0.8), 4, 100, 104),
        ("hump", 5, 0, 0.0, None, 10, 100, 100),
        ("steep", 5, money(-0.0001), -10.0, -10, 40, 140, 100),
    ]


def test_slope_per_second_is_rounded_twice(spark):
    rows = [
        make_price(str(step), offset, step * offset / 100)
        for step in (427, 428)
        for offset in range(5)
    ]
    slopes = values(
        trends.price_trends(make_prices_df(spark, rows)), "city_id", "price_trend_slope"
    )
    assert slopes == [("427", 0), ("428", money(0.0001))]


def test_window_ends_on_latest_date_even_if_price_is_null(spark):
    rows = [*make_price_series("a", [1] * 5), make_price("b", 27, None)]
    assert trends.price_trends(make_prices_df(spark, rows)).count() == 0


def test_price_trends_handle_extreme_prices(spark):
    max_price = 99_999_999.99
    rows = make_price_series(
        "a", [-max_price, -max_price, 0, max_price, max_price], changes=[max_price] * 5
    )
    (row,) = trends.price_trends(make_prices_df(spark, rows)).collect()
    assert (row.total_change, row.avg_daily_change) == (None, None)
    assert row.slope_per_day == pytest.approx(0.6 * max_price)


def test_linear_projection_uses_calendar_days(spark):
    days = [-20, -9, -8, -3, -1]
    rows = [
        *make_price_series("a", [100 + 2 * offset for offset in days], days),
        make_price("b", 0, None),
    ]
    (row,) = trends.project_trends(make_prices_df(spark, rows)).collect()
    assert row[2:] == (98, pytest.approx(102), pytest.approx(830), pytest.approx(466))


def test_top_movers_are_ranked_by_absolute_net_change(spark):
    end_prices = {"a": 10, "b": 13, "c": 7, "d": 11}
    rows = [
        row
        for city, end_price in end_prices.items()
        for row in make_price_series(city, [10, 99, 10, 10, end_price])
    ]
    movers_df = trends.top_movers(make_prices_df(spark, rows), per_group=3)
    assert values(movers_df, "mover_rank", "city_id", "net_change") == [
        (1, "b", 3),
        (2, "c", -3),
        (3, "d", 1),
    ]


def test_current_prices_use_latest_non_null_price(spark):
    rows = [
        make_price("a", 2, None),
        make_price("a", 1, 0),
        make_price("a", 0, 5),
        make_price("b", 0, None),
    ]
    assert values(trends.current_prices(make_prices_df(spark, rows))) == [
        ("a", "petrol", 0, day(1)),
        ("b", "petrol", None, None),
    ]
