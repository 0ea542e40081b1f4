import random
import statistics
from decimal import ROUND_HALF_UP, Decimal

from pricelake.operators import previews, regions
from pricelake.operators.merge import has_duplicate_keys
from pricelake.schemas import SILVER, STATE_MEASURES
from tests.builders import day, money, make_price, make_prices_df, values


def test_state_statistics_exclude_null_prices(spark):
    rows = [
        make_price("a", 1, 103.49, state_name="NORTH"),
        make_price("b", 1, 103.50, state_name="North"),
        make_price("c", 1, None, state_name="north"),
        make_price("d", 1, 94.27, state_id="south"),
        make_price("e", 0, 102.92, state_id="west"),
        make_price("e", 2, None, state_id="west"),
    ]
    latest_df = regions.latest_state_statistics(make_prices_df(spark, rows))
    assert values(latest_df, "state_name", *STATE_MEASURES) == [
        ("North", money(103.50), money(103.49), money(103.50), money(0.0071), 2),
        (None, money(94.27), money(94.27), money(94.27), None, 1),
    ]
    # States are weighted equally; weighting by city count would give 100.42.
    assert values(
        regions.national_statistics(latest_df), *regions.NATIONAL_MEASURES
    ) == [(money(98.89), money(94.27), money(103.50), 3)]


def test_mean_and_stddev_match_decimal_arithmetic(spark):
    rng = random.Random(7)
    groups = {
        "deviation on a half": [10_000] * 63 + [10_001],
        "mean just under a half": [101] * 10_000 + [100] * 10_001,
        "negative half": [-1, 0],
        "huge and close": [9_999_999_999, 9_999_999_998, 9_999_999_997],
        "constant": [777] * 3,
        **{
            str(n): [rng.randrange(-500, 200_000) for _ in range(2 + n)]
            for n in range(60)
        },
    }
    groups = {
        state: [Decimal(c) / 100 for c in cents] for state, cents in groups.items()
    }
    rows = [
        make_price(f"{state}-{city}", 0, amount, state_id=state)
        for state, amounts in groups.items()
        for city, amount in enumerate(amounts)
    ]
    state_stats_df = regions.state_statistics(
        make_prices_df(spark, rows).repartition(5)
    )
    assert values(state_stats_df, "state_id", "avg_price", "price_std_dev") == [
        (
            state,
            statistics.mean(amounts).quantize(money(0.01), ROUND_HALF_UP),
            statistics.stdev(amounts).quantize(money(0.0001), ROUND_HALF_UP),
        )
        for state, amounts in sorted(groups.items())
    ]


def test_duplicate_city_is_counted_once(spark):
    rows = [
        make_price("a", 0, 1, state_name="N"),
        make_price("a", 0, 2),
        make_price("b", 0, 6),
    ]
    state_stats_df = regions.state_statistics(make_prices_df(spark, rows))
    assert values(state_stats_df, "avg_price", "city_count") == [(3, 2)]


def test_duplicate_keys_are_detected_on_any_date(spark):
    rows = [make_price("a", offset, 1) for offset in (*range(130), -30_000)]
    assert not has_duplicate_keys(make_prices_df(spark, rows), SILVER)
    for duplicate in (rows[0], rows[52], rows[53], rows[-1]):
        assert has_duplicate_keys(make_prices_df(spark, [*rows, duplicate]), SILVER)


def test_stddev_is_null_on_decimal_overflow(spark):
    state_stats_df = regions.state_statistics(
        make_prices_df(spark, [make_price("a", 0, 0), make_price("b", 0, 99_999_999)])
    )
    assert values(state_stats_df, "avg_price", "price_std_dev") == [
        (money(49_999_999.5), None)
    ]


def test_national_change_is_null_after_missing_day(spark):
    rows = [
        make_price("a", 0, 10),
        make_price("a", 1, 9),
        make_price("a", 2, None),
        make_price("a", 3, 20),
    ]
    history_df = regions.national_history(
        regions.state_statistics(make_prices_df(spark, rows))
    )
    assert values(history_df, "report_date", "avg_change") == [
        (day(0), None),
        (day(1), -1),
        (day(3), None),
    ]


def test_state_extremes_break_ties_by_lowest_city_id(spark):
    rows = [
        make_price(city, 0, amount)
        for city, amount in {"d": 0, "c": 0, "b": 5, "B": 5}.items()
    ]
    extremes_df = regions.state_extremes(
        make_prices_df(spark, [*rows, make_price("A", 0, None)])
    )
    assert values(extremes_df, "cheapest_city", "dearest_city", "spread") == [
        ("c", "B", 5)
    ]


def test_city_premium_uses_state_as_of_price_date(spark):
    rows = [
        make_price("a", 0, 10),
        make_price("b", 0, 13),
        make_price("a", 1, 50, state_id="south"),
    ]
    assert values(regions.city_premiums(make_prices_df(spark, rows))) == [
        ("a", "petrol", 2, 0, 1, money(-0.75)),
        ("b", "petrol", 1, 1, 0, money(1.5)),
    ]


def test_gold_preview_sorts_null_state_names_last(spark):
    rows = [
        make_price("a", 0, 1),
        make_price("b", 0, 1, state_id="south", state_name="South"),
    ]
    preview_df = previews.gold_preview(
        regions.state_statistics(make_prices_df(spark, rows))
    )
    assert values(preview_df, "row_no", "state_id") == [(1, "south"), (2, "north")]
