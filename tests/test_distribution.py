import random
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

from pricelake.operators import distribution, profiling
from pricelake.queries import analytics
from tests.builders import money, make_price, make_prices_df, values
from tests.sql_comparison import run_sql


def test_box_plot_and_outliers_match_python_reference(spark):
    rng = random.Random(3)
    cents_by_fuel = {
        "single": [500],
        "on the fence": [100, 400, 500, 600, 900],
        "beyond the fence": [99, 400, 500, 600, 901],
        "extreme": [-9_999_999_999, 9_999_999_999],
        "repeats": [rng.choice([0, 1, 1, 2, 99]) for _ in range(50)],
        **{
            f"wide {n}": [int(rng.gauss(0, 70) ** 3) for _ in range(n)]
            for n in range(2, 30)
        },
    }
    rows = [make_price("x", 0, None, fuel="never priced")]
    expected_stats = []
    expected_outliers = []
    for fuel, cents in sorted(cents_by_fuel.items()):
        amounts = sorted(Decimal(amount) / 100 for amount in cents)
        rows += [
            make_price(str(city), 0, amount, fuel)
            for city, amount in enumerate(amounts)
        ]
        sample = amounts * 2 if len(amounts) == 1 else amounts
        q1, median, q3 = statistics.quantiles(sample, method="inclusive")
        iqr_margin = money(1.5) * (q3 - q1)
        inliers = [
            amount for amount in amounts if q1 - iqr_margin <= amount <= q3 + iqr_margin
        ]
        outliers = [amount for amount in amounts if amount not in inliers]
        expected_stats.append(
            (fuel, len(amounts), q1, median, q3, inliers[0], inliers[-1], len(outliers))
        )
        expected_outliers += [
            (fuel, amount, "low" if amount < q1 else "high") for amount in outliers
        ]

    prices_df = make_prices_df(spark, rows)
    assert values(distribution.box_plot(prices_df)) == expected_stats
    assert (
        values(distribution.outliers(prices_df), "fuel_type", "retail_price", "side")
        == expected_outliers
    )


def test_describe_amounts_rounds_half_to_even_and_counts_per_column(spark):
    rows = [
        make_price("a", 0, 0.12),
        make_price("b", 0, 0.13),
        make_price("c", 0, None, change=2),
    ]
    assert values(profiling.describe_amounts(make_prices_df(spark, rows))) == [
        ("price_change", 1, 2.0, None, 2.0, 2.0),
        ("retail_price", 2, 0.12, 0.01, 0.12, 0.13),
    ]


def test_approx_quartiles_are_observed_prices_within_one_percent_rank_error(
    spark, data_root
):
    data_dir = data_root / "sf0.1"
    _, groups = run_sql(
        """SELECT state_id, fuel_type, list(retail_price ORDER BY retail_price)
        FROM silver_prices WHERE retail_price IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    estimates = values(analytics.approx_price_quartiles(spark, str(data_dir)))
    for (state, fuel, amounts), row in zip(sorted(groups), estimates, strict=True):
        count = len(amounts)
        assert (*row[:4], row[-1]) == (state, fuel, count, amounts[0], amounts[-1])
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[4:7]):
            below = bisect_left(amounts, estimate)
            at_or_below = bisect_right(amounts, estimate)
            assert below < at_or_below
            assert below <= (quantile + 0.01) * count + 1
            assert at_or_below >= (quantile - 0.01) * count - 1


def test_approx_city_coverage_is_within_five_percent(spark, data_root):
    data_dir = data_root / "sf0.1"
    _, monthly_counts = run_sql(
        """SELECT fuel_type, strftime(applicable_on, '%Y-%m'), city_id, count(*)
        FROM silver_prices WHERE retail_price IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    cities = defaultdict(set)
    counts = defaultdict(int)
    for fuel, month, city, count in monthly_counts:
        for period in (month, "all"):
            cities[fuel, period].add(city)
            counts[fuel, period] += count

    estimates = values(analytics.approx_city_coverage(spark, str(data_dir)))
    assert {(fuel, period): count for fuel, period, count, _ in estimates} == counts
    for fuel, period, _, estimate in estimates:
        exact_count = len(cities[fuel, period])
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)
