from math import sqrt

from pyspark.sql import functions as F

from pricelake.ml.features import FEATURES, Encoding, assign_train_test_split
from pricelake.queries import models
from pricelake.schemas import PRICE_KEY
from tests.builders import day, make_price, make_prices_df, values


def test_label_encoding_follows_code_point_order(spark):
    cities = ["b", "B", "b ", "", "é", "é", "￿", "𝔵"]
    encoding = Encoding.learn(
        make_prices_df(spark, [make_price(city, 0, None) for city in cities])
    )
    assert values(encoding.cities, "city_encoded", "city_id") == list(
        enumerate(sorted(cities))
    )


def test_saved_encoding_flags_unseen_labels_and_preserves_start_date(spark, tmp_path):
    Encoding.learn(
        make_prices_df(spark, [make_price("b", 0, None), make_price("c", 5, 1)])
    ).save(f"{tmp_path}/codes")
    new_prices_df = make_prices_df(
        spark,
        [
            make_price("a", 0, 1),
            make_price("c", -1, 1),
            make_price("c", 59, 1, "biogas"),
        ],
    )
    encoded_df = Encoding.load(spark, f"{tmp_path}/codes").encode(new_prices_df)
    assert values(encoded_df, *FEATURES, "unseen") == [
        (1, 0, 6, 31, 12, 2023, -1, False),
        (1, None, 3, 29, 2, 2024, 59, True),
        (None, 0, 0, 1, 1, 2024, 0, True),
    ]


def test_future_grid_includes_unobserved_city_fuel_pairs(spark):
    encoding = Encoding.learn(
        make_prices_df(spark, [make_price("a", 0, 1), make_price("b", 3, None, "lpg")])
    )
    grid_df = encoding.future_grid(horizon_days=2)
    assert values(
        grid_df, "city_id", "fuel_type", "forecast_date", "days_since_start"
    ) == [
        (city, fuel, day(offset), offset)
        for city in "ab"
        for fuel in ("lpg", "petrol")
        for offset in (4, 5)
    ]


def test_split_holds_out_twenty_percent_overall_and_per_fuel_and_day(spark, data_root):
    split_df = models.train_test_split(spark, str(data_root / "sf0.01"))
    for group_cols in ([], ["fuel_type"], ["applicable_on"]):
        counts_df = split_df.groupBy(group_cols).agg(
            F.count("*"), F.count_if(F.col("split") == "test")
        )
        for *_, total_count, test_count in counts_df.collect():
            assert abs(test_count - 0.2 * total_count) <= 2 * sqrt(total_count)


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    rows = [make_price(city, offset, 1) for city in "abc" for offset in range(40)]
    split = values(
        assign_train_test_split(make_prices_df(spark, rows)), *PRICE_KEY, "split"
    )
    shuffled_df = make_prices_df(spark, rows[::-1]).repartition(7)
    assert values(assign_train_test_split(shuffled_df), *PRICE_KEY, "split") == split
    assert (
        values(
            assign_train_test_split(make_prices_df(spark, rows), seed=1),
            *PRICE_KEY,
            "split",
        )
        != split
    )
