import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from pricelake.ml import evaluation, forecast, tuning
from pricelake.ml.features import (
    FEATURES,
    SEED,
    Encoding,
    filter_by_split,
    deterministic_uniform,
    assign_train_test_split,
)
from pricelake.ml.models import GradientBoostingConfig, RandomForestConfig, PriceModel
from pricelake.queries import models
from pricelake.schemas import PRICE_KEY, SERIES_KEY
from tests.builders import day, money, make_price, make_prices_df, values

BASE_PRICES = {"petrol": 103.49, "diesel": 89.88, "lpg": 772.50, "cng": 75.00}
SMALL_BOOSTING = GradientBoostingConfig(n_trees=8, max_depth=4)


@pytest.fixture(scope="module")
def history(spark):
    """Prices for 10 cities over 30 days: fuel base price + 2 * city index + slow trend + noise."""
    rng = random.Random(1)
    rows = [
        make_price(
            f"city-{city}",
            offset,
            round(base_price + 2 * city + 0.05 * offset + rng.random(), 2),
            fuel,
        )
        for city in range(10)
        for offset in range(30)
        for fuel, base_price in BASE_PRICES.items()
    ]
    return make_prices_df(
        spark, [*rows, make_price("city-0", 0, None, "hydrogen")]
    ).cache()


@pytest.fixture(scope="module")
def encoding(history):
    return Encoding.learn(history)


@pytest.fixture(scope="module")
def boosted(history, encoding):
    return PriceModel.fit(
        filter_by_split(assign_train_test_split(history), "train"),
        encoding,
        SMALL_BOOSTING,
    )


def collect_predictions(predictions_df):
    return [row[-1] for row in values(predictions_df, *PRICE_KEY, "predicted_price")]


@pytest.fixture
def data_dir(history, tmp_path, monkeypatch):
    """Write the history to an input directory and shrink the hyperparameter grids for testing."""
    monkeypatch.setattr(
        tuning, "FOREST_GRID", [RandomForestConfig(5, 1), RandomForestConfig(5, 8)]
    )
    monkeypatch.setattr(
        tuning,
        "BOOSTING_GRID",
        [
            GradientBoostingConfig(1, 1),
            GradientBoostingConfig(1, 6),
            GradientBoostingConfig(3, 6),
        ],
    )
    history.write.parquet(str(tmp_path / "silver_prices.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize(
    "setting", [RandomForestConfig(5, 20), GradientBoostingConfig(2)]
)
def test_model_distinguishes_outlier_city_from_adjacent_city_ids(spark, setting):
    rows = [
        make_price(f"{c:03}", offset, 200 if c == 301 else 100)
        for c in range(600)
        for offset in range(25)
    ]
    train_df = make_prices_df(spark, rows)
    model = PriceModel.fit(train_df, Encoding.learn(train_df), setting)
    adjacent_df = make_prices_df(
        spark, [make_price(str(city), 0, None) for city in (300, 301, 302)]
    )
    assert collect_predictions(model.predict(adjacent_df)) == pytest.approx(
        [100, 200, 100], abs=1
    )


def test_holdout_prices_do_not_leak_into_training(history, encoding, boosted):
    masked_price = F.when(F.col("split") == "train", F.col("retail_price")).otherwise(0)
    masked_df = assign_train_test_split(
        assign_train_test_split(history)
        .withColumn("retail_price", masked_price)
        .repartition(3)
    )
    retrained = PriceModel.fit(
        filter_by_split(masked_df, "train"), encoding, SMALL_BOOSTING
    )
    assert collect_predictions(retrained.predict(history)) == collect_predictions(
        boosted.predict(history)
    )


def test_reloaded_model_matches_original_and_predicts_null_for_unseen_fuel(
    spark, boosted, tmp_path
):
    boosted.save(str(tmp_path / "model"))
    prices_df = make_prices_df(
        spark, [make_price("city-3", 99, None), make_price("city-4", 0, 1, "biogas")]
    )
    known, unseen = collect_predictions(
        PriceModel.load(spark, str(tmp_path / "model")).predict(prices_df)
    )
    assert [known, unseen] == collect_predictions(boosted.predict(prices_df))
    assert (known, unseen) == (pytest.approx(110, abs=5), None)


def test_fit_raises_when_all_prices_are_null(spark):
    null_prices_df = make_prices_df(spark, [make_price("a", 0, None)])
    with pytest.raises(ValueError, match="no priced rows"):
        PriceModel.fit(
            null_prices_df, Encoding.learn(null_prices_df), RandomForestConfig()
        )


def test_model_trained_on_single_row_predicts_its_price(spark):
    single_row_df = make_prices_df(spark, [make_price("a", 0, 5)])
    for setting in (RandomForestConfig(30), GradientBoostingConfig(2)):
        model = PriceModel.fit(single_row_df, Encoding.learn(single_row_df), setting)
        assert collect_predictions(model.predict(single_row_df)) == [5]
    importance_df = evaluation.feature_importance(model)
    assert set(values(importance_df, "split_count", "gain_share")) == {(0, 0)}


@pytest.mark.parametrize(
    "grid",
    [
        [RandomForestConfig(25, 3), RandomForestConfig(50, 3)],
        [GradientBoostingConfig(2, 3), GradientBoostingConfig(4, 3)],
    ],
)
def test_truncated_ensemble_score_matches_standalone_model_of_same_size(
    history, encoding, grid
):
    def compute_r2(is_holdout):
        model = PriceModel.fit(history.filter(~is_holdout), encoding, grid[0])
        mse = F.avg((F.col("retail_price") - F.col("predicted_price")) ** 2)
        predictions_df = model.predict(history.filter(is_holdout))
        return predictions_df.agg(1 - mse / F.var_pop("retail_price")).first()[0]

    is_first_fold = deterministic_uniform("fold", SEED) < 0.5
    scores = tuning.cross_validate(history, encoding, grid, folds=2)
    expected = fmean(map(compute_r2, (is_first_fold, ~is_first_fold)))
    assert 1 - scores[grid[0]] == pytest.approx(1 - expected)
    assert scores[grid[0]] != scores[grid[1]]


def test_full_grids_require_nine_fits_per_fold():
    for grid in (tuning.FOREST_GRID, tuning.BOOSTING_GRID):
        assert list(tuning.plan_shared_fits(grid).values()) == [[50, 100, 200]] * 9
    assert (
        len(tuning.plan_shared_fits([RandomForestConfig(30), RandomForestConfig(50)]))
        == 2
    )


@pytest.mark.parametrize(
    ("query", "third"),
    [
        (models.tune_random_forest, ("min_split", "int")),
        (models.tune_boosted_trees, ("learning_rate", "decimal(3,2)")),
    ],
)
def test_tuning_refits_and_saves_single_best_model(spark, data_dir, query, third):
    scores_df = query(spark, data_dir, f"{data_dir}/best")
    common_dtypes = [("n_trees", "int"), ("max_depth", "int")]
    assert scores_df.dtypes == [
        *common_dtypes,
        third,
        ("mean_r2", "double"),
        ("is_best", "boolean"),
    ]
    best, *others = scores_df.orderBy(F.desc("mean_r2")).collect()
    assert (
        best.is_best and best.max_depth > 1 and not any(row.is_best for row in others)
    )
    (tree_model,) = PriceModel.load(spark, f"{data_dir}/best").ensemble.stages
    assert (tree_model.getNumTrees, tree_model.getMaxDepth()) == best[:2]


def test_regression_metrics_match_hand_computed_values(spark):
    predictions_df = spark.createDataFrame(
        [("m", 10, 12.0), ("m", 20, 18.0), ("m", 30, 33.0), ("m", 40, 40.0)],
        "model string, actual_price int, predicted_price double",
    )
    assert values(evaluation.compute_regression_metrics(predictions_df)) == [
        ("m", 4, 1.75, 2.06, 0.966)
    ]


def test_feature_importance_counts_all_splits_and_ranks_fuel_first_by_gain(boosted):
    rows = evaluation.feature_importance(boosted).orderBy("row_no").collect()
    (tree_model,) = boosted.ensemble.stages
    assert sorted(row.feature for row in rows) == sorted(FEATURES)
    assert rows == sorted(rows, key=lambda row: (row.split_count, row.feature))
    assert (
        2 * sum(row.split_count for row in rows) + tree_model.getNumTrees
        == tree_model.totalNumNodes
    )
    assert sum(row.gain_share for row in rows) == pytest.approx(1)
    assert max(rows, key=lambda row: row.gain_share).feature == "fuel_encoded"


def test_evaluation_includes_only_dates_after_training_period(spark):
    train_df = make_prices_df(
        spark, [make_price(city, offset, 10) for city in "ab" for offset in range(3)]
    )
    model = PriceModel.fit(train_df, Encoding.learn(train_df), RandomForestConfig(2))
    new_rows = [
        make_price("a", 2, 99),
        make_price("a", 3, 14),
        make_price("b", 3, 8),
        make_price("c", 3, None),
    ]
    new_rows += [make_price("a", 3, 1, "biogas"), make_price("new", 3, 500)]
    metrics_df = evaluation.evaluate_on_new_days(model, make_prices_df(spark, new_rows))
    assert values(metrics_df) == [
        (day(3), "biogas", 1, None, None),
        (day(3), "petrol", 3, 3, -1),
    ]


def test_backtest_scores_only_series_with_training_history(spark):
    rows = [make_price("a", offset, 10 if offset < 6 else 13) for offset in range(20)]
    rows += [make_price("new", 19, 500), make_price("a", 19, 500, "biogas")]
    assert values(
        evaluation.backtest(make_prices_df(spark, rows), GradientBoostingConfig(2))
    ) == [("petrol", 14, 3, 3)]


def test_predicted_avg_matches_mean_of_daily_forecast(history, boosted):
    daily_df = forecast.daily_forecast(boosted)
    summary_df = daily_df.agg(
        F.count("predicted_price"), F.min("forecast_date"), F.max("forecast_date")
    )
    assert values(summary_df) == [(10 * 5 * 365, day(30), day(394))]

    means = {
        row[:2]: row[2]
        for row in daily_df.groupBy(*SERIES_KEY).avg("predicted_price").collect()
    }
    comparison_rows = forecast.compare_with_current(boosted, history).collect()
    assert len(comparison_rows) == 10 * 4 + 1
    for row in comparison_rows:
        assert row.predicted_avg == pytest.approx(means[row.city_id, row.fuel_type])


def test_forecast_report_formats_changes_with_sign_and_rounding(spark):
    cases = [
        (103.49, 105.23, "+1.74", "+1.68%"),
        (100, 100.0, "0.00", "0.0%"),
        (100, 98.5, "-1.50", "-1.5%"),
        (10, 20.0, "+10.00", "+100.0%"),
        (0, 1.0, "+1.00", None),
        (None, 1.0, None, None),
    ]
    rows = [
        (str(n), "petrol", money(current), predicted)
        for n, (current, predicted, *_) in enumerate(cases)
    ]
    comparison_df = spark.createDataFrame(
        [*rows, ("0", "lpg", money(1), 1.0)],
        "city_id string, fuel_type string, current_price decimal(10,2), predicted_avg double",
    )
    report = values(forecast.forecast_report(forecast.with_price_change(comparison_df)))
    assert [row[-2:] for row in report] == [case[2:] for case in cases]


def test_train_and_forecast_writes_all_outputs(spark, data_dir, tmp_path):
    report = models.train_and_forecast(spark, data_dir, str(tmp_path / "out")).collect()
    assert len(report) == 10
    assert all(
        abs(row.predicted_avg / float(row.current_price) - 1) < 0.05 for row in report
    )

    expected_outputs = """actual_vs_predicted boosted_trees_search daily_forecast feature_importance
        forecast_vs_current model model_scores price_distribution price_statistics profile
        random_forest_search report"""
    assert (
        sorted(path.name for path in (tmp_path / "out").iterdir())
        == expected_outputs.split()
    )
    # A baseline using only the fuel type would have an MAE of 5.
    scores_df = spark.read.parquet(str(tmp_path / "out" / "model_scores"))
    assert scores_df.filter("mae < 2 AND r2 > 0.999").count() == 2
