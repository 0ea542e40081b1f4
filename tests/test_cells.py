"""Test that training and scoring per feature cell reduce work without changing models or predictions."""

import random

import pytest
from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import functions as F

from pricelake.ml import evaluation, forecast
from pricelake.ml.cells import bin_centre
from pricelake.ml.features import Encoding
from pricelake.ml.models import (
    GradientBoostingConfig,
    RandomForestConfig,
    PriceModel,
    TrainingSet,
    to_examples,
)
from pricelake.schemas import PRICE_KEY, SERIES_KEY
from tests.builders import day, make_price, make_prices_df, values

CITIES, DAYS, BINS = 50, 6, 8
PRICE_LEVELS = {"petrol": 100, "lpg": 800}
CELLS = BINS * DAYS * len(PRICE_LEVELS)
BOOSTING = GradientBoostingConfig(3, 4)


@pytest.fixture(scope="module")
def history(spark):
    rng = random.Random(2)
    rows = [
        make_price(
            f"{city:02}",
            offset,
            round(level + city + offset + 9 * rng.random(), 2),
            fuel,
        )
        for city in range(CITIES)
        for offset in range(DAYS)
        for fuel, level in PRICE_LEVELS.items()
    ]
    return make_prices_df(spark, rows).cache()


@pytest.fixture(scope="module")
def encoding(history):
    return Encoding.learn(history)


@pytest.fixture(scope="module")
def pooled(history, encoding):
    return PriceModel.fit(history, encoding, BOOSTING, BINS)


@pytest.fixture(scope="module")
def row_by_row(history, encoding, pooled):
    """Fit a reference model directly with MLlib on unaggregated rows, using the same city bins."""
    binned_df = encoding.encode(history).withColumn(
        "city_encoded", bin_centre(CITIES, BINS)
    )
    gbt_model = BOOSTING.estimators(BINS)[0].fit(
        to_examples(binned_df, pooled.base_price)
    )
    return PriceModel(PipelineModel([gbt_model]), encoding, pooled.base_price)


@pytest.fixture
def sizes_given_to(monkeypatch):
    """Spy on a method and record the input row count of each call."""

    def spy_on(cls, method_name):
        original_method = getattr(cls, method_name)
        row_counts = []

        def wrapper(self, df):
            row_counts.append(df.count())
            return original_method(self, df)

        monkeypatch.setattr(cls, method_name, wrapper)
        return row_counts

    return spy_on


def predict_per_row(model, df):
    """Score every row individually using its unbinned city code."""
    return values(
        model.predict_encoded(model.encoding.encode(df)), *PRICE_KEY, "predicted_price"
    )


def test_boosting_on_cells_matches_row_level_model(history, pooled, row_by_row):
    actual, expected = (
        predict_per_row(model, history) for model in (pooled, row_by_row)
    )
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], abs=1e-6
    )


def test_feature_importance_weights_cells_by_row_count(pooled, row_by_row):
    actual, expected = (
        values(
            evaluation.feature_importance(model).filter("feature LIKE '%encoded'"),
            "gain_share",
        )
        for model in (pooled, row_by_row)
    )
    assert sum(actual, ()) == pytest.approx(sum(expected, ()))


def test_random_forest_bootstraps_rows_and_trains_on_cells(
    history, encoding, sizes_given_to
):
    samples = (
        TrainingSet.of(history, encoding, BINS).examples.resampled([1, 2]).collect()
    )
    assert sum(row.rows_1 for row in samples) == pytest.approx(
        history.count(), rel=0.15
    )
    assert sum(row.rows_1 == 0 for row in samples) < 0.05 * CELLS
    assert sum(row.rows_1 != row.rows_2 for row in samples) > 0.7 * CELLS

    row_counts = sizes_given_to(Estimator, "fit")
    model = PriceModel.fit(history, encoding, RandomForestConfig(3, 8), BINS)
    assert len(row_counts) == 3 and max(row_counts) <= CELLS
    assert [
        (stage.getNumTrees, stage.getMaxDepth()) for stage in model.ensemble.stages
    ] == [(3, 8)]
    abs_error = F.abs(F.col("predicted_price") - F.col("retail_price"))
    assert model.predict(history).agg(F.avg(abs_error)).first()[0] < 3.5


def test_boosting_trains_on_cells_instead_of_rows(history, encoding, sizes_given_to):
    row_counts = sizes_given_to(Estimator, "fit")
    PriceModel.fit(history, encoding, GradientBoostingConfig(1, 1), BINS)
    assert row_counts == [CELLS]


def test_predict_scores_once_per_cell_and_matches_per_row_scoring(
    history, pooled, sizes_given_to
):
    expected = predict_per_row(pooled, history)
    row_counts = sizes_given_to(PipelineModel, "transform")
    assert values(pooled.predict(history), *PRICE_KEY, "predicted_price") == expected
    assert max(row_counts) <= CELLS


def test_loaded_model_forecasts_selected_fuel_per_cell(
    spark, pooled, tmp_path, sizes_given_to
):
    pooled.save(str(tmp_path / "model"))
    loaded_model = PriceModel.load(spark, str(tmp_path / "model"))
    row_counts = sizes_given_to(PipelineModel, "transform")
    forecast_df = forecast.daily_forecast(loaded_model, 3, ["lpg"]).dropna()
    assert values(forecast_df.groupBy("fuel_type").count()) == [("lpg", CITIES * 3)]
    assert max(row_counts) <= BINS * 3


def test_per_cell_forecast_matches_per_city_forecast(encoding, pooled, sizes_given_to):
    per_city_df = pooled.predict_encoded(encoding.future_grid(DAYS))
    row_counts = sizes_given_to(PipelineModel, "transform")
    forecast_df = forecast.daily_forecast(pooled, DAYS)
    assert values(forecast_df) == values(per_city_df, *forecast_df.columns)
    assert max(row_counts) <= CELLS


def test_per_cell_mean_forecast_matches_per_city_mean(
    history, encoding, pooled, sizes_given_to
):
    by_series = pooled.predict_encoded(encoding.future_grid(DAYS)).groupBy(*SERIES_KEY)
    row_counts = sizes_given_to(PipelineModel, "transform")
    actual = values(
        forecast.compare_with_current(pooled, history, DAYS),
        *SERIES_KEY,
        "predicted_avg",
    )
    expected = {row[:2]: row[2] for row in values(by_series.avg("predicted_price"))}
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected)
    assert max(row_counts) <= CELLS


def test_new_day_evaluation_scores_per_cell_and_counts_unseen_labels(
    spark, pooled, sizes_given_to
):
    rows = [make_price(f"{city:02}", DAYS, 100) for city in range(CITIES + 1)]
    new_prices_df = make_prices_df(spark, [*rows, make_price("00", DAYS, 1, "biogas")])
    errors = [
        row[-1] - 100
        for row in predict_per_row(pooled, make_prices_df(spark, rows[:-1]))
    ]
    row_counts = sizes_given_to(PipelineModel, "transform")
    assert values(
        evaluation.evaluate_on_new_days(pooled, new_prices_df).drop("mae")
    ) == [
        (day(DAYS), "biogas", 1, None),
        (day(DAYS), "petrol", CITIES + 1, pytest.approx(sum(errors) / CITIES)),
    ]
    assert max(row_counts) <= BINS + 2
