"""Accuracy tests for the full-size model queries on sample tables with about 200 cities."""

from datetime import timedelta
from math import sqrt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricelake.ml.features import FEATURES
from pricelake.ml.models import PriceModel
from pricelake.queries import models
from pricelake.schemas import PRICE_KEY, SERIES_KEY

KEY, SERIES = list(PRICE_KEY), list(SERIES_KEY)
FORECAST_SCHEMA = (
    "city_id string, fuel_type string, forecast_date date, predicted_price double"
)


@pytest.fixture(scope="module")
def run(spark, data_root):
    """Run a query and check its schema. Fitted models are cached by training data and config."""
    original_fit, model_cache = PriceModel.fit, {}

    def cached_fit(prices, encoding, setting):
        key = (
            prices.agg(F.bit_xor(F.xxhash64(*KEY, "retail_price"))).first()[0],
            setting,
        )
        if key not in model_cache:
            model_cache[key] = original_fit(prices, encoding, setting)
        return model_cache[key]

    def run_query(query, expected_schema, **options):
        result_df = query(spark, str(data_root / "sf0.01"), **options)
        assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schema
        return result_df.toArrow().to_pandas()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PriceModel, "fit", cached_fit)
        yield run_query


@pytest.fixture(scope="module")
def sample(data_root):
    prices = pd.read_parquet(data_root / "sf0.01" / "silver_prices.parquet")
    return prices.astype({"retail_price": float}).sort_values("applicable_on")


def fraction_near_median(predicted, sample):
    medians = (
        sample.groupby(SERIES).retail_price.median().reindex(predicted.index).dropna()
    )
    return ((predicted[medians.index] - medians).abs() <= 0.25 * medians).mean()


@pytest.mark.parametrize("name", ["random_forest", "boosted_trees"])
def test_model_beats_fuel_mean_baseline_and_reports_matching_metrics(
    run, sample, tmp_path, name
):
    rows = run(
        getattr(models, f"fit_{name}"),
        "city_id string, applicable_on date, fuel_type string, split string, "
        "actual_price decimal(10,2), predicted_price double",
    ).astype({"actual_price": float})
    train, test = (rows[rows.split == split] for split in ("train", "test"))
    assert (
        len(train) + len(test)
        == len(rows.drop_duplicates(KEY))
        == sample.retail_price.count()
    )
    assert abs(len(test) - 0.2 * len(rows)) <= 2 * sqrt(len(rows))
    assert np.isfinite(rows.predicted_price).all()
    if name == "random_forest":
        assert rows.predicted_price.between(
            *train.actual_price.agg(["min", "max"])
        ).all()
    baseline = test.fuel_type.map(train.groupby("fuel_type").actual_price.mean())
    mae = (test.predicted_price - test.actual_price).abs().mean()
    assert mae < 0.8 * (baseline - test.actual_price).abs().mean()

    schema = "model string, test_rows bigint, mae double, rmse double, r2 double"
    scores = run(models.evaluate_models, schema, output_folder=str(tmp_path / "out"))
    score = scores.set_index("model").loc[name]
    assert (score.test_rows, score.mae) == (len(test), round(mae, 2))
    assert score.mae <= score.rmse and score.r2 > 0.95
    assert len(pd.read_parquet(tmp_path / "out" / "actual_vs_predicted")) == 2 * len(
        test
    )


def test_forecast_covers_next_year_and_stays_near_historical_medians(run, sample):
    rows = run(models.forecast_prices, FORECAST_SCHEMA)
    last_date = sample.applicable_on.max()
    expected_count = sample.city_id.nunique() * sample.fuel_type.nunique() * 365
    assert (
        len(rows)
        == len(rows.dropna().drop_duplicates([*SERIES, "forecast_date"]))
        == expected_count
    )
    assert set(rows.forecast_date) == {
        last_date + timedelta(days) for days in range(1, 366)
    }
    means = rows.groupby(SERIES).predicted_price.mean()
    assert fraction_near_median(means, sample) >= 0.8

    comparison = run(
        models.forecast_vs_current,
        "city_id string, fuel_type string, current_price decimal(10,2), predicted_avg double, "
        "price_difference double, percent_change double",
    )
    comparison = comparison.set_index(SERIES)
    current = sample.groupby(SERIES).retail_price.last()
    np.testing.assert_allclose(
        comparison.sort_index().price_difference,
        means[current.index] - current,
        atol=1e-6,
    )


def test_forecast_for_other_fuels_reuses_saved_model(
    run, sample, tmp_path, monkeypatch
):
    model_dir = str(tmp_path / "model")
    petrol = run(models.forecast_chosen_fuels, FORECAST_SCHEMA, output_folder=model_dir)
    monkeypatch.delattr(PriceModel, "fit")
    lpg = run(
        models.forecast_chosen_fuels,
        FORECAST_SCHEMA,
        fuels=["lpg", "LPG?"],
        output_folder=model_dir,
    )
    for fuel, rows in {"petrol": petrol, "lpg": lpg}.items():
        assert rows.fuel_type.value_counts().to_dict() == {
            fuel: sample.city_id.nunique() * 365
        }
        assert (
            fraction_near_median(rows.groupby(SERIES).predicted_price.mean(), sample)
            >= 0.8
        )


def test_fuel_type_has_highest_feature_importance(run):
    schema = "feature string, split_count bigint, gain_share double, row_no int"
    gain_shares = run(models.feature_importance, schema).set_index("feature").gain_share
    assert sorted(gain_shares.index) == sorted(FEATURES)
    assert (gain_shares.idxmax(), gain_shares.sum()) == (
        "fuel_encoded",
        pytest.approx(1),
    )


def test_backtest_relative_mae_is_below_20_percent(run, sample):
    schema = "fuel_type string, test_rows bigint, baseline_mae double, model_mae double"
    result = run(models.forecast_backtest, schema).set_index("fuel_type").sort_index()

    prices = sample.dropna(subset="retail_price")
    is_holdout = prices.applicable_on > sample.applicable_on.max() - timedelta(14)
    baseline = prices[~is_holdout].groupby(SERIES).retail_price.last().rename("carried")
    scored = prices[is_holdout].join(baseline, SERIES, "inner")
    by_fuel = scored.assign(miss=(scored.retail_price - scored.carried).abs()).groupby(
        "fuel_type"
    )
    assert result.test_rows.to_dict() == by_fuel.size().to_dict()
    np.testing.assert_allclose(result.baseline_mae, by_fuel.miss.mean())
    relative_mae = (result.model_mae / by_fuel.retail_price.mean())[
        result.test_rows >= 500
    ]
    assert len(relative_mae) >= 3 and (relative_mae < 0.2).all()


def test_new_prices_are_scored_by_day_and_fuel(run, sample):
    schema = "applicable_on date, fuel_type string, price_count bigint, mae double, bias double"
    rows = run(models.score_new_prices, schema).dropna()
    assert (rows.applicable_on > sample.applicable_on.max()).all()
    assert (rows.bias.abs() <= rows.mae + 1e-9).all()
    assert rows[rows.fuel_type == "petrol"].mae.median() < 10
