"""Tests that model training and scoring avoid redundant computation."""

import math
from itertools import accumulate

import pytest
from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import functions as F

from pricelake.ml import cells, forecast, models
from pricelake.ml.features import FEATURES, Encoding
from tests.builders import make_price, make_prices_df, values

NUM_BINS = 8


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        make_price(f"{city:02}", offset, 100 + city + offset)
        for city in range(48)
        for offset in range(5)
    ]
    return make_prices_df(spark, rows)


@pytest.fixture(scope="module")
def encoding(history):
    return Encoding.learn(history)


def test_bootstrap_weights_are_poisson_counts_derived_from_row_hash(history, encoding):
    examples = models.TrainingSet.of(history, encoding, NUM_BINS).examples
    poisson_cdf = accumulate(1 / (math.e * math.factorial(k)) for k in range(13))
    weight = sum(
        (F.xxhash64("lot", F.lit(7)) / 2.0**64 + 0.5 >= p).cast("int")
        for p in poisson_cdf
    )
    expected_df = examples.rows.groupBy(*FEATURES).agg(
        F.sum(weight), F.sum(weight * F.col("cents"))
    )
    assert values(examples.resampled([6, 7]), *FEATURES, "rows_7", "cents_7") == values(
        expected_df
    )


def test_random_forest_assembles_feature_vectors_once(history, encoding, monkeypatch):
    assemble, calls = cells.with_vector, []
    monkeypatch.setattr(
        cells, "with_vector", lambda df: calls.append(1) or assemble(df)
    )
    models.PriceModel.fit(history, encoding, models.RandomForestConfig(3, 1), NUM_BINS)
    assert len(calls) == 1


def test_boosting_input_is_range_partitioned_by_city(history, encoding, monkeypatch):
    monkeypatch.setattr(cells, "_MAX_TASK_ROWS", 10)
    monkeypatch.setattr(Estimator, "fit", lambda _, df: df)
    examples = models.TrainingSet.of(history, encoding, NUM_BINS).examples
    train_df = examples.boost(*models.GradientBoostingConfig().estimators(NUM_BINS))
    rows = train_df.select("features", F.spark_partition_id()).collect()
    bin_partitions = sorted(
        {(features[0], partition_id) for features, partition_id in rows}
    )
    assert [partition_id for _, partition_id in bin_partitions] == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
    ]


def test_shared_predictions_are_broadcast_only_when_small(
    spark, history, encoding, monkeypatch, capsys
):
    model = models.PriceModel.fit(
        history, encoding, models.GradientBoostingConfig(1, 3), NUM_BINS
    )

    def predict_and_detect_broadcast():
        predictions_df = model.predict(history)
        predictions_df.explain()
        return (
            values(predictions_df),
            "BroadcastHashJoin [city_encoded" in capsys.readouterr().out,
        )

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        rows, is_broadcast = predict_and_detect_broadcast()
        monkeypatch.setattr(models, "_MAX_BROADCAST_PREDICTIONS", 1, raising=False)
        assert is_broadcast and predict_and_detect_broadcast() == (rows, False)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "setting", [models.GradientBoostingConfig(2, 3), models.RandomForestConfig(2, 3)]
)
def test_forecast_does_not_write_model_to_disk(history, encoding, monkeypatch, setting):
    model = models.PriceModel.fit(history, encoding, setting, NUM_BINS)
    monkeypatch.setattr(
        PipelineModel, "write", lambda _: pytest.fail("the trees were written")
    )
    forecast_df = forecast.daily_forecast(model, 2)
    assert values(forecast_df) == values(
        model.predict_encoded(encoding.future_grid(2)), *forecast_df.columns
    )
