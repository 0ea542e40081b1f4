"""Training job: tune and evaluate models on silver prices and produce a one-year forecast."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from pricelake.ml import evaluation, forecast
from pricelake.ml.features import Encoding, filter_by_split, assign_train_test_split
from pricelake.ml.models import GradientBoostingConfig, RandomForestConfig, PriceModel
from pricelake.ml.tuning import BOOSTING_GRID, FOREST_GRID, tune
from pricelake.operators.distribution import box_plot
from pricelake.operators.previews import TRAINING_COLUMNS
from pricelake.operators.profiling import describe_amounts, profile_prices
from pricelake.session import run_in_parallel
from pricelake.storage.scratch import write_reports

MODEL_NAMES = ("random_forest", "boosted_trees")


def score_models(
    models: Mapping[str, PriceModel], test_df: DataFrame, output_folder: str
) -> dict[str, DataFrame]:
    """Write and return the `actual_vs_predicted` and `model_scores` reports for the test set."""
    predictions = evaluation.actual_vs_predicted(models, test_df)
    reports = write_reports({"actual_vs_predicted": predictions}, output_folder)
    scores = evaluation.compute_regression_metrics(reports["actual_vs_predicted"])
    return reports | write_reports({"model_scores": scores}, output_folder)


def compare_models(
    prices: DataFrame,
    output_folder: str,
    rf_config: RandomForestConfig = RandomForestConfig(),
    gbt_config: GradientBoostingConfig = GradientBoostingConfig(),
) -> dict[str, DataFrame]:
    """Fit and evaluate both models with fixed hyperparameters on a random 80/20 split."""
    encoding = Encoding.learn(prices)
    split_df = assign_train_test_split(prices)
    fit = partial(PriceModel.fit, filter_by_split(split_df, "train"), encoding)
    models = run_in_parallel(
        prices.sparkSession, partial(fit, rf_config), partial(fit, gbt_config)
    )
    return score_models(
        dict(zip(MODEL_NAMES, models)), filter_by_split(split_df, "test"), output_folder
    )


def train_and_forecast(
    prices: DataFrame,
    output_folder: str,
    rf_grid: Sequence[RandomForestConfig] = FOREST_GRID,
    gbt_grid: Sequence[GradientBoostingConfig] = BOOSTING_GRID,
) -> dict[str, DataFrame]:
    """Profile the prices, tune and evaluate both models, and forecast with gradient boosting.

    All reports are written under `output_folder`, which must be new, and returned keyed by name.
    The forecast model is saved there as `model`.
    """
    prices = prices.select(*TRAINING_COLUMNS)
    encoding = Encoding.learn(prices)
    split_df = assign_train_test_split(prices)
    run_grid_search = partial(tune, filter_by_split(split_df, "train"), encoding)
    rf_result, gbt_result = run_in_parallel(
        prices.sparkSession,
        partial(run_grid_search, rf_grid),
        partial(run_grid_search, gbt_grid),
    )
    gbt_result.model.save(f"{output_folder}/model")

    models = dict(zip(MODEL_NAMES, (rf_result.model, gbt_result.model)))
    reports = score_models(models, filter_by_split(split_df, "test"), output_folder)
    reports |= write_reports(
        {
            "profile": profile_prices(prices),
            "price_statistics": describe_amounts(prices),
            "price_distribution": box_plot(prices),
            "random_forest_search": rf_result.table(),
            "boosted_trees_search": gbt_result.table(),
            "feature_importance": evaluation.feature_importance(gbt_result.model),
            "daily_forecast": forecast.daily_forecast(gbt_result.model),
            "forecast_vs_current": forecast.compare_with_current(
                gbt_result.model, prices
            ),
        },
        output_folder,
    )
    report = forecast.forecast_report(reports["forecast_vs_current"])
    return reports | write_reports({"report": report}, output_folder)
