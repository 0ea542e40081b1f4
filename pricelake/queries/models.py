"""Feature engineering, model training and forecasting queries on the silver layer.

Queries that produce artifacts besides their result write them to `output_folder`, which must not
already exist, or to a scratch directory if it is omitted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.ml import evaluation, forecast, tuning
from pricelake.ml.features import (
    FEATURES,
    Encoding,
    filter_by_split,
    assign_train_test_split,
)
from pricelake.ml.models import (
    GradientBoostingConfig,
    RandomForestConfig,
    PriceModel,
    ModelConfig,
)
from pricelake.operators.quotes import flatten_quotes
from pricelake.plans import training
from pricelake.schemas import PRICE_KEY, SERIES_KEY
from pricelake.sources.inputs import Inputs
from pricelake.storage.files import Folder
from pricelake.storage.scratch import new_scratch_folder


def _fit(prices: DataFrame, config: ModelConfig) -> PriceModel:
    return PriceModel.fit(
        filter_by_split(assign_train_test_split(prices), "train"),
        Encoding.learn(prices),
        config,
    )


def _fit_and_predict(prices: DataFrame, config: ModelConfig) -> DataFrame:
    actual_price = F.col("retail_price").alias("actual_price")
    return _fit(prices, config).predict(
        assign_train_test_split(prices).select(*PRICE_KEY, "split", actual_price)
    )


def _run_grid_search(
    prices: DataFrame, grid: Sequence[ModelConfig], output_folder: str | None
) -> DataFrame:
    search = tuning.tune(
        filter_by_split(assign_train_test_split(prices), "train"),
        Encoding.learn(prices),
        grid,
    )
    search.model.save(output_folder or new_scratch_folder(prices.sparkSession, "model"))
    return search.table()


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label encodings for cities and fuel types."""
    return Encoding.learn(Inputs(spark, data_dir).silver).code_table()


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven features and the target for each price row."""
    prices = Inputs(spark, data_dir).silver
    return (
        Encoding.learn(prices)
        .encode(prices)
        .select(*PRICE_KEY, *FEATURES, "retail_price")
    )


def encode_new_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode bronze quotes with a saved encoding fitted on silver, flagging unseen labels."""
    inputs = Inputs(spark, data_dir)
    folder = new_scratch_folder(spark, "encoding")
    Encoding.learn(inputs.silver).save(folder)
    encoded = Encoding.load(spark, folder).encode(flatten_quotes(inputs.bronze))
    return encoded.select(*PRICE_KEY, *FEATURES, "unseen")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows with a non-null price to a deterministic 80/20 train/test split."""
    return assign_train_test_split(Inputs(spark, data_dir).silver).select(
        *PRICE_KEY, "retail_price", "split"
    )


def future_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for every city and fuel type for each of the next 365 days."""
    grid = Encoding.learn(Inputs(spark, data_dir).silver).future_grid()
    return grid.select(*SERIES_KEY, "forecast_date", *FEATURES)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and return predicted and actual prices for both splits."""
    return _fit_and_predict(Inputs(spark, data_dir).silver, RandomForestConfig())


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gradient boosting model and return predicted and actual prices for both splits."""
    return _fit_and_predict(Inputs(spark, data_dir).silver, GradientBoostingConfig())


def tune_random_forest(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Return cross-validation scores for 27 random forest configs; refit and save the best."""
    return _run_grid_search(
        Inputs(spark, data_dir).silver, tuning.FOREST_GRID, output_folder
    )


def tune_boosted_trees(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Return cross-validation scores for 27 gradient boosting configs; refit and save the best."""
    scores = _run_grid_search(
        Inputs(spark, data_dir).silver, tuning.BOOSTING_GRID, output_folder
    )
    return scores.withColumn(
        "learning_rate", F.col("learning_rate").cast("decimal(3,2)")
    )


def evaluate_models(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Compute MAE, RMSE and R-squared for both models on the same test set."""
    folder = output_folder or new_scratch_folder(spark, "evaluation")
    return training.compare_models(Inputs(spark, data_dir).silver, folder)[
        "model_scores"
    ]


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the gradient boosting model."""
    return evaluation.feature_importance(
        _fit(Inputs(spark, data_dir).silver, GradientBoostingConfig())
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the gradient boosting model on the last two weeks against a last-value baseline."""
    return evaluation.backtest(Inputs(spark, data_dir).silver)


def score_new_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on silver and evaluate it on newer bronze prices, by day and fuel."""
    inputs = Inputs(spark, data_dir)
    model = PriceModel.fit(
        inputs.silver, Encoding.learn(inputs.silver), RandomForestConfig()
    )
    return evaluation.evaluate_on_new_days(model, flatten_quotes(inputs.bronze))


def forecast_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 365 daily prices for every city and fuel type using gradient boosting."""
    return forecast.daily_forecast(
        _fit(Inputs(spark, data_dir).silver, GradientBoostingConfig())
    )


def forecast_chosen_fuels(
    spark: SparkSession,
    data_dir: str,
    fuels: Sequence[str] = ("petrol",),
    output_folder: str | None = None,
) -> DataFrame:
    """Forecast next year's daily prices for `fuels` from a saved model, training it if missing."""
    folder = output_folder or new_scratch_folder(spark, "model")
    if not Folder(spark, folder).exists():
        _fit(Inputs(spark, data_dir).silver, GradientBoostingConfig()).save(folder)
    return forecast.daily_forecast(PriceModel.load(spark, folder), fuels=fuels)


def forecast_vs_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare next year's mean predicted price with the current price, per city and fuel type."""
    prices = Inputs(spark, data_dir).silver
    return forecast.compare_with_current(_fit(prices, GradientBoostingConfig()), prices)


def train_and_forecast(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run the full ML pipeline and return its report on the first ten petrol and diesel series."""
    folder = output_folder or new_scratch_folder(spark, "forecast")
    grids = tuning.FOREST_GRID, tuning.BOOSTING_GRID
    return training.train_and_forecast(Inputs(spark, data_dir).silver, folder, *grids)[
        "report"
    ]
