"""Model evaluation: regression metrics, feature importance and backtesting."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.ml.features import FEATURES, Encoding
from pricelake.ml.models import GradientBoostingConfig, PriceModel, ModelConfig
from pricelake.operators.selection import date_literal, filter_priced
from pricelake.operators.trends import current_prices
from pricelake.schemas import PRICE_KEY, SERIES_KEY
from pricelake.storage.scratch import materialize

BACKTEST_DAYS = 14


def actual_vs_predicted(
    models: Mapping[str, PriceModel], prices: DataFrame
) -> DataFrame:
    """Return the actual and predicted price of every row for each named model."""
    actual = prices.select(*PRICE_KEY, F.col("retail_price").alias("actual_price"))
    predictions = [
        model.predict(actual).select(F.lit(name).alias("model"), "*")
        for name, model in models.items()
    ]
    return reduce(DataFrame.unionByName, predictions)


def compute_regression_metrics(predictions: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and R-squared (1 - MSE / variance of the actual price) per model."""
    error = F.col("predicted_price") - F.col("actual_price")
    mse = F.avg(error * error)
    return predictions.groupBy("model").agg(
        F.count("*").alias("test_rows"),
        F.bround(F.avg(F.abs(error)), 2).alias("mae"),
        F.bround(F.sqrt(mse), 2).alias("rmse"),
        F.bround(1 - F.try_divide(mse, F.var_pop("actual_price")), 4).alias("r2"),
    )


def feature_importance(model: PriceModel) -> DataFrame:
    """Return each feature's split count and share of the total gain (squared error reduction).

    MLlib's built-in importances weight all trees equally, so late trees that fit noise would count
    as much as the first. These are computed from the saved model's node table instead.
    """
    spark = model.spark
    node_rows = F.col("impurityStats")[0]
    split_stats = model.splits.groupBy(
        F.col("split.featureIndex").alias("position")
    ).agg(
        F.count("*").alias("split_count"),
        F.sum(F.col("gain") * node_rows).alias("gain"),
    )
    features = spark.tvf.posexplode(F.lit(list(FEATURES))).toDF("position", "feature")
    gain_share = F.try_divide("gain", F.sum("gain").over(Window.partitionBy()))
    return (
        features.join(split_stats, "position", "left")
        .fillna(0)
        .select(
            "feature",
            "split_count",
            F.coalesce(gain_share, F.lit(0.0)).alias("gain_share"),
            F.row_number()
            .over(Window.orderBy("split_count", "feature"))
            .alias("row_no"),
        )
    )


def evaluate_on_new_days(model: PriceModel, prices: DataFrame) -> DataFrame:
    """Compute MAE and bias per day and fuel after the training period, to show when to retrain.

    A positive `bias` means the model overpredicts. Unseen cities and fuels are included in
    `price_count` but excluded from the error metrics.
    """
    is_new = F.col("applicable_on") > date_literal(model.encoding.last_day)
    error = F.col("predicted_price") - F.col("retail_price")
    new_prices = materialize(
        filter_priced(prices).filter(is_new).select(*PRICE_KEY, "retail_price")
    )
    return (
        model.predict(new_prices)
        .groupBy("applicable_on", "fuel_type")
        .agg(
            F.count("*").alias("price_count"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error).alias("bias"),
        )
    )


def backtest(
    prices: DataFrame,
    config: ModelConfig = GradientBoostingConfig(),
    test_days: int = BACKTEST_DAYS,
) -> DataFrame:
    """Hold out the last `test_days`, train on the earlier days and return the test MAE per fuel.

    A random split lets a model interpolate between known days, whereas a time-based split forces
    it to forecast. The model is compared with a baseline that forward-fills each series' last price.
    """
    encoding = Encoding.learn(prices)
    is_test = F.col("applicable_on") > F.date_sub(
        date_literal(encoding.last_day), test_days
    )
    priced_df = filter_priced(prices).select(*PRICE_KEY, "retail_price")
    train_df = priced_df.filter(~is_test)
    scored = PriceModel.fit(train_df, encoding, config).predict(
        priced_df.filter(is_test)
    )

    def mean_absolute_error(prediction_col: str) -> Column:
        return F.avg(
            F.abs(F.col("retail_price") - F.col(prediction_col)).cast("double")
        )

    return (
        scored.join(current_prices(train_df), list(SERIES_KEY))
        .groupBy("fuel_type")
        .agg(
            F.count("*").alias("test_rows"),
            mean_absolute_error("current_price").alias("baseline_mae"),
            mean_absolute_error("predicted_price").alias("model_mae"),
        )
    )
