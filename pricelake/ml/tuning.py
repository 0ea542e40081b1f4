"""Hyperparameter tuning by grid search, scored with cross-validated R-squared.

The search evaluates the same model implementations that it returns. Configs that differ only in
tree count share one fit per fold, so a grid of 27 takes 45 fits rather than 135.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from pricelake.ml.features import SEED, Encoding, deterministic_uniform
from pricelake.ml.models import (
    MAX_BINS,
    GradientBoostingConfig,
    RandomForestConfig,
    PriceModel,
    ModelConfig,
    TrainingSet,
    to_examples,
)
from pricelake.operators.selection import filter_priced
from pricelake.schemas import DOUBLE, INT, struct_of
from pricelake.session import MAX_PARALLEL_ACTIONS, run_in_parallel

FOLDS = 5

# Hyperparameter grids: tree count, depth, and the split limit or the learning rate.
FOREST_GRID = tuple(
    map(RandomForestConfig._make, product((50, 100, 200), (5, 10, 20), (2, 5, 10)))
)
BOOSTING_GRID = tuple(
    map(
        GradientBoostingConfig._make,
        product((50, 100, 200), (5, 10, 20), (0.01, 0.05, 0.1)),
    )
)


@dataclass(frozen=True)
class GridSearchResult:
    """The mean R-squared per config, the best config, and its model refitted on all training data."""

    scores: dict[ModelConfig, float]
    best: ModelConfig
    model: PriceModel

    def table(self) -> DataFrame:
        """Return one row per config, with `mean_r2` and `is_best`."""
        rows = [
            (*config, score, config == self.best)
            for config, score in self.scores.items()
        ]
        param_types = {
            name: INT if isinstance(value, int) else DOUBLE
            for name, value in self.best._asdict().items()
        }
        schema = struct_of(**param_types, mean_r2=DOUBLE, is_best=BooleanType())
        return self.model.spark.createDataFrame(rows, schema)


def plan_shared_fits(grid: Sequence[ModelConfig]) -> dict[ModelConfig, list[int]]:
    """Map each config that must be fitted to the tree counts that can be scored from its fit."""
    fits = defaultdict(list)
    for config in grid:
        n_trees = config.n_trees
        candidates = (
            other for other in grid if other._replace(n_trees=n_trees) == config
        )
        fits[max(other for other in candidates if other.begins_with(n_trees))].append(
            n_trees
        )
    return dict(fits)


def cross_validate(
    training: DataFrame,
    encoding: Encoding,
    grid: Sequence[ModelConfig],
    folds: int = FOLDS,
    max_bins: int = MAX_BINS,
) -> dict[ModelConfig, float]:
    """Return each config's mean validation R-squared, using the same folds for all configs.

    A fold with zero price variance scores 0, since its R-squared is undefined.
    """
    priced_df = filter_priced(training).withColumn(
        "fold", F.floor(deterministic_uniform("fold", SEED) * folds)
    )
    variances = dict(priced_df.groupBy("fold").agg(F.var_pop("retail_price")).collect())
    if len(variances) < 2:
        raise ValueError("there are too few priced rows to cross-validate")

    scores = defaultdict(list)
    for fold, variance in sorted(variances.items()):
        train_set = TrainingSet.of(
            priced_df.filter(F.col("fold") != fold), encoding, max_bins
        )
        encoded_fold_df = encoding.encode(priced_df.filter(F.col("fold") == fold))
        validation_df = to_examples(encoded_fold_df, train_set.base_price)
        for config, mse in _compute_validation_errors(
            train_set, validation_df.checkpoint(), grid, max_bins
        ).items():
            scores[config].append(1 - mse / variance if variance > 0 else 0.0)
    return {config: fmean(scores[config]) for config in grid}


def _compute_validation_errors(
    training: TrainingSet,
    validation_df: DataFrame,
    grid: Sequence[ModelConfig],
    max_bins: int,
) -> dict[ModelConfig, float]:
    def fit_and_evaluate(
        config: ModelConfig, tree_counts: list[int]
    ) -> dict[ModelConfig, float]:
        errors = config.mean_squared_errors(
            training.fit(config), validation_df, tree_counts
        )
        return {
            config._replace(n_trees=n_trees): mse
            for n_trees, mse in zip(tree_counts, errors)
        }

    fits = plan_shared_fits(grid)
    # Limit concurrency: a forest's estimators already train in parallel, and deep trees are memory-heavy.
    parallelism = max(
        1,
        MAX_PARALLEL_ACTIONS
        // max(len(config.estimators(max_bins)) for config in fits),
    )
    actions = [partial(fit_and_evaluate, *fit) for fit in fits.items()]
    results = run_in_parallel(validation_df.sparkSession, *actions, at_once=parallelism)
    return {config: mse for result in results for config, mse in result.items()}


def tune(
    training: DataFrame,
    encoding: Encoding,
    grid: Sequence[ModelConfig],
    folds: int = FOLDS,
    max_bins: int = MAX_BINS,
) -> GridSearchResult:
    """Cross-validate `grid`, then refit the best config on the full training set."""
    scores = cross_validate(training, encoding, grid, folds, max_bins)
    best_config = max(scores, key=scores.get)
    return GridSearchResult(
        scores, best_config, PriceModel.fit(training, encoding, best_config, max_bins)
    )
