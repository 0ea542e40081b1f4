"""Random forest and gradient boosting price models, trained with MLlib on all priced rows."""

import json
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.ml.cells import Cells, bin_centre, count_training_tasks, should_pool
from pricelake.ml.features import FEATURES, SEED, Encoding, with_vector
from pricelake.operators.selection import filter_priced
from pricelake.operators.spreading import estimate_task_count
from pricelake.session import run_in_parallel
from pricelake.storage.files import Folder
from pricelake.storage.scratch import materialize, new_scratch_folder, get_shared_folder

# Maximum number of values the trees can distinguish per feature. Features with more are binned.
MAX_BINS = 1024
MIN_BOOSTED_LEAF = 20

_TREES_PER_PART = 25
# Prevents a range of cities that no tree splits from becoming a hot key.
_CITIES_PER_REPRESENTATIVE = 4096
# Broadcast up to this many deduplicated predictions to avoid shuffling the prices.
_MAX_BROADCAST_PREDICTIONS = 2_000_000
_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


class RandomForestConfig(NamedTuple):
    """Hyperparameters for a random forest that bootstraps rows and may split on any feature.

    MLlib sets a minimum size on child nodes, not the parent, so each needs half of `min_split`.
    """

    n_trees: int = 100
    max_depth: int = 10
    min_split: int = 2

    def estimators(self, max_bins: int) -> list[RandomForestRegressor]:
        """Return estimators for independent sub-forests that can be trained in parallel."""
        return [
            RandomForestRegressor(
                numTrees=min(_TREES_PER_PART, self.n_trees - first_tree),
                maxDepth=self.max_depth,
                minInstancesPerNode=(self.min_split + 1) // 2,
                maxBins=max_bins,
                featureSubsetStrategy="all",
                cacheNodeIds=True,
                seed=SEED + first_tree,
                predictionCol=f"trees_from_{first_tree}",
            )
            for first_tree in range(0, self.n_trees, _TREES_PER_PART)
        ]

    @staticmethod
    def fit_cells(
        cells: Cells, estimators: Sequence[RandomForestRegressor]
    ) -> list[Model]:
        """Fit the sub-forests on rows aggregated into cells."""
        return cells.bag(estimators)

    def begins_with(self, n_trees: int) -> bool:
        """Return whether a prefix of the sub-forests contains exactly `n_trees` trees."""
        return n_trees in (*range(0, self.n_trees, _TREES_PER_PART), self.n_trees)

    @staticmethod
    def mean_squared_errors(
        ensemble: PipelineModel, examples: DataFrame, sizes: Sequence[int]
    ) -> list[float]:
        """Return the MSE of the fitted forest's first n trees for each n in `sizes`."""
        predictions = [
            _weighted_mean_prediction(
                ensemble.stages[: math.ceil(size / _TREES_PER_PART)]
            )
            for size in sizes
        ]
        errors = [
            F.avg((F.col("label") - prediction) ** 2) for prediction in predictions
        ]
        return list(ensemble.transform(examples).agg(*errors).first())


class GradientBoostingConfig(NamedTuple):
    """Hyperparameters for gradient-boosted trees with squared loss and at least 20 rows per leaf.

    The first tree has full weight, and each later tree corrects `learning_rate` of the residual.
    """

    n_trees: int = 200
    max_depth: int = 10
    learning_rate: float = 0.1

    def estimators(self, max_bins: int) -> list[GBTRegressor]:
        """Return a single estimator, since boosted trees must be trained sequentially."""
        return [
            GBTRegressor(
                maxIter=self.n_trees,
                maxDepth=self.max_depth,
                minInstancesPerNode=MIN_BOOSTED_LEAF,
                maxBins=max_bins,
                # MLlib fits the gradient of the squared error, which is twice the residual.
                stepSize=self.learning_rate / 2,
                lossType="squared",
                # Every pass serialises the lineage, so checkpoint often to keep it short.
                checkpointInterval=2,
                seed=SEED,
            )
        ]

    @staticmethod
    def fit_cells(cells: Cells, estimators: Sequence[GBTRegressor]) -> list[Model]:
        """Fit the single estimator on rows aggregated into cells."""
        return list(map(cells.boost, estimators))

    def begins_with(self, n_trees: int) -> bool:
        """Return whether a model with `n_trees` boosting rounds is a prefix of this one."""
        return n_trees <= self.n_trees

    @staticmethod
    def mean_squared_errors(
        ensemble: PipelineModel, examples: DataFrame, sizes: Sequence[int]
    ) -> list[float]:
        """Return the MSE of the fitted model's first n trees for each n in `sizes`."""
        errors = ensemble.stages[0].evaluateEachIteration(examples, "squared")
        return [errors[size - 1] for size in sizes]


ModelConfig = RandomForestConfig | GradientBoostingConfig


def _weighted_mean_prediction(stages: Sequence[Model]) -> Column:
    weights = {stage.getPredictionCol(): stage.getNumTrees for stage in stages}
    return sum(F.col(name) * weight for name, weight in weights.items()) / sum(
        weights.values()
    )


def _get_split_thresholds(ensemble: PipelineModel, feature: str) -> set[float]:
    """Return all split thresholds for `feature`, parsing one tree's debug string at a time."""
    thresholds = set()
    feature_index = str(FEATURES.index(feature))
    for tree in (tree for stage in ensemble.stages for tree in stage.trees):
        splits = _SPLIT_PATTERN.findall(tree.toDebugString)
        if len(splits) != tree.numNodes // 2:
            raise ValueError("a tree has splits that are not described as thresholds")
        thresholds.update(
            float(value) for index, value in splits if index == feature_index
        )
    return thresholds


def to_examples(encoded: DataFrame, base_price: float) -> DataFrame:
    """Return MLlib `features` and `label` columns; the label is the price minus `base_price`."""
    label = F.col("retail_price").cast("double") - base_price
    return with_vector(encoded).select("features", label.alias("label"))


class TrainingSet(NamedTuple):
    """Examples prepared for iterative training.

    Labels are mean-centred, so a tree with an empty bootstrap sample predicts the mean, not zero.
    """

    examples: DataFrame | Cells
    base_price: float
    max_bins: int

    @classmethod
    def of(
        cls, prices: DataFrame, encoding: Encoding, max_bins: int = MAX_BINS
    ) -> "TrainingSet":
        """Build a training set from all priced rows.

        Rows are ordered deterministically and checkpointed to survive executor loss. If many cities
        share each of the `max_bins` bins, the rows are grouped into cells instead.
        """
        spark = prices.sparkSession
        priced_df = filter_priced(prices)
        num_rows, mean_price, num_cities = priced_df.agg(
            F.count("*"),
            F.avg("retail_price").cast("double"),
            F.count_distinct("city_id"),
        ).first()
        if not num_rows:
            raise ValueError("there are no priced rows to train on")
        encoded = encoding.encode(priced_df).select(*FEATURES, "retail_price")
        get_shared_folder(spark)
        if should_pool(num_cities, max_bins):
            binned_city = bin_centre(encoding.cities.count(), max_bins)
            return cls(
                Cells.of(encoded, binned_city, num_rows, mean_price),
                mean_price,
                max_bins,
            )
        num_tasks = count_training_tasks(
            num_rows, spark.sparkContext.defaultParallelism
        )
        ordered = encoded.repartition(num_tasks, *encoded.columns).sortWithinPartitions(
            encoded.columns
        )
        return cls(to_examples(ordered, mean_price).checkpoint(), mean_price, max_bins)

    def fit(self, config: ModelConfig) -> PipelineModel:
        """Fit the ensemble and return it as a pipeline with one stage per estimator."""
        estimators = config.estimators(self.max_bins)
        if isinstance(self.examples, Cells):
            return PipelineModel(config.fit_cells(self.examples, estimators))
        fit_actions = [
            partial(estimator.fit, self.examples) for estimator in estimators
        ]
        return PipelineModel(run_in_parallel(self.examples.sparkSession, *fit_actions))


@dataclass(frozen=True)
class PriceModel:
    """A fitted ensemble with its feature encoding and the base price added to its predictions."""

    ensemble: PipelineModel
    encoding: Encoding
    base_price: float

    @classmethod
    def fit(
        cls,
        prices: DataFrame,
        encoding: Encoding,
        config: ModelConfig,
        max_bins: int = MAX_BINS,
    ) -> "PriceModel":
        """Train on all priced rows of `prices`."""
        training_set = TrainingSet.of(prices, encoding, max_bins)
        return cls(training_set.fit(config), encoding, training_set.base_price)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PriceModel":
        """Load the model saved in `folder`."""
        return cls(
            PipelineModel.load(f"{folder}/ensemble"),
            Encoding.load(spark, f"{folder}/encoding"),
            json.loads(Folder(spark, folder).read_text("base_price.json")),
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession associated with this model."""
        return self.encoding.cities.sparkSession

    def save(self, folder: str) -> None:
        """Save the ensemble, encoding and base price to a new folder."""
        self.ensemble.save(f"{folder}/ensemble")
        self.encoding.save(f"{folder}/encoding")
        Folder(self.spark, folder).write_text(
            "base_price.json", json.dumps(self.base_price)
        )

    @cached_property
    def splits(self) -> DataFrame:
        """The internal nodes of all trees, read from the node table that MLlib saves."""
        folder = new_scratch_folder(self.spark, "trees")
        self.ensemble.save(folder)
        nodes = self.spark.read.parquet(f"{folder}/stages/*/data").select("nodeData.*")
        return nodes.filter(F.col("leftChild") >= 0)

    @cached_property
    def stand_ins(self) -> Encoding:
        """An encoding that maps each city to a representative code.

        Consecutive codes that no tree separates share the first code in their range. They follow
        the same path through every tree, so one prediction covers them all. With few cities there
        is little to deduplicate, so the original encoding is returned.
        """
        if not should_pool(
            self.encoding.cities.count(), self.ensemble.stages[0].getMaxBins()
        ):
            return self.encoding
        thresholds = _get_split_thresholds(self.ensemble, "city_encoded")
        starts = sorted({0, *(math.floor(threshold) + 1 for threshold in thresholds)})
        bucketizer = Bucketizer(
            splits=[-math.inf, *starts, math.inf],
            inputCol="city_encoded",
            outputCol="range",
        )
        starts_array = F.expr(f"array({', '.join(map(str, starts))})")
        code = F.col("city_encoded")
        start = F.element_at(starts_array, F.col("range").cast("int"))
        representative = F.greatest(
            start, code - code % _CITIES_PER_REPRESENTATIVE
        ).alias("city_encoded")
        cities = bucketizer.transform(self.encoding.cities).select(
            "city_id", representative
        )
        return replace(self.encoding, cities=materialize(cities))

    def predict(self, prices: DataFrame) -> DataFrame:
        """Add `predicted_price` to price rows; it is null for an unseen city or fuel."""
        encoded = self.stand_ins.encode(prices)
        if self.stand_ins is self.encoding:
            scored = self.predict_encoded(encoded)
        else:
            scored = self._predict_shared(encoded)
        prediction = F.when(~F.col("unseen"), F.col("predicted_price"))
        return scored.select(*prices.columns, prediction.alias("predicted_price"))

    def predict_encoded(self, encoded: DataFrame) -> DataFrame:
        """Add `predicted_price` to rows that already have the seven feature columns."""
        price = _weighted_mean_prediction(self.ensemble.stages) + self.base_price
        scored = self.ensemble.transform(with_vector(encoded))
        return scored.select(*encoded.columns, price.alias("predicted_price"))

    def _predict_shared(self, encoded: DataFrame) -> DataFrame:
        """Like `predict_encoded`, but score each distinct feature combination only once."""
        join_keys = ["city_encoded", "fuel_encoded", "days_since_start"]
        distinct = materialize(encoded.select(*FEATURES).distinct())
        num_rows = distinct.count()
        # Sorting makes adjacent rows follow the same tree paths, which improves cache locality.
        repartitioned = distinct.repartition(
            estimate_task_count(self.spark, num_rows), *join_keys[:2]
        )
        scored = self.predict_encoded(repartitioned.sortWithinPartitions(join_keys))
        predictions = materialize(scored.select(*join_keys, "predicted_price"))
        if num_rows <= _MAX_BROADCAST_PREDICTIONS:
            predictions = F.broadcast(predictions)
        return encoded.join(predictions, join_keys, "left")
