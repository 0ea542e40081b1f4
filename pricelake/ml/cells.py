"""Train on weighted cells, where a cell aggregates all rows with the same binned features.

MLlib discretises the city code into at most `max_bins` bins, so rows with the same bin, fuel and
day always share a leaf. Under squared error, their count and mean produce the same splits and
leaves as the individual rows. Every row still contributes, but the cost of a training pass no
longer grows with the number of cities.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.ml import draws
from pricelake.ml.features import FEATURES, with_vector
from pricelake.operators.spreading import estimate_task_count
from pricelake.session import (
    MAX_PARALLEL_ACTIONS,
    ship_module_to_executors,
    run_in_parallel,
)
from pricelake.storage.scratch import materialize

_MIN_CITIES_PER_BIN = 3
# Each level of each tree runs a Spark job, so tasks need enough rows to amortise startup overhead.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 20_000, 2_000_000
# Each task also builds and sends a histogram of all bins per node, regardless of its cell count.
_MIN_TASK_CELLS = 100_000

ship_module_to_executors(draws)


def should_pool(cities: int, max_bins: int) -> bool:
    """Return whether there are enough cities per bin to justify the extra aggregation pass."""
    return cities >= _MIN_CITIES_PER_BIN * max_bins


def count_training_tasks(
    num_rows: int, cores: int, min_task_rows: int = _MIN_TASK_ROWS
) -> int:
    """Return the task count for a training pass, assuming `min_task_rows` rows justify one task."""
    return max(
        1, min(cores, math.ceil(num_rows / min_task_rows)), num_rows // _MAX_TASK_ROWS
    )


def bin_centre(cities: int, max_bins: int) -> Column:
    """Map each city code to the centre of its bin, using `max_bins` equal-width bins.

    MLlib splits midway between values, i.e. on the bin edges, so trees can score unbinned codes.
    """
    bin_index = F.floor(F.col("city_encoded").cast("long") * max_bins / cities)
    return ((bin_index + 0.5) * cities - 0.5) / max_bins


def _weighted_leaf_params(min_leaf_rows: int, total_rows: int) -> dict[str, object]:
    """Return estimator params that enforce the minimum leaf size in rows rather than cells."""
    if total_rows < 2 * min_leaf_rows:
        return {"weightCol": "weight", "minInstancesPerNode": min_leaf_rows}
    fraction = (min_leaf_rows - 0.5) / total_rows
    return {
        "weightCol": "weight",
        "minInstancesPerNode": 1,
        "minWeightFractionPerNode": fraction,
    }


def _build_forest_model(
    spark: SparkSession,
    part: RandomForestRegressor,
    trees: Sequence[DecisionTreeRegressionModel],
) -> RandomForestRegressionModel:
    """Build an MLlib forest from fitted trees via the JVM, as PySpark has no such constructor."""
    package = spark._jvm.org.apache.spark.ml.regression
    java_trees = spark.sparkContext._gateway.new_array(
        package.DecisionTreeRegressionModel, len(trees)
    )
    for index, tree in enumerate(trees):
        java_trees[index] = tree._java_obj
    java_forest = package.RandomForestRegressionModel(
        part.uid, java_trees, len(FEATURES)
    )
    return part._copyValues(RandomForestRegressionModel(java_forest)).copy()


@dataclass(frozen=True)
class Cells:
    """Holds `count` priced rows with binned features, a price in `cents` and a row hash (`lot`)."""

    rows: DataFrame
    count: int
    base_price: float

    @classmethod
    def of(
        cls, encoded: DataFrame, binned_city: Column, count: int, base_price: float
    ) -> "Cells":
        """Assign rows to cells. Integer cents sum exactly, so row order cannot affect training."""
        rows = encoded.select(
            binned_city.alias("city_encoded"),
            *FEATURES[1:],
            F.round(F.col("retail_price").cast("double") * 100)
            .cast("long")
            .alias("cents"),
            F.xxhash64(*FEATURES, "retail_price").alias("lot"),
        )
        return cls(rows, count, base_price)

    def boost(self, part: GBTRegressor) -> GBTRegressionModel:
        """Fit gradient-boosted trees on all rows, aggregated into weighted cells.

        Cells are range-partitioned by city, so a task's histograms are empty for most nodes and bins.
        """
        aggs = F.count("*").alias("rows"), F.sum("cents").alias("cents")
        cells = materialize(self.rows.groupBy(*FEATURES).agg(*aggs))
        city = F.col("city_encoded")
        num_cells, upper_bound = cells.agg(F.count("*"), F.max(city) + 1).first()
        cores = cells.sparkSession.sparkContext.defaultParallelism
        num_tasks = count_training_tasks(num_cells, cores, _MIN_TASK_CELLS)
        repartitioned = cells.repartitionById(
            num_tasks, (city * num_tasks / upper_bound).cast("int")
        )
        ordered = repartitioned.sortWithinPartitions(*FEATURES)
        estimator = part.copy().setParams(
            **_weighted_leaf_params(part.getMinInstancesPerNode(), self.count)
        )
        return estimator.fit(
            self._examples(with_vector(ordered), "rows", "cents").checkpoint()
        )

    def bag(
        self, estimators: Sequence[RandomForestRegressor]
    ) -> list[RandomForestRegressionModel]:
        """Fit sub-forests, bootstrapping the rows for each tree before aggregating them into cells.

        MLlib's built-in bootstrap would sample whole cells, so each tree is fitted separately with
        its own weights. MLlib scans the input three times per tree, so the cells are materialised
        with their feature vectors already assembled.
        """
        spark = self.rows.sparkSession
        seeds = {
            part.getSeed() + i: part
            for part in estimators
            for i in range(part.getNumTrees())
        }
        cells = materialize(with_vector(self.resampled(list(seeds))))
        num_cells, *sample_sizes = cells.agg(
            F.count("*"), *[F.sum(f"rows_{seed}") for seed in seeds]
        ).first()
        cores = spark.sparkContext.defaultParallelism / min(
            len(seeds), MAX_PARALLEL_ACTIONS
        )
        cells = cells.coalesce(count_training_tasks(num_cells, math.ceil(2 * cores)))

        def fit_tree(seed: int, rows: int) -> DecisionTreeRegressionModel:
            part = seeds[seed]
            examples = self._examples(cells, f"rows_{seed}", f"cents_{seed}")
            return DecisionTreeRegressor(
                maxDepth=part.getMaxDepth(),
                maxBins=part.getMaxBins(),
                seed=seed,
                **_weighted_leaf_params(part.getMinInstancesPerNode(), rows),
            ).fit(examples if rows else self._only_the_mean())

        trees = iter(
            run_in_parallel(
                spark, *[partial(fit_tree, *args) for args in zip(seeds, sample_sizes)]
            )
        )
        return [
            _build_forest_model(spark, part, list(islice(trees, part.getNumTrees())))
            for part in estimators
        ]

    def resampled(self, seeds: Sequence[int]) -> DataFrame:
        """Return per-cell bootstrap row counts (`rows_<seed>`) and price sums (`cents_<seed>`).

        Rows are shuffled before aggregating, as partial sums for all seeds would be far wider.
        """
        num_tasks = estimate_task_count(self.rows.sparkSession, self.count)
        sum_fields = [
            f"{prefix}_{seed} long" for seed in seeds for prefix in ("rows", "cents")
        ]
        schema = ", ".join(
            [*map(" ".join, self.rows.select(*FEATURES).dtypes), *sum_fields]
        )
        return (
            self.rows.withColumn("lot", F.xxhash64("lot"))
            .repartition(num_tasks, *FEATURES)
            .sortWithinPartitions(*FEATURES)
            .mapInArrow(partial(draws.cell_totals, cell=FEATURES, seeds=seeds), schema)
        )

    def _examples(self, cells: DataFrame, rows: str, cents_col: str) -> DataFrame:
        label = F.col(cents_col) / F.col(rows) / 100 - self.base_price
        return cells.filter(F.col(rows) > 0).select(
            "features", label.alias("label"), F.col(rows).cast("double").alias("weight")
        )

    def _only_the_mean(self) -> DataFrame:
        """Return one zero-label example, so a tree with an empty sample predicts the mean price."""
        return with_vector(self.rows.limit(1)).selectExpr(
            "features", "0D label", "1D weight"
        )
