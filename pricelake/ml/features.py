"""Feature engineering, label encoding and the random train/test split."""

import json
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.ordering import add_row_numbers
from pricelake.operators.selection import date_literal, filter_priced
from pricelake.operators.trends import HORIZON_DAYS
from pricelake.schemas import PRICE_KEY, SERIES_KEY
from pricelake.session import run_in_parallel
from pricelake.storage.files import Folder
from pricelake.storage.scratch import materialize

FEATURES = (
    "city_encoded",
    "fuel_encoded",
    "day_of_week",
    "day_of_month",
    "month",
    "year",
    "days_since_start",
)
SEED = 42
TEST_FRACTION = 0.2

_GRID_ROWS_PER_TASK = 5_000_000


def build_label_encoding(df: DataFrame, input_col: str, code_col: str) -> DataFrame:
    """Map each distinct `input_col` value to its zero-based index in sorted order, as `code_col`."""
    numbered = add_row_numbers(
        df.select(input_col).distinct(), [input_col], name=code_col, start=0
    )
    return numbered.select(input_col, F.col(code_col).cast("int"))


@dataclass(frozen=True)
class Encoding:
    """Label encodings and date range, fitted on historical prices and used to build features.

    The lookup tables remain DataFrames because the number of cities is unbounded. They are read
    from files, so Spark broadcasts one only if it is small enough.
    """

    cities: DataFrame
    fuels: DataFrame
    first_day: date | None
    last_day: date | None

    @classmethod
    def learn(cls, prices: DataFrame) -> "Encoding":
        """Fit the label encodings and date range in one pass over all rows, priced or not."""
        date_bounds = F.min("applicable_on").alias("first"), F.max(
            "applicable_on"
        ).alias("last")
        series = materialize(prices.groupBy(*SERIES_KEY).agg(*date_bounds))
        cities, fuels, date_range = run_in_parallel(
            prices.sparkSession,
            lambda: build_label_encoding(series, "city_id", "city_encoded"),
            lambda: build_label_encoding(series, "fuel_type", "fuel_encoded"),
            lambda: series.agg(F.min("first"), F.max("last")).first(),
        )
        return cls(cities, fuels, *date_range)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Encoding":
        """Load the encoding saved in `folder`."""
        date_range = json.loads(Folder(spark, folder).read_text("days.json"))
        return cls(
            spark.read.schema("city_id string, city_encoded int").parquet(
                f"{folder}/cities"
            ),
            spark.read.schema("fuel_type string, fuel_encoded int").parquet(
                f"{folder}/fuels"
            ),
            *[day and date.fromisoformat(day) for day in date_range],
        )

    def save(self, folder: str) -> None:
        """Save the encoding to a new folder so it can be applied to new data."""
        self.cities.write.parquet(f"{folder}/cities")
        self.fuels.write.parquet(f"{folder}/fuels")
        date_range = json.dumps([self.first_day, self.last_day], default=str)
        Folder(self.cities.sparkSession, folder).write_text("days.json", date_range)

    def code_table(self) -> DataFrame:
        """Return the union of both lookup tables, with columns `feature`, `label` and `code`."""
        cities = self.cities.select(F.lit("city"), "*")
        fuels = self.fuels.select(F.lit("fuel"), "*")
        return cities.union(fuels).toDF("feature", "label", "code")

    def calendar(self, date_col: str) -> dict[str, Column]:
        """Return the five date features derived from `date_col`. Monday is 0."""
        return {
            "day_of_week": F.weekday(date_col),
            "day_of_month": F.dayofmonth(date_col),
            "month": F.month(date_col),
            "year": F.year(date_col),
            "days_since_start": F.datediff(date_col, date_literal(self.first_day)),
        }

    def encode(self, prices: DataFrame) -> DataFrame:
        """Add the feature columns. An unknown city or fuel gets a null code and sets `unseen`."""
        encoded = prices.join(self.cities, "city_id", "left").join(
            self.fuels, "fuel_type", "left"
        )
        is_unseen = F.isnull("city_encoded") | F.isnull("fuel_encoded")
        return encoded.withColumns(
            {**self.calendar("applicable_on"), "unseen": is_unseen}
        )

    def grid_tasks(self, horizon_days: int) -> int:
        """Return the task count for a grid of every city and fuel over `horizon_days`."""
        return max(
            self.cities.sparkSession.sparkContext.defaultParallelism,
            self.cities.count()
            * self.fuels.count()
            * horizon_days
            // _GRID_ROWS_PER_TASK,
        )

    def future_grid(self, horizon_days: int = HORIZON_DAYS) -> DataFrame:
        """Build features for every city-fuel pair, observed or not, over the forecast horizon.

        The grid is thousands of times larger than the city table, so the cities are repartitioned
        first and each task explodes its own partition.
        """
        fuel_count = self.fuels.count()
        series = (
            self.cities.repartition(self.grid_tasks(horizon_days), "city_encoded")
            .withColumn(
                "fuel_encoded", F.explode(F.sequence(F.lit(0), F.lit(fuel_count - 1)))
            )
            .join(self.fuels, "fuel_encoded")
        )
        return (
            series.withColumn(
                "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
            )
            .withColumn(
                "forecast_date", F.date_add(date_literal(self.last_day), "ahead")
            )
            .withColumns(self.calendar("forecast_date"))
            .drop("ahead")
        )


def with_vector(encoded: DataFrame) -> DataFrame:
    """Add the `features` vector. Null codes become NaN; callers discard those rows' predictions."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return assembler.setHandleInvalid("keep").transform(encoded)


def deterministic_uniform(salt: str, seed: int) -> Column:
    """Hash each row's key to a uniform value in [0, 1), independent of partitioning and order."""
    return F.pmod(F.xxhash64(F.lit(f"{salt}-{seed}"), *PRICE_KEY), F.lit(2**30)) / 2**30


def assign_train_test_split(
    prices: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return the priced rows, each independently assigned a `split` of 'train' or 'test'."""
    is_test = deterministic_uniform("split", seed) < test_fraction
    return filter_priced(prices).withColumn(
        "split", F.when(is_test, "test").otherwise("train")
    )


def filter_by_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split, 'train' or 'test'."""
    return df.filter(F.col("split") == split)
