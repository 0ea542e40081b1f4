"""Readers for input tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricelake import schemas
from pricelake.session import configure_session
from pricelake.storage.files import Folder

SCHEMAS = {
    "tracked_cities": schemas.CITY_LIST,
    "history_responses": schemas.RESPONSES,
    "today_responses": schemas.RESPONSES,
    "bronze_prices": schemas.BRONZE_EXPORT,
    "silver_prices": schemas.SILVER_EXPORT,
    "etl_run_log": schemas.RUN_LOG,
}


@dataclass(frozen=True)
class Inputs:
    """Read-only access to the input tables, using explicit schemas rather than inference."""

    spark: SparkSession
    folder: str

    def __post_init__(self):
        configure_session(self.spark)

    def path(self, table: str) -> str:
        """Return the path to a table."""
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Return whether a table exists in the input directory."""
        return Folder(self.spark, self.path(table)).exists()

    def read(self, table: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a file stream. A backlog is processed over multiple micro-batches."""
        path = self.path(table)
        if Folder(self.spark, path).is_file():
            # The file stream source accepts a directory or a glob, but not a single file path.
            path = self.path(f"{{{table}}}")
        reader = self.spark.readStream.schema(SCHEMAS[table])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    @property
    def tracked_cities(self) -> DataFrame:
        """The manually maintained list of cities to fetch."""
        return self.read("tracked_cities")

    @property
    def history_responses(self) -> DataFrame:
        """Saved API responses for city price history requests."""
        return self.read("history_responses")

    @property
    def today_responses(self) -> DataFrame:
        """Saved API responses for current-day price requests."""
        return self.read("today_responses")

    @property
    def bronze(self) -> DataFrame:
        """The existing bronze table, with one raw document per city and day."""
        return self.read("bronze_prices")

    @property
    def silver(self) -> DataFrame:
        """The existing silver table, with one row per city, day and fuel type."""
        return self.read("silver_prices")

    @property
    def numbered_silver(self) -> DataFrame:
        """The silver table with its serial `id`, used as a tiebreaker for duplicate keys."""
        reader = self.spark.read.schema(f"id bigint, {schemas.SILVER_EXPORT.toDDL()}")
        return reader.parquet(self.path("silver_prices"))

    @property
    def run_log(self) -> DataFrame:
        """The audit log of previous runs."""
        return self.read("etl_run_log")
