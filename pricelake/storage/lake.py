"""The data lake tables, stored under a single root directory."""

from pyspark.sql import SparkSession

from pricelake import schemas
from pricelake.session import configure_session
from pricelake.storage.scratch import new_scratch_folder
from pricelake.storage.tables import KeyedTable, LogTable


class Lake:
    """Raw documents (bronze), flattened prices (silver), aggregates (gold) and run logs."""

    def __init__(self, spark: SparkSession, root: str):
        configure_session(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = self.table(schemas.BRONZE)
        self.silver = self.table(schemas.SILVER)
        self.state_analytics = self.table(schemas.STATE_ANALYTICS)
        self.price_trends = self.table(schemas.PRICE_TRENDS)
        self.price_board = self.table(schemas.PRICE_BOARD)
        self.board_quotes = self.table(schemas.BOARD_QUOTES)
        self.fetch_health = self.table(schemas.FETCH_HEALTH)
        self.responses = LogTable(spark, f"{self.root}/responses", schemas.RESPONSES)
        self.item_rejects = LogTable(
            spark, f"{self.root}/item_rejects", schemas.ITEM_REJECTS
        )
        self.quote_rejects = LogTable(
            spark, f"{self.root}/quote_rejects", schemas.QUOTE_REJECTS
        )
        self.run_log = LogTable(spark, f"{self.root}/run_log", schemas.RUN_LOG)
        self.metrics = LogTable(spark, f"{self.root}/metrics", schemas.METRICS)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared scratch space."""
        return cls(spark, new_scratch_folder(spark, "lake"))

    def table(self, spec: schemas.TableSpec) -> KeyedTable:
        """Return the keyed table for the given spec."""
        return KeyedTable(self.spark, f"{self.root}/{spec.name}", spec)

    def tables(self) -> dict[str, KeyedTable | LogTable]:
        """Return all layer, streaming and log tables, keyed by name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, KeyedTable | LogTable)
        }

    def create(self) -> None:
        """Create any missing tables as empty, leaving existing tables unchanged."""
        for table in self.tables().values():
            table.create()

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)
